"""Command line: ``python -m rxforms <job> <extract folder> <output folder>``.

Jobs: ``decoded-form`` (decoded form plus quarantine tables) and
``treatment-summary`` (the summary, replacing the previous one).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rxforms.plans.jobs import build_decoded_form, build_treatment_summary


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rxforms")
    parser.add_argument("job", choices=["decoded-form", "treatment-summary"])
    parser.add_argument("source", help="folder holding form_header, form_detail and the two code books")
    parser.add_argument("target", help="folder to write the result tables to")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rxforms-{args.job}").getOrCreate()
    if args.job == "decoded-form":
        for name, path in build_decoded_form(spark, args.source, args.target).items():
            print(f"{name}: {path}")
    else:
        print(f"treatment_summary: {build_treatment_summary(spark, args.source, args.target)[1]}")


if __name__ == "__main__":
    main()
