r"""Judge URLs by rules for hosts and paths, with rule lists of any size.

A rule names a host and the beginning of a path. It fits the host and all its
subdomains. With its labels reversed (``www.example.net`` is ``net.example.www.``)
a host begins with the keys of all its parents, so a rule covers an interval
of the sorted keys, and intervals are nested or apart.

URLs and rules are joined like that: the keys are cut into ranges of about
equal numbers of URLs, a rule is copied to each range that its interval
touches, and each range is read once in order, with the rules that cover the
current host on a stack. A host with very many URLs gets several ranges.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys looked at for each range to place its bounds; with 50 a range is rarely half as large again as planned.
KEYS_PER_RANGE = 50
#: Everything up to the first "://", the host, and the path.
_PARTS = r"(?s)\A.*?://([^/?#]*+)([^?#]*+)"
#: Sorts after every host key that begins like the text before it.
_AFTER_ALL = "\U0010FFFF"


def host_and_path(url: str) -> tuple:
    """Columns ``host``, in lower case, and ``path`` of a URL; both empty if it has no "://"."""
    found = [F.coalesce(F.regexp_extract(F.col(url), _PARTS, i), F.lit("")) for i in (1, 2)]
    return F.translate(found[0], ascii_uppercase, ascii_lowercase).alias("host"), found[1].alias("path")


def host_key(host: str):
    """The labels of a host in reverse, each with a full stop after it."""
    return F.concat(F.array_join(F.reverse(F.split(F.col(host), r"\.")), "."), F.lit("."))


def _range_bounds(keys: DataFrame, ranges: int) -> list[str]:
    """Keys that cut a table into ranges with about as many rows each; frequent keys occur several times.

    They come from a share of the rows, chosen by a hash, that holds about
    ``KEYS_PER_RANGE`` for each range.
    """
    share = ranges * KEYS_PER_RANGE / max(1, keys.count())
    chosen = F.pmod(F.xxhash64("_key", "_id"), F.lit(1 << 40)) < int(min(1.0, share) * (1 << 40))
    found = sorted(row["_key"] for row in keys.where(chosen).select("_key").collect())
    return [found[i * len(found) // ranges] for i in range(1, ranges)] if found else []


def _longest_first(rules: list[tuple]) -> list[tuple]:
    """(path, rule, verdict) of the rules on the stack, longest first; of equally long ones the longer host."""
    return [rule[1:] for rule in sorted(rules, key=lambda r: (-len(r[2]), -len(r[0])))]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through sorted rules and URLs and give each URL the longest rule that fits."""
    stack: list[tuple] = []
    fitting: list[tuple] | None = None
    place = None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("_range", "_key", "path", "_rule", "verdict")]
        is_url, rules, verdicts = [], [], []
        for part, key, path, rule, verdict in zip(*columns):
            if place != (part, key):
                if place and place[0] != part:
                    stack = []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                place, fitting = (part, key), None
            is_url.append(rule is None)
            if rule is not None:
                stack.append((key, path, rule, verdict))
                fitting = None
                continue
            if fitting is None:
                fitting = _longest_first(stack)
            found = next((r for r in fitting if path.startswith(r[0])), (None, None, None))
            rules.append(found[1])
            verdicts.append(found[2])
        urls = batch.filter(pa.array(is_url, pa.bool_())).select(["_id", "host", "path"])
        yield urls.append_column("rule", pa.array(rules, pa.string())).append_column("verdict", pa.array(verdicts, pa.string()))


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", key: str = "page_id", url: str = "url"
) -> DataFrame:
    """One row per page: ``host``, ``path``, the longest ``rule`` that fits and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule without a path fits
    all paths, one without a host or verdict is ignored. Of several verdicts for
    one rule the last in the alphabet counts, so "block" goes before "allow".
    URLs that no rule fits get the verdict ``default`` and no rule; missing and
    malformed URLs are among them. Repeated pages are judged one by one, other
    columns are ignored, and an empty table gives no rows.
    """
    urls = pages.select(F.col(key).alias("_id"), *host_and_path(url)).withColumn("_key", host_key("host"))
    known = rules.select(
        F.translate("host", ascii_uppercase, ascii_lowercase).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    known = known.where("host IS NOT NULL AND verdict IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    known = known.select(F.concat("host", "path").alias("_rule"), "path", "verdict", host_key("host").alias("_key"))

    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(urls, ranges)

    def placed(rows: DataFrame) -> DataFrame:
        """Rows with the first and last range in which their key, or what begins with it, can be."""
        is_rule = "_rule" in rows.columns

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column("_key").to_pylist()
                first = [bisect_left(bounds, k) for k in keys]
                last = [bisect_right(bounds, k + _AFTER_ALL if is_rule else k) for k in keys]
                yield batch.append_column("_first", pa.array(first, pa.int32())).append_column("_last", pa.array(last, pa.int32()))

        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        return rows.mapInArrow(place, f"{fields}, _first int, _last int")

    copies = placed(known).select("_rule", "path", "verdict", "_key", F.explode(F.sequence("_first", "_last")).alias("_range"))
    spread = F.col("_first") + F.pmod(F.xxhash64("_id", "path"), F.col("_last") - F.col("_first") + 1).cast("int")
    rows = placed(urls).select("_id", "host", "path", "_key", spread.alias("_range")).unionByName(copies, allowMissingColumns=True)
    ordered = rows.repartitionById(ranges, F.col("_range")).sortWithinPartitions("_range", "_key", F.col("_rule").isNull())
    id_type = urls.schema["_id"].dataType.simpleString()
    judged = ordered.mapInArrow(_sweep, f"_id {id_type}, host string, path string, rule string, verdict string")
    return judged.select(F.col("_id").alias(key), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
