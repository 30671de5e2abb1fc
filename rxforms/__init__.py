"""rxforms: Spark jobs that turn clinical-study treatment-modification forms into
analysis-ready tables.

A form header (one row per saved form) owns a repeating group of drug-change rows.
The jobs join the two, decode the coded dose-status and reason answers with
caller-supplied code books, and summarise, for every participant and change date,
which drugs were started, held, stopped early, resumed or stopped at the end of
follow-up. Everything is a DataFrame transformation over Spark's built-in
expressions; nothing is collected to the driver except bounded lookups
(code-book labels and a size-capped list of hot join keys).

Subpackages:
  sources    reading the form, dictionary and medication tables (files or JDBC)
  functions  column expressions: label search and the bucket predicates
  operators  joins (skew-aware), decoding, distinct-drug lists, data-quality checks
  plans      end-to-end jobs: decoded form, treatment summary, reports, upserts
  streaming  incremental versions of the decode, the summary and the medication landing
"""

from rxforms.spec import FormSpec

__all__ = ["FormSpec"]
