"""Whole-table extracts: the data dictionary, the medication table and the form join query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforms import schemas
from rxforms.sources.tables import FileSource, JdbcSource, RangeSplit, read_query, read_table


def ordered_dictionary(dictionary: DataFrame, by: tuple[str, ...] = ("DICTTYPE", "SHOWORDER")) -> DataFrame:
    """The data dictionary in display order: ascending, nulls first, text by code point."""
    return dictionary.orderBy(*[F.col(c).asc_nulls_first() for c in by])


def land_medications(
    spark: SparkSession,
    source: FileSource | JdbcSource,
    target: str,
    split: RangeSplit | None = None,
    table: str = "medications",
) -> DataFrame:
    """Copy the whole medication table, unchanged, to Parquet at ``target`` and read it back.

    The read uses the declared schema; with ``split`` it is cut into ranges of
    the record key (parallel connections on a database).
    """
    extract = read_table(spark, source, table, schemas.MEDICATIONS, split)
    extract.write.mode("errorifexists").parquet(target)
    return spark.read.schema(schemas.MEDICATIONS).parquet(target)



# The statement that returns each form header with its drug-change rows. It runs
# where the tables are stored; headers without rows come back once with null
# detail columns, and rows without a header are left out.
FORM_JOIN_SQL = """
SELECT h.*, d.*
FROM {header} AS h
LEFT JOIN {detail} AS d
  ON d.QID1X0 = h.Q001X0
"""


def spark_form_join_sql(header: str, detail: str, detail_schema=schemas.FORM_DETAIL) -> str:
    """The same result as ``FORM_JOIN_SQL``, phrased for Spark SQL.

    Matched pairs come from an inner join, which adaptive execution can split
    on either side when one form key holds a large share of the rows. Headers
    without rows come from an anti join against the distinct detail keys. A
    left outer join could only split its header side.
    """
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in detail_schema)
    return f"""
SELECT h.*, d.*
FROM {detail} AS d
JOIN {header} AS h ON d.QID1X0 = h.Q001X0
UNION ALL
SELECT h.*, {nulls}
FROM {header} AS h
LEFT ANTI JOIN (SELECT DISTINCT QID1X0 FROM {detail} WHERE QID1X0 IS NOT NULL) AS k
  ON k.QID1X0 = h.Q001X0
"""


def form_join_query(
    spark: SparkSession,
    source: FileSource | JdbcSource,
    header_table: str = "form_header",
    detail_table: str = "form_detail",
) -> DataFrame:
    """Header joined to detail rows as the result of one statement run where the tables are stored.

    A database runs the portable ``FORM_JOIN_SQL``; on a file store Spark runs
    ``spark_form_join_sql`` over the files.
    """
    if isinstance(source, JdbcSource):
        return read_query(spark, source, FORM_JOIN_SQL.format(header=header_table, detail=detail_table))
    sql = spark_form_join_sql("{" + header_table + "}", "{" + detail_table + "}")
    return read_query(spark, source, sql, tables=(header_table, detail_table))


# Equivalent SQL (DuckDB dialect).

# The dictionary in display order.
ORDERED_DICTIONARY_SQL = """
SELECT * FROM form_dictionary ORDER BY DICTTYPE NULLS FIRST, SHOWORDER NULLS FIRST
"""

# The whole medication table.
MEDICATIONS_SQL = "SELECT * FROM medications"

# The form join, as the source database would run it.
FORM_JOIN_REFERENCE_SQL = FORM_JOIN_SQL.format(header="form_header", detail="form_detail")
