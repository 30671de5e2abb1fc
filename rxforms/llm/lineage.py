"""Cut the lineage of tables that are computed in steps or rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxforms.plans.workspace import new_location


def settled(table: DataFrame) -> DataFrame:
    """The table, written below the shared checkpoint folder and read back.

    Lost executors then cost no more than the step at hand. Unlike a
    checkpoint, a written table has its true size, so the planner's estimates
    do not multiply from round to round and small tables are broadcast. The
    files stay until the checkpoint folder is cleaned.
    """
    location = new_location(table.sparkSession, "step")
    table.write.parquet(location)
    return table.sparkSession.read.schema(table.schema).parquet(location)
