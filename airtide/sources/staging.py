"""Stage tables: writing an intermediate result once so that later steps read it back.

Steps that read their input twice (per-series positions count rows in one
pass and number them in another) would otherwise recompute the whole
upstream plan for each read.  A stage table also cuts the lineage, so a lost
executor recomputes from the stored files instead of from the raw export.
The files live under the shared checkpoint folder, never on a machine-local
path, and the read-back is column-pruned Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtide.session import work_path


STAGE_CONF = "airtide.stageIntermediates"


def stage(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and return the table read back.

    The session setting ``airtide.stageIntermediates=false`` keeps the plan
    lazy instead (for small interactive runs, at the price of recomputation).
    """
    spark = df.sparkSession
    if spark.conf.get(STAGE_CONF, "true").lower() == "false":
        return df
    path = work_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
