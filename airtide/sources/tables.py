"""Reading the landed tables with explicit schemas.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Reading with a declared schema (never inference) keeps every job's
plan stable and lets Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airtide.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name, with its declared schema.

    All times in these tables are UTC instants and every calendar feature and
    date partition is defined in UTC, so the session time zone is set to UTC
    when it is not already.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
