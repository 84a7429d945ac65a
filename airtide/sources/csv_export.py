"""Exporting readings as header CSV files and reading them back losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# ISO-8601 with microseconds and an explicit offset, so the text names one instant.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV files: ISO-8601 times with offset, NULL as an empty field.

    Floats are written in their shortest round-trip text, so reading them
    back as float gives the same values.
    """
    (df.write.mode("errorifexists").option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .option("nullValue", "").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files with an explicit schema (no inference)."""
    return (spark.read.schema(schema).option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("nullValue", "").option("mode", "FAILFAST").csv(path))
