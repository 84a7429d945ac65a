"""The model catalog: versioned entries with metrics, features, medians and saved model files.

The catalog is an append-only Parquet table.  A new version of a name is
``1 +`` the largest existing version of that name.  Fitted models are saved as
rows of parameters, whatever their family, so that serving reads them all alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtide.schemas import MODEL_CATALOG, MODEL_PARAMETERS

CATALOG_SCHEMA = T.StructType(list(MODEL_CATALOG.fields) + [T.StructField("model_path", T.StringType())])


def type_code(model_type: Column) -> Column:
    """0 for ridge, 1 for boosted trees (xgboost or other boosting), -1 for anything else."""
    t = F.lower(model_type)
    return F.when(t == "ridge", F.lit(0)).when((t == "xgboost") | t.contains("boost") | t.contains("gbt"),
                                              F.lit(1)).otherwise(F.lit(-1))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def start_catalog(landed: DataFrame, path: str) -> None:
    """Create a catalog table holding the landed entries (without model files)."""
    landed.dropDuplicates(["name", "version"]).withColumn("model_path", F.lit(None).cast("string")).select(
        *CATALOG_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(path)


def add_versions(spark: SparkSession, path: str, entries: list[tuple], parameters: list[tuple], model_path: str) -> None:
    """Store numbered versions: first their fitted parameters, under ``model_path``, then their catalog entries."""
    spark.createDataFrame(parameters, MODEL_PARAMETERS).write.mode("errorifexists").parquet(model_path)
    spark.createDataFrame([(*e, model_path) for e in entries], CATALOG_SCHEMA).write.mode("append").parquet(path)


def parameters_of(entries: DataFrame, landed: DataFrame) -> DataFrame:
    """The parameters of a few catalog entries: from their ``model_path``, or from the ``landed`` ones if they have none."""
    spark = entries.sparkSession
    own = entries.select("name", "version", "model_path")
    found = landed.join(own.where("model_path IS NULL"), ["name", "version"], "left_semi")
    paths = sorted({r[0] for r in own.where("model_path IS NOT NULL").select("model_path").collect()})
    return found.unionByName(spark.read.schema(MODEL_PARAMETERS).parquet(*paths)) if paths else found


def registered_now(catalog: DataFrame) -> dt.datetime:
    """A registration time that needs no clock: one second after the newest catalog entry."""
    newest = catalog.agg(F.max("registered_at")).first()[0]
    return (newest or dt.datetime(1970, 1, 1)) + dt.timedelta(seconds=1)
