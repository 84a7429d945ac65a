"""From crawled documents to a training mixture, stage by stage.

Each stage is a function of (spark, docs, data_dir).  Its result is written as
Parquet before the next stage reads it, so a stage can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm import decontaminate, mixing, personal_data, quality_rules, simhash_dedup
from airtide.llm.common import read, written


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of hosts that mostly do."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and what reveals it, by marks."""
    return _counted(personal_data.sanitised(docs))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return _counted(mixing.mixture(docs))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", private_data),
    ("source mixture", mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents`` of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
