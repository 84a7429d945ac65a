"""Jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``pages`` of a data folder.

Each applies one operator to its whole table with production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm import (decontaminate, html_text, mixing, personal_data, phrases, quality_rules, secret_scan,
                         simhash_dedup, token_files, toxicity, url_reputation, warc, whitening)
from airtide.llm.common import read
from airtide.session import work_path


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(read(spark, data_dir, "documents"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and long hex strings in every document, scanned into a new ledger."""
    found = secret_scan.scan(read(spark, data_dir, "documents"), work_path(spark, "secret-ledger"))
    return found.select("doc_id", *[c.alias(k) for k, c in secret_scan.summary(F.col("findings")).items()])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that occur in documents."""
    return decontaminate.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers in every document, and the terms that reveal them."""
    columns = personal_data.summary(F.col("identifiers"), F.col("terms"))
    return personal_data.find(read(spark, data_dir, "documents")).select(
        "doc_id", *[c.alias(k) for k, c in columns.items()])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure the scores."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    score = toxicity.score(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page: by rule, else by the reputation of its host."""
    return url_reputation.judge(read(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract(read(spark, data_dir, "pages")).select("page_id", "text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as the records of a new web archive have it, read back from the files."""
    archive = warc.write(read(spark, data_dir, "pages"), work_path(spark, "warc"))
    return warc.read(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    sizes = mixing.sized(read(spark, data_dir, "documents")).select("doc_id", "source", "size")
    return mixing.mix(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    judged = quality_rules.judge(read(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", "quality.*")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the strongest components, one row each."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", whitening.quantised(F.col("embedding")).alias("x"))
    each = F.posexplode(F.arrays_zip("whitened", "explained"))
    return whitening.whiten(vectors).select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Every document's place and checksum in new token files; ``tokenizer`` defaults to one in ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = token_files.write(read(spark, data_dir, "documents"), work_path(spark, "tokens"), tokenizer, end_id)
    return token_files.read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each language that belong together."""
    return phrases.collocations(read(spark, data_dir, "documents"))
