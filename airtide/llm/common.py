"""Words, match positions and written tables, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.session import work_path

# A word is a run of characters other than blank, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"

SPAN = "struct<start:int,end:int,value:string>"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_of(column: str | Column) -> Column:
    """The column as text, NULL as empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, key, text``: a document is known by its id and a hash of its text, as ids may repeat."""
    return docs.select("doc_id", text_key().alias("key"), text_of("text").alias("text"))


def text_key() -> Column:
    return F.xxhash64(text_of("text"))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    The stored files cut the lineage, so a lost executor costs a re-read, and
    they give the planner the table's true size for later joins.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on equal ``keys``, where NULL equals NULL; the result has each key once."""
    renamed = {k: unused(left, f"_other_{k}") for k in keys}
    condition = F.lit(True)
    for key, other in renamed.items():
        condition &= F.col(key).eqNullSafe(F.col(other))
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(*renamed.values())


def with_matches(df: DataFrame, text: Column, patterns: dict[str, str | Column]) -> DataFrame:
    """Add, per entry of ``patterns``, the array of that pattern's matches in ``text``.

    Matches are leftmost and do not overlap; positions count code points and
    the end is exclusive.  SQL returns matches without positions, so these
    follow from the lengths of the matches and of the gaps between them.
    """
    as_column = {k: F.lit(p) if isinstance(p, str) else p for k, p in patterns.items()}
    df = df.withColumns({k: F.regexp_extract_all(text, p, F.lit(0)) for k, p in as_column.items()})
    return df.withColumns({
        k: F.when(F.size(k) > 0, _placed(F.split(text, p, -1), F.col(k)))
            .otherwise(F.array().cast(f"array<{SPAN}>")) for k, p in as_column.items()})


def _placed(gaps: Column, values: Column) -> Column:
    pieces = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values,
                        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.length(piece["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["found"], span).alias("found"))

    return F.aggregate(pieces, start, add, lambda done: done["found"])


def listed(spans: Column) -> Column:
    """Spans with a ``kind`` as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(spans: str | Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                 s["end"].alias("end"), s["value"].alias("value")))


def counts(spans: Column, kinds: Iterable[str]) -> dict[str, Column]:
    """The number of spans of each kind, as ``n_<kind>``."""
    kinds_found = F.transform(spans, lambda s: s["kind"])
    return {f"n_{kind}": (F.size(spans) - F.size(F.array_remove(kinds_found, kind))).cast("long") for kind in kinds}
