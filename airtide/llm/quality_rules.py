"""Quality rules per document, and a verdict per host from how often its documents fail them.

A host's failure rate is shrunk towards the rate of all hosts by a beta prior
that is fitted to the hosts themselves: a host with few documents is judged
mostly by the prior, one with many by its own record.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.llm.common import join_on, text_of, unused, written

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURES = 0.7

MEASURES = {
    "n_words": "words", "word_chars": "characters in words", "n_symbols": f"characters of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a window of three words that occurs more than once",
}


def measure(text: str) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES`` for one text."""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows) if len(set(windows)) < len(windows) else {}
    repeated, covered = 0, 0
    for at, window in enumerate(windows if counts else ()):
        if counts[window] > 1:
            repeated += at + 3 - max(at, covered)
            covered = at + 3
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def measured(text: Column) -> Column:
    """A struct of ``MEASURES``."""

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES), dtype="int64")

    return of_texts(text)


def _failed(m: Column) -> Column:
    """Too short, or mostly repeated phrases."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def host_verdicts(failures: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``host, failure_rate, trusted`` from a table of ``host, n, failed`` (documents, and those that fail).

    The beta prior has the mean and the spread of the hosts' rates: method of
    moments, with the noise of small hosts taken off the spread.
    """
    rate, n = F.col("failed") / F.col("n"), F.col("n")
    total = failures.agg((F.sum("failed") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread"),
                         F.avg(1 / n).alias("noise")).first()
    mean = total["mean"] or 0.0
    noise = mean * (1 - mean)
    between = max((total["spread"] or 0.0) - noise * (total["noise"] or 0.0), 1e-6)
    strength = max(noise / between - 1, 1.0)
    shrunk = (F.col("failed") + strength * mean) / (n + strength)
    return failures.select("host", shrunk.alias("failure_rate"), (shrunk <= max_failures).alias("trusted"))


def judge(docs: DataFrame, host: str = "source", max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``docs`` with a struct column ``quality``: ``MEASURES``, ``base_failed``, ``failure_rate``, ``kept``.

    A document is kept if it passes the rules itself and its host is trusted.
    NULL text counts as empty, which fails; documents without a host form a
    host of their own.  Repeated rows count and return as often as they occur.
    An existing column ``quality`` is replaced.
    """
    docs = docs.drop("quality")
    m = docs.select(F.col(host).alias("host"), measured(text_of("text")).alias("m"))
    failures = written(m.groupBy("host").agg(F.count("*").alias("n"), F.sum(_failed(F.col("m")).cast("long"))
                                             .alias("failed")), "host-failures")
    own, verdict, trusted = (unused(docs, c) for c in ("_measures", "_failure_rate", "_trusted"))
    verdicts = host_verdicts(failures, max_failures).toDF(host, verdict, trusted)
    joined = join_on(docs.withColumn(own, measured(text_of("text"))), verdicts, [host])
    values = F.col(own)
    quality = F.struct(*[values[name].alias(name) for name in MEASURES], _failed(values).alias("base_failed"),
                       F.col(verdict).alias("failure_rate"), (~_failed(values) & F.col(trusted)).alias("kept"))
    return joined.select(*docs.columns, quality.alias("quality"))


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with the columns of ``docs``."""
    return judge(docs, host).where("quality.kept").select(*docs.columns)
