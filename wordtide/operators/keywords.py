"""Titles to cleaned keywords: split, delete noise, drop stop words, deduplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions import text as tx


def noise_list(noise_terms: DataFrame) -> list[str]:
    """Noise terms in ``seq`` order (a small configuration table)."""
    return [r.term for r in noise_terms.orderBy("seq").select("term").collect() if r.term]


def with_word_count(records: DataFrame) -> DataFrame:
    """Add ``n_words``, the number of words the title splits into."""
    return records.withColumn("n_words", F.size(tx.split_words("title")))


def explode_words(records: DataFrame, noise: Sequence[str]) -> DataFrame:
    """One row per word position: ``pos`` and the cleaned ``word``.

    The noise is deleted from the title's words before they become rows.  A
    term with a space in it can match no word.
    """
    terms = [t for t in noise if tx.SPACE not in t]
    words = F.transform(tx.split_words("title"), lambda w: tx.strip_terms(w, terms))
    return (records.select("*", F.posexplode(words).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("int")))


def drop_stop_words(df: DataFrame, stop_words: DataFrame | Sequence[str], col: str = "word") -> DataFrame:
    """Drop empty words, ``,``, ``.`` and exact stop-list matches.

    A list of words is a membership test inside generated code; a table is an
    anti join whose strategy the optimizer picks from its size.
    """
    base = df.where(~F.col(col).isin(tx.ALWAYS_DROPPED))
    if not isinstance(stop_words, DataFrame):
        words = sorted({w for w in stop_words if w is not None})
        return base.where(~F.col(col).isin(words)) if words else base
    stop = stop_words.select(F.col("word").alias("_stop")).distinct()
    return base.join(stop, F.col(col) == F.col("_stop"), "left_anti")
