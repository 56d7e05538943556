"""Status deduplication and hashtag extraction.

Statuses may be landed more than once (redelivery); copies share the
``status_id``.  Deduplication happens on hashtag occurrences rather than on
whole statuses wherever possible, so the shuffle moves short tags instead of
long texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import text as tx
from wordtide.functions.time import bucket_index, floor_to, seconds_between


def dedup_statuses(statuses: DataFrame) -> DataFrame:
    """One row per ``status_id``, carrying its earliest ``received_at``.

    Copies of a status carry the same content, so the remaining columns are
    taken from the earliest copy.
    """
    cols = [c for c in statuses.columns if c not in ("status_id", "received_at")]
    first = F.min_by(F.struct(*cols), F.col("received_at"))
    return (statuses.groupBy("status_id")
            .agg(F.min("received_at").alias("received_at"), first.alias("_first"))
            .select("status_id", "received_at", *[F.col(f"_first.{c}").alias(c) for c in cols]))


def tags_of(text: Column | str) -> Column:
    """The hashtag tokens of a text, in order (null for null text)."""
    return F.filter(tx.tokens(text), lambda t: tx.is_hashtag(t))


def tag_count(text: Column | str) -> Column:
    """Number of hashtag tokens in a text (0 for null text)."""
    return F.coalesce(F.size(tags_of(text)), F.lit(0)).cast("int")


def raw_occurrences(statuses: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Hashtag occurrences of every landed row, copies included.

    Columns: ``status_id, pos, tag, created_at, received_at`` plus ``extra``.
    """
    keep = ["status_id", "created_at", "received_at", *extra]
    return (statuses
            .where(F.col("text").contains("#"))
            .select(*keep, F.posexplode(tx.tokens("text")).alias("pos", "tag"))
            .where(tx.is_hashtag("tag")))


def hashtag_occurrences(statuses: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per hashtag occurrence of the deduplicated statuses.

    ``pos`` is the token position among all U+0020-separated tokens; the tag
    is kept exactly.  ``received_at`` is the status's earliest landing time.
    Deduplicates on ``(status_id, pos)``: only tag tokens are shuffled.
    Copies of a status are equal, so the tag and the carried columns are
    grouping keys too; that keeps the aggregation a hash aggregation (string
    values cannot sit in its buffers) with a map-side partial step.
    """
    occ = raw_occurrences(statuses, extra)
    return (occ.groupBy("status_id", "pos", "tag", "created_at", *extra)
            .agg(F.min("received_at").alias("received_at"))
            .select("status_id", "pos", "created_at", "tag", "received_at", *extra))


def occurrence_counts_by_pane(occurrences: DataFrame, pane_seconds: int,
                              time_col: str = "created_at") -> DataFrame:
    """Occurrence count per ``(pane_start, tag)`` for epoch-aligned panes."""
    return (occurrences
            .groupBy(floor_to(time_col, pane_seconds).alias("pane_start"), "tag")
            .agg(F.count(F.lit(1)).alias("n")))


def term_mentions(statuses: DataFrame, terms: DataFrame | Sequence[str], *keep: str) -> DataFrame:
    """The columns to ``keep`` and the ``term``, for each watch term that a row's text mentions.

    Tokens are joined with the terms, so there may be any number of these.  ``terms``
    are normalised, as a list or as a table with a ``term`` column.
    """
    if not isinstance(terms, DataFrame):
        terms = statuses.sparkSession.createDataFrame([(t,) for t in sorted(set(terms))], "term string")
    forms = F.array_distinct(F.transform(tx.tokens("text"), lambda t: tx.token_match_form(t)))
    return statuses.select(*keep, F.explode(forms).alias("term")).join(terms.select("term"), "term", "left_semi")


def _no_terms(terms: DataFrame | Sequence[str]) -> bool:
    return terms.isEmpty() if isinstance(terms, DataFrame) else not terms


def tracked_rows(statuses: DataFrame, terms: DataFrame | Sequence[str]) -> DataFrame:
    """Landed rows that mention a watch term, once for each such term; no terms keep every row.

    Copies of a status are equal and are removed later, so filtering rows first keeps
    exactly the copies of matching statuses and shuffles nothing.
    """
    return statuses if _no_terms(terms) else term_mentions(statuses, terms, *statuses.columns).select(*statuses.columns)


def tracked_status_ids(statuses: DataFrame, terms: DataFrame | Sequence[str]) -> DataFrame:
    """Deduplicated statuses that mention a watch term, with ``n_terms``; no terms keep every status, with 0.

    Only ids and terms are shuffled.
    """
    if _no_terms(terms):
        return statuses.select("status_id", "created_at").distinct().withColumn("n_terms", F.lit(0))
    return (term_mentions(statuses, terms, "status_id", "created_at").distinct()
            .groupBy("status_id", "created_at").agg(F.count(F.lit(1)).cast("int").alias("n_terms")))


def active_terms(watch_terms: DataFrame) -> DataFrame:
    """Normalised active watch terms, as the column ``term``."""
    return watch_terms.where(F.col("active")).select(tx.normalise_term("term").alias("term")).where("term IS NOT NULL").distinct()


def statuses_delay(statuses: DataFrame) -> DataFrame:
    """Deduplicated statuses with ``delay_s`` (whole seconds) and ``n_tags``."""
    d = dedup_statuses(statuses.select("status_id", "created_at", "received_at", "text"))
    return d.select("status_id", "created_at", "received_at",
                    seconds_between("received_at", "created_at").alias("delay_s"),
                    tag_count("text").alias("n_tags"))


def arrival_batch(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned arrival batch of ``seconds`` holding ``ts``."""
    return floor_to(ts, seconds)


__all__ = [
    "active_terms", "arrival_batch", "bucket_index", "dedup_statuses", "hashtag_occurrences",
    "occurrence_counts_by_pane", "raw_occurrences", "statuses_delay", "tag_count", "tags_of",
    "term_mentions", "tracked_rows", "tracked_status_ids",
]
