"""Per-board high-water marks and the new-post gate.

A post passes when its id exceeds every id that had words in earlier
batches of the same board.  The mark therefore depends only on one maximum
per (board, batch): the running maximum is a window over that small
aggregate, never over raw tokens, and the marks are joined back to the post
records behind an explicit size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest mark table (one row per board batch) that is broadcast to the
# records; above it the join is a regular shuffle join.
MAX_BROADCAST_MARK_ROWS = 2_000_000


def batch_maxima(records: DataFrame, batch_col: str, batches: DataFrame | None = None) -> DataFrame:
    """Largest post id with at least one word per ``(source, batch)``.

    ``records`` need ``source, <batch_col>, post_id, n_words``.  ``batches``
    (``source, <batch_col>``) adds batches that hold no records, whose
    ``batch_max`` is null.
    """
    agg = (records.groupBy("source", batch_col)
           .agg(F.max(F.when(F.col("n_words") > 0, F.col("post_id"))).alias("batch_max")))
    if batches is not None:
        agg = batches.select("source", batch_col).distinct().join(agg, ["source", batch_col], "left")
    return agg


def running_marks(maxima: DataFrame, batch_col: str, start_marks: DataFrame | None = None) -> DataFrame:
    """Add ``mark_before`` and ``mark_after`` to per-batch maxima.

    ``mark_before`` is the largest ``batch_max`` of earlier batches of the
    board (or its start mark, 0 by default); the window runs over one row per
    board batch.
    """
    w = Window.partitionBy("source").orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.max("batch_max").over(w), F.lit(0)).cast("bigint")
    out = maxima.withColumn("mark_before", before)
    if start_marks is not None:
        out = (out.join(F.broadcast(start_marks.select("source", F.col("mark").alias("_start"))), "source", "left")
               .withColumn("mark_before", F.greatest("mark_before", F.coalesce("_start", F.lit(0))))
               .drop("_start"))
    return out.withColumn("mark_after", F.greatest("mark_before", F.coalesce("batch_max", F.lit(0))).cast("bigint"))


def join_marks(records: DataFrame, marks: DataFrame, batch_col: str,
               max_broadcast_rows: int = MAX_BROADCAST_MARK_ROWS) -> DataFrame:
    """Attach ``mark_before`` to every record of its board batch.

    The mark table has one row per board batch.  It is broadcast only after
    counting it; a larger table goes through a shuffle join.
    """
    small = marks.select("source", batch_col, "mark_before")
    if small.count() <= max_broadcast_rows:
        small = F.broadcast(small)
    return records.join(small, ["source", batch_col], "inner")


def gate(records: DataFrame, batch_col: str, batches: DataFrame | None = None,
         start_marks: DataFrame | None = None,
         open_batches: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Records of posts above their board's mark, and the per-batch mark table.

    ``open_batches`` (``source, <batch_col>, batch_max``) are batches that an
    earlier run has seen in part; their maxima count as if they were here.

    Returns ``(passing_records, marks)``; ``marks`` has ``source, <batch_col>,
    batch_max, mark_before, mark_after``.
    """

    def running(with_batches: DataFrame | None) -> DataFrame:
        maxima = batch_maxima(records, batch_col, with_batches)
        if open_batches is not None:
            maxima = (maxima.unionByName(open_batches.select("source", batch_col, "batch_max"))
                      .groupBy("source", batch_col).agg(F.max("batch_max").alias("batch_max")))
        return running_marks(maxima, batch_col, start_marks)

    # batches without records change no mark, so only who asks for the mark table has to list them
    joined = join_marks(records, running(None), batch_col)
    return joined.where(F.col("post_id") > F.col("mark_before")), running(batches)
