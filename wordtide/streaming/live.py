"""Live jobs on processing time: each trigger interval is one batch of input.

* ``relay keywords live``: every 3-second trigger is one batch; its records
  are gated with the marks left by the previous trigger.
* ``popular hashtags live``: every 2-second trigger adds one pane of tag
  counts; each trigger then reports the top tags over the panes of the last
  60 and 10 seconds.

Both keep their state as epoch-versioned tables, so a restart from the
checkpoint continues where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import hashtags as ht
from wordtide.operators import keywords as kw
from wordtide.operators.windows import top_k
from wordtide.plans import relay
from wordtide.session import scratch_path
from wordtide.sources.tables import read_table, spread
from wordtide.streaming.common import (committed_epochs, epoch_path, foreach_batch_query, read_epochs,
                                       state_before, stream_table, write_epoch)

RELAY_TRIGGER = "3 seconds"
TREND_TRIGGER = "2 seconds"
TREND_WINDOWS_S = (60, 10)


def _now_floor(seconds: int) -> dt.datetime:
    now = dt.datetime.now(dt.timezone.utc)
    epoch = int(now.timestamp()) // seconds * seconds
    return dt.datetime.fromtimestamp(epoch, dt.timezone.utc)


def merged_marks(previous: DataFrame | None, marks: DataFrame) -> DataFrame:
    """Board marks after a micro-batch: the larger of the old and the new."""
    new = marks.groupBy("source").agg(F.max("mark_after").alias("mark"), F.max("batch_id").alias("last_batch_id"))
    if previous is None:
        return new
    both = previous.select("source", "mark", "last_batch_id").unionByName(new)
    return both.groupBy("source").agg(F.max("mark").alias("mark"), F.max("last_batch_id").alias("last_batch_id"))


def start_relay_keywords_live(spark: SparkSession, records: DataFrame, boards: DataFrame,
                              noise: Sequence[str], stop_words, output_path: str, checkpoint: str,
                              interval_s: int = 3):
    """Gate each processing-time micro-batch of relay records as one batch."""
    kw_path, marks_path = f"{output_path}/keywords", f"{output_path}/marks"

    def process(batch: DataFrame, epoch_id: int) -> None:
        start = _now_floor(interval_s)
        prev = state_before(spark, marks_path, epoch_id)
        keywords, marks, _, _ = relay.relay_run(spread(batch), boards, noise, stop_words, start_marks=prev,
                                                batch_start=F.lit(start).cast("timestamp"))
        write_epoch(keywords, kw_path, epoch_id)
        write_epoch(merged_marks(prev, marks.withColumnRenamed("batch_start", "batch_id")
                                 .withColumn("batch_id", F.lit(epoch_id).cast("bigint"))), marks_path, epoch_id)

    return foreach_batch_query(records, process, checkpoint, {"processingTime": f"{interval_s} seconds"},
                               "relay_keywords_live")


def relay_keywords_live_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live relay job until the landed records are processed, then stop it."""
    base = scratch_path(spark, "relay-keywords-live")
    records = stream_table(spark, tables_dir, "relay_records")
    boards = read_table(spark, tables_dir, "boards")
    noise = kw.noise_list(read_table(spark, tables_dir, "noise_terms"))
    stop = read_table(spark, tables_dir, "stop_words")
    q = start_relay_keywords_live(spark, records, boards, noise, stop, f"{base}/out", f"{base}/checkpoint")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return read_epochs(spark, f"{base}/out/keywords").select(*relay.RELAY_KEYWORD_COLUMNS)


def start_popular_hashtags_live(spark: SparkSession, statuses: DataFrame, output_path: str, checkpoint: str,
                                slide_s: int = 2, windows_s: Sequence[int] = TREND_WINDOWS_S, k: int = 10):
    """Count each trigger's tags as one pane and report the top ``k`` per window length."""
    panes_path, report_path = f"{output_path}/panes", f"{output_path}/top"
    keep = max(windows_s) // slide_s

    def process(batch: DataFrame, epoch_id: int) -> None:
        pane = _now_floor(slide_s)
        counts = (ht.hashtag_occurrences(spread(batch)).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("pane_start", F.lit(pane).cast("timestamp")))
        write_epoch(counts, panes_path, epoch_id)
        recent = [e for e in committed_epochs(spark, panes_path) if e > epoch_id - keep]
        panes = spark.read.parquet(*[epoch_path(panes_path, e) for e in recent])
        end = pane + dt.timedelta(seconds=slide_s)
        parts = []
        for length in windows_s:
            start = end - dt.timedelta(seconds=length)
            win = (panes.where(F.col("pane_start") >= F.lit(start).cast("timestamp"))
                   .groupBy("tag").agg(F.sum("n").alias("n"))
                   .withColumn("window_seconds", F.lit(length))
                   .withColumn("window_start", F.lit(start).cast("timestamp"))
                   .withColumn("window_end", F.lit(end).cast("timestamp")))
            parts.append(top_k(win, ["window_seconds"], [F.col("n").desc(), F.col("tag").asc()], k))
        report = parts[0]
        for p in parts[1:]:
            report = report.unionByName(p)
        write_epoch(report.select("window_seconds", "window_start", "window_end", "rank", "tag", "n"),
                    report_path, epoch_id)

    return foreach_batch_query(statuses, process, checkpoint, {"processingTime": f"{slide_s} seconds"},
                               "popular_hashtags_live")


def popular_hashtags_live_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live trend job until the landed statuses are processed, then stop it."""
    base = scratch_path(spark, "popular-hashtags-live")
    statuses = stream_table(spark, tables_dir, "statuses")
    q = start_popular_hashtags_live(spark, statuses, f"{base}/out", f"{base}/checkpoint")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return read_epochs(spark, f"{base}/out/top")
