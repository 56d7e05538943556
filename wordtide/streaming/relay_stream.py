"""Relay keywords as a restartable stream, from landed records or from lines of text.

Each record or line belongs to a batch of its board: a span of arrival time, or the
poll cycle that its page came from.  A micro-batch may hold many batches, or a part of
one.  It leaves each board's last batch behind, with the mark from before it and its
largest id so far, and the next micro-batch goes on from there.  A batch that is
delivered again therefore adds no rows, and neither does a replay, which reads the same
marks and overwrites the same folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions import text as tx
from wordtide.functions.time import floor_to
from wordtide.operators import gate as gt
from wordtide.operators import keywords as kw
from wordtide.operators import listings as ls
from wordtide.plans.forum import attach_boards
from wordtide.plans.relay import BATCH_S, RELAY_KEYWORD_COLUMNS, relay_posts
from wordtide.session import list_folders_together, materialize, scratch_path
from wordtide.sources.tables import read_table, spread
from wordtide.streaming.common import (committed_epochs, epoch_path, foreach_batch_query, read_epochs, run_to_end,
                                       state_before, stream_table, write_epoch)
from wordtide.streaming.forum_stream import last_cycles

LINE_KEYWORD_COLUMNS = ["source", "batch_id", "post_id", "word"]


def write_relay_lines(values: DataFrame, folder: str) -> None:
    """Append tagged records (``batch_id``, ``value``) to ``folder`` as lines of UTF-8 text, in a folder per batch.

    Only LF ends a line.  Large batches are split over several files.
    """
    (values.select("batch_id", "value").hint("rebalance", "batch_id")
     .write.mode("append").partitionBy("batch_id").option("lineSep", "\n").text(folder))


def relay_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines under ``folder`` as a stream of ``value`` and ``batch_id``.  CR and tabs stay in their line."""
    list_folders_together(spark)
    return spark.readStream.schema("value string, batch_id bigint").option("lineSep", "\n").text(folder)


def rejected_records(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Records that no board accepts, or whose post can't be parsed, with a ``reason``."""
    unknown = F.lit(None).cast("string").alias("source")
    unrouted = (records.join(entries.select("value").distinct(), "value", "left_anti")
                .select("batch_id", unknown, F.when(F.col("value") == "", "empty").otherwise("unrouted").alias("reason"), "value"))
    reason = F.when(tx.post_id("id_text").isNull(), "bad_id").when(F.col("title").isNull(), "no_title")
    return unrouted.unionByName(entries.select("batch_id", "source", reason.alias("reason"), "value").where("reason IS NOT NULL"))


def start_relay_keywords_stream(spark: SparkSession, records: DataFrame, boards: DataFrame, noise: Sequence[str], stop_words,
                                output_path: str, checkpoint: str, batch: Column | str | None = None, batch_s: int = BATCH_S,
                                trigger: dict | None = None) -> StreamingQuery:
    """Start the keyword stream over tagged ``records`` (``value``).

    ``batch`` orders the batches of a board; by default they are spans of ``batch_s``
    seconds of ``received_at``.  Under ``output_path`` each micro-batch writes
    ``keywords``, ``rejects`` with their reason, and ``marks``: the largest id per
    board, with what the next micro-batch needs.
    """
    key = floor_to("received_at", batch_s) if batch is None else F.col(batch) if isinstance(batch, str) else batch
    kw_path, marks_path = f"{output_path}/keywords", f"{output_path}/marks"

    def process(arrived: DataFrame, epoch_id: int) -> None:
        lines = spread(arrived).persist()
        entries = ls.relay_entries(lines, boards).persist()  # posts and rejects come from the same parse
        try:
            posts = materialize(kw.with_word_count(relay_posts(entries).select("batch_id", "source", "post_id", "title")), "relay-posts")
            write_epoch(rejected_records(lines, entries), f"{output_path}/rejects", epoch_id)
        finally:
            entries.unpersist()
            lines.unpersist()
        prev, start, begun, since = state_before(spark, marks_path, epoch_id), None, None, None
        if prev is not None:
            start = prev.select("source", F.col("mark_before").alias("mark"))
            begun = prev.select("source", F.col("last_batch_id").alias("batch_id"), "batch_max")
            since = posts.join(prev, (posts.source == prev.source) & (posts.batch_id == prev.last_batch_id)).agg(F.min("first_epoch")).first()[0]
        passing, marks = gt.gate(posts, "batch_id", None, start, begun)
        words = kw.drop_stop_words(kw.explode_words(passing.where("n_words > 0"), noise), stop_words)
        keywords = words.groupBy("source", "post_id", "word").agg(F.min("batch_id").alias("batch_id")).select(*LINE_KEYWORD_COLUMNS)
        if since is not None:  # the rest of a batch, or the same once more
            given = [epoch_path(kw_path, e) for e in committed_epochs(spark, kw_path) if since <= e < epoch_id]
            keywords = keywords.join(spark.read.parquet(*given), ["source", "post_id", "word"], "left_anti")
        write_epoch(keywords, kw_path, epoch_id)
        write_epoch(last_cycles(marks, prev, epoch_id), marks_path, epoch_id)

    return foreach_batch_query(records.select("value", key.alias("batch_id")), process, checkpoint, trigger, "relay_keywords")


def _lists(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], DataFrame]:
    return (read_table(spark, tables_dir, "boards"), kw.noise_list(read_table(spark, tables_dir, "noise_terms")),
            read_table(spark, tables_dir, "stop_words"))


def relay_keywords_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords of the landed relay records, in batches of 3 seconds of arrival, run as a stream to its end."""
    base = scratch_path(spark, "relay-keywords-stream")
    # a landed table's files need not be in the order of arrival, so they are taken together
    records = stream_table(spark, tables_dir, "relay_records")
    run_to_end(start_relay_keywords_stream(spark, records, *_lists(spark, tables_dir), f"{base}/out", f"{base}/checkpoint"))
    return read_epochs(spark, f"{base}/out/keywords").withColumnRenamed("batch_id", "batch_start").select(*RELAY_KEYWORD_COLUMNS)


def relay_text_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages to keywords by way of text: tagged lines are written, and read back as a stream.

    The text is how a page reader on one side hands posts to the keyword job on the
    other.  Each poll cycle is a batch.
    """
    base, boards = scratch_path(spark, "relay-text"), read_table(spark, tables_dir, "boards")
    entries = ls.page_entries(attach_boards(read_table(spark, tables_dir, "page_snapshots"), boards))
    write_relay_lines(ls.relay_values(entries, "batch_id"), f"{base}/lines")
    run_to_end(start_relay_keywords_stream(spark, relay_lines(spark, f"{base}/lines"), *_lists(spark, tables_dir),
                                           f"{base}/out", f"{base}/checkpoint", "batch_id"))
    return read_epochs(spark, f"{base}/out/keywords").select(*LINE_KEYWORD_COLUMNS)
