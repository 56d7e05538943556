"""Relay keywords: tagged title records, batched by arrival time, gated per board.

Records are routed to boards by an equi-join on candidate tags (see
``listings.relay_tag_candidates``), parsed by the board's layout, grouped
into 3-second arrival batches and passed through the same id gate as pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions import text as tx
from wordtide.functions.time import floor_to, millis_between
from wordtide.operators import gate as gt
from wordtide.operators import keywords as kw
from wordtide.operators import listings as ls
from wordtide.plans.forum import board_marks, keyword_documents
from wordtide.session import materialize
from wordtide.sinks.documents import write_documents
from wordtide.sources.tables import read_table

BATCH_S = 3
REDELIVERY_S = 5
RELAY_KEYWORD_COLUMNS = ["source", "batch_start", "post_id", "word"]


def routed_entries(records: DataFrame, boards: DataFrame, batch_s: int = BATCH_S,
                   batch_start: Column | None = None) -> DataFrame:
    """Records routed to boards and parsed, with their arrival ``batch_start``.

    ``batch_start`` overrides the arrival bucket, e.g. with the processing
    time of a live micro-batch.
    """
    start = floor_to("received_at", batch_s) if batch_start is None else batch_start
    return ls.relay_entries(records, boards).withColumn("batch_start", start)


def relay_posts(entries: DataFrame) -> DataFrame:
    """Routed entries that yield a post (valid id and a title field)."""
    pid = tx.post_id("id_text")
    return entries.where(pid.isNotNull() & F.col("title").isNotNull()).withColumn("post_id", pid)


def relay_run(records: DataFrame, boards: DataFrame, noise: Sequence[str], stop_words,
              batch_s: int = BATCH_S, start_marks: DataFrame | None = None,
              batch_start: Column | None = None):
    """Relay keywords, marks and per-batch frames for one run over ``records``.

    Returns ``(keywords, marks, posts, entries)``; ``keywords`` has
    ``source, batch_start, post_id, word``.
    """
    entries = routed_entries(records, boards, batch_s, batch_start)
    posts = materialize(kw.with_word_count(relay_posts(entries).select(
        "record_id", "received_at", "batch_start", "source", "post_id", "title")))
    passing, marks = gt.gate(posts, "batch_start", None, start_marks)
    tokens = kw.explode_words(passing.where(F.col("n_words") > 0), noise)
    kept = kw.drop_stop_words(tokens, stop_words)
    keywords = (kept.groupBy("source", "post_id", "word").agg(F.min("batch_start").alias("batch_start"))
                .select(*RELAY_KEYWORD_COLUMNS))
    return keywords, marks, posts, entries


def _inputs(spark: SparkSession, tables_dir: str):
    records = read_table(spark, tables_dir, "relay_records")
    boards = read_table(spark, tables_dir, "boards")
    noise = kw.noise_list(read_table(spark, tables_dir, "noise_terms"))
    stop = read_table(spark, tables_dir, "stop_words")
    return records, boards, noise, stop


def relay_boards(boards: DataFrame) -> DataFrame:
    """Boards whose data arrives on the relay (the boards a relay run keeps marks for)."""
    return boards.where(F.col("channel") == "relay")


def resumed_run(records: DataFrame, boards: DataFrame, saved_marks: DataFrame, noise, stop,
                batch_s: int = BATCH_S):
    """Relay run resumed from saved per-board marks (``source, mark, saved_at``)."""
    entries = routed_entries(records, boards, batch_s)
    saved = F.broadcast(saved_marks.select("source", "saved_at"))
    entries = (entries.join(saved, "source", "left")
               .where(F.col("saved_at").isNull() | (F.col("received_at") >= F.col("saved_at")))
               .drop("saved_at"))
    posts = materialize(kw.with_word_count(relay_posts(entries).select(
        "record_id", "received_at", "batch_start", "source", "post_id", "title")))
    passing, marks = gt.gate(posts, "batch_start", None, saved_marks.select("source", "mark"))
    tokens = kw.explode_words(passing.where(F.col("n_words") > 0), noise)
    kept = kw.drop_stop_words(tokens, stop)
    keywords = (kept.groupBy("source", "post_id", "word").agg(F.min("batch_start").alias("batch_start"))
                .select(*RELAY_KEYWORD_COLUMNS))
    return keywords, marks


def resumed_board_marks(marks: DataFrame, boards: DataFrame, saved_marks: DataFrame) -> DataFrame:
    """Marks after a resumed run: the saved mark for boards that saw no batch."""
    out = board_marks(marks.withColumnRenamed("batch_start", "batch_id"), boards)
    saved = saved_marks.select("source", F.col("mark").alias("_saved"))
    return (out.join(saved, "source", "left")
            .select("source", F.greatest("mark", F.coalesce("_saved", F.lit(0))).alias("mark"),
                    F.col("last_batch_id").alias("last_batch_start")))


def run_relay_keywords(spark: SparkSession, tables_dir: str, output_path: str,
                       saved_marks_path: str | None = None) -> DataFrame:
    """Batch job: relay records to keywords, rejects and marks under ``output_path``.

    With ``saved_marks_path`` the run resumes from marks a stopped run wrote.
    """
    records, boards, noise, stop = _inputs(spark, tables_dir)
    rb = relay_boards(boards)
    if saved_marks_path:
        saved = spark.read.parquet(saved_marks_path)
        keywords, marks = resumed_run(records, boards, saved, noise, stop)
        new_marks = resumed_board_marks(marks, rb, saved)
    else:
        keywords, marks, _, _ = relay_run(records, boards, noise, stop)
        new_marks = board_marks(marks.withColumnRenamed("batch_start", "batch_id"), rb)
    keywords.write.mode("overwrite").parquet(f"{output_path}/keywords")
    relay_rejects(records, boards).write.mode("overwrite").parquet(f"{output_path}/rejects")
    # records up to the last one are done; a run that starts from these marks goes on behind it
    done = records.agg((F.max("received_at") + F.expr("INTERVAL '0.000001' SECOND")).alias("saved_at"))
    new_marks.select("source", "mark").join(F.broadcast(done)).write.mode("overwrite").parquet(f"{output_path}/marks")
    return spark.read.parquet(f"{output_path}/keywords")


def relay_rejects(records: DataFrame, boards: DataFrame) -> DataFrame:
    """Records no board accepts, or whose post cannot be parsed, with a reason."""
    null_str = F.lit(None).cast("string")
    empty = records.where(F.col("value") == "").select(
        "record_id", null_str.alias("source"), F.lit("empty").alias("reason"), "value")
    entries = ls.relay_entries(records, boards)
    unrouted = (records.where(F.col("value") != "")
                .join(entries.select("record_id"), "record_id", "left_anti")
                .select("record_id", null_str.alias("source"), F.lit("unrouted").alias("reason"), "value"))
    reason = (F.when(tx.post_id("id_text").isNull(), "bad_id")
              .when(F.col("title").isNull(), "no_title"))
    bad = (entries.select("record_id", "source", reason.alias("reason"), "value")
           .where(F.col("reason").isNotNull()))
    return empty.unionByName(unrouted).unionByName(bad)


# ---------------------------------------------------------------- queries

def relay_post_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, boards, _, _ = _inputs(spark, tables_dir)
    entries = ls.relay_entries(records, boards)
    return relay_posts(entries).select("record_id", "received_at", "source", "post_id", "title")


def relay_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, boards, _, _ = _inputs(spark, tables_dir)
    return relay_rejects(records, boards)


def relay_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, boards, noise, stop = _inputs(spark, tables_dir)
    return relay_run(records, boards, noise, stop)[0]


def relay_keywords_restart_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, boards, noise, stop = _inputs(spark, tables_dir)
    saved = read_table(spark, tables_dir, "keyword_marks")
    return resumed_run(records, boards, saved, noise, stop)[0]


def relay_keyword_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    kws = relay_keywords_query(spark, tables_dir)
    return keyword_documents(spark, kws, "batch_start").select("doc_id", "source", "post_id", "word", "body")


def write_relay_documents(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Deliver relay keyword documents as JSON lines (overwrite: one per id)."""
    docs = relay_keyword_documents_query(spark, tables_dir)
    write_documents(docs, output_path)
    return docs


def relay_batch_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, boards, noise, stop = _inputs(spark, tables_dir)
    keywords, marks, posts, entries = relay_run(records, boards, noise, stop)
    key = ["batch_start", "source"]
    routed = entries.groupBy(*key).agg(F.count(F.lit(1)).alias("n_records"))
    n_posts = posts.groupBy(*key).agg(F.count(F.lit(1)).alias("n_posts"))
    passed = (posts.where(F.col("n_words") > 0).join(marks.select("source", "batch_start", "mark_before"), key)
              .where(F.col("post_id") > F.col("mark_before"))
              .groupBy(*key).agg(F.count_distinct("post_id").alias("n_passed")))
    n_kw = keywords.groupBy(*key).agg(F.count(F.lit(1)).alias("n_keywords"))
    # Batches with routed records but no parsed post keep the mark of the batch before.
    w = Window.partitionBy("source").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)
    base = (routed.join(marks.select("source", "batch_start", "mark_after"), key, "left")
            .withColumn("mark_after", F.coalesce(F.max("mark_after").over(w), F.lit(0)).cast("bigint")))
    out = base
    for part in (n_posts, passed, n_kw):
        out = out.join(part, key, "left")
    return out.select("batch_start", "source", "n_records",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_posts", "n_passed", "n_keywords")],
                      "mark_after")


def relay_redeliveries_query(spark: SparkSession, tables_dir: str, within_s: int = REDELIVERY_S) -> DataFrame:
    return redeliveries(read_table(spark, tables_dir, "relay_records"), within_s)


def redeliveries(records: DataFrame, within_s: int = REDELIVERY_S) -> DataFrame:
    """Records that repeat the value of a record received at most ``within_s`` earlier.

    The window runs per value and ``within_s`` seconds, so that a very frequent
    value is spread over many tasks; the first record of each such group looks up
    the last record of the same value in the seconds before, which is as far back
    as a redelivery can reach.
    """
    recs = (records.where(F.col("value") != "")
            .select("record_id", "received_at", "value", floor_to("received_at", within_s).alias("_slot")))
    w = Window.partitionBy("value", "_slot").orderBy("record_id")
    with_prev = (recs.withColumn("prev_id", F.lag("record_id").over(w))
                 .withColumn("prev_at", F.lag("received_at").over(w)))
    last = (recs.groupBy("value", "_slot")
            .agg(F.max_by(F.struct("record_id", "received_at"), "record_id").alias("_last"))
            .select("value", (F.col("_slot") + F.expr(f"INTERVAL {int(within_s)} SECONDS")).alias("_slot"),
                    F.col("_last.record_id").alias("b_id"), F.col("_last.received_at").alias("b_at")))
    filled = (with_prev.join(last, ["value", "_slot"], "left")
              .select("record_id", "received_at", "value",
                      F.coalesce("prev_id", F.when(F.col("b_id") < F.col("record_id"), F.col("b_id"))).alias("original_record_id"),
                      F.when(F.col("prev_id").isNotNull(), F.col("prev_at"))
                      .when(F.col("b_id") < F.col("record_id"), F.col("b_at")).alias("orig_at")))
    lag_us = F.unix_micros("received_at") - F.unix_micros("orig_at")
    return (filled.where(F.col("original_record_id").isNotNull() & (lag_us >= 0) & (lag_us <= within_s * 1_000_000))
            .select("record_id", "value", "original_record_id",
                    millis_between("received_at", "orig_at").alias("lag_ms")))
