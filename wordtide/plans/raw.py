"""Raw listing bytes: EUC-KR decoding and keywords from the decoded paired pages.

Decoding is the built-in ``decode`` with Java's EUC-KR charset, so it runs in
the JVM; malformed byte stretches become U+FFFD instead of failing the task.
Each raw snapshot is its own batch, ordered by ``fetched_at`` then
``listing_id`` per board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import REPLACEMENT, count_char
from wordtide.operators import gate as gt
from wordtide.operators import keywords as kw
from wordtide.operators import listings as ls
from wordtide.plans import forum, relay
from wordtide.session import enable_legacy_charsets, materialize
from wordtide.sources.tables import read_table

RAW_CHARSET = "EUC-KR"


def decode_listings(spark: SparkSession, raw: DataFrame, charset: str = RAW_CHARSET) -> DataFrame:
    """Decode ``body`` to ``html`` and count the replacement characters it needed."""
    enable_legacy_charsets(spark)
    html = F.decode("body", charset)
    return (raw.select("listing_id", "source", "fetched_at", "status", html.alias("html"))
            .withColumn("n_replaced", count_char("html", REPLACEMENT)))


def raw_pages(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Decoded listings shaped like page snapshots, one batch per listing.

    ``batch_key`` orders a board's snapshots by ``fetched_at`` then ``listing_id``.
    """
    dec = decode_listings(spark, raw.where(F.col("status") >= 200))
    return dec.select(F.col("listing_id").alias("snapshot_id"), "source", "fetched_at", "status", "html",
                      F.struct("fetched_at", "listing_id").alias("batch_key"))


def raw_run(spark: SparkSession, raw: DataFrame, boards: DataFrame, noise, stop) -> DataFrame:
    """Keywords of raw paired-layout listings: ``source, fetched_at, post_id, word``."""
    pages = raw_pages(spark, raw)
    paired = boards.select("source", F.lit("paired").alias("layout"), "anchor_marker")
    entries = ls.page_entries(pages.join(F.broadcast(paired), "source", "inner"))
    records = materialize(kw.with_word_count(ls.post_records(entries).select(
        "snapshot_id", "source", "batch_key", "fetched_at", "line_no", "post_id", "title")))
    passing, _ = gt.gate(records, "batch_key")
    tokens = kw.explode_words(passing.where(F.col("n_words") > 0), noise)
    kept = kw.drop_stop_words(tokens, stop)
    return (kept.groupBy("source", "post_id", "word")
            .agg(F.min("batch_key").alias("k"))
            .select("source", F.col("k.fetched_at").alias("fetched_at"), "post_id", "word"))


def decode_raw_listings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_listings(spark, read_table(spark, tables_dir, "raw_listings"))


def raw_listing_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_listings")
    boards = read_table(spark, tables_dir, "boards")
    noise = kw.noise_list(read_table(spark, tables_dir, "noise_terms"))
    stop = read_table(spark, tables_dir, "stop_words")
    return raw_run(spark, raw, boards, noise, stop)


def all_forum_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords of every board, whichever channel its data arrives on."""
    pages_kw = forum.timed_keywords(spark, tables_dir).select(
        F.lit("pages").alias("channel"), "source", "post_id", "word", F.col("batch_at").alias("first_seen_at"))
    relay_kw = relay.relay_keywords_query(spark, tables_dir).select(
        F.lit("relay").alias("channel"), "source", "post_id", "word", F.col("batch_start").alias("first_seen_at"))
    raw_kw = raw_listing_keywords_query(spark, tables_dir).select(
        F.lit("raw").alias("channel"), "source", "post_id", "word", F.col("fetched_at").alias("first_seen_at"))
    return pages_kw.unionByName(relay_kw).unionByName(raw_kw)
