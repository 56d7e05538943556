"""Explicit schemas and readers for the landed tables.

Every table is read with a declared schema, never inferred, so a job sees the
same types on every run and Catalyst can prune columns and push filters into
the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOARDS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("list_url", T.StringType()),
    T.StructField("charset", T.StringType()),
    T.StructField("anchor_marker", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
])

PAGE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

RAW_LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

RELAY_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

KEYWORD_MARKS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("mark", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

STATUSES = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source_app", T.StringType()),
    T.StructField("text", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

NOISE_TERMS = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("term", T.StringType()),
])

WATCH_TERMS = T.StructType([
    T.StructField("term_id", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "boards": BOARDS,
    "page_snapshots": PAGE_SNAPSHOTS,
    "raw_listings": RAW_LISTINGS,
    "relay_records": RELAY_RECORDS,
    "keyword_marks": KEYWORD_MARKS,
    "statuses": STATUSES,
    "stop_words": STOP_WORDS,
    "noise_terms": NOISE_TERMS,
    "watch_terms": WATCH_TERMS,
}


# Tables whose rows carry the text every job parses; the others are small
# configuration tables that are broadcast or collected after a size check.
DATA_TABLES = frozenset({"page_snapshots", "raw_listings", "relay_records", "statuses"})


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer partitions than the cluster has task slots.

    A small table stored as one parquet row group is read by one task, and
    the parsing that follows would then use one core.  A large input is
    already read in many splits and is returned unchanged, so this never
    shuffles a big table.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``tables_dir`` with its declared schema.

    Data tables are spread over the task slots when the scan alone would
    leave most of them idle.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread(df) if name in DATA_TABLES else df


def read_stream_table(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Open one landed table folder or file as a streaming parquet source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(tables_dir, name))
