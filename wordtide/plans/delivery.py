"""Delivery of keyword and hashtag documents to a search index, with accounting.

Documents are sent in bulk from the executors.  Where there is no index to send them
to, they are written as JSON lines that an index can load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.plans import feed, forum, relay
from wordtide.session import scratch_path
from wordtide.sinks.documents import write_documents
from wordtide.sinks.index import BulkSender, deliver, http_request
from wordtide.sources.tables import read_table

ACCOUNT = "kind string, sent bigint, retried bigint"


def all_documents(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three document streams the index receives."""
    return {
        "forum": forum.forum_keyword_documents_query(spark, tables_dir),
        "relay": relay.relay_keyword_documents_query(spark, tables_dir),
        "hashtag": feed.hashtag_feed(spark, read_table(spark, tables_dir, "statuses")),
    }


def run_index_delivery(spark: SparkSession, tables_dir: str, index_url: str, timeout_s: float = 10.0, retries: int = 5) -> DataFrame:
    """Send each document stream to the index of its name at ``index_url``; returns one accounting row per stream."""
    rows = []
    for kind, docs in all_documents(spark, tables_dir).items():
        sender = BulkSender(http_request(index_url, timeout_s), kind, retries=retries)
        done = deliver(docs, sender).agg(F.sum("sent"), F.sum("retried")).first()
        rows.append((kind, done[0] or 0, done[1] or 0))
    return spark.createDataFrame(rows, ACCOUNT)


def index_delivery_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each document stream as JSON lines for an index to load; returns one accounting row per stream."""
    folder, rows = scratch_path(spark, "index-delivery"), []
    for kind, docs in all_documents(spark, tables_dir).items():
        write_documents(docs, f"{folder}/{kind}")
        rows.append((kind, spark.read.option("lineSep", "\n").text(f"{folder}/{kind}").count(), 0))
    return spark.createDataFrame(rows, ACCOUNT)
