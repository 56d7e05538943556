"""Streaming jobs give what their batch counterparts give, across files and restarts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from wordtide.operators import hashtags as ht
from wordtide.sources.tables import PAGE_SNAPSHOTS, STATUSES, read_table

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
TAGS = ["#a", "#b", "#B", "#", "#c!", "#야구"]


def made_up_statuses(seed, n, start_s=0):
    """Made-up statuses in arrival order, with redelivered copies and some late arrivals."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        created = T0 + dt.timedelta(seconds=start_s + i * 2.5)
        delay = rnd.choice([0.1, 1.5, 3, 30, 700]) if i % 17 else 900
        received = created + dt.timedelta(seconds=delay)
        words = [rnd.choice(TAGS + ["x", "y", ""]) for _ in range(rnd.randint(0, 6))]
        row = (seed * 100_000 + i, created, received, i % 5, "ko", "app", " ".join(words))
        rows.append(row)
        if i % 11 == 0:
            rows.append(row)
    return sorted(rows, key=lambda r: r[2])


def land(spark, rows, folder, n_files):
    """Write rows into ``n_files`` parquet files in arrival order, one after another."""
    size = -(-len(rows) // n_files)
    for k in range(n_files):
        part = rows[k * size:(k + 1) * size]
        spark.createDataFrame(part, STATUSES).coalesce(1).write.mode("append").parquet(folder)


def stream_of(spark, folder):
    return spark.readStream.schema(STATUSES).option("maxFilesPerTrigger", 1).parquet(folder)


def test_live_trends_of_one_trigger_are_the_overall_top(spark, sf01):
    from wordtide.streaming import live
    got = live.popular_hashtags_live_query(spark, sf01)
    counts = (ht.hashtag_occurrences(read_table(spark, sf01, "statuses"))
              .groupBy("tag").agg(F.count(F.lit(1)).alias("n")).collect())
    top = sorted(counts, key=lambda r: (-r.n, r.tag))[:10]
    want = [(i + 1, r.tag, r.n) for i, r in enumerate(top)]
    for length in (60, 10):
        rows = sorted((r.rank, r.tag, r.n) for r in got.where(F.col("window_seconds") == length).collect())
        assert rows == want, length
