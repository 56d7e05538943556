"""Restarts, late copies and time zones, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from wordtide.functions import text as tx
from wordtide.functions.time import FORUM_TS_PATTERN, utc_format
from wordtide.operators.windows import sliding_counts
from wordtide.plans import relay
from wordtide.sources.tables import STATUSES

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def status(i, created_s, received_s, text):
    return (i, T0 + dt.timedelta(seconds=created_s), T0 + dt.timedelta(seconds=received_s), 1, "ko", "app", text)


def test_relay_run_resumes_from_its_own_marks(spark, sf01, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    assert relay.run_relay_keywords(spark, sf01, first).count() > 0
    assert relay.run_relay_keywords(spark, sf01, second, f"{first}/marks").count() == 0
    marks = [{r.source: r.mark for r in spark.read.parquet(f"{p}/marks").collect()} for p in (first, second)]
    assert marks[0] == marks[1]


def test_timestamps_are_utc_when_the_session_zone_leaves_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = F.timestamp_micros(F.lit(1730615400123000))
        assert spark.range(1).select(utc_format(at, FORUM_TS_PATTERN)).first()[0] == "2024-11-03T06:30:00.123+0000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_many_noise_terms(spark):
    terms = [f"<{i}>" for i in range(1001)]
    assert spark.createDataFrame([("a<0>b<1000>",)], "w string").select(tx.strip_terms("w", terms)).first()[0] == "ab"


def test_an_hour_of_tags_spreads_over_partitions(spark):
    panes = spark.range(4000).select(F.timestamp_seconds(F.lit(1_700_000_000)).alias("pane_start"), F.concat(F.lit("#"), "id").alias("tag"), F.lit(1).alias("n"))
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        counts = sliding_counts(panes, 60, 2, ["tag"])
        assert counts.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
