"""Sliding windows as runs, against sums of every single window.  All counts are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wordtide.operators import windows as wn
from wordtide.plans import trends

START = 1_700_000_000


def made_up_panes(spark, seed, slide_s, span):
    rnd = random.Random(seed)
    rows = [(START + slide_s * rnd.randrange(span), rnd.choice("abcdefghijklmnop"), rnd.randint(1, 3)) for _ in range(300)]
    rows += [(START + slide_s * i, "always", 1) for i in range(0, span, 3)]
    panes = spark.createDataFrame(rows, "at long, tag string, n long").select(F.timestamp_seconds("at").alias("pane_start"), "tag", "n")
    return rows, panes


def sums(rows, length_s, slide_s):
    """Sum of each tag in each window, by the window's start."""
    found = defaultdict(Counter)
    for at, tag, n in rows:
        at -= at % slide_s
        for start in range(at - length_s + slide_s, at + 1, slide_s):
            found[start][tag] += n
    return found


def seconds(moment):
    return int(moment.replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize(("length_s", "slide_s"), [(2, 2), (10, 2), (14, 2), (240, 2)])
def test_runs_give_the_sums_totals_and_ranks_of_every_window(spark, length_s, slide_s):
    rows, panes = made_up_panes(spark, length_s, slide_s, 900)
    want, runs = sums(rows, length_s, slide_s), wn.window_runs(panes, length_s, slide_s, ["tag"])
    counts = wn.sliding_counts(panes, length_s, slide_s, ["tag"]).collect()
    assert Counter((seconds(r.window_start), r.tag, r.n) for r in counts) == Counter((at, tag, n) for at, own in want.items() for tag, n in own.items())
    totals = wn.window_totals(runs, length_s, slide_s).collect()
    assert Counter((seconds(r.window_start), r.n_keys, r.n) for r in totals) == Counter((at, len(own), sum(own.values())) for at, own in want.items())
    top = wn.top_per_window(runs, length_s, slide_s, [F.col("n").desc(), F.col("tag").asc()], 3).collect()
    ranked = [(at, i + 1, tag, n) for at, own in want.items() for i, (tag, n) in enumerate(sorted(own.items(), key=lambda x: (-x[1], x[0]))[:3])]
    assert sorted((seconds(r.window_start), r["rank"], r.tag, r.n) for r in top) == sorted(ranked)


def aggregated_by_window(df):
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate [" in line and "window_start" in line]


def test_counts_are_not_summed_up_window_by_window(spark):
    _, panes = made_up_panes(spark, 1, 2, 50)
    assert not aggregated_by_window(wn.sliding_counts(panes, 60, 2, ["tag"]))


@pytest.mark.parametrize("length_s", [10, 60])
def test_rankings_are_not_summed_up_window_by_window(spark, length_s):
    _, panes = made_up_panes(spark, 2, 2, 50)
    assert not aggregated_by_window(trends.popular_hashtags(panes.withColumnRenamed("pane_start", "created_at"), length_s))


@pytest.mark.parametrize("length_s", [60, 10])
def test_blocks_of_windows_stay_spread_over_the_tasks(spark, length_s):
    _, panes = made_up_panes(spark, 5, 2, 900)
    runs = wn.window_runs(panes, length_s, 2, ["tag"])
    assert runs.select(F.spark_partition_id()).distinct().count() > 4
