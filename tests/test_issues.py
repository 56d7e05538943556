"""Bursts, shared issues and the effect of word lists, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_spark
from wordtide.operators import hashtags as ht
from wordtide.plans import forum, issues, raw, trends
from wordtide.sources.tables import STATUSES, read_table

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def status(i, seconds, text):
    at = T0 + dt.timedelta(seconds=seconds)
    return (i, at, at, 1, "ko", "app", text)


def test_bursts_by_hand(spark):
    rows = [status(1, 0, "x")]
    rows += [status(10 + k, 60 * k, "#steady #steady") for k in range(130)]  # 120 an hour: 1/3 in 10 seconds
    rows += [status(200 + k, 3000 + k, "#new") for k in range(5)]  # less than an hour after the first status
    rows += [status(300 + k, 4000 + k, "#new") for k in range(4)] + [status(310, 4003, "#new #new")]
    statuses = spark.createDataFrame(rows, STATUSES)
    found = trends.hashtag_bursts(ht.hashtag_occurrences(statuses), F.lit(T0).cast("timestamp"))
    got = {((r.window_start - T0).total_seconds(), r.tag): (r.n, r.n_statuses, r.hour_avg) for r in found.collect()}
    assert got == {(at, "#new"): (n, s, 5 / 360) for at, n, s in [(3994, 6, 5), (3996, 6, 5), (3998, 6, 5), (4000, 6, 5)]}
    more = trends.hashtag_bursts(ht.hashtag_occurrences(statuses), F.lit(T0).cast("timestamp"), factor=433)
    assert more.count() == 0 and trends.hashtag_bursts(ht.hashtag_occurrences(statuses), F.lit(T0).cast("timestamp"), factor=432).count() == 4


def test_issues_by_hand(spark):
    keywords = spark.createDataFrame(
        [("a", 1, "Cup", T0), ("a", 1, "cup", T0), ("a", 2, "cup", T0), ("b", 1, "CUP", T0), ("b", 1, "b\ufffd", T0), ("b", 2, "only", T0),
         ("a", 3, "late", T0 + dt.timedelta(hours=1))] + [("a", 100 + k, "hot", T0) for k in range(500)],
        "source string, post_id long, word string, first_seen_at timestamp")
    statuses = spark.createDataFrame(
        [status(1, 5, "#c!up #CUP"), status(2, 3599, "#cu#p"), status(3, 0, "#late # #b\ufffd #!")] + [status(100 + k, 1, "#HOT") for k in range(700)], STATUSES)
    got = issues.shared_issues(keywords, ht.hashtag_occurrences(statuses), ["!"]).collect()
    assert sorted(tuple(r) for r in got) == [(T0, "cup", 3, 2, 2), (T0, "hot", 500, 1, 700)]


def test_list_entries_by_hand(spark):
    posts = spark.createDataFrame([("a", 1, "jxpg the"), ("a", 1, "thxe x"), ("a", 2, "j.pg ,"), ("b", 1, "none")], "source string, post_id long, title string")
    noise = spark.createDataFrame([(1, "x"), (2, "jpg"), (3, "."), (4, ""), (5, "jpg"), (6, "a b")], "seq int, term string")
    stop = spark.createDataFrame([("the",), ("the",), (" the",), ("never",), ("",)], "word string")
    got = {(r.list, r.entry): r.n_posts for r in forum.list_impact(posts, noise, stop).collect()}
    assert got == {("noise", "x"): 1, ("noise", "jpg"): 2, ("noise", "."): 1, ("noise", ""): 0, ("noise", "a b"): 0,
                   ("stop", "the"): 1, ("stop", " the"): 0, ("stop", "never"): 0, ("stop", ""): 2}


def test_entries_without_effect_can_go(spark, sf01):
    impact = forum.word_list_impact_query(spark, sf01).collect()
    acting = {name: {r.entry for r in impact if r.list == name and r.n_posts} for name in ("noise", "stop")}
    pages, boards, noise, stop = forum._inputs(spark, sf01)
    shorter = forum.forum_run(pages, boards, [t for t in noise if t in acting["noise"]], stop.where(F.col("word").isin(sorted(acting["stop"]))))
    assert rows_spark(shorter.keywords) == rows_spark(forum.forum_keywords_query(spark, sf01))


def test_keywords_of_all_channels(spark, sf01):
    counts = {r.channel: r["count"] for r in raw.all_forum_keywords_query(spark, sf01).groupBy("channel").count().collect()}
    assert counts.keys() == {"pages", "relay", "raw"} and min(counts.values()) > 0
    shared = issues.cross_channel_issues_query(spark, sf01)
    assert shared.count() > 0 and shared.where("word = '' OR word <> lower(word) OR n_boards > n_posts").count() == 0
