"""Approximate aggregates stay within their error bounds of the exact answers."""

import bisect
import datetime as dt

from pyspark.sql import functions as F

from wordtide.functions.time import hour_of
from wordtide.operators import hashtags as ht
from wordtide.plans import forum, trends
from wordtide.sources.tables import read_table

# HLL with lg_k=14 has a relative standard error near 0.8%; 5% is over six of them.
REL = 0.05


def close(approx, exact):
    return abs(approx - exact) <= max(1, REL * exact)


def test_window_distinct_tags_approx(spark, sf01):
    approx = trends.window_distinct_tags_approx_query(spark, sf01)
    exact = trends.window_distinct_tags_query(spark, sf01)
    rows = approx.join(exact, ["window_seconds", "window_start"], "full_outer").collect()
    assert rows
    assert all(r.n_tags_approx is not None and r.n_tags is not None for r in rows)
    assert all(close(r.n_tags_approx, r.n_tags) for r in rows)


def test_author_reach_approx(spark, sf01):
    approx = trends.hashtag_author_reach_approx_query(spark, sf01)
    occ = ht.hashtag_occurrences(read_table(spark, sf01, "statuses"), ["author_id"])
    exact = occ.groupBy(hour_of("created_at").alias("hour"), "tag").agg(
        F.count(F.lit(1)).alias("n_exact"), F.count_distinct("author_id").alias("authors"))
    rows = approx.join(exact, ["hour", "tag"], "left").collect()
    assert rows
    assert all(r.n == r.n_exact and close(r.n_authors_approx, r.authors) for r in rows)
    assert exact.where("n_exact >= 20").count() == len(rows)


def test_keyword_distinct_approx(spark, sf01):
    approx = forum.keyword_distinct_approx_query(spark, sf01)
    kws = forum.timed_keywords(spark, sf01)
    exact = kws.groupBy("source", hour_of("batch_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("word").alias("words"))
    rows = approx.join(exact, ["source", "hour"], "full_outer").collect()
    assert rows
    assert all(r.n_rows == r.rows and close(r.n_words_approx, r.words) for r in rows)


def test_hourly_top_hashtags_approx(spark, sf01):
    approx = trends.hourly_top_hashtags_approx_query(spark, sf01)
    occ = ht.hashtag_occurrences(read_table(spark, sf01, "statuses"))
    exact = {(r.hour, r.tag): r.n for r in
             occ.groupBy(hour_of("created_at").alias("hour"), "tag").agg(F.count(F.lit(1)).alias("n")).collect()}
    by_hour = {}
    for (hour, tag), n in exact.items():
        by_hour.setdefault(hour, {})[tag] = n
    got = {}
    for r in approx.collect():
        got.setdefault(r.hour, []).append(r)
    assert set(got) == set(by_hour)
    for hour, counts in by_hour.items():
        total, rows = sum(counts.values()), sorted(got[hour], key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(counts)) + 1))
        assert all(abs(r.n_approx - counts[r.tag]) <= 0.001 * total for r in rows)
        assert [r.n_approx for r in rows] == sorted((r.n_approx for r in rows), reverse=True)
        tenth = sorted(counts.values())[-10:][0]
        assert {t for t, n in counts.items() if n > tenth + 0.002 * total} <= {r.tag for r in rows}
