"""The popular-hashtags job ranks tags per window and writes them as one table."""

import datetime as dt

from wordtide.plans import trends
from wordtide.sources.tables import STATUSES

NOON = dt.datetime(2024, 5, 1, 12, 0, 0)


def test_ranks_of_tracked_statuses_are_written_per_window(spark, tmp_path):
    # made-up statuses
    texts = [(0, "game #a"), (3, "game #b #b #a"), (3, "other #c #c #c #c"), (3, None)]
    rows = [(i, NOON + dt.timedelta(seconds=s), NOON + dt.timedelta(seconds=s + 1), 1, "en", "app", t) for i, (s, t) in enumerate(texts)]
    spark.createDataFrame(rows, STATUSES).write.parquet(f"{tmp_path}/statuses")
    got = trends.run_popular_hashtags(spark, f"{tmp_path}/statuses", f"{tmp_path}/top", windows_s=(4, 2), slide_s=2, k=1, terms=["game"])
    ranks = sorted((r.window_seconds, int((r.window_start - NOON).total_seconds()), r["rank"], r.tag.lstrip("#"), r.n) for r in got.collect())
    # at the window from 0 to 4 seconds, both tags occur twice, and the first by name wins
    assert ranks == [(2, 0, 1, "a", 1), (2, 2, 1, "b", 2), (4, -2, 1, "a", 1), (4, 0, 1, "a", 2), (4, 2, 1, "b", 2)]
