"""Status validation labels one copy of each status and marks the rest as duplicates."""

import datetime as dt
from wordtide.sources.tables import STATUSES


def test_title_edits_across_days(spark):
    from wordtide.plans.forum import title_edits
    t0 = dt.datetime(2024, 5, 1, 23, 59, 0)
    # made-up sightings: edits inside a day, across midnight, and back to an old title
    sightings = [
        ("b", 1, t0, 1, 3, "first"), ("b", 1, t0 + dt.timedelta(seconds=30), 2, 3, "first"),
        ("b", 1, t0 + dt.timedelta(seconds=90), 3, 4, "second"),
        ("b", 1, t0 + dt.timedelta(days=2), 9, 1, "first"),
        ("b", 1, t0 + dt.timedelta(days=2, seconds=5), 10, 1, "first"),
        ("b", 2, t0, 1, 5, "same"), ("b", 2, t0 + dt.timedelta(days=1), 4, 5, "same"),
        ("c", 1, t0, 1, 3, "other board"),
    ]
    df = spark.createDataFrame(sightings, "source string, post_id long, fetched_at timestamp, snapshot_id long, "
                                          "line_no int, title string")
    got = sorted(tuple(r) for r in title_edits(df).collect())
    assert got == [("b", 1, t0 + dt.timedelta(seconds=90), "first", "second"),
                   ("b", 1, t0 + dt.timedelta(days=2), "second", "first")]
