"""The new-post gate against a sequential model of per-board marks."""

import random

from wordtide.operators import gate as gt


def model_gate(records, start=None):
    """records: (source, batch_id, post_id, n_words). Returns passing records and marks."""
    start = start or {}
    passing, marks = [], {}
    for source in sorted({r[0] for r in records}):
        mark = start.get(source, 0)
        for b in sorted({r[1] for r in records if r[0] == source}):
            batch = [r for r in records if r[0] == source and r[1] == b]
            passing += [r for r in batch if r[2] > mark]
            worded = [r[2] for r in batch if r[3] > 0]
            batch_max = max(worded) if worded else None
            after = max(mark, batch_max or 0)
            marks[(source, b)] = (batch_max, mark, after)
            mark = after
    return sorted(passing), marks


def random_records(seed, n=400):
    rnd = random.Random(seed)
    return [(rnd.choice(["a", "b", "c"]), rnd.randint(1, 15), rnd.randint(1, 60), rnd.choice([0, 1, 3]))
            for _ in range(n)]


SCHEMA = "source string, batch_id long, post_id long, n_words int"


def run(spark, records, start=None):
    df = spark.createDataFrame(records, SCHEMA)
    start_df = None
    if start:
        start_df = spark.createDataFrame(list(start.items()), "source string, mark long")
    passed, marks = gt.gate(df, "batch_id", start_marks=start_df)
    got = sorted(tuple(r) for r in passed.select("source", "batch_id", "post_id", "n_words").collect())
    got_marks = {(r.source, r.batch_id): (r.batch_max, r.mark_before, r.mark_after) for r in marks.collect()}
    return got, got_marks


def test_gate_matches_model(spark):
    records = random_records(11)
    # repeated rows and a board with only empty titles
    records += records[:20] + [("d", 1, 5, 0), ("d", 2, 4, 0)]
    got, got_marks = run(spark, records)
    want, want_marks = model_gate(records)
    assert got == want
    assert got_marks == want_marks


def test_gate_resumes_from_start_marks(spark):
    records = random_records(12)
    start = {"a": 30, "c": 55}
    got, got_marks = run(spark, records, start)
    want, want_marks = model_gate(records, start)
    assert got == want
    assert got_marks == want_marks


def test_order_inside_a_batch_does_not_matter(spark):
    records = [("a", 1, 10, 1), ("a", 1, 5, 1), ("a", 2, 7, 1), ("a", 2, 11, 1), ("a", 3, 11, 1)]
    got, _ = run(spark, records)
    assert got == [("a", 1, 5, 1), ("a", 1, 10, 1), ("a", 2, 11, 1)]


def test_marks_are_broadcast_only_below_the_size_bound(spark):
    df = spark.createDataFrame(random_records(13, 100), SCHEMA)
    marks = gt.running_marks(gt.batch_maxima(df, "batch_id"), "batch_id")

    def hinted(max_rows):
        joined = gt.join_marks(df, marks, "batch_id", max_broadcast_rows=max_rows)
        assert joined.count() == 100
        return "broadcast" in joined._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(1_000)
    assert not hinted(0)
