"""Source mixing against a plain water-filling model, and the documents it hands on."""

import pytest
from pyspark.sql import functions as F

from wordtide.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def plain_targets(sizes, weights=mixing.WEIGHTS, cap=mixing.MAX_EPOCHS):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        share = {s: rest * weight[s] / total for s in free}
        over = {s for s in free if share[s] > cap * sizes[s]}
        if not over:
            return target | share
        target |= {s: cap * sizes[s] for s in over}
        rest -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("counts", [{"a": 1, "b": 40, "c": 200, None: 9}, {"a": 50}, {"b": 3, "é": 3, "a": 1000, "z": 0}])
def test_targets_and_budgets(spark, counts):
    rows = [(i * 10 + len(str(s)), "w " * (1 + i % 7), "en", s, None) for s, n in counts.items() for i in range(n)]
    rows += [(1, None, None, "z", None), (2, "", None, "z", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sized = mixing.sized_documents(docs)
    got = mixing.with_taken(sized, mixing.mixing_plan(sized)).collect()
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = plain_targets(sizes)
    for s in sizes:
        mine = [r for r in got if r.source == s]
        assert all(r.target == pytest.approx(want[s]) and r.source_size == sizes[s] for r in mine)
        assert sum(r.taken for r in mine) == pytest.approx(want[s], abs=len(mine) / 2 + 1)
        assert all(0 <= r.taken <= 3 * r.size for r in mine)
    assert len(got) == len(rows)


def test_mixed_documents_keep_columns_and_words(spark):
    rows = [(i, f"x{i}  y\nz", "en", "a", 9) for i in range(30)] + [(100 + i, "one two three", None, "b", 13) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("extra", F.lit(1))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.n_words(F.col("text"))).alias("n")).collect()}
    assert words["a"] == 270 and words["b"] == pytest.approx(1020, abs=2)
    assert {r.text for r in mixed.where("source = 'a'").collect()} == {r[1] for r in rows[:30]}
    assert sorted(mixed.collect()) == sorted(mixing.mix_documents(docs).collect())


def test_empty_table(spark):
    assert mixing.mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
