"""Components of small random graphs, and the number of rounds that they take."""

import random

import numpy as np

from wordtide.llm import components
from wordtide.llm.corpus import hash_filter, passing


def roots(edges):
    """The smallest node that each node is connected with."""
    root = {x: x for e in edges for x in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_random_graphs(spark):
    rnd = random.Random(4)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(40)] + [(100 + i, 101 + i) for i in range(12)]
    edges = [e for e in edges if e[0] != e[1]]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(roots(edges).items())


def test_no_round_follows_the_one_that_finds_the_roots(spark, monkeypatch):
    stored, store = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, name: stored.append(name) or store(df, name))
    found = components.connected_components(spark.createDataFrame([(1, 2), (1, 3), (4, 5)], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]
    assert stored.count("edges") == 2


def test_filter_is_fetched_in_one_job(spark):
    hashes = np.random.default_rng(3).integers(-(1 << 63), (1 << 63) - 1, 500)
    spark.sparkContext.setJobGroup("filter", "filter")
    try:
        known = hash_filter(spark.createDataFrame([(int(h),) for h in hashes], "h long").repartition(8))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("filter")
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert len(passing(known, hashes.view(np.uint64))) == 500 and len(jobs) <= 4
    assert not len(passing(hash_filter(spark.createDataFrame([], "h long")), hashes.view(np.uint64)))
