"""Blocks of the near-copy join where many documents share a passage.  All texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa

from wordtide.llm import shingle_join
from wordtide.llm.corpus import restored


def test_common_passage_leaves_no_large_block(spark, monkeypatch):
    rnd = random.Random(8)
    words = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    passage, texts = words(50), []
    for _ in range(120):
        own = words(60)
        texts.append(passage + own)
        if len(texts) % 4 == 0:  # a near copy, which has other words at its end
            texts.append(passage + own[:-3] + words(3))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sizes, join = [], shingle_join._joined_blocks

    def joined(blocks, sets):
        sizes.extend(r["count"] for r in blocks.groupBy("root").count().collect())
        return join(blocks, sets)

    monkeypatch.setattr(shingle_join, "_joined_blocks", joined)
    monkeypatch.setattr(shingle_join, "LEAF", 16)
    found = {r.doc_id: r.component_id for r in shingle_join.linked_documents(docs).collect()}
    assert found == {i: i - 1 if i and texts[i][:-3] == texts[i - 1][:-3] else i for i in range(len(texts))}
    assert sizes and max(sizes) <= 4


def test_divided_blocks_lose_no_link(spark, monkeypatch):
    rnd = random.Random(9)
    texts = []
    for _ in range(12):
        text = [rnd.choice("abcdefgh") * rnd.randint(1, 9) for _ in range(rnd.randint(3, 90))]
        for _ in range(8):  # a chain of copies, each a little further from the first
            texts.append(" ".join(text))
            text = [*text, "more"] if rnd.random() < 0.5 else text[:rnd.randrange(len(text))] + ["edit"] + text[rnd.randrange(len(text)):]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = lambda: sorted(map(tuple, shingle_join.linked_documents(docs).collect()))
    whole = rows()
    monkeypatch.setattr(shingle_join, "LEAF", 2)
    assert rows() == whole


def test_hashes_of_a_large_batch_are_dealt_in_parts():
    sets = [np.sort(np.random.default_rng(i).integers(0, 1 << 40, 300_000, np.uint64)) for i in range(6)]
    batch = pa.record_batch({"key": pa.array(range(6)), "tokens": pa.array([shingle_join._packed(s) for s in sets], pa.binary())})
    found = list(shingle_join._dealt(iter([batch]), 256, every=True))
    sizes = [sum(len(restored(x, np.uint32)) for x in part.column("tokens").to_pylist()) for part in found]
    assert max(sizes) <= 900_000 and sum(sizes) == 1_800_000


def test_large_blocks_are_formed_anew_in_one_python_step(spark, monkeypatch):
    """Each further step in a task needs a worker process of its own, which stays."""
    texts = [" ".join(f"w{i}" for i in range(40)) + f" end{k}" for k in range(12)]
    steps, dealt = [], shingle_join._blocks

    def blocks(whole, *args, **options):
        steps.append(whole._jdf.queryExecution().executedPlan().toString().count("InArrow"))
        return dealt(whole, *args, **options)

    monkeypatch.setattr(shingle_join, "_blocks", blocks)
    monkeypatch.setattr(shingle_join, "LEAF", 4)
    found = shingle_join.linked_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and steps == [0, 0]
