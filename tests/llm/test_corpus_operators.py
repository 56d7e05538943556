"""Corpus operators against brute force, on small documents made up for the tests, odd rows included."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordtide.llm import (code_search, language_id, language_model, packing, personal_data, repeats, secret_scan,
                          shingle_join, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words(text):
    return WORD.findall((text or "").encode().translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7))) for _ in range(400)]
    made = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 120))) for _ in range(80)]
    for i in range(0, 60, 3):  # near copies, some of them close to the limit
        own = made[i].split()
        for _ in range(rnd.randint(1, 1 + len(own) // 30)):
            own[rnd.randrange(len(own))] = "edit"
        made.append(" ".join(own))
    passage = " ".join(rnd.choices(vocabulary, k=70))
    made += [f"{made[1]} {passage}", f"{passage} {made[2]}", "long " * 30_000 + passage]
    made += [None, "", " \n\t ", "one", "ONE", "two words", made[0], made[0], "x" * 500, "&&& 12 ,,,"]
    return list(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "a", None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).withColumns({"group": F.lit("clash"), "key": F.lit(1), "spans": F.lit("x")}).repartition(3)


def test_components_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts:
        w = words(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.linked_documents(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    kept = shingle_join.keep_one_of_each(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_repeated_bytes_match_all_windows(docs, texts):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    for r in repeats.without_repeats(docs).collect():
        own, gone = data[r.doc_id], set()
        for k in range(len(own) - 199):
            if seen[own[k:k + 200]] > 1:
                gone.update(range(k, k + 200))
        assert bytes(r.kept) == bytes(c for k, c in enumerate(own) if k not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(own), len(gone), sum(k - 1 not in gone for k in gone))


def test_language_model_counts(docs, texts):
    held = F.col("doc_id") % 5 == 1
    tokens = {i: [*words(t), None] for i, t in texts}
    counts = Counter(w for i, own in tokens.items() if i % 5 != 1 for w in own)
    total = sum(counts.values())
    for r in language_model.score_documents(docs, held).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own))
        assert r.score < 0


def test_packed_pieces_restore_the_tokens(docs, texts):
    tokenizer = packing.WordIds(packing.vocabulary_path()).tokenizer
    rows = packing.packed_sequences(packing.tokenized_pieces(docs, packing.vocabulary_path(), 256), 256).collect()
    for i, text in texts:
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [x for p in pieces for x in p.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(p.start == 256 * p.piece and p.length == len(p.ids) for p in pieces)
        assert pieces[0].ids_crc32 == zlib.crc32(np.array(pieces[0].ids, "<u4").tobytes())
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    whole = sum(r.length == 256 for r in rows)
    assert len(places) - whole <= packing.least_bins(np.array([r.length for r in rows if r.length < 256]), 256) + 1


def test_evolution_never_worsens_a_packing():
    rng = np.random.default_rng(2)
    lengths = rng.integers(20, 60, 300)
    start = packing.best_fit(np.arange(300), lengths, 100)
    best = packing.evolve(lengths, 100, [start], seed=1)
    assert packing.least_bins(lengths, 100) <= len(best) <= len(start)
    assert sorted(i for b in best for i in b) == list(range(300)) and all(lengths[b].sum() <= 100 for b in best)


def test_languages_of_held_out_documents(spark, docs):
    rnd = random.Random(1)
    syllables = {"en": ["the", "ing", "er", "th", "on"], "fr": ["eau", "é", "que", "tre", "oi"], "ru": ["ов", "на", "по", "ст"]}
    made = [(i, " ".join("".join(rnd.choices(s, k=2)) for _ in range(20)), lang, None, None) for i in range(150) for lang, s in syllables.items()]
    rows = spark.createDataFrame(made, SCHEMA)
    model = language_id.train_language_model(rows.where("doc_id < 100"))
    got = language_id.identify(rows.where("doc_id >= 100"), model, keep=("doc_id", "lang")).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.99 and all(0 <= r.score <= 1 for r in got)
    mixed = spark.createDataFrame([(1, f"{made[0][1]} {made[1][1]}")], "doc_id long, text string")
    assert [s.split(":")[0] for s in language_id.identify(mixed, model).first().spans.split(",")] == ["en", "fr"]
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert {r.doc_id for r in docs.where("text IS NULL OR NOT text RLIKE '[a-zA-Zé]'").collect()} == {i for i, lang in odd.items() if lang == "und"}


def test_rare_languages_are_learned(spark):
    made = [(i, "the thing then", "en", None, None) for i in range(3000)] + [(5000, "eau que tre", "fr", None, None), (5001, "ово на по", "ru", None, None)]
    model = language_id.train_language_model(spark.createDataFrame(made, SCHEMA), most=20)
    assert model.languages == ["en", "fr", "ru"]


def test_personal_data_and_revealing_terms(spark):
    # invented addresses and numbers
    rows = [(i, f"note {i} Xanthippe ann.b@mail.example.com wrote", None, None, None) for i in range(5)]
    rows += [(10 + i, f"plain words wrote note {i}", None, None, None) for i in range(200)]
    rows += [(900, "10.0.0.1 999.1.1.1, 4111 1111 1111 1111 x +1 (555) 010-9999", None, None, None), (901, None, None, None, None), (902, "", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in personal_data.scan_documents(docs).collect()}
    assert len(got) == len(rows)
    assert (got[900].n_email, got[900].n_ip, got[900].n_card, got[900].n_phone) == (0, 1, 1, 1)
    assert [rows[0][1][t.start:t.end] for t in got[0].terms] == ["Xanthippe"]
    assert all(not got[i].terms for i in range(10, 210))
    assert got[901].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r.text for r in personal_data.redact_documents(docs).collect()}
    assert clean[0] == "note 0  [EMAIL] wrote" and clean[10] == rows[5][1] and clean[901] is None


def test_revealing_terms_far_from_the_value_and_without_it(spark):
    # invented names and addresses
    filler = "plain words of a letter " * 10
    rows = [(i, f"Dear Xanthippe é {filler} ann.b@mail.example.com and xanthippe", None, None, None) for i in range(20)]
    rows += [(20, f"Xanthippe {filler}", None, None, None), (21, f"Quillon {filler} and q@mail.example.com", None, None, None)]
    rows += [(100 + i, f"Dear all é {filler} and", None, None, None) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    marked = {r.doc_id: [rows[r.doc_id][1][t.start:t.end] for t in r.terms] for r in personal_data.scan_documents(docs).collect() if r.terms}
    assert marked == {**{i: ["Xanthippe", "xanthippe"] for i in range(20)}, 20: ["Xanthippe"], 21: ["Quillon"]}


def test_secrets_and_the_network(spark):
    # invented credentials
    rnd = random.Random(3)
    hexes = ["".join(rnd.choices("0123456789abcdef", k=40)) for _ in range(200)]
    rows = [(i, f'some words token = "{h}" and more', None, None, None) for i, h in enumerate(hexes)]
    rows += [(500 + i, f"order {rnd.randrange(10**16, 10**17)} was shipped", None, None, None) for i in range(200)]
    rows += [(900, "AKIA" + "Z9" * 9, None, None, None), (901, None, None, None, None), (902, "token: short", None, None, None)]
    got = {r.doc_id: r for r in secret_scan.scan_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all((got[i].n_assign, got[i].n_hex) == (1, 1) for i in range(200))
    assert got[900].n_access == 1 and not got[901].base and got[902].n_assign == 0
    assert sum(bool(got[500 + i].learned) for i in range(200)) < 10
    windows = [secret_scan._window(r[1], 20, 60) for r in rows[:400]]
    labels = np.repeat([1.0, 0.0], 200)
    network = secret_scan.train_network(windows, labels)
    assert ((network.probability(windows) >= network.threshold) == labels).mean() > 0.95


def test_vector_searches(spark):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(600, 16))
    values[10] = values[20] = values[30]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(1000, None), (1001, [0.0] * 16), (1002, [None] * 16), (1003, [math.nan] * 16), (1004, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit, hits = values / np.linalg.norm(values, axis=1, keepdims=True), []
    got = vector_search.nearest_vectors(vectors, "vec_id % 50 = 0").collect()
    for q in range(0, 600, 50):
        near = [i for i in np.lexsort((np.arange(600), -(unit @ unit[q]))) if i != q][:5]
        own = [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q]
        hits.append(len(set(own) & set(near)) / 5)
    assert np.mean(hits) >= 0.9
    codes = {r.vec_id: r.code for r in code_search.binary_codes(vectors).collect()}
    found = code_search.nearest_codes(code_search.binary_codes(vectors), "vec_id % 20 = 0").collect()
    for q in range(0, 600, 20):
        want = sorted(((codes[q] ^ c) & (1 << 64) - 1).bit_count() * 10_000 + i for i, c in codes.items() if i != q)[:10]
        assert [r.distance * 10_000 + r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == want


@pytest.mark.parametrize("part", [100_000, 1_000])
def test_vector_search_keeps_its_recall_in_larger_tables(spark, monkeypatch, part):
    monkeypatch.setattr(vector_search, "CANDIDATES", 1_000)  # as small beside this table as the default is beside a large one
    monkeypatch.setattr(vector_search, "PART", part)
    values = np.random.default_rng(8).normal(size=(20_000, 24))
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    got, hits = vector_search.nearest_vectors(vectors, "vec_id % 100 = 0").collect(), []
    for q in range(0, 20_000, 100):
        near = [i for i in np.argsort(-(unit @ unit[q]))[:6].tolist() if i != q]
        hits.append(len({r.vec_id for r in got if r.query_id == q} & set(near)) / 5)
    assert np.mean(hits) >= 0.9


def test_empty_tables(spark):
    docs, vectors = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "vec_id long, embedding array<double>")
    results = [shingle_join.keep_one_of_each(docs), repeats.without_repeats(docs), language_model.score_documents(docs, F.lit(False)),
               packing.packed_sequences(packing.tokenized_pieces(docs, packing.vocabulary_path())), language_id.keep_identified(docs),
               personal_data.redact_documents(docs), secret_scan.scan_documents(docs), vector_search.nearest_vectors(vectors, "vec_id = 0"),
               code_search.nearest_codes(code_search.binary_codes(vectors), "vec_id = 0")]
    assert [r.count() for r in results] == [0] * len(results)
