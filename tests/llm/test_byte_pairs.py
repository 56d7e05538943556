"""Byte-pair encoding by shared chunks against the tokenizer itself, on texts made up for the tests."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wordtide.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
PIECES = [" ", "  ", "\n", "\t\r\n", "\x1c", "\x1f ", "\x85", "\xa0", "\u2003", "\u3000", "\u200b", "don't", "'s", "'S", "word", "Wort", "слово ", "단어", "語",
          "é", "e\u0301", "12", " 345", "٣", "...", " ?!", "<|endoftext|>", "<|endof", "text|>", "🙂", "👩\u200d🔬", "\x00", "_", "a" * 40]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    made = ["".join(rnd.choices(PIECES, k=rnd.randint(1, 300))) for _ in range(300)]
    passage = "".join(rnd.choices(PIECES, k=400))
    made += [f"{made[k]}{passage}{made[k + 1]}" for k in range(20)]
    return made + [None, "", " ", "\n\n", "x" * 30_000, "long words " * 30_000 + passage, passage, passage]


@pytest.mark.parametrize("chunk", [2, 96])
def test_ids_equal_those_of_the_whole_text(tokenizer, texts, chunk, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHUNK", chunk)  # short chunks cut nearly every token
    encoder = byte_pairs.ChunkEncoder(PATH)
    for part in (texts[:150], texts[150:], texts[:150]):
        found = [pa.array([], pa.int32()) if not ids else pa.Array.from_buffers(pa.int32(), len(ids) // 4, [None, pa.py_buffer(ids)])
                 for ids in encoder.encode(pa.array(part, pa.string()))]
        assert [x.to_pylist() for x in found] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in part]


def test_shared_passages_are_encoded_once(texts):
    encoder, passage = byte_pairs.ChunkEncoder(PATH), " ".join(str(k * k) for k in range(2000))
    encoder.encode(pa.array([f"one {passage}"]))
    before = len(encoder.chunks)
    encoder.encode(pa.array([f"another beginning, {passage} and end"]))
    assert before > 50 and len(encoder.chunks) - before <= 4


def test_memory_is_bounded():
    known = byte_pairs.Remembered(2)
    for k in range(9):
        known[k] = -k
        assert not known.lacking({0})
        known.age()
        assert len(known) + len(known.older) <= 6
    assert known.lacking({0, 3, 8}) == {3}


def test_documents_round_trip(spark, tokenizer, texts):
    rows = [(i, t, "x", [1]) for i, t in enumerate(texts)] + [(0, texts[0], "x", [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids array<int>").repartition(3)
    encoded = byte_pairs.encode_documents(docs, PATH)
    got = byte_pairs.decode_documents(encoded, PATH).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert all(r.decoded == (texts[r.doc_id] or "") for r in got)
    odd = spark.createDataFrame([(1, None), (2, []), (3, [byte_pairs.token_bytes(PATH).index(b"\xff")])], "doc_id long, ids array<int>")
    assert [r.decoded for r in byte_pairs.decode_documents(odd, PATH).orderBy("doc_id").collect()] == [None, "", "\ufffd"]
    assert byte_pairs.encode_documents(docs.limit(0), PATH).count() == 0
    both = byte_pairs.encode_documents(docs, PATH, decode=True).collect()
    assert sorted((r.doc_id, r.ids, r.decoded) for r in both) == sorted((r.doc_id, r.ids, r.decoded) for r in got)


def test_stored_documents(spark, tokenizer, tmp_path):
    rows = [(1, "one two three"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in byte_pairs.encoded_documents(spark, str(tmp_path)).collect()}
    ids = tokenizer.encode("one two three", add_special_tokens=False).ids
    assert got[1] == (1, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(b"one two three").hexdigest())
    assert got[2] == (2, 0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
