"""Byte-pair encoding of whole texts that encodes what documents share only once.

A rolling hash cuts texts into chunks, at places that depend on the last few bytes
alone, so equal passages give equal chunks wherever they stand.  A worker encodes
each distinct chunk once.  A cut may fall inside a token, so each join between
chunks is repaired: the text around it is encoded anew, out to the nearest place on
either side where both encodings must agree.  That is white space after another
character: the tokenizer always begins a token there, whatever stands before.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordtide.llm.corpus import byte_view, corpus_table, text_slices

VOCABULARY = "byte_bpe_50k.json"
#: Bytes that decide whether a chunk begins after them, and the average bytes of a chunk.
WINDOW, CHUNK = 8, 96
#: Words and chunks that a worker is sure to remember; it holds twice as many at most.
WORDS, CHUNKS = 250_000, 50_000
#: Texts encoded in one call.
_ENCODED = 4096
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 32, WINDOW, dtype=np.uint32) | np.uint32(1)
#: White space and other characters.  Python counts 1C to 1F as white space, the tokenizer does not.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_FIRST_START = re.compile(f"{_OTHER}(?={_SPACE})")
_LAST_START = re.compile(f"(?s:.*){_OTHER}(?={_SPACE})")
#: Words with the white space before them.  A token also ends between a letter and a mark or digit, but for the special
#: ones, and these begin with a mark.
_WORD = re.compile(f"{_SPACE}*(?:[A-Za-z]+(?=[!-@\\[-`{{-~])|{_OTHER}+)|{_SPACE}+")


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Positions of the bytes that begin a chunk: always that of a character, and never within the first few."""
    if len(data) <= WINDOW:
        return np.zeros(0, np.int64)
    values = data.astype(np.uint32) + np.uint32(1)
    rolling = np.zeros(len(data) - WINDOW, np.uint32)
    for k, factor in enumerate(_FACTORS):
        rolling += values[k:k + len(rolling)] * factor
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x2C1B3C6D)
    return np.flatnonzero((rolling < np.uint32((1 << 32) // CHUNK)) & (data[WINDOW:] & 0xC0 != 0x80)) + WINDOW


class Remembered(dict):
    """A dictionary that forgets entries not asked for in a long time."""

    def __init__(self, most: int) -> None:
        super().__init__()
        self.most, self.older = most, {}

    def lacking(self, keys: set) -> set:
        """The keys that are not known.  The others stay in memory for now."""
        keys = keys - self.keys()
        known = keys & self.older.keys()
        self.update((key, self.older[key]) for key in known)
        return keys - known

    def age(self) -> None:
        """Once the dictionary is full, forget what was not asked for since the last time."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()


class ChunkEncoder:
    """Encodes texts, each distinct chunk and each distinct word once."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words, self.chunks = Remembered(WORDS), Remembered(CHUNKS)

    def _ids(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that begin and end where words do."""
        texts = [_WORD.findall(text) for text in texts]
        new = list(self.words.lacking(set(chain.from_iterable(texts))))
        for at in range(0, len(new), _ENCODED):  # few at a time: an encoding takes far more memory than its ids
            some = new[at:at + _ENCODED]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.words[word] = array("i", found.ids).tobytes()
        return [b"".join(map(self.words.__getitem__, words)) for words in texts]

    def _learn(self, chunks: set[bytes]) -> None:
        """Remember where words begin after white space in new chunks, first and last, and the ids between these places."""
        bounds, inner = [], []
        for chunk in chunks:
            text = chunk.decode()
            if first := _FIRST_START.search(text):
                a, b = first.end(), _LAST_START.match(text).end()
                bounds.append((chunk, len(text[:a].encode()), len(text[:b].encode())))
                inner.append(text[a:b])
            else:
                self.chunks[chunk] = None
        self.chunks.update((chunk, (a, b, ids)) for (chunk, a, b), ids in zip(bounds, self._ids(inner), strict=True))

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of each text as 32-bit integers in a row; a null text counts as an empty one."""
        self.words.age()
        self.chunks.age()
        data, offsets = byte_view(column)
        raw = data.tobytes()
        starts = np.unique(np.concatenate((chunk_starts(data), offsets)))  # a text always begins a chunk
        first, starts = np.searchsorted(starts, offsets).tolist(), starts.tolist()
        chunks = [raw[a:b] for a, b in zip(starts, starts[1:], strict=False)]
        self._learn(self.chunks.lacking(set(chunks)))
        joins, inner, counts = [], [], []
        for i, (begin, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist(), strict=False)):
            before = len(joins)
            for k in range(first[i], first[i + 1]):
                if (known := self.chunks[chunks[k]]) is not None:
                    joins.append(raw[begin:starts[k] + known[0]].decode())
                    inner.append(known[2])
                    begin = starts[k] + known[1]
            joins.append(raw[begin:end].decode())
            inner.append(b"")
            counts.append(len(joins) - before)
        parts = [part for pair in zip(self._ids(joins), inner, strict=True) for part in pair]
        ends = (2 * np.cumsum([0, *counts])).tolist()
        return [b"".join(parts[a:b]) for a, b in zip(ends, ends[1:], strict=False)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


@lru_cache(maxsize=1)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id stands for; a special token stands for its own text."""
    tokenizer = _encoder(path).tokenizer
    # printable bytes stand for themselves in the vocabulary, the others for characters from 256 on
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    out = [b""] * tokenizer.get_vocab_size()
    special = {i: token.content.encode() for i, token in tokenizer.get_added_tokens_decoder().items()}
    for token, i in tokenizer.get_vocab().items():
        out[i] = special[i] if i in special else bytes(letters[c] for c in token)
    return out


def _decoded(ids: list[int], known: list[bytes]) -> str:
    return b"".join([known[i] for i in ids]).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: str, decode: bool = False) -> DataFrame:
    """Token ids of every row's whole ``text``: ``doc_id`` and ``ids``, an array of integers.

    ``vocabulary`` names a byte-level tokenizer file on every machine.  Special tokens
    are added nowhere, but recognised in the text.  A null or empty text has no ids.
    Repeated rows are encoded each, other columns are left out, and an empty table gives
    an empty one.  A very long text is encoded in one task, as a whole.  ``decode`` adds
    ``decoded``, the text that the ids stand for, within the same worker process.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                found = encoder.encode(part.column("text"))
                offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
                ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(found))])
                out = {"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(offsets), ids)}
                if decode:
                    known = token_bytes(vocabulary)
                    out["decoded"] = pa.array([_decoded(memoryview(x).cast("i").tolist(), known) for x in found], pa.string())
                yield pa.record_batch(out)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>" + ", decoded string" * decode)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The texts that ``ids`` stand for, special tokens included: all columns of ``encoded``, then ``decoded``.

    Null ids give a null text, and no ids an empty one.  Bytes that form no character
    become U+FFFD.  An id that the vocabulary lacks is an error.
    """
    schema = encoded.select("*", F.lit(None).cast("string").alias("decoded")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_bytes(vocabulary)
        for batch in batches:
            texts = [None if ids.as_py() is None else _decoded(ids.values.to_pylist(), known) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every stored document and decode it again: the number of tokens, and digests of the ids and of the text.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    decoded = encode_documents(corpus_table(spark, tables_dir, "documents"), vocabulary, decode=True)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
