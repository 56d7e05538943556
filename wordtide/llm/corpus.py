"""Reading corpus tables, and cutting texts into hashed words without a Python loop per word."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.sources.tables import spread, table_path

#: Odd multiplier of the polynomial word hash, and its inverse modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: One random 64-bit value for each (lower-cased) byte.
_BYTE_VALUE = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


_held: dict = {}


def held[T](key: object, make: Callable[[], T]) -> T:
    """A large object that a worker process keeps from one task to the next, until it is asked for another."""
    if key not in _held:
        release()
        _held[key] = make()
    return _held[key]


def release() -> None:
    """Give back the memory that earlier tasks have left in this worker process, which may run those of any operator."""
    if _held:
        _held.clear()
        gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc keeps freed memory otherwise
        trim(0)


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored corpus table, spread over the task slots when it comes in too few splits."""
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the n + 1 offsets between them; a null text has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return (data[offsets[0]:offsets[-1]], offsets - offsets[0]) if len(texts) else (data[:0], np.zeros(1, np.int64))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of bytes other than ASCII white space) of every text.

    Returns the words' 64-bit hashes with A-Z lower-cased, their start and end
    bytes, and the n + 1 offsets that say which words belong to which text.
    """
    word = np.concatenate(([False], ~_IS_SPACE[data], [False]))
    inner = offsets[1:-1]
    starts_mask = word[1:-1] & ~word[:-2]
    starts_mask[inner[inner < len(data)]] |= word[1:-1][inner[inner < len(data)]]
    starts = np.flatnonzero(starts_mask)
    # a word ends before white space, or where the next text begins
    ends_mask = word[1:-1] & ~word[2:]
    ends_mask[inner[inner > 0] - 1] |= word[1:-1][inner[inner > 0] - 1]
    ends = np.flatnonzero(ends_mask) + 1
    hashes = np.empty(len(starts), np.uint64)
    step = 1 << 18  # bytes hashed at a time, so that the sums stay in the cache
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + step, "right")))
        piece = _BYTE_VALUE[data[low:ends[to - 1]]]
        size = max(step, 1 << (len(piece) - 1).bit_length())  # beyond step only for a single long word
        prefix = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _powers(size, _BASE)[:len(piece)], out=prefix[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = mix64((prefix[e] - prefix[s]) * _powers(size, _INVERSE)[s] + (e - s).astype(np.uint64))
        at = to
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k:k + n]
    return mix64(total + np.uint64(size))


def text_slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice holds at most ``most`` bytes of the column, or a single longer value."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def in_parts(batches: Iterator[pa.RecordBatch], parts: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """What ``parts`` makes of each batch.  Neither a batch nor a part stays in the worker's memory after its turn."""
    release()
    for batch in batches:
        yield from parts(batch)
        del batch
    release()


def squeezed(values: np.ndarray) -> bytes:
    """The values as compressed bytes; equal places of all numbers stand together, as the high ones rarely vary."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def restored(value: bytes, kind: type) -> np.ndarray:
    """The values that ``squeezed`` turned into bytes."""
    planes = pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def dealt(groups: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each group number that occurs, with the group's values of each column as bytes."""
    order = np.argsort(groups, kind="stable")
    present, first = np.unique(groups[order], return_index=True)
    cuts = [*first.tolist(), len(order)]
    out = {"group": pa.array(present.astype(np.int32))}
    for name, values in columns.items():
        values = values[order]
        out[name] = pa.array([squeezed(values[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
    return pa.record_batch(out)


def undealt(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    """All values of one column that ``dealt`` turned into bytes."""
    return np.concatenate([restored(x, kind) for x in rows.column(name).to_pylist()])


#: Bits of a hash filter; 2 MB at any size of corpus.
FILTER_BITS = 24


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A filter of fixed size that knows the 64-bit values in the only column of ``hashes``.

    It lets through every value it was given, and others the more often the more
    it was given.  What passes still has to be compared.
    """
    slots = hashes.select(F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS).alias("slot"))
    words = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    # fetched in one job; an iterator starts one for each partition
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("bits")).toArrow()
    words[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return words


def passing(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that a filter lets through."""
    slots = hashes >> np.uint64(64 - FILTER_BITS)
    return np.flatnonzero(words[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))
