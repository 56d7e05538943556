"""Pack tokenised documents into training sequences of a fixed length.

Only documents longer than a sequence are cut, into pieces that fill one each.
All others are bins-and-items: pieces are dealt into blocks, each block is packed
by best fit, and a block that misses its lower bound is improved by a grouping
genetic algorithm.  Islands evolve apart, and their best packings migrate to the
next island between epochs.  Sequences with room left are opened again and packed
together with those of other blocks, until one block holds all that is left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from wordtide.llm.corpus import byte_view, corpus_table, hashed_words, held, text_slices
from wordtide.session import materialize

SEQUENCE = 2048
#: Pieces that one task packs together.
BLOCK = 4096
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 2, 12, 4
#: A sequence with more free tokens than this is opened again in the next round.
ROOM = 8
#: Words whose ids a worker remembers between batches.
_REMEMBERED = 1_000_000
#: Words encoded in one call.
_ENCODED = 4096
VOCABULARY = "word_bpe_49k.json"


class WordIds:
    """Token ids of whole words.  The tokenizer never joins words, so each distinct word is encoded once."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.words, self.first, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets between them."""
        ids, lengths = [np.zeros(0, np.uint32)], [0]
        for at in range(0, len(texts), _ENCODED):  # few at a time: an encoding takes far more memory than its ids
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at:at + _ENCODED], add_special_tokens=False)]
            lengths += map(len, found)
            ids.append(np.fromiter((i for x in found for i in x), np.uint32))
        return np.concatenate(ids), np.cumsum(lengths, dtype=np.int64)

    def of_texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text, and the offsets between the texts."""
        data, offsets = byte_view(column)
        words, starts, ends, text_first = hashed_words(data, offsets)
        distinct, index, inverse = np.unique(words, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, distinct), max(0, len(self.words) - 1))
        known = self.words[at] == distinct if len(self.words) else np.zeros(len(distinct), bool)
        raw = data.tobytes()
        new_ids, new_first = self.encode([raw[starts[i]:ends[i]].decode() for i in index[~known]])
        ids, lengths = np.concatenate((self.ids, new_ids)), np.empty(len(distinct), np.int64)
        begin = np.empty(len(distinct), np.int64)
        if known.any():
            begin[known], lengths[known] = self.first[at[known]], np.diff(self.first)[at[known]]
        begin[~known], lengths[~known] = new_first[:-1] + len(self.ids), np.diff(new_first)
        out_lengths = lengths[inverse]
        word_first = np.concatenate(([0], np.cumsum(out_lengths)))
        out = ids[np.repeat(begin[inverse] - word_first[:-1], out_lengths) + np.arange(word_first[-1])]
        if len(self.words) + len(new_first) <= _REMEMBERED:
            self._remember(distinct[~known], new_ids, new_first)
        return out, word_first[text_first]

    def _remember(self, words: np.ndarray, ids: np.ndarray, first: np.ndarray) -> None:
        every = np.concatenate((self.words, words))
        order = np.argsort(every)
        lengths = np.concatenate((np.diff(self.first), np.diff(first)))[order]
        begin = np.concatenate((self.first[:-1], first[:-1] + len(self.ids)))[order]
        new_first = np.concatenate(([0], np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, ids))[np.repeat(begin - new_first[:-1], lengths) + np.arange(new_first[-1])]
        self.words, self.first = every[order], new_first


def tokenized_pieces(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Cut every row of ``docs`` (``doc_id``, ``text``) into pieces of at most ``sequence`` tokens.

    A document's tokens are its text's ids, then id 0; null counts as an empty
    text.  Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, and
    the ``ids`` themselves if wanted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = held((WordIds, vocabulary), lambda: WordIds(vocabulary))
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, first = words.of_texts(part.column("text"))
                # special tokens are told apart by case, so texts with any are encoded whole
                texts = part.column("text")
                special = np.flatnonzero(pc.fill_null(pc.match_substring(texts, "<|"), False).to_numpy(zero_copy_only=False))
                marked = {i: words.encode([texts[i].as_py()])[0] for i in special.tolist()}
                rows, pieces = [], []
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    own = np.append(marked.get(i, ids[first[i]:first[i + 1]]), np.uint32(0)).astype("<u4")
                    for k, at in enumerate(range(0, len(own), sequence)):
                        piece = own[at:at + sequence]
                        rows.append((doc_id, k, at, len(piece), crc32(piece.tobytes())))
                        pieces += [piece] * with_ids
                columns = list(zip(*rows, strict=True))
                out = {"doc_id": pa.array(columns[0], pa.int64()), "piece": pa.array(columns[1], pa.int32()), "start": pa.array(columns[2], pa.int64()),
                       "length": pa.array(columns[3], pa.int64()), "ids_crc32": pa.array(columns[4], pa.int64())}
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *columns[3]]), pa.int32()), pa.array(np.concatenate(pieces).view(np.int32)))
                yield pa.record_batch(out)
        pa.default_memory_pool().release_unused()  # the worker process lives on beside the next stages

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def least_bins(lengths: np.ndarray, size: int) -> int:
    """Lower bound on the number of bins: items over half a bin never share one, and small ones fill what is left."""
    lengths = np.sort(lengths)
    sums = np.concatenate(([0], np.cumsum(lengths)))
    half = np.searchsorted(lengths, size // 2, "right")
    cuts = np.unique(np.concatenate(([0], lengths[:half])))
    alone = np.searchsorted(lengths, size - cuts, "right")
    low = np.searchsorted(lengths, cuts, "left")
    room = (alone - half) * size - (sums[alone] - sums[half])
    return int(max(0, (len(lengths) - half + np.maximum(0, -((room - (sums[half] - sums[low])) // size))).max(initial=0)))


def best_fit(items: np.ndarray, lengths: np.ndarray, size: int, bins: list[list[int]] | None = None) -> list[list[int]]:
    """Put items, longest first, each into the fullest bin that has room for it."""
    bins = [list(b) for b in bins or ()]
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit r is set while some bin has r tokens free
    for b, own in enumerate(bins):
        room = size - int(lengths[own].sum())
        by_room[room].append(b)
        open_rooms |= 1 << room
    for item in items[np.argsort(-lengths[items], kind="stable")].tolist():
        need = int(lengths[item])
        fitting = open_rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[b].append(item)
        else:
            room, b = size, len(bins)
            bins.append([item])
        by_room[room - need].append(b)
        open_rooms |= 1 << (room - need)
    return bins


def _fitness(bins: list[list[int]], lengths: np.ndarray, size: int) -> tuple[int, float]:
    """Fewer bins are better, and of as many, those that are either full or nearly empty."""
    fills = np.array([lengths[b].sum() for b in bins]) / size
    return len(bins), -float((fills**2).sum())


def crossover(own: list[list[int]], other: list[list[int]], lengths: np.ndarray, size: int, rng: np.random.Generator) -> list[list[int]]:
    """Inject well-filled bins of another packing whole; bins that share items with them are dissolved and refilled."""
    fills = np.array([lengths[b].sum() for b in other])
    good = np.flatnonzero(fills >= np.quantile(fills, 0.5))
    injected = [other[i] for i in rng.choice(good, max(1, len(good) // 4), replace=False)]
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in own:
        if taken.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in taken]
    # a few poorly filled bins are dissolved too
    kept.sort(key=lambda b: lengths[b].sum())
    for b in kept[:max(1, len(kept) // 50)]:
        displaced += b
    return best_fit(np.array(displaced, np.int64), lengths, size, injected + kept[max(1, len(kept) // 50):])


def evolve(lengths: np.ndarray, size: int, starts: list[list[list[int]]], seed: int, generations: int = GENERATIONS) -> list[list[int]]:
    """Improve the given packings for some generations; returns the best one."""
    rng, least = np.random.default_rng(seed), least_bins(lengths, size)
    score = lambda bins: _fitness(bins, lengths, size)
    population = sorted(starts, key=score)
    while len(population) < POPULATION:
        some = rng.random(len(population[0])) < 0.5
        loose = np.array([i for b, out in zip(population[0], some, strict=True) if out for i in b], np.int64)
        rng.shuffle(loose)
        kept = [b for b, out in zip(population[0], some, strict=True) if not out]
        population.append(best_fit(loose[len(loose) // 2:], lengths, size, best_fit(loose[:len(loose) // 2], lengths, size, kept)))
    for _ in range(generations):
        if len(population[0]) <= least:
            break
        a, b = rng.choice(len(population), 2, replace=False)
        population = sorted([*population, crossover(population[a], population[b], lengths, size, rng)], key=score)[:POPULATION]
    return min(population, key=score)


def _numbers(bins: list[list[int]], n: int) -> np.ndarray:
    """The bin of each item."""
    out = np.empty(n, np.int64)
    for number, own in enumerate(bins):
        out[own] = number
    return out


def _bins(numbers: np.ndarray) -> list[list[int]]:
    order = np.argsort(numbers, kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def _pack_blocks(items: DataFrame, size: int) -> DataFrame:
    """Pack each ``block`` of ``items`` (``key``, ``length``) on its own; adds ``bin``, numbered from 0 in each block."""
    shape = "key long, length long, block long, island int, bin long, n_bins long, done boolean"

    def first(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", ignore_index=True)
        lengths = rows.length.to_numpy()
        bins = best_fit(np.arange(len(rows)), lengths, size)
        return rows.assign(island=0, bin=_numbers(bins, len(rows)), n_bins=len(bins), done=len(bins) <= least_bins(lengths, size))

    def improve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", ignore_index=True)
        lengths, island = rows.length.to_numpy(), int(rows.island[0])
        starts = [_bins(rows.bin.to_numpy()), _bins(rows.migrant.to_numpy())]
        bins = evolve(lengths, size, starts, seed=int(rows.block[0]) * ISLANDS + island)
        return rows.drop(columns="migrant").assign(bin=_numbers(bins, len(rows)), n_bins=len(bins), done=len(bins) <= least_bins(lengths, size))

    packed = materialize(items.groupBy("block").applyInPandas(first, shape), "packed-blocks")
    solved, rest = packed.where("done"), packed.where("NOT done")
    if rest.isEmpty():
        return solved
    islands = rest.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS))))).withColumn("migrant", F.col("bin"))
    for epoch in range(EPOCHS):
        islands = materialize(islands.groupBy("block", "island").applyInPandas(improve, shape), "packed-islands")
        if epoch < EPOCHS - 1:  # each island gets the best packing of the one before it
            migrants = islands.select("block", "key", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("bin").alias("migrant"))
            islands = islands.join(migrants, ["block", "key", "island"])
    best = islands.groupBy("block").agg(F.min_by("island", F.struct("n_bins", "island")).alias("island"))
    return solved.unionByName(islands.join(best, ["block", "island"]))


def packed_sequences(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which has a ``length`` of 1 to ``sequence``.

    Offsets have no gaps.  ``pieces`` should be a stored table: it is read in
    each round.
    """
    keyed = materialize(pieces.withColumn("_key", F.monotonically_increasing_id()), "pieces")
    left = keyed.where(F.col("length") < sequence).select(F.col("_key").alias("key"), "length")
    n, level, places = left.count(), 0, []
    while n:
        blocks = -(-n // BLOCK)
        items = left.withColumn("block", F.pmod(F.xxhash64("key", F.lit(level)), F.lit(blocks)))
        one = Window.partitionBy("block", "bin")
        packed = materialize(_pack_blocks(items, sequence)
                             .withColumn("offset", F.sum("length").over(one.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
                             .withColumn("room", sequence - F.sum("length").over(one))
                             .select("key", "length", "offset", "room", ((F.col("block") * BLOCK * 4 + F.col("bin")) * 64 + level + 1).alias("sequence_id")), "packed-round")
        closed = F.lit(True) if blocks == 1 or level == 60 else F.col("room") <= ROOM
        places.append(packed.where(closed).select("key", "offset", "sequence_id"))
        left, level = packed.where(~closed).select("key", "length"), level + 1
        n = 0 if blocks == 1 else left.count()
    full = keyed.where(F.col("length") >= sequence).withColumn("offset", F.lit(0).cast("long")).withColumn("sequence_id", F.col("_key") * 64).drop("_key")
    if not places:
        return full.select(*pieces.columns, "sequence_id", "offset")
    placed = places[0]
    for more in places[1:]:
        placed = placed.unionByName(more)
    return full.unionByName(keyed.join(placed, F.col("_key") == F.col("key")).drop("_key", "key")).select(*pieces.columns, "sequence_id", "offset")


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every stored document in the packed sequences."""
    return packed_sequences(tokenized_pieces(corpus_table(spark, tables_dir, "documents"), vocabulary_path(), with_ids=False))
