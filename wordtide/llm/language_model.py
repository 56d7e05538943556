"""Score texts with a language model over pairs of words, learned from most of the corpus.

The probability of a word w after v is (c(v, w) + m p(w)) / (c(v) + m): counts of
pairs, smoothed towards the single word.  Its numerator only concerns w and its
contexts, so the model is cut by the hash of w, and each part is a trie in
Elias-Fano coding that one task holds.

Texts are kept in chunks with a dictionary each.  A chunk asks every part once for
each different word and pair in it, in sorted order, and the answers come back in
the same order without keys.  The model is thus never copied to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.corpus import byte_view, corpus_table, hashed_words, restored, squeezed, text_slices
from wordtide.llm.elias_fano import PairTrie
from wordtide.session import materialize

#: Weight of the single-word probability against the counts of pairs.
SMOOTHING = 300.0
#: The folds of ids, and the one that is held out of the training.
FOLDS, HELD_OUT = 5, 1
#: Bytes of text in a chunk, and characters of text for each part of the model.
CHUNK_BYTES, PART_CHARS = 12 << 20, 12_000_000
#: Bits of a context's hash in the trie.
CONTEXT_BITS = 24
#: The end of a text is a token, and the context of the next text's first word.
END = np.uint64(0x5DEECE66D1234567)
#: Codes 1 to 255 cover these decimal logarithms evenly; 0 means that a pair is not in the model.
_LOWEST, _STEP = -8.0, 16 / 254


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the training: a checksum of its id falls into the held-out fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT, F.lit(False))


_CHUNK = "chunk long, docs binary, held binary, sizes binary, words binary, tokens binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents, their numbers of tokens, the dictionary, and all tokens as places in it."""
    for batch in batches:
        for part in text_slices(batch, "text", CHUNK_BYTES):
            words, _, _, first = hashed_words(*byte_view(part.column("text")))
            words, tokens = np.unique(np.concatenate((np.insert(words, first[1:], END), [END])), return_inverse=True)
            ids = part.column("doc_id")
            yield pa.record_batch({
                "chunk": part.column("row")[:1], "docs": pa.array([squeezed(np.array([-1 if x is None else x for x in ids.to_pylist()], np.int64))]),
                "held": pa.array([squeezed(np.array(part.column("held").to_pylist(), bool))]), "sizes": pa.array([squeezed((np.diff(first) + 1).astype(np.int32))]),
                "words": pa.array([squeezed(words)]), "tokens": pa.array([squeezed(tokens[:-1].astype(np.uint32))])})


class _Chunk:
    """One stored chunk, and its different pairs in the order in which the model is asked for them."""

    def __init__(self, row: dict) -> None:
        self.docs, self.held = restored(row["docs"], np.int64), restored(row["held"], bool)
        self.sizes, self.words = restored(row["sizes"], np.int32), restored(row["words"], np.uint64)
        self.tokens = restored(row["tokens"], np.uint32).astype(np.int64)
        self.trained = ~np.repeat(self.held, self.sizes)

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.tokens[self.trained], minlength=len(self.words))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word and word before it of each different pair, its training count, and each token's pair."""
        end = int(np.searchsorted(self.words, END))
        before = np.concatenate(([end], self.tokens[:-1]))[:len(self.tokens)]  # a text begins after the end of another
        pair, of_token = np.unique(self.tokens * len(self.words) + before, return_inverse=True)
        return *np.divmod(pair, len(self.words)), np.bincount(of_token[self.trained], minlength=len(pair)), of_token


def _context(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CONTEXT_BITS)).astype(np.uint32)


def _seen_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Different training words of each chunk by part of the model."""
    for batch in batches:
        for row in batch.to_pylist():
            chunk = _Chunk(row)
            seen = chunk.words[chunk.word_counts() > 0]
            part = seen % np.uint64(parts)
            for p in np.unique(part).tolist():
                yield pa.record_batch({"part": pa.array([p], pa.int32()), "words": pa.array([squeezed(seen[part == p])])})


def _questions(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Each chunk's words and pairs with their training counts, by part of the model."""
    for batch in batches:
        for row in batch.to_pylist():
            chunk = _Chunk(row)
            counts, (word, before, pair_counts, _) = chunk.word_counts(), chunk.pairs()
            pairs_of, part = np.bincount(word, minlength=len(chunk.words)), chunk.words % np.uint64(parts)
            contexts, order, of_pair = _context(chunk.words)[before], np.argsort(part, kind="stable"), part[word]
            pair_order = np.argsort(of_pair, kind="stable")
            cuts, pair_cuts = np.searchsorted(part[order], np.arange(parts + 1)), np.searchsorted(of_pair[pair_order], np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(cuts)).tolist():
                w, q = order[cuts[p]:cuts[p + 1]], pair_order[pair_cuts[p]:pair_cuts[p + 1]]
                yield pa.record_batch({"part": pa.array([p], pa.int32()), "chunk": pa.array([row["chunk"]], pa.int64()), "words": pa.array([squeezed(chunk.words[w])]),
                                       "counts": pa.array([squeezed(counts[w].astype(np.int32))]), "pairs_of": pa.array([squeezed(pairs_of[w].astype(np.int32))]),
                                       "contexts": pa.array([squeezed(contexts[q])]), "pair_counts": pa.array([squeezed(pair_counts[q].astype(np.int32))])})


def _answers(rows: pa.Table, total: int, distinct: int) -> pa.Table:
    """Build one part of the model from all chunks' counts, and look up what each chunk asks for."""
    column = lambda name, kind: [restored(x, kind) for x in rows.column(name).to_pylist()]
    asked, pairs_of, contexts = column("words", np.uint64), column("pairs_of", np.int32), column("contexts", np.uint32)
    words, at = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(at, np.concatenate(column("counts", np.int32)), len(words)).astype(np.int64)
    pair = np.repeat(at, np.concatenate(pairs_of)) << CONTEXT_BITS | np.concatenate(contexts)
    pair_counts = np.concatenate(column("pair_counts", np.int32))
    pair, pair_at = np.unique(pair[pair_counts > 0], return_inverse=True)
    pair_counts = np.bincount(pair_at, pair_counts[pair_counts > 0], len(pair))
    word = pair >> CONTEXT_BITS
    value = np.log10(pair_counts + SMOOTHING * (counts[word] + 0.5) / (total + 0.5 * (distinct + 1)))
    codes = np.clip(np.rint((value - _LOWEST) / _STEP), 0, 254).astype(np.uint8) + np.uint8(1)
    trie = PairTrie(words, np.bincount(word, minlength=len(words)), pair & (1 << CONTEXT_BITS) - 1, CONTEXT_BITS, codes)
    found, pair_codes = [], []
    for own, n, before in zip(asked, pairs_of, contexts, strict=True):
        number = trie.find_words(own)
        found.append(squeezed(counts[number]))
        pair_codes.append(squeezed(trie.find_pairs(np.repeat(number, n), before)))
    return pa.table({"chunk": rows.column("chunk"), "part": rows.column("part"), "found": pa.array(found, pa.binary()), "codes": pa.array(pair_codes, pa.binary())})


def _scores(chunks: pa.Table, answers: pa.Table, parts: int, total: int, distinct: int) -> pa.Table:
    """Put the answers back in the chunk's order and add up the tokens of each text."""
    out = []
    for row in chunks.to_pylist():
        chunk = _Chunk(row)
        word, before, _, of_token = chunk.pairs()
        counts, codes = np.zeros(len(chunk.words), np.int64), np.zeros(len(word), np.uint8)
        order, pair_order = np.argsort(chunk.words % np.uint64(parts), kind="stable"), np.argsort((chunk.words % np.uint64(parts))[word], kind="stable")
        answered = sorted(zip(*(answers.column(c).to_pylist() for c in ("part", "found", "codes")), strict=True))
        counts[order] = np.concatenate([restored(x[1], np.int64) for x in answered])
        codes[pair_order] = np.concatenate([restored(x[2], np.uint8) for x in answered])
        single = (counts + 0.5) / (total + 0.5 * (distinct + 1))
        above = np.where(codes > 0, _LOWEST + _STEP * (codes.astype(float) - 1), np.log10(SMOOTHING * single[word]))
        pair_score = above - np.log10(counts[before] + SMOOTHING)
        first = np.cumsum(chunk.sizes) - chunk.sizes
        of_text = lambda values: np.add.reduceat(values, first) if len(first) else np.zeros(0, values.dtype)
        out.append(pa.table({"doc_id": pa.array(chunk.docs, mask=chunk.docs < 0), "held_out": pa.array(chunk.held), "n_tokens": chunk.sizes.astype(np.int64),
                             "n_known": of_text((counts > 0)[chunk.tokens].astype(np.int64)), "train_tokens": np.full(len(chunk.docs), total),
                             "base_score": of_text(np.log10(single)[chunk.tokens]), "score": of_text(pair_score[of_token])}))
    return pa.concat_tables(out)


_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(docs: DataFrame, held: Column) -> DataFrame:
    """Log10 probability of every row of ``docs`` (``doc_id``, ``text``) under a model learned from the rows that are not ``held``.

    ``base_score`` takes words one by one, ``score`` with the word before.  A null
    text is an empty one, which still has its end as a token.  Ids are not
    negative; a null id stays null.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", held.alias("held"), F.monotonically_increasing_id().alias("row"))
    chunks = materialize(rows.mapInArrow(_chunks, _CHUNK), "text-chunks")
    parts = max(16, int((docs.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS))

    def sizes(rows: pa.Table) -> pa.Table:
        return pa.table({"n": [len(np.unique(np.concatenate([restored(x, np.uint64) for x in rows.column("words").to_pylist()])))]})

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"n": pa.array([int(_Chunk(row).trained.sum()) for row in batch.to_pylist()], pa.int64())})

    total = chunks.mapInArrow(trained, "n long").agg(F.sum("n")).first()[0] or 0
    distinct = (chunks.mapInArrow(lambda b: _seen_words(b, parts), "part int, words binary").groupBy("part").applyInArrow(sizes, "n long").agg(F.sum("n")).first()[0] or 0)
    answers = (chunks.mapInArrow(lambda b: _questions(b, parts), "part int, chunk long, words binary, counts binary, pairs_of binary, contexts binary, pair_counts binary")
               .groupBy("part").applyInArrow(lambda rows: _answers(rows, total, distinct), "chunk long, part int, found binary, codes binary"))
    return (chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(lambda own, answered: _scores(own, answered, parts, total, distinct), _SCORES))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every stored document, learned from those outside the held-out fold."""
    return score_documents(corpus_table(spark, tables_dir, "documents"), held_out(F.col("doc_id")))
