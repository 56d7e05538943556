"""Label the languages of a text word by word, and the text by its main language.

A word's script leaves only the languages written in it.  Each of these scores
the word with a byte-trigram model, and Viterbi decoding with a penalty for each
switch joins the words into spans of one language, so that a foreign name does
not break a span but a foreign sentence does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.corpus import byte_view, corpus_table, release, text_slices

#: Documents of each language that the model is fitted on, about, drawn by a hash of their id.
#: A language with fewer documents is learned from all of them.
TRAINING_DOCUMENTS = 20_000
#: Cost of changing the language between two words, in nats.
SWITCH = 12.0
#: The folds of ids, and the one that is held out of the training.
FOLDS, HELD_OUT = 4, 2

_BUCKETS = 1 << 16
_SPACE = 0x20
#: First bytes of two- and three-byte letters, by script.
_SCRIPTS = {
    "latin": [*range(0xC3, 0xCB)], "greek": [0xCD, 0xCE, 0xCF], "cyrillic": [0xD0, 0xD1, 0xD2, 0xD3], "armenian": [0xD4, 0xD5],
    "hebrew": [0xD7], "arabic": [0xD8, 0xD9, 0xDA, 0xDB], "indic": [0xE0], "kana": [0xE3],
    "han": [0xE4, 0xE5, 0xE6, 0xE7, 0xE8, 0xE9], "hangul": [0xEA, 0xEB, 0xEC, 0xED],
}
_FOLDED = np.full(256, _SPACE, np.uint8)
_FOLDED[128:] = np.arange(128, 256)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_SCRIPT_BIT = np.zeros(256, np.uint16)
_SCRIPT_BIT[97:123] = _SCRIPT_BIT[65:91] = 1
for _bit, _leads in enumerate(_SCRIPTS.values()):
    _SCRIPT_BIT[_leads] = 1 << _bit


@dataclass
class LanguageModel:
    """``scores``: log probability of each trigram bucket by language; ``scripts``: bits of the scripts it is written in."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that ends at each byte; digits and ASCII punctuation count as spaces."""
    folded = np.concatenate((np.full(2, _SPACE, np.uint32), _FOLDED[data].astype(np.uint32)))
    return ((folded[2:] * np.uint32(0x9E3779B1) ^ folded[1:-1] * np.uint32(0x85EBCA77) ^ folded[:-2] * np.uint32(0xC2B2AE3D)) >> np.uint32(16))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of each language in this task's texts."""
    release()
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in text_slices(batch, "text"):
            labels = np.array(part.column("lang").to_pylist(), object)
            data, offsets = byte_view(part.column("text"))
            buckets, scripts = _trigrams(data), _SCRIPT_BIT[data]
            for i, lang in enumerate(labels):
                own = counts.setdefault(lang, np.zeros(_BUCKETS + len(_SCRIPTS), np.int64))
                own[:_BUCKETS] += np.bincount(buckets[offsets[i]:offsets[i + 1]], minlength=_BUCKETS) if offsets[i + 1] - offsets[i] > _BUCKETS else 0
                if offsets[i + 1] - offsets[i] <= _BUCKETS:
                    np.add.at(own, buckets[offsets[i]:offsets[i + 1]], 1)
                seen = np.bincount(scripts[offsets[i]:offsets[i + 1]], minlength=1 << len(_SCRIPTS))
                own[_BUCKETS:] += seen[1 << np.arange(len(_SCRIPTS))]
    yield pa.record_batch({"lang": pa.array(list(counts), pa.string()), "counts": pa.array([c.tobytes() for c in counts.values()], pa.binary())})


def train_language_model(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit the trigram model on about ``most`` documents of each ``lang``, or all if it has fewer, drawn by a hash of ``doc_id``.

    The document with the smallest hash is always drawn, so no language is left out.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.shiftrightunsigned(F.xxhash64("doc_id"), 12).alias("_draw"))
    limits = labelled.groupBy("lang").agg(F.greatest(F.min("_draw"), (F.lit(float(most)) / F.count("*") * (1 << 52)).cast("long")).alias("_limit"))
    drawn = labelled.join(F.broadcast(limits), "lang").where(F.col("_draw") <= F.col("_limit")).select("lang", "text")
    total: dict[str, np.ndarray] = {}
    for row in drawn.coalesce(8).mapInArrow(_count, "lang string, counts binary").toLocalIterator():
        total[row.lang] = total.get(row.lang, 0) + np.frombuffer(row.counts, np.int64)
    languages = sorted(total)
    counts = np.array([total[x] for x in languages]).reshape(len(languages), _BUCKETS + len(_SCRIPTS))
    grams = counts[:, :_BUCKETS] + 0.1
    used = counts[:, _BUCKETS:] >= np.maximum(1, 0.01 * counts[:, _BUCKETS:].sum(1, keepdims=True))
    return LanguageModel(languages, np.log(grams / grams.sum(1, keepdims=True)).astype(np.float32), used @ (1 << np.arange(len(_SCRIPTS))))


def _decode(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Best language of every word.  Text i has the words from ``first[i]`` to ``first[i + 1]``; all texts advance together."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    start, alive = first[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    back = np.empty(scores.shape, np.int16)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(alive):
        at, now = start[:n] + t, best[:n]
        top = now.argmax(1)
        change = now[np.arange(n), top] - SWITCH
        back[at] = np.where(now >= change[:, None], own, top[:, None])
        best[:n] = np.maximum(now, change[:, None]) + scores[at]
    label = np.empty(len(scores), np.int64)
    state = best.argmax(1)
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        at = start[:n] + t
        label[at] = state[:n]
        state[:n] = back[at, state[:n]]
    return label


def label_words(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start bytes, language and number of letters of all words, and the offsets between the texts' words."""
    folded = _FOLDED[data]
    letter = folded != _SPACE
    begins = letter & np.concatenate(([True], ~letter[:-1]))
    begins[offsets[:-1][offsets[:-1] < len(data)]] |= letter[offsets[:-1][offsets[:-1] < len(data)]]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return starts, starts, starts, first
    buckets = _trigrams(data)
    scores = np.stack([np.add.reduceat(row[buckets], starts) for row in model.scores], axis=1)
    scripts = np.bitwise_or.reduceat(_SCRIPT_BIT[data], starts)
    left_out = (scripts[:, None] & model.scripts[None, :]) == 0
    scores[left_out & ~left_out.all(1, keepdims=True)] -= 1e4
    letters = np.add.reduceat((letter & ((data & 0xC0) != 0x80)).astype(np.int64), starts)
    return starts, _decode(scores, first), letters, first


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Main language and language spans of every row of ``docs``, with the columns to ``keep``.

    Adds ``lang_pred``, ``score`` (the language's share of the
    letters) and ``spans``, as ``language:start:end`` in characters.  A null
    text, a text without letters and any text under an untrained model are
    ``und`` with score 0 and no spans.
    """
    names = np.array([*model.languages, "und"], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = byte_view(part.column("text"))
                lettered = np.array(part.column("lettered").to_pylist(), bool)
                winner, score, spans = np.full(len(part), len(names) - 1), np.zeros(len(part)), np.full(len(part), "", object)
                if len(names) > 1 and len(data):
                    starts, label, letters, first = label_words(model, data, offsets)
                    text_of = np.repeat(np.arange(len(part)), np.diff(first))
                    by = np.bincount(text_of * len(names) + label, letters, len(part) * len(names)).reshape(len(part), -1)
                    found = lettered & (by.sum(1) > 0)
                    winner[found] = by.argmax(1)[found]
                    score[found] = by.max(1)[found] / by.sum(1)[found]
                    # a span begins where the text or the language changes
                    turn = np.flatnonzero(np.concatenate(([True], (label[1:] != label[:-1]) | (text_of[1:] != text_of[:-1])))[:len(label)])
                    place = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                    last = np.concatenate((turn[1:], [len(starts)]))
                    same = np.append(text_of, -1)[last] == text_of[turn]
                    until = np.where(same, np.append(starts, 0)[last], offsets[text_of[turn] + 1])
                    base = place[offsets[text_of[turn]]]
                    for i, lang, a, b in zip(text_of[turn], names[label[turn]], place[starts[turn]] - base, place[until] - base, strict=True):
                        if found[i]:
                            spans[i] += f"{',' * bool(spans[i])}{lang}:{a}:{b}"
                yield pa.record_batch({**{name: part.column(name) for name in keep}, "lang_pred": pa.array(names[winner], pa.string()),
                                       "score": pa.array(score), "spans": pa.array(spans, pa.string())})

    lettered = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False)).alias("lettered")
    fields = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in keep)
    return (docs.select(*keep, *{"text"}.difference(keep), lettered)
            .mapInArrow(run, f"{fields}, lang_pred string, score double, spans string"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the training: a checksum of its id falls into the held-out fold."""
    return F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every stored document, learned from the labelled documents outside the held-out fold.

    Repeated rows each get a row.  Null labels and texts are not learned from.
    """
    docs = corpus_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")


def keep_identified(docs: DataFrame, least_share: float = 0.4) -> DataFrame:
    """The documents whose main language is known and covers at least ``least_share`` of the letters.

    ``lang`` becomes the language that was found.  Learns from the labelled
    documents among ``docs``.  Repeated rows stay repeated.
    """
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs, model, keep=("doc_id", "text", "source", "n_chars"))
    return (found.where((F.col("lang_pred") != "und") & (F.col("score") >= least_share))
            .select("doc_id", "text", F.col("lang_pred").alias("lang"), "source", "n_chars"))
