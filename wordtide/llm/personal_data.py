"""Find personal data in texts, and the words that give it away.

Email addresses, IP addresses, card and phone numbers are found by pattern.
Replacing them is not enough when a rare word always occurs in the same documents
as an address: the word then reveals who is meant.  How much a term reveals is
measured over the whole corpus as pointwise mutual information with the
protected value, relative to the value's own information content.  At 1 the
term occurs in no document without the value.  Terms above a first threshold
are replaced by a general class, those above a second one are removed, wherever
they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.corpus import byte_view, corpus_table, hash_filter, hashed_words, passing, release, text_slices
from wordtide.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Share of a value's information that a term may reveal before it is generalised, and before it is removed.
GENERALISE, REMOVE = 0.9, 0.97

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Bytes with which letters begin: ASCII letters, and the first bytes of scripts rather than of signs and emoji.
_LETTER = np.zeros(256, np.int64)
_LETTER[[*range(65, 91), *range(97, 123), *range(0xC3, 0xE2), *range(0xE3, 0xEF)]] = 1
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[v] for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each domain after an @, with all address characters before it that no earlier match has taken."""
    taken = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > taken:
            low = max(taken, start - 64)
            start, before = low + len(text[low:start].rstrip(_LOCAL)), start
            if start > low or start == before:
                break
        if start < match.start():
            yield start, match.end()
            taken = match.end()


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every value, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m.group().split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m.group())) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return found


def _value(text: str, kind: int, start: int, end: int) -> str:
    """A protected value in the form that all its spellings share."""
    return text[start:end].lower() if kind == 0 else KINDS[kind] + _NOT_DIGIT.sub("." if kind == 1 else "", text[start:end])


def _hashes(values: list[str]) -> np.ndarray:
    """The words' hashes, as ``hashed_words`` gives them for whole texts."""
    return hashed_words(*byte_view(pa.array(values, pa.string())))[0].view(np.int64)


def _values_and_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct protected values of each text that has any, and its distinct words with letters outside them."""
    release()
    for batch in batches:
        for part in text_slices(batch, "text"):
            found = [(i, text, own) for i, text in enumerate(part.column("text").to_pylist()) if text and (own := find_personal_data(text))]
            if not found:
                continue
            data, offsets = byte_view(part.column("text").take(pa.array([i for i, _, _ in found])))
            hashes, starts, ends, first = hashed_words(data, offsets)
            letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
            free = letters[ends] > letters[starts]
            values, words = [], []
            for k, (_, text, own) in enumerate(found):
                a, b = first[k], first[k + 1]
                place = np.append(np.flatnonzero((data[offsets[k]:offsets[k + 1]] & 0xC0) != 0x80), offsets[k + 1] - offsets[k]) + offsets[k]
                for _, start, end in own:
                    free[a + np.searchsorted(ends[a:b], place[start], "right"):a + np.searchsorted(starts[a:b], place[end], "left")] = False
                values.append(np.unique(_hashes([_value(text, *x) for x in own])))
                words.append(np.unique(hashes[a:b][free[a:b]]).view(np.int64))
            yield pa.record_batch({"values": pa.array(values, pa.list_(pa.int64())), "words": pa.array(words, pa.list_(pa.int64()))})


def _pairs(batches: Iterator[pa.RecordBatch], allowed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each protected value of a text with each of its words that the filter lets through."""
    for batch in batches:
        for values, words in zip(batch.column("values"), batch.column("words"), strict=True):
            own, terms = values.values.to_numpy(), words.values.to_numpy()
            terms = terms[passing(allowed, terms.view(np.uint64))]
            step = max(1, (1 << 20) // max(1, len(terms)))
            for at in range(0, len(own) if len(terms) else 0, step):
                some = own[at:at + step]
                yield pa.record_batch({"value": pa.array(np.repeat(some, len(terms))), "term": pa.array(np.tile(terms, len(some)))})


_PLACES = pa.struct([("term", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
_FOUND = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, places array<struct<term: long, start: long, end: long>>"


def _scan(batches: Iterator[pa.RecordBatch], keep: list[str], allowed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The columns to ``keep`` of each row, what ``find_personal_data`` finds in its text, and all words that the filter lets through."""
    release()
    for batch in batches:
        for part in text_slices(batch, "text"):
            counts, base = np.zeros((len(part), 4), np.int64), []
            for i, text in enumerate(part.column("text").to_pylist()):
                found = find_personal_data(text or "")
                for kind, _, _ in found:
                    counts[i, kind] += 1
                base.append(",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in found))
            data, offsets = byte_view(part.column("text"))
            words, starts, ends, first = hashed_words(data, offsets)
            kept = passing(allowed, words)
            place = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            begin = place[offsets[np.searchsorted(first, kept, "right") - 1]]
            terms = pa.StructArray.from_arrays([pa.array(words[kept].view(np.int64)), pa.array(place[starts[kept]] - begin), pa.array(place[ends[kept]] - begin)], fields=list(_PLACES))
            columns = {name: part.column(name) for name in keep}
            columns |= {f"n_{kind}": pa.array(counts[:, k]) for k, kind in enumerate(KINDS)}
            yield pa.record_batch(columns | {"base_sha256": pa.array([sha256(x.encode()).hexdigest() for x in base]), "base": pa.array(base, pa.string()),
                                             "places": pa.ListArray.from_arrays(pa.array(np.searchsorted(kept, first).astype(np.int32)), terms)})


def _documents_with(batches: Iterator[pa.RecordBatch], allowed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of this task's documents that have each word which the filter lets through."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, _, _, first = hashed_words(*byte_view(part.column("text")))
            kept = passing(allowed, words)
            text_of = np.searchsorted(first, kept, "right")
            pair = np.unique(np.rec.fromarrays([words[kept], text_of], names="word,text")) if len(kept) else np.rec.fromarrays([words[:0], text_of], names="word,text")
            held.append(np.unique(pair["word"], return_counts=True))
            if sum(len(x[0]) for x in held) > 1 << 20:
                held = [_summed(held)]
    if held:
        words, counts = _summed(held)
        yield pa.record_batch({"term": pa.array(words.view(np.int64)), "n": pa.array(counts)})


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    words, at = np.unique(np.concatenate([x[0] for x in held]), return_inverse=True)
    return words, np.bincount(at, np.concatenate([x[1] for x in held]), len(words)).astype(np.int64)


def revealing_terms(texts: DataFrame) -> DataFrame:
    """(term, disclosure) of the words that reveal more of a protected value in ``texts`` than ``GENERALISE`` allows."""
    held = materialize(texts.select("text").mapInArrow(_values_and_words, "values array<long>, words array<long>"), "values-and-words")
    with_value = held.select(F.explode("values").alias("value")).groupBy("value").agg(F.count("*").alias("n_value"))
    total = float(max(2, texts.count()))
    # a term in more documents than this cannot reveal enough of any value, even if it occurs in all documents with it
    most = (with_value.agg(F.max("n_value")).first()[0] or 0) ** GENERALISE * total ** (1 - GENERALISE) * (1 + 1e-9)
    terms = held.select(F.explode("words").alias("term")).groupBy("term").count().where(F.col("count") <= most)
    beside = hash_filter(terms.select("term"))
    in_corpus = materialize(texts.select("text").mapInArrow(lambda batches: _documents_with(batches, beside), "term long, n long")
                            .groupBy("term").agg(F.sum("n").alias("n_term")).where(F.col("n_term") <= most), "rare-terms")
    rare = hash_filter(in_corpus.select("term"))
    together = held.mapInArrow(lambda batches: _pairs(batches, rare), "value long, term long").groupBy("value", "term").agg(F.count("*").alias("n_both"))
    information = F.log(total / F.col("n_value"))
    mutual = F.log(F.col("n_both") * total / (F.col("n_value") * F.col("n_term")))
    return (together.join(in_corpus, "term").join(with_value, "value")
            .select("term", F.coalesce(mutual / F.nullif(information, F.lit(0.0)), F.lit(0.0)).alias("disclosure"))
            .where(F.col("disclosure") >= GENERALISE).groupBy("term").agg(F.max("disclosure").alias("disclosure")))


def scan_documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Personal data and revealing terms of every row of ``docs``, with the columns to ``keep``.

    Adds ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (a digest
    of the values' places), ``base`` (``kind:start:end`` of the values) and
    ``terms`` (an array of ``start``, ``end`` and ``disclosure``), in characters.
    A null text is an empty one.  Terms are marked in documents without personal data, too.
    """
    numbered = docs.select(*keep, *{"text"}.difference(keep), F.monotonically_increasing_id().alias("_row"))
    kept = [*keep, "_row"]
    fields = ", ".join(f"{name} {numbered.schema[name].dataType.simpleString()}" for name in kept)
    revealing = materialize(revealing_terms(docs), "revealing-terms")
    allowed = hash_filter(revealing.select("term"))
    scanned = materialize(numbered.mapInArrow(lambda batches: _scan(batches, kept, allowed), f"{fields}, {_FOUND}"), "personal-data")
    terms = (scanned.select("_row", F.explode("places").alias("x")).select("_row", "x.*").join(revealing, "term")
             .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "disclosure"))).alias("terms")))
    none = F.lit(None).cast("array<struct<start: long, end: long, disclosure: double>>")
    placed = scanned.where(F.size("places") > 0).join(terms, "_row", "left")
    return placed.unionByName(scanned.where(F.size("places") == 0).withColumn("terms", none)).drop("_row", "places")


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind and revealing terms generalised or removed.

    Keeps the columns of documents; ``n_chars`` is the new length.
    """
    scanned = scan_documents(docs, keep=("doc_id", "text", "lang", "source", "n_chars"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redacted(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("text", "base", "terms")), strict=True)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()), "lang": batch.column("lang"),
                                   "source": batch.column("source"), "n_chars": pa.array([None if t is None else len(t) for t in texts], pa.int64())})

    found = (F.col("base") != "") | F.col("terms").isNotNull()
    clean = scanned.where(~found).select("doc_id", "text", "lang", "source", "n_chars")
    return clean.unionByName(scanned.where(found).mapInArrow(run, "doc_id long, text string, lang string, source string, n_chars long"))


def redacted(text: str | None, base: str, terms: list[dict] | None) -> str | None:
    """The text with its values and revealing terms replaced; overlapping values become one replacement."""
    cuts = [(int(a), int(b), f"[{kind.upper()}]") for kind, a, b in (x.split(":") for x in base.split(",") if x)]
    for t in terms or ():
        word = text[t["start"]:t["end"]]
        cuts.append((t["start"], t["end"], "" if t["disclosure"] >= REMOVE else "[NAME]" if word[:1].isupper() else "[TERM]"))
    out, at = [], 0
    for a, b, instead in sorted(cuts):
        if a >= at:
            out += [text[at:a], instead]
        at = max(at, b)
    return text if not cuts else "".join(out) + text[at:]


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data and of revealing terms in every stored document."""
    scanned = scan_documents(corpus_table(spark, tables_dir, "documents"))
    terms = F.array_join(F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t.start, t.end)), ",")
    spans = F.concat_ws(",", F.nullif(F.col("base"), F.lit("")), F.nullif(terms, F.lit("")))
    return scanned.select("doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", spans.alias("spans"))
