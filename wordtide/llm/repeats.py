"""Remove long byte strings that occur more than once in a corpus.

A string of 200 bytes is repeated if it also starts anywhere else.  To find all of
them without sorting every suffix, each 200-byte window is filed under the
smallest hash of its 32-byte parts, its anchor.  Equal windows have equal anchors,
and neighbouring windows mostly share one, so a run of windows is one entry.

Entries that are equal as a whole are repeated.  The others with a common anchor
are suffix-sorted from the anchor on: prefix polynomial hashes and binary search
give the common extension of two suffixes, so that a merge sort compares them in
logarithmic time.  Only windows that end within the longest extension can be
repeated; these are compared as a whole, and matches are checked byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.corpus import byte_view, corpus_table, dealt, hash_filter, mix64, passing, text_slices, undealt
from wordtide.session import materialize

#: Bytes of a string that counts as repeated, and of the parts that its anchor is chosen from.
LENGTH, ANCHOR = 200, 32
#: Characters of text for each group of anchors that one task compares.
GROUP_CHARS = 16_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUE = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 257, dtype=np.uint64)
_STEP = 1 << 19
_HIGH = np.uint64(0xFFFFFFFF00000000)
_PLACES = LENGTH - ANCHOR + 1


@lru_cache(maxsize=2)
def _powers(base: np.uint64) -> np.ndarray:
    out = np.full(_STEP + LENGTH, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def window_runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of window starts that share an anchor: anchor hash, hash of the run's text, text number, first and last start, anchor's place."""
    ends = offsets[1:]
    for low in range(0, max(0, len(data) - LENGTH + 1), _STEP):
        piece = data[low:low + _STEP + LENGTH - 1]
        n = len(piece) - LENGTH + 1
        prefix = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUE[piece] * _powers(_BASE)[:len(piece)], out=prefix[1:])
        parts = mix64((prefix[ANCHOR:] - prefix[:-ANCHOR]) * _powers(_INVERSE)[:len(piece) - ANCHOR + 1])
        # smallest part of each window, the first of several: running minima of blocks from both sides
        rank = parts & _HIGH | np.arange(len(parts), dtype=np.uint64)
        blocks = np.concatenate((rank, np.full(-len(rank) % _PLACES, ~np.uint64(0)))).reshape(-1, _PLACES)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(behind[:n], ahead[_PLACES - 1:_PLACES - 1 + n]) & ~_HIGH).astype(np.int64)
        turn = np.concatenate(([True], anchor[1:] != anchor[:-1]))
        inner = ends[(ends > low) & (ends < low + n)] - low
        turn[inner] = True
        first = np.flatnonzero(turn)
        last = np.append(first[1:], n) - 1
        text = np.searchsorted(ends, first + low, "right")
        last = np.minimum(last, ends[text] - LENGTH - low)  # windows do not leave their text
        real = last >= first
        first, last, text = first[real], last[real], text[real]
        anchor = anchor[first]
        size = (last - first).astype(np.uint64)
        whole = mix64((prefix[last + LENGTH] - prefix[first]) * _powers(_INVERSE)[first] + size)
        yield parts[anchor], whole, text, first + low, last + low, anchor + low


def _runs(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """All runs of this task's texts, dealt by anchor."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            data, offsets = byte_view(part.column("text"))
            docs = part.column("doc").to_numpy()
            for anchor, whole, text, first, last, _ in window_runs(data, offsets):
                yield dealt(anchor % np.uint64(groups), {"anchor": anchor, "whole": whole, "doc": docs[text], "first": (first - offsets[text]).astype(np.int32),
                                                         "more": (last - first).astype(np.uint8)})


def _whole_repeats(rows: pa.Table) -> pa.Table:
    """Runs that occur more than once, and the anchors whose runs must be looked into."""
    anchor, whole = undealt(rows, "anchor", np.uint64), undealt(rows, "whole", np.uint64)
    order = np.lexsort((whole, anchor))
    anchor, whole = anchor[order], whole[order]
    new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    new_run = new_anchor | np.concatenate(([True], whole[1:] != whole[:-1]))
    run = np.cumsum(new_run) - 1
    several = np.bincount(run)[run] > 1
    of_anchor = np.cumsum(new_anchor) - 1
    runs_of, singles = np.bincount(of_anchor, new_run), np.bincount(of_anchor, ~several)
    doc, first = undealt(rows, "doc", np.int64), undealt(rows, "first", np.int32).astype(np.int64)
    at = order[several]
    found = pa.table({"doc": doc[at], "first": first[at], "until": first[at] + undealt(rows, "more", np.uint8)[at] + LENGTH,
                      "anchor": pa.nulls(len(at), pa.int64()), "run": pa.nulls(len(at), pa.int64())})
    # of each different run with such an anchor, one is enough to compare the others with
    open_runs = np.flatnonzero(new_run & ((runs_of > 1) & (singles > 0))[of_anchor])
    none = pa.nulls(len(open_runs), pa.int64())
    return pa.concat_tables([found, pa.table({"doc": none, "first": none, "until": none, "anchor": anchor[open_runs].view(np.int64),
                                              "run": _run_keys(whole[open_runs], doc[order[open_runs]]).view(np.int64)})])


def _run_keys(whole: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return mix64(whole ^ doc.view(np.uint64))


def _open_runs(batches: Iterator[pa.RecordBatch], anchors: np.ndarray, runs: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """Texts of the runs that must be looked into, which pass both filters; of equal runs in a batch, one."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            data, offsets = byte_view(part.column("text"))
            docs = part.column("doc").to_numpy()
            for anchor, whole, text, first, last, place in window_runs(data, offsets):
                at = passing(anchors, anchor)
                at = at[passing(runs, _run_keys(whole[at], docs[text[at]]))]
                at = at[np.unique(whole[at], return_index=True)[1]]
                if len(at):
                    yield pa.record_batch({
                        "group": pa.array((anchor[at] % np.uint64(groups)).astype(np.int32)), "anchor": pa.array(anchor[at].view(np.int64)), "doc": pa.array(docs[text[at]]),
                        "first": pa.array(first[at] - offsets[text[at]]), "before": pa.array(place[at] - first[at]),
                        "text": pa.array([data[a:b].tobytes() for a, b in zip(first[at], last[at] + LENGTH, strict=True)], pa.binary())})


def _prefix_hashes(texts: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of every row of ``texts``; values over 255 fill a row up and equal nothing."""
    out = np.zeros((len(texts), texts.shape[1] + 1), np.uint64)
    fill = mix64(np.arange(1, len(texts) + 1, dtype=np.uint64))
    for k in range(texts.shape[1]):
        out[:, k + 1] = out[:, k] * _BASE + np.where(texts[:, k] > 255, fill, _VALUE[np.minimum(texts[:, k], 256)])
    return out


def common_extension(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of each pair of rows, by binary search over their prefix hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), hashes.shape[1] - 1)
    while (low < high).any():
        middle = (low + high + 1) >> 1
        same = hashes[a, middle] == hashes[b, middle]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def suffix_order(texts: np.ndarray, hashes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Rows of ``texts`` sorted by group and then by text: a merge sort that compares rows by their common extension.

    All merges of a pass run together.  Each row finds its place in the other
    half by binary search.
    """
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], group[order][1:] != group[order][:-1]))) if len(order) else order
    begin = np.repeat(starts, np.diff(np.append(starts, len(order))))
    end = np.repeat(np.append(starts[1:], len(order)), np.diff(np.append(starts, len(order))))
    width, position = 1, np.arange(len(order))

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        k = common_extension(hashes, a, b)
        inside = np.minimum(k, texts.shape[1] - 1)
        return (k < texts.shape[1]) & (texts[a, inside] < texts[b, inside])

    while width < (end - begin).max(initial=0):
        half = (position - begin) // width
        left = half % 2 == 0
        other = begin + np.where(left, half + 1, half - 1) * width
        low, high = np.minimum(other, end), np.minimum(other + width, end)
        base = low.copy()
        while len(at := np.flatnonzero(low < high)):
            middle = (low[at] + high[at]) >> 1
            own, its = order[at], order[middle]
            # rows of the left half go before equal rows of the right half
            goes_on = np.where(left[at], before(its, own), ~before(own, its))
            low[at], high[at] = np.where(goes_on, middle + 1, low[at]), np.where(goes_on, high[at], middle)
        merged = np.empty_like(order)
        merged[begin + half // 2 * 2 * width + (position - begin) % width + low - base] = order
        order, width = merged, width * 2
    return order


def _partial_repeats(rows: pa.Table) -> pa.Table:
    """Windows that occur in more than one of the runs with the same anchor."""
    anchor, before = rows.column("anchor").to_numpy(), rows.column("before").to_numpy()
    sizes = np.array([len(t) for t in rows.column("text").to_pylist()])
    data = np.frombuffer(b"".join(rows.column("text").to_pylist()), np.uint8)
    place = np.cumsum(sizes) - sizes + before

    def beside(step: int, width: int, room: np.ndarray) -> np.ndarray:
        at = np.arange(width)
        inside = at < room[:, None]
        return np.where(inside, data[np.where(inside, place[:, None] + (at if step > 0 else -1 - at), 0)], 256).astype(np.uint16)

    right, left = beside(1, LENGTH, sizes - before), beside(-1, _PLACES - 1, before)
    after, ahead = _prefix_hashes(right), _prefix_hashes(left)
    order = suffix_order(right, after, anchor)
    near = common_extension(after, order[:-1], order[1:]) * (anchor[order[:-1]] == anchor[order[1:]])
    reach = np.zeros(len(order), np.int64)
    reach[order] = np.maximum(np.append(near, 0), np.concatenate(([0], near)))[:len(order)]
    # a window with k bytes before the anchor has LENGTH - k from it on, which must be within reach
    run, k = np.nonzero((np.arange(_PLACES) >= LENGTH - np.minimum(reach, sizes - before)[:, None]) & (np.arange(_PLACES) <= before[:, None]))
    key = mix64(ahead[run, k] * _BASE + after[run, LENGTH - k] + mix64(anchor.view(np.uint64)[run] + k.astype(np.uint64)))
    by_key = np.argsort(key, kind="stable")
    new = np.concatenate(([True], key[by_key][1:] != key[by_key][:-1]))[:len(by_key)]
    first = by_key[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(by_key) else by_key
    partner = np.empty_like(by_key)
    partner[by_key] = first
    second = by_key[np.flatnonzero(~new)]
    partner[partner[second]] = second  # the first of equal windows is checked against another one
    at = np.flatnonzero(partner != np.arange(len(partner)))
    same = np.ones(len(at), bool)
    for some in np.array_split(np.arange(len(at)), 1 + len(at) // 20_000):
        a, b = at[some], partner[at[some]]
        start = (place[run[a]] - k[a])[:, None] + np.arange(0, LENGTH, 8), (place[run[b]] - k[b])[:, None] + np.arange(0, LENGTH, 8)
        words = np.lib.stride_tricks.sliding_window_view(data, 8)
        same[some] = (words[start[0]] == words[start[1]]).all((1, 2))
    at = at[same]
    begin = rows.column("first").to_numpy()[run[at]] + before[run[at]] - k[at]
    # neighbouring windows of a run become one span
    turn = np.flatnonzero(np.concatenate(([True], (run[at][1:] != run[at][:-1]) | (begin[1:] != begin[:-1] - 1)))[:len(at)])
    end = np.append(turn[1:], len(at)) - 1
    return pa.table({"doc": rows.column("doc").to_numpy()[run[at]][turn], "first": begin[end[:len(turn)]], "until": begin[turn] + LENGTH})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(``doc``, ``first``, ``until``) byte spans covered by repeated strings; ``texts`` has ``doc``, a 64-bit key, and ``text``."""
    groups = max(64, int((texts.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS))
    long = texts.where(F.octet_length("text") >= LENGTH)
    found = materialize(long.mapInArrow(lambda batches: _runs(batches, groups), "group int, anchor binary, whole binary, doc binary, first binary, more binary")
                        .groupBy("group").applyInArrow(_whole_repeats, "doc long, first long, until long, anchor long, run long"), "repeated-runs")
    anchors, runs = (hash_filter(found.where("anchor IS NOT NULL").select(name)) for name in ("anchor", "run"))
    looked_into = (long.mapInArrow(lambda batches: _open_runs(batches, anchors, runs, groups * 4), "group int, anchor long, doc long, first long, before long, text binary")
                   .groupBy("group").applyInArrow(_partial_repeats, "doc long, first long, until long"))
    return found.where("anchor IS NULL").drop("anchor", "run").unionByName(looked_into)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) without the bytes that a repeated string covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the
    remaining bytes.  Every copy is removed, the first one too.  A null text is
    an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    spans = materialize(repeated_spans(texts.select("doc", "text")).groupBy("doc").agg(F.collect_set(F.struct("first", "until")).alias("spans")), "repeated-spans")
    # only texts that can have spans are sent through the join
    allowed = hash_filter(spans.select("doc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, n_spans, kept = [], [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data, out, at, count = (text or "").encode(), [], 0, 0
                for first, until in sorted((s["first"], s["until"]) for s in spans or ()):
                    if first > at or not count:
                        out.append(data[at:first])
                        count += 1
                    at = max(at, until)
                kept.append(b"".join(out) + data[at:])
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                n_spans.append(count)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                                   "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    def chosen(batches: Iterator[pa.RecordBatch], with_spans: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = np.zeros(len(batch), bool)
            mask[passing(allowed, batch.column("doc").to_numpy().view(np.uint64))] = True
            yield batch.filter(pa.array(mask == with_spans))

    some, others = (texts.mapInArrow(lambda batches, k=k: chosen(batches, k), "doc_id long, text string, doc long") for k in (True, False))
    whole = others.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    out = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return some.join(spans, "doc", "left").mapInArrow(run, out).unionByName(whole.mapInArrow(run, out))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every stored document is repeated, with a digest of what stays."""
    return without_repeats(corpus_table(spark, tables_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
