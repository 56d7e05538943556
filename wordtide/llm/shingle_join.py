"""Join documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

Two sets that similar must share some of the shingles with the smallest hashes.
Only these are compared over the whole corpus, which leaves the few documents
that share enough of them, in blocks that no link can cross.  Blocks are formed apart
for each range of sizes, so that a passage that many documents share doesn't tie
short and long ones together.  In blocks that are still large, all shingles are compared,
which leaves only sets that share more than passages of others.  Within a block, a
signature tree finds the links: its nodes hold the OR of their sets' bitmaps and
the range of their sizes, and a dual traversal goes down only into pairs of nodes
whose largest possible overlap is still enough.  Pairs that are already connected
are skipped, so a large group of near copies is not expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.components import connected_components
from wordtide.llm.corpus import byte_view, corpus_table, dealt, hash_filter, hashed_words, in_parts, mix64, passing, shingle_hashes, text_slices, undealt
from wordtide.session import materialize

SHINGLE = 5
#: Least similarity of linked sets, as 3 / 4.
PART, WHOLE = 3, 4
#: Shingles looked at beyond the least number, as a share of the set: so many more must then be shared.
EXTRA = 0.08
#: Sizes of a range differ by less than the square of this, and those of linked sets by no more than 4 / 3.
STEP = 1.34
#: Texts' characters for each group of shingle hashes that one task counts.
GROUP_CHARS = 20_000_000
#: Sets in one task of the signature tree; larger blocks are cut, and pairs of cuts are joined.
LEAF = 2048
_FANOUT = 8
_MAX_BITS = 1 << 15


def _packed(tokens: np.ndarray) -> bytes:
    """Sorted 40-bit hashes in five bytes each."""
    return tokens.view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(value: bytes) -> np.ndarray:
    out = np.zeros((len(value) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(value, np.uint8).reshape(-1, 5)
    return out.view(np.uint64).ravel()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles and key of each document's set, and the set itself at its first occurrence in the batch."""
    def sets_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        return (_sets_of(part, seen) for part in text_slices(batch, "text"))
    return in_parts(batches, sets_of)


def _sets_of(part: pa.RecordBatch, seen: set[int]) -> pa.RecordBatch:
    words, _, _, first = hashed_words(*byte_view(part.column("text")))
    sizes, keys, sets = np.zeros(len(part), np.int64), np.zeros(len(part), np.uint64), [None] * len(part)
    for i in range(len(part)):
        tokens = np.unique(shingle_hashes(words[first[i]:first[i + 1]], SHINGLE))
        if len(tokens):
            sizes[i] = len(tokens)
            keys[i] = mix64(np.array([mix64(tokens).sum() + np.uint64(len(tokens))]))[0]
            if (key := int(keys[i])) not in seen:
                seen.add(key)
                sets[i] = _packed(tokens >> np.uint64(24))
    return pa.record_batch({"doc_id": part.column("doc_id"), "n_shingles": pa.array(sizes), "key": pa.array(keys.view(np.int64)), "tokens": pa.array(sets, pa.binary())})


def _least_shared(size: np.ndarray | int) -> np.ndarray:
    """How many of the shingles that ``_looked_at`` gives for a set of this size any two linked sets share."""
    return (EXTRA * (-(-PART * np.asarray(size) // WHOLE))).astype(np.int64) + 1


def _looked_at(size: int) -> int:
    return size - -(-PART * size // WHOLE) + int(_least_shared(size))


def _dealt(batches: Iterator[pa.RecordBatch], groups: int, every: bool = False, allowed: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The smallest hashes of every set, or all of them, dealt into groups by hash.  With a filter, only of the sets that pass it."""
    if allowed is not None:
        batches = _allowed(batches, allowed)
    return in_parts(batches, lambda batch: (_dealt_part(part, groups, every) for part in text_slices(batch, "tokens")))


def _dealt_part(part: pa.RecordBatch, groups: int, every: bool) -> pa.RecordBatch:
    tokens, owners = [], []
    for key, value in zip(part.column("key").to_pylist(), part.column("tokens").to_pylist(), strict=True):
        size = len(value) // 5
        tokens.append(_unpacked(value if every else value[:5 * _looked_at(size)]))
        owners.append(np.full(len(tokens[-1]), key, np.int64))
    token, owner = np.concatenate(tokens), np.concatenate(owners)
    # with 256 groups or more, what is left of a 40-bit hash fits into 32 bits
    return dealt(token % np.uint64(groups), {"tokens": (token // np.uint64(groups)).astype(np.uint32), "owners": owner})


def _shared(key: tuple, group: pa.Table) -> pa.Table:
    """The hashes that more than one set has, with their number of sets."""
    token, owner = undealt(group, "tokens", np.uint32), undealt(group, "owners", np.int64)
    order = np.lexsort((owner, token))
    token, owner = token[order], owner[order]
    new = np.concatenate(([True], (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])))
    token, owner = token[new], owner[new]
    _, inverse, counts = np.unique(token, return_inverse=True, return_counts=True)
    several = counts[inverse] > 1
    return pa.table({"token": (token[several].astype(np.int64) << 24) + key[0].as_py(), "key": owner[several], "n_sets": counts[inverse][several]})


def _linked(sets: list[np.ndarray]) -> np.ndarray:
    """Root of every set, with sets of similarity 3/4 and more connected; by dual traversal of a signature tree."""
    sizes = np.array([len(s) for s in sets])
    root = np.arange(len(sets))
    distinct, counts = np.unique(np.concatenate(sets), return_counts=True)
    distinct = distinct[counts > 1]  # a hash that only one set has can be part of no overlap
    if not len(distinct):
        return root
    width = min(_MAX_BITS, -(-len(distinct) // 64) * 64)
    bitmaps, clashes, shared = np.zeros((len(sets), width // 64), np.uint64), np.zeros(len(sets), np.int64), []
    for i, s in enumerate(sets):
        at = np.searchsorted(distinct, s)
        at = at[distinct[np.minimum(at, len(distinct) - 1)] == s]
        shared.append(at)
        bits = at % width
        np.bitwise_or.at(bitmaps[i], bits >> 6, np.uint64(1) << (bits & 63).astype(np.uint64))
        clashes[i] = len(at) - int(np.bitwise_count(bitmaps[i]).sum())
    levels = [(bitmaps, sizes, sizes, clashes)]
    while len(levels[-1][0]) > 1:
        cuts = np.arange(0, len(levels[-1][0]), _FANOUT)
        low = levels[-1]
        levels.append((np.bitwise_or.reduceat(low[0], cuts), np.minimum.reduceat(low[1], cuts), np.maximum.reduceat(low[2], cuts), np.maximum.reduceat(low[3], cuts)))

    def possible(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether some pair of sets below nodes a and b can be similar enough."""
        maps, least, most, clash = levels[level]
        near = (WHOLE * most[a] >= PART * least[b]) & (WHOLE * most[b] >= PART * least[a])
        for at in np.array_split(np.flatnonzero(near), 1 + int(near.sum()) * maps.shape[1] // (1 << 21)):
            overlap = np.bitwise_count(maps[a[at]] & maps[b[at]]).sum(1, dtype=np.int64) + np.minimum(clash[a[at]], clash[b[at]])
            near[at] = (PART + WHOLE) * overlap >= PART * (least[a[at]] + least[b[at]])
        return near

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        if not level:
            for i, j in zip(a.tolist(), b.tolist(), strict=True):
                x, y = find(i), find(j)
                if x != y:
                    overlap = len(np.intersect1d(shared[i], shared[j], assume_unique=True))
                    if (PART + WHOLE) * overlap >= PART * (sizes[i] + sizes[j]):
                        root[max(x, y)] = min(x, y)
            continue
        n, steps = len(levels[level - 1][0]), np.arange(_FANOUT)
        a, b = (x.ravel() for x in np.broadcast_arrays((a * _FANOUT)[:, None, None] + steps[:, None], (b * _FANOUT)[:, None, None] + steps))
        inside = (a < n) & (b < n) & ((a < b) | (a == b) & (level > 1))
        a, b = a[inside], b[inside]
        if level == 1:
            tops = np.array([find(i) for i in range(len(root))])
            apart = tops[a] != tops[b]
            a, b = a[apart], b[apart]
        fit = possible(level - 1, a, b)
        a, b = a[fit], b[fit]
        step = 1 << 12  # few pairs at a time: what they connect needs no further look
        waiting += [(level - 1, a[k:k + step], b[k:k + step]) for k in range(0, len(a), step)][::-1]
    return np.array([find(i) for i in range(len(root))])


def _allowed(batches: Iterator[pa.RecordBatch], allowed: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pa.array(passing(allowed, batch.column("key").to_numpy().view(np.uint64))))


def _links(group: pa.Table) -> pa.Table:
    keys = group.column("key").to_numpy()
    sets = [_unpacked(x) for x in group.column("tokens").to_pylist()]
    # near copies mostly have the same smallest hashes, and so become neighbours in the tree
    order = np.lexsort((keys, [len(s) for s in sets], [int(s[0]) for s in sets]))
    roots = keys[order][_linked([sets[i] for i in order])]
    linked = roots != keys[order]
    return pa.table({"a": keys[order][linked], "b": roots[linked]})


def linked_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    The component is the smallest ``doc_id`` that links lead to.  A text of fewer
    than five words is one shingle.  A null text or one without words has no
    shingles, links with nothing and is its own component.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    sets = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sets, "doc_id long, n_shingles long, key long, tokens binary"), "shingle-sets")
    whole = sets.where("tokens IS NOT NULL")
    sizes = whole.groupBy("key").agg(F.first("n_shingles").alias("n_shingles"))
    blocks = _divided(_blocks(whole, sizes, chars), whole, sizes, chars)
    # most sets are in no block; a filter of fixed size keeps these out of the join
    allowed = hash_filter(blocks.select("node"))
    members = whole.select("key", "tokens").mapInArrow(lambda batches: _allowed(batches, allowed), "key long, tokens binary")
    links = _joined_blocks(blocks, members)
    roots = connected_components(links)
    grouped = sets.select("doc_id", "n_shingles", "key").join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    # stored, so that Spark can split the join where one component has very many documents
    lowest = materialize(grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id")), "components")
    return (grouped.where("n_shingles > 0").join(lowest, "root").select("doc_id", "n_shingles", "component_id")
            .unionByName(grouped.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def _blocks(whole: DataFrame, sizes: DataFrame, chars: int, allowed: np.ndarray | None = None) -> DataFrame:
    """Sets (``node``) that can be linked, with the ``root`` of their block; linked sets meet in a block.

    Looks at the smallest hashes of each set, or at every hash of those sets that pass a filter of
    ``allowed`` ones.  ``chars`` is the length of all texts.
    """
    every = allowed is not None
    groups = max(256, int(chars // GROUP_CHARS) * (4 if every else 1))
    shared = (whole.select("key", "tokens").mapInArrow(lambda batches: _dealt(batches, groups, every, allowed), "group int, tokens binary, owners binary")
              .groupBy("group").applyInArrow(_shared, "token long, key long, n_sets long"))
    # a link shares at least so many hashes that each side can leave out its most common ones
    part = F.ceil(F.col("n_shingles") * PART / WHOLE)
    least = (part - 1 if every else F.floor(F.lit(EXTRA) * F.ceil(part * PART / WHOLE))).cast("int")
    of_set = shared.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n_sets", "token")), asc=False).alias("found"))
    kept = materialize(of_set.join(sizes, "key").where(F.size("found") > least)
                       .select("key", "n_shingles", F.explode(F.slice("found", least + 1, F.size("found"))).alias("x"))
                       .select("key", "n_shingles", "x.token"), "shared-shingles")
    ranged = _in_ranges(kept)
    # the smaller sets of a range count only beside larger ones; with their like they meet in the range below
    first = (ranged.groupBy("token", "range").agg(F.min("node").alias("b"), F.max("node").alias("_last"), F.max("upper").alias("_upper"))
             .where("b <> _last AND _upper").select("token", "range", "b"))
    tied = connected_components(ranged.join(first, ["token", "range"]).select(F.col("node").alias("a"), "b").distinct())
    return materialize(tied.join(_in_ranges(sizes).select("node", "key"), "node").select(F.col("key").alias("node"), "root"), "blocks")


def _divided(blocks: DataFrame, whole: DataFrame, sizes: DataFrame, chars: int) -> DataFrame:
    """The blocks, with those over ``LEAF`` sets formed anew from all hashes of their sets.

    A few passages that are common in the corpus can tie any number of sets together.  Linked
    sets share three quarters of their hashes, so they also share some of the rarest quarter.
    """
    large = materialize(blocks.groupBy("root").count().where(F.col("count") > LEAF).select("root"), "large-blocks")
    if large.isEmpty():
        return blocks
    inside = hash_filter(blocks.join(large, "root", "left_semi").select("node"))
    return blocks.join(large, "root", "left_anti").unionByName(_blocks(whole, sizes, chars, inside))


def _in_ranges(sets: DataFrame) -> DataFrame:
    """Each row of ``sets`` (``key``, ``n_shingles``) in two ranges of sizes: as one of the larger sets, and as a smaller one.

    Two linked sets meet in a range in which one of them is among the larger.  ``node``
    names a set within a range.
    """
    step = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(STEP)).cast("int")
    return (sets.withColumn("_step", step).withColumn("range", F.explode(F.array("_step", F.col("_step") + 1)))
            .withColumn("upper", F.col("range") == F.col("_step")).withColumn("node", F.xxhash64("key", "range")).drop("_step"))


def _joined_blocks(blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) within the blocks.  A large block is cut by hash, and all pairs of its cuts are joined."""
    sizes = materialize(blocks.groupBy("root").agg(F.ceil(F.count("*") / LEAF).cast("int").alias("n_leaves")), "block-sizes")
    # sizes meet the narrow rows first, so that the sets of a large block never gather in one task
    members = (sets.join(blocks.withColumnRenamed("node", "key").join(sizes, "root"), "key")
               .withColumn("leaf", F.when(F.col("n_leaves") > 1, F.pmod(F.xxhash64("key"), F.col("n_leaves"))).otherwise(0).cast("int")))
    others = F.sequence(F.lit(0), F.col("n_leaves") - 1)
    pairs = members.withColumn("other", F.explode(others)).select(
        "root", F.least("leaf", "other").alias("i"), F.greatest("leaf", "other").alias("j"), "key", "tokens")
    once = lambda group: _links(group.take(np.unique(group.column("key").to_numpy(), return_index=True)[1]))
    return pairs.groupBy("root", "i", "j").applyInArrow(once, "a long, b long")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each component only the one with the smallest ``doc_id`` stays."""
    kept = linked_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return (docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near copies of every stored document."""
    return linked_documents(corpus_table(spark, tables_dir, "documents"))
