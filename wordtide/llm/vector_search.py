"""Approximate nearest vectors by a forest of hash prefixes.

Each tree hashes every vector to a long bit string, one random hyperplane per bit,
and keeps the strings sorted.  A query descends to the strings that share its
longest prefix.  If all trees together hold too few vectors there, they ascend
together, one bit at a time, until there are enough; these are compared exactly.

How many are enough depends on the table: the larger it is and the less its
vectors cluster, the more must be compared.  Some queries are therefore first
compared with every vector, and the ascent is made long enough for the forest to
find the required share of their true neighbours.

Trees are cut by their strings' first bits, so that a task holds one bounded part
of one tree.  A query that ascends beyond these bits visits several parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordtide.llm.corpus import corpus_table
from wordtide.session import materialize

TREES, BITS = 32, 48
#: Vectors that all trees together must offer a query before the ascent ends, at least.
CANDIDATES = 50_000
#: Queries that are compared with every vector, and the share of their neighbours that the forest must find.
#: The share leaves room for the error of the sample, so that 0.9 holds for all queries.
MEASURED, RECALL = 200, 0.95
#: Vectors in one part of a tree, on average.
PART = 100_000
NEAREST = 5


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are null, empty, zero or hold null or non-finite parts."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))))


def stacked(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A matrix of a column of arrays that are equally long."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _keys(values: np.ndarray) -> np.ndarray:
    """Bit strings of all trees, as numbers whose order is that of the strings."""
    planes = np.random.Generator(np.random.PCG64(5)).normal(size=(values.shape[1], TREES * BITS))
    bits = (values @ planes > 0).reshape(len(values), TREES, BITS)
    return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def _planted(batches: Iterator[pa.RecordBatch], cut: int) -> Iterator[pa.RecordBatch]:
    """A row for each vector and tree.  Vectors of different lengths never meet."""
    for batch in batches:
        sizes = np.array([len(x) for x in batch.column("embedding").to_pylist()])
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            keys = _keys(stacked(part.column("embedding")))
            for tree in range(TREES):
                yield pa.record_batch({"size": pa.array(np.full(len(part), size, np.int32)), "tree": pa.array(np.full(len(part), tree, np.int32)),
                                       "cut": pa.array(keys[:, tree] >> (BITS - cut)), "key": pa.array(keys[:, tree]), **{n: part.column(n) for n in part.schema.names}})


def _ranges(keys: np.ndarray, wanted: np.ndarray, level: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted ``keys`` share their first ``level`` bits with each wanted key."""
    drop = BITS - level
    low = wanted >> drop << drop
    return np.searchsorted(keys, low), np.searchsorted(keys, low + (np.int64(1) << drop))


def _shared_bits(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Length of the longest prefix that each of the others shares with ``own`` in any tree."""
    differing = (own ^ others).min(axis=1)
    return BITS - np.frexp(differing.astype(np.float64))[1]


def true_neighbours(usable: DataFrame, asked: list[tuple[int, list[float]]], nearest: int) -> DataFrame:
    """The nearest other vectors of each query in ``asked``, by comparing all: ``query_id``, ``vec_id``, ``score``, ``shared``.

    ``shared`` is the length of the longest prefix that both share in any tree.
    """
    by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size in {len(v) for _, v in asked}:
        by_size[size] = np.array([q for q, v in asked if len(v) == size]), np.array([v for _, v in asked if len(v) == size])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column("embedding").to_pylist()])
            for size in by_size.keys() & set(sizes.tolist()):
                queries, own = by_size[size]
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                ids, values = part.column("vec_id").to_numpy(), stacked(part.column("embedding"))
                score = (own / np.linalg.norm(own, axis=1, keepdims=True)) @ (values / np.linalg.norm(values, axis=1, keepdims=True)).T
                score[queries[:, None] == ids] = -np.inf
                best = np.argsort(-score, axis=1, kind="stable")[:, :nearest]
                used, at = np.unique(best, return_inverse=True)
                keys, at = _keys(values[used]), at.reshape(best.shape)
                shared = np.stack([_shared_bits(k, keys[i]) for k, i in zip(_keys(own), at, strict=True)])
                found = pa.record_batch({"query_id": pa.array(np.repeat(queries, best.shape[1])), "vec_id": pa.array(ids[best].ravel()),
                                         "score": pa.array(np.take_along_axis(score, best, 1).ravel()), "shared": pa.array(shared.ravel().astype(np.int32))})
                yield found.filter(pa.array(np.isfinite(found.column("score").to_numpy())))

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = usable.select("vec_id", "embedding").mapInArrow(compare, "query_id long, vec_id long, score double, shared int")
    return found.withColumn("_rank", rank).where(F.col("_rank") <= nearest).drop("_rank")


def needed_ascent(shared: np.ndarray, counts: np.ndarray, cut: int) -> tuple[int | None, int]:
    """How many vectors must be offered, and the prefix length of queries that are never offered so many.

    ``shared`` has the bits that queries share with their true neighbours, and
    ``counts`` what each of these queries is offered at ``cut`` bits and more.
    No number suffices (None) if too many neighbours lie in other parts of all
    trees.  Then every query ascends to the same prefix, shorter than ``cut``.
    """
    if not len(shared):
        return 0, cut
    last = math.ceil(RECALL * len(shared)) - 1
    least = int(np.sort(shared)[::-1][last])
    if least < cut:
        return None, least
    # a neighbour is met if the next longer prefix does not offer enough
    beyond = np.concatenate((counts, np.zeros((len(counts), 1), np.int64)), axis=1)
    inside = shared >= cut
    needed = np.where(inside, beyond[np.arange(len(shared)), np.where(inside, shared - cut + 1, 0)] + 1, np.iinfo(np.int64).max)
    return int(np.sort(needed)[last]), cut


def nearest_vectors(vectors: DataFrame, is_query: str, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` other vectors found for each query, by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    them.  Ties go to the smaller ``vec_id``.  Equal vectors are searched as one.
    """
    usable = materialize(usable_vectors(vectors), "vectors")
    count = usable.count()
    cut = max(0, math.ceil(math.log2(max(1, count) / PART)))
    # of equal vectors, the smallest ids are all that a result can hold
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (usable.withColumn("_n", F.row_number().over(smallest)).where(F.col("_n") <= nearest + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    columns = "size int, tree int, cut long, key long, "
    index = distinct.mapInArrow(lambda b: _planted(b, cut), columns + "embedding array<double>, ids array<long>").groupBy("size", "tree", "cut")
    queries = usable.where(is_query).withColumnRenamed("vec_id", "query_id")
    planted = queries.mapInArrow(lambda b: _planted(b, cut), columns + "query_id long, embedding array<double>")

    def offered(trees: pa.Table, asked: pa.Table) -> pa.Table:
        """How many vectors of this part share each number of bits with each query."""
        keys, wanted = np.sort(trees.column("key").to_numpy()), asked.column("key").to_numpy()
        counts = [high - low for low, high in (_ranges(keys, wanted, level) for level in range(cut, BITS + 1))]
        return pa.table({"query_id": asked.column("query_id"), "counts": pa.array(list(np.stack(counts, 1)), pa.list_(pa.int64()))})

    def compared(trees: pa.Table, asked: pa.Table) -> pa.Table:
        """The best of the vectors that this part offers at each query's level."""
        order = np.argsort(trees.column("key").to_numpy(), kind="stable")
        keys, values = trees.column("key").to_numpy()[order], stacked(trees.column("embedding"))[order]
        ids, lengths = trees.column("ids").to_pylist(), np.sqrt((values**2).sum(1))
        rows = []
        if len(asked) and len(keys):
            low, high = _ranges(keys, asked.column("key").to_numpy(), asked.column("level").to_numpy())
            for query, own, a, b in zip(asked.column("query_id").to_pylist(), stacked(asked.column("embedding")), low, high, strict=True):
                score = (values[a:b] * own).sum(1) / (lengths[a:b] * np.sqrt((own**2).sum()))
                most = np.partition(-score, nearest)[nearest] if len(score) > nearest + 1 else np.inf
                best = [(-score[i], v) for i in np.flatnonzero(-score <= most) for v in ids[order[a + i]] if v != query]
                rows += [(query, v, -s) for s, v in sorted(best)[:nearest]]
        return pa.table({"query_id": pa.array([r[0] for r in rows], pa.int64()), "vec_id": pa.array([r[1] for r in rows], pa.int64()), "score": pa.array([r[2] for r in rows], pa.float64())})

    counts = index.cogroup(planted.groupBy("size", "tree", "cut")).applyInArrow(offered, "query_id long, counts array<long>")
    totals = F.array(*[F.sum(F.col("counts")[i]) for i in range(BITS + 1 - cut)])
    counts = materialize(counts.groupBy("query_id").agg(totals.alias("counts")), "prefix-counts")
    sample = queries.dropDuplicates(["query_id"]).orderBy(F.xxhash64("query_id"), "query_id").limit(MEASURED).collect()
    true = true_neighbours(usable, [(r.query_id, r.embedding) for r in sample], nearest).join(counts, "query_id").select("shared", "counts").collect()
    enough, least = needed_ascent(np.array([r.shared for r in true], np.int64), np.array([r.counts for r in true], np.int64), cut)
    # the longest prefix at which the trees together offer enough; longer ones never offer more
    offering = F.lit(0) if enough is None else F.size(F.filter("counts", lambda n: n >= max(CANDIDATES, enough)))
    level = counts.select("query_id", F.when(offering > 0, cut + offering - 1).otherwise(least).cast("int").alias("level"))
    asked = planted.join(level, "query_id")
    # without a common prefix, each tree offers every vector, so that one tree is enough
    asked = asked.where((F.col("level") > 0) | (F.col("tree") == 0))
    if least < cut:
        first = F.col("cut") - F.pmod("cut", F.lit(1 << (cut - least)))
        asked = asked.withColumn("cut", F.explode(F.sequence(first, first + (1 << (cut - least)) - 1)))
    found = index.cogroup(asked.groupBy("size", "tree", "cut")).applyInArrow(compared, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank)
    return best.where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest stored vectors of every fiftieth one."""
    return nearest_vectors(corpus_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")
