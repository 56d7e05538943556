"""Exact nearest binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments, each with its own table.  Codes within
distance 4 r + j of a query agree with it, up to r bits, in one of the first j + 1
segments, or up to r - 1 bits in one of the others.  So the tables are probed
with growing radii, segment by segment, until the k-th distance found is within
what is covered: no closer code can be missing then.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordtide.llm.corpus import corpus_table
from wordtide.llm.vector_search import stacked, usable_vectors
from wordtide.session import materialize

SEGMENTS, SEGMENT_BITS = 4, 16
NEAREST = 10
#: Codes in one task's tables, and queries that one task answers.
BLOCK, QUERIES = 1 << 18, 1 << 10


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.zeros(len(batch), np.uint64)
        sizes = np.array([len(x) for x in batch.column("embedding").to_pylist()])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            planes = np.random.Generator(np.random.PCG64(9)).normal(size=(size, 64))
            codes[at] = (stacked(batch.column("embedding").take(pa.array(at))) @ planes > 0) @ (np.uint64(1) << np.arange(64, dtype=np.uint64))
        yield pa.record_batch({"vec_id": batch.column("vec_id"), "code": pa.array(codes.view(np.int64))})


def binary_codes(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and a 64-bit ``code`` of every usable vector: on which side of 64 random hyperplanes it lies."""
    return usable_vectors(vectors).mapInArrow(_with_codes, "vec_id long, code long")


class SegmentTables:
    """Codes by the value of each of their segments."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes, self.orders, self.starts = codes, [], []
        for j in range(SEGMENTS):
            values = self.segment(codes, j)
            self.orders.append(np.argsort(values, kind="stable"))
            self.starts.append(np.concatenate(([0], np.cumsum(np.bincount(values, minlength=1 << SEGMENT_BITS)))))

    @staticmethod
    def segment(codes: np.ndarray, j: int) -> np.ndarray:
        return (codes >> np.uint64(j * SEGMENT_BITS) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)

    def probe(self, queries: np.ndarray, j: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, code) positions whose segments j differ in exactly ``radius`` bits."""
        masks = np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)
        values = (self.segment(queries, j)[:, None] ^ masks).ravel()
        first, sizes = self.starts[j][values], np.diff(self.starts[j])[values]
        query = np.repeat(np.repeat(np.arange(len(queries)), len(masks)), sizes)
        inside = np.arange(len(query)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return query, self.orders[j][np.repeat(first, sizes) + inside]

    def nearest(self, queries: np.ndarray, weights: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, code, distance) of at least the ``wanted`` nearest items of every query, with all ties.

        ``weights`` says how many items have each code.
        """
        found = [(np.zeros(0, np.int64),) * 3]
        histogram = np.zeros((len(queries), 65), np.int64)
        active = np.arange(len(queries))
        for covered in range(SEGMENTS * (SEGMENT_BITS + 1)):
            radius, j = divmod(covered, SEGMENTS)
            for some in np.array_split(active, 1 + len(active) // 64):
                query, code = self.probe(queries[some], j, radius)
                query = some[query]
                apart = queries[query] ^ self.codes[code]
                # a pair belongs to the first probe that meets it, so none is counted twice
                new = np.ones(len(query), bool)
                for other in range(SEGMENTS):
                    if other != j:
                        bits = np.bitwise_count(self.segment(apart, other))
                        new &= bits >= radius if other > j else bits > radius
                query, code, distance = query[new], code[new], np.bitwise_count(apart[new]).astype(np.int64)
                near = distance <= self._kth(histogram, wanted)[query]
                found.append((query[near], code[near], distance[near]))
                np.add.at(histogram, (query[near], distance[near]), weights[code[near]])
            active = active[self._kth(histogram[active], wanted) > covered]
            if not len(active):
                break
        query, code, distance = map(np.concatenate, zip(*found, strict=True))
        kept = distance <= self._kth(histogram, wanted)[query]
        return query[kept], code[kept], distance[kept]

    @staticmethod
    def _kth(histogram: np.ndarray, wanted: int) -> np.ndarray:
        """Distance of the ``wanted``-th nearest item found so far; 64 while there are fewer."""
        enough = histogram.cumsum(1) >= wanted
        return np.where(enough.any(1), enough.argmax(1), 64)


def _search(rows: pa.Table, nearest: int) -> pa.Table:
    queries = rows.filter(pc.is_valid(rows.column("query_id")))
    codes = rows.filter(pc.is_null(rows.column("query_id")))
    if not len(queries) or not len(codes):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "distance": pa.array([], pa.int64())})
    ids = codes.column("ids").to_pylist()
    tables = SegmentTables(codes.column("code").to_numpy().view(np.uint64))
    found = tables.nearest(queries.column("code").to_numpy().view(np.uint64), np.array([len(x) for x in ids]), nearest + 1)
    query = queries.column("query_id").to_numpy()[found[0]]
    out = [(int(q), v, int(d)) for q, c, d in zip(query, found[1], found[2], strict=True) for v in ids[c] if v != q]
    out.sort(key=lambda r: (r[0], r[2], r[1]))
    kept = [r for i, r in enumerate(out) if i < nearest or out[i - nearest][0] != r[0]]
    return pa.table({name: pa.array([r[k] for r in kept], pa.int64()) for k, name in enumerate(("query_id", "vec_id", "distance"))})


def nearest_codes(codes: DataFrame, is_query: str, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` other items of each query by Hamming distance, exactly: ``query_id``, ``rank``, ``vec_id``, ``distance``.

    ``codes`` has ``vec_id`` and a 64-bit ``code``; ``is_query`` is a condition on
    them.  Ties go to the smaller ``vec_id``.  Rows without a code take no part.
    Every block of codes answers every block of queries.
    """
    codes = materialize(codes.where("code IS NOT NULL").select("vec_id", "code"), "codes")
    smallest = Window.partitionBy("code").orderBy("vec_id")
    # of equal codes, the smallest ids are all that a result can hold
    distinct = (codes.withColumn("_n", F.row_number().over(smallest)).where(F.col("_n") <= nearest + 1)
                .groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    queries = codes.where(is_query)
    blocks, parts = -(-codes.count() // BLOCK) or 1, -(-queries.count() // QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = distinct.withColumn("block", F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int")).withColumn("part", every(parts)).withColumn("query_id", F.lit(None).cast("long"))
    asked = (queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))
             .withColumn("ids", F.lit(None).cast("array<long>")).withColumnRenamed("vec_id", "query_id"))
    found = index.unionByName(asked).groupBy("block", "part").applyInArrow(lambda rows: _search(rows, nearest), "query_id long, vec_id long, distance long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "distance")


def nearest_embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest binary codes of every twentieth stored vector."""
    return nearest_codes(binary_codes(corpus_table(spark, tables_dir, "embeddings")), "vec_id % 20 = 0")
