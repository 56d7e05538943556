"""Sliding windows built from panes, and top-k ranking per group.

A window of length L sliding by S is the union of L/S consecutive panes of
length S.  Counting per pane first lets the partial aggregation collapse
repeated tags before anything is copied.

A key's sum is the same in many consecutive windows: it only changes where one
of its panes enters or leaves.  Sums are therefore kept as runs of windows.
Each task sorts about two short rows per pane row to find them, and copies
nothing into L/S windows before that is the result itself.  Totals per window and
rankings come straight from the runs.

Windows are grouped into blocks of consecutive window starts.  A pane row
is shuffled once to each block holding one of its windows.  Each block's keys are
dealt over a fixed number of tasks, so a busy hour spreads over these, and ranking
sends only each task's best rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.time import bucket_index


def _check(length_s: int, slide_s: int) -> int:
    if length_s <= 0 or slide_s <= 0 or length_s % slide_s:
        raise ValueError("window length must be a positive multiple of the slide")
    return length_s // slide_s


# Column naming the block of windows a row was shuffled to.
WINDOW_BLOCK = "window_block"
# Window lengths per block: a pane row reaches at most two blocks, so the
# shuffle carries about 1 + 1/BLOCK_WINDOWS rows per pane row.
BLOCK_WINDOWS = 10


def blocked_windows(panes: DataFrame, length_s: int, slide_s: int, block_s: int | None = None,
                    pane_col: str = "pane_start", keys: Sequence[str] = ()) -> DataFrame:
    """Pane rows copied into their windows, hash-partitioned by block of windows and ``keys``.

    A block holds the windows whose start lies in one epoch-aligned span of
    ``block_s`` seconds (``BLOCK_WINDOWS`` window lengths by default).  Adds
    ``window_block``, ``window_start`` and ``window_end``; windows start on
    multiples of the slide, so partial windows at both edges appear.  Group
    or rank on ``window_block`` plus the window to reuse the partitioning.
    """
    k = _check(length_s, slide_s)
    block_s = block_s or BLOCK_WINDOWS * length_s
    if block_s % slide_s:
        raise ValueError("block length must be a multiple of the slide")
    step, span = slide_s * 1_000_000, block_s * 1_000_000
    p = F.unix_micros(F.col(pane_col))

    def block_of(start_us: Column) -> Column:
        return F.floor(start_us / span).cast("bigint")

    routed = (panes.select("*", F.explode(F.sequence(block_of(p - (k - 1) * step), block_of(p)))
                           .alias(WINDOW_BLOCK))
              .repartition(WINDOW_BLOCK, *keys))
    mine = F.filter(F.sequence(F.lit(0), F.lit(k - 1)),
                    lambda j: block_of(p - j.cast("bigint") * step) == F.col(WINDOW_BLOCK))
    start = p - F.col("_k").cast("bigint") * step
    return (routed.select("*", F.explode(mine).alias("_k"))
            .withColumn("window_start", F.timestamp_micros(start))
            .withColumn("window_end", F.timestamp_micros(start + length_s * 1_000_000))
            .drop("_k"))


# Parts that the keys of a block are dealt into.  Ranking sends the best rows of each part.
BLOCK_PARTS = 64


def window_runs(pane_sums: DataFrame, length_s: int, slide_s: int, keys: Sequence[str], values: Sequence[str] = ("n",),
                block_s: int | None = None, pane_col: str = "pane_start") -> DataFrame:
    """Sums of pane ``values`` per key, for runs of consecutive windows in which they are the same.

    Returns ``window_block``, the keys, the values, and the run's windows from ``first``
    up to but without ``after``, as numbers of slides since the epoch.  Only windows
    whose first value isn't 0 are part of a run, and no window is in two runs of a key.
    """
    k = _check(length_s, slide_s)
    block_s = block_s or BLOCK_WINDOWS * length_s
    if block_s % slide_s:
        raise ValueError("block length must be a multiple of the slide")
    span = block_s // slide_s
    pane, block = F.col("_pane"), F.col(WINDOW_BLOCK)
    block_of = lambda at: F.floor(at / span).cast("bigint")
    part = F.pmod(F.xxhash64(*keys), F.lit(BLOCK_PARTS)).cast("int") if keys else F.lit(0)
    # with a number, Spark doesn't merge the tasks again: compressed rows are few bytes, but a task sorts them all in memory
    tasks = int(pane_sums.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    routed = (pane_sums.select(*keys, *values, bucket_index(pane_col, slide_s).alias("_pane"), part.alias("_part"))
              .withColumn(WINDOW_BLOCK, F.explode(F.sequence(block_of(pane - (k - 1)), block_of(pane))))
              .repartition(tasks, WINDOW_BLOCK, "_part"))
    enters = F.struct(F.greatest(pane - (k - 1), block * span).alias("first"), *[F.col(v).cast("bigint").alias(v) for v in values])
    leaves = F.struct(F.least(pane + 1, (block + 1) * span).alias("first"), *[(-F.col(v)).cast("bigint").alias(v) for v in values])
    changes = routed.select(WINDOW_BLOCK, "_part", *keys, F.explode(F.array(enters, leaves)).alias("_c")).select(WINDOW_BLOCK, "_part", *keys, "_c.*")
    in_time = Window.partitionBy(WINDOW_BLOCK, "_part", *keys).orderBy("first")
    return (changes.select(WINDOW_BLOCK, *keys, "first", F.lead("first").over(in_time).alias("after"), *[F.sum(v).over(in_time).alias(v) for v in values])
            .where((F.col("after") > F.col("first")) & (F.col(values[0]) != 0)))


def _bounds(number: Column, length_s: int, slide_s: int) -> list[Column]:
    start = number * (slide_s * 1_000_000)
    return [F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + length_s * 1_000_000).alias("window_end")]


def each_window(runs: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """One row for each window of the runs, with ``window_start`` and ``window_end``."""
    others = [c for c in runs.columns if c not in ("first", "after")]
    return (runs.select(*others, F.explode(F.sequence("first", F.col("after") - 1)).alias("_w"))
            .select(*[c for c in others if c == WINDOW_BLOCK], *_bounds(F.col("_w"), length_s, slide_s), *[c for c in others if c != WINDOW_BLOCK]))


def sliding_counts(pane_counts: DataFrame, length_s: int, slide_s: int,
                   keys: Sequence[str], value: str = "n", block_s: int | None = None) -> DataFrame:
    """Sum pane counts per ``(window_block, window_start, window_end, *keys)``."""
    return each_window(window_runs(pane_counts, length_s, slide_s, keys, [value], block_s), length_s, slide_s)


def window_totals(runs: DataFrame, length_s: int, slide_s: int, value: str = "n") -> DataFrame:
    """``n_keys`` and the sum of ``value`` of every window.

    Only the changes from one window to the next are summed up, so no run is copied into its windows.
    """
    change = lambda at, sign: F.struct(F.col(at).alias("first"), F.lit(sign).cast("bigint").alias("n_keys"), (F.col(value) * sign).alias(value))
    changes = (runs.select(WINDOW_BLOCK, F.explode(F.array(change("first", 1), change("after", -1))).alias("_c"))
               .groupBy(WINDOW_BLOCK, "_c.first").agg(F.sum("_c.n_keys").alias("n_keys"), F.sum(f"_c.{value}").alias(value)))
    in_time = Window.partitionBy(WINDOW_BLOCK).orderBy("first")
    totals = changes.select("first", F.lead("first").over(in_time).alias("after"), *[F.sum(c).over(in_time).alias(c) for c in ("n_keys", value)])
    return each_window(totals.where("after IS NOT NULL AND n_keys > 0"), length_s, slide_s)


def top_per_window(runs: DataFrame, length_s: int, slide_s: int, order: Sequence[Column], k: int) -> DataFrame:
    """Rows ranked 1..k in each window by ``order``.

    A run is cut into a few aligned spans of 1, 2, 4, ... windows.  All rows of a span
    compete in each of its windows, so only its best ``k`` can be ranked in any of them,
    and only these are copied into the windows.
    """
    pieces, first, after = [], F.col("first"), F.col("after")
    for level in range(10):  # longer runs are several spans of the last level
        size = 1 << level
        low, high = F.ceil(first / size).cast("bigint"), F.floor(after / size).cast("bigint")
        if level == 9:
            pieces.append(F.when(low < high, F.transform(F.sequence(low, high - 1), lambda x: F.struct(F.lit(size).alias("size"), x.alias("at")))))
            break
        span = lambda x: F.array(F.struct(F.lit(size).alias("size"), x.alias("at")))
        pieces.append(F.when((low < high) & (low % 2 != 0), span(low)))
        pieces.append(F.when((low + F.abs(low % 2) < high) & (high % 2 != 0), span(high - 1)))
    others = [c for c in runs.columns if c not in ("first", "after", WINDOW_BLOCK)]
    spans = runs.select(*others, F.explode(F.flatten(F.array_compact(F.array(*pieces)))).alias("_s")).select(*others, "_s.*")
    best = top_k(spans, ["size", "at"], order, k).drop("rank")
    copied = best.select(*others, (F.col("at") * F.col("size")).alias("first"), ((F.col("at") + 1) * F.col("size")).alias("after"))
    return top_k(each_window(copied, length_s, slide_s), ["window_start", "window_end"], order, k)


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per partition by ``order`` (ties broken by ``order``).

    ``row_number() <= k`` lets Catalyst insert a partial group limit before
    the shuffle, so at most k rows per group and task cross the network.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))
