"""Keyed upserts into a parquet table kept as numbered versions.

Each merge reads the newest version, combines it with the updates in one
full outer join on the key (a single shuffle), and writes the result as the
next version; readers always see a complete version.  Loading a batch that
was already loaded rewrites identical rows, so replays leave the table
unchanged.  Loading several batches at once equals loading them one by one
in ascending batch order: the newest batch's values win and the first batch
that inserted a key is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.session import materialize

VERSION_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, table_path: str) -> list[int]:
    """Committed version numbers of the table (ascending)."""
    fs, p = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX) and name[1:].isdigit():
            fs_done = st.getPath().toString() + "/_SUCCESS"
            done_fs, done_p = _fs(spark, fs_done)
            if done_fs.exists(done_p):
                out.append(int(name[1:]))
    return sorted(out)


def read_latest(spark: SparkSession, table_path: str) -> DataFrame | None:
    v = versions(spark, table_path)
    return spark.read.parquet(f"{table_path}/{VERSION_PREFIX}{v[-1]:06d}") if v else None


def collapse_updates(updates: DataFrame, key: str, batch_col: str, first_col: str,
                     value_cols: Sequence[str]) -> DataFrame:
    """One row per key: values of its newest batch, and its first batch."""
    latest = F.max_by(F.struct(*value_cols), F.col(batch_col))
    return (updates.groupBy(key)
            .agg(latest.alias("_v"), F.min(batch_col).alias(first_col))
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols], first_col))


def merge(current: DataFrame | None, updates: DataFrame, key: str, first_col: str,
          value_cols: Sequence[str]) -> DataFrame:
    """Merge collapsed updates into the current table rows."""
    if current is None:
        return updates.select(key, *value_cols, first_col)
    c, u = current.alias("c"), updates.alias("u")
    joined = c.join(u, F.col(f"c.{key}") == F.col(f"u.{key}"), "full_outer")
    in_u = F.col(f"u.{key}").isNotNull()
    cols = [F.coalesce(F.col(f"u.{key}"), F.col(f"c.{key}")).alias(key)]
    cols += [F.when(in_u, F.col(f"u.{v}")).otherwise(F.col(f"c.{v}")).alias(v) for v in value_cols]
    cols.append(F.coalesce(F.col(f"c.{first_col}"), F.col(f"u.{first_col}")).alias(first_col))
    return joined.select(*cols)


def upsert(spark: SparkSession, table_path: str, updates: DataFrame, key: str, batch_col: str,
           first_col: str, value_cols: Sequence[str]) -> int:
    """Merge ``updates`` into the table at ``table_path``; returns the new version number."""
    done = versions(spark, table_path)
    nxt = (done[-1] + 1) if done else 1
    current = read_latest(spark, table_path)
    merged = merge(current, collapse_updates(updates, key, batch_col, first_col, value_cols),
                   key, first_col, value_cols)
    merged.write.mode("overwrite").parquet(f"{table_path}/{VERSION_PREFIX}{nxt:06d}")
    return nxt


def delete_keys(spark: SparkSession, table_path: str, keys: DataFrame, key: str) -> int:
    """Write a version without the rows that ``keys`` names, if there are any; returns their number."""
    current = read_latest(spark, table_path)
    if current is None:
        return 0
    doomed = materialize(keys.select(key).distinct(), "deleted-keys")
    n = current.join(doomed, key, "left_semi").count()
    if n:
        current.join(doomed, key, "left_anti").write.mode("overwrite").parquet(f"{table_path}/{VERSION_PREFIX}{versions(spark, table_path)[-1] + 1:06d}")
    return n


def upsert_twice(spark: SparkSession, updates: DataFrame, table_path: str, key: str, batch_col: str,
                 first_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Load ``updates`` into a fresh keyed table, then replay the same load.

    Returns the table after the replay, which equals the table after the
    first load.
    """
    upsert(spark, table_path, updates, key, batch_col, first_col, value_cols)
    upsert(spark, table_path, updates, key, batch_col, first_col, value_cols)
    return read_latest(spark, table_path)
