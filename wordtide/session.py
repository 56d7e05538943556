"""Session helpers: checkpoint location, scratch folders and charset settings.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``.  A session without that setting
(a laptop, a test) gets a fresh folder of its own, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local session gets a folder of its own; on a cluster that
    is an error, as executors would write to their own disks.
    ``spark.checkpoint.dir`` is fixed when the context starts, so the folder
    is registered on the context rather than in the session settings.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"{_CHECKPOINT_KEY} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="wordtide-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/wordtide/{name}-{uuid.uuid4().hex[:12]}"


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow ``decode(..., 'EUC-KR')`` and make bad bytes decode to U+FFFD.

    Spark 4 limits ``decode`` to a few Unicode charsets and raises on
    malformed input unless these two session settings are on.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def list_folders_together(spark: SparkSession) -> None:
    """Have each task list many folders; by default Spark starts a task for every one, up to 10,000 at a time."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))


#: Folders that ``materialize`` has written in this process.
written_tables: list[str] = []


def delete_written(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that ``materialize`` has written in this process.  What still reads them fails."""
    for path in [p for p in paths if p in written_tables]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        written_tables.remove(path)


def materialize(df, name: str = "materialized"):
    """Write ``df`` as parquet under the checkpoint folder and continue from the written copy.

    Used where a plan would otherwise scan and parse its largest input twice
    (for an aggregate and for the rows joined back to it).  The copy lives on
    shared storage, so a lost executor does not force a recompute from the
    raw input.  Writing a table computes ``df`` once; an RDD checkpoint would
    compute it a second time to save it.  Each call writes a new folder.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    written_tables.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
