"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Up to this many values of an IN filter are looked up in each stored row group's dictionary or Bloom filter.
LOOKUP_VALUES = 500

_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(LOOKUP_VALUES),
    # Event times are zoneless UTC text; pin the zone so dates and hours are UTC.
    "spark.sql.session.timeZone": "UTC",
    # INT96 timestamps carry no usable min/max statistics; micros do.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Listing many small landing files: a few listing tasks, not one per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to an existing session."""
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    ``spark.checkpoint.dir`` names it on a cluster and is only read here.
    Where it is unset, scratch data goes under ``spark.sql.warehouse.dir``,
    which every executor can reach as well.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/viewlake/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def materialize(df):
    """Reliable checkpoint to the shared checkpoint folder, computing ``df`` once.

    A checkpoint alone computes its input twice (once for the action, once
    for the files); keeping the rows for the duration of the write avoids
    that.  The result's lineage starts at the checkpoint files, so a lost
    executor never replays the work before it.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored(df, label: str, compression: str = "snappy"):
    """Write ``df`` once as Parquet under the scratch root and read it back.

    Cuts the lineage like a checkpoint, but the columns stay compressed and
    later readers prune and filter them.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df, max_rows: int):
    """``df`` marked for broadcast if it holds at most ``max_rows`` rows.

    Callers pass a stored frame, so the count reads file footers only.  Above
    the bound the frame comes back unmarked and Spark shuffles the join.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df
