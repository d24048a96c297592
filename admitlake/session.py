"""Session-level helpers: shared work folders and size-checked joins.

Jobs that write (stores, archives, quarantines, mappings) place their output
under the shared folder the cluster names in ``spark.checkpoint.dir``; that
folder is visible to every executor and survives executor loss, unlike a
machine-local temporary directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of a lookup side that may be broadcast to every executor.
BROADCAST_BYTES = 64 << 20

# Whether Spark removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings.

    Where ``spark.checkpoint.dir`` is unset, a folder on the session's default
    file system is used: shared storage on a cluster, ``/tmp`` on one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        default = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(hadoop).toString()
        root = f"{default.rstrip('/')}/tmp/checkpoints" if default != "file:///" else "file:///tmp/checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/admitlake/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this library created in the same run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)


def table_bytes(df: DataFrame) -> int:
    """The bytes that the rows of ``df`` hold: their texts and 16 bytes a column."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.typeName() == "string"]
    return df.agg(F.sum(sum(texts, F.lit(16 * len(df.columns))).cast("long"))).first()[0] or 0


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "left",
    byte_limit: int = BROADCAST_BYTES,
    max_rows: int | None = None,
) -> DataFrame:
    """Join a keyed lookup onto a large table without a hot-key task.

    A lookup side of at most ``byte_limit`` bytes is broadcast, so the large
    side is never shuffled and a key holding a third of all rows costs nothing
    extra. Beyond it this is a shuffle join, whose skewed partitions adaptive
    execution splits. ``max_rows`` is a bound on short rows that the caller
    already knows (for example one row per crawl being refreshed); it replaces
    the measurement.
    """
    size = 16 * len(lookup.columns) * max_rows if max_rows is not None else table_bytes(lookup)
    return big.join(F.broadcast(lookup) if size <= byte_limit else lookup, on=on, how=how)


def spread_for_python(df: DataFrame) -> DataFrame:
    """Give a Python-heavy step at least one task per core.

    A small input file is one scan split, which would run a per-page Python
    parse on a single core. When the input has fewer partitions than the
    cluster has cores it is spread round-robin; large inputs already have
    many splits and are left alone, so no shuffle is added at scale. Call it
    on a scan (or a filtered scan): on a plan with a shuffle, reading the
    partition count would run that shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Stage tables written by ``materialize`` inside the innermost open scope.
_SCOPES: list[list[str]] = []


@contextmanager
def stage_scope(spark: SparkSession) -> Iterator[None]:
    """Delete, on exit, the stage tables ``materialize`` wrote inside the scope.

    Use it around work whose results are plain values (counts, ids), so no
    DataFrame reading a stage table outlives the scope. Only tables created
    by this run inside the scope are removed.
    """
    _SCOPES.append([])
    try:
        yield
    finally:
        for path in _SCOPES.pop():
            delete_path(spark, path)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint but computes the plan in
    a single pass (an RDD checkpoint runs it once more to write), and the
    table survives the loss of any executor. The shuffle files behind it are
    removed once it is written.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/admitlake/tables/{name}-{uuid.uuid4().hex[:16]}"
    cleaned_before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, cleaned_before)
    if _SCOPES:
        _SCOPES[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)
