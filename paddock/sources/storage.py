"""Where jobs keep what they write, and the writers themselves.

Jobs that store tables write below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a sub-folder per input folder so that runs on
different inputs never mix.  The setting is read from the session; only on a
local master with no setting does a job create its own scratch folder.

Tables that are loaded capture by capture keep every run's files apart.  A
manifest names, for each capture, the run whose files count.  It is written
last and in one step, so readers see a load whole or not at all, and whatever
the run before had stored of a capture is gone.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint
    directory.  When neither is set and Spark runs on a local master, a new
    scratch folder is created and registered as the checkpoint directory;
    on a cluster the setting is required.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if conf:
        if not current:
            spark.sparkContext.setCheckpointDir(conf)
        return conf
    if current:
        return os.path.dirname(current.rstrip("/"))
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="paddock-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, root: str, job: str) -> str:
    """Folder of one job's output for one input folder."""
    key = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return os.path.join(shared_folder(spark), "paddock", key, job)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, asked of the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only those partitions.

    Rows are first dealt out by the partition columns.  The rebalance hint
    lets Spark join small partitions and split large ones by their size, so a
    small capture becomes one file and a large one is written by many tasks.
    Text formats are compressed, as packets in JSON take tens of times their size.
    """
    packed = {} if fmt == "parquet" else {"compression": "gzip"}
    (df.hint("rebalance", *partition_by)
       .sortWithinPartitions(*partition_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .options(**packed)
       .partitionBy(*partition_by)
       .format(fmt)
       .save(path))


def latest_manifest(spark: SparkSession, folder: str) -> tuple[int, DataFrame]:
    """Number and rows (``capture_id, run``) of the manifest that counts; number 0 if there is none."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "manifests"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
    whole = [int(p.getName()) for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    if not whole:
        return 0, spark.createDataFrame([], "capture_id string, run string")
    return max(whole), spark.read.schema("capture_id string, run string").parquet(os.path.join(folder, "manifests", str(max(whole))))


def store_captures(tables: dict[str, DataFrame], folder: str, captures: DataFrame | None = None) -> None:
    """Load ``tables`` so that ``folder`` holds these rows of the given ``captures`` and no older ones.

    Without ``captures`` the tables are all there is, and captures that they
    lack are gone.  All tables change in one step, when the new manifest is
    complete.  A run that stops before leaves files that nobody reads; of two
    runs at once the second fails.  Files are sorted by session and carry a
    Bloom filter of the sessions in them, so that a reader of one session
    skips most others.
    """
    spark, run = next(iter(tables.values())).sparkSession, uuid.uuid4().hex
    number, before = latest_manifest(spark, folder)
    for name, df in tables.items():
        (df.withColumn("run", F.lit(run)).hint("rebalance", "capture_id").sortWithinPartitions("capture_id", "session_uid")
           .write.mode("append").option("parquet.bloom.filter.enabled#session_uid", "true")
           .partitionBy("run", "capture_id").parquet(os.path.join(folder, name)))
    if captures is None:
        kept, captures = before.limit(0), reduce(DataFrame.union, [
            stored_files(spark, folder, name).where(F.col("run") == run).select("capture_id") for name in tables])
    else:
        gone = captures.select(F.col("capture_id").alias("loaded")).distinct()
        kept = before.join(gone, F.col("capture_id").eqNullSafe(F.col("loaded")), "left_anti")
    (kept.union(captures.select("capture_id").distinct().withColumn("run", F.lit(run)))
     .coalesce(1).write.parquet(os.path.join(folder, "manifests", str(number + 1))))


def stored_files(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """All rows of a table that any run wrote, with their ``run``."""
    fields = [] if schema is None else [f for f in schema.fields if f.name != "capture_id"]
    return spark.read.schema(StructType([*fields, StructField("run", StringType()), StructField("capture_id", StringType())])).parquet(
        os.path.join(folder, name))


def read_captures(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """The rows of a table that :func:`store_captures` loaded last; none if nothing was loaded yet."""
    if not exists(spark, os.path.join(folder, name)):
        return spark.createDataFrame([], schema)
    _, manifest = latest_manifest(spark, folder)
    valid = manifest.select(F.col("run").alias("_run"), F.col("capture_id").alias("_capture"))
    return stored_files(spark, folder, name, schema).join(
        valid, (F.col("run") == F.col("_run")) & F.col("capture_id").eqNullSafe(F.col("_capture")), "left_semi").select(schema.names)


def write_if_absent(df: DataFrame, path: str) -> None:
    """Create a table at ``path`` only when nothing is there yet."""
    df.write.mode("ignore").parquet(path)


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one job reads the same derived table in several branches
    (which Spark would otherwise recompute per branch), and to cut long
    lineage; the files survive the loss of executors.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
