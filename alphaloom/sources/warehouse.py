"""Where stage tables are stored.

A ``Warehouse`` is a folder of Parquet tables on the cluster's shared file
system.  Writing a stage and reading it back cuts the lineage, so a lost
executor recomputes only from the last stored stage.

The root comes from the session: the folder named by ``spark.checkpoint.dir``
(shared by every executor on a cluster).  Only a local-mode session with no
such setting gets a fresh temporary folder, as in tests and one-machine runs.
File-system calls go through Hadoop's ``FileSystem`` so they work on HDFS,
object stores and local disks alike.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import __version__
from ..config import DEFAULT_PARAMS

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Set to "false" to store per-ticker stages as plain Parquet instead of bucketed
# catalog tables (e.g. where the metastore does not allow creating tables).
BUCKETED_CONF = "spark.alphaloom.warehouse.bucketed"
DATABASE = "alphaloom"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set one only for an unconfigured local session."""
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="alphaloom-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def _files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of each file at or below ``path``."""
    fs, jpath = _fs(spark, path)
    listed, found = fs.listFiles(jpath, True), []
    while listed.hasNext():
        s = listed.next()
        found.append((str(s.getPath()), s.getLen(), s.getModificationTime()))
    return sorted(found)


class Warehouse:
    """A folder of named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A fresh folder for one run of a job, under the shared folder."""
        return cls(spark, f"{shared_dir(spark)}/alphaloom/{label}-{uuid.uuid4().hex[:12]}")

    @classmethod
    def for_inputs(cls, spark: SparkSession, label: str, paths: list[str], settings=DEFAULT_PARAMS) -> "Warehouse":
        """The folder that belongs to these inputs: the same one on every call until a file, a setting or the library changes."""
        named = repr((__version__, settings, [_files(spark, p) for p in paths]))
        digest = hashlib.sha1(named.encode("utf-8")).hexdigest()[:16]
        return cls(spark, f"{shared_dir(spark)}/alphaloom/{label}-{digest}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save_bucketed(self, df: DataFrame, name: str, key: str = "ticker", order: str = "date") -> DataFrame:
        """Store ``df`` bucketed by ``key`` and sorted by (key, order); read it back pre-partitioned.

        Later per-key windows and aggregations on the table need no shuffle.  The
        bucket count is the session's shuffle partition count; rows are first
        hash-partitioned the same way, so each bucket is written as one file.

        Spark writes buckets only to catalog tables.  The table's entry is dropped
        as soon as it was read: the result keeps the layout, the files stay, and no
        entry is left behind in a lasting catalog.
        """
        if self.spark.conf.get(BUCKETED_CONF, "true").lower() == "false":
            return self.save(df, name)
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        table = f"{DATABASE}.stage_{hashlib.sha1(self.path(name).encode('utf-8')).hexdigest()[:16]}"
        (df.repartition(n, key).write.mode("overwrite").bucketBy(n, key).sortBy(key, order)
         .option("path", self.path(name)).saveAsTable(table))
        stored = self.spark.table(table)
        stored.schema  # resolves the table's files and buckets
        self.spark.sql(f"DROP TABLE {table}")
        return stored

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
             dynamic: bool = False) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return it read back from storage."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
            if dynamic:
                writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name))
        return self.load(name, df.schema)

    def load(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read table ``name``.

        A table partitioned by a text column needs its schema: partition values
        are folder names, and Spark would otherwise read the ticker ``0700`` as 700.
        """
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def has_partitions(self, name: str) -> bool:
        """Whether any partition of ``name`` was written; replacing partitions leaves no success marker."""
        return path_exists(self.spark, self.path(name))

    # Snapshots: a merge writes a whole new snapshot folder, then the reader
    # takes the newest committed one.  Writers never touch a snapshot that a
    # reader may hold, so a merge is atomic from the reader's point of view.
    def snapshot_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/v{version:08d}"

    def committed_versions(self, name: str) -> list[int]:
        versions = []
        for child in list_children(self.spark, self.path(name)):
            if child.startswith("v") and child[1:].isdigit():
                if path_exists(self.spark, f"{self.path(name)}/{child}/_SUCCESS"):
                    versions.append(int(child[1:]))
        return sorted(versions)

    def save_snapshot(self, df: DataFrame, name: str, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.snapshot_path(name, version))
        return self.spark.read.parquet(self.snapshot_path(name, version))

    def load_latest(self, name: str, before: int | None = None) -> DataFrame | None:
        versions = [v for v in self.committed_versions(name) if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(self.snapshot_path(name, versions[-1]))
