"""Scratch space on the cluster's shared storage.

Intermediate results are stored under ``spark.checkpoint.dir``, which is accessible to every
executor, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def _file_system(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for ``path``, to support any storage Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _file_system(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _file_system(spark, path)
    fs.create(hadoop_path, True).close()


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it is missing, so a stream can start before any files arrive."""
    fs, hadoop_path = _file_system(spark, path)
    fs.mkdirs(hadoop_path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellwake-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return ``chosen`` if provided, otherwise a unique folder path on shared storage."""
    return chosen or f"{get_checkpoint_dir(spark)}/cellwake/{job}-{uuid.uuid4().hex}"


class ManagedFolder:
    """A folder with a unique random name. These are the only paths this library deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"

    def remove(self, entry: str = "") -> None:
        """Recursively delete the folder, or only ``entry`` within it."""
        fs, hadoop_path = _file_system(self.spark, f"{self.path}/{entry}")
        fs.delete(hadoop_path, True)

    def hand_over(self, entry: str, path: str) -> bool:
        """Move ``entry`` to a permanent ``path``. Return False if it exists or the move fails."""
        fs, source = _file_system(self.spark, f"{self.path}/{entry}")
        _, target = _file_system(self.spark, path)
        return not fs.exists(target) and fs.rename(source, target)

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion on application exit. It must already exist."""
        fs, hadoop_path = _file_system(self.spark, self.path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class ScratchSpace:
    """Context manager for intermediate tables on shared storage, which are deleted on exit.

    Iterative jobs release each table once the next is written, to keep storage usage constant.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def table(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` as an intermediate Parquet table and read it back."""
        spark = rows.sparkSession
        folder = ManagedFolder(
            spark, f"{get_checkpoint_dir(spark)}/cellwake/intermediate"
        )
        rows.write.parquet(folder.path, partitionBy=partition_by)
        folder.remove_at_exit()
        materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by :meth:`table`. Other DataFrames are ignored."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()

    def replace(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may be derived from ``table``, then release ``table``."""
        materialized_df = self.table(rows)
        self.release(table)
        return materialized_df


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to an intermediate table on shared storage and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing
    broadcast joins. The table is deleted on application exit.
    """
    return ScratchSpace().table(rows, partition_by)
