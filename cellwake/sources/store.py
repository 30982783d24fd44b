"""Partitioned Parquet tables with crash-safe in-place updates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwake.sources import workspace, writers

PartitionValue = date | int | None


def list_partition_values(df: DataFrame, by: str = "day") -> list[PartitionValue]:
    """Return the distinct values of a partition column (one per folder, so safe to collect)."""
    return [row[0] for row in df.select(by).distinct().collect()]


def count_rows_by_partition(
    df: DataFrame, by: str = "day"
) -> dict[PartitionValue, int]:
    """Return the values of :func:`list_partition_values` and their row counts in a single scan."""
    return dict(df.groupBy(by).count().collect())


class PartitionedStore:
    """A plain partitioned Parquet table that supports one writer at a time.

    Overwriting a partition with rows derived from it loses data if the job fails mid-write. New
    data is therefore staged next to the table and marked ready before it is copied into place.
    :meth:`recover` retries the copy after a failure. The staging tables belong to the store and
    are empty between updates, so no stale copy of a row is retained.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, by: str = "day"
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.by = by
        self._staged = f"{path}/_staging/rows"
        self._plan = f"{path}/_staging/plan"

    def read(self, partitions: Sequence[PartitionValue] | None = None) -> DataFrame:
        """Read the current table, optionally filtered to the given partitions."""
        df = writers.read_parquet_or_empty(self.spark, self.path, self.schema)
        if partitions is None:
            return df
        in_partitions = F.col(self.by).isin(
            [value for value in partitions if value is not None]
        )
        return df.where(
            in_partitions | F.isnull(self.by) if None in partitions else in_partitions
        )

    def replace(
        self,
        partitions: Sequence[PartitionValue],
        df: DataFrame,
        rebalance: bool = True,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving all other partitions unchanged.

        ``rebalance`` can be disabled if each task already holds only a few partition values.
        """
        if not partitions:
            return
        existing_folders = self._folder_names(self.path) & set(
            map(self._folder_name, partitions)
        )
        if not existing_folders:
            writers.write_partitions(df, self.path, self.by, rebalance=rebalance)
            return
        writers.write_partitions(
            df, self._staged, self.by, keep_others=False, rebalance=rebalance
        )
        for name in existing_folders - self._folder_names(self._staged):
            workspace.touch(self.spark, f"{self._staged}/_emptied/{name}")
        workspace.touch(self.spark, f"{self._plan}/_ready")
        self.recover()

    def recover(self) -> None:
        """Commit a fully staged update or discard a partial one. Call this before writing."""
        empty_df = self.spark.range(0, numPartitions=1)
        if workspace.exists(self.spark, f"{self._plan}/_ready"):
            self._publish()
            # Clear the ready marker first, so partially deleted staging data is never published.
            writers.write_table(empty_df, self._plan)
        if workspace.glob_paths(self.spark, f"{self._staged}/*/*"):
            writers.write_table(empty_df, self._staged)

    def abandoned_writes(self) -> list[str]:
        """List the temporary folders left by Spark writes that were killed before cleanup."""
        return workspace.glob_paths(
            self.spark, f"{self.path}/{{.spark-staging-*,_temporary}}"
        )

    def _publish(self) -> None:
        staged_df = writers.read_parquet_or_empty(self.spark, self._staged, self.schema)
        writers.write_partitions(staged_df, self.path, self.by, rebalance=False)
        for name in self._folder_names(f"{self._staged}/_emptied"):
            writers.write_table(
                staged_df.drop(self.by).where("false"), f"{self.path}/{name}"
            )

    def _folder_name(self, value: PartitionValue) -> str:
        return f"{self.by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def _folder_names(self, parent: str) -> set[str]:
        partition_paths = workspace.glob_paths(self.spark, f"{parent}/{self.by}=*")
        return {path.rsplit("/", 1)[1] for path in partition_paths}


class DeliveryLedger:
    """Tracks the delivery days a job has fully applied, using one marker file per day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def applied(self) -> set[date]:
        """Return the days marked as applied."""
        markers = workspace.glob_paths(self.spark, f"{self.path}/????-??-??")
        return {date.fromisoformat(path.rsplit("/", 1)[1]) for path in markers}

    def record(self, days: Iterable[date]) -> None:
        """Mark days as applied. Call this last, so they are reprocessed if the job fails first."""
        for day in days:
            workspace.touch(self.spark, f"{self.path}/{day}")
