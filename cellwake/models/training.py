"""Prepare training data for MLlib, whose random sampling depends on partitioning and row order."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 200_000
MIN_PARTITIONS = 4
COPIES_PER_BLOCK = 10_000


def to_feature_vector(values: Column) -> Column:
    """Convert an array to a ``features`` vector, casting to float to mask summation-order noise."""
    return array_to_vector(values.cast("array<float>")).alias("features")


def order_deterministically(
    df: DataFrame, values: Column, *extra_cols: Column
) -> DataFrame:
    """Partition and sort ``features`` and ``extra_cols`` by value so training is reproducible.

    Duplicate examples are counted and distributed in blocks to avoid partition skew.
    """
    n_partitions = max(MIN_PARTITIONS, df.count() // ROWS_PER_PARTITION)
    counts = df.groupBy(
        values.cast("array<float>").alias("features"), *extra_cols
    ).count()
    key_cols = counts.columns[:-1]
    block_end = F.least(F.col("count"), F.col("first") + COPIES_PER_BLOCK - 1)
    return (
        counts.withColumn(
            "first", F.expr(f"explode(sequence(1L, count, {COPIES_PER_BLOCK}))")
        )
        .repartition(n_partitions, *key_cols, "first")
        .sortWithinPartitions(*key_cols)
        .withColumn("copy", F.explode(F.sequence("first", block_end)))
        .select(to_feature_vector(F.col("features")), *key_cols[1:])
    )
