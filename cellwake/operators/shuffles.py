"""Shuffle optimisations: bounded task sizes, balanced partitioning and Bloom filter joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
MAX_FILTER_WORDS = 1 << 21


def estimate_task_count(
    df: DataFrame, fan_out: int = 1, n_rows: int | None = None
) -> int:
    """Estimate the task count for a table whose rows each expand to ``fan_out`` rows in memory.

    Spark sizes tasks by compressed bytes and never exceeds the session's partition count, so
    per-task memory would grow with the table. ``df`` is counted unless the caller passes an upper
    bound as ``n_rows``, so it should be materialised to keep the count cheap.
    """
    n_rows = (df.count() if n_rows is None else n_rows) * fan_out
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_rows // ROWS_PER_TASK + 1, min(n_cores, 100 * n_rows // ROWS_PER_TASK))


def _lookup_by_day(values: Mapping[date | None, int]) -> Column:
    """Look up the value for each row's ``day``, falling back to the ``None`` entry, then to 0."""
    days = [day for day in values if day is not None]
    value_by_day = F.map_from_arrays(
        F.lit(days).cast("array<date>"),
        F.lit([values[day] for day in days]).cast("array<long>"),
    )
    return F.coalesce(value_by_day[F.col("day")], F.lit(values.get(None, 0)))


def repartition_by_day(
    df: DataFrame,
    keys: Sequence[str],
    sizes: Mapping[date | None, int],
    n_partitions: int,
) -> DataFrame:
    """Repartition evenly with few days per partition, and add the partition id as ``part``.

    Each day gets a contiguous range based on the cumulative ``sizes``, and the hash of ``keys``
    gives a row's offset within that range. Range partitioning would recompute ``df`` to sample the
    same distribution. The sizes only affect load balancing: rows with the same day and keys always
    end up in the same partition.
    """
    day_offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    offset_in_day = F.pmod(
        F.xxhash64(*keys), F.greatest(_lookup_by_day(sizes), F.lit(1))
    )
    partition_id = (
        (_lookup_by_day(day_offsets) + offset_in_day)
        * n_partitions
        / max(sum(sizes.values()), 1)
    )
    return df.withColumn("part", partition_id.cast("int")).repartitionById(
        n_partitions, "part"
    )


def bloom_filter_words(n_keys: int) -> int:
    """Return the number of 64-bit words :func:`flag_bloom_matches` broadcasts for ``n_keys``."""
    return min(MAX_FILTER_WORDS, n_keys // 4 + 1)


def estimate_false_positive_rate(n_keys: int) -> float:
    """Estimate an upper bound on the false positive rate of :func:`flag_bloom_matches`."""
    return min(1.0, 3 * n_keys / (64 * bloom_filter_words(n_keys))) ** 3


def flag_bloom_matches(
    df: DataFrame, keys: DataFrame, on: Sequence[str], n_keys: int | None = None
) -> DataFrame:
    """Add ``may_match``, true for rows that may have a match in ``keys``, without shuffling ``df``.

    The keys are counted, unless ``n_keys`` is given, and broadcast as a Bloom filter of at most
    ``MAX_FILTER_WORDS`` words. False positives become more frequent above roughly ten keys per
    word, but there are never false negatives.
    """
    n_words = bloom_filter_words(keys.count() if n_keys is None else n_keys)
    cast_keys = (
        f"CAST({col_name} AS {df.schema[col_name].dataType.simpleString()})"
        for col_name in on
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {n_words})")
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(word_index.alias("word_no")).agg(
        F.expr(f"bit_or({bit_mask}) AS word")
    )
    return (
        df.withColumn("word_no", word_index)
        .join(F.broadcast(bloom_filter), "word_no", "left")
        .selectExpr(*df.columns, f"(~word & ({bit_mask})) <=> 0L AS may_match")
    )


def candidates(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` with :func:`flag_bloom_matches`, keeping all rows that can join ``keys``."""
    return flag_bloom_matches(df, keys, on).where("may_match").drop("may_match")


def bloom_anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti join, shuffling only the :func:`candidates`. Both inputs should be materialised."""
    flagged = flag_bloom_matches(df, keys, on)
    false_positives = flagged.where("may_match").join(keys, list(on), "left_anti")
    return flagged.where("NOT may_match").unionByName(false_positives).drop("may_match")
