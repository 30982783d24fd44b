"""Build a distributed suffix array and find the longest earlier match of every suffix.

The input has one row per symbol: ``position``, ``symbol``, and the ``start`` and ``stop`` of its
sequence. Positions are consecutive within a sequence, and suffixes stop at the end of it.

Suffixes that share a prefix form an interval of the suffix array (an LCP interval; Abouelhoda,
Kurtz and Ohlebusch 2004). An interval can hold any fraction of all suffixes, so intervals are only
aggregated and then joined back as a materialized table, which lets Spark split skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions.columns import assign
from cellwake.sources.workspace import ScratchSpace

_END_SENTINEL = -1


def build_suffix_array(symbols: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Rank all suffixes by prefix doubling, as ``position, start, stop, ranks, source, shared``.

    ``ranks[k]`` orders the suffixes by their first 2^k symbols, so sorting by ``ranks`` gives the
    suffix array. A sequence is excluded from later iterations once its suffixes are fully ranked.
    ``source`` is an earlier suffix from the deepest of these LCP intervals that has one, and
    ``shared`` is that interval's depth; both are null for the first occurrence of a symbol.
    """
    max_length = symbols.agg(F.max(F.col("stop") - F.col("start"))).first()[0] or 0
    sequence_window = Window.partitionBy("start").orderBy("position")
    with ScratchSpace() as iteration_scratch:
        unranked = assign(
            symbols,
            ranks="CAST(array() AS ARRAY<LONG>)",
            source="bigint(NULL)",
            shared="bigint(NULL)",
        )
        prefix_cols, prefix_length, finished = ["symbol"], 1, []
        while True:
            intervals = iteration_scratch.table(_rank_prefixes(unranked, prefix_cols))
            ranked = unranked.join(intervals, prefix_cols).selectExpr(
                "position",
                "start",
                "stop",
                "array_append(ranks, rank) AS ranks",
                "if(earliest < position, earliest, source) AS source",
                f"if(earliest < position, least({prefix_length}, stop - position), shared) AS shared",
                "rank AS first_half",
            )
            if prefix_length >= max_length:
                parts = (
                    part.drop("first_half", "second_half")
                    for part in [*finished, ranked]
                )
                return scratch.table(reduce(DataFrame.unionByName, parts))
            second_half = F.lead("first_half", prefix_length, _END_SENTINEL).over(
                sequence_window
            )
            ranked = iteration_scratch.replace(
                intervals, ranked.withColumn("second_half", second_half)
            )
            finished.append(ranked.where(f"stop - start <= {prefix_length}"))
            unranked = ranked.where(f"stop - start > {prefix_length}")
            prefix_cols, prefix_length = [
                "first_half",
                "second_half",
            ], 2 * prefix_length


def _rank_prefixes(suffixes: DataFrame, prefix_cols: list[str]) -> DataFrame:
    """Return each distinct prefix with its earliest position and an order-preserving rank."""
    distinct_prefixes = suffixes.groupBy(*prefix_cols).agg(
        F.min("position").alias("earliest")
    )
    return distinct_prefixes.orderBy(*prefix_cols).withColumn(
        "rank", F.monotonically_increasing_id()
    )


def find_longest_earlier_matches(
    suffixes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``position, source, shared`` for each suffix that has an earlier match.

    ``suffixes`` is the output of :func:`build_suffix_array`. ``shared`` is the length of the
    longest common prefix with any earlier suffix, and ``source`` is a suffix with that match.
    Prefix doubling finds the length to a power of two. Each iteration here resolves the next lower
    bit by splitting the intervals on the rank of the block that follows their common prefix.
    """
    matches = suffixes.where("source IS NOT NULL")
    is_resolved = F.expr("shared = 1 OR shared = stop - position")
    resolved = matches.where(is_resolved).select("position", "source", "shared")
    unresolved = matches.where(~is_resolved).select(*resolved.columns)
    max_lcp = unresolved.agg(F.max("shared")).first()[0] or 1
    refined, previous_tables = unresolved.limit(0), []
    for level in reversed(range(max_lcp.bit_length() - 1)):
        level_matches = unresolved.where(F.col("shared") == 2 << level)
        members = scratch.table(
            _with_next_block_rank(refined.unionByName(level_matches), suffixes, level)
        )
        scratch.release(*previous_tables)
        interval_keys = ["source", "shared", "block"]
        earliest = scratch.table(
            members.groupBy(*interval_keys).agg(F.min("position").alias("earliest"))
        )
        can_extend = f"block != {_END_SENTINEL} AND earliest < position"
        refined = (
            members.where("position != source")
            .join(earliest, interval_keys)
            .selectExpr(
                "position",
                f"if({can_extend}, earliest, source) AS source",
                f"if({can_extend}, shared + {1 << level}, shared) AS shared",
            )
        )
        previous_tables = [members, earliest]
    return resolved.unionByName(refined)


def _with_next_block_rank(
    matches: DataFrame, suffixes: DataFrame, level: int
) -> DataFrame:
    """Return each interval's members, including its source, with the rank of their next block."""
    members = matches.selectExpr(
        "source", "shared", "explode(array(position, source)) AS position"
    )
    blocks = suffixes.where(f"stop - start > {2 << level}").selectExpr(
        "position AS block_position", "start", f"ranks[{level}] AS rank"
    )
    join_condition = F.expr("block_position = position + shared AND start <= position")
    joined = members.distinct().join(blocks, join_condition, "left")
    return joined.selectExpr(
        "position", "source", "shared", f"coalesce(rank, {_END_SENTINEL}) AS block"
    )
