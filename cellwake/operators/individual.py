"""Per-user mobility metrics: radius of gyration, location entropy and predictability."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import geo
from cellwake.operators import timeline


def radius_of_gyration(
    points: DataFrame, noise: Sequence[timeline.WindowStep] = ()
) -> DataFrame:
    """Compute the root mean square distance of each user's points from their centroid.

    The ``noise`` steps, if any, are applied first. Points are pre-aggregated by position, so each
    user has at most one row per mast.
    """
    user_window = Window.partitionBy("user_id")
    n = F.col("n")
    # Normalising the weights first keeps the centroid exact for a user with a single position.
    centroid = {
        f"mean_{axis}": F.expr(f"sum(share * {axis})").over(user_window)
        for axis in ("lon", "lat")
    }
    squared_distance = F.pow(geo.distance_m("lon", "lat", "mean_lon", "mean_lat"), 2.0)
    return (
        timeline.count_per_user(points, noise, ["lon", "lat"])
        .withColumn("share", n / F.sum(n).over(user_window))
        .withColumns(centroid)
        .groupBy("user_id")
        .agg(
            F.sum(n).alias("n_points"),
            *(F.max(name).alias(name) for name in centroid),
            F.sqrt(F.sum(F.col("share") * squared_distance)).alias("radius_m"),
        )
    )


def compute_location_entropy(visit_counts: DataFrame) -> DataFrame:
    """Compute each user's Shannon entropy, in bits, from the per-cell visit counts ``n``."""
    return (
        visit_counts.withColumn("total", F.sum("n").over(Window.partitionBy("user_id")))
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n_visits"),
            F.count("*").alias("n_cells"),
            F.expr(
                "least(sum(n / total * log2(total / n)), log2(count(*))) AS entropy_bits"
            ),
        )
    )


class _SuffixAutomaton:
    """Index of all substrings of a sequence, built in linear time and space (Blumer et al. 1985).

    A state represents the substrings that share the same end positions. For each state, ``moves``
    holds its transitions by symbol, ``longest`` the length of its longest substring, ``first_end``
    the end position of its first occurrence, and ``shorter`` its suffix link.
    """

    def __init__(self, symbols: Sequence[int]) -> None:
        self.moves = [{}]
        self.longest = [0]
        self.first_end = [-1]
        self.shorter = [-1]
        last_state = 0
        for position, symbol in enumerate(symbols):
            state = last_state
            last_state = self._add({}, position + 1, position, 0)
            while state >= 0 and symbol not in self.moves[state]:
                self.moves[state][symbol] = last_state
                state = self.shorter[state]
            if state >= 0:
                self.shorter[last_state] = self._exactly_after(state, symbol)

    def _add(
        self,
        transitions: dict[int, int],
        max_length: int,
        first_end: int,
        suffix_link: int,
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.first_end.append(first_end)
        self.shorter.append(suffix_link)
        return len(self.moves) - 1

    def _exactly_after(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``symbol``.

        Clones the transition's target if no such state exists yet.
        """
        target = self.moves[state][symbol]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        transitions = dict(self.moves[target])
        clone = self._add(
            transitions, length, self.first_end[target], self.shorter[target]
        )
        self.shorter[target] = clone
        while state >= 0 and self.moves[state][symbol] == target:
            self.moves[state][symbol] = clone
            state = self.shorter[state]
        return clone


def sum_match_lengths(cells: Sequence[int]) -> int:
    """Sum the length of the shortest previously unseen substring starting at each position."""
    automaton = _SuffixAutomaton(cells)
    total = state = length = 0
    for start in range(len(cells)):
        while start + length < len(cells):
            next_state = automaton.moves[state][cells[start + length]]
            if automaton.first_end[next_state] >= start:
                break
            state, length = next_state, length + 1
        total += length + 1
        # The current match minus its first symbol is still a match at the next position.
        length = max(length - 1, 0)
        if state and length == automaton.longest[automaton.shorter[state]]:
            state = automaton.shorter[state]
    return total


def _sum_match_lengths_batch(sequences: pd.Series) -> pd.Series:
    return sequences.map(lambda cells: sum_match_lengths(cells.tolist()))


def _solve_fano_limit(entropy_bits: pd.Series, n_cells: pd.Series) -> pd.Series:
    """Solve Fano's inequality for the maximum prediction accuracy using vectorised bisection."""
    entropy = entropy_bits.to_numpy()
    n = n_cells.to_numpy()
    low, high = 1 / np.maximum(n, 2), np.ones(len(n))
    for _ in range(50):
        p = (low + high) / 2
        max_entropy = -p * np.log2(p) - (1 - p) * np.log2(
            (1 - p) / np.maximum(n - 1, 1)
        )
        low = np.where(max_entropy > entropy, p, low)
        high = np.where(max_entropy > entropy, high, p)
    return pd.Series(np.where(entropy >= np.log2(n), 1 / n, low))


def predictability(stays: DataFrame) -> DataFrame:
    """Compute each user's Lempel-Ziv entropy and the upper bound on next-location predictability.

    See Song et al., "Limits of predictability in human mobility", Science, 2010.

    A user's stays are collected into one array. Stays do not overlap and last at least the minimum
    dwell time, so at 20 minutes the array has at most 72 entries per day, regardless of how many
    records the user has.
    """
    match_lengths_udf = F.pandas_udf(_sum_match_lengths_batch, "long")
    fano_limit_udf = F.pandas_udf(_solve_fano_limit, "double")
    return (
        stays.groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start_ts, cell_id))).cell_id AS cells"
            )
        )
        .selectExpr(
            "user_id",
            "cells",
            "bigint(size(cells)) AS n_stays",
            "bigint(size(array_distinct(cells))) AS n_cells",
        )
        .where("n_stays >= 2")
        .withColumn(
            "entropy_bits",
            F.expr("n_stays * log2(n_stays)") / match_lengths_udf("cells"),
        )
        .withColumn("predictability", fano_limit_udf("entropy_bits", "n_cells"))
        .drop("cells")
    )
