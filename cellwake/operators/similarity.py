"""Similarity joins that find pairs of users who travel together or frequent the same places."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.functions.columns import assign
from cellwake.operators import joins
from cellwake.sources.workspace import materialize

# Maps the maximum size of the smaller set in a pair to the number of places per join key. Longer
# keys are more selective, but produce too many combinations for large sets.
PLACES_PER_KEY = {8: 4, 16: 3, 64: 2, 2**31 - 1: 1}

_ROUNDING_TOLERANCE = 1e-9
_BUCKET_KEY = ["origin_cell", "dest_cell", "depart_slot", "arrive_slot"]


def _bucket_trips(trips: DataFrame, tolerance_s: int) -> tuple[DataFrame, DataFrame]:
    """Return the two sides of a self-join of trips, bucketed by route and time slots.

    Each ``user_a`` trip is assigned to its own bucket. Each ``user_b`` trip is replicated to every
    bucket in which it could match.
    """
    slot_s = 2 * tolerance_s
    trips = materialize(
        trips.select("user_id", *_BUCKET_KEY[:2], "depart_ts", "arrive_ts")
    )
    trips_b = trips.toDF("user_b", *_BUCKET_KEY[:2], "depart_b", "arrive_b")
    trips_a = trips.toDF("user_a", *_BUCKET_KEY[:2], "depart_a", "arrive_a")
    for event in ("depart", "arrive"):
        time_range = clock.add_seconds(f"{event}_b", -tolerance_s), clock.add_seconds(
            f"{event}_b", tolerance_s
        )
        trips_b = trips_b.withColumn(
            f"{event}_slot", F.explode(clock.slot_indices_between(*time_range, slot_s))
        )
        trips_a = trips_a.withColumn(
            f"{event}_slot", clock.slot_no(f"{event}_a", slot_s)
        )
    return trips_a, trips_b


def _is_match(tolerance_s: int) -> Column:
    time_diffs = (
        F.abs(clock.micros_between(f"{event}_a", f"{event}_b"))
        for event in ("depart", "arrive")
    )
    return (F.col("user_a") < F.col("user_b")) & (
        F.greatest(*time_diffs) <= tolerance_s * clock.MICROS_PER_SECOND
    )


def _build_large_bucket_pairs(
    trips: DataFrame, user_col: str, large_buckets: DataFrame, n_skipped_days: int = 0
) -> DataFrame:
    """Return each user's pairs of large buckets on different dates.

    The user's ``n_skipped_days`` dates with the highest total bucket size are excluded.
    """
    size_window = Window.partitionBy(user_col).orderBy(F.desc("crowd"), "day_no")
    user_buckets = (
        trips.join(large_buckets, _BUCKET_KEY)
        .repartition(user_col)
        .withColumn(
            "crowd", F.sum("count").over(Window.partitionBy(user_col, "day_no"))
        )
        .withColumn("rank_no", F.dense_rank().over(size_window))
        .where(F.col("rank_no") > n_skipped_days)
        .select(user_col, "day_no", F.xxhash64(*_BUCKET_KEY, "day_no").alias("first"))
    )
    bucket_pairs = user_buckets.join(
        user_buckets.toDF(user_col, "later_day_no", "second"), user_col
    ).where("day_no < later_day_no")
    return materialize(bucket_pairs.select(user_col, "first", "second"))


def _find_companion_candidates(
    trips_a: DataFrame,
    trips_b: DataFrame,
    tolerance_s: int,
    min_days: int,
    crowd_size: int,
) -> DataFrame:
    """Return user pairs that match in a small bucket or share large buckets on two dates.

    A bucket is large if it has more than ``crowd_size`` trips. A qualifying pair that matches only
    in large buckets still has two such dates after excluding one user's ``min_days - 2`` busiest
    dates. This avoids generating candidates for users who merely share one crowded train.
    """
    slot_start = F.timestamp_seconds(F.col("depart_slot") * (2 * tolerance_s))
    # A match is dated by the earlier departure, which may be user_b's and fall before midnight.
    time_range = clock.add_seconds(slot_start, -tolerance_s), clock.add_seconds(
        slot_start, 2 * tolerance_s - 1
    )
    is_large_bucket = (F.col("count") > crowd_size) & (min_days >= 2)
    large_buckets = trips_b.groupBy(*_BUCKET_KEY).count().where(is_large_bucket)
    large_buckets = materialize(
        large_buckets.withColumn(
            "day_no",
            F.explode(clock.slot_indices_between(*time_range, clock.SECONDS_PER_DAY)),
        )
    )
    small_bucket_candidates = joins.salted_join(
        trips_a.join(large_buckets, _BUCKET_KEY, "left_anti"), trips_b, _BUCKET_KEY
    )
    join_sides = _build_large_bucket_pairs(
        trips_a, "user_a", large_buckets, min_days - 2
    ), _build_large_bucket_pairs(trips_b, "user_b", large_buckets)
    large_bucket_candidates = joins.salted_join(*join_sides, ["first", "second"]).where(
        "user_a < user_b"
    )
    pair_cols = ["user_a", "user_b"]
    return (
        small_bucket_candidates.where(_is_match(tolerance_s))
        .select(*pair_cols)
        .union(large_bucket_candidates.select(*pair_cols))
        .distinct()
    )


def find_travel_companions(
    trips: DataFrame, tolerance_s: int = 600, min_days: int = 3, crowd_size: int = 50
) -> DataFrame:
    """Find user pairs who make the same trip at nearly the same times on ``min_days`` dates or more.

    Trips are compared only within buckets keyed by route, departure slot and arrival slot. The
    matches of each candidate pair are then computed exactly and dated by the earlier departure.
    """
    trips_a, trips_b = _bucket_trips(trips, tolerance_s)
    match_day = clock.day(F.least("depart_a", "depart_b"))
    return (
        _find_companion_candidates(trips_a, trips_b, tolerance_s, min_days, crowd_size)
        .join(trips_a, "user_a")
        .join(trips_b, ["user_b", *_BUCKET_KEY])
        .where(_is_match(tolerance_s))
        .groupBy("user_a", "user_b")
        .agg(
            F.count("*").alias("n_matches"), F.count_distinct(match_day).alias("n_days")
        )
        .where(F.col("n_days") >= min_days)
    )


def _sort_places_by_frequency(place_sets: DataFrame) -> DataFrame:
    places = place_sets.selectExpr("set_id", "explode(cells) AS cell_id")
    sorted_cells = F.expr(
        "sort_array(collect_list(struct(count, cell_id))).cell_id AS cells"
    )
    places_with_counts = places.join(
        materialize(places.groupBy("cell_id").count()), "cell_id"
    )
    return places_with_counts.groupBy("set_id").agg(
        sorted_cells, F.count("*").cast("int").alias("size")
    )


def generate_prefix_keys(
    sorted_sets: DataFrame, n_places: int, min_overlap_ratio: float
) -> DataFrame:
    """Generate a join ``key`` per combination of ``n_places`` that could start a set's overlap.

    The other set is assumed to contain at least ``min_overlap_ratio`` of this set's places.
    ``at_most`` is an upper bound on the overlap if it starts with that combination. The number of
    keys per set depends only on the set's own size.
    """
    min_overlap = (
        f"greatest({n_places}, ceil(size * {min_overlap_ratio - _ROUNDING_TOLERANCE}D))"
    )
    keys = assign(
        sorted_sets.where(f"size >= {n_places}"), key=f"{n_places}L", place="-1L"
    )
    for step in range(n_places):
        next_positions = f"explode(sequence(place + 1, size - {min_overlap} + {step}))"
        keys = keys.withColumn("place", F.expr(next_positions))
        keys = keys.withColumn("key", F.expr("xxhash64(key, cells[place])"))
    return keys.selectExpr(
        "set_id", "size", f"{n_places} + size - place - 1 AS at_most", "key"
    )


def find_candidate_set_pairs(
    place_sets: DataFrame, min_similarity: float, min_places: int
) -> DataFrame:
    """Return a superset of the similar set pairs, using a prefix filter (Wang, Li and Feng 2012).

    Similar sets share most of their places, so their rarest shared places are among the rarest of
    each set. Sets are joined on combinations of those places, which keeps the join keys selective
    even when an individual place is very common.
    """
    sorted_sets = materialize(_sort_places_by_frequency(place_sets))
    smaller_set_keys = []
    larger_set_keys = []
    smaller_overlap_ratio = 2 * min_similarity / (1 + min_similarity)
    min_size = min_places
    for max_size, n_places in PLACES_PER_KEY.items():
        n_places = min(
            n_places, math.ceil(min_size * smaller_overlap_ratio - _ROUNDING_TOLERANCE)
        )
        smaller_sets = sorted_sets.where(F.col("size").between(min_size, max_size))
        larger_sets = sorted_sets.where(
            F.col("size").between(
                min_size, max_size / min_similarity + _ROUNDING_TOLERANCE
            )
        )
        smaller_set_keys.append(
            generate_prefix_keys(smaller_sets, n_places, smaller_overlap_ratio)
        )
        larger_set_keys.append(
            generate_prefix_keys(larger_sets, n_places, min_similarity)
        )
        min_size = max(min_size, max_size + 1)
    join_sides = (
        reduce(DataFrame.union, key_dfs).toDF(
            f"set_{side}", f"size_{side}", f"at_most_{side}", "key"
        )
        for side, key_dfs in (("a", smaller_set_keys), ("b", larger_set_keys))
    )
    required_overlap = (
        f"(size_a + size_b) * {smaller_overlap_ratio / 2 - _ROUNDING_TOLERANCE}D"
    )
    return (
        joins.salted_join(*join_sides, ["key"])
        .where("size_a < size_b OR size_a = size_b AND set_a < set_b")
        .where(f"least(at_most_a, at_most_b) >= {required_overlap}")
        .select("set_a", "set_b")
        .distinct()
    )


def similar_users(
    stays: DataFrame, min_similarity: float = 0.5, min_places: int = 5
) -> DataFrame:
    """Find all user pairs whose stay cells have a Jaccard similarity of at least ``min_similarity``.

    Identical sets are deduplicated before the search, and candidate pairs are verified exactly.
    """
    user_sets = materialize(
        stays.groupBy("user_id")
        .agg(F.sort_array(F.collect_set("cell_id")).alias("cells"))
        .where(F.size("cells") >= min_places)
    )
    place_sets = materialize(
        user_sets.groupBy("cells").agg(F.min("user_id").alias("set_id"))
    )
    similar_set_pairs = (
        find_candidate_set_pairs(place_sets, min_similarity, min_places)
        .union(place_sets.select("set_id", "set_id"))
        .join(place_sets.toDF("cells_a", "set_a"), "set_a")
        .join(place_sets.toDF("cells_b", "set_b"), "set_b")
        .withColumn(
            "n_shared", F.size(F.array_intersect("cells_a", "cells_b")).cast("long")
        )
        .withColumn(
            "similarity",
            F.expr("n_shared / (size(cells_a) + size(cells_b) - n_shared)"),
        )
        .where(F.col("similarity") >= min_similarity)
        .drop("cells_a", "cells_b")
    )
    set_members = user_sets.join(place_sets, "cells").select("set_id", "user_id")
    user_set_pairs = materialize(
        similar_set_pairs.join(set_members.toDF("set_a", "one"), "set_a")
    )
    return (
        joins.salted_join(user_set_pairs, set_members.toDF("set_b", "other"), ["set_b"])
        .where("set_a != set_b OR one < other")
        .selectExpr(
            "least(one, other) AS user_a",
            "greatest(one, other) AS user_b",
            "n_shared",
            "similarity",
        )
    )
