"""Ride pooling: match pairs of trips that could have shared a vehicle.

Greedy matching over all compatible pairs, sorted by wait, gives the same result as repeatedly
pairing trips that are each other's first choice (Preis 1999). A trip's first choice is its nearest
neighbour in time on a route near its own, so the compatible pairs, whose count is quadratic in the
number of similar trips, are never enumerated in full.

Tied waits can form long chains in which mutual first choices resolve only one pair per round. When
that happens, the unmatched trips are also split into short time blocks and matched greedily there.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock, geo
from cellwake.functions.columns import assign
from cellwake.operators import ranking, register, shuffles, spatial
from cellwake.sources.workspace import ScratchSpace, materialize

SWEEP_TRIPS = 1024
# Fall back to block matching when a round pairs less than this fraction of trips with a candidate.
MIN_PROGRESS = 0.2

_QUEUE_KEY = "from_mast, to_mast, tile"
_TRIP_STRUCT = "struct(user_id, depart_ts, distance_m)"


def _build_queues(
    trips: DataFrame, cells: DataFrame, max_wait_s: int, max_walk_m: float
) -> DataFrame:
    """Assign trips to queues keyed by route and time bucket (``tile``), as requests and offers.

    A trip is a request in its own bucket on every nearby route that has an offer. It is an offer
    on its own route in every bucket within ``max_wait_s`` of its departure.
    """
    masts = materialize(register.masts(cells))
    nearby_masts = spatial.nearest(
        masts.toDF("lon", "lat", "origin_mast"),
        masts,
        "mast_id",
        slack_m=max_walk_m + 1,
    )
    nearby_masts = nearby_masts.where(F.col("distance_m") <= max_walk_m).selectExpr(
        "origin_mast", "mast_id from_mast"
    )
    cell_masts = cells.join(masts, ["lon", "lat"]).select(
        "cell_id", "mast_id", F.struct("lon", "lat")
    )
    for end in ("origin", "dest"):
        trips = trips.join(
            cell_masts.toDF(f"{end}_cell", f"{end}_mast", end), f"{end}_cell"
        )
    trips = materialize(trips.withColumn("trip", F.expr(_TRIP_STRUCT)))
    bucket_s = 4 * max_wait_s
    wait_bounds = clock.add_seconds("depart_ts", -max_wait_s), clock.add_seconds(
        "depart_ts", max_wait_s
    )
    offers = trips.withColumn(
        "tile", F.explode(clock.slot_indices_between(*wait_bounds, bucket_s))
    ).selectExpr(
        "origin_mast AS from_mast", "dest_mast AS to_mast", "tile", "trip", "dest AS to"
    )
    requests = (
        trips.withColumn("tile", clock.slot_no("depart_ts", bucket_s))
        .join(materialize(nearby_masts), "origin_mast")
        .join(offers.drop("trip").distinct(), ["from_mast", "tile"])
        .where(geo.distance_m("dest.lon", "dest.lat", "to.lon", "to.lat") <= max_walk_m)
    )
    roles = [(requests, "false AS offers"), (offers, "true AS offers")]
    return reduce(
        DataFrame.union,
        (df.selectExpr(*_QUEUE_KEY.split(", "), "trip", role) for df, role in roles),
    )


def _first_choices(queues: DataFrame, max_wait_s: int) -> DataFrame:
    """Return each trip's ``partner`` with the shortest ``wait``, if any; ties go to the lowest."""
    offered_trip = "if(offers, trip, NULL)"
    depart_micros = "unix_micros(trip.depart_ts)"

    def last_offer(direction: str) -> str:
        order = (
            f"{depart_micros} {direction}, offers, trip DESC ROWS UNBOUNDED PRECEDING"
        )
        return f"last({offered_trip}, true) OVER (PARTITION BY {_QUEUE_KEY} ORDER BY {order})"

    def nth_simultaneous_offer(n: int) -> str:
        order = "offers DESC, trip ROWS UNBOUNDED PRECEDING"
        window = f"PARTITION BY {_QUEUE_KEY}, {depart_micros} ORDER BY {order}"
        return f"nth_value({offered_trip}, {n}) IGNORE NULLS OVER ({window})"

    neighbours = [
        last_offer("ASC"),
        last_offer("DESC"),
        nth_simultaneous_offer(1),
        nth_simultaneous_offer(2),
    ]
    # Size tasks for three window sorts, plus one more sort of the rows exploded per neighbour.
    queues = queues.repartition(
        shuffles.estimate_task_count(queues, 3 + len(neighbours)),
        *_QUEUE_KEY.split(", "),
    )
    return (
        assign(queues, neighbours=f"array({', '.join(neighbours)})")
        .where("NOT offers")
        .selectExpr("trip", "explode(neighbours) AS partner")
        .withColumn(
            "wait", F.abs(clock.micros_between("trip.depart_ts", "partner.depart_ts"))
        )
        .where(
            f"partner.user_id != trip.user_id AND wait <= {max_wait_s * clock.MICROS_PER_SECOND}"
        )
        .groupBy("trip")
        .agg(F.expr("min(struct(wait, partner)) AS choice"))
        .select("trip", "choice.*")
    )


def _pair_simultaneous_groups(queues: DataFrame) -> DataFrame:
    """Pair consecutive trips within each isolated clique and return each trip's ``partner``.

    An isolated clique is a group of trips that depart at the same instant and are compatible with
    each other but with no other trip at that instant. Its members all see the same offers, and the
    member count equals the offer count. First-choice matching would need one round per pair.
    """
    departure_window = f"PARTITION BY {_QUEUE_KEY}, depart_ts"
    queues = assign(queues, depart_ts="trip.depart_ts").repartition(
        shuffles.estimate_task_count(queues, 2), *_QUEUE_KEY.split(", "), "depart_ts"
    )
    offer_counts = (
        assign(queues, n=f"count_if(offers) OVER ({departure_window})")
        .where("NOT offers AND n > 0")
        .groupBy("trip")
        .agg(
            F.expr("sort_array(collect_list(struct(from_mast, to_mast))) AS routes"),
            F.expr("sum(n) AS n_offers"),
        )
        .where("n_offers > 1")
    )
    group_window = "PARTITION BY trip.depart_ts, routes"
    over_group = f"OVER ({group_window} ORDER BY trip)"
    paired = assign(
        offer_counts,
        n_members=f"count(*) OVER ({group_window})",
        partner=f"if(row_number() {over_group} % 2 = 1, lead(trip) {over_group}, lag(trip) {over_group})",
    )
    clique_pairs = paired.where("n_members = n_offers AND partner IS NOT NULL")
    return clique_pairs.selectExpr("trip", "0L AS wait", "partner")


def _with_endpoint_positions(trips: DataFrame, cells: DataFrame) -> DataFrame:
    trips = trips.selectExpr(
        f"{_TRIP_STRUCT} AS trip", "user_id", "origin_cell", "dest_cell"
    )
    return register.with_positions(trips, cells, "origin", "dest")


def _pair_within_blocks(
    unmatched: DataFrame, max_wait_s: int, max_walk_m: float, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``partner`` of each trip that can be resolved within its ``SWEEP_TRIPS`` block.

    Each block also includes the trips just before and after it, to measure the gap to other blocks.
    """
    with_micros = assign(unmatched, micros="unix_micros(trip.depart_ts)", one="1")
    minute = clock.slot_no("trip.depart_ts", 60)
    numbered = ranking.running_total(
        with_micros, [], minute, ["micros", "user_id"], "one"
    )
    numbered = scratch.table(numbered.withColumnRenamed("running_total", "turn"))
    block_ids = ", ".join(
        f"(turn + {offset}) DIV {SWEEP_TRIPS}" for offset in (-1, 0, 1)
    )
    pairs = (
        assign(
            numbered.drop("trip"), block=f"explode(array_distinct(array({block_ids})))"
        )
        .withColumn("is_own", F.expr(f"block = turn DIV {SWEEP_TRIPS}"))
        .groupBy("block")
        .applyInPandas(
            lambda block: _find_unambiguous_pairs(
                block.sort_values("turn"), max_wait_s, max_walk_m
            ),
            "turn BIGINT, other BIGINT, wait BIGINT",
        )
    )
    trip_lookup = numbered.select("turn", "trip")
    paired = pairs.join(trip_lookup, "turn").join(
        trip_lookup.toDF("other", "partner"), "other"
    )
    return paired.select("trip", "wait", "partner")


def _find_unambiguous_pairs(
    block: pd.DataFrame, max_wait_s: int, max_walk_m: float
) -> pd.DataFrame:
    """Greedily match a block's trips, skipping pairs that could depend on another block's trips."""
    block_trips = block[block["is_own"]].sort_values(["user_id", "micros"])
    row_numbers, users, micros = (
        block_trips[name].to_numpy() for name in ("turn", "user_id", "micros")
    )
    waits = np.abs(micros[:, None] - micros)
    is_compatible = (users[:, None] < users) & (
        waits <= max_wait_s * clock.MICROS_PER_SECOND
    )
    for end in ("origin", "dest"):
        positions = block_trips[[f"{end}_lon", f"{end}_lat"]].to_numpy()
        is_compatible &= geo.distance_matrix_m(positions, positions) <= max_walk_m
    # Below this wait, no cross-block pair takes priority for the trip. A simultaneous trip in the
    # next block has a higher user id, so it ranks after all of this block's zero-wait pairs.
    wait_limits = np.full(len(block_trips), np.inf)
    if not block["is_own"].iloc[0]:
        wait_limits = np.minimum(wait_limits, micros - block["micros"].iloc[0])
    if not block["is_own"].iloc[-1]:
        wait_limits = np.minimum(
            wait_limits, np.maximum(block["micros"].iloc[-1] - micros, 1)
        )
    sorted_pairs = np.argwhere(is_compatible)[
        np.argsort(waits[is_compatible], kind="stable")
    ]
    partners = {}
    for a, b in sorted_pairs.tolist():
        if a in partners or b in partners:
            continue
        if waits[a, b] < min(wait_limits[a], wait_limits[b]):
            partners |= {a: b, b: a}
        else:
            wait_limits[a] = wait_limits[b] = 0
    matches = [
        (row_numbers[a], row_numbers[b], waits[a, b]) for a, b in partners.items()
    ]
    return pd.DataFrame(matches, columns=["turn", "other", "wait"])


def pool_rides(
    trips: DataFrame,
    cells: DataFrame,
    min_distance_m: float = 2000.0,
    max_wait_s: int = 600,
    max_walk_m: float = 1000.0,
) -> DataFrame:
    """Greedily pair trips of at least ``min_distance_m``, shortest wait first.

    Two users' trips are compatible if they depart within ``max_wait_s`` and both their origins and
    their destinations are within ``max_walk_m``. ``saved_m`` is the shorter trip's distance. A
    user's own trips must be more than ``max_wait_s`` apart, which the stays between them ensure.

    The number of rounds is roughly logarithmic in the size of the largest group of compatible
    trips. An isolated clique of simultaneous departures needs no rounds. A chain of exactly equal
    waits needs about one round per ``SWEEP_TRIPS`` trips.
    """
    with ScratchSpace() as scratch:
        long_trips = scratch.table(trips.where(F.col("distance_m") >= min_distance_m))
        queues = scratch.table(_build_queues(long_trips, cells, max_wait_s, max_walk_m))
        simultaneous_pairs = scratch.table(_pair_simultaneous_groups(queues))
        pooled = [simultaneous_pairs.where("trip < partner")]
        if not simultaneous_pairs.isEmpty():
            queues = scratch.replace(
                queues, queues.join(simultaneous_pairs, "trip", "left_anti")
            )
        while True:
            choices = _first_choices(queues, max_wait_s)
            pair_key = "least(trip, partner), greatest(trip, partner)"
            choices = scratch.table(
                assign(
                    choices, is_mutual=f"count(*) OVER (PARTITION BY {pair_key}) = 2"
                )
            )
            pooled.append(
                choices.where("is_mutual AND trip < partner").drop("is_mutual")
            )
            unmatched = choices.where("NOT is_mutual").select("trip")
            n_total, n_unmatched = choices.selectExpr(
                "count(*)", "count_if(NOT is_mutual)"
            ).first()
            if not n_unmatched:
                break
            if n_unmatched > (1 - MIN_PROGRESS) * n_total:
                unmatched_trips = _with_endpoint_positions(long_trips, cells).join(
                    unmatched, "trip", "left_semi"
                )
                block_pairs = scratch.table(
                    _pair_within_blocks(
                        unmatched_trips, max_wait_s, max_walk_m, scratch
                    )
                )
                pooled.append(block_pairs.where("trip < partner"))
                unmatched = unmatched.join(block_pairs, "trip", "left_anti")
            queues = scratch.replace(
                queues, queues.join(unmatched, "trip", "left_semi")
            )
        return materialize(
            reduce(DataFrame.union, pooled).selectExpr(
                "trip.user_id AS user_a",
                "trip.depart_ts AS depart_a",
                "partner.user_id AS user_b",
                "partner.depart_ts AS depart_b",
                f"wait / {clock.MICROS_PER_SECOND} AS wait_s",
                "least(trip.distance_m, partner.distance_m) AS saved_m",
            )
        )
