"""Map matching does not shuffle cost matrices or individual links."""

import random

from cellwake.functions.geo import METRES_PER_DEGREE
from cellwake.operators import cleaning, map_matching, segmentation, shuffles
from cellwake.sources.workspace import materialize
from tests.build import at, table
from tests.compare import assert_same_table


def test_broadcast_and_joined_costs_produce_same_routes(spark, plans, monkeypatch):
    rng = random.Random(3)
    nodes = table(
        spark, "road_nodes", [(i, 600 * i / METRES_PER_DEGREE, 0.0) for i in range(12)]
    )
    edges = [(a, b) for a in range(10) for b in range(10) if abs(a - b) == 1]
    links = table(spark, "road_links", [(100 * a + b, a, b, 600, 50) for a, b in edges])
    cells = nodes.selectExpr(
        "node_id AS cell_id", "lon + 0.0005 AS lon", "lat", "1L AS zone_id"
    )
    rows = []
    for user in range(30):
        cell_ids = rng.choices(range(12), k=7)
        minutes = [0, *range(30, 44, 2), 80]
        rows += [
            (user, at(m), cell)
            for m, cell in zip(minutes, [cell_ids[0], *cell_ids, cell_ids[-1]])
        ]
    points = cleaning.locate(
        table(spark, "user_id LONG, ts TIMESTAMP, cell_id LONG", rows), cells
    )
    trips = materialize(segmentation.trips(segmentation.detect_stays(points)))

    broadcast_result = materialize(
        map_matching.match_trips(points, trips, cells, nodes, links)
    )
    assert not any("opening_costs" in plan for plan in plans)
    assert plans[-1].index("posexplode(link_ids)") < plans[-1].index(
        "Exchange hashpartitioning"
    )
    monkeypatch.setattr(map_matching, "MAX_SHARED_JUNCTIONS", 0)
    assert_same_table(
        broadcast_result, map_matching.match_trips(points, trips, cells, nodes, links)
    )


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(20_000)
    keys = spark.range(0, 20_000, 100).selectExpr("int(id) AS id")
    candidates = shuffles.candidates(df, keys, ["id"])
    assert candidates.where("id % 100 = 0").count() == 200 and candidates.count() < 1000
    monkeypatch.setattr(shuffles, "MAX_FILTER_WORDS", 4)
    assert_same_table(
        shuffles.bloom_anti_join(df, keys, ["id"]), df.where("id % 100 != 0")
    )
