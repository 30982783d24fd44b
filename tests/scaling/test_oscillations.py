"""The points that belong to oscillations are computed only once."""

from cellwake.plans import mobility
from tests.build import CELLS, at, parse_track, write_tables
from tests.compare import assert_same_table


def test_dropped_points_are_computed_once_for_both_outputs(spark, tmp_path, plans):
    input_dir = write_tables(
        tmp_path / "in", signals=parse_track("A@0 B@1 B@2 A@3"), cells=CELLS
    )
    dropped = mobility.resolve_oscillations(spark, input_dir, str(tmp_path / "out"))
    assert_same_table(dropped.select("ts"), [(at(1),), (at(2),)])
    assert_same_table(
        spark.read.parquet(str(tmp_path / "out")).select("ts"), [(at(0),), (at(3),)]
    )
    assert "Window" not in plans[-1]
