"""The busy-hours query scales by adding shuffle partitions, keeping task size bounded."""

import re

from cellwake.operators import shuffles
from cellwake.plans import network
from tests.compare import assert_same_table


def test_partition_count_scales_with_record_count(spark, folder, plans, monkeypatch):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 2)
    result = network.cell_busy_hours(spark, folder)
    assert_same_table(
        result.select("cell_id", "busy_records"), [(1, 4), (2, 2), (3, 4)]
    )
    partition_counts = re.findall(
        r"hashpartitioning\(record_id[^)]*, (\d+)\)", "".join(plans)
    )
    assert partition_counts and max(map(int, partition_counts)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
