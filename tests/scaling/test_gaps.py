"""Gap filling scales to more hours by adding shuffle partitions, keeping task size bounded."""

import re

from cellwake.operators import shuffles
from cellwake.plans import learning
from tests.compare import assert_same_table


def test_partition_count_scales_with_vote_count(spark, folder, plans, monkeypatch):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 20)
    result = learning.fill_trajectory_gaps(spark, folder)
    assert_same_table(result.groupBy("user_id").count(), [(1, 24), (2, 24)])
    partition_counts = re.findall(
        r"hashpartitioning\(user_id, is_weekday, hour, (\d+)\)", "".join(plans)
    )
    assert partition_counts and max(map(int, partition_counts)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
