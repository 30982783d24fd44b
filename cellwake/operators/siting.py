"""Site selection by greedy maximum coverage of distinct users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwake.operators import register, spatial
from cellwake.sources.workspace import materialize


def select_sites(
    stays: DataFrame, cells: DataFrame, max_sites: int = 25, radius_m: float = 500.0
) -> DataFrame:
    """Greedily select up to ``max_sites`` masts, each covering the most users not yet covered.

    A mast covers the users with a stay within ``radius_m``; ties go to the lowest ``mast_id``. The
    selection covers at least 63% as many users as the optimal selection of the same size. Each
    iteration is one scan of a table with one row per distinct set of masts that covers a user.
    """
    masts = materialize(register.masts(cells))
    nearby_masts = spatial.nearest(
        masts.drop("mast_id"), masts, "mast_id", slack_m=radius_m + 1
    )
    mast_set_counts = materialize(
        stays.join(
            materialize(nearby_masts.where(F.col("distance_m") <= radius_m)),
            ["lon", "lat"],
        )
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("mast_id")).alias("masts"))
        .groupBy("masts")
        .count()
    )

    def count_users_per_mast(df: DataFrame) -> DataFrame:
        by_mast = df.withColumn("mast_id", F.explode("masts")).groupBy("mast_id")
        return by_mast.agg(F.sum("count").alias("n_users"))

    selected_sites: list[tuple[int, int, int]] = []
    while len(selected_sites) < max_sites:
        selected_ids = F.lit([mast_id for _, mast_id, _ in selected_sites]).cast(
            "array<long>"
        )
        marginal_gains = count_users_per_mast(
            mast_set_counts.where(~F.arrays_overlap("masts", selected_ids))
        )
        if not (
            best_site := marginal_gains.orderBy(F.desc("n_users"), "mast_id").first()
        ):
            break
        selected_sites.append((len(selected_sites) + 1, *best_site))
    total_users = mast_set_counts.agg(F.sum("count")).first()[0] or 1
    # The unpartitioned window is safe because it spans at most max_sites rows.
    cumulative_coverage = (
        F.sum("n_new_users").over(Window.orderBy("pick_no")) / total_users
    )
    return (
        stays.sparkSession.createDataFrame(
            selected_sites, "pick_no INT, mast_id BIGINT, n_new_users BIGINT"
        )
        .withColumn("reached_share", cumulative_coverage)
        .join(masts, "mast_id")
        .join(count_users_per_mast(mast_set_counts), "mast_id")
        .select(
            "pick_no",
            "mast_id",
            "lon",
            "lat",
            "n_users",
            "n_new_users",
            "reached_share",
        )
    )
