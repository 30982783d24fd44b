"""K-means clustering of cells by hourly activity profile and of users by travel behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.models.training import to_feature_vector, order_deterministically
from cellwake.operators import presence, segmentation
from cellwake.sources.workspace import materialize

N_BINS = 48
"""24 hourly bins for weekdays, followed by 24 for weekends."""

MEASURES = ("n_days", "n_cells", "trips_per_day", "mean_trip_km")
MAX_ITERATIONS = 1000
MAX_STARTS = 20


def cluster(
    df: DataFrame, features_col: str, prediction_col: str, k: int, starts: int = 1
) -> DataFrame:
    """Add a zero-based cluster label ``prediction_col`` from the best of ``starts`` k-means runs.

    Produces ``k`` non-empty clusters, or one per distinct ``features_col`` value if there are fewer.
    """
    df = materialize(df)
    float_vector = F.col(features_col).cast("array<float>")
    distinct_vectors = [
        row[0] for row in df.select(float_vector).distinct().take(k + 1)
    ]
    if len(distinct_vectors) <= k:
        centroids = F.lit(sorted(distinct_vectors)).cast("array<array<float>>")
        return df.withColumn(
            prediction_col, (F.array_position(centroids, float_vector) - 1).cast("int")
        )
    train_df = order_deterministically(df, F.col(features_col))
    models = []
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=k, seed=seed, maxIter=MAX_ITERATIONS, predictionCol=prediction_col
        ).fit(train_df)
        has_converged = model.summary.numIter < MAX_ITERATIONS
        if has_converged and sum(size > 0 for size in model.summary.clusterSizes) == k:
            models.append(model)
        if len(models) == starts:
            break
    if not models:
        raise RuntimeError(
            f"k-means settled on no {k} non-empty clusters in {MAX_STARTS} starts"
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        df.select("*", to_feature_vector(F.col(features_col)))
    ).drop("features")


def build_cell_profiles(points: DataFrame, min_user_hours: int = 100) -> DataFrame:
    """Build a ``profile`` of user-hour shares per bin for cells with at least ``min_user_hours``."""
    bin_no = clock.hour("slot_start") + F.when(
        clock.is_weekday("slot_start"), 0
    ).otherwise(24)
    shares = f"transform(sequence(0, {N_BINS - 1}), i -> coalesce(bins[i], 0) / n_user_hours)"
    return (
        presence.count_user_hours(points)
        .groupBy("cell_id", bin_no.alias("bin_no"))
        .agg(F.sum("n_users").alias("n"))
        .groupBy("cell_id")
        .agg(
            F.sum("n").alias("n_user_hours"),
            F.map_from_entries(F.collect_list(F.struct("bin_no", "n"))).alias("bins"),
        )
        .where(F.col("n_user_hours") >= min_user_hours)
        .selectExpr("cell_id", "n_user_hours", f"{shares} AS profile")
    )


def compute_mean_profiles(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's cell count and ``mean_profile``."""
    mean_exprs = ", ".join(f"avg(profile[{i}])" for i in range(N_BINS))
    return clustered.groupBy("cluster_no").agg(
        F.count("*").alias("n_cells"), F.expr(f"array({mean_exprs}) AS mean_profile")
    )


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each cell's Euclidean ``distance`` from the mean profile of its cluster."""
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda a, b: (a - b) * (a - b)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster_no").select(
        "cell_id", "n_user_hours", "cluster_no", distance.alias("distance")
    )


def build_travel_features(stays: DataFrame) -> DataFrame:
    """Compute each user's four travel measures, with their log1p z-scores as ``description``."""
    n_days = F.size(F.collect_set(clock.day("start_ts"))).cast("long")
    users = materialize(
        segmentation.with_trip(stays)
        .groupBy("user_id")
        .agg(
            n_days.alias("n_days"),
            F.size(F.collect_set("cell_id")).cast("long").alias("n_cells"),
            (F.count("trip_m") / n_days).alias("trips_per_day"),
            F.coalesce(F.avg("trip_m") / 1000, F.lit(0.0)).alias("mean_trip_km"),
        )
    )
    log_cols = [F.log1p(name) for name in MEASURES]
    moments = users.select(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    z_scores = (
        (col - mean) / sd if sd else F.lit(0.0)
        for col, (mean, sd) in zip(log_cols, moments)
    )
    return users.withColumn("description", F.array(*z_scores))


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Compute each segment's user count and mean travel measures."""
    return segmented.groupBy("segment_no").agg(
        F.count("*").alias("n_users"), *(F.avg(name).alias(name) for name in MEASURES)
    )
