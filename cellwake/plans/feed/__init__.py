"""Query plans for ingesting, archiving, cleaning and monitoring the raw signal feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.jobs import archive, corrections, deliveries, funnel, ingest
from cellwake.operators import cleaning, quality, sketches
from cellwake.plans.tables import Tables
from cellwake.sources import workspace, writers
from cellwake.sources.workspace import resolve_output_folder
from cellwake.streaming import replay


def ingest_signal_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the CSV and JSON exports stored in ``signal_lines`` and return the accepted records."""
    output = resolve_output_folder(spark, output, "ingest")
    landing = workspace.ManagedFolder(
        spark, f"{workspace.get_checkpoint_dir(spark)}/cellwake/exports"
    )
    try:
        replay.restore_exports(Tables(spark, tables)["signal_lines"], landing.path)
        records = ingest.ingest_folder(
            spark, landing.path, output, replay.STORED_LINE_SEP
        )
    finally:
        landing.remove()
    return records.drop("day", "batch")


def archive_signals_by_day(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Archive all raw rows partitioned by UTC date and return daily stats of the written data."""
    output = resolve_output_folder(spark, output, "archive")
    return archive.compute_daily_stats(
        writers.write_by_day(Tables(spark, tables)["signals"], output)
    )


def clean_points(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write geolocated points partitioned by day, with duplicates, drift and ping-pong removed."""
    points = Tables(spark, tables).points().drop("received_ts")
    output = resolve_output_folder(spark, output, "points")
    return writers.write_by_day(points, output, keep_others=False).drop("day")


def cleaning_funnel(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count each delivery's rows by the cleaning rule that drops them; quarantine dropped rows."""
    data = Tables(spark, tables)
    output = resolve_output_folder(spark, output, "quarantine")
    return funnel.quarantine_dropped(
        cleaning.outcomes(data["signals"], data["cells"]), output
    )


def merge_late_deliveries(
    spark: SparkSession, tables: str, output: str | None = None, n_runs: int = 3
) -> DataFrame:
    """Merge all deliveries, oldest first, into a table deduplicated by user and timestamp."""
    output = resolve_output_folder(spark, output, "deliveries")
    signals = Tables(spark, tables)["signals"]
    for batch_days in deliveries.split_into_batches(
        deliveries.list_delivery_days(signals), n_runs
    ):
        deliveries.merge_deliveries(signals, batch_days, output)
    return deliveries.get_record_store(spark, output).read().drop("day")


def merge_corrected_exports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the re-exported lines into the stored feed and return the records that changed."""
    output = resolve_output_folder(spark, output, "corrections")
    data = Tables(spark, tables)
    store_path = f"{output}/records"
    if not workspace.exists(spark, f"{store_path}/_filled"):
        corrections.start_store(data["signals"], store_path)
        workspace.touch(spark, f"{store_path}/_filled")
    report_path = corrections.get_next_report_path(spark, f"{output}/merges")
    return corrections.merge_corrections(data["signal_lines"], store_path, report_path)


def feed_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report missing values, duplicates, unknown cells, clock errors and latency per hour."""
    data = Tables(spark, tables)
    return quality.build_feed_report(data["signals"], data["cells"])


def user_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each user's observation coverage, to select users with enough data for a study."""
    return quality.compute_user_coverage(Tables(spark, tables).sightings())


def approx_busy_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy-hitter devices (about 1% or more of a delivery) without counting every user."""
    return sketches.find_heavy_hitter_devices(Tables(spark, tables)["signals"])
