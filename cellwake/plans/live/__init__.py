"""Streaming jobs run as backfills over the stored feed. Each plan returns its job's final table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cellwake.jobs import ingest
from cellwake.plans.tables import Tables
from cellwake.sources.workspace import resolve_output_folder
from cellwake.streaming import (
    file_ingest,
    positions,
    presence,
    replay,
    silence,
    trajectories,
)


def _run_backfill(
    spark: SparkSession,
    tables: str,
    output: str,
    job: Callable[..., DataStreamWriter],
    *table_names: str,
) -> None:
    """Replay ``signals`` through a streaming job, passing it the tables in ``table_names``."""
    landing_dir = f"{output}/landing"

    def build_job(session: SparkSession) -> DataStreamWriter:
        return job(
            session,
            landing_dir,
            *(Tables(session, tables)[name] for name in table_names),
            output,
        )

    replay.replay_signals(Tables(spark, tables)["signals"], landing_dir, build_job)


def live_presence_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count users per zone and hour, accepting records up to two hours late."""
    output = resolve_output_folder(spark, output, "live-presence")
    _run_backfill(spark, tables, output, presence.presence_job, "cells")
    return presence.read_presence(spark, output)


def stream_stays(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Detect users' stays in the live feed, handling out-of-order records."""
    output = resolve_output_folder(spark, output, "live-stays")
    _run_backfill(spark, tables, output, trajectories.stays_job, "cells")
    return trajectories.read_stays(spark, output)


def stream_zone_crossings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count zone crossings in the live feed per 15-minute window."""
    output = resolve_output_folder(spark, output, "live-crossings")
    _run_backfill(spark, tables, output, trajectories.crossings_job, "cells")
    return trajectories.read_crossings(spark, output)


def stream_last_position(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each user's latest known position from the live feed."""
    output = resolve_output_folder(spark, output, "live-positions")
    _run_backfill(spark, tables, output, positions.positions_job, "cells")
    positions.compact(spark, output)
    return positions.read_positions(spark, output)


def stream_venue_surges(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Monitor venues over a one-hour sliding window and alert when the crowd size doubles."""
    output = resolve_output_folder(spark, output, "live-venues")
    _run_backfill(spark, tables, output, presence.surge_job, "cells", "venues")
    return presence.read_crowds(spark, output)


def stream_silent_machines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Raise an alarm when a machine is inactive for six hours and clear it on its next record."""
    output = resolve_output_folder(spark, output, "live-machines")
    _run_backfill(spark, tables, output, silence.alarm_job, "subscribers")
    return silence.read_alarms(spark, output)


def stream_file_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest export files exactly once as they arrive and return the ingestion ledger."""
    output = resolve_output_folder(spark, output, "live-ingest")
    landing_dir = f"{output}/landing"
    job = file_ingest.ingest_job(spark, landing_dir, output, replay.STORED_LINE_SEP)
    replay.replay_exports(Tables(spark, tables)["signal_lines"], landing_dir, job)
    ledger = ingest.read_ledger(spark, output)
    return ledger.select("file_name", "n_accepted", "n_rejected", "first_ts", "last_ts")
