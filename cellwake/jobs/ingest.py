"""Exactly-once ingestion of probe export files.

The output directory contains three Parquet tables, all partitioned by ingestion ``batch``:

- ``records``: the accepted lines, also partitioned by UTC day;
- ``quarantine``: the rejected lines with their file name, raw text and rejection reason;
- ``ledger``: one row per ingested file. It is written last, so an interrupted batch is retried
  with the same batch ID and overwrites its partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.sources import exports, schemas, writers
from cellwake.sources.workspace import cached

_RECORDS_SCHEMA = f"file_name STRING, {schemas.RECORD_SCHEMA}, day DATE, batch BIGINT"
_LEDGER_SCHEMA = (
    "file_name STRING, n_lines BIGINT, n_accepted BIGINT, n_rejected BIGINT, n_skipped BIGINT, "
    "first_ts TIMESTAMP, last_ts TIMESTAMP, batch BIGINT"
)


def read_records(spark: SparkSession, output: str) -> DataFrame:
    """Read all records ingested so far."""
    return writers.read_parquet_or_empty(spark, f"{output}/records", _RECORDS_SCHEMA)


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read the ledger of ingested files and their line counts by status."""
    return writers.read_parquet_or_empty(spark, f"{output}/ledger", _LEDGER_SCHEMA)


def load_batch(lines: DataFrame, batch: int, output: str) -> None:
    """Idempotently write the records, quarantine and ledger for a batch of complete files."""
    with cached(exports.parse_lines(lines)) as parsed_df:
        _write_batch(
            parsed_df.withColumn("batch", F.lit(batch).cast("long")), batch, output
        )


def _write_batch(parsed_df: DataFrame, batch: int, output: str) -> None:
    has_status = {
        status: F.col("status") == status
        for status in ("accepted", "rejected", "skipped")
    }
    accepted_df = parsed_df.where(has_status["accepted"]).select(
        "file_name", *schemas.RECORD_COLUMNS, clock.day("ts").alias("day"), "batch"
    )
    rejected_df = parsed_df.where(has_status["rejected"]).select(
        "file_name", "raw_line", "reason", "batch"
    )
    records_df = writers.write_partitions(
        accepted_df, f"{output}/records", "day", "batch"
    )
    quarantine_df = writers.write_partitions(
        rejected_df, f"{output}/quarantine", "batch"
    )

    written_df = records_df.select("batch").union(quarantine_df.select("batch"))
    counts_df = parsed_df.select(
        F.count("*"), F.count_if(has_status["skipped"]), F.lit(0)
    ).union(written_df.where(F.col("batch") == batch).selectExpr("0", "0", "count(*)"))
    n_lines, n_skipped, n_written = map(sum, zip(*counts_df.collect()))
    if n_written + n_skipped != n_lines:
        raise RuntimeError(
            f"batch {batch} has {n_lines} lines, but wrote {n_written} and skipped {n_skipped}"
        )

    accepted_ts = F.when(has_status["accepted"], F.col("ts"))
    ledger_df = parsed_df.groupBy("file_name", "batch").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(condition).alias(f"n_{status}")
            for status, condition in has_status.items()
        ),
        F.min(accepted_ts).alias("first_ts"),
        F.max(accepted_ts).alias("last_ts"),
    )
    writers.write_partitions(ledger_df, f"{output}/ledger", "batch")


def ingest_folder(
    spark: SparkSession, landing_path: str, output: str, line_sep: str | None = None
) -> DataFrame:
    """Ingest the files under ``landing_path`` that are not in the ledger and return all records."""
    ledger_df = read_ledger(spark, output)
    last_batch = ledger_df.agg(F.max("batch")).first()[0]
    if last_batch is None:
        load_batch(
            exports.read_export_lines(spark, landing_path, line_sep=line_sep), 0, output
        )
    elif (
        since_micros := _get_earliest_new_file_time(landing_path, ledger_df)
    ) is not None:
        # The timestamp filter prunes older files from the scan; they have all been ingested.
        lines = exports.read_export_lines(spark, landing_path, line_sep=line_sep)
        recent_df = lines.where(F.unix_micros("landed_ts") >= since_micros)
        load_batch(
            recent_df.join(ledger_df, "file_name", "left_anti"), last_batch + 1, output
        )
    return read_records(spark, output)


def _get_earliest_new_file_time(landing_path: str, ledger_df: DataFrame) -> int | None:
    """Return the earliest arrival time, in epoch microseconds, of any file not in the ledger."""
    name_variants = F.array("file_name", exports.encode_folder_name(F.col("file_name")))
    ingested_files_df = ledger_df.select(F.explode(name_variants).alias("file_name"))
    files_df = exports.list_exports(ledger_df.sparkSession, landing_path)
    new_files_df = files_df.join(ingested_files_df, "file_name", "left_anti")
    return new_files_df.agg(F.unix_micros(F.min("landed_ts"))).first()[0]
