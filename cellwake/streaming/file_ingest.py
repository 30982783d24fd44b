"""Streaming ingestion of probe export files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cellwake.jobs import ingest
from cellwake.sources import exports


def ingest_job(
    spark: SparkSession, landing: str, output: str, line_sep: str | None = None
) -> DataStreamWriter:
    """Load each new file exactly once into the tables described in :mod:`cellwake.jobs.ingest`.

    The checkpoint assigns each file to one batch, and a replayed batch overwrites its own output.
    """
    return (
        exports.read_export_lines(spark, landing, stream=True, line_sep=line_sep)
        .writeStream.option("checkpointLocation", f"{output}/checkpoint")
        .foreachBatch(partial(ingest.load_batch, output=output))
    )
