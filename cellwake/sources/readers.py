"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.sources import schemas, workspace

# Text formats fail fast on a malformed line instead of parsing it as nulls. Files that may contain
# such lines go through ``cellwake.jobs.ingest``, which quarantines them.
_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {"header": "true", "escape": '"', "timeZone": "UTC", "mode": "FAILFAST"},
    "json": {"timeZone": "UTC", "mode": "FAILFAST"},
}
FORMATS = tuple(_FORMAT_OPTIONS)

TRIGGER_BYTES_SETTING = "spark.cellwake.maxBytesPerTrigger"
TRIGGER_BYTES_PER_CORE = 16 << 20


def get_max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch, which splits a backlog across batches."""
    default = TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(TRIGGER_BYTES_SETTING, str(default)))


def read_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    stream: bool = False,
) -> DataFrame:
    """Read the input table ``name`` from ``path`` with its declared schema."""
    if fmt not in FORMATS:
        raise ValueError(
            f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}"
        )
    reader = spark.read
    if stream:
        workspace.ensure_folder(spark, path)
        reader = spark.readStream.options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=get_max_bytes_per_trigger(spark),
        )
    return reader.load(
        path, format=fmt, schema=schemas.TABLE_SCHEMAS[name], **_FORMAT_OPTIONS[fmt]
    )


def read_signals(
    spark: SparkSession, path: str, fmt: str = "parquet", stream: bool = False
) -> DataFrame:
    """Read signalling records from ``path`` as a batch or as a file stream."""
    return read_table(spark, "signals", path, fmt, stream)
