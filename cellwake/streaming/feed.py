"""Shared streaming utilities: late-data filtering, event-time ordering and end-of-input markers.

Files must arrive in ``received_ts`` order. Whether a record is accepted then depends only on the
record itself, not on micro-batch boundaries, and the watermark never drops an accepted record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellwake.functions import clock
from cellwake.operators import cleaning
from cellwake.session import set_conf_defaults
from cellwake.sources import workspace, writers

ALLOWED_DELAY_S = 2 * clock.SECONDS_PER_HOUR

# State grows with the number of users seen within the allowed delay, so default to off-heap
# RocksDB. A job with an existing checkpoint keeps its original state store provider.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BUFFER_SCHEMA = "record_id BIGINT, user_id BIGINT, ts TIMESTAMP, cell_id BIGINT"
# IDs and timestamps compress poorly, and a batch is only cached while it is being processed.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

END_OF_INPUT = "end_of_input"
# The second marker advances the watermark past the first, so the first propagates through each job.
_END_MARKER_TIMES = ("9000-01-01T00:00:00Z", "9100-01-01T00:00:00Z")


def close_feed(spark: SparkSession, landing: str, fmt: str = "parquet") -> None:
    """Write end-of-input markers so all jobs reading ``landing`` flush their open slots and visits.

    This is irreversible: the jobs ignore any data that arrives afterwards.
    """
    markers_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(_END_MARKER_TIMES))).alias("at")
    )
    markers_df.selectExpr(
        "bigint(NULL) AS record_id",
        "bigint(NULL) AS user_id",
        "timestamp(at) AS ts",
        "bigint(NULL) AS cell_id",
        f"'{END_OF_INPUT}' AS event_type",
        "timestamp(at) AS received_ts",
    ).write.save(f"{landing}/{END_OF_INPUT}", format=fmt, mode="append", header="true")


def _is_end_marker() -> Column:
    return F.isnull("record_id") & (F.col("event_type") == END_OF_INPUT)


def filter_on_time_records(
    signals: DataFrame, delay_s: int = ALLOWED_DELAY_S, condition: str = "true"
) -> DataFrame:
    """Keep records that match ``condition`` and arrive 0 to ``delay_s`` after their event time.

    End markers are kept, with a null ``user_id``, because they must advance the watermark.
    """
    set_conf_defaults(signals.sparkSession, STATE_STORE_CONF)
    is_on_time = clock.micros_between("ts", "received_ts").between(
        0, delay_s * clock.MICROS_PER_SECOND
    )
    return signals.where(F.expr(condition) & is_on_time | _is_end_marker())


def get_on_time_points(
    signals: DataFrame, cells: DataFrame, delay_s: int = ALLOWED_DELAY_S
) -> DataFrame:
    """Apply :func:`filter_on_time_records`, requiring a user and located cell; add a watermark."""
    enriched_df = signals.join(cleaning.filter_usable_cells(cells), "cell_id", "left")
    points = filter_on_time_records(
        enriched_df, delay_s, "user_id IS NOT NULL AND zone_id IS NOT NULL"
    )
    return points.withWatermark("ts", f"{delay_s} seconds")


def is_at_or_after(ts_col: str, micros: int) -> Column:
    """Return ``ts_col >= micros`` as a predicate that Spark can use to prune cached blocks."""
    return F.col(ts_col) >= F.timestamp_micros(F.lit(micros))


def process_in_event_time_order(
    points: DataFrame,
    output: str,
    process_fn: Callable[[DataFrame, int, int], None],
    slot_s: int = clock.SECONDS_PER_QUARTER_HOUR,
    delay_s: int = ALLOWED_DELAY_S,
) -> DataStreamWriter:
    """Buffer points from :func:`get_on_time_points` and process each time slot once it is complete.

    ``process_fn`` receives the records of the slots completed since the previous call, the end of
    that range in epoch microseconds, and the batch ID. A batch may be replayed. Only records in
    open slots are stored between batches. Each batch is cached, so its files are read once no
    matter how many passes ``process_fn`` makes.
    """
    buffer_state = DoubleBufferedState(
        points.sparkSession, f"{output}/held", _BUFFER_SCHEMA
    )

    def get_cutoff_micros(df: DataFrame) -> int | None:
        watermark = clock.add_seconds(F.max("ts"), -delay_s)
        return df.agg(F.unix_micros(clock.slot_start(watermark, slot_s))).first()[0]

    def flush_complete_slots(batch_df: DataFrame, batch_id: int) -> None:
        buffered_df = buffer_state.before(batch_id)
        # The latest record is always buffered, so the previous cutoff can be derived from it.
        if (prev_cutoff := get_cutoff_micros(buffered_df)) is not None:
            batch_df = batch_df.where(is_at_or_after("ts", prev_cutoff))
        set_conf_defaults(batch_df.sparkSession, _UNCOMPRESSED_CACHE_CONF)
        with workspace.cached(
            batch_df.select(*buffered_df.columns).union(buffered_df)
        ) as pending_df:
            if (cutoff := get_cutoff_micros(pending_df)) is not None:
                is_open = is_at_or_after("ts", cutoff)
                if cutoff != prev_cutoff:
                    process_fn(
                        pending_df.where(~is_open & F.isnotnull("user_id")),
                        cutoff,
                        batch_id,
                    )
                buffer_state.save(batch_id, pending_df.where(is_open))

    writer = points.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return writer.foreachBatch(flush_complete_slots)


def for_each_batch(
    stream: DataFrame, output: str, process_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Cache each micro-batch and call ``process_fn`` if it has rows. A batch may be replayed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace.cached(batch_df):
            # count() evaluates every partition, which the state stores require in order to commit.
            if batch_df.count():
                process_fn(batch_df, batch_id)

    writer = stream.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return writer.foreachBatch(process_batch)


def append_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch idempotently by writing it to its own partition, which a replay overwrites."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches written by :func:`append_once`."""
    return writers.read_parquet_or_empty(spark, path, schema).drop("batch")


class DoubleBufferedState:
    """A state table carried between micro-batches, stored in two alternating folders.

    A batch never overwrites the state it reads, so a replay sees the same input.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def _turn_before(self, batch_id: int) -> int | None:
        markers = workspace.glob_paths(self.spark, f"{self.path}/*/_batch/*")
        commits = [
            (int(batch), int(buffer_idx))
            for *_, buffer_idx, _, batch in (m.split("/") for m in markers)
        ]
        return max(
            (commit for commit in commits if commit[0] < batch_id), default=(None, None)
        )[1]

    def before(self, batch_id: int) -> DataFrame:
        """Return the latest state saved before ``batch_id``, or an empty DataFrame if none."""
        buffer_idx = self._turn_before(batch_id)
        if buffer_idx is None:
            return writers.empty(self.spark, self.schema)
        return writers.read_parquet_or_empty(
            self.spark, f"{self.path}/{buffer_idx}", self.schema
        )

    def save(self, batch_id: int, df: DataFrame) -> None:
        """Save ``df`` as the state for subsequent batches."""
        folder = f"{self.path}/{1 if self._turn_before(batch_id) == 0 else 0}"
        writers.write_table(df, folder)
        workspace.touch(self.spark, f"{folder}/_batch/{batch_id}")


def run_available(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
