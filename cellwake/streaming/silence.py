"""Inactivity alarms for machine devices, using per-device state and event-time timeouts.

A machine's state holds its recent activity *spans*: intervals with no gap longer than the silence
threshold. Each task pre-aggregates its records into spans before the shuffle, so a high-volume
device contributes only a few rows to the state update, and arrival order does not matter.

All other records are grouped under one placeholder device, which raises no alarms but tracks the
feed's event-time progress.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import islice, zip_longest

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellwake.functions import clock, text
from cellwake.operators import shuffles
from cellwake.sources import readers
from cellwake.streaming import feed

SILENCE_THRESHOLD_S = 6 * clock.SECONDS_PER_HOUR
# Aggregate several Arrow batches at once: in a busy feed, a single batch rarely contains two
# records from the same machine.
BATCHES_PER_AGGREGATION = 64

# End marker timestamps are out of bounds for pandas, so they are clamped to this value. Watermarks
# before the year 2200 are treated as real event times.
_END_MARKER_TS = datetime(2250, 1, 1, tzinfo=UTC)
_END_OF_INPUT_THRESHOLD_MICROS = (
    int(datetime(2200, 1, 1, tzinfo=UTC).timestamp()) * clock.MICROS_PER_SECOND
)

_DEVICE_KEY = ["is_machine", "user_id"]
_SPAN_BOUND_COLUMNS = ["micros_min", "micros_max"]
_SPANS_SCHEMA = "user_id BIGINT, micros_min BIGINT, micros_max BIGINT"
_STATE_SCHEMA = "spans ARRAY<ARRAY<BIGINT>>, watermark BIGINT"
_ALARM_UPDATES_SCHEMA = "is_machine BOOLEAN, user_id BIGINT, last_seen BIGINT, resumed BIGINT, feed_reached BIGINT"
_ALARMS_SCHEMA = (
    "user_id BIGINT, last_seen_ts TIMESTAMP, alarm_ts TIMESTAMP, resumed_ts TIMESTAMP"
)

Spans = list[list[int]]
"""The start and end of each span in epoch microseconds, in ascending order."""


def alarm_job(
    spark: SparkSession,
    landing: str,
    subscribers: DataFrame,
    output: str,
    silence_s: int = SILENCE_THRESHOLD_S,
    delay_s: int = feed.ALLOWED_DELAY_S,
    fmt: str = "parquet",
) -> DataStreamWriter:
    """Append to ``alarms`` whenever a machine has no on-time record for more than ``silence_s``.

    An alarm is written once no record within the allowed delay can prevent it. When the machine
    resumes, another row with ``resumed_ts`` clears the alarm; a delayed record may still move that
    time earlier. Closing the feed raises only the alarms that were due before its last record.
    """
    records = feed.filter_on_time_records(
        readers.read_signals(spark, landing, fmt, stream=True), delay_s
    )
    alarm_updates = (
        _build_activity_spans(records, subscribers, silence_s)
        .withColumn("ts", F.timestamp_micros("micros_max"))
        # Add one second because Spark drops rows that fall exactly on the watermark.
        .withWatermark("ts", f"{delay_s + 1} seconds")
        .groupBy(*_DEVICE_KEY)
        .applyInPandasWithState(
            lambda key, pdf_iter, state: _update_device_state(
                key, pdf_iter, state, silence_s * clock.MICROS_PER_SECOND
            ),
            _ALARM_UPDATES_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deadline = F.col("last_seen") + silence_s * clock.MICROS_PER_SECOND
        is_overdue = deadline < batch_df.agg(F.max("feed_reached")).first()[0]
        alarms = batch_df.where(F.col("is_machine") & is_overdue).select(
            "user_id",
            F.timestamp_micros("last_seen").alias("last_seen_ts"),
            F.timestamp_micros(deadline).alias("alarm_ts"),
            F.timestamp_micros("resumed").alias("resumed_ts"),
        )
        feed.append_once(alarms, f"{output}/alarms", batch_id)

    return feed.for_each_batch(alarm_updates, output, write_batch)


def read_alarms(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per alarm from :func:`alarm_job`; ``resumed_ts`` is null until it is cleared."""
    alarm_log = feed.read_appended(spark, f"{output}/alarms", _ALARMS_SCHEMA)
    return alarm_log.groupBy(*alarm_log.columns[:-1]).agg(
        F.min("resumed_ts").alias("resumed_ts")
    )


def _build_activity_spans(
    records: DataFrame, subscribers: DataFrame, silence_s: int
) -> DataFrame:
    """Return each device's first and last timestamp per slot; slots are too short to hide a silence.

    Records are checked against a Bloom filter and pre-aggregated before the join with the machines.
    Otherwise, a subscriber table too large to broadcast would force a shuffle of the whole feed and
    send all records of a hot key to one task.
    """
    machines = subscribers.where(text.normalize_label("device_class") == "machine")
    machines = machines.selectExpr("user_id", "true AS listed")
    events = shuffles.flag_bloom_matches(records, machines, ["user_id"]).select(
        F.expr("if(may_match, user_id, NULL) AS user_id"),
        clock.slot_no("ts", silence_s).alias("slot_no"),
        F.unix_micros(F.least("ts", F.lit(_END_MARKER_TS))).alias("micros"),
    )
    spans = events.mapInArrow(_preaggregate_spans, _SPANS_SCHEMA).join(
        machines, "user_id", "left"
    )
    return spans.selectExpr(
        "listed IS NOT NULL AS is_machine",
        "if(listed, user_id, 0) AS user_id",
        *_SPAN_BOUND_COLUMNS,
    )


def _preaggregate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_AGGREGATION)):
        grouped = pa.Table.from_batches(chunk).group_by(
            ["user_id", "slot_no"], use_threads=False
        )
        spans = grouped.aggregate([("micros", "min"), ("micros", "max")])
        yield from spans.select(["user_id", *_SPAN_BOUND_COLUMNS]).to_batches()


def _update_device_state(
    key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState, silence_micros: int
) -> Iterator[pd.DataFrame]:
    """Update a device's state on new spans or a timeout, and emit alarm updates not yet reported."""
    spans, prev_watermark = state.get if state.exists else ([], 0)
    reported = _find_alarms(spans, prev_watermark, silence_micros)
    watermark = 1000 * state.getCurrentWatermarkMs()
    for pdf in () if state.hasTimedOut else pdf_iter:
        new_spans = pdf.loc[
            pdf["micros_min"] < _END_OF_INPUT_THRESHOLD_MICROS, _SPAN_BOUND_COLUMNS
        ]
        spans = _merge_spans([*spans, *new_spans.to_numpy().tolist()], silence_micros)
    alarm_updates = [
        (
            *key,
            last_seen,
            resumed,
            watermark if watermark < _END_OF_INPUT_THRESHOLD_MICROS else last_seen,
        )
        for last_seen, resumed in _find_alarms(spans, watermark, silence_micros)
        - reported
    ]
    n_finalized = sum(start <= watermark for start, _ in spans[1:])
    state.update((spans[n_finalized:], watermark))
    if deadlines := [
        end + silence_micros for _, end in spans if end + silence_micros >= watermark
    ]:
        state.setTimeoutTimestamp(max(1, deadlines[0] // 1000))
    if alarm_updates:
        columns = [*_DEVICE_KEY, "last_seen", "resumed", "feed_reached"]
        yield pd.DataFrame(alarm_updates, columns=columns, dtype=object)


def _merge_spans(spans: Spans, silence_micros: int) -> Spans:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1] + silence_micros:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _find_alarms(
    spans: Spans, watermark: int, silence_micros: int
) -> set[tuple[int, int | None]]:
    """Return the end of each span whose deadline has passed, with the next span's start, if any."""
    gaps = zip_longest((end for _, end in spans), (start for start, _ in spans[1:]))
    return {
        (last_seen, resumed)
        for last_seen, resumed in gaps
        if last_seen + silence_micros < watermark
    }
