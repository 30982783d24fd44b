"""Count raw rows by cleaning outcome and quarantine the dropped rows for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.sources import writers
from cellwake.sources.workspace import materialize


def quarantine_dropped(outcomes_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine with dropped rows and count all rows by delivery day and outcome.

    ``outcomes_df`` is evaluated once. Kept rows, the vast majority, are aggregated to counts before
    being materialized.
    """
    record_struct = F.struct(*outcomes_df.drop("outcome", "n_rows").columns)
    group_keys = ["delivery_day", "outcome"]
    row_count = F.sum("n_rows").alias("n_rows")
    counts_df = materialize(
        outcomes_df.withColumn("delivery_day", clock.day("received_ts"))
        .groupBy(
            *group_keys,
            F.when(F.col("outcome") != "kept", record_struct).alias("dropped"),
        )
        .agg(row_count)
    )
    dropped_df = counts_df.where("dropped IS NOT NULL").select(
        "dropped.*", *group_keys, "n_rows"
    )
    writers.write_partitions(
        dropped_df, quarantine_path, "delivery_day", keep_others=False
    )
    return counts_df.groupBy(*group_keys).agg(row_count)
