"""Exact, skew-resistant window operations over each user's consecutive rows.

A window partitioned by user sends all rows of a high-volume device to one task. To avoid this skew,
such users are split into time slices of similar size, and every rule is applied in two passes:

1. within each slice, which resolves all rows except the few at its boundaries;
2. per user, on only those pending rows, which can now see neighbours across slice boundaries.

Other users have one slice and are fully resolved by the first pass. The cut points only affect load
balancing: wherever they fall, the result equals that of a single window per user.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellwake.functions.columns import assign
from cellwake.sources.workspace import materialize

SLICE_ROWS_SETTING = "spark.cellwake.minRowsPerSlice"
MIN_ROWS_PER_SLICE = 4096
SLICES_PER_PARTITION = 8
MAX_CUTS = 250_000
SAMPLES_PER_SLICE = 32

SLICE_COLUMNS = ("is_split", "slice_no")
SLICE_WINDOW = "PARTITION BY user_id, is_split, slice_no ORDER BY ts"
USER_WINDOW = "PARTITION BY user_id ORDER BY ts"
UNCOUNTED_WINDOW = "PARTITION BY user_id, is_counted ORDER BY ts"

Cuts = dict[int, list[int]]
"""Maps each skewed user to the sorted timestamps, in microseconds, at which a new slice starts."""


def user_time_window(time: str = "ts") -> WindowSpec:
    """Return a per-user window ordered by ``time``. Use only on data with few rows per user."""
    return Window.partitionBy("user_id").orderBy(time)


def plan_cuts(rows: DataFrame, n_rows: int | None = None) -> Cuts:
    """Compute cut points that limit every slice to a fraction of one shuffle partition.

    As in range partitioning, the cut points are quantiles of a sample, so they adapt to bursts.
    There are at most about ``MAX_CUTS`` of them, regardless of input size. The rows are counted
    first unless ``n_rows`` is given.
    """
    conf = rows.sparkSession.conf
    n_slices = min(
        MAX_CUTS, SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    )
    n_rows = rows.count() if n_rows is None else n_rows
    rows_per_slice = max(
        int(conf.get(SLICE_ROWS_SETTING, str(MIN_ROWS_PER_SLICE))), n_rows // n_slices
    )
    if n_rows <= rows_per_slice:
        return {}
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    cuts = (
        rows.sample(stride / rows_per_slice, seed=0)
        .where("user_id IS NOT NULL AND ts IS NOT NULL")
        .selectExpr("user_id", "ts", f"row_number() OVER ({USER_WINDOW}) AS position")
        .where(f"position % {stride} = 0")
        .groupBy("user_id")
        .agg(F.expr("collect_list(unix_micros(ts))"))
    )
    return {user_id: sorted(timestamps) for user_id, timestamps in cuts.collect()}


def has_skewed_timestamp(cuts: Cuts) -> bool:
    """Return whether one user and timestamp has more than a slice of rows, which no cut can split."""
    return any(len(set(timestamps)) < len(timestamps) for timestamps in cuts.values())


def apply_cuts(rows: DataFrame, cuts: Cuts) -> DataFrame:
    """Add ``is_split`` and ``slice_no``, the number of the user's cut points at or before the row."""
    if not cuts:
        return assign(rows, is_split="false", slice_no="0")
    cuts_table = pa.table({"user_id": list(cuts), "cuts": list(cuts.values())})
    sliced = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(cuts_table)), "user_id", "left"
    )
    sliced = assign(sliced, is_split="cuts IS NOT NULL", slice_no="0")
    # Binary search, unrolled to one projection per bit so that it stays in whole-stage codegen.
    for bit in reversed(range(max(map(len, cuts.values())).bit_length())):
        is_at_or_after_cut = f"get(cuts, slice_no + {2**bit - 1}) <= unix_micros(ts)"
        sliced = assign(
            sliced, slice_no=f"slice_no + if({is_at_or_after_cut}, {2**bit}, 0)"
        )
    return sliced.selectExpr(*rows.columns, *SLICE_COLUMNS)


def with_slices(rows: DataFrame) -> DataFrame:
    """Split the skewed users in ``rows`` into slices, unless an upstream operator already has."""
    return rows if "slice_no" in rows.columns else apply_cuts(rows, plan_cuts(rows))


@dataclass(frozen=True)
class WindowStep:
    """An expression over a row and its previous and next rows in time.

    ``value`` is a SQL expression. It can access the neighbours' ``reads`` columns through the
    structs ``before`` and ``after``, which are null at the ends of a trajectory. If ``drops`` is
    set, the step filters out rows where ``value`` is true, so later steps do not see them.
    Otherwise it adds ``value`` as the column ``name``.
    """

    name: str
    reads: str
    value: str
    drops: bool = False

    @property
    def context(self) -> str:
        """The name of the column that stores a pending row's already known neighbours."""
        return f"{self.name}_context"


def run_first_pass(rows: DataFrame, steps: Sequence[WindowStep]) -> DataFrame:
    """Apply ``steps`` within each slice and flag unresolved rows with ``is_pending``.

    A row is pending if a neighbour is in another slice or is itself pending, so each step leaves
    one more row pending at each end of a slice.
    """
    pending_condition = "is_split AND (is_pending OR before IS NULL OR after IS NULL)"
    rows = assign(with_slices(rows), is_pending="false")
    for step in steps:
        resolved_struct = f"if(is_pending, NULL, struct({step.reads}))"
        rows = assign(
            rows,
            before=f"lag({resolved_struct}) OVER ({SLICE_WINDOW})",
            after=f"lead({resolved_struct}) OVER ({SLICE_WINDOW})",
        )
        context = {
            step.context: f"if({pending_condition}, struct(before, after), NULL)"
        }
        rows = assign(rows, is_pending=pending_condition, **context)
        if step.drops:
            rows = rows.where(f"is_pending OR ({step.value}) IS NOT TRUE")
        else:
            rows = assign(rows, **{step.name: step.value})
    return rows.drop("before", "after")


def run_second_pass(
    rows: DataFrame, steps: Sequence[WindowStep], order: str = USER_WINDOW
) -> DataFrame:
    """Resolve the rows left pending by :func:`run_first_pass`. Other rows pass through unchanged."""
    for step in steps:
        context_col = step.context
        row_struct = f"struct({step.reads})"
        rows = assign(
            rows,
            before=f"coalesce({context_col}.before, lag({row_struct}) OVER ({order}))",
            after=f"coalesce({context_col}.after, lead({row_struct}) OVER ({order}))",
        )
        if step.drops:
            rows = rows.where(f"{context_col} IS NULL OR ({step.value}) IS NOT TRUE")
        else:
            rows = assign(
                rows,
                **{step.name: f"if({context_col} IS NULL, {step.name}, {step.value})"},
            )
    return assign(rows.drop("before", "after"), is_pending="false")


def apply_steps(
    rows: DataFrame, steps: Sequence[WindowStep], store: bool = False
) -> DataFrame:
    """Apply ``steps`` in order to ``rows``, which must be unique on ``user_id`` and ``ts``.

    Set ``store`` to materialise both passes to shared storage if the result is read more than once.
    """
    first_pass_df = run_first_pass(rows, steps)
    if store:
        first_pass_df = materialize(first_pass_df)
    # Spark pushes the ``is_split`` filter below the shuffle, so this branch sorts only skewed users.
    boundary_df = run_second_pass(first_pass_df.where("is_split AND is_pending"), steps)
    if store:
        boundary_df = materialize(boundary_df)
    added_cols = [step.name for step in steps if not step.drops]
    return (
        first_pass_df.where("NOT is_pending")
        .unionByName(boundary_df)
        .selectExpr(*rows.columns, *added_cols)
    )


def count_resolved_rows(
    rows: DataFrame, resolved_condition: str, by: Sequence[str]
) -> DataFrame:
    """Pre-aggregate each slice's resolved rows into counts ``n`` per ``by``, and repartition by user.

    Unresolved rows keep all their columns, with ``n`` = 1, for a second pass over
    ``UNCOUNTED_WINDOW``. Both kinds share one shuffle, so the first pass runs only once.
    """
    key_cols = ["user_id", *SLICE_COLUMNS, *by]
    masked_cols = (
        f"if({resolved_condition}, NULL, {col_name}) AS {col_name}"
        for col_name in rows.columns
        if col_name not in key_cols
    )
    masked_df = rows.selectExpr(
        *key_cols, f"{resolved_condition} AS is_counted", *masked_cols
    )
    return (
        masked_df.groupBy(*masked_df.columns)
        .agg(F.count("*").alias("n"))
        .repartition("user_id")
    )


def count_per_user(
    rows: DataFrame, steps: Sequence[WindowStep], by: Sequence[str]
) -> DataFrame:
    """Count the output rows of :func:`apply_steps` per user and ``by`` as ``n``, in a single scan."""
    partial_counts = count_resolved_rows(
        run_first_pass(rows, steps), "NOT is_pending", by
    )
    resolved = run_second_pass(partial_counts, steps, UNCOUNTED_WINDOW)
    return resolved.groupBy("user_id", *by).agg(F.sum("n").alias("n"))
