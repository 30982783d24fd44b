"""Access to a folder of input tables and the derived DataFrames that most queries share."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellwake.functions import clock
from cellwake.operators import anchors, calibration, cleaning, segmentation, timeline
from cellwake.settings import DEFAULT_THRESHOLDS, Thresholds
from cellwake.sources import readers
from cellwake.sources.workspace import materialize


@dataclass(frozen=True)
class Tables:
    """``Tables(spark, folder)["cells"]`` reads a table; methods derive points, stays and so on."""

    spark: SparkSession
    folder: str
    limits: Thresholds = DEFAULT_THRESHOLDS
    users: DataFrame | None = None
    end_day: date | None = None

    def path(self, name: str) -> str:
        """Return the Parquet path of the table ``name``."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return readers.read_table(self.spark, name, self.path(name))

    def for_users_in(self, df: DataFrame) -> Tables:
        """Return a copy that derives data only for the users in ``df``, ahead of a join with it.

        Every rule is evaluated per user, so filtering early does not change these users' results.
        """
        return replace(self, users=materialize(df.select("user_id").distinct()))

    def before(self, day: date) -> Tables:
        """Return a copy that derives data only from signals timestamped before ``day``."""
        return replace(self, end_day=day)

    def _records(self) -> DataFrame:
        signals = self["signals"]
        if self.end_day is not None:
            signals = signals.where(signals["ts"] < clock.start_of_day(self.end_day))
        return (
            signals
            if self.users is None
            else signals.join(self.users, "user_id", "left_semi")
        )

    def noise(self) -> list[timeline.WindowStep]:
        """Return the drift and ping-pong filters for operators that take :meth:`raw_points`."""
        return cleaning.build_noise_rules(self.limits)

    def sightings(self) -> DataFrame:
        """Return valid, geolocated records, including duplicates and radio noise."""
        return cleaning.sightings(self._records(), self["cells"])

    def raw_points(self) -> DataFrame:
        """Return deduplicated, geolocated records, including radio noise."""
        return cleaning.raw_points(self._records(), self["cells"])

    def raw_positions(self) -> DataFrame:
        """Return :meth:`raw_points` with only the user, time, location and slice columns."""
        return self.raw_points().drop("record_id", "event_type", "received_ts")

    def points(self) -> DataFrame:
        """Return the fully cleaned points."""
        return cleaning.clean(self._records(), self["cells"], self.limits)

    def points_with_fixes(self) -> DataFrame:
        """Return the volunteers' cleaned points that have a matching GPS fix."""
        fixes = self["gps_fixes"]
        return calibration.with_nearest_fix(
            self.for_users_in(fixes).stored_points(), fixes
        )

    def stored_points(self, *extra_columns: str) -> DataFrame:
        """Return the cleaned points with their slice columns, materialized for reuse in a query.

        Besides user, time and location, only the columns in ``extra_columns`` are kept.
        """
        drop_columns = {"record_id", "event_type", "received_ts"} - set(extra_columns)
        return timeline.apply_steps(
            self.raw_points().drop(*drop_columns), self.noise(), store=True
        )

    def visits(self) -> DataFrame:
        """Return all visits, regardless of duration."""
        return segmentation.visits(
            self.raw_points(), self.limits.max_gap_s, self.noise()
        )

    def visit_counts(self) -> DataFrame:
        """Return the number of visits per user and cell."""
        return segmentation.visit_counts(
            self.raw_positions(), self.limits.max_gap_s, self.noise()
        )

    def stays(self) -> DataFrame:
        """Return the stays, partitioned by user."""
        return segmentation.detect_stays_from_signals(
            self._records(), self["cells"], self.limits
        )

    def trips(self) -> DataFrame:
        """Return the trips between consecutive stays."""
        return segmentation.trips(self.stays(), self.limits.max_travel_s)

    def anchors(self) -> DataFrame:
        """Return each user's home and work cells."""
        return anchors.anchors(self.stays())
