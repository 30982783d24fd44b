"""Query plans for data releases, exports and privacy compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.functions import clock
from cellwake.jobs import archive
from cellwake.operators import anchors, anonymity, flows, privacy
from cellwake.plans.tables import Tables
from cellwake.session import get_pseudonym_secret
from cellwake.settings import STUDY_PERIOD, Period
from cellwake.sources import workspace, writers
from cellwake.sources.workspace import resolve_output_folder


def release_od_by_slot(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish hourly origin-destination flows, suppressing those with fewer than five users."""
    hourly_od = flows.od_matrix(
        Tables(spark, tables).trips(), slot_s=clock.SECONDS_PER_HOUR
    )
    release = privacy.suppress_small_groups(hourly_od)
    output = resolve_output_folder(spark, output, "od-release")
    return writers.write_by_day(release, output, "slot_start", keep_others=False).drop(
        "day"
    )


def k_anonymous_trip_release(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    k: int = privacy.MIN_GROUP_USERS,
) -> DataFrame:
    """Publish all consenting users' trips, generalised just enough to be ``k``-anonymous by user.

    The release contains only each group's ranges and counts. The returned DataFrame maps every
    trip to its group and is for internal audit.
    """
    data = Tables(spark, tables)
    trips = data.trips().join(
        privacy.get_opted_out_users(data["subscribers"]), "user_id", "left_anti"
    )
    generalised = anonymity.generalise_trips(trips, data["cells"], k)
    writers.write_table(
        generalised.release, resolve_output_folder(spark, output, "trip-release")
    )
    return generalised.audit


def private_presence_release(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Publish daily user counts per zone, with Laplace noise for user-day differential privacy."""
    data = Tables(spark, tables)
    counts = privacy.count_daily_main_zone_users(
        data.sightings(), data["zones"], period
    )
    output = resolve_output_folder(spark, output, "presence-release")
    return writers.write_table(privacy.add_laplace_noise(counts), output)


def pseudonymised_export(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export consenting users' zones per 15-minute slot, using pseudonyms that rotate daily."""
    data = Tables(spark, tables)
    points = data.points().join(
        privacy.get_opted_out_users(data["subscribers"]), "user_id", "left_anti"
    )
    export = privacy.pseudonymise(points, secret or get_pseudonym_secret(spark))
    output = resolve_output_folder(spark, output, "export")
    # Sort by pseudonym so that row order in the files cannot link a user across days.
    sort_columns = ["pseudonym", "slot_start", "zone_id"]
    stored = writers.write_by_day(
        export, output, "slot_start", keep_others=False, sort_by=sort_columns
    )
    return stored.drop("day")


def reidentification_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Audit how many users are uniquely identifiable from their top cells or zones."""
    return privacy.compute_reidentification_risk(Tables(spark, tables).stays())


def stratified_user_panel(
    spark: SparkSession, tables: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample 10% of users, stratified by home zone, and write their full weighted trajectories."""
    output = resolve_output_folder(spark, output, "panel")
    data = Tables(spark, tables)
    home_zones = anchors.get_home_zones(data.anchors())
    panel = writers.write_table(
        privacy.sample_stratified_panel(home_zones, seed=seed), f"{output}/users"
    )
    sampled_users = panel.where("is_drawn").select("user_id", "weight")
    points = (
        data.for_users_in(sampled_users)
        .points()
        .drop("received_ts")
        .join(sampled_users, "user_id")
    )
    writers.write_by_day(points, f"{output}/points", keep_others=False)
    return panel


def erase_opted_out_users(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Delete all rows of opted-out users from the job's archive and return an erasure report.

    The first run initialises the archive from ``signals``.
    """
    output = resolve_output_folder(spark, output, "archive")
    data = Tables(spark, tables)
    if not workspace.exists(spark, f"{output}/_filled"):
        writers.write_by_day(data["signals"], output)
        workspace.touch(spark, f"{output}/_filled")
    return archive.erase_users(output, privacy.get_opted_out_users(data["subscribers"]))
