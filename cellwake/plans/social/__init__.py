"""Query plans for relationships between users: contacts, travel companions and similarity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.operators import contacts, similarity, venues
from cellwake.plans.tables import Tables
from cellwake.sources.workspace import materialize

GATHERING_DAY = date(2025, 3, 5)


def travel_companions(spark: SparkSession, tables: str) -> DataFrame:
    """Find devices that repeatedly travel together, such as one person's two phones."""
    return similarity.find_travel_companions(Tables(spark, tables).trips())


def similar_users(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of users who have at least half of their places in common."""
    return similarity.similar_users(Tables(spark, tables).stays())


def contact_matrix_by_age(spark: SparkSession, tables: str) -> DataFrame:
    """Count daily co-presence between age bands, as input for studies of social mixing."""
    data = Tables(spark, tables)
    return contacts.build_contact_matrix(data.stays(), data["subscribers"])


def exposure_spread(
    spark: SparkSession, tables: str, day: date = GATHERING_DAY, kind: str = "stadium"
) -> DataFrame:
    """Count exposed users per day and generation, traced from a gathering at one venue type."""
    data = Tables(spark, tables)
    stays = materialize(data.stays())
    venue_cells = venues.map_cells_to_venues(
        data["cells"], data["venues"].where(F.col("kind") == kind)
    )
    seed_stays = stays.where(clock.day("start_ts") == F.lit(day)).join(
        venue_cells, "cell_id", "left_semi"
    )
    exposed = contacts.trace_exposure(stays, seed_stays, day)
    return exposed.groupBy("exposed_on", "generation").agg(
        F.count("*").alias("n_users")
    )
