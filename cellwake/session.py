"""SparkSession builder with the recommended settings for this library.

Results do not depend on any of these settings, so an existing session also works.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import SparkSession

SECRET_SETTING = "spark.cellwake.pseudonymSecret"

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # The trajectory stages generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Reference tables are joined without hints: Spark broadcasts them when their files are below
    # this size and otherwise falls back to a shuffle join with skew handling.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are narrow but expensive to process, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
}


def build_session(
    app_name: str = "cellwake",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``conf`` overrides any of the defaults above."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_conf_defaults(spark, DEFAULT_CONF)
    return spark


def set_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each setting in ``defaults`` unless it is already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the configured pseudonymization key, or a random session-scoped key if unset."""
    if not spark.conf.get(SECRET_SETTING, None):
        spark.conf.set(SECRET_SETTING, secrets.token_hex())
    return spark.conf.get(SECRET_SETTING)
