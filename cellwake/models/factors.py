"""Multiplicative rate model with one factor per set of grouping keys.

The factors maximise a Poisson likelihood with priors that shrink them towards 1, so sparse groups
are regularised and unseen groups get a neutral factor. With the other factors held fixed, each
update is a ratio of two sums, so fitting is a series of aggregations and joins. Each factor is
stored as a table and may have one row per user.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwake.sources import writers
from cellwake.sources.workspace import ScratchSpace


@dataclass(frozen=True)
class Factor:
    """Specification of a factor with one value per combination of the non-null ``keys``.

    ``prior`` sets the shrinkage: a group's data gets 50% weight when its expected total equals it.
    """

    keys: tuple[str, ...]
    prior: float


@dataclass(frozen=True)
class FactorModel:
    """Fitted model holding the overall ``base`` rate and one lookup table per factor."""

    base: float
    tables: Mapping[str, DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a model saved by :func:`fit`."""
        base, factor_names = spark.read.parquet(f"{path}/base").first()
        return cls(
            base, {name: spark.read.parquet(f"{path}/{name}") for name in factor_names}
        )

    def with_rate(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``rate``. ``df`` must contain the key columns of every factor."""
        joined = df
        for name, table in self.tables.items():
            joined = joined.join(table, table.drop(name).columns, "left")
        rate_expr = " * ".join(
            [f"{self.base!r}D", *(f"coalesce({name}, 1)" for name in self.tables)]
        )
        return joined.selectExpr(*df.columns, f"{rate_expr} AS rate")


def fit(
    df: DataFrame,
    factors: Mapping[str, Factor],
    path: str,
    default_rate: float,
    sweeps: int = 2,
) -> FactorModel:
    """Fit ``observed = rate * exposure`` and save the model to the directory ``path``.

    Runs ``sweeps`` passes of coordinate ascent, updating the factors in order. If there is no
    exposure, every rate is ``default_rate``.
    """
    keys = sorted({key for factor in factors.values() for key in factor.keys})
    sums = (F.sum(name).cast("double").alias(name) for name in ("observed", "exposure"))
    with ScratchSpace() as scratch:
        totals = (
            df.groupBy(*keys).agg(*sums).withColumns(dict.fromkeys(factors, F.lit(1.0)))
        )
        totals = scratch.table(totals)
        base_expr = (
            f"coalesce(try_divide(sum(observed), sum(exposure)), {default_rate}D)"
        )
        base = totals.selectExpr(base_expr).first()[0]
        tables = {}
        for name, factor in list(factors.items()) * sweeps:
            expected = " * ".join(
                [f"{base!r}D", "exposure", *(n for n in factors if n != name)]
            )
            factor_expr = f"(sum(observed) + {factor.prior}D) / (sum({expected}) + {factor.prior}D)"
            factor_df = totals.groupBy(*factor.keys).agg(
                F.expr(factor_expr).alias(name)
            )
            tables[name] = writers.write_table(factor_df, f"{path}/{name}")
            totals = scratch.replace(
                totals, totals.drop(name).join(tables[name], list(factor.keys))
            )
    metadata_cols = F.lit(base).alias("base"), F.lit(list(factors)).alias("factors")
    writers.write_table(df.sparkSession.range(1).select(*metadata_cols), f"{path}/base")
    return FactorModel(base, tables)
