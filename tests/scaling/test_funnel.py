"""The cleaning funnel does not materialize the records that pass cleaning."""

from cellwake.operators import cleaning
from cellwake.plans import feed
from cellwake.sources.workspace import materialize
from tests.compare import assert_same_table


def test_only_conflicting_records_are_materialized(spark, folder, monkeypatch):
    materialized_counts = []
    monkeypatch.setattr(
        cleaning,
        "materialize",
        lambda df: materialized_counts.append(df.count()) or materialize(df),
    )
    counts = feed.cleaning_funnel(spark, folder).select("outcome", "n_rows")
    assert_same_table(counts, [("kept", 10), ("duplicate", 5)])
    assert materialized_counts == [5]
