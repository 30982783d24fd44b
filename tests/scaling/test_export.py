"""The export computes and shuffles each pseudonym once per user and day."""

from cellwake.plans import sharing
from tests.compare import assert_same_table


def test_pseudonyms_are_computed_per_day_and_partition_the_output(spark, folder, plans):
    export = sharing.pseudonymised_export(spark, folder)
    assert_same_table(
        export.groupBy("pseudonym").sum("n_points").drop("pseudonym"), [(5,), (5,)]
    )
    assert "Generate inline(slots), [pseudonym]" in plans[-1]
    assert "rangepartitioning(day ASC NULLS FIRST, pseudonym" in plans[-1]
    assert "Sort [day ASC NULLS FIRST, pseudonym" in plans[-1]
