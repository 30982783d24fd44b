"""Tests for pseudonymisation, small-group suppression and stratified panel sampling."""

from cellwake.operators import cleaning, privacy
from tests.build import table, parse_track
from tests.compare import assert_same_table, to_pandas


def test_pseudonyms_depend_on_user_date_and_secret_without_leaking_it_in_query_plan(
    spark, cells, capsys
):
    # The secrets are dummy test values.
    rows = parse_track("A@0 C@1439 A@1440", 1) + parse_track("A@0", 2)
    points = cleaning.locate(table(spark, "signals", rows), cells)
    baseline, same_secret, other_secret = (
        set(to_pandas(privacy.pseudonymise(points, secret)).pseudonym)
        for secret in ("s1", "s1", "s2")
    )
    assert (
        len(baseline) == 3 and baseline == same_secret and not baseline & other_secret
    )
    privacy.pseudonymise(points, "s1").explain(extended=True)
    assert "36363636" not in capsys.readouterr().out


def test_groups_of_exactly_k_users_are_kept(spark):
    groups = table(spark, "n_users INT", [(4,), (5,), (None,)])
    assert_same_table(privacy.suppress_small_groups(groups), [(5,)])


def test_panel_sample_depends_on_seed_but_not_row_order(spark):
    homes = spark.range(3000).selectExpr(
        "id AS user_id", "least(id div 11, 1) AS home_zone"
    )

    def sample_user_ids(df, seed):
        return set(
            to_pandas(
                privacy.sample_stratified_panel(df, seed=seed).where("is_drawn")
            ).user_id
        )

    panel = sample_user_ids(homes, 1)
    assert len(panel) == 2 + 299
    assert 120 < sum(user < 1500 for user in panel) < 180
    assert sample_user_ids(homes.repartition(5), 1) == panel
    assert len(sample_user_ids(homes, 2) & panel) < 60
