"""Test the rule ledger against reference SQL, and policies and ablations against re-filtering."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cellwake.llm import quality_rules, queries
from cellwake.llm.quality_rules import RULE_BITS, STANDARD, STANDARD_1, STRICT, Policy
from tests.compare import assert_same_table
from tests.llm import corpus

WORDS = [f"word{first}{second}" for first in "abcdefgh" for second in "abcdefgh"]
# Synthetic texts keyed by the one standard-policy rule they fail ("" passes every rule).
TEXTS_BY_FAILED_RULE = {
    "": " ".join(WORDS),
    "too_short": " ".join(WORDS[:9]),
    "repeated_phrases": " ".join(WORDS[:44] + WORDS[:5]),
    "many_symbols": "# ".join(WORDS),
    "duplicate_lines": " ".join(WORDS) + "\nsame line" * 4,
    "odd_word_length": " ".join(word * 3 for word in WORDS),
    "few_letter_words": " 12 ".join(WORDS),
    "shouting": " ".join(WORDS).upper(),
    "exclaiming": "!! ".join(WORDS),
    "stuttering": " ".join(word for word in WORDS for _ in range(3)),
    "bullet_list": "\n".join(f"• {word}s {word}ed {word}ing" for word in WORDS),
    "teasers": "...\n".join(WORDS),
    "doubled_words": " ".join(f"{word} {word}" for word in WORDS),
}


@pytest.fixture(scope="module")
def ledger(spark):
    boundary_texts = [" ".join(WORDS[:10]), " ".join(WORDS[:45] + WORDS[:5])]
    rows = corpus.with_edge_case_rows([*TEXTS_BY_FAILED_RULE.values(), *boundary_texts])
    return quality_rules.build_ledger(corpus.documents(spark, rows))


def test_each_rule_flags_its_violation(ledger):
    verdicts = {row.doc_id: row for row in quality_rules.apply_policy(ledger).collect()}
    for doc_id, rule in enumerate([*TEXTS_BY_FAILED_RULE, "", ""]):
        assert (verdicts[doc_id].failed_rules, verdicts[doc_id].kept) == (
            rule,
            not rule,
        )
    assert ledger.count() == len(verdicts) + 1


def test_ablations_match_applying_modified_policies(ledger):
    policies = {
        p.version: p
        for p in (STANDARD, replace(STRICT, version="lenient", tolerated=1))
    }
    docs = [
        (
            {name for name, bit in RULE_BITS.items() if row.failure_bits & bit},
            row.n_words,
        )
        for row in ledger.collect()
    ]
    report = quality_rules.compute_ablations(ledger, list(policies.values())).collect()
    assert len(report) == 2 * len(RULE_BITS)
    for row in report:
        policy = policies[row.policy]
        rules, failure_sets = set(policy.rules), [
            failed for failed, _ in docs if row.rule in failed
        ]
        toggled_word_counts = [
            n
            for failed, n in docs
            if len(failed & (rules ^ {row.rule})) <= policy.tolerated
        ]
        assert (row.is_active, row.n_failing) == (row.rule in rules, len(failure_sets))
        assert row.n_kept == sum(
            len(failed & rules) <= policy.tolerated for failed, _ in docs
        )
        assert (row.n_kept_if_toggled, row.words_kept_if_toggled) == (
            len(toggled_word_counts),
            sum(toggled_word_counts),
        )
        implied = (
            set.intersection(*failure_sets) - {row.rule} if failure_sets else set()
        )
        assert set(row.implied_rules.split(",")) - {""} == implied


def test_persisted_ledger_is_reusable_across_policies(spark, tmp_path):
    path = str(tmp_path / "ledger")
    quality_rules.build_ledger(
        corpus.documents(spark, [(1, " ".join(WORDS[:20]))]), path
    )
    verdicts = [
        quality_rules.apply_policy(spark.read.parquet(path), p)
        for p in (STANDARD, STRICT)
    ]
    assert [df.first().kept for df in verdicts] == [True, False]
    with pytest.raises(ValueError, match="unknown rules: typo"):
        Policy("broken", ("typo",))


def test_policy_with_unevaluated_rule_raises(ledger):
    stale_ledger = ledger.withColumn(
        "evaluated_bits", F.lit(RULE_BITS["doubled_words"] - 1)
    )
    assert any(
        row.kept
        for row in quality_rules.apply_policy(stale_ledger, STANDARD_1).collect()
    )
    for report in (
        quality_rules.apply_policy(stale_ledger, STANDARD),
        quality_rules.compute_ablations(stale_ledger),
    ):
        with pytest.raises(PySparkException, match="has not evaluated doubled_words"):
            report.collect()


def test_empty_input_returns_no_rows(spark):
    ledger = quality_rules.build_ledger(corpus.documents(spark, []))
    assert quality_rules.apply_policy(ledger).isEmpty()
    assert quality_rules.compute_ablations(ledger).isEmpty()


def test_edge_case_and_repetitive_texts_match_reference_sql(spark, tmp_path):
    rng = random.Random(11)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "É# ", "\n", "\r\n"], k=60))
        for _ in range(200)
    ]
    docs = corpus.table(
        spark,
        enumerate(
            [*random_texts, *TEXTS_BY_FAILED_RULE.values(), *corpus.EDGE_CASE_TEXTS]
        ),
        "doc_id long, text string",
    )
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    docs.limit(1).toPandas().to_parquet(tmp_path / "benchmark.parquet")
    expected = corpus.run_reference_sql(str(tmp_path), "quality_rule_verdicts")
    assert_same_table(queries.quality_rule_verdicts(spark, str(tmp_path)), expected)


def test_sample_corpus_matches_reference_sql_and_labels(spark, tables):
    verdicts = queries.quality_rule_verdicts(spark, tables)
    assert_same_table(
        verdicts, corpus.run_reference_sql(tables, "quality_rule_verdicts")
    )
    report = queries.quality_rule_ablations(spark, tables).where(
        f"policy = '{STANDARD.version}'"
    )
    assert {row.n_kept for row in report.collect()} == {verdicts.where("kept").count()}
    labelled_df = verdicts.where("NOT base_failed").join(
        queries.read(spark, tables, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98
