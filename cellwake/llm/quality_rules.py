"""Heuristic quality rules, with failures stored as a bitmask per document.

The texts are scanned once to build the ledger, a table of text metrics with one bit set per failed
rule. A policy is a versioned mask over those bits. Applying a policy, comparing versions and running
rule ablations are bitwise operations on the ledger and never rescan the texts.

Several rules follow Rae et al. 2021, with thresholds relaxed for short and non-English texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwake.llm import frames
from cellwake.llm.kernels import text_measures
from cellwake.sources.workspace import materialize

# Failure condition per rule. A rule's position is its bit in stored ledgers, so append new rules.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 5 * word_chars",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_shouted_words > 30 * n_words",
    "exclaiming": "100 * n_exclaimed_words > 20 * n_words",
    "stuttering": "100 * n_stuttered_words > 20 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
    "under_fifty_words": "n_words < 50",
    "very_long": "n_words > 100000",
    "doubled_words": "100 * (n_doubled_words - n_stuttered_words) > 35 * n_words",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept if it fails at most ``tolerated`` of them."""

    version: str
    rules: tuple[str, ...]
    tolerated: int = 0

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.rules) - set(RULES)):
            raise ValueError(f"unknown rules: {', '.join(unknown)}")

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with these failure bits passes the policy."""
        return F.bit_count(failure_bits.bitwiseAND(self.mask)) <= self.tolerated


MINIMAL = Policy("minimal-1", ("too_short", "repeated_phrases"))
STANDARD_1 = Policy(
    "standard-1",
    (
        *MINIMAL.rules,
        "many_symbols",
        "duplicate_lines",
        "odd_word_length",
        "few_letter_words",
        "shouting",
        "exclaiming",
        "stuttering",
        "bullet_list",
        "teasers",
    ),
)
STANDARD = Policy("standard-2", (*STANDARD_1.rules, "doubled_words"))
STRICT_1 = Policy("strict-1", (*STANDARD_1.rules, "under_fifty_words", "very_long"))
STRICT = Policy("strict-2", (*STRICT_1.rules, "doubled_words"))
POLICIES = (MINIMAL, STANDARD_1, STANDARD, STRICT_1, STRICT)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Compute text metrics, evaluate all rules and materialize the result, one row per input row.

    The ledger has ``doc_id``, the counts in ``text_measures.MEASURES``, ``failure_bits`` and
    ``evaluated_bits``, the mask of the rules that existed when it was built. Null or empty text has
    all-zero metrics and so fails only the minimum-length rules. The ledger is written to ``path``,
    which must not already exist, or to shared scratch space if no path is given.

    Texts are never truncated, a metric exactly at a threshold passes, and duplicate rows get
    identical results. Other columns are ignored, and empty input returns no rows.
    """

    def compute_batch_metrics(batch: pa.RecordBatch) -> frames.Columns:
        return {"doc_id": batch["doc_id"], **text_measures.measure(batch["text"])}

    schema = ", ".join(f"{name} long" for name in ["doc_id", *text_measures.MEASURES])
    failure_bits_sql = " | ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    metrics_df = frames.map_chunks(
        frames.select_texts(docs), compute_batch_metrics, schema
    )
    evaluated_bits = F.lit(sum(RULE_BITS.values())).cast("long")
    ledger = metrics_df.withColumns(
        {"failure_bits": F.expr(failure_bits_sql), "evaluated_bits": evaluated_bits}
    )
    if path is None:
        return materialize(ledger)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy`` version, the ``failed_rules`` within that policy and a ``kept`` flag.

    A ledger row that predates one of the policy's rules raises an error instead of passing.
    """
    failure_bits = _checked_failure_bits(policy.mask)
    return ledger.withColumns(
        {
            "policy": F.lit(policy.version),
            "failed_rules": _bits_to_rule_names(failure_bits.bitwiseAND(policy.mask)),
            "kept": policy.keeps(failure_bits),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of each rule on each policy, with one row per ``policy`` and ``rule``.

    ``n_failing`` counts the documents that fail the rule. The policy keeps ``n_kept`` documents, and
    would keep ``n_kept_if_toggled`` documents with ``words_kept_if_toggled`` words if the rule were
    removed (when ``is_active``) or added (otherwise). ``implied_rules`` lists the rules that fail
    whenever this one does. An empty ledger returns no rows, and a ledger that predates any rule
    raises an error.
    """
    bitmask_counts = ledger.groupBy(
        _checked_failure_bits(sum(RULE_BITS.values())).alias("failure_bits")
    ).agg(F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))
    policy_structs = [
        F.struct(*map(F.lit, (p.version, p.mask, p.tolerated))) for p in policies
    ]
    rule_structs = [
        F.struct(F.lit(name), F.lit(bit).cast("long"))
        for name, bit in RULE_BITS.items()
    ]
    exploded_df = bitmask_counts.select(
        "*", F.inline(F.array(*policy_structs)).alias("policy", "mask", "tolerated")
    )
    exploded_df = exploded_df.select(
        "*", F.inline(F.array(*rule_structs)).alias("rule", "bit")
    )
    fails_rule = "(failure_bits & bit) != 0"
    is_kept = "bit_count(failure_bits & mask) <= tolerated"
    is_kept_if_toggled = "bit_count(failure_bits & (mask ^ bit)) <= tolerated"
    report = exploded_df.groupBy(
        "policy", "rule", F.expr("(mask & bit) != 0").alias("is_active")
    ).agg(
        F.expr(f"sum(if({fails_rule}, n_docs, 0)) AS n_failing"),
        F.expr(f"sum(if({is_kept}, n_docs, 0)) AS n_kept"),
        F.expr(f"sum(if({is_kept_if_toggled}, n_docs, 0)) AS n_kept_if_toggled"),
        F.expr(f"sum(if({is_kept_if_toggled}, n_words, 0)) AS words_kept_if_toggled"),
        F.expr(f"bit_and(if({fails_rule}, failure_bits ^ bit, NULL)) AS implied_rules"),
    )
    return report.withColumn(
        "implied_rules", _bits_to_rule_names(F.col("implied_rules"))
    )


def _checked_failure_bits(required_mask: int) -> Column:
    missing_bits = F.bitwise_not("evaluated_bits").bitwiseAND(required_mask)
    error_message = F.concat(
        F.lit("the ledger has not evaluated "), _bits_to_rule_names(missing_bits)
    )
    return F.when(missing_bits == 0, F.col("failure_bits")).otherwise(
        F.raise_error(error_message)
    )


def _bits_to_rule_names(bits: Column) -> Column:
    return F.concat_ws(
        ",",
        *(F.when(bits.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()),
    )
