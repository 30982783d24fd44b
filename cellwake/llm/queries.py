"""Queries that run the corpus operators on a directory of tables with production parameters.

Queries that can be expressed in SQL have a DuckDB definition of the same name next to this file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwake.llm import (
    decontamination,
    language,
    line_dedup,
    main_text,
    neighbours,
    prefix_trie,
    pseudonyms,
    quality_classifier,
    quality_rules,
    randomness,
    simhash,
    spelling,
    tokenizer,
)
from cellwake.session import get_pseudonym_secret


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the directory ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def get_sql_definition(name: str) -> str:
    """Return the DuckDB SQL for the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Return whether a document is in the third held out from training the language detector."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pseudonymise the PII in every document using the session's secret."""
    return pseudonyms.pseudonymise(
        read(spark, tables, "documents"), get_pseudonym_secret(spark)
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the labels."""
    docs = read(spark, tables, "documents")
    predictions = language.detect_language(
        docs, language.fit(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def line_deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Remove runs of lines that duplicate earlier ones from every document."""
    return line_dedup.deduplicate_lines(read(spark, tables, "documents"))


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main article text from every web page."""
    articles = main_text.extract_main_text(read(spark, tables, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return articles.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_template_blocks"
    )


def document_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for quality and toxicity, and flag those that pass both thresholds."""
    docs = read(spark, tables, "documents")
    labels = read(spark, tables, "labels")
    scores = quality_classifier.classify(docs, labels, targets=("quality", "toxic"))
    return scores.withColumn(
        "kept", F.expr("quality_score >= 0.5 AND toxic_score <= 0.5")
    )


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document into SentencePiece ids, and verify that they decode to its text."""
    return tokenizer.encode(read(spark, tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Compute every document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicates(read(spark, tables, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Report every document's benchmark contamination: overlap size, matched items and positions."""
    docs = read(spark, tables, "documents")
    benchmark = read(spark, tables, "benchmark")
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
        "matches",
    )


def quality_rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the standard policy to every document, and report its metrics and failed rules."""
    ledger = quality_rules.build_ledger(read(spark, tables, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = ~quality_rules.MINIMAL.keeps(F.col("failure_bits"))
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "failed_rules",
    )


def quality_rule_ablations(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many documents and words each policy would keep with or without each rule."""
    return quality_rules.compute_ablations(
        quality_rules.build_ledger(read(spark, tables, "documents"))
    )


def shared_openings(spark: SparkSession, tables: str) -> DataFrame:
    """List the distinct conversation prefixes and how much text prefix sharing saves."""
    return prefix_trie.with_ending_digests(
        prefix_trie.build_trie(read(spark, tables, "conversations"))
    )


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Map every word in the documents to its canonical spelling."""
    return spelling.group_variants(read(spark, tables, "documents"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read(spark, tables, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)
