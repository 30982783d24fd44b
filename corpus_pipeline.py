"""Pipeline that turns raw documents into training-ready token ids.

Each stage takes the session, the previous stage's output and the input table directory. All stages
but the last preserve the schema of ``documents``, including extra columns of any name.

The first stage drops null and empty texts, and the third deduplicates identical rows. Nulls in
other columns pass through. Ties are broken by the smallest id, with null ids ordered last. Every
stage processes full texts of any length and returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.llm import decontamination, language, line_dedup, simhash, tokenizer
from cellwake.llm.queries import is_held_out, read
from cellwake.sources.workspace import ScratchSpace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null and empty texts) or no identifiable language.

    If no document has a ``lang`` label to train on, all documents containing a letter are kept.
    """
    return language.filter_by_language_score(
        docs, language.fit(docs.where(~is_held_out()))
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated line sequences, and drop documents left empty as a result.

    Texts that were already null or empty are kept. Rows with the same id and text are not treated
    as duplicates of each other.
    """
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near duplicates: the document with the smallest id.

    Line deduplication reduces a near duplicate to its edited lines, so the remaining documents are
    also compared by their original text in ``documents``. Null and empty texts form one group.
    """
    originals = read(spark, sf_dir, "documents")
    return simhash.keep_one_per_group(
        docs, shingle_words=3, max_distance=2, originals=originals
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids; null and empty texts produce no tokens."""
    return tokenizer.encode(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results to Parquet on shared storage."""
    docs = read(spark, sf_dir, "documents")
    scratch = ScratchSpace()
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = scratch.replace(docs, stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
