"""Distinguish random strings from ordinary identifiers with two character-level Markov models.

Both models predict a character from the previous two and are trained on trigram counts from
labelled samples. A string's score is its log-likelihood ratio in bits: positive if it looks random.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.llm import frames
from cellwake.llm.kernels import arrays, strings

# The model alphabet, by character class. Code 0 marks the start of a token and any other byte.
_CHAR_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "+/_-",
)
_BYTE_TO_CODE = np.array(
    ["".join(_CHAR_CLASSES).find(chr(byte)) + 1 for byte in range(256)], np.int32
)
_CODE_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES) + 1), [1, *map(len, _CHAR_CLASSES)]
)
_N_CODES = len(_CODE_TO_CLASS)
# Weights of the character trigram, character bigram and character-class trigram estimates.
_INTERPOLATION_WEIGHTS = (0.4, 0.3, 0.3)

# Common programming words that a prose corpus may lack, also used to generate identifiers.
_PROGRAMMING_WORDS = """
    get set add remove update create delete find load save read write open close start stop build
    parse format convert check validate handle process execute apply make copy move join split sort
    user account name value key index count size length type class object string number array list
    map table column row field file path folder buffer stream block queue stack cache query request
    response client server service manager factory provider controller context config default max
    min next previous public private static abstract exception error warning message event callback
    window view image color width height layout button input output source target network package
    module version system runtime thread worker job task token session json xml http url api sql
""".split()

_IDENTIFIER_STYLES = (
    "concat(words[0], replace(initcap(array_join(slice(words, 2, 2), ' ')), ' '))",
    "replace(initcap(array_join(words, ' ')), ' ')",
    "array_join(words, '')",
    "upper(array_join(words, ''))",
    "array_join(words, '_')",
    "upper(array_join(words, '_'))",
    "array_join(words, '-')",
    "array_join(words, '/')",
    "concat(replace(initcap(array_join(words, ' ')), ' '), pmod(hash(words), 3000))",
    "concat_ws('_', words[0], string(pmod(hash(words), 3000)), slice(words, 2, 2))",
    "concat_ws('-', words[0], string(date_from_unix_date(pmod(hash(words), 25000))), words[1])",
)
_ENCODINGS = (
    "lower(hex(noise))",
    "hex(noise)",
    "base64(noise)",
    "translate(base64(noise), '+/', '-_')",
    "translate(base64(noise), '+/', '')",
    "lower(translate(base64(noise), '+/', ''))",
    "upper(translate(base64(noise), '+/', ''))",
)


@dataclass(frozen=True)
class RandomnessModel:
    """Lookup table of log2(P(random) / P(ordinary)) for each character given the previous two."""

    log_ratios: np.ndarray

    def score(self, tokens: pa.Array) -> np.ndarray:
        """Return the log-likelihood ratio of each token."""
        trigram_ids, bounds = _encode_trigrams(tokens)
        return arrays.row_sums(self.log_ratios[trigram_ids], bounds)


def _encode_trigrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = strings.to_byte_buffer(tokens)
    codes = _BYTE_TO_CODE[data]
    positions = np.arange(len(data)) - bounds[arrays.bounds_to_row_indices(bounds)]
    context = np.roll(codes, 2) * (positions >= 2) * _N_CODES + np.roll(codes, 1) * (
        positions >= 1
    )
    return context * _N_CODES + codes, bounds


def fit(samples: DataFrame) -> RandomnessModel:
    """Train on all rows of ``samples(token, is_random)``, ignoring rows that contain a null.

    Trigram counts are aggregated in Spark, so the collected result is bounded by the alphabet size.
    With no samples, every score is 0.
    """

    def count_trigrams(chunk: pa.RecordBatch) -> frames.Columns:
        trigram_ids, bounds = _encode_trigrams(chunk["token"])
        labels = chunk["is_random"].to_numpy()[arrays.bounds_to_row_indices(bounds)]
        trigram_ids, counts = np.unique(
            labels * _N_CODES**3 + trigram_ids, return_counts=True
        )
        return {"cell": trigram_ids, "n": counts}

    label = F.col("is_random").cast("boolean").cast("long")
    valid_samples = samples.select(frames.sanitize_utf8("token"), label).dropna()
    partial_counts = frames.map_chunks(
        valid_samples, count_trigrams, "cell long, n long", sized_by="token"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, _N_CODES, _N_CODES, _N_CODES))
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    ordinary_probs, random_probs = map(_estimate_transition_probs, counts)
    return RandomnessModel(
        np.log2(random_probs / ordinary_probs).astype(np.float32).ravel()
    )


def _estimate_transition_probs(counts: np.ndarray) -> np.ndarray:
    def smooth(
        observed: np.ndarray, prior: np.ndarray | float, weight: float
    ) -> np.ndarray:
        return (observed + weight * prior) / (
            observed.sum(axis=-1, keepdims=True) + weight
        )

    one_hot = np.eye(len(_CHAR_CLASSES) + 1)[_CODE_TO_CLASS]
    class_sizes = one_hot.sum(axis=0)
    class_counts = np.einsum(
        "abc,ai,bj,ck->ijk", counts, one_hot, one_hot, one_hot, optimize=True
    )
    char_probs_by_class = (
        smooth(class_counts, class_sizes / _N_CODES, len(class_sizes)) / class_sizes
    )
    class_probs = char_probs_by_class[
        np.ix_(_CODE_TO_CLASS, _CODE_TO_CLASS, _CODE_TO_CLASS)
    ]
    bigram_probs = smooth(counts.sum(axis=0), 1 / _N_CODES, _N_CODES)
    trigram_probs = smooth(counts, bigram_probs, _N_CODES)
    return sum(
        w * p
        for w, p in zip(
            _INTERPOLATION_WEIGHTS, (trigram_probs, bigram_probs, class_probs)
        )
    )


def generate_labelled_samples(
    docs: DataFrame, sample_bytes: int = 2_000_000
) -> DataFrame:
    """Generate synthetic ``token, is_random`` training samples for an unlabelled corpus.

    Ordinary samples join three corpus words or programming words in common identifier styles.
    Random samples are digests in common key encodings. The source documents are sampled by hash,
    and ``sample_bytes`` bounds their expected total size.
    """
    texts = frames.select_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    sampled_docs = texts.where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(total_bytes)) < sample_bytes
    )
    word_pattern = r"(?<![A-Za-z0-9+/=])[A-Za-z][a-z]{0,19}(?![A-Za-z0-9+/=])"
    corpus_triples = (
        sampled_docs.select(
            F.regexp_extract_all("text", F.lit(word_pattern), 0).alias("all_words")
        )
        .selectExpr("all_words", "explode(sequence(0, size(all_words), 3)) AS place")
        .selectExpr(
            "transform(slice(all_words, place + 1, 3), word -> lower(word)) AS words"
        )
        .where("size(words) = 3")
    )
    vocab = F.split(F.lit(" ".join(_PROGRAMMING_WORDS)), " ")
    sampled_words = [
        vocab[F.pmod(F.hash("id", F.lit(i)), F.lit(len(_PROGRAMMING_WORDS)))]
        for i in range(3)
    ]
    programming_triples = docs.sparkSession.range(0, 30_000, 1, 1).select(
        F.array(*sampled_words).alias("words")
    )

    def choose_by_hash(choices: tuple[str, ...]) -> str:
        return (
            f"elt(int(pmod(xxhash64(words), {len(choices)})) + 1, {', '.join(choices)})"
        )

    noise = F.expr("substr(unhex(sha2(array_join(words, ' '), 256)), 1, 24)")
    samples_expr = f"stack(2, {choose_by_hash(_IDENTIFIER_STYLES)}, false, {choose_by_hash(_ENCODINGS)}, true) AS (token, is_random)"
    return (
        corpus_triples.union(programming_triples)
        .withColumn("noise", noise)
        .selectExpr(samples_expr)
    )
