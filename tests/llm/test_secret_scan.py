"""Reference regexes for known secret formats, and Markov model tests on unseen strings."""

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pyspark.ml.feature
import pytest
from pyspark.sql import DataFrame, functions

from cellwake.llm import queries, randomness
from tests.llm import corpus

KEYWORDS = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = rf"""(?ai)({KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_known_secret_spans(text):
    spans = [
        (match.start(), rule_idx, kind, match.end())
        for rule_idx, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark, tables):
    return randomness.fit(
        randomness.generate_labelled_samples(queries.read(spark, tables, "documents"))
    )


def test_unseen_keys_score_high_and_real_identifiers_low(model):
    rng, digits = random.Random(13), string.digits
    for alphabet in (
        string.ascii_letters + digits,
        string.ascii_lowercase + digits,
        "ABCDEF" + digits,
    ):
        keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(500)]
        assert np.mean(model.score(pa.array(keys)) >= 16) > 0.97
    names = [
        name
        for source in (functions, DataFrame, pyspark.ml.feature, pa)
        for name in dir(source)
    ]
    names = [name for name in names if len(name) >= 16]
    assert len(names) > 100
    assert np.mean(model.score(pa.array(names)) >= 16) < 0.01


def reference_log_probability(token, samples):
    """Return a token's log2 probability under an interpolated Markov model fit on ``samples``."""
    classes = ["^", "aeiouy", "bcdfghjklmnpqrstvwxz", string.digits, "+/_-"]
    classes += [classes[1].upper(), classes[2].upper()]
    char_to_class = {char: chars for chars in classes for char in chars}
    alphabet_size = len("".join(classes))

    def trigrams(text):
        return [f"^^{text}"[i : i + 3] for i in range(len(text))]

    def estimate_probability(gram, key_fn, prior, prior_weight):
        observed = [key_fn(other) for sample in samples for other in trigrams(sample)]
        n_context = sum(other[:-1] == key_fn(gram)[:-1] for other in observed)
        return (observed.count(key_fn(gram)) + prior_weight * prior) / (
            n_context + prior_weight
        )

    log_prob = 0.0
    for gram in trigrams(token):
        class_size = len(char_to_class[gram[2]])
        p_bigram = estimate_probability(
            gram, lambda g: g[1:], 1 / alphabet_size, alphabet_size
        )
        p_trigram = estimate_probability(gram, str, p_bigram, alphabet_size)
        p_class = estimate_probability(
            gram, lambda g: [*map(char_to_class.get, g)], class_size / alphabet_size, 7
        )
        log_prob += np.log2(
            0.4 * p_trigram + 0.3 * p_bigram + 0.3 * p_class / class_size
        )
    return log_prob


def test_markov_scores_match_reference(spark):
    # These random-looking strings are synthetic test data.
    random_tokens = ["x9Qz7+Kp", "Zq8/x9Qw", "77kQ-zx"]
    identifiers = ["getUser", "user_name", "setName2"]
    samples = [(token, token in random_tokens) for token in random_tokens + identifiers]
    model = randomness.fit(
        corpus.table(spark, samples, "token string, is_random boolean")
    )
    tokens = ["userName", "x9Qk7", "e", "AEI_0"]
    expected = [
        reference_log_probability(token, random_tokens)
        - reference_log_probability(token, identifiers)
        for token in tokens
    ]
    np.testing.assert_allclose(model.score(pa.array(tokens)), expected, atol=1e-4)
