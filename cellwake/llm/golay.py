"""Fuzzy hashing with the perfect binary Golay code (Berkovich and El-Qawasmeh 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. A word's *indices*
identify the codewords that it and its 23 neighbours decode to: six if it is at distance 3 from its
own codeword, otherwise one. Two words within distance 2 share a neighbour, and therefore share an
index.
"""

from __future__ import annotations

import json
from functools import cache
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_int_syndrome(word: int) -> int:
    while word >> _CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << (
            word.bit_length() - _GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


@cache
def _build_correction_table() -> list[list[int]]:
    """Map each syndrome to the XOR masks that turn a word's top 12 bits into its indices."""
    bits = [1 << pos for pos in range(WORD_BITS)]
    errors = (
        sum(flipped) for weight in range(4) for flipped in combinations(bits, weight)
    )
    error_by_syndrome = {_compute_int_syndrome(error): error for error in errors}
    syndrome_by_flip = {flip: _compute_int_syndrome(flip) for flip in [0, *bits]}
    return [
        sorted(
            {
                (flip ^ error_by_syndrome[syndrome ^ delta]) >> _CHECK_BITS
                for flip, delta in syndrome_by_flip.items()
            }
        )
        for syndrome in range(1 << _CHECK_BITS)
    ]


def compute_syndrome(word_col: str) -> Column:
    """Return the 11 parity checks of the 23-bit column ``word_col``, packed into an integer."""
    terms = []
    for check in range(_CHECK_BITS):
        mask = sum(
            (_compute_int_syndrome(1 << pos) >> check & 1) << pos
            for pos in range(WORD_BITS)
        )
        terms.append(f"shiftleft(bit_count({word_col} & {mask}) & 1, {check})")
    return F.expr(" + ".join(terms))


def explode_indices(df: DataFrame, word_col: str) -> DataFrame:
    """Explode each row into one row per Golay ``index`` of its 23-bit column ``word_col``."""
    correction_table = F.from_json(
        F.lit(json.dumps(_build_correction_table())), "array<array<int>>"
    )
    exploded = df.withColumn(
        "index", F.explode_outer(correction_table[compute_syndrome(word_col)])
    )
    return exploded.withColumn(
        "index", F.expr(f"shiftright({word_col}, {_CHECK_BITS}) ^ index")
    )
