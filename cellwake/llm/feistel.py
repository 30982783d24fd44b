"""A keyed permutation of mixed-radix numbers, implemented with Spark SQL functions.

Uses an alternating Feistel network with digit-wise addition (Bellare, Rogaway and Spies 2010). The
two halves are the even and odd digit positions, and the round function is HMAC-SHA-256.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwake.functions.text import derive_hmac_keys, hmac_sha256

N_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return F.transform(F.array(value), body)[0]


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation keyed by ``secret``, or its inverse."""

    secret: str = field(repr=False)
    inverse: bool = False

    def __call__(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Permute an array with ``0 <= digits[i] < radices[i]``, independently for each tweak."""
        keys = [F.lit(key) for key in derive_hmac_keys(self.secret)]
        first_round, last_round, sign = (
            (N_ROUNDS, 1, -1) if self.inverse else (1, N_ROUNDS, 1)
        )

        def run_rounds(moduli: Column) -> Column:
            def apply_round(state: Column, round_no: Column) -> Column:
                fixed_half = F.filter(state, lambda _, pos: (pos + round_no) % 2 == 1)
                message = F.concat_ws(
                    "|",
                    tweak,
                    *(c.cast("string") for c in (moduli, round_no, fixed_half)),
                )

                def shift_digits(digest: Column) -> Column:
                    def shift_digit(digit: Column, pos: Column) -> Column:
                        hex_prefix = F.sha2(
                            F.concat(digest, pos.cast("string")), 256
                        ).substr(1, 15)
                        offset = sign * F.conv(hex_prefix, 16, 10).cast("long")
                        is_active = (pos + round_no) % 2 == 0
                        return F.when(
                            is_active, F.pmod(digit + offset, moduli[pos])
                        ).otherwise(digit)

                    return F.transform(state, shift_digit)

                return let(hmac_sha256(message, *keys), shift_digits)

            rounds = F.sequence(F.lit(first_round), F.lit(last_round))
            return F.aggregate(rounds, digits.cast("array<long>"), apply_round)

        return let(radices, run_rounds)
