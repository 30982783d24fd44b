"""String expressions for normalizing manually entered labels and computing HMACs."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block size of SHA-256 and the two pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(label)), F.lit(""))


def normalize_enum(col_name: str, allowed: Sequence[str]) -> Column:
    """Return the normalized value if it is in ``allowed``, otherwise null."""
    normalized = F.lower(F.trim(col_name))
    # Try an exact match first: lowercasing is slow, and most values do not need it.
    return F.when(F.col(col_name).isin(*allowed), F.col(col_name)).when(
        normalized.isin(*allowed), normalized
    )


def derive_hmac_keys(secret: str) -> tuple[bytes, bytes]:
    """Derive the inner and outer keys for :func:`hmac_sha256` from a secret."""
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")
    return bytes(b ^ _INNER_PAD for b in key), bytes(b ^ _OUTER_PAD for b in key)


def hmac_sha256(message: Column, inner_key: Column, outer_key: Column) -> Column:
    """Return the HMAC-SHA-256 of a string as a 64-character hex digest."""
    inner_hash = F.sha2(F.concat(inner_key, message.cast("binary")), 256)
    return F.sha2(F.concat(outer_key, F.unhex(inner_hash)), 256)
