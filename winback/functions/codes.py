"""Deterministic identifiers: voucher codes and surrogate keys.

Both come from SHA-256 of a secret or a kind tag plus the cart id and an
attempt number, so a retried run reproduces them exactly, no coordinator hands
out sequence numbers, and every executor computes them locally.  Collisions
are resolved by the callers, which bump the attempt of colliding rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_LENGTH = 10


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", *[p.cast("string") for p in parts]), 256)


def voucher_code(id_cart: Column, attempt: Column, secret: str, prefix: str) -> Column:
    """``prefix`` plus 10 characters of 0-9A-Z.

    The first 15 hex digits of the digest (60 bits) are written in base 36;
    left-padding with zeros and keeping the last 10 characters gives about
    3.7e15 distinct codes.
    """
    b36 = F.upper(F.conv(F.substring(_digest(F.lit(secret), id_cart, attempt), 1, 15), 16, 36))
    padded = F.concat(F.lit("0" * CODE_LENGTH), b36)
    return F.concat(F.lit(prefix), F.substring(padded, -CODE_LENGTH, CODE_LENGTH))


def surrogate_id(kind: str, *keys: Column) -> Column:
    """A positive 60-bit id from ``kind`` and ``keys``; 0 is never produced."""
    digest = _digest(F.lit(kind), *keys)
    return (F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") + F.lit(1)).cast("long")
