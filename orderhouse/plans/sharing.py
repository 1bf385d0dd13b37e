"""Copies of the warehouse for outside analysts, without people in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PEOPLE = ("customer_id", "rider_id")
PERSONAL = ("customer_name", "rider_name", "phone")
BLOCK = 64  # bytes that SHA-256 takes at a time


def pseudonym(value: Column, secret: str) -> Column:
    """A keyed hash (HMAC-SHA-256) of an id, NULL for NULL.  Equal ids have equal
    pseudonyms, and without the secret trying all ids tells nothing."""
    from hashlib import sha256

    key = secret.encode()
    key = (sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(outer, first), 256)


def pseudonymised(table: DataFrame, secret: str) -> DataFrame:
    """The table with pseudonyms as ids of people and without their names and phones."""
    kept = [c for c in table.columns if c not in PERSONAL]
    return table.select(*[pseudonym(F.col(c), secret).alias(c) if c in PEOPLE else F.col(c) for c in kept])
