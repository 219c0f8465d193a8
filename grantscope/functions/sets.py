"""Fingerprints for testing set equality between groups of rows without collecting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS_PER_WORD = 15


def set_fingerprint(col_name: str) -> Column:
    """Aggregate a group's values into an order-independent fingerprint. Values must be distinct.

    XORs 240 bits of each value's SHA-256 digest. XOR is commutative and associative, so large
    groups benefit from partial aggregation. The collision probability for two different sets is
    that of a 240-bit checksum.
    """
    digest = F.sha2(F.col(col_name).cast("string"), 256)
    starts = range(1, 4 * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD)
    words = (
        F.conv(F.substring(digest, start, _HEX_DIGITS_PER_WORD), 16, 10)
        for start in starts
    )
    return F.array(*(F.bit_xor(word.cast("long")) for word in words))
