"""Stable pseudonyms in place of client addresses, so that a log can be shared and still be analysed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Block size of SHA-256, and the bytes that a keyed hash (HMAC) mixes into its key.
BLOCK_BYTES = 64
INNER_PAD, OUTER_PAD = 0x36, 0x5C


def _keyed_hash(text: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA256 of ``text`` in hexadecimal digits, from the padded keys."""
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def pseudonymise(fields: DataFrame, key: bytes) -> DataFrame:
    """``fields`` with every address in ``client_ip`` and ``trailer`` replaced by its pseudonym.

    A pseudonym is the keyed hash of the exact text: equal addresses stay equal everywhere and in
    every run with the same ``key`` (16 to 64 bytes), and without it none can be worked out or tested.
    NULL, empty text and ``-`` stay. The key is read from a one-row table while the query runs, so no
    plan, explanation or event log shows it.
    """
    if not 16 <= len(key) <= BLOCK_BYTES:
        raise ValueError("the key must have 16 to 64 bytes")
    block = key.ljust(BLOCK_BYTES, b"\0")
    padded = [bytearray(b ^ pad for b in block) for pad in (INNER_PAD, OUTER_PAD)]
    keys = fields.sparkSession.createDataFrame([tuple(padded)], "inner_key binary, outer_key binary")
    keyed = fields.select("*", keys.select(F.struct("inner_key", "outer_key")).scalar().alias("_keys"))

    def pseudonym(address: Column) -> Column:
        hashed = _keyed_hash(address, F.col("_keys.inner_key"), F.col("_keys.outer_key"))
        return F.when(address.isin("", "-"), address).otherwise(hashed)

    forwarded = F.array_join(F.transform(F.split("trailer", ", "), pseudonym), ", ")
    return keyed.withColumns({"client_ip": pseudonym(F.col("client_ip")), "trailer": forwarded}).select(*fields.columns)
