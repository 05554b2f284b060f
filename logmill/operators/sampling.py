"""Exact samples of large tables without sorting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hash bits by which rows are counted at a time: at most 4,096 counts reach the driver.
BUCKET_BITS = 12

# A bucket of so many rows is small enough to be sorted.
SORTED_ROWS = 100_000


def lowest_by_hash(rows: DataFrame, n: int, hash_col: str, tie_col: str) -> DataFrame:
    """The ``n`` rows with the lowest values of ``hash_col`` (a long), ties in order of ``tie_col``; all if there are fewer.

    Rows are counted by the first bits of their hash. All buckets below the n-th row are taken whole
    by a filter; only the bucket that holds it is looked into further, by the next bits, until it is
    small. ``rows`` is read once per step, mostly two or three times, so it should be a stored table.
    """
    inside, missing = rows, n
    for bits in range(BUCKET_BITS, 64, BUCKET_BITS):
        bucket = F.shiftright(hash_col, 64 - bits)
        counts = inside.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows")).orderBy("bucket").collect()
        for count in counts:
            if count.rows > missing:
                break
            missing -= count.rows
        else:
            return rows
        inside = rows.where(bucket == count.bucket)
        if count.rows <= SORTED_ROWS or not missing:
            break
    below = rows.where(F.col(hash_col) < F.lit(count.bucket << (64 - bits)))
    return below.unionByName(inside.orderBy(hash_col, tie_col).limit(missing)) if missing else below
