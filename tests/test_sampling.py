"""Exact samples by hash against a sort."""

import pytest
from pyspark.sql import functions as F

from logmill.operators import sampling
from logmill.operators.sampling import lowest_by_hash


@pytest.mark.parametrize("n", [0, 1, 499, 2000, 4000, 5000])
def test_lowest_by_hash(spark, monkeypatch, n):
    monkeypatch.setattr(sampling, "SORTED_ROWS", 3)
    # Half of the hashes lie close together, and some are equal.
    hashed = F.when(F.col("id") % 2 == 0, F.xxhash64("id")).otherwise(F.floor(F.col("id") / 5) - 300)
    rows = spark.range(4000).select(F.col("id").alias("line"), hashed.alias("h"))
    expected = sorted((r.h, r.line) for r in rows.collect())[:n]
    assert sorted((r.h, r.line) for r in lowest_by_hash(rows, n, "h", "line").collect()) == expected
