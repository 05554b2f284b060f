"""Columns of the documents that are named like internal ones pass through unchanged."""

import pytest

from logmill.llm.mixing import mix_sources
from logmill.llm.near_dedup import drop_near_duplicates


@pytest.mark.parametrize("operator", [mix_sources, drop_near_duplicates])
def test_other_columns_stay(spark, operator):
    names = ["of", "copies", "below", "_row", "key", "hashed", "node", "first", "component", "fingerprint"]
    rows = [(i, f"word {i} " * (i + 3), "web" if i % 2 else None, *[f"{n}{i}" for n in names]) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    got = operator(docs).collect()
    assert got and all([r[n] for n in names] == [f"{n}{r.doc_id}" for n in names] for r in got)
