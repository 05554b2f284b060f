"""Intermediate tables in the shared folder, to compute a frame once and cut its lineage."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from logmill.session import run_folder


# Parquet options for tables whose values take many KB each. A writer looks at the size of its page only every
# 100 rows or more, and readers take a page, and the values of a whole row group, into memory at once.
LARGE_VALUES = {"parquet.page.size.row.check.min": "1", "parquet.block.size": str(2 ** 24)}


def bloom_filters(columns: Sequence[str]) -> dict[str, str]:
    """Parquet options that let readers who look for values of ``columns`` skip row groups without them."""
    return {f"parquet.bloom.filter.enabled#{column}": "true" for column in columns}


def stage(df: DataFrame, label: str, path: str | None = None, looked_up: Sequence[str] = (),
          large_values: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    By default the table goes to a new folder under the session's shared
    root. A ``path`` is overwritten instead, for callers that stage again
    and again (one micro-batch after another) and need only the latest.
    Everything downstream reads the written files: the frame is computed
    once, a lost executor only re-reads files, and a later write may replace
    files that the input of ``df`` came from. With ``large_values`` pages and row
    groups stay small however much a single row holds.
    """
    spark = df.sparkSession
    if path is None:
        path = os.path.join(run_folder(spark, label), "data")
    df.write.mode("overwrite").options(**bloom_filters(looked_up), **(LARGE_VALUES if large_values else {})).parquet(path)
    return spark.read.parquet(path)


def stage_portions(spark: SparkSession, portions: int, make: Callable[[int], DataFrame], label: str,
                   large_values: bool = False) -> DataFrame:
    """Stage ``make(0)``, ``make(1)``, ... one after the other and read them as one table.

    Spark removes the shuffle files of each portion as soon as it is written. Otherwise they stay until the
    driver happens to collect its garbage, and those of a large table take far more room than the table.
    """
    folder, removal = run_folder(spark, label), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(removal)
    spark.conf.set(removal, "true")
    try:
        paths = [os.path.join(folder, f"data-{i}") for i in range(portions)]
        for i, path in enumerate(paths):
            stage(make(i), label, path, large_values=large_values)
    finally:
        spark.conf.set(removal, before)
    return spark.read.parquet(*paths)


class StagingFolder:
    """One staging folder per streaming query, created on first use and then reused."""

    def __init__(self, label: str):
        self.label = label
        self.root: str | None = None

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        if self.root is None:
            self.root = run_folder(df.sparkSession, self.label)
        return stage(df, self.label, os.path.join(self.root, name))
