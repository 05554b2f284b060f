"""Drill-down from the first rollup rows back to the requests behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_rows(per_device: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` per-device rows: those with row_id below n."""
    return per_device.where(F.col("row_id") < n)


def drilldown(detail: DataFrame, per_device: DataFrame, n: int = 10) -> DataFrame:
    """Every detail row whose client appears in the first ``n`` rollup rows.

    Each detail row stays once however many key rows name its client; NULL clients match nothing.
    The clients, at most ``n``, are named in a filter, which reaches the files of a stored table: row
    groups whose statistics or Bloom filter rule all of them out are not read.
    """
    keys = key_rows(per_device, n).where(F.col("client_ip").isNotNull()).select("client_ip").distinct().collect()
    return detail.where(F.col("client_ip").isin([r.client_ip for r in keys]))
