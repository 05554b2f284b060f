"""Row ids: dense 0..n-1 numbering without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.sinks.staging import stage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_unique_ids(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Prepend a unique, not dense, id without any shuffle."""
    return df.select(F.monotonically_increasing_id().alias(id_col), *df.columns)


def with_dense_ids(df: DataFrame, order_by: Sequence[Column | str] | None = None,
                   id_col: str = "row_id") -> DataFrame:
    """Prepend ids 0..n-1.

    With ``order_by`` the ids follow that order: a range-partitioned global
    sort (sampled bounds, so a hot key is spread over many tasks) followed by
    a position within each partition. Without it the order is open and
    nothing is sorted.

    The tagged rows are written once as a table in the shared folder. The
    per-partition row counts (one row per partition, reading one column) and
    the final ids both read that table, so the input is computed once and a
    recomputed task can never shift an id. The running sum of the
    counts gives each partition's first id; that table is broadcast, and its
    size is bounded by the number of partitions, not by the data.
    """
    cols = df.columns
    ordered = df.orderBy(*order_by) if order_by else df
    mid = F.monotonically_increasing_id()
    tagged = ordered.select(
        F.shiftright(mid, _POSITION_BITS).alias("_part"),
        mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
        *cols,
    )
    tagged = stage(tagged, "row-ids")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_first"),
    )
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.select((F.col("_first") + F.col("_pos")).alias(id_col), *cols)
