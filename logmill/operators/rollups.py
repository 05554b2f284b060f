"""Hourly rollups per client and across clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions import count_method, day_hour
from logmill.operators.ids import with_dense_ids
from logmill.schemas import ACROSS_DEVICE_COLUMNS, PER_DEVICE_COLUMNS

# Methods counted by the rollups, with their output columns; the match is exact.
COUNTED_METHODS = [("GET", "no_get"), ("POST", "no_post"), ("HEAD", "no_head")]


def timed_hours(curated: DataFrame) -> DataFrame:
    """Rows with a parsed time, tagged with their day_hour (MM/dd/yyyy HH)."""
    return (curated.where(F.col("datetime").isNotNull())
            .select(day_hour(F.col("datetime")).alias("day_hour"), "client_ip", "method"))


def per_device_counts(curated: DataFrame) -> DataFrame:
    """GET, POST and HEAD counts per (day_hour, client_ip), without ids.

    Every client with a timed row in the hour gets a row, zeros included; a
    NULL client forms its own group. Partial aggregation on the map side
    keeps a hot client from weighing on one reducer.
    """
    return (timed_hours(curated)
            .groupBy("day_hour", "client_ip")
            .agg(*[count_method(F.col("method"), m).alias(c) for m, c in COUNTED_METHODS]))


def agg_per_device(curated: DataFrame) -> DataFrame:
    """Per-device rollup numbered 0..n-1 by day_hour text, then client (NULL first)."""
    counts = per_device_counts(curated)
    ordered = with_dense_ids(counts, [F.col("day_hour").asc(), F.col("client_ip").asc_nulls_first()])
    return ordered.select(*PER_DEVICE_COLUMNS)


def across_device_counts(per_device: DataFrame) -> DataFrame:
    """Per hour: clients (per-device rows with a client) and summed counts, without ids."""
    return per_device.groupBy("day_hour").agg(
        F.count("client_ip").alias("no_of_clients"),
        *[F.sum(c).cast("long").alias(c) for _, c in COUNTED_METHODS],
    )


def agg_across_device(per_device: DataFrame) -> DataFrame:
    """Across-device rollup numbered 0..n-1 by day_hour text."""
    ordered = with_dense_ids(across_device_counts(per_device), [F.col("day_hour").asc()])
    return ordered.select(*ACROSS_DEVICE_COLUMNS)


def first_per_device(curated: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of ``agg_per_device``, without ordering and numbering the rest."""
    order = [F.col("day_hour").asc(), F.col("client_ip").asc_nulls_first()]
    first = per_device_counts(curated).orderBy(*order).limit(n)
    return with_dense_ids(first, order).select(*PER_DEVICE_COLUMNS)


def approx_clients_per_hour(curated: DataFrame, log_size: int = 14) -> DataFrame:
    """Exact requests and an estimated distinct-client count per hour.

    Sketches of 2^``log_size`` registers are merged across partitions, so an hour holding a third
    of all rows never has its clients gathered in one place. The same estimate serves small hours,
    where it is as good as exact.
    """
    sketch = F.hll_sketch_agg("client_ip", F.lit(log_size))
    return (timed_hours(curated).groupBy("day_hour")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("clients_est"))
            .orderBy("day_hour"))


# Status classes reported per hour, by the hundreds digit of the status code.
STATUS_CLASSES = [(2, "no_2xx"), (3, "no_3xx"), (4, "no_4xx"), (5, "no_5xx")]


def status_classes_per_hour(curated: DataFrame) -> DataFrame:
    """Per hour: timed requests and how many got a 2xx, 3xx, 4xx or 5xx status.

    ``no_other`` counts the rest: a missing status, 1xx, or a number outside
    100-599. The hour's counts add up to ``requests``. One partial
    aggregation, so a hot hour is summed on the map side first.
    """
    status = F.col("status_code")
    klass = F.when((status >= 100) & (status <= 599), F.floor(status / 100))
    timed = curated.where(F.col("datetime").isNotNull()).select(
        day_hour(F.col("datetime")).alias("day_hour"), klass.alias("_class"))
    known = F.col("_class").isin([k for k, _ in STATUS_CLASSES])
    return (timed.groupBy("day_hour")
            .agg(F.count(F.lit(1)).alias("requests"),
                 *[F.count_if(F.col("_class") == k).alias(name) for k, name in STATUS_CLASSES],
                 F.count_if(~F.coalesce(known, F.lit(False))).alias("no_other"))
            .orderBy("day_hour"))
