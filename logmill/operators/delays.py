"""How long log lines take to reach the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions import parse_log_fields, utc_hour, utc_seconds
from logmill.sources.logs import message_line

# Reported delays: the share of an hour's timed messages, in percent, that don't exceed them.
DELAY_PERCENTILES = [(50, "median_delay"), (95, "p95_delay"), (99, "p99_delay")]


def topic_delays(messages: DataFrame) -> DataFrame:
    """``arrival_hour`` and ``delay`` of every message, NULL where its line has no valid time.

    The delay is the time from the request to its arrival in the topic, in whole seconds
    rounded down; it is negative if the server's clock ran ahead.
    """
    parsed = messages.select("timestamp", F.inline_outer(F.array(parse_log_fields(message_line(F.col("value"))))))
    arrival = F.unix_seconds("timestamp")
    return parsed.select(F.floor(arrival / 3600).alias("hour"),
                         (arrival - utc_seconds(F.col("time_token"), F.col("offset_token"))).alias("delay"))


def topic_delay_report(messages: DataFrame) -> DataFrame:
    """Messages per arrival hour and exact percentiles of their delays.

    Messages are counted per hour and delay before the shuffle. An hour then has at most one row
    per distinct delay, and the running sum of those counts gives every percentile.
    """
    counts = topic_delays(messages).groupBy("hour", "delay").agg(F.count(F.lit(1)).alias("messages"))
    hour = Window.partitionBy("hour")
    timed = F.when(F.col("delay").isNotNull(), F.col("messages"))
    ranked = counts.select("*", F.sum(timed).over(hour).alias("timed"),
                           F.sum(timed).over(hour.orderBy(F.col("delay").asc_nulls_first())).alias("up_to"))
    return ranked.groupBy("hour").agg(
        F.sum("messages").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("delay").isNull(), F.col("messages"))), F.lit(0)).alias("untimed"),
        *[F.min(F.when(F.col("up_to") * 100 >= F.col("timed") * share, F.col("delay"))).alias(name)
          for share, name in DELAY_PERCENTILES],
        F.max("delay").alias("max_delay"),
    ).select(utc_hour(F.col("hour") * 3600).alias("arrival_hour"), "messages", "untimed",
             *[name for _, name in DELAY_PERCENTILES], "max_delay")
