"""What the pages of a site get: daily traffic, broken links and an hourly forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions import clean_text, day_hour, request_target, status_as_int
from logmill.operators.visits import distinct_lines, timed_requests
from logmill.sinks.staging import stage

# Statuses of a page that is missing.
MISSING_PAGE = [404, 410]

# Days whose same clock hour is averaged for a forecast, and days forecast on either side of the last known one.
HISTORY_DAYS = 7
FORECAST_DAYS = 3


def page_traffic_per_day(curated: DataFrame) -> DataFrame:
    """Requests, distinct clients, failed requests and bytes of every page and day.

    A page is the request up to its first ``?``. Rows without a time or a request are left out.
    Requests are summed per client first, so the clients of a page that gets most of the traffic
    are counted exactly without being gathered in one place.
    """
    kilobytes = F.regexp_extract("size", r"^([0-9.]+) KB\z", 1).try_cast("decimal(38, 3)")
    rows = curated.where(F.col("datetime").isNotNull() & F.col("request").isNotNull()).select(
        F.substring_index("datetime", " ", 1).alias("day"), F.substring_index("request", "?", 1).alias("page"),
        "client_ip", F.col("status_code").between(400, 599).alias("failed"),
        F.coalesce((kilobytes * 1000).try_cast("bigint"), F.lit(0)).alias("bytes"))
    by_client = rows.groupBy("day", "page", "client_ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("errors"), F.sum("bytes").alias("bytes"))
    return by_client.groupBy("day", "page").agg(
        F.sum("requests").alias("requests"), F.count("client_ip").alias("clients"),
        F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes"))


def broken_links(fields: DataFrame) -> DataFrame:
    """Targets that are missing (404 or 410) and have not worked since, by the referrer that leads there.

    Only failures after the last working request (200 to 399) for the same target count. The log is
    read once: one sum leaves a row per client and second with failures, and a single row for all
    working requests of a target. That table is written, then joined with itself.
    """
    status = status_as_int(clean_text(F.col("status_code")))
    failed = status.isin(MISSING_PAGE)
    requests = timed_requests(distinct_lines(fields)).where(failed | status.between(200, 399)).select(
        F.nullif(request_target(F.col("request_line")), F.lit("")).alias("target"), failed.alias("failed"), "second",
        F.when(failed, F.nullif(F.col("referrer"), F.lit("-"))).alias("referrer"),
        F.when(failed, F.col("client_ip")).alias("client_ip"), F.when(failed, F.col("second")).alias("failed_second"))
    summed = stage(requests.where(F.col("target").isNotNull())
                   .groupBy("target", "failed", "referrer", "client_ip", "failed_second")
                   .agg(F.count(F.lit(1)).alias("requests"), F.max("second").alias("second")), "link-states")
    worked = summed.where(~F.col("failed")).select("target", F.col("second").alias("last_worked"))
    since = (summed.where("failed").join(worked, "target", "left")
             .where(F.col("last_worked").isNull() | (F.col("second") > F.col("last_worked"))))
    by_client = since.groupBy("target", "referrer", "client_ip").agg(
        F.sum("requests").alias("requests"), F.min("second").alias("first"), F.max("second").alias("last"))
    return by_client.groupBy("target", "referrer").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients"),
        F.timestamp_seconds(F.min("first")).alias("first_failed"),
        F.timestamp_seconds(F.max("last")).alias("last_failed"))


def _us_date(hour_text: str):
    """The date at the start of MM/dd/yyyy HH."""
    return F.make_date(F.substring(hour_text, 7, 4).cast("int"), F.substring(hour_text, 1, 2).cast("int"),
                       F.substring(hour_text, 4, 2).cast("int"))


def forecast_hourly_requests(curated: DataFrame) -> DataFrame:
    """Known and expected requests of the last three known days and the three after them.

    An hour is expected to be like the same clock hour of the seven days before: for the known
    days those before the first of them, for the coming ones the last seven known. Hours without
    requests count as 0. The first sum leaves one row per hour, written so that the log is read once.
    """
    hours = (curated.where(F.col("datetime").isNotNull()).groupBy(day_hour(F.col("datetime")).alias("hour_text"))
             .agg(F.count(F.lit(1)).alias("requests"))
             .select(_us_date("hour_text").alias("date"), F.substring("hour_text", 12, 2).cast("int").alias("hour"), "requests"))
    hours = stage(hours, "hourly-requests")
    last = hours.agg(F.max("date").alias("last")).where(F.col("last").isNotNull())
    grid = last.select("last", F.explode(F.sequence(F.lit(1 - FORECAST_DAYS), F.lit(FORECAST_DAYS))).alias("ahead"))
    grid = grid.select("last", "ahead", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    grid = grid.select("ahead", "hour", F.date_add("last", F.col("ahead")).alias("date"),
                       F.date_add("last", F.when(F.col("ahead") > 0, 0).otherwise(-FORECAST_DAYS)).alias("learned_to"))
    past = hours.select(F.col("date").alias("past_date"), "hour", F.col("requests").alias("past_requests"))
    learned = (grid.join(past, "hour", "left")
               .groupBy("date", "hour", "ahead")
               .agg(F.sum(F.when((F.col("past_date") <= F.col("learned_to"))
                                 & (F.col("past_date") > F.date_sub("learned_to", HISTORY_DAYS)),
                                 F.col("past_requests"))).alias("past")))
    known = learned.join(hours, ["date", "hour"], "left")
    text = F.concat_ws("/", F.lpad(F.month("date").cast("string"), 2, "0"),
                       F.lpad(F.dayofmonth("date").cast("string"), 2, "0"), F.lpad(F.year("date").cast("string"), 4, "0"))
    return known.select(
        F.concat(text, F.lit(" "), F.lpad(F.col("hour").cast("string"), 2, "0")).alias("day_hour"),
        F.when(F.col("ahead") <= 0, F.coalesce("requests", F.lit(0))).alias("requests"),
        (F.coalesce("past", F.lit(0)) / HISTORY_DAYS).cast("double").alias("forecast")).orderBy("date", "hour")
