"""What single clients do over time: visits and bursts of requests.

Instants are whole seconds, so a client has at most 86,400 distinct ones per day however often
it asks. Requests are counted per client and second first, with partial sums before the shuffle,
and every window below covers one client and one day: a client that sends a third of all requests
fills no task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions import request_target, utc_seconds
from logmill.schemas import LOG_FIELDS

DAY_SECONDS = 86_400

# Silence after which a client's next request starts a new visit.
VISIT_GAP_SECONDS = 30 * 60

# Length of the stretch of time in which a burst is counted.
BURST_SECONDS = 60


def distinct_lines(fields: DataFrame) -> DataFrame:
    """The eleven parsed fields, rows that are equal in all of them once."""
    return fields.select(*LOG_FIELDS).distinct()


def timed_requests(fields: DataFrame) -> DataFrame:
    """``fields`` with ``second``, the Unix time of each request.

    Rows without a client, a valid time or a valid offset are left out.
    """
    # Expanded by a generator, below which the filter can't be pushed: it would parse every time again.
    second = F.struct(utc_seconds(F.col("time_token"), F.col("offset_token")).alias("second"))
    timed = fields.drop("second").select("*", F.inline(F.array(second)))
    return timed.where(F.col("client_ip").isNotNull() & F.col("second").isNotNull())


def _visit_numbers(requests: DataFrame, within: list[str], start: str, end: str, gap: int) -> DataFrame:
    """``requests`` with ``visit``: a number that rises by one after each silence of over ``gap`` seconds."""
    in_time = Window.partitionBy(*within).orderBy(start)
    silence = F.col(start) - F.lag(end).over(in_time)
    marked = requests.withColumn("starts", F.coalesce(silence > gap, F.lit(True)).cast("int"))
    return marked.withColumn("visit", F.sum("starts").over(in_time)).drop("starts")


def _joined(visits: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
    """One row per visit from its parts, each with its first and last second and targets."""
    return visits.groupBy(*keys, "visit").agg(
        F.min(first).alias("first_second"), F.max(last).alias("last_second"),
        F.sum("requests").alias("requests"),
        F.min_by("entry_target", first).alias("entry_target"),
        F.max_by("exit_target", last).alias("exit_target")).drop("visit")


def client_visits(fields: DataFrame, gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of every client: requests at most ``gap`` seconds after the one before.

    Equal lines count once. ``entry_target`` and ``exit_target`` are the targets asked for at the
    first and last instant, the smallest one where there are several, NULL where there is none.
    Visits are built within each day, then those that go on over midnight are joined.
    """
    target = F.nullif(request_target(F.col("request_line")), F.lit(""))
    seconds = (timed_requests(distinct_lines(fields)).groupBy("client_ip", "second")
               .agg(F.count(F.lit(1)).alias("requests"), F.min(target).alias("entry_target"))
               .withColumn("exit_target", F.col("entry_target"))
               .withColumn("day", F.floor(F.col("second") / DAY_SECONDS)))
    client_day = ["client_ip", "day"]
    parts = _joined(_visit_numbers(seconds, client_day, "second", "second", gap), client_day, "second", "second")
    whole = _joined(_visit_numbers(parts, ["client_ip"], "first_second", "last_second", gap),
                    ["client_ip"], "first_second", "last_second")
    return whole.select("client_ip", F.timestamp_seconds("first_second").alias("visit_start"),
                        F.timestamp_seconds("last_second").alias("visit_end"),
                        "requests", "entry_target", "exit_target")


def _earliest_peak(requests: Column, second: Column) -> Column:
    """Struct that is largest for the most requests and, among equals, the earliest second."""
    return F.struct(requests.alias("requests"), (-second).alias("before"))


def client_bursts(fields: DataFrame, length: int = BURST_SECONDS) -> DataFrame:
    """Each client's requests and the most of them within any ``length`` consecutive seconds.

    Repeated lines count, since a flood of equal requests is a burst too. ``peak_start`` is the
    earliest request from which such a busiest stretch runs. The first seconds of a day are also
    given to the day before, so that stretches over midnight are whole.
    """
    seconds = timed_requests(fields).groupBy("client_ip", "second").agg(F.count(F.lit(1)).alias("requests"))
    day = F.floor(F.col("second") / DAY_SECONDS)
    day_before = F.floor((F.col("second") - (length - 1)) / DAY_SECONDS)
    copies = seconds.select("*", day.alias("own_day"), F.explode(F.array_distinct(F.array(day, day_before))).alias("day"))
    stretch = Window.partitionBy("client_ip", "day").orderBy("second").rangeBetween(0, length - 1)
    counted = (copies.withColumn("in_stretch", F.sum("requests").over(stretch))
               .where(F.col("day") == F.col("own_day")))
    peaks = counted.groupBy("client_ip").agg(
        F.sum("requests").alias("requests"),
        F.max(_earliest_peak(F.col("in_stretch"), F.col("second"))).alias("peak"))
    return peaks.select("client_ip", "requests", F.col("peak.requests").alias("peak_requests"),
                        F.timestamp_seconds(-F.col("peak.before")).alias("peak_start"))
