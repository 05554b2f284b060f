"""Stream de-duplication and hourly rollups kept current from a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions import count_method, day_hour, day_partition, parse_log_time, us_time
from logmill.operators.layers import clean_raw_values, normalise
from logmill.operators.rollups import COUNTED_METHODS, across_device_counts, timed_hours
from logmill.schemas import CLEANSED_COLUMNS, RAW_VALUE_COLUMNS
from logmill.session import use_streaming_defaults
from logmill.sinks.staging import StagingFolder
from logmill.sources.layers import read_or_empty
from logmill.streaming.ingest import state_partitions

PER_DEVICE_KEY = ["day_hour", "client_ip"]
PER_DEVICE_OUT = ["day_hour", "client_ip", "no_get", "no_post", "no_head"]
ACROSS_OUT = ["day_hour", "no_of_clients", "no_get", "no_post", "no_head"]


def deduplicated(raw: DataFrame) -> DataFrame:
    """Cleaned raw values, each distinct tuple once across the whole stream.

    The de-duplication state is kept in the checkpoint without a watermark,
    so a retry or a repeat arriving however late adds nothing.
    """
    return clean_raw_values(raw).dropDuplicates(RAW_VALUE_COLUMNS)


def cleansed_stream(raw: DataFrame) -> DataFrame:
    """The cleansed layer of a raw stream, without row ids."""
    return normalise(deduplicated(raw))


class StoredDeduplication:
    """foreachBatch handler that appends the cleansed rows which no earlier micro-batch had.

    Instead of a streaming state of every request ever seen, 32-byte digests of the stored requests lie
    in a table by day. A micro-batch drops its own repeats, then reads the digests of the days it has
    requests of. Memory doesn't grow with the stream, copies of one request collapse before any
    shuffle, and late repeats still find their day. Each batch owns a partition of the digests and a folder of the
    rows, so a repeat after a failure overwrites what it left.
    """

    def __init__(self, path: str, digests_path: str):
        self.path = path
        self.digests_path = digests_path
        self.staging = StagingFolder("stored-deduplication")

    def __call__(self, raw: DataFrame, batch_id: int) -> None:
        digest = F.unhex(F.sha2(F.to_json(F.struct(*RAW_VALUE_COLUMNS)), 256))
        rows = clean_raw_values(raw).distinct().select(
            "*", digest.alias("digest"), day_partition(us_time(F.col("datetime"))).alias("day"))
        rows = self.staging.stage(rows, "rows")
        days = [r.day for r in rows.select("day").distinct().collect()]
        stored = read_or_empty(raw.sparkSession, self.digests_path, "digest binary, day string, batch_id long")
        earlier = stored.where(F.col("day").isin(days) & (F.col("batch_id") != batch_id))
        new = self.staging.stage(rows.join(earlier, "digest", "left_anti"), "new")
        normalise(new).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        (new.select("digest", "day", F.lit(batch_id).alias("batch_id")).repartitionByRange("day", "digest")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id")
         .parquet(self.digests_path))


def run_cleansed(raw: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append new cleansed rows to ``path`` for all available input, then stop."""
    query = (raw.writeStream.foreachBatch(StoredDeduplication(path, f"{checkpoint}/digests"))
             .option("checkpointLocation", f"{checkpoint}/stream").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_or_empty(raw.sparkSession, path, cleansed_stream(raw).schema).select(*CLEANSED_COLUMNS[1:])


def per_device_stream(raw: DataFrame) -> DataFrame:
    """Running per-device counts of a raw stream (emit changed groups in update mode)."""
    return (timed_hours(cleansed_stream(raw))
            .groupBy(*PER_DEVICE_KEY)
            .agg(*[count_method(F.col("method"), m).alias(c) for m, c in COUNTED_METHODS]))


def day_of(hour_text: Column) -> Column:
    """The MM/dd/yyyy part of a day_hour: the partition of the rollup tables."""
    return F.substring(hour_text, 1, 10)


class RollupUpsert:
    """foreachBatch handler that upserts changed per-device rows and their hours.

    Both tables are Parquet folders partitioned by day. A micro-batch carries
    the full current counts of every changed (day_hour, client_ip); the
    handler rebuilds only the days it touches (stored rows of those days
    minus the changed keys, plus the changed rows), overwrites just those
    partitions (range-partitioned, so a busy day spans several files), and
    recomputes the across-device rows of the same days. Re-running a batch
    after a failure writes the same rows.
    """

    def __init__(self, per_device_path: str, across_path: str | None = None):
        self.per_device_path = per_device_path
        self.across_path = across_path
        self.staging = StagingFolder("rollup-upsert")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        # Staged first: the rows are used three times below, and the stateful plan should run once.
        changed = self.staging.stage(
            changed.select(*PER_DEVICE_OUT).withColumn("day", day_of(F.col("day_hour"))), "changed")
        days = changed.select("day").distinct()
        stored = read_or_empty(spark, self.per_device_path, changed.schema)
        kept = (stored.join(F.broadcast(days), "day", "left_semi")
                .join(changed.select(*PER_DEVICE_KEY).alias("c"),
                      (stored["day_hour"] == F.col("c.day_hour"))
                      & stored["client_ip"].eqNullSafe(F.col("c.client_ip")), "left_anti"))
        # Staged too: the write below replaces files that this plan reads,
        # so the lineage is cut first.
        # Range partitioning by (day, client) keeps the files per day few while
        # spreading a day that holds most of the rows over several tasks.
        merged = self.staging.stage(
            kept.select(*PER_DEVICE_OUT, "day").unionByName(changed)
            .repartitionByRange("day", "client_ip"), "merged")
        # Dynamic overwrite replaces only the days written here, whatever the session default.
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.per_device_path))
        if self.across_path:
            across = across_device_counts(merged).withColumn("day", day_of(F.col("day_hour")))
            (across.select(*ACROSS_OUT, "day").repartitionByRange("day", "day_hour")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day").parquet(self.across_path))


def run_rollups(raw: DataFrame, per_device_path: str, checkpoint: str,
                across_path: str | None = None,
                partitions: int | None = None) -> None:
    """Keep the rollup tables current for all available input, then stop."""
    use_streaming_defaults(raw.sparkSession)
    with state_partitions(raw.sparkSession, partitions):
        query = (per_device_stream(raw).writeStream.outputMode("update")
                 .foreachBatch(RollupUpsert(per_device_path, across_path))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def read_rollup(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A rollup table written by ``RollupUpsert`` (without its day partition column)."""
    return spark.read.parquet(path).select(*columns)


def event_time(raw_datetime: Column) -> Column:
    """Log wall-clock time read as UTC, as a TIMESTAMP for watermarks and windows."""
    text = raw_datetime
    return F.when(parse_log_time(text).isNotNull(), F.try_make_timestamp(
        F.substring(text, 8, 4).cast("int"), F.month(parse_log_time(text)),
        F.substring(text, 1, 2).cast("int"), F.substring(text, 13, 2).cast("int"),
        F.substring(text, 16, 2).cast("int"), F.substring(text, 19, 2).cast("int"), F.lit("UTC")))


class WatermarkedSink:
    """foreachBatch handler for finished hours: per-client rows, then per-hour rows.

    In append mode a micro-batch holds every per-client row of the hours its
    watermark has just closed, so the per-hour rows of those hours follow
    from the batch alone. Each batch owns a partition of both tables, which a
    repeat after a failure overwrites.
    """

    def __init__(self, per_device_path: str, across_path: str):
        self.per_device_path = per_device_path
        self.across_path = across_path
        self.staging = StagingFolder("closed-hours")

    def __call__(self, closed: DataFrame, batch_id: int) -> None:
        rows = self.staging.stage(closed.select(*PER_DEVICE_OUT), "rows")
        rows.write.mode("overwrite").parquet(f"{self.per_device_path}/batch_id={batch_id}")
        (across_device_counts(rows).select(*ACROSS_OUT)
         .write.mode("overwrite").parquet(f"{self.across_path}/batch_id={batch_id}"))


def watermarked_stream(raw: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Per-client hourly counts in append mode: each hour once its watermark passes.

    Repeats are dropped within the watermark; rows older than the watermark
    when they arrive are dropped as too late.
    """
    cleaned = (clean_raw_values(raw)
               .withColumn("event_time", event_time(F.col("datetime")))
               .withColumn("day_hour", day_hour(us_time(F.col("datetime")))))
    timed = (cleaned.where(F.col("event_time").isNotNull())
             .withWatermark("event_time", delay)
             .dropDuplicatesWithinWatermark(RAW_VALUE_COLUMNS))
    # day_hour is fixed by the hour window (both come from the same wall-clock
    # hour), so grouping by it adds no groups and names the hour without a
    # time-zone conversion.
    return (timed.groupBy(F.window("event_time", "1 hour"), "day_hour", "client_ip")
            .agg(*[count_method(F.col("method"), m).alias(c) for m, c in COUNTED_METHODS]))


def run_watermarked(raw: DataFrame, per_device_path: str, across_path: str, checkpoint: str,
                    delay: str = "2 hours",
                    partitions: int | None = None) -> None:
    """Emit closed hours of all available input in append mode, then stop."""
    use_streaming_defaults(raw.sparkSession)
    with state_partitions(raw.sparkSession, partitions):
        query = (watermarked_stream(raw, delay).writeStream.outputMode("append")
                 .foreachBatch(WatermarkedSink(per_device_path, across_path))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
