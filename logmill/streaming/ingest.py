"""Restartable streams that ship log lines and land them as raw rows."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logmill.operators.layers import raw_columns
from logmill.schemas import ACCESS_LOG_SCHEMA, TOPIC_SCHEMA
from logmill.session import use_streaming_defaults
from logmill.sinks.outputs import Topic
from logmill.sources.logs import decode_messages, scan_lines


def _stream_parquet(reader, spark: SparkSession, path: str) -> DataFrame:
    """Stream Parquet from a folder, or from one file through its folder and name."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        files = []  # an empty or new folder: the stream waits for files
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/")):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def topic_stream(spark: SparkSession, topic: Topic, files_per_trigger: int | None = None,
                 offsets_per_trigger: int | None = None) -> DataFrame:
    """Messages of ``topic`` from the earliest offset, as a stream."""
    if topic.bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", topic.bootstrap_servers)
                  .option("subscribe", topic.name)
                  .option("startingOffsets", "earliest")
                  .options(**topic.options))
        if offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _stream_parquet(reader, spark, topic.path)


def log_table_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stored log lines (file_name, line_no, line) as a stream, file by file."""
    reader = spark.readStream.schema(ACCESS_LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _stream_parquet(reader, spark, path)


def raw_from_messages(messages: DataFrame) -> DataFrame:
    """partition, offset and the raw columns of every non-blank message."""
    keep = ["partition", "offset"]
    return raw_columns(scan_lines(decode_messages(messages, keep=keep)), keep=keep)


def raw_from_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no and the raw columns of every non-blank stored line."""
    keep = ["file_name", "line_no"]
    return raw_columns(scan_lines(lines.select(*keep, "line")), keep=keep)


def lines_as_messages(lines: DataFrame) -> DataFrame:
    """Each line as one unkeyed message: the UTF-8 bytes, no newline added."""
    return lines.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col("line"), "UTF-8").alias("value"))


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start a stream with ``partitions`` shuffle (state) partitions, default one per core.

    A stateful stream fixes its state partitioning in the checkpoint when it
    first starts, and adaptive execution does not resize streaming shuffles,
    so the count is chosen here instead of inheriting a batch-sized default.
    The session setting is restored once the query has started.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def run_available(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                  partitions: int | None = None) -> None:
    """Append a stream to files at ``path``: all available input, then stop.

    The checkpoint records processed offsets or files and the file sink's
    log commits each micro-batch once, so a restart resumes after the last
    committed batch without repeats or losses. ``partitions`` sets the state
    partitions for good when the stream first starts: choose it for its final size.
    """
    use_streaming_defaults(stream.sparkSession)
    with state_partitions(stream.sparkSession, partitions):
        query = (stream.writeStream.format(fmt).option("path", path)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def read_landed(spark: SparkSession, stream: DataFrame, path: str) -> DataFrame:
    """What a stream appended to ``path``, typed by the stream's schema (empty if nothing yet)."""
    return spark.read.schema(stream.schema).parquet(path)


def land_topic(spark: SparkSession, topic: Topic, raw_path: str, checkpoint: str) -> DataFrame:
    """Land all available topic messages as raw rows under ``raw_path``."""
    stream = raw_from_messages(topic_stream(spark, topic))
    run_available(stream, raw_path, checkpoint)
    return read_landed(spark, stream, raw_path)


def land_log_files(spark: SparkSession, source: str, raw_path: str, checkpoint: str) -> DataFrame:
    """Land stored log lines as raw rows, file by file, under ``raw_path``."""
    stream = raw_from_lines(log_table_stream(spark, source))
    run_available(stream, raw_path, checkpoint)
    return read_landed(spark, stream, raw_path)


def ship_log_files(spark: SparkSession, source: str, topic: Topic, checkpoint: str) -> None:
    """Publish stored log lines to ``topic`` as files arrive (at least once per batch)."""
    messages = lines_as_messages(log_table_stream(spark, source))
    query = topic.publish_stream(messages, checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
