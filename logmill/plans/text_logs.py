"""Plain-text log files as web servers write them: loaded at once, or landed while they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmill.operators.layers import raw_columns
from logmill.sources.logs import TEXT_LOG_OPTIONS, read_log_files, scan_lines, text_log_lines
from logmill.streaming.ingest import read_landed, run_available

# Age, against the newest file seen, from which a newly found file is taken for old and skipped. Servers
# may ship old files late and keep their times, so it is far above any delay.
MAX_FILE_AGE = "3650d"


def raw_rows(lines: DataFrame) -> DataFrame:
    """file_name and the raw columns of every non-blank line, repeats kept."""
    return raw_columns(scan_lines(lines), keep=["file_name"])


def load_text_logs(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of all text log files below the folder ``root``."""
    return raw_rows(read_log_files(spark, root))


def text_log_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of the text log files that appear below ``root``, as a stream; files appear whole."""
    reader = spark.readStream.options(**TEXT_LOG_OPTIONS).option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return raw_rows(text_log_lines(reader.text(root), root))


def land_text_logs(spark: SparkSession, root: str, raw_path: str, checkpoint: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Land the raw rows of all files not yet landed under ``raw_path``, then stop.

    The checkpoint remembers landed files, so that a later run goes on where this one stopped.
    """
    stream = text_log_stream(spark, root, files_per_trigger)
    run_available(stream, raw_path, checkpoint)
    return read_landed(spark, stream, raw_path)
