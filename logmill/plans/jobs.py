"""Ready-to-run jobs over a folder of log tables.

Each job takes a session and the folder holding the tables (``access_log``,
``log_topic``, ``seed_log``, ``raw_landing`` as Parquet) and returns the
job's result as a DataFrame. Files, catalog tables, warehouse copies,
topic folders and stream checkpoints go to a fresh folder under the shared
checkpoint root of the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators.amplify import (
    advance_seed_rows, amplify_lines, amplify_round, render, sample_with_duplicates,
)
from logmill.operators.layers import (
    cleansed_layer, cleansed_rows, curated_layer, fill_nulls, raw_columns, raw_layer,
)
from logmill.operators.rollups import (
    agg_across_device, agg_per_device, approx_clients_per_hour, first_per_device, per_device_counts,
    status_classes_per_hour,
)
from logmill.plans.batch import Publication, drilldown_report, run_batch_layers
from logmill.plans.mock import mock_load
from logmill.schemas import (
    ACROSS_DEVICE_TABLE, CLEANSED_COLUMNS, CLEANSED_TABLE, CURATED_TABLE, PER_DEVICE_TABLE,
    RAW_TABLE, RAW_VALUE_COLUMNS,
)
from logmill.session import run_folder
from logmill.sinks.outputs import Topic, Warehouse
from logmill.sinks.staging import stage
from logmill.sources.logs import read_access_log, read_topic, scan_access_log, scan_lines
from logmill.streaming.ingest import (
    land_log_files, land_topic, lines_as_messages, raw_from_messages, ship_log_files, topic_stream,
)
from logmill.streaming.rollups import (
    ACROSS_OUT, PER_DEVICE_OUT, read_rollup, run_cleansed, run_rollups, run_watermarked,
)

ACCESS_LOG = "access_log.parquet"
LOG_TOPIC = "log_topic.parquet"
SEED_LOG = "seed_log.parquet"
RAW_LANDING = "raw_landing.parquet"

# Defaults of the log-growth jobs: repeat percentage and hash seed.
DEFAULT_PCT = 15
DEFAULT_SEED = 7


def _table(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)


def _publication(spark: SparkSession, job: str) -> Publication:
    root = run_folder(spark, job)
    return Publication(csv_root=os.path.join(root, "csv"),
                       warehouse=Warehouse(root=os.path.join(root, "warehouse")))


def _copy(spark: SparkSession, out: Publication, table: str) -> DataFrame:
    """The job's own warehouse copy of a published table.

    Catalog tables of database ``log`` are shared by every run and may be
    overwritten by the next one; the copy in the job's folder stays as written.
    """
    return out.warehouse.read(spark, table)


def _raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_table(data_dir, RAW_LANDING))


def _seed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_lines(spark.read.parquet(_table(data_dir, SEED_LOG)).select("line_no", "line"))


def _curated_from_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = scan_access_log(spark, _table(data_dir, ACCESS_LOG))
    return curated_layer(cleansed_rows(raw_columns(fields)))


def scan_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored log lines as eleven positional text fields, one row per non-blank line."""
    return scan_access_log(spark, _table(data_dir, ACCESS_LOG))


def raw_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw layer of the access log, published to CSV, catalog and warehouse."""
    out = _publication(spark, "raw-layer")
    out.publish(raw_layer(scan_access_log(spark, _table(data_dir, ACCESS_LOG))), RAW_TABLE)
    return _copy(spark, out, RAW_TABLE)


def cleansed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed layer of the landed raw rows, published to CSV, catalog and warehouse."""
    out = _publication(spark, "cleansed-layer")
    out.publish(cleansed_layer(_raw_landing(spark, data_dir)), CLEANSED_TABLE)
    return _copy(spark, out, CLEANSED_TABLE)


def curated_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated layer of the landed raw rows, published to CSV, catalog and warehouse."""
    out = _publication(spark, "curated-layer")
    out.publish(curated_layer(cleansed_layer(_raw_landing(spark, data_dir))), CURATED_TABLE)
    return _copy(spark, out, CURATED_TABLE)


def fill_nulls_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display copy of the cleansed landed rows with NULL text shown as Nan; not saved."""
    return fill_nulls(cleansed_layer(_raw_landing(spark, data_dir)))


def agg_per_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-client method counts of the access log, published as one CSV file."""
    out = _publication(spark, "per-device")
    out.publish(agg_per_device(_curated_from_access_log(spark, data_dir)), PER_DEVICE_TABLE)
    return _copy(spark, out, PER_DEVICE_TABLE).orderBy("row_id")


def agg_across_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly client counts and method totals of the access log, published as one CSV file."""
    out = _publication(spark, "across-device")
    per_device = per_device_counts(_curated_from_access_log(spark, data_dir))
    out.publish(agg_across_device(per_device), ACROSS_DEVICE_TABLE)
    return _copy(spark, out, ACROSS_DEVICE_TABLE).orderBy("row_id")


def run_batch_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the five tables from the access log; one row count per table."""
    out = _publication(spark, "batch-layers")
    return run_batch_layers(scan_access_log(spark, _table(data_dir, ACCESS_LOG)), out)


def drilldown_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed requests of the clients in the first ten per-device rows, copied to the warehouse."""
    out = _publication(spark, "drilldown")
    fields = scan_access_log(spark, _table(data_dir, ACCESS_LOG))
    cleansed = stage(cleansed_layer(raw_columns(fields)), "drilldown-cleansed", looked_up=["client_ip"])
    first = stage(first_per_device(curated_layer(cleansed), 10), "drilldown-keys")
    return drilldown_report(cleansed, first, 10, out.warehouse, show=True)


def limit_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten per-device rows of the access log (row_id below 10)."""
    return first_per_device(_curated_from_access_log(spark, data_dir), 10)


def approx_clients_per_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact requests and estimated distinct clients per hour of the access log."""
    return approx_clients_per_hour(_curated_from_access_log(spark, data_dir))


def status_breakdown_per_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests of the access log by status class (2xx, 3xx, 4xx, 5xx, other)."""
    return status_classes_per_hour(_curated_from_access_log(spark, data_dir))


def topic_hourly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Across-device hourly rollup of all topic messages, read in one batch."""
    raw = raw_from_messages(read_topic(spark, _table(data_dir, LOG_TOPIC)))
    curated = curated_layer(cleansed_rows(raw.select(*RAW_VALUE_COLUMNS)))
    return agg_across_device(agg_per_device(curated))


def publish_log_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access-log line published as one unkeyed UTF-8 message; the messages written."""
    topic = Topic(path=os.path.join(run_folder(spark, "topic"), "access-log"))
    topic.publish(lines_as_messages(read_access_log(spark, _table(data_dir, ACCESS_LOG))))
    return topic.read(spark).select("key", "value")


def stream_publish_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log lines shipped to the topic by a restartable file stream."""
    root = run_folder(spark, "ship-files")
    topic = Topic(path=os.path.join(root, "access-log"))
    ship_log_files(spark, _table(data_dir, ACCESS_LOG), topic, os.path.join(root, "checkpoint"))
    return topic.read(spark).select("key", "value")


def stream_ingest_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All available topic messages landed as raw rows by a restartable stream."""
    root = run_folder(spark, "land-topic")
    topic = Topic(path=_table(data_dir, LOG_TOPIC))
    return land_topic(spark, topic, os.path.join(root, "raw"), os.path.join(root, "checkpoint"))


def stream_ingest_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored log files landed as raw rows by a restartable file stream."""
    root = run_folder(spark, "land-files")
    return land_log_files(spark, _table(data_dir, ACCESS_LOG), os.path.join(root, "raw"),
                          os.path.join(root, "checkpoint"))


def _topic_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_from_messages(topic_stream(spark, Topic(path=_table(data_dir, LOG_TOPIC))))


def stream_cleansed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed rows of the topic, de-duplicated across the whole stream."""
    root = run_folder(spark, "stream-cleansed")
    cleansed = run_cleansed(_topic_raw_stream(spark, data_dir), os.path.join(root, "cleansed"),
                            os.path.join(root, "checkpoint"))
    return cleansed.select(*CLEANSED_COLUMNS[1:])


def _stream_rollups(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    root = run_folder(spark, job)
    per_device, across = os.path.join(root, PER_DEVICE_TABLE), os.path.join(root, ACROSS_DEVICE_TABLE)
    run_rollups(_topic_raw_stream(spark, data_dir), per_device, os.path.join(root, "checkpoint"), across)
    return per_device, across


def stream_agg_per_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device hourly rollup of the topic, upserted each micro-batch."""
    per_device, _ = _stream_rollups(spark, data_dir, "stream-per-device")
    return read_rollup(spark, per_device, PER_DEVICE_OUT)


def stream_agg_across_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Across-device hourly rollup of the topic, upserted each micro-batch."""
    _, across = _stream_rollups(spark, data_dir, "stream-across-device")
    return read_rollup(spark, across, ACROSS_OUT)


def stream_watermarked_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour rollup of the topic in append mode: closed hours only, late rows dropped."""
    root = run_folder(spark, "stream-watermarked")
    per_device, across = os.path.join(root, "per_device"), os.path.join(root, "per_hour")
    run_watermarked(_topic_raw_stream(spark, data_dir), per_device, across,
                    os.path.join(root, "checkpoint"))
    return spark.read.parquet(across)


def _log_size(spark: SparkSession, data_dir: str) -> int:
    return read_access_log(spark, _table(data_dir, ACCESS_LOG)).count()


def advance_seed_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed rows advanced 0..K-1 steps, K chosen so the rows match the access log's size."""
    seed = _seed_fields(spark, data_dir)
    steps = max(1, -(-_log_size(spark, data_dir) // max(1, seed.count())))
    return advance_seed_rows(seed, steps, DEFAULT_SEED)


def amplify_round_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One growth round over the seed log."""
    return amplify_round(_seed_fields(spark, data_dir), DEFAULT_SEED)


def render_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed fields written back as log lines and saved as text files."""
    lines = render(_seed_fields(spark, data_dir)).select("line_no", "line")
    path = os.path.join(run_folder(spark, "render"), "lines")
    lines.select("line").write.text(path)
    return lines


def _write_lines(spark: SparkSession, lines: DataFrame, job: str) -> DataFrame:
    path = os.path.join(run_folder(spark, job), "lines")
    lines.write.text(path)
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def amplify_seed_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed grown to as many lines as the access log holds, 15% repeated, as text files."""
    lines = amplify_lines(_seed_fields(spark, data_dir), _log_size(spark, data_dir),
                          DEFAULT_PCT, DEFAULT_SEED)
    return _write_lines(spark, lines, "amplify")


def sample_with_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A test log as long as the access log's distinct lines, 15% repeated, as text files."""
    lines = read_access_log(spark, _table(data_dir, ACCESS_LOG)).select("line")
    distinct = lines.where(F.length(F.btrim("line", F.lit(" "))) > 0).distinct().count()
    return _write_lines(spark, sample_with_duplicates(lines, distinct, DEFAULT_PCT, DEFAULT_SEED),
                        "sample")


def mock_load_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mock log from the seed -> topic -> landed raw rows -> five tables; their row counts."""
    root = run_folder(spark, "mock-load")
    publication = Publication(csv_root=os.path.join(root, "csv"),
                              warehouse=Warehouse(root=os.path.join(root, "warehouse")))
    return mock_load(_seed_fields(spark, data_dir), _log_size(spark, data_dir), DEFAULT_PCT,
                     DEFAULT_SEED, root, publication)
