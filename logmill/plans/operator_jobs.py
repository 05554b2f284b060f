"""One job per field operator, each run over a whole stored table.

These show a single rule's input and output side by side for every row,
which is how the rules are inspected and checked on real data. Each takes
a session and the folder of tables, like the jobs in ``logmill.plans.jobs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions import (
    count_method, day_hour, ip_step, parse_log_time, reassign_method, referrer_default,
    referrer_flag, repeatable_hash, request_method, request_target, scrub_url, shift_hour,
    size_kb, strip_brackets, us_time,
)
from logmill.operators.ids import with_dense_ids
from logmill.operators.layers import cleansed_rows, distinct_requests, raw_columns, raw_layer
from logmill.operators.rollups import COUNTED_METHODS
from logmill.plans.batch import Publication
from logmill.schemas import RAW_TABLE, RAW_VALUE_COLUMNS
from logmill.session import run_folder
from logmill.sinks.outputs import Warehouse
from logmill.sources.layers import read_layer_csv, read_layer_table
from logmill.sources.logs import scan_access_log

# Hash seed of the method re-draw shown by reassign_method_job.
METHOD_SEED = 7


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_access_log(spark, os.path.join(data_dir, "access_log.parquet"))


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "raw_landing.parquet"))


def select_log_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven kept fields of every line, named and normalised as in the raw layer."""
    return raw_columns(_fields(spark, data_dir), keep=["file_name", "line_no"])


def split_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request line, its method (first token) and target (second token, unscrubbed)."""
    rl = F.col("request_line")
    return _fields(spark, data_dir).select("file_name", "line_no", "request_line",
                                           request_method(rl).alias("method"),
                                           request_target(rl).alias("target"))


def strip_brackets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time field and the time text without brackets."""
    return _fields(spark, data_dir).select("file_name", "line_no", "time_token",
                                           strip_brackets(F.col("time_token")).alias("datetime"))


def scrub_url_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request target and referrer before and after scrubbing."""
    target = request_target(F.col("request_line"))
    return _fields(spark, data_dir).select(
        "file_name", "line_no", target.alias("target"), scrub_url(target).alias("request"),
        "referrer", scrub_url(F.col("referrer")).alias("scrubbed_referrer"))


def referrer_default_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrer field and its raw-layer value (- to NA, missing to None, else scrubbed)."""
    return _fields(spark, data_dir).select("file_name", "line_no", "referrer",
                                           referrer_default(F.col("referrer")).alias("raw_referrer"))


def referrer_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed referrer and its Y/N flag."""
    return _landed(spark, data_dir).select("row_id", "referrer",
                                           referrer_flag(F.col("referrer")).alias("referer_present"))


def parse_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed time text and its wall-clock TIMESTAMP_NTZ (NULL when not a valid log time)."""
    return _landed(spark, data_dir).select("row_id", "datetime",
                                           parse_log_time(F.col("datetime")).alias("parsed"))


def format_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed time text and its MM/dd/yyyy HH:mm:ss form."""
    return _landed(spark, data_dir).select("row_id", "datetime",
                                           us_time(F.col("datetime")).alias("us_datetime"))


def size_kb_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed size text and its kilobyte form."""
    return _landed(spark, data_dir).select("row_id", "size", size_kb(F.col("size")).alias("size_kb"))


def day_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed times of the access log and their day_hour."""
    cleansed = cleansed_rows(raw_columns(_fields(spark, data_dir)))
    return cleansed.select("datetime", day_hour(F.col("datetime")).alias("day_hour"))


def dedup_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned landed rows over the eight value columns."""
    return distinct_requests(_landed(spark, data_dir))


def assign_row_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned landed rows with dense ids 0..n-1."""
    return with_dense_ids(distinct_requests(_landed(spark, data_dir)))


def count_by_method_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET, POST and HEAD counts per client over the whole cleansed log (0 when none)."""
    cleansed = cleansed_rows(raw_columns(_fields(spark, data_dir)))
    return cleansed.groupBy("client_ip").agg(
        *[count_method(F.col("method"), m).alias(c) for m, c in COUNTED_METHODS])


def ip_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client address of the log and the address one step on."""
    return _fields(spark, data_dir).select("file_name", "line_no", "client_ip",
                                           ip_step(F.col("client_ip"), F.lit(1)).alias("stepped"))


def shift_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time field of the log and the same field one hour later (NULL if unparseable)."""
    return _fields(spark, data_dir).select("file_name", "line_no", "time_token",
                                           shift_hour(F.col("time_token"), F.lit(1)).alias("shifted"))


def reassign_method_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request line of the log with its method re-drawn from GET, POST and HEAD."""
    fields = _fields(spark, data_dir)
    choice = repeatable_hash(METHOD_SEED, F.col("file_name"), F.col("line_no"))
    return fields.select("file_name", "line_no", "request_line",
                         reassign_method(F.col("request_line"), choice).alias("reassigned"))


def _raw_published(spark: SparkSession, data_dir: str, job: str) -> tuple[Publication, DataFrame]:
    root = run_folder(spark, job)
    out = Publication(csv_root=os.path.join(root, "csv"), warehouse=Warehouse(root=os.path.join(root, "warehouse")))
    return out, out.publish(raw_layer(_fields(spark, data_dir)), RAW_TABLE)


def scan_layer_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer exported as CSV, read back with its declared schema."""
    out, _ = _raw_published(spark, data_dir, "scan-layer-csv")
    return read_layer_csv(spark, os.path.join(out.csv_root, RAW_TABLE), RAW_TABLE)


def scan_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer saved as catalog table log.raw_log_details, queried by name."""
    out, _ = _raw_published(spark, data_dir, "scan-table")
    return read_layer_table(spark, out.database, RAW_TABLE).select(*["row_id", *RAW_VALUE_COLUMNS])


def sink_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer as copied to the warehouse, read back from there."""
    out, _ = _raw_published(spark, data_dir, "sink-warehouse")
    return out.warehouse.read(spark, RAW_TABLE)
