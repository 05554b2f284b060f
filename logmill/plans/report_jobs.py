"""Reports over a folder of log tables: visits, page traffic, broken links, delays and file checks.

Like the jobs in ``logmill.plans.jobs``, each takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from logmill.operators import delays, traffic, visits
from logmill.operators.amplify import render
from logmill.operators.file_checks import check_log_files
from logmill.operators.layers import cleansed_rows, curated_layer, raw_columns
from logmill.operators.pseudonyms import pseudonymise
from logmill.session import run_folder
from logmill.sources.logs import read_access_log, read_topic, scan_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_access_log(spark, os.path.join(data_dir, "access_log.parquet"))


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_layer(cleansed_rows(raw_columns(scan_lines(_lines(spark, data_dir)))))


def client_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every client of the access log, which end after 30 minutes of silence."""
    return visits.client_visits(scan_lines(_lines(spark, data_dir)))


def client_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest 60 seconds of every client of the access log."""
    return visits.client_bursts(scan_lines(_lines(spark, data_dir)))


def page_traffic_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests, clients, failed requests and bytes of every page."""
    return traffic.page_traffic_per_day(_curated(spark, data_dir))


def broken_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links to pages that are missing and have not worked since."""
    return traffic.broken_links(scan_lines(_lines(spark, data_dir)))


def forecast_hourly_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests expected on the next three days, and on the last three known ones as a test."""
    return traffic.forecast_hourly_requests(_curated(spark, data_dir))


def topic_delay_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long log lines took to reach the topic, by hour of arrival."""
    return delays.topic_delay_report(read_topic(spark, os.path.join(data_dir, "log_topic.parquet")))


def check_log_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, malformed and repeated lines of every log file; malformed ones go to a quarantine folder."""
    return check_log_files(_lines(spark, data_dir), os.path.join(run_folder(spark, "quarantine"), "lines"))


def pseudonymise_log_job(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """The access log with pseudonyms for addresses, also written as text files by log file.

    Without a ``key`` a new one is drawn and forgotten, so that no later run gives the same pseudonyms.
    """
    fields = pseudonymise(scan_lines(_lines(spark, data_dir)), key or secrets.token_bytes(32))
    lines = render(fields).repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    (lines.select("file_name", "line").write.partitionBy("file_name")
     .text(os.path.join(run_folder(spark, "pseudonymised"), "lines")))
    return fields
