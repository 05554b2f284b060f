"""Faults of delivered log files: blank, malformed and repeated lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions import is_blank
from logmill.operators.layers import clean_raw_values, curated_layer, normalise, raw_columns
from logmill.sources.logs import scan_lines

# Reasons to reject a line, with the curated column that is NULL then.
FAULTS = {"bad_time": "datetime", "bad_request": "request", "bad_status": "status_code"}

FILE_COUNTS = ["lines", "blank", *FAULTS, "rejected", "repeated"]


def rejected_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, line and ``reasons`` of every non-blank line with a fault.

    A line is judged by the values that it alone would get in the curated layer.
    """
    key = ["file_name", "line_no", "line"]
    fields = scan_lines(lines.select(*key, F.col("line").alias("_text")), "_text")
    curated = curated_layer(normalise(clean_raw_values(raw_columns(fields, keep=key), keep=key), keep=key))
    reasons = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for name, c in FAULTS.items()]))
    return curated.select(*key, reasons.alias("reasons")).where(F.size("reasons") > 0)


def first_seen(lines: DataFrame) -> DataFrame:
    """Per file, how many different non-blank texts stand in it and in no earlier file.

    Texts are told apart by their SHA-256, so that 32 bytes per text are shuffled, not the text.
    """
    texts = lines.where(~is_blank(F.col("line"))).select(F.unhex(F.sha2(F.encode("line", "UTF-8"), 256)).alias("text"), "file_name")
    return (texts.groupBy("text").agg(F.min("file_name").alias("file_name"))
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("first_seen")))


def file_report(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per file with its counts of lines and faults; ``rejected`` is what ``rejected_lines`` found.

    A non-blank line is repeated unless it is the first of its text in the log, files taken by
    name and lines by number.
    """
    blank = F.coalesce(is_blank(F.col("line")), F.lit(True))
    totals = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), F.count_if(blank).alias("blank"))
    faults = rejected.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rejected"),
        *[F.count_if(F.array_contains("reasons", name)).alias(name) for name in FAULTS])
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [totals, faults, first_seen(lines)])
    counts = parts.groupBy("file_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in parts.columns if c != "file_name"])
    repeated = (F.col("lines") - F.col("blank") - F.col("first_seen")).alias("repeated")
    return counts.select("file_name", *FILE_COUNTS[:-1], repeated)


def check_log_files(lines: DataFrame, quarantine: str) -> DataFrame:
    """Write rejected lines with their reasons to the folder ``quarantine`` and report on every file."""
    rejected_lines(lines).write.mode("overwrite").parquet(quarantine)
    return file_report(lines, lines.sparkSession.read.parquet(quarantine))
