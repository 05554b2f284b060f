"""The three detail layers: raw, cleansed and curated.

Each layer is one projection over the one before (the cleansed layer adds a
single de-duplicating aggregation), so Catalyst fuses it into one stage with
the scan and prunes every column it does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions import (
    clean_text, referrer_default, referrer_flag, request_method, request_target, scrub_url,
    size_kb, status_as_int, strip_brackets, us_time,
)
from logmill.operators.ids import with_dense_ids, with_unique_ids
from logmill.schemas import CLEANSED_COLUMNS, RAW_VALUE_COLUMNS, REFERRER_FLAG


def raw_columns(fields: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed fields -> the eight raw values (plus ``keep`` columns in front).

    datetime: time field without brackets; method and request: first and
    second token of the request line, the target scrubbed; referrer: "-" to
    NA, missing to None, else scrubbed. ident, auth_user, offset and trailer
    are dropped. Nothing is trimmed or case-folded.
    """
    rl = F.col("request_line")
    return fields.select(
        *(keep or []),
        F.col("client_ip"),
        strip_brackets(F.col("time_token")).alias("datetime"),
        request_method(rl).alias("method"),
        scrub_url(request_target(rl)).alias("request"),
        F.col("status_code"),
        F.col("size"),
        referrer_default(F.col("referrer")).alias("referrer"),
        F.col("user_agent"),
    )


def raw_layer(fields: DataFrame) -> DataFrame:
    """Raw layer: one row per parsed line, repeats kept, with a unique row_id."""
    return with_unique_ids(raw_columns(fields))


def clean_raw_values(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Trim spaces and tabs around every raw value and turn empty text into NULL."""
    return raw.select(*(keep or []), *[clean_text(F.col(c)).alias(c) for c in RAW_VALUE_COLUMNS])


def distinct_requests(raw: DataFrame) -> DataFrame:
    """Cleaned raw values, each distinct tuple of the eight columns once.

    NULLs compare equal. The aggregation is partial on the map side, so
    copies of a hot row collapse before the shuffle.
    """
    return clean_raw_values(raw).distinct()


def normalise(distinct_raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """US-style time, kilobyte size and referrer flag; the referrer itself is dropped."""
    return distinct_raw.select(
        *(keep or []),
        "client_ip",
        us_time(F.col("datetime")).alias("datetime"),
        "method", "request", "status_code",
        size_kb(F.col("size")).alias("size"),
        "user_agent",
        referrer_flag(F.col("referrer")).alias(REFERRER_FLAG),
    )


def cleansed_rows(raw: DataFrame) -> DataFrame:
    """The cleansed layer without ids: de-duplicate first, then normalise.

    De-duplication happens once, before the referrer is dropped, so rows that
    differ only in referrer both stay even when they end up identical.
    """
    return normalise(distinct_requests(raw))


def cleansed_layer(raw: DataFrame) -> DataFrame:
    """Cleansed layer with dense row ids 0..n-1 (order open)."""
    return with_dense_ids(cleansed_rows(raw)).select(*CLEANSED_COLUMNS)


def curated_layer(cleansed: DataFrame) -> DataFrame:
    """Curated layer: the cleansed rows with status_code as INT, ids kept."""
    return cleansed.withColumn("status_code", status_as_int(F.col("status_code")))


def fill_nulls(df: DataFrame, text: str = "Nan") -> DataFrame:
    """Display copy: every NULL in a string column shown as ``text``."""
    return df.fillna(text)
