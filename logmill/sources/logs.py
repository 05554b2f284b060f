"""Reading access-log lines and topic messages into parsed fields."""

from __future__ import annotations

import posixpath
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions import is_blank, parse_log_fields
from logmill.schemas import ACCESS_LOG_SCHEMA, LOG_FIELDS, TOPIC_SCHEMA

# Valid UTF-8 sequences of two, three and four bytes, each byte read as one ISO-8859-1 character.
_NEXT = r"[\x80-\xBF]"
_TWO = rf"[\xC2-\xDF]{_NEXT}"
_THREE = rf"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF]{_NEXT}|\xED[\x80-\x9F]){_NEXT}"
_FOUR = rf"(?:\xF0[\x90-\xBF]|[\xF1-\xF3]{_NEXT}|\xF4[\x80-\x8F]){_NEXT}{_NEXT}"

# A byte outside all of them: one that starts none, or follows none of the starts up to three bytes back.
STRAY_BYTE = (rf"(?!{_TWO}|{_THREE}|{_FOUR})[\xC0-\xFF]"
              rf"|(?<!(?={_TWO}|{_THREE}|{_FOUR})[\xC0-\xFF])(?<!(?={_THREE}|{_FOUR})[\xC0-\xFF]{_NEXT})"
              rf"(?<!(?={_FOUR})[\xC0-\xFF]{_NEXT}{_NEXT}){_NEXT}")


def decode_utf8(value: Column) -> Column:
    """Binary ``value`` as text; each byte outside a valid UTF-8 sequence becomes one U+FFFD."""
    text = value.cast("string")
    replacement = "\ufffd".encode().decode("iso-8859-1")
    mended = F.regexp_replace(F.decode(value, "ISO-8859-1"), STRAY_BYTE, replacement)
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(mended, "ISO-8859-1").cast("string"))


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Log lines stored as a table of (file_name, line_no, line)."""
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(path)


# Options of log text files: only a newline ends a line, and files lie in folders of any depth.
TEXT_LOG_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def path_below(root: str) -> Column:
    """The path of each row's file below the folder ``root``, as its names are written on disk."""
    folder = urlsplit(root).path if "://" in root else root.removeprefix("file:")
    if not folder.startswith("/"):
        raise ValueError(f"{root} is not an absolute path")
    # File addresses are percent-encoded, and a plus sign in them is one.
    address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(address, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(path, F.lit(len(posixpath.normpath(folder).rstrip("/")) + 2), F.length(path))


def text_log_lines(files: DataFrame, root: str) -> DataFrame:
    """file_name and line of text files read, or streamed, from the folder ``root``."""
    return files.select(path_below(root).alias("file_name"), F.col("value").alias("line"))


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Plain log text files below the folder ``root`` as (file_name, line).

    ``file_name`` is the path below the folder. A carriage return is part of its line.
    """
    return text_log_lines(spark.read.options(**TEXT_LOG_OPTIONS).text(root), root)


def list_log_files(spark: SparkSession, root: str) -> DataFrame:
    """file_name of every file below ``root``, without opening any."""
    files = spark.read.option("recursiveFileLookup", True).format("binaryFile").load(root)
    return files.select(path_below(root).alias("file_name"))


def scan_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-blank lines -> the other columns of ``lines`` followed by the eleven fields."""
    keep = [c for c in lines.columns if c != line_col]
    # The parsed struct is expanded by a generator: predicates on the fields
    # cannot be pushed below it, so later filters never inline (and repeat)
    # the parse of the line.
    parsed = (lines.where(~is_blank(F.col(line_col)))
              .select(*keep, F.inline(F.array(parse_log_fields(F.col(line_col))))))
    return parsed.select(*keep, *LOG_FIELDS)


def scan_access_log(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no and the eleven fields of every non-blank stored line."""
    return scan_lines(read_access_log(spark, path))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic's messages saved as a table with the topic source's columns."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def message_line(value: Column) -> Column:
    """A message's text without the line end that closes it."""
    return F.regexp_replace(decode_utf8(value), r"(\r\n|\n|\r)\z", "")


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Message values as text lines.

    Bytes are read as UTF-8 with every invalid byte shown as U+FFFD, one
    trailing \\n, \\r\\n or \\r is removed, and NULL, empty or all-space
    messages are dropped.
    """
    decoded = messages.select(*(keep or []), message_line(F.col("value")).alias("line"))
    return decoded.where(F.col("line").isNotNull() & ~is_blank(F.col("line")))
