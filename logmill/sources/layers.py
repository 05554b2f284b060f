"""Reading published layers back, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from logmill.schemas import (
    ACROSS_DEVICE_TABLE, CLEANSED_SCHEMA, CLEANSED_TABLE, CURATED_SCHEMA, CURATED_TABLE,
    PER_DEVICE_TABLE, RAW_SCHEMA, RAW_TABLE,
)
from logmill.sinks.outputs import quote_name

# Declared schemas of the five tables (DDL form for the two rollups).
LAYER_SCHEMAS = {
    RAW_TABLE: RAW_SCHEMA,
    CLEANSED_TABLE: CLEANSED_SCHEMA,
    CURATED_TABLE: CURATED_SCHEMA,
    PER_DEVICE_TABLE: "row_id BIGINT, day_hour STRING, client_ip STRING, no_get BIGINT, no_post BIGINT, no_head BIGINT",
    ACROSS_DEVICE_TABLE: "row_id BIGINT, day_hour STRING, no_of_clients BIGINT, no_get BIGINT, no_post BIGINT, no_head BIGINT",
}


def read_layer_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A layer exported as header CSV, typed by its declared schema (no inference)."""
    return spark.read.schema(LAYER_SCHEMAS[table]).option("header", True).csv(path)


def read_layer_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A layer saved as a catalog table."""
    return spark.table(f"{quote_name(database)}.{quote_name(table)}")


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
