"""The five layer tables kept current from log deliveries, without a full rebuild.

A delivery is all files of one name, such as the same day's files of every server. The tables are
Parquet folders partitioned by day, and a refresh reads only deliveries not loaded yet and
replaces only the days they add requests to:

1. The new files are parsed once into the raw table, which is partitioned by delivery and day.
2. The cleansed rows of every day they touch are built anew from the day's raw rows, and from them
   the day's curated rows and rollups.
3. The deliveries are noted as loaded.

A delivery's raw partitions are written by its own load alone, and all else follows from them. So
a refresh that fails, at any point, is mended by running it again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.functions import NO_DAY, clean_text, day_partition, us_time
from logmill.operators.layers import clean_raw_values, curated_layer, normalise, raw_columns
from logmill.operators.rollups import across_device_counts, per_device_counts
from logmill.schemas import (
    ACROSS_DEVICE_TABLE, CLEANSED_TABLE, CURATED_TABLE, PER_DEVICE_TABLE, RAW_TABLE, RAW_VALUE_COLUMNS,
)
from logmill.sinks.staging import stage
from logmill.sources.layers import LAYER_SCHEMAS, read_or_empty
from logmill.sources.logs import list_log_files, read_log_files, scan_lines

# Beside the layer tables: names of the loaded deliveries, and each delivery's new rows by day.
LOADED = "loaded_deliveries"
NEW_ROWS = "new_rows"

def delivery_name(file_name: Column) -> Column:
    """What follows the last slash of a file's name."""
    return F.substring_index(file_name, "/", -1)


class LayerStore:
    """Layer tables below the folder ``root``, refreshed delivery by delivery.

    One refresh may run at a time. The names of new deliveries and of the days they touch pass
    through the driver: a few per day of traffic, whatever its amount.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def _stored(self, table: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, self._path(table), schema)

    def _replace(self, rows: DataFrame, table: str, *partitions: str) -> None:
        """Write the partitions that ``rows`` has and leave the others; a busy day spans several files."""
        spread = rows.repartitionByRange(*partitions, F.xxhash64(*[c for c in rows.columns if c not in partitions]))
        (spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(self._path(table)))

    def table(self, name: str) -> DataFrame:
        """A layer table without row ids, with ``day`` (yyyy-MM-dd, or none) to prune by."""
        schema = [*_columns(name), "day string"]
        return self._stored(name, ", ".join(schema)).select(*[column.split()[0] for column in schema])

    def loaded(self) -> DataFrame:
        """Names of the deliveries loaded so far."""
        return self._stored(LOADED, "delivery string").distinct()

    def refresh(self, lines: DataFrame, files: DataFrame | None = None) -> list[str]:
        """Load the deliveries of ``lines`` (file_name, line) that are not loaded yet; return their names.

        ``files`` lists the file names alone, where that is possible without reading any line.
        """
        delivery = delivery_name(F.col("file_name"))
        names = (lines if files is None else files).select(delivery.alias("delivery")).distinct()
        new = sorted(r.delivery for r in names.join(self.loaded(), "delivery", "left_anti").collect())
        if new:
            self._land(lines.where(delivery.isin(new)))
            self._rebuild(new)
            note = self.spark.createDataFrame([(name,) for name in new], "delivery string")
            note.coalesce(1).write.mode("append").parquet(self._path(LOADED))
        return new

    def refresh_from(self, folder: str) -> list[str]:
        """Load the deliveries of the text log files below ``folder``; loaded files are not opened again."""
        return self.refresh(read_log_files(self.spark, folder), list_log_files(self.spark, folder))

    def _land(self, lines: DataFrame) -> None:
        raw = (raw_columns(scan_lines(lines.select("file_name", "line")), keep=["file_name"])
               .withColumn("time", clean_text(F.col("datetime"))))
        self._replace(raw.select(*RAW_VALUE_COLUMNS, delivery_name(F.col("file_name")).alias("delivery"),
                                 day_partition(us_time(F.col("time"))).alias("day")), RAW_TABLE, "delivery", "day")

    def _rebuild(self, new: list[str]) -> None:
        """Build the days anew to which the deliveries ``new`` add requests."""
        raw = self._stored(RAW_TABLE, ", ".join(f"{c} string" for c in [*RAW_VALUE_COLUMNS, "delivery", "day"]))
        touched = [r.day for r in raw.where(F.col("delivery").isin(new)).select("day").distinct().collect()]
        # A request belongs to the first delivery that has it.
        requests = (clean_raw_values(raw.where(F.col("day").isin(touched)), keep=["delivery", "day"])
                    .groupBy("day", *RAW_VALUE_COLUMNS).agg(F.min("delivery").alias("delivery")))
        requests = stage(normalise(requests, keep=["delivery", "day"]), "refreshed-days")
        counts = stage(requests.groupBy("day", "delivery").agg(F.count(F.lit(1)).alias("new_rows")), "refreshed-counts")
        changed = [r.day for r in counts.where(F.col("delivery").isin(new)).select("day").distinct().collect()]
        cleansed = requests.where(F.col("day").isin(changed)).drop("delivery")
        curated = curated_layer(cleansed)
        per_device = stage(per_device_counts(curated), "refreshed-clients")
        hour_day = day_partition(F.col("day_hour"))
        self._replace(cleansed, CLEANSED_TABLE, "day")
        self._replace(curated, CURATED_TABLE, "day")
        self._replace(per_device.withColumn("day", hour_day), PER_DEVICE_TABLE, "day")
        self._replace(across_device_counts(per_device).withColumn("day", hour_day), ACROSS_DEVICE_TABLE, "day")
        self._replace(counts.where(F.col("day").isin(changed)), NEW_ROWS, "day")

    def changes(self) -> DataFrame:
        """Per delivery and day (MM/dd/yyyy): the cleansed rows it added, and the day's rows once it was in.

        Deliveries count in the order of their names, in whatever order they were loaded.
        """
        counts = self._stored(NEW_ROWS, "delivery string, new_rows bigint, day string")
        so_far = Window.partitionBy("day").orderBy("delivery")
        day = F.concat_ws("/", F.substring("day", 6, 2), F.substring("day", 9, 2), F.substring("day", 1, 4))
        return counts.select("delivery", F.when(F.col("day") != NO_DAY, day).alias("day"), "new_rows",
                             F.sum("new_rows").over(so_far).alias("day_rows"))


def _columns(table: str) -> list[str]:
    """Names and types of a layer table's columns but its row id."""
    schema = LAYER_SCHEMAS[table]
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return [f"{f.name} {f.dataType.simpleString()}" for f in fields if f.name != "row_id"]
