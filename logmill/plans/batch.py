"""The batch layer build: log lines -> five published tables and their counts."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logmill.operators.drilldown import drilldown, key_rows
from logmill.operators.ids import with_unique_ids
from logmill.operators.layers import cleansed_layer, curated_layer, raw_columns
from logmill.operators.rollups import agg_across_device, agg_per_device
from logmill.schemas import (
    ACROSS_DEVICE_TABLE, CLEANSED_TABLE, CURATED_TABLE, LAYER_TABLES, PER_DEVICE_TABLE, RAW_TABLE,
    RAW_VALUE_COLUMNS,
)
from logmill.sinks.outputs import Warehouse, save_table, write_csv

# Tables small enough to export as one CSV file.
SINGLE_FILE_TABLES = {PER_DEVICE_TABLE, ACROSS_DEVICE_TABLE}


# Columns by which requests are looked up.
LOOKED_UP = {CLEANSED_TABLE: ["client_ip"]}


@dataclass
class Publication:
    """Where each layer goes: a CSV folder per table, a catalog database, a warehouse.

    ``counts`` has the rows of each published table, counted while it was written.
    """

    csv_root: str
    database: str = "log"
    warehouse: Warehouse | None = None
    single_file_tables: set[str] = field(default_factory=lambda: set(SINGLE_FILE_TABLES))
    counts: dict[str, int] = field(default_factory=dict)

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Save ``df`` once as a catalog table, then copy that saved table out.

        Copying from the saved table means the CSV and warehouse copies hold
        exactly the same rows and ids, and nothing is computed twice.
        """
        written = Observation()
        counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
        saved = save_table(counted, self.database, table, LOOKED_UP.get(table, ()))
        self.counts[table] = written.get.get("rows", 0)
        copies = [lambda: write_csv(saved, os.path.join(self.csv_root, table),
                                    table in self.single_file_tables)]
        if self.warehouse is not None:
            copies.append(lambda: self.warehouse.write(saved, table))
        # The copies read the same saved table and are independent jobs, so
        # they are submitted together and share the cluster.
        with ThreadPoolExecutor(max_workers=len(copies)) as pool:
            for done in [pool.submit(copy) for copy in copies]:
                done.result()
        return saved


def build_layers(fields: DataFrame, out: Publication) -> dict[str, DataFrame]:
    """Build and publish the five tables in order; a failure stops the build.

    Each stage reads the table the previous one saved, so the rollups come
    from the saved curated rows and the across-device rollup from the saved
    per-device one. Tables written before a failure stay as written.
    """
    return build_from_raw(raw_columns(fields), out)


def build_from_raw(raw_values: DataFrame, out: Publication) -> dict[str, DataFrame]:
    """As ``build_layers``, starting from raw values (landed rows, without ids)."""
    tables: dict[str, DataFrame] = {}
    raw = with_unique_ids(raw_values.select(*RAW_VALUE_COLUMNS))
    tables[RAW_TABLE] = out.publish(raw, RAW_TABLE)
    tables[CLEANSED_TABLE] = out.publish(cleansed_layer(tables[RAW_TABLE]), CLEANSED_TABLE)
    tables[CURATED_TABLE] = out.publish(curated_layer(tables[CLEANSED_TABLE]), CURATED_TABLE)
    tables[PER_DEVICE_TABLE] = out.publish(agg_per_device(tables[CURATED_TABLE]), PER_DEVICE_TABLE)
    tables[ACROSS_DEVICE_TABLE] = out.publish(agg_across_device(tables[PER_DEVICE_TABLE]),
                                              ACROSS_DEVICE_TABLE)
    return tables


def row_counts(spark: SparkSession, out: Publication) -> DataFrame:
    """One (table_name, row_count) row per published table, in build order; no table is read for it."""
    rows = [(name, out.counts[name]) for name in LAYER_TABLES if name in out.counts]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def run_batch_layers(fields: DataFrame, out: Publication) -> DataFrame:
    """Build and publish all five tables and report each one's row count."""
    build_layers(fields, out)
    return row_counts(fields.sparkSession, out)


def drilldown_report(cleansed: DataFrame, per_device: DataFrame, n: int = 10,
                     warehouse: Warehouse | None = None, show: bool = False,
                     table: str = "test_transaction_details") -> DataFrame:
    """Requests of the clients in the first ``n`` rollup rows, copied to the warehouse.

    With ``show`` the key rows are printed first (``n`` rows, nothing more).
    """
    if show:
        key_rows(per_device, n).orderBy("row_id").show(n, truncate=False)
    result = drilldown(cleansed, per_device, n)
    if warehouse is not None:
        warehouse.write(result, table)
        return warehouse.read(result.sparkSession, table)
    return result
