"""Where finished tables and messages go."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.files import open_store
from logmill.sinks.staging import bloom_filters, stage


def in_one_partition(df: DataFrame, key: str) -> DataFrame:
    """``df``, of numbers and texts, as one partition in the order of ``key``.

    Ranges of ``key`` are sorted in parallel and stored. One task then reads them in turn, a batch
    at a time, so its memory doesn't grow with the table.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            store, place = open_store(path)
            with store.open_input_file(place) as file:
                yield from pq.ParquetFile(file).iter_batches(10_000)

    ranges = stage(df.repartitionByRange(key).sortWithinPartitions(key), "ordered-rows")
    files = ranges.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.min(key).alias("first"))
    return files.coalesce(1).sortWithinPartitions("first").select("path").mapInArrow(read, df.schema)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with header CSV, one file when ``single_file``.

    A single file is written by one task; ask for it only for small tables
    such as the hourly rollups. It is in ``row_id`` order.
    """
    out = df
    if single_file:
        out = in_one_partition(df, "row_id") if "row_id" in df.columns else df.coalesce(1)
    # Spaces at the edges of a value are part of it.
    (out.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def save_table(df: DataFrame, database: str, table: str, looked_up: Sequence[str] = ()) -> DataFrame:
    """Create ``database`` if absent, make ``df`` the content of its table and return what was written.

    Every version is written to a folder of its own at the database's location, and the catalog
    table is then pointed at it. Readers of an earlier version keep its files, and of two
    writers at once each returns its own rows; the table shows those of the later one. Old
    versions stay until someone removes their folders. Columns that are ``looked_up`` by value get
    Bloom filters, which let readers skip row groups.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")
    name = f"{quote_name(database)}.{quote_name(table)}"
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    location = f"{root}/{table}-{uuid.uuid4().hex[:12]}"
    df.write.options(**bloom_filters(looked_up)).parquet(location)
    written = spark.read.parquet(location)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes != written.dtypes:
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} has other columns and owns its files; drop it first")
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table's files stay
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    return written


@dataclass
class Warehouse:
    """An external warehouse reached through a Spark data source.

    ``format`` is the connector's source name (for example ``jdbc`` or the
    warehouse vendor's Spark connector) and ``options`` its connection
    settings; each table is written with the ``dbtable`` option. With
    ``format="parquet"`` and a ``root`` folder, tables are folders instead,
    which serves where no connector is installed.
    """

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    root: str | None = None
    mode: str = "overwrite"

    def write(self, df: DataFrame, table: str) -> None:
        if self.format in ("parquet", "orc", "csv", "json") and self.root:
            df.write.mode(self.mode).format(self.format).save(os.path.join(self.root, table))
        else:
            (df.write.format(self.format).options(**self.options)
             .option("dbtable", table).mode(self.mode).save())

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.format in ("parquet", "orc", "csv", "json") and self.root:
            return spark.read.format(self.format).load(os.path.join(self.root, table))
        return spark.read.format(self.format).options(**self.options).option("dbtable", table).load()


@dataclass
class Topic:
    """A message topic: Kafka when ``bootstrap_servers`` is set, else a folder.

    The folder form stores messages with the topic source's columns
    (key, value, topic) as Parquet, so the same jobs run where no broker is
    reachable.
    """

    name: str = "access-log"
    bootstrap_servers: str | None = None
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def _kafka_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.name, **self.options}

    def publish(self, messages: DataFrame) -> None:
        """Append messages (columns key, value) to the topic."""
        if self.bootstrap_servers:
            messages.select("key", "value").write.format("kafka").options(**self._kafka_options()).save()
        else:
            (messages.select("key", "value", F.lit(self.name).alias("topic"))
             .write.mode("append").parquet(self.path))

    def publish_stream(self, messages: DataFrame, checkpoint: str):
        """Start a streaming query appending ``messages`` to the topic."""
        if self.bootstrap_servers:
            writer = (messages.select("key", "value").writeStream.format("kafka")
                      .options(**self._kafka_options()))
        else:
            writer = (messages.select("key", "value", F.lit(self.name).alias("topic"))
                      .writeStream.format("parquet").option("path", self.path))
        return writer.option("checkpointLocation", checkpoint)

    def read(self, spark: SparkSession) -> DataFrame:
        """The messages published to a folder topic."""
        return spark.read.parquet(self.path)
