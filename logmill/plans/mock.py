"""Mock load: grow the seed, publish it, land it and build the five tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.operators.amplify import amplify_lines
from logmill.plans.batch import Publication, build_from_raw, row_counts
from logmill.sinks.outputs import Topic
from logmill.streaming.ingest import land_topic, lines_as_messages


def mock_load(seed_fields: DataFrame, n: int, pct: int, seed: int, root: str,
              out: Publication, topic: Topic | None = None) -> DataFrame:
    """Run the whole mock load under ``root``; one row count per published table.

    The amplified lines are written as text files, read back and published
    as messages, landed by the topic stream and built into the five tables.
    """
    spark = seed_fields.sparkSession
    lines_path = os.path.join(root, "lines")
    amplify_lines(seed_fields, n, pct, seed).write.text(lines_path)
    lines = spark.read.text(lines_path, lineSep="\n").select(F.col("value").alias("line"))
    topic = topic or Topic(path=os.path.join(root, "topic"))
    topic.publish(lines_as_messages(lines))
    landed = land_topic(spark, topic, os.path.join(root, "raw"), os.path.join(root, "checkpoint"))
    build_from_raw(landed, out)
    return row_counts(spark, out)
