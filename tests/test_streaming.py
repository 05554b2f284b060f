"""Streams give the batch answers, across micro-batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from logmill.operators.layers import cleansed_rows
from logmill.operators.rollups import across_device_counts, per_device_counts
from logmill.schemas import RAW_VALUE_COLUMNS
from logmill.sinks.outputs import Topic
from logmill.sources.logs import read_topic, scan_access_log
from logmill.operators.layers import raw_columns
from logmill.streaming.ingest import (
    land_log_files, land_topic, raw_from_messages, ship_log_files, topic_stream,
)
from logmill.streaming.rollups import (
    ACROSS_OUT, PER_DEVICE_OUT, RollupUpsert, StoredDeduplication, WatermarkedSink, read_rollup, run_cleansed, run_rollups, run_watermarked,
)
from tests import brute


@pytest.fixture(scope="module")
def topic_parts(spark, test_data_dir, tmp_path_factory):
    """The odd topic split into four files by offset, so streams see several batches."""
    folder = str(tmp_path_factory.mktemp("topic"))
    messages = read_topic(spark, os.path.join(test_data_dir, "odd", "log_topic.parquet"))
    bounds = messages.agg(F.max("offset")).first()[0] + 1
    for i in range(4):
        part = messages.where((F.col("offset") * 4 / bounds).cast("int") == i)
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
    return folder, messages


def stage(folder, dest, names):
    os.makedirs(dest, exist_ok=True)
    for name in names:
        os.symlink(os.path.join(folder, name), os.path.join(dest, name))


def batch_raw(messages):
    return raw_from_messages(messages).select(*RAW_VALUE_COLUMNS)


def test_land_topic_equals_batch_and_restarts_cleanly(spark, topic_parts, out_dir):
    folder, messages = topic_parts
    src = os.path.join(out_dir, "src")
    stage(folder, src, ["part-0", "part-1"])
    topic = Topic(path=src + "/*")
    raw, ckpt = os.path.join(out_dir, "raw"), os.path.join(out_dir, "ckpt")
    first = land_topic(spark, topic, raw, ckpt).count()
    assert land_topic(spark, topic, raw, ckpt).count() == first
    stage(folder, src, ["part-2", "part-3"])
    landed = land_topic(spark, topic, raw, ckpt)
    expected = raw_from_messages(messages).collect()
    assert brute.multiset(landed.collect()) == brute.multiset(expected)


def test_land_log_files_equals_batch(spark, test_data_dir, out_dir):
    path = os.path.join(test_data_dir, "odd", "access_log.parquet")
    landed = land_log_files(spark, path, os.path.join(out_dir, "raw"), os.path.join(out_dir, "ckpt"))
    expected = raw_columns(scan_access_log(spark, path), keep=["file_name", "line_no"])
    assert brute.multiset(landed.collect()) == brute.multiset(expected.collect())


def test_ship_log_files_publishes_every_line(spark, test_data_dir, out_dir):
    path = os.path.join(test_data_dir, "odd", "access_log.parquet")
    topic = Topic(path=os.path.join(out_dir, "topic"))
    ship_log_files(spark, path, topic, os.path.join(out_dir, "ckpt"))
    ship_log_files(spark, path, topic, os.path.join(out_dir, "ckpt"))
    got = [bytes(r.value).decode("utf-8") for r in topic.read(spark).collect()]
    lines = [r.line for r in spark.read.parquet(path).collect()]
    assert brute.multiset([g] for g in got) == brute.multiset([l] for l in lines)
    assert topic.read(spark).where(F.col("key").isNotNull()).count() == 0


def test_stream_cleansed_deduplicates_across_batches(spark, topic_parts, out_dir):
    folder, messages = topic_parts
    src = os.path.join(out_dir, "src")
    stage(folder, src, ["part-0", "part-1"])
    stream = raw_from_messages(topic_stream(spark, Topic(path=src + "/*"), files_per_trigger=1))
    path, ckpt = os.path.join(out_dir, "cleansed"), os.path.join(out_dir, "ckpt")
    run_cleansed(stream, path, ckpt)
    stage(folder, src, ["part-2", "part-3"])
    stream = raw_from_messages(topic_stream(spark, Topic(path=src + "/*"), files_per_trigger=1))
    got = run_cleansed(stream, path, ckpt).collect()
    expected = cleansed_rows(batch_raw(messages)).collect()
    assert brute.multiset(got) == brute.multiset(expected)


def test_stream_rollups_upsert_to_batch_answer(spark, topic_parts, out_dir):
    folder, messages = topic_parts
    src = os.path.join(out_dir, "src")
    per_device, across = os.path.join(out_dir, "per_device"), os.path.join(out_dir, "across")
    ckpt = os.path.join(out_dir, "ckpt")
    for names in (["part-0"], ["part-1", "part-2"], ["part-3"]):
        stage(folder, src, names)
        stream = raw_from_messages(topic_stream(spark, Topic(path=src + "/*"), files_per_trigger=1))
        run_rollups(stream, per_device, ckpt, across)
    curated = cleansed_rows(batch_raw(messages))
    expected = per_device_counts(curated)
    assert brute.multiset(read_rollup(spark, per_device, PER_DEVICE_OUT).collect()) == \
        brute.multiset(expected.select(*PER_DEVICE_OUT).collect())
    assert brute.multiset(read_rollup(spark, across, ACROSS_OUT).collect()) == \
        brute.multiset(across_device_counts(expected).select(*ACROSS_OUT).collect())


def test_watermarked_rollup_emits_closed_hours_once(spark, topic_parts, out_dir):
    folder, messages = topic_parts
    src = os.path.join(out_dir, "src")
    stage(folder, src, ["part-0", "part-1", "part-2", "part-3"])
    stream = raw_from_messages(topic_stream(spark, Topic(path=src + "/*"), files_per_trigger=1))
    per_device, per_hour = os.path.join(out_dir, "pd"), os.path.join(out_dir, "ph")
    run_watermarked(stream, per_device, per_hour, os.path.join(out_dir, "ckpt"))
    hours = spark.read.parquet(per_hour)
    assert hours.count() > 0
    assert hours.count() == hours.select("day_hour").distinct().count()
    clients = spark.read.parquet(per_device)
    assert clients.count() == clients.select("day_hour", "client_ip").distinct().count()
    assert hours.agg(F.sum("no_of_clients")).first()[0] == clients.where(F.col("client_ip").isNotNull()).count()


def test_land_topic_starts_on_an_empty_topic(spark, topic_parts, out_dir):
    folder, messages = topic_parts
    src = os.path.join(out_dir, "src")
    os.makedirs(src)
    topic = Topic(path=src)
    raw, ckpt = os.path.join(out_dir, "raw"), os.path.join(out_dir, "ckpt")
    assert land_topic(spark, topic, raw, ckpt).count() == 0
    stage(folder, src, ["part-0"])
    topic = Topic(path=src + "/*")
    expected = raw_from_messages(spark.read.parquet(os.path.join(folder, "part-0"))).count()
    assert land_topic(spark, topic, raw, ckpt).count() == expected


def messages_of(spark, lines, first_offset):
    rows = [(None, l.encode("utf-8"), "access-log", 0, first_offset + i, None) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp")


def test_watermarked_rollup_drops_rows_that_arrive_too_late(spark, out_dir):
    # Made-up log lines: hours 10 to 14 first; after a restart, one more row for
    # hour 14 and a row for hour 9, which is behind the two-hour watermark by then.
    line = '10.0.0.{c} - - [04/Mar/2024:{h}:15:00 +0000] "GET /p HTTP/1.1" 200 1 "-" "a" "-"'
    src = os.path.join(out_dir, "src")
    per_device, per_hour = os.path.join(out_dir, "pd"), os.path.join(out_dir, "ph")
    ckpt = os.path.join(out_dir, "ckpt")
    batches = [[line.format(c=1, h=h) for h in (10, 11, 12, 13, 14)],
               [line.format(c=2, h=14), line.format(c=3, h="09")]]
    first_offset = 0
    for i, lines in enumerate(batches):
        messages_of(spark, lines, first_offset).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
        first_offset += len(lines)
        stream = raw_from_messages(topic_stream(spark, Topic(path=src + "/*"), files_per_trigger=1))
        run_watermarked(stream, per_device, per_hour, ckpt)
    hours = {r.day_hour: r.no_of_clients for r in spark.read.parquet(per_hour).collect()}
    assert hours == {"03/04/2024 10": 1, "03/04/2024 11": 1}
    clients = spark.read.parquet(per_device).select("day_hour", "client_ip").collect()
    assert sorted(map(tuple, clients)) == [("03/04/2024 10", "10.0.0.1"), ("03/04/2024 11", "10.0.0.1")]


@pytest.mark.parametrize("sink", [RollupUpsert, WatermarkedSink])
def test_a_micro_batch_repeated_after_a_failure_changes_nothing(spark, out_dir, sink):
    batches = [[("03/04/2024 10", "10.0.0.1", 2, 0, 0)], [("03/04/2024 11", "10.0.0.1", 1, 1, 0), ("03/04/2024 11", None, 0, 0, 1)]]
    paths = [os.path.join(out_dir, n) for n in ("per_device", "across")]
    handler = sink(*paths)
    for number in (0, 1, 1):
        handler(spark.createDataFrame(batches[number], "day_hour string, client_ip string, no_get long, no_post long, no_head long"), number)
    assert brute.multiset(read_rollup(spark, paths[0], PER_DEVICE_OUT).collect()) == brute.multiset(batches[0] + batches[1])
    hours = [("03/04/2024 10", 1, 2, 0, 0), ("03/04/2024 11", 1, 1, 1, 1)]
    assert brute.multiset(read_rollup(spark, paths[1], ACROSS_OUT).collect()) == brute.multiset(hours)


def test_a_repeated_batch_of_cleansed_rows_changes_nothing(spark, out_dir):
    # Made-up requests: the second batch repeats one of the first, one of its own, and one without a valid time.
    row = lambda ip, when, referrer="NA": (ip, when, "GET", "/", "200", "5", referrer, None)
    day = "04/Mar/2024:10:00:00"
    batches = [[row("a", day), row("b", "bad"), row("b", "bad")], [row("a", day), row("a ", day, "/x"), row("a", day, "/x"), row("b", "bad"), row(None, day)]]
    handler = StoredDeduplication(os.path.join(out_dir, "rows"), os.path.join(out_dir, "digests"))
    for number in (0, 1, 1):
        handler(spark.createDataFrame(batches[number], ", ".join(f"{c} string" for c in RAW_VALUE_COLUMNS)), number)
    got = spark.read.parquet(os.path.join(out_dir, "rows")).drop("batch_id").collect()
    everything = spark.createDataFrame(sum(batches, []), ", ".join(f"{c} string" for c in RAW_VALUE_COLUMNS))
    assert brute.multiset(got) == brute.multiset(cleansed_rows(everything).collect())
