"""The layer and rollup jobs against the row-by-row rules, on the stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from logmill.operators.layers import cleansed_layer, cleansed_rows, curated_layer, raw_columns, raw_layer
from logmill.operators.rollups import agg_across_device, agg_per_device, approx_clients_per_hour
from logmill.schemas import LOG_FIELDS, RAW_VALUE_COLUMNS
from logmill.sources.logs import decode_messages, read_topic, scan_access_log
from logmill.streaming.ingest import raw_from_messages
from tests import brute

SCALES = ["odd", "sf0.001", "sf0.01"]


def table(data_dir, scale, name):
    return os.path.join(data_dir, scale, f"{name}.parquet")


def brute_chain(lines):
    fields = [f for f in (brute.parse(l) for l in lines) if f is not None]
    raw = [brute.raw_values(f) for f in fields]
    cleansed = brute.cleansed(raw)
    per_device = brute.per_device(cleansed)
    return fields, raw, cleansed, per_device, brute.across(per_device)


@pytest.fixture(scope="module", params=SCALES)
def access(request, spark, test_data_dir):
    scale = request.param
    path = table(test_data_dir, scale, "access_log")
    rows = spark.read.parquet(path).select("file_name", "line_no", "line").collect()
    return scale, path, rows, brute_chain([r.line for r in rows])


def test_scan_matches_rules(spark, access):
    _, path, rows, (fields, *_) = access
    got = scan_access_log(spark, path)
    assert got.columns == ["file_name", "line_no", *LOG_FIELDS]
    expected = [(r.file_name, r.line_no, *brute.parse(r.line)) for r in rows if brute.parse(r.line)]
    assert brute.multiset(got.collect()) == brute.multiset(expected)


def test_raw_layer_matches_rules(spark, access):
    _, path, _, (_, raw, *_) = access
    got = raw_layer(scan_access_log(spark, path))
    ids = [r.row_id for r in got.select("row_id").collect()]
    assert len(ids) == len(set(ids)) == len(raw)
    assert brute.multiset(got.select(*RAW_VALUE_COLUMNS).collect()) == brute.multiset(raw)


def test_cleansed_and_curated_match_rules(spark, access):
    _, path, _, (_, _, cleansed, _, _) = access
    got = cleansed_layer(raw_layer(scan_access_log(spark, path)))
    rows = got.collect()
    assert sorted(r.row_id for r in rows) == list(range(len(cleansed)))
    assert brute.multiset(tuple(r)[1:] for r in rows) == brute.multiset(cleansed)
    curated = curated_layer(got).collect()
    assert len(curated) == len(rows)
    by_id = {r.row_id: r.status_code for r in rows}
    assert all(r.status_code == brute.status_int(by_id[r.row_id]) for r in curated)


def test_rollups_match_rules(spark, access):
    _, path, _, (_, _, _, per_device, across) = access
    curated = curated_layer(cleansed_rows(raw_columns(scan_access_log(spark, path))))
    got = agg_per_device(curated)
    assert [tuple(r) for r in got.orderBy("row_id").collect()] == [(i, *r) for i, r in enumerate(per_device)]
    got_across = agg_across_device(got)
    assert [tuple(r) for r in got_across.orderBy("row_id").collect()] == [(i, *r) for i, r in enumerate(across)]


def test_approx_clients_within_five_percent(spark, access):
    _, path, _, (_, _, _, _, across) = access
    curated = curated_layer(cleansed_rows(raw_columns(scan_access_log(spark, path))))
    got = {r.day_hour: r for r in approx_clients_per_hour(curated).collect()}
    assert set(got) == {a[0] for a in across}
    for hour, clients, *_ in across:
        assert abs(got[hour].clients_est - clients) <= 0.05 * clients


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_cleansed_of_landed_rows(spark, test_data_dir, scale):
    path = table(test_data_dir, scale, "raw_landing")
    landed = spark.read.parquet(path)
    raw = [tuple(r) for r in landed.select(*RAW_VALUE_COLUMNS).collect()]
    expected = brute.cleansed(raw)
    got = cleansed_layer(landed).collect()
    assert brute.multiset(tuple(r)[1:] for r in got) == brute.multiset(expected)
    assert sorted(r.row_id for r in got) == list(range(len(expected)))


def per_byte_utf8(b: bytes) -> str:
    out, i = [], 0
    while i < len(b):
        for size in (1, 2, 3, 4):
            try:
                out.append(b[i:i + size].decode("utf-8"))
                i += size
                break
            except UnicodeDecodeError:
                pass
        else:
            out.append("�")
            i += 1
    return "".join(out)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_topic_messages_decode_and_land(spark, test_data_dir, scale):
    messages = read_topic(spark, table(test_data_dir, scale, "log_topic"))
    rows = messages.select("partition", "offset", "value").collect()
    expected = []
    for r in rows:
        if r.value is None:
            continue
        line = per_byte_utf8(bytes(r.value))
        for end in ("\r\n", "\n", "\r"):
            if line.endswith(end):
                line = line[: -len(end)]
                break
        if brute.is_blank(line):
            continue
        expected.append((r.partition, r.offset, *brute.raw_values(brute.parse(line))))
    decoded = decode_messages(messages, keep=["partition", "offset"])
    assert decoded.count() == len(expected)
    got = raw_from_messages(messages).collect()
    assert brute.multiset(got) == brute.multiset(expected)


def test_approx_clients_uses_the_sketch_for_large_hours(spark):
    # Made-up hour with 30,000 clients: above the exact threshold, so estimated.
    rows = spark.range(30000).select(
        F.lit(0).cast("long").alias("row_id"), F.concat(F.lit("10.1."), F.col("id").cast("string")).alias("client_ip"),
        F.lit("03/04/2024 10:00:00").alias("datetime"), F.lit("GET").alias("method"))
    got = approx_clients_per_hour(rows).first()
    assert got.requests == 30000
    assert abs(got.clients_est - 30000) <= 0.05 * 30000


def test_fill_nulls_preview_changes_only_nulls(spark, test_data_dir):
    from logmill.operators.layers import fill_nulls
    cleansed = cleansed_layer(spark.read.parquet(table(test_data_dir, "odd", "raw_landing")))
    rows = {r.row_id: r for r in cleansed.collect()}
    shown = fill_nulls(cleansed).collect()
    assert len(shown) == len(rows)
    for r in shown:
        original = rows[r.row_id]
        for c in cleansed.columns[1:]:
            assert r[c] == ("Nan" if original[c] is None else original[c])
    assert any(v is None for r in rows.values() for v in r)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_topic_hourly_report_matches_rules(spark, test_data_dir, scale):
    from logmill.plans.jobs import topic_hourly_report_job
    rows = read_topic(spark, table(test_data_dir, scale, "log_topic")).select("value").collect()
    lines = []
    for r in rows:
        if r.value is None:
            continue
        line = per_byte_utf8(bytes(r.value))
        for end in ("\r\n", "\n", "\r"):
            if line.endswith(end):
                line = line[: -len(end)]
                break
        lines.append(line)
    *_, across = brute_chain(lines)
    got = topic_hourly_report_job(spark, os.path.join(test_data_dir, scale))
    assert [tuple(r) for r in got.orderBy("row_id").collect()] == [(i, *a) for i, a in enumerate(across)]
