"""Per-operator jobs over whole tables, against the row-by-row rules."""

import os

import pytest

from logmill.plans import operator_jobs as ops
from tests import brute


@pytest.fixture(scope="module")
def odd(test_data_dir):
    return os.path.join(test_data_dir, "odd")


@pytest.fixture(scope="module")
def fields(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "access_log.parquet")).collect()
    return {(r.file_name, r.line_no): dict(zip(brute.FIELDS, brute.parse(r.line)))
            for r in rows if brute.parse(r.line) is not None}


def test_line_operators(spark, odd, fields):
    for r in ops.split_request_job(spark, odd).collect():
        rl = fields[(r.file_name, r.line_no)]["request_line"]
        parts = None if rl is None else rl.split(" ")
        assert r.method == (None if rl is None else parts[0])
        assert r.target == (None if rl is None or len(parts) < 2 else parts[1])
    for r in ops.scrub_url_job(spark, odd).collect():
        assert r.request == brute.scrub(r.target)
        assert r.scrubbed_referrer == brute.scrub(r.referrer)
    for r in ops.ip_step_job(spark, odd).collect():
        assert r.stepped == brute.ip_step(r.client_ip, 1) if r.client_ip else r.stepped is None
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in ops.select_log_fields_job(spark, odd).collect()}
    assert got == {k: brute.raw_values([f[c] for c in brute.FIELDS]) for k, f in fields.items()}


def test_landed_value_operators(spark, odd):
    for r in ops.size_kb_job(spark, odd).collect():
        assert r.size_kb == brute.kb(r.size)
    for r in ops.format_timestamp_job(spark, odd).collect():
        assert r.us_datetime == brute.us_time(r.datetime)
    for r in ops.parse_timestamp_job(spark, odd).collect():
        assert (r.parsed is None) == (brute.us_time(r.datetime) is None)
    ids = [r.row_id for r in ops.assign_row_id_job(spark, odd).collect()]
    assert sorted(ids) == list(range(ops.dedup_requests_job(spark, odd).count()))


def test_count_by_method(spark, odd, fields):
    raw = [brute.raw_values([f[c] for c in brute.FIELDS]) for f in fields.values()]
    expected = {}
    for client, _, method, *_ in brute.cleansed(raw):
        c = expected.setdefault(client, [0, 0, 0])
        for i, m in enumerate(("GET", "POST", "HEAD")):
            c[i] += method == m
    got = {r.client_ip: [r.no_get, r.no_post, r.no_head] for r in ops.count_by_method_job(spark, odd).collect()}
    assert got == expected


def test_sampled_lines_are_lines_of_the_log(spark, test_data_dir):
    from logmill.plans.jobs import sample_with_duplicates_job

    data_dir = os.path.join(test_data_dir, "sf0.001")
    sample = sample_with_duplicates_job(spark, data_dir)
    log = spark.read.parquet(os.path.join(data_dir, "access_log.parquet"))
    assert sample.count() and sample.join(log, "line", "left_anti").count() == 0
