"""Log growth: exact counts, repeatability and that every line steps from a seed row."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from logmill.operators.amplify import (
    advance_seed_rows, amplify_lines, amplify_round, render, sample_with_duplicates,
)
from logmill.schemas import LOG_FIELDS
from logmill.sources.logs import scan_lines
from tests import brute


@pytest.fixture(scope="module")
def seed_fields(spark, test_data_dir):
    lines = spark.read.parquet(os.path.join(test_data_dir, "sf0.001", "seed_log.parquet"))
    return scan_lines(lines.select("line_no", "line"))


def seed_rows(seed_fields):
    return {tuple(r[c] for c in LOG_FIELDS) for r in seed_fields.collect()}


def one_step_from(row, seeds, max_k):
    """Smallest k <= max_k for which some seed row steps to ``row``, else None."""
    rec = dict(zip(LOG_FIELDS, row))
    for s in seeds:
        srec = dict(zip(LOG_FIELDS, s))
        same = all(rec[c] == srec[c] for c in LOG_FIELDS if c not in ("client_ip", "time_token", "request_line"))
        if not same:
            continue
        for k in range(max_k + 1):
            if brute.ip_step(srec["client_ip"], k) != rec["client_ip"]:
                continue
            rest = srec["request_line"].split(" ", 1)[1:] if " " in srec["request_line"] else []
            if k == 0:
                ok = rec["request_line"] == srec["request_line"] and rec["time_token"] == srec["time_token"]
            else:
                method, *tail = rec["request_line"].split(" ", 1)
                ok = method in ("GET", "POST", "HEAD") and tail == rest
            if ok:
                return k
    return None


def test_render_round_trip(spark, seed_fields):
    rendered = render(seed_fields).select("line_no", "line")
    back = scan_lines(rendered).collect()
    original = {r.line_no: r for r in seed_fields.collect()}
    assert len(back) == len(original)
    for r in back:
        o = original[r.line_no]
        assert all(r[c] == (o[c] if o[c] is not None else "-") for c in LOG_FIELDS)


def test_advance_seed_rows(spark, seed_fields):
    steps = 12
    got = advance_seed_rows(seed_fields, steps, seed=3).collect()
    seeds = {r.line_no: r for r in seed_fields.collect()}
    assert len(got) == len(seeds) * steps
    assert len({(r.line_no, r.k) for r in got}) == len(got)
    for r in got:
        s = seeds[r.line_no]
        assert r.client_ip == brute.ip_step(s.client_ip, r.k)
        assert all(r[c] == s[c] for c in LOG_FIELDS if c not in ("client_ip", "time_token", "request_line"))
        if r.k == 0:
            assert (r.time_token, r.request_line) == (s.time_token, s.request_line)
        else:
            assert r.request_line.split(" ")[0] in ("GET", "POST", "HEAD")
            assert re.fullmatch(r"\[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}", r.time_token)
    again = advance_seed_rows(seed_fields, steps, seed=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_amplify_round_laws(spark, seed_fields):
    seeds = seed_rows(seed_fields)
    n = len(seeds)
    got = [tuple(r) for r in amplify_round(seed_fields, seed=5).collect()]
    assert len(got) == len(set(got))
    assert seeds <= set(got)
    assert n <= len(got) <= n + (n - 1) // 10
    for row in set(got) - seeds:
        assert one_step_from(row, seeds, 1) == 1


def test_amplify_round_small_seed_is_unchanged(spark, seed_fields):
    small = seed_fields.orderBy("line_no").limit(10)
    got = amplify_round(small, seed=5).collect()
    assert sorted(map(tuple, got)) == sorted(seed_rows(small))


@pytest.mark.parametrize("n, pct", [(1000, 15), (451, 0), (300, 50)])
def test_amplify_lines_counts(spark, seed_fields, n, pct):
    lines = [r.line for r in amplify_lines(seed_fields, n, pct, seed=11).collect()]
    d = n * pct // 100
    assert len(lines) == n
    counts = {}
    for line in lines:
        counts[line] = counts.get(line, 0) + 1
    assert len(counts) == n - d
    assert sorted(counts.values()).count(2) == d and max(counts.values()) <= 2
    again = [r.line for r in amplify_lines(seed_fields, n, pct, seed=11).collect()]
    assert again == lines


def test_amplified_lines_step_from_seed_rows(spark, seed_fields):
    seeds = seed_rows(seed_fields)
    lines = amplify_lines(seed_fields, 400, 15, seed=2)
    parsed = scan_lines(lines).collect()
    dash = {tuple("-" if v is None else v for v in s) for s in seeds}
    for r in parsed:
        row = tuple(r[c] for c in LOG_FIELDS)
        assert one_step_from(row, dash, 3) is not None


def test_amplify_rejects_bad_input(spark, seed_fields):
    with pytest.raises(ValueError):
        amplify_lines(seed_fields, 100, 60)
    with pytest.raises(ValueError):
        amplify_lines(seed_fields.where(F.lit(False)), 100, 15)
    # Made-up seed line whose time does not parse.
    bad = scan_lines(spark.createDataFrame([(1, '10.0.0.1 - - [bad +0000] "GET / HTTP/1.1" 200 1 "-" "a" "-"')],
                                           "line_no long, line string"))
    with pytest.raises(ValueError):
        amplify_lines(bad, 10, 0)


def test_sample_with_duplicates(spark, test_data_dir):
    lines = spark.read.parquet(os.path.join(test_data_dir, "odd", "access_log.parquet")).select("line")
    pool = {r.line for r in lines.collect() if not brute.is_blank(r.line)}
    got = [r.line for r in sample_with_duplicates(lines, 2000, 15, seed=4).collect()]
    assert len(got) == 2000
    counts = {}
    for line in got:
        counts[line] = counts.get(line, 0) + 1
    assert len(counts) == 1700 and list(counts.values()).count(2) == 300
    assert set(counts) <= pool
    with pytest.raises(ValueError):
        sample_with_duplicates(lines, 10 * len(pool), 15)


def test_times_move_by_exactly_k_hours_and_stay_within_year_9999(spark, seed_fields):
    read = lambda token: dt.datetime.strptime(token.lstrip("["), "%d/%b/%Y:%H:%M:%S")
    start = {r.line_no: read(r.time_token) for r in seed_fields.collect()}
    for r in advance_seed_rows(seed_fields, 30).collect():
        assert read(r.time_token) - start[r.line_no] == dt.timedelta(hours=r.k)
    with pytest.raises(ValueError, match="year 9999"):
        advance_seed_rows(seed_fields, 70_000_000)
    with pytest.raises(ValueError, match="year 9999"):
        amplify_lines(seed_fields, 20_000_000_000)
