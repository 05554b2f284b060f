"""Reports over the access log and the topic, against plain Python."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from logmill.operators import delays, traffic, visits
from logmill.operators.file_checks import check_log_files
from logmill.operators.layers import cleansed_rows, curated_layer, raw_columns
from logmill.operators.pseudonyms import pseudonymise
from logmill.sources.logs import decode_messages, read_topic, scan_lines
from tests import brute

EPOCH = datetime(1970, 1, 1)


def made_up_lines(rng, n):
    """Made-up lines of few clients, so that ties, long visits and nights without a break are common."""
    start = datetime(2024, 3, 4, 22)
    lines = []
    for i in range(n):
        when = start + timedelta(seconds=rng.choice([rng.randrange(8 * 3600), 1800 * rng.randrange(16), 7200 + rng.randrange(-40, 40)]))
        client = rng.choice(["203.0.113.7"] * 5 + ["10.0.0.1", "10.0.0.2", "-", '""'])
        offset = rng.choice(["+0000", "+0100", "-0230", "+0100", "+2400", "0100"] if i % 9 == 0 else ["+0000", "+0100"])
        target = rng.choice(["/a", "/b", "/ä?x=1", ""])
        status, referrer = rng.choice(["200", "404", "410", "304", "x"]), rng.choice(["-", "/p", "/q"])
        lines.append(f'{client} - - [{when:%d/%b/%Y:%H:%M:%S} {offset}] "GET {target} HTTP/1.1" {status} 5 "{referrer}" "a" "-"')
    return lines + lines[: n // 10]


def seconds_of(fields):
    rec = dict(zip(brute.FIELDS, fields))
    time = brute.us_time(brute.clean(brute.raw_values(fields)[1]))
    offset = rec["offset_token"] or ""
    if time is None or len(offset) != 6 or offset[0] not in "+-" or not offset[1:5].isdigit() or offset[5] != "]":
        return None
    hours, minutes = int(offset[1:3]), int(offset[3:5])
    if hours > 23 or minutes > 59:
        return None
    ahead = (hours * 3600 + minutes * 60) * (-1 if offset[0] == "-" else 1)
    return int((datetime.strptime(time, "%m/%d/%Y %H:%M:%S") - EPOCH).total_seconds()) - ahead


def timed(parsed):
    rows = [(dict(zip(brute.FIELDS, f)), seconds_of(f)) for f in parsed]
    return [(r, s) for r, s in rows if r["client_ip"] is not None and s is not None]


def target_of(row):
    parts = (row["request_line"] or "").split(" ")
    return parts[1] if len(parts) > 1 and parts[1] else None


def expected_visits(parsed):
    by_client = defaultdict(list)
    for row, second in timed({tuple(f) for f in parsed}):
        by_client[row["client_ip"]].append((second, target_of(row)))
    out = []
    for client, requests in by_client.items():
        requests.sort(key=lambda r: r[0])
        groups = [[requests[0]]]
        for request in requests[1:]:
            if request[0] - groups[-1][-1][0] > 1800:
                groups.append([])
            groups[-1].append(request)
        for g in groups:
            at = lambda s: min((t for second, t in g if second == s and t is not None), default=None)
            out.append((client, g[0][0], g[-1][0], len(g), at(g[0][0]), at(g[-1][0])))
    return Counter(out)


def expected_bursts(parsed):
    by_client = defaultdict(list)
    for row, second in timed(parsed):
        by_client[row["client_ip"]].append(second)
    out = {}
    for client, seconds in by_client.items():
        peaks = {s: sum(s <= other < s + 60 for other in seconds) for s in seconds}
        peak = max(peaks.values())
        out[client] = (len(seconds), peak, min(s for s, n in peaks.items() if n == peak))
    return out


def expected_broken(parsed):
    worked, failures = {}, defaultdict(list)
    for row, second in timed({tuple(f) for f in parsed}):
        target, status = target_of(row), brute.status_int(brute.clean(row["status_code"]))
        if target is None or status is None:
            continue
        if 200 <= status < 400:
            worked[target] = max(second, worked.get(target, second))
        elif status in (404, 410):
            failures[target].append((None if row["referrer"] == "-" else row["referrer"], row["client_ip"], second))
    out = defaultdict(list)
    for target, rows in failures.items():
        for referrer, client, second in rows:
            if second > worked.get(target, second - 1):
                out[target, referrer].append((client, second))
    return {k: (len(v), len({c for c, _ in v}), min(s for _, s in v), max(s for _, s in v)) for k, v in out.items()}


def unix(t):
    return int(t.timestamp())


@pytest.fixture(scope="module")
def log(spark, test_data_dir):
    """Lines of a small stored log followed by made-up ones, parsed by Spark and by plain Python."""
    stored = spark.read.parquet(os.path.join(test_data_dir, "odd", "access_log.parquet")).collect()
    rows = [(r.file_name, r.line_no, r.line) for r in stored]
    rows += [("made-up/access.log", i, line) for i, line in enumerate(made_up_lines(random.Random(2), 900))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").cache()
    return rows, lines, [f for f in (brute.parse(r[2]) for r in rows) if f]


def test_visits(log):
    _, lines, parsed = log
    got = visits.client_visits(scan_lines(lines)).collect()
    assert Counter((r[0], unix(r[1]), unix(r[2]), *r[3:]) for r in got) == expected_visits(parsed)


def test_bursts(log):
    _, lines, parsed = log
    got = visits.client_bursts(scan_lines(lines)).collect()
    assert {r[0]: (r[1], r[2], unix(r[3])) for r in got} == expected_bursts(parsed)
    assert len(got) == len({r[0] for r in got})


def test_broken_links(log):
    _, lines, parsed = log
    expected = expected_broken(parsed)
    got = traffic.broken_links(scan_lines(lines)).collect()
    assert expected and len(got) == len(expected)
    assert {(r[0], r[1]): (r[2], r[3], unix(r[4]), unix(r[5])) for r in got} == expected


def test_page_traffic(log):
    _, lines, parsed = log
    pages = defaultdict(list)
    for client, when, _, request, status, size, _, _ in brute.cleansed([brute.raw_values(f) for f in parsed]):
        if when and request:
            pages[when.split(" ")[0], request.split("?")[0]].append((client, brute.status_int(status), size))
    expected = {k: (len(v), len({c for c, _, _ in v if c is not None}), sum(400 <= (s or 0) < 600 for _, s, _ in v),
                    sum(round(float(b[:-3]) * 1000) for _, _, b in v if b)) for k, v in pages.items()}
    got = traffic.page_traffic_per_day(curated_layer(cleansed_rows(raw_columns(scan_lines(lines))))).collect()
    assert {(r.day, r.page): tuple(r)[2:] for r in got} == expected


def test_forecast_is_learned_from_earlier_days_only(spark):
    # Made-up hours: n requests at 10 o'clock on the nth day, and one at 11 on the last.
    rows = [(f"03/{d:02d}/2024 10:00:{i:02d}",) for d in range(1, 13) for i in range(d)] + [("03/12/2024 11:00:00",), (None,)]
    got = {r.day_hour: (r.requests, r.forecast) for r in
           traffic.forecast_hourly_requests(spark.createDataFrame(rows, "datetime string")).collect()}
    assert len(got) == 144
    assert got["03/10/2024 10"] == (10, 6.0) and got["03/12/2024 10"] == (12, 6.0) and got["03/15/2024 10"] == (None, 9.0)
    assert got["03/12/2024 11"] == (1, 0.0) and got["03/13/2024 11"] == (None, 1 / 7) and got["03/11/2024 03"] == (0, 0.0)
    assert traffic.forecast_hourly_requests(spark.createDataFrame([], "datetime string")).count() == 0


def test_file_report_and_quarantine(spark, log, out_dir):
    rows, lines, _ = log
    seen, expected, rejected = set(), defaultdict(Counter), {}
    for name, number, line in sorted(rows, key=lambda r: (r[0].encode(), r[1])):
        count = expected[name]
        count["lines"] += 1
        if brute.is_blank(line):
            count["blank"] += 1
            continue
        count["repeated"] += line in seen
        seen.add(line)
        fields = brute.parse(line)
        values = [brute.clean(v) for v in brute.raw_values(fields)] if fields else [None] * 8
        faults = [n for n, v in (("bad_time", brute.us_time(values[1])), ("bad_request", values[3]),
                                 ("bad_status", brute.status_int(values[4]))) if v is None]
        for fault in faults:
            count[fault] += 1
        if faults:
            count["rejected"] += 1
            rejected[name, number] = (line, faults)
    folder = os.path.join(out_dir, "quarantine")
    got = check_log_files(lines, folder).collect()
    assert {r.file_name: {k: v for k, v in r.asDict().items() if v and k != "file_name"} for r in got} == {
        k: {n: v for n, v in c.items() if v} for k, c in expected.items()}
    assert {(r.file_name, r.line_no): (r.line, r.reasons) for r in spark.read.parquet(folder).collect()} == rejected


def test_topic_delays(spark, test_data_dir):
    messages = read_topic(spark, os.path.join(test_data_dir, "odd", "log_topic.parquet"))
    text = {(r.partition, r.offset): r.line for r in decode_messages(messages, ["partition", "offset"]).collect()}
    hours = defaultdict(list)
    for m in messages.collect():
        line = text.get((m.partition, m.offset))
        second = seconds_of(brute.parse(line)) if line and brute.parse(line) else None
        arrival = unix(m.timestamp)
        hour = datetime.fromtimestamp(arrival, timezone.utc).strftime("%m/%d/%Y %H")
        hours[hour].append(None if second is None else arrival - second)
    expected = {}
    for hour, all_delays in hours.items():
        known = sorted(d for d in all_delays if d is not None)
        rank = lambda share: known[-(-len(known) * share // 100) - 1] if known else None
        expected[hour] = (len(all_delays), len(all_delays) - len(known), rank(50), rank(95), rank(99), rank(100))
    assert {r[0]: tuple(r)[1:] for r in delays.topic_delay_report(messages).collect()} == expected


def test_pseudonyms_are_stable_and_need_the_key(spark, log):
    rows, lines, _ = log
    fields = scan_lines(lines)
    first, again, other = (pseudonymise(fields, key) for key in (b"a made-up key 01", b"a made-up key 01", b"a made-up key 02"))
    plan = first._jdf.queryExecution().toString()
    assert "made-up key" not in plan
    plain = {(r.file_name, r.line_no): r for r in fields.collect()}
    names = {}
    for row in first.collect():
        before = plain[row.file_name, row.line_no]
        for old, new in [(before.client_ip, row.client_ip), *zip((before.trailer or "").split(", "), (row.trailer or "").split(", "))]:
            if old in (None, "", "-"):
                assert new == old
            else:
                assert names.setdefault(old, new) == new != old
        assert row[3:12] == before[3:12]
    assert len(set(names.values())) == len(names) and not set(names) & set(names.values())
    clients = lambda df: {r[0] for r in df.select("client_ip").distinct().collect()} - {None, "-"}
    assert clients(first) == clients(again) and not clients(first) & clients(other)


def test_request_times_are_parsed_once(spark, capsys):
    from logmill.operators.visits import timed_requests
    from logmill.schemas import LOG_FIELDS

    fields = spark.createDataFrame([("x",) * len(LOG_FIELDS)], ", ".join(f"{c} string" for c in LOG_FIELDS))
    timed_requests(fields).explain()
    assert capsys.readouterr().out.count("try_make_timestamp_ntz") == 1
