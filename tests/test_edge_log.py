"""A hand-written log whose expected layer rows and rollups are known."""

from logmill.operators.layers import cleansed_layer, curated_layer, raw_layer
from logmill.operators.rollups import agg_across_device, agg_per_device
from logmill.sources.logs import scan_lines

# Made-up log lines for the test: repeats, a scrubbed repeat, referrer-only
# differences, an unquoted agent, a cut-off line, an unsized 304, a bad time,
# a blank line and a carriage return.
EDGE_LOG = [
    '192.0.2.1 - - [22/Jan/2019:03:56:14 +0330] "GET /a-b%2Cc,d?=e?p=1 HTTP/1.1" 200 32900 "-" "Agent/1.0 (X11, like Y)" "-"',
    '192.0.2.1 - - [22/Jan/2019:03:56:14 +0330] "GET /a-b%2Cc,d?=e?p=1 HTTP/1.1" 200 32900 "-" "Agent/1.0 (X11, like Y)" "-"',
    '192.0.2.1 - - [22/Jan/2019:03:56:14 +0000] "GET /ab2Ccde?p=1 HTTP/1.0" 200 32900 "-" "Agent/1.0 (X11, like Y)" "10.0.0.1"',
    '192.0.2.1 - - [22/Jan/2019:03:59:59 +0330] "POST /p HTTP/1.1" 302 0 "https://example.com/x-1" - "-"',
    '192.0.2.1 - - [22/Jan/2019:03:59:59 +0330] "POST /p HTTP/1.1" 302 0 "https://example.com/x-2" - "-"',
    '192.0.2.2 - - [22/Jan/2019:03:10:00 +0330] "PUT /p HTTP/1.1" 404 4 "" Bot/1.0 "-"',
    '192.0.2.2 - - [22/Jan/2019:04:00:00 +0330] "HEAD /h HTTP/1.1" 200 1000 "-" "Agent/2.0 (cut;',
    '192.0.2.3 - - [31/Dec/2018:23:00:00 +0330] "GET /y HTTP/1.1" 304 - "-" "Agent/1.0" "-"\r',
    '192.0.2.4 - - [bad +0330] "-" 400 10 "-" "Agent/1.0" "-"',
    '   ',
    '',
]

EXPECTED_CLEANSED = sorted([
    ("192.0.2.1", "01/22/2019 03:56:14", "GET", "/ab2Ccde?p=1", "200", "32.9 KB", "Agent/1.0 (X11, like Y)", "N"),
    ("192.0.2.1", "01/22/2019 03:59:59", "POST", "/p", "302", "0.0 KB", "-", "Y"),
    ("192.0.2.1", "01/22/2019 03:59:59", "POST", "/p", "302", "0.0 KB", "-", "Y"),
    ("192.0.2.2", "01/22/2019 03:10:00", "PUT", "/p", "404", "0.004 KB", "Bot/1.0", "Y"),
    ("192.0.2.2", "01/22/2019 04:00:00", "HEAD", "/h", "200", "1.0 KB", "Agent/2.0 (cut;", "N"),
    ("192.0.2.3", "12/31/2018 23:00:00", "GET", "/y", "304", None, "Agent/1.0", "N"),
    ("192.0.2.4", None, "-", None, "400", "0.01 KB", "Agent/1.0", "N"),
], key=str)


def layers(spark):
    lines = spark.createDataFrame([(i + 1, l) for i, l in enumerate(EDGE_LOG)], "line_no long, line string")
    raw = raw_layer(scan_lines(lines))
    cleansed = cleansed_layer(raw)
    return raw, cleansed, curated_layer(cleansed)


def test_raw_keeps_repeats_and_skips_blank_lines(spark):
    raw, _, _ = layers(spark)
    rows = raw.collect()
    assert len(rows) == 9
    assert len({r.row_id for r in rows}) == 9
    first = rows[0].asDict()
    assert first["datetime"] == "22/Jan/2019:03:56:14"
    assert first["request"] == "/ab2Ccde?p=1"
    assert first["referrer"] == "NA"
    assert rows[7].size == "-"


def test_cleansed_rows(spark):
    _, cleansed, curated = layers(spark)
    rows = cleansed.collect()
    assert sorted([tuple(r)[1:] for r in rows], key=str) == EXPECTED_CLEANSED
    assert sorted(r.row_id for r in rows) == list(range(7))
    cur = {r.row_id: r for r in curated.collect()}
    assert {r.row_id: int(r.status_code) for r in rows} == {k: v.status_code for k, v in cur.items()}
    assert dict(curated.dtypes)["status_code"] == "int"


def test_rollups(spark):
    _, _, curated = layers(spark)
    per_device = agg_per_device(curated)
    assert [tuple(r) for r in per_device.orderBy("row_id").collect()] == [
        (0, "01/22/2019 03", "192.0.2.1", 1, 2, 0),
        (1, "01/22/2019 03", "192.0.2.2", 0, 0, 0),
        (2, "01/22/2019 04", "192.0.2.2", 0, 0, 1),
        (3, "12/31/2018 23", "192.0.2.3", 1, 0, 0),
    ]
    across = agg_across_device(per_device)
    assert [tuple(r) for r in across.orderBy("row_id").collect()] == [
        (0, "01/22/2019 03", 2, 1, 2, 0),
        (1, "01/22/2019 04", 1, 0, 0, 1),
        (2, "12/31/2018 23", 1, 1, 0, 0),
    ]


def test_per_device_null_client_sorts_first(spark):
    # Made-up curated rows: a missing client and methods that count nowhere.
    rows = [(0, None, "03/04/2024 10:00:00", "GET", "/", 200, "1.0 KB", "a", "Y"),
            (1, "10.0.0.1", "03/04/2024 10:00:01", "OPTIONS", "/", 200, "1.0 KB", "a", "Y"),
            (2, "10.0.0.1", "03/04/2024 10:00:02", "get", "/", 200, "1.0 KB", "a", "Y")]
    curated = spark.createDataFrame(rows, "row_id long, client_ip string, datetime string, method string, "
                                          "request string, status_code int, size string, user_agent string, "
                                          "referer_present string")
    got = [tuple(r) for r in agg_per_device(curated).orderBy("row_id").collect()]
    assert got == [(0, "03/04/2024 10", None, 1, 0, 0), (1, "03/04/2024 10", "10.0.0.1", 0, 0, 0)]
    across = agg_across_device(agg_per_device(curated)).first()
    assert (across.no_of_clients, across.no_get) == (1, 1)


def test_status_classes(spark):
    from logmill.operators.rollups import status_classes_per_hour
    _, _, curated = layers(spark)
    got = [tuple(r) for r in status_classes_per_hour(curated).collect()]
    assert got == [("01/22/2019 03", 4, 1, 2, 1, 0, 0), ("01/22/2019 04", 1, 1, 0, 0, 0, 0),
                   ("12/31/2018 23", 1, 0, 1, 0, 0, 0)]
