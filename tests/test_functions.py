"""Scalar rules: scrubbing, sizes, times, status codes, address steps, method draws."""

import pytest
from pyspark.sql import functions as F

from logmill.functions import (
    ip_step, parse_log_time, reassign_method, referrer_default, referrer_flag, scrub_url,
    shift_hour, size_kb, status_as_int, us_time,
)
from tests import brute


def column_values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_scrub_is_one_pass(spark):
    got = column_values(spark, ["/a-b%2Cc,d?=e?p=1?-=", "?page=1", None], scrub_url)
    assert got == ["/ab2Ccde?p=1?=", "?page=1", None]


def test_referrer_default_and_flag(spark):
    got = column_values(spark, ["-", None, "https://x.example/a-b", "NA", "None"], referrer_default)
    assert got == ["NA", "None", "https://x.example/ab", "NA", "None"]
    flags = column_values(spark, ["NA", "None", None, "x"], referrer_flag)
    assert flags == ["N", "Y", "Y", "Y"]


@pytest.mark.parametrize("size, expected", [
    ("0", "0.0 KB"), ("4", "0.004 KB"), ("1000", "1.0 KB"), ("32900", "32.9 KB"),
    ("10000000000", "10000000.0 KB"), ("0032900", "32.9 KB"), ("1234567", "1234.567 KB"),
    ("123456789012345678901234567890", "123456789012345678901234567.89 KB"),
    ("-", None), ("", None), (None, None), ("12a", None), ("-5", None), ("1.5", None),
])
def test_size_kb(spark, size, expected):
    assert column_values(spark, [size], size_kb) == [expected]
    assert brute.kb(size) == expected


TIMES = [
    "22/Jan/2019:03:56:14", "31/Dec/2018:23:00:00", "04/mar/2024:10:00:00", "04/MAR/2024:10:00:00",
    "29/Feb/2024:12:00:00", "29/Feb/2023:12:00:00", "4/Mar/2024:10:00:00", "04/Mar/2024:24:00:00",
    "2024-03-04T10:00:00", "bad", "", None, "04/Mar/2024:10:00:60", "04/Mar/2024:10:00:00 +0100",
    "31/Apr/2024:01:02:03", "04/Mrz/2024:10:00:00", "04/Mar/24:10:00:00",
]


def test_log_time_rules_match_brute_force(spark):
    got = column_values(spark, TIMES, us_time)
    assert [v is None for v in got] == [v is None for v in column_values(spark, TIMES, parse_log_time)]
    assert got == [brute.us_time(t) for t in TIMES]
    assert got[:4] == ["01/22/2019 03:56:14", "12/31/2018 23:00:00", "03/04/2024 10:00:00",
                       "03/04/2024 10:00:00"]


def test_status_as_int(spark):
    values = ["200", " 404 ", "+12", "-3", "200.5", "abc", "99999999999", None, "2147483647", "2147483648"]
    got = column_values(spark, values, status_as_int)
    assert got == [brute.status_int(v) for v in values]
    assert got[:5] == [200, 404, 12, -3, None]


@pytest.mark.parametrize("ip, k, expected", [
    ("192.0.2.1", 1, "192.0.2.2"), ("192.0.2.255", 1, "192.0.3.255"),
    ("192.0.255.255", 1, "192.1.255.255"), ("192.255.255.255", 1, "193.255.255.255"),
    ("255.255.255.255", 1, "10.0.0.0"), ("192.0.2.250", 10, "192.0.7.255"),
    ("2001:db8::1", 5, "2001:db8::1"), ("10.0.0.300", 1, "10.0.0.300"), ("-", 3, "-"),
    ("192.0.2.1", 0, "192.0.2.1"),
])
def test_ip_step_vectors(spark, ip, k, expected):
    df = spark.createDataFrame([(ip, k)], "ip string, k long")
    assert df.select(ip_step(F.col("ip"), F.col("k"))).first()[0] == expected
    assert brute.ip_step(ip, k) == expected


def test_ip_step_closed_form_matches_iteration(spark):
    ips = ["0.0.0.0", "254.254.254.250", "255.255.255.254", "10.0.0.0", "1.2.3.4"]
    ks = [0, 1, 7, 255, 1000, 1011, 1012, 2500, 5000]
    rows = [(ip, k) for ip in ips for k in ks]
    df = spark.createDataFrame(rows, "ip string, k long")
    got = [r[0] for r in df.select(ip_step(F.col("ip"), F.col("k"))).collect()]
    assert got == [brute.ip_step(ip, k) for ip, k in rows]


def test_shift_hour_crosses_days_and_years(spark):
    df = spark.createDataFrame([("[31/Dec/2023:23:30:00", 1), ("[28/Feb/2024:23:00:00", 25),
                                ("[10/Mar/2024:01:59:59", 0)], "t string, k long")
    got = [r[0] for r in df.select(shift_hour(F.col("t"), F.col("k"))).collect()]
    assert got == ["[01/Jan/2024:00:30:00", "[01/Mar/2024:00:00:00", "[10/Mar/2024:01:59:59"]


def test_reassign_method_keeps_the_rest(spark):
    df = spark.createDataFrame([("PUT /p HTTP/1.1", 0), ("DELETE", 1), (None, 2), ("get /x", -4)],
                               "rl string, h long")
    got = [r[0] for r in df.select(reassign_method(F.col("rl"), F.col("h"))).collect()]
    assert got == ["GET /p HTTP/1.1", "POST", None, "HEAD /x"]


def test_times_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 10 March 2024 does not exist in New York; log times are wall-clock text.
        assert column_values(spark, ["10/Mar/2024:02:30:00"], us_time) == ["03/10/2024 02:30:00"]
        df = spark.createDataFrame([("[10/Mar/2024:01:30:00", 1), ("[03/Nov/2024:01:30:00", 1)],
                                   "t string, k long")
        got = [r[0] for r in df.select(shift_hour(F.col("t"), F.col("k"))).collect()]
        assert got == ["[10/Mar/2024:02:30:00", "[03/Nov/2024:02:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stepping_reads_an_address_and_a_time_once(spark):
    from logmill.functions import ip_step, shift_hour
    stepped = spark.range(3).selectExpr("cast(id as string) as a", "id as k").select(
        ip_step(F.col("a"), F.col("k")).alias("ip"), shift_hour(F.col("a"), F.col("k")).alias("time"))  # else their names repeat the formulas
    plan = stepped._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 4 and plan.count("try_make_timestamp_ntz(") <= 1
