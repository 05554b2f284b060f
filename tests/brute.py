"""Plain-Python statement of the log rules, row by row, to check the Spark jobs against.

Slow and single-threaded on purpose: it follows the rules literally so
that it can serve as an independent answer on small inputs.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

FIELDS = ["client_ip", "ident", "auth_user", "time_token", "offset_token", "request_line",
          "status_code", "size", "referrer", "user_agent", "trailer"]
RAW = ["client_ip", "datetime", "method", "request", "status_code", "size", "referrer", "user_agent"]
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def is_blank(line: str) -> bool:
    return line.strip(" ") == ""


def parse(line: str) -> list | None:
    """Eleven fields of a line, or None for a blank line."""
    if line.endswith("\r"):
        line = line[:-1]
    if is_blank(line):
        return None
    out, i, n = [], 0, len(line)
    while len(out) < 11 and i <= n:
        if i < n and line[i] == '"':
            j = line.find('"', i + 1)
            if j == -1:
                out.append(line[i + 1:])
                break
            out.append(line[i + 1:j])
            space = line.find(" ", j + 1)
            if space == -1:
                break
            i = space + 1
        else:
            j = line.find(" ", i)
            if j == -1:
                out.append(line[i:])
                break
            out.append(line[i:j])
            i = j + 1
    out = [None if v == "" else v for v in out]
    return out + [None] * (11 - len(out))


def scrub(v):
    return None if v is None else re.sub(r"[%,-]|\?=", "", v)


def raw_values(f: list) -> tuple:
    rec = dict(zip(FIELDS, f))
    rl = rec["request_line"]
    tt = rec["time_token"]
    ref = rec["referrer"]
    return (
        rec["client_ip"],
        None if tt is None else tt.split(" ")[0].replace("[", "").replace("]", ""),
        None if rl is None else rl.split(" ")[0],
        None if rl is None or len(rl.split(" ")) < 2 else scrub(rl.split(" ")[1]),
        rec["status_code"],
        rec["size"],
        "NA" if ref == "-" else ("None" if ref is None else scrub(ref)),
        rec["user_agent"],
    )


def clean(v):
    if v is None:
        return None
    v = v.strip(" \t")
    return None if v == "" else v


def us_time(v):
    if v is None or not re.fullmatch(r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", v):
        return None
    mon = v[3:6].lower()
    if mon not in MONTHS:
        return None
    try:
        t = dt.datetime(int(v[7:11]), MONTHS.index(mon) + 1, int(v[0:2]),
                        int(v[12:14]), int(v[15:17]), int(v[18:20]))
    except ValueError:
        return None
    return t.strftime("%m/%d/%Y %H:%M:%S")


def kb(v):
    if v is None or not re.fullmatch(r"[0-9]+", v):
        return None
    n = int(v)
    frac = f"{n % 1000:03d}".rstrip("0") or "0"
    return f"{n // 1000}.{frac} KB"


def status_int(v):
    if v is None or not re.fullmatch(r" *[+-]?[0-9]+ *", v):
        return None
    n = int(v.strip())
    return n if -2**31 <= n < 2**31 else None


def cleansed(raw_rows) -> list[tuple]:
    """Cleansed rows without ids: client, time, method, request, status, size, agent, flag."""
    distinct = {tuple(clean(v) for v in r) for r in raw_rows}
    out = []
    for r in distinct:
        c = dict(zip(RAW, r))
        out.append((c["client_ip"], us_time(c["datetime"]), c["method"], c["request"],
                    c["status_code"], kb(c["size"]), c["user_agent"],
                    "N" if c["referrer"] == "NA" else "Y"))
    return out


def per_device(cleansed_rows) -> list[tuple]:
    """(day_hour, client, get, post, head), ordered by hour text then client, NULL first."""
    counts: dict = {}
    for client, when, method, *_ in cleansed_rows:
        if when is None:
            continue
        key = (when.split(":")[0], client)
        c = counts.setdefault(key, [0, 0, 0])
        for i, m in enumerate(("GET", "POST", "HEAD")):
            c[i] += method == m
    keys = sorted(counts, key=lambda k: (k[0], k[1] is not None, k[1] or ""))
    return [(k[0], k[1], *counts[k]) for k in keys]


def across(per_device_rows) -> list[tuple]:
    hours: dict = {}
    for hour, client, g, p, h in per_device_rows:
        a = hours.setdefault(hour, [0, 0, 0, 0])
        a[0] += client is not None
        a[1] += g
        a[2] += p
        a[3] += h
    return [(k, *hours[k]) for k in sorted(hours)]


def ip_step(ip: str, k: int) -> str:
    parts = ip.split(".")
    ok = len(parts) == 4 and all(re.fullmatch(r"25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]", p) for p in parts)
    if not ok:
        return ip
    octets = [int(p) for p in parts]
    for _ in range(k):
        for i in (3, 2, 1, 0):
            if octets[i] < 255:
                octets[i] += 1
                break
        else:
            octets = [10, 0, 0, 0]
    return ".".join(map(str, octets))


def multiset(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
