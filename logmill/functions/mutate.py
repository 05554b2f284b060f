"""Repeatable mutations used to grow a seed log: address steps, hour shifts, methods."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmill.functions.fields import format_log_time, parse_log_time

# An octet written the canonical way: 0-255 without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

# Address a step restarts from once every octet is 255.
RESTART_OCTETS = (10, 0, 0, 0)

# Methods a mutated request line can get.
MUTATION_METHODS = ["GET", "POST", "HEAD"]


def repeatable_hash(seed: int, *cols: Column) -> Column:
    """A 64-bit hash of the seed and the given columns; equal input, equal hash."""
    return F.xxhash64(F.lit(seed), *cols)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _fill_from_right(octets: list[Column], steps: Column) -> list[Column]:
    """Spend ``steps`` raising octets to 255, rightmost first."""
    out = []
    for i, octet in enumerate(octets):
        left = steps - sum((F.lit(255) - o for o in octets[i + 1:]), F.lit(0))
        out.append(octet + F.least(F.greatest(left, F.lit(0)), F.lit(255) - octet))
    return out


def ip_step(ip: Column, k: Column) -> Column:
    """The address after ``k`` steps.

    A step adds 1 to the rightmost octet below 255 and leaves the others, so
    192.0.2.255 becomes 192.0.3.255; 255.255.255.255 becomes 10.0.0.0, and
    stepping goes on from there. Text that is not an IPv4 address is kept.
    In closed form: ``cap`` steps fill the address to all-255, the next one
    restarts, and from the restart address a full cycle is 1011 steps.
    """
    k = k.cast("long")
    restart = [F.lit(v).cast("long") for v in RESTART_OCTETS]
    cycle = 1020 - sum(RESTART_OCTETS) + 1

    def stepped(parts: Column) -> Column:
        octets = [parts[f"o{i}"] for i in range(4)]
        over = k - (F.lit(1020) - sum(octets[1:], octets[0]))
        direct, wrapped = _fill_from_right(octets, k), _fill_from_right(restart, F.pmod(over - 1, F.lit(cycle)))
        render = lambda parts: F.concat_ws(".", *[p.cast("string") for p in parts])
        return F.when(over <= 0, render(direct)).otherwise(render(wrapped))

    rendered = _once(F.struct(*[F.regexp_extract(ip, IPV4_PATTERN, i + 1).cast("long").alias(f"o{i}") for i in range(4)]), stepped)
    return F.when(ip.rlike(IPV4_PATTERN), rendered).otherwise(ip)


def shift_hour(time_token: Column, hours: Column) -> Column:
    """A ``[dd/MMM/yyyy:HH:mm:ss`` field moved by whole hours (plain calendar arithmetic)."""
    ts = parse_log_time(F.regexp_replace(time_token, r"^\[", ""))
    moved = F.timestamp_add("HOUR", hours, ts)
    return F.concat(F.lit("["), _once(moved, format_log_time))


def reassign_method(request_line: Column, choice: Column) -> Column:
    """Replace the first word of a request line by GET, POST or HEAD, picked by ``choice``."""
    methods = F.array(*[F.lit(m) for m in MUTATION_METHODS])
    method = F.get(methods, F.pmod(choice, F.lit(len(MUTATION_METHODS))).cast("int"))
    space = F.instr(request_line, " ")
    rest = F.when(space > 0, F.substring(request_line, space, F.length(request_line))).otherwise(F.lit(""))
    return F.when(request_line.isNotNull(), F.concat(method, rest))
