"""Field-level rules of the raw, cleansed and curated layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from request targets and referrers, plus the pair "?=",
# removed in one left-to-right pass ("?-=" becomes "?=").
SCRUB_PATTERN = r"[%,-]|\?="

# Layout of a log time after its brackets are removed: dd/MMM/yyyy:HH:mm:ss.
LOG_TIME_PATTERN = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Layout of the field after the time: the server's offset from UTC and the closing bracket.
OFFSET_PATTERN = r"^[+-]([01][0-9]|2[0-3])[0-5][0-9]\]\z"

# Day partition of rows without a valid time. A NULL partition can't be named in a list of days.
NO_DAY = "none"

# English month abbreviations, in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _month_number(abbreviation: Column) -> Column:
    """1-12 for a lower-case English month abbreviation, else NULL."""
    pairs = [x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(i))]
    return F.create_map(*pairs)[abbreviation]


def strip_trailing_cr(line: Column) -> Column:
    """Drop one carriage return that ends a line."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """True for an empty line or one made only of spaces."""
    return F.length(F.btrim(line, F.lit(" "))) == 0


def request_method(request_line: Column) -> Column:
    """Request line before its first space, or the whole field if it has none."""
    return F.substring_index(request_line, " ", 1)


def request_target(request_line: Column) -> Column:
    """Text between the first and second space; NULL without a second token."""
    return F.get(F.split(request_line, " "), 1)


def scrub_url(text: Column) -> Column:
    """Remove every %, comma and - and every ?= pair (lossy, not URL decoding)."""
    return F.regexp_replace(text, SCRUB_PATTERN, "")


def referrer_default(referrer: Column) -> Column:
    """"-" becomes NA, a missing referrer the text None, others are scrubbed."""
    return (F.when(referrer == "-", F.lit("NA"))
            .when(referrer.isNull(), F.lit("None"))
            .otherwise(scrub_url(referrer)))


def strip_brackets(time_token: Column) -> Column:
    """Time field up to its first space, without [ and ]."""
    return F.translate(F.substring_index(time_token, " ", 1), "[]", "")


def clean_text(text: Column) -> Column:
    """Trim spaces and tabs at both ends; an empty result becomes NULL."""
    return F.nullif(F.btrim(text, F.lit(" \t")), F.lit(""))


def _log_time_part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length)


def _log_time_valid(text: Column) -> Column:
    """The text has the layout and names a real calendar time."""
    stamp = F.try_make_timestamp_ntz(
        _log_time_part(text, 8, 4).cast("int"), _month_number(F.lower(_log_time_part(text, 4, 3))),
        _log_time_part(text, 1, 2).cast("int"), _log_time_part(text, 13, 2).cast("int"),
        _log_time_part(text, 16, 2).cast("int"), _log_time_part(text, 19, 2).cast("int"))
    return text.rlike(LOG_TIME_PATTERN) & stamp.isNotNull()


def parse_log_time(text: Column) -> Column:
    """Parse dd/MMM/yyyy:HH:mm:ss (month in any case) as a wall-clock TIMESTAMP_NTZ.

    Anything else, including impossible dates, one-digit days, ISO times and
    hour 24, gives NULL. One pattern match checks the layout; the parts then
    sit at fixed positions.
    """
    stamp = F.try_make_timestamp_ntz(
        _log_time_part(text, 8, 4).cast("int"), _month_number(F.lower(_log_time_part(text, 4, 3))),
        _log_time_part(text, 1, 2).cast("int"), _log_time_part(text, 13, 2).cast("int"),
        _log_time_part(text, 16, 2).cast("int"), _log_time_part(text, 19, 2).cast("int"))
    return F.when(text.rlike(LOG_TIME_PATTERN), stamp)


def utc_seconds(time_token: Column, offset_token: Column) -> Column:
    """Unix time of a request: its wall-clock time minus the server's offset from UTC.

    NULL when the time is not a valid log time or the offset is not +hhmm] or -hhmm].
    """
    wall_clock = parse_log_time(F.btrim(strip_brackets(time_token), F.lit(" \t")))
    # One difference, so that the parse of the time stands in the plan once.
    seconds = (wall_clock - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second").cast("long")
    hours = F.substring(offset_token, 2, 2).cast("int")
    minutes = F.substring(offset_token, 4, 2).cast("int")
    ahead = F.when(offset_token.startswith("-"), F.lit(-1)).otherwise(F.lit(1)) * (hours * 3600 + minutes * 60)
    return F.when(offset_token.rlike(OFFSET_PATTERN), seconds - ahead)


def utc_hour(seconds: Column) -> Column:
    """The UTC hour of a Unix time as MM/dd/yyyy HH, whatever the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    hour = F.floor(F.pmod(seconds, F.lit(86400)) / 3600)
    return F.concat(_two(F.month(day)), F.lit("/"), _two(F.dayofmonth(day)), F.lit("/"),
                    F.lpad(F.year(day).cast("string"), 4, "0"), F.lit(" "), _two(hour))


def us_time(text: Column) -> Column:
    """dd/MMM/yyyy:HH:mm:ss text as MM/dd/yyyy HH:mm:ss, the same wall-clock time.

    Built from the text itself, so no session time zone (and no daylight-
    saving gap) can move an hour; text that is not a valid log time is NULL.
    """
    month = F.lpad(_month_number(F.lower(_log_time_part(text, 4, 3))).cast("string"), 2, "0")
    rendered = F.concat(month, F.lit("/"), _log_time_part(text, 1, 2), F.lit("/"),
                        _log_time_part(text, 8, 4), F.lit(" "), _log_time_part(text, 13, 8))
    return F.when(_log_time_valid(text), rendered)


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def format_log_time(ts: Column) -> Column:
    """Print a TIMESTAMP_NTZ as dd/MMM/yyyy:HH:mm:ss with English month names.

    The fields are read from the wall-clock value itself, never through a
    time zone.
    """
    names = F.array(*[F.lit(m.capitalize()) for m in MONTHS])
    return F.concat(_two(F.dayofmonth(ts)), F.lit("/"), F.get(names, F.month(ts) - 1), F.lit("/"),
                    F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit(":"), _two(F.hour(ts)), F.lit(":"),
                    _two(F.minute(ts)), F.lit(":"), _two(F.second(ts)))


def size_kb(size: Column) -> Column:
    """Bytes as decimal kilobytes: 0 -> '0.0 KB', 4 -> '0.004 KB', 32900 -> '32.9 KB'.

    Works on the digit text itself, so sizes of any length stay exact; text
    that is not made of digits only gives NULL.
    """
    digits = F.lpad(size, F.greatest(F.length(size), F.lit(4)), "0")
    n = F.length(digits)
    whole = F.regexp_replace(F.substring(digits, F.lit(1), n - 3), r"^0+(?=.)", "")
    frac = F.regexp_replace(F.substring(digits, n - 2, F.lit(3)), r"0+\z", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.when(size.rlike(r"^[0-9]+\z"), F.concat(whole, F.lit("."), frac, F.lit(" KB")))


def referrer_flag(referrer: Column) -> Column:
    """N when the referrer is NA, otherwise Y (a missing referrer counts as present)."""
    return F.when(referrer == "NA", F.lit("N")).otherwise(F.lit("Y"))


def day_hour(us_time: Column) -> Column:
    """Text before the first colon of MM/dd/yyyy HH:mm:ss, i.e. MM/dd/yyyy HH."""
    return F.substring_index(us_time, ":", 1)


def day_partition(us_time: Column) -> Column:
    """Day of MM/dd/yyyy text as yyyy-MM-dd, which sorts by date and suits folder names; NO_DAY for NULL."""
    return F.coalesce(F.regexp_replace(us_time, "^(..)/(..)/(....).*", "$3-$1-$2"), F.lit(NO_DAY))


def status_as_int(status: Column) -> Column:
    """Optional sign and decimal digits, maybe space-padded, as INT; else NULL."""
    return F.when(status.rlike(r"^ *[+-]?[0-9]+ *\z"), status.try_cast("int"))


def count_method(method: Column, name: str) -> Column:
    """Number of rows whose method is exactly ``name``; 0 when none matches."""
    return F.count_if(method == F.lit(name))
