"""Log line <-> eleven positional fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmill.functions.fields import strip_trailing_cr
from logmill.schemas import LOG_FIELDS, LOG_LINE_SCHEMA

# Reader options of a log line: single spaces separate fields, a field that
# opens with a double quote runs to the next one, and there is no escape
# character (log text holds literal backslashes such as \x16\x03). The parser
# takes U+FFFF, which is no character, for the end of its input, so that one
# can serve as the escape: it never reaches the parser. The buffer is made anew
# for every line, a million characters by default; longer lines fill it repeatedly.
LINE_OPTIONS = {
    "sep": " ",
    "quote": '"',
    "escape": "\uffff",
    "mode": "PERMISSIVE",
    "nullValue": "",
    "inputBufferSize": "4096",
}

# Fields written inside double quotes when a line is rendered.
QUOTED_FIELDS = {"request_line", "referrer", "user_agent", "trailer"}

# Lines that the parser would misread as they are: with text between the closing quote of a
# field and the next space, a last field of quotes alone, a carriage return at the end, or U+FFFF.
# One search tells them from the rest, so that ordinary lines are parsed without being rewritten.
# It may also match others, which CLOSED_FIELD then leaves as they are. Each case starts with
# one character, which keeps the search fast.
UNUSUAL_LINE = r'"(?<![^ ]")(?:[^"]*"[^ ]|"?\z)|\r\z|\x{FFFF}'

# One field after the other; only the first form has text after the closing quote.
CLOSED_FIELD = r'\G(?:("[^"]*")[^ ]+( |\z)|((?:"[^"]*"|[^" ][^ ]*|)(?: |\z)))'


def _end_at_closing_quote(line: Column) -> Column:
    """``line`` without text that stands between a closing quote and the next space."""
    return F.regexp_replace(line, CLOSED_FIELD, "$1$2$3")


def _without_empty_last_quotes(line: Column) -> Column:
    """``line`` without a last field of quotes alone, which the CSV parser would read as a quote."""
    return F.regexp_replace(line, r'(?:^| )""?\z', " ")


def parse_log_fields(line: Column) -> Column:
    """Struct of the eleven text fields of a line, by the declared line schema.

    Two adjacent spaces give a NULL field and shift the later ones, an
    unclosed quote takes the rest of the line, missing trailing fields are
    NULL and fields after the eleventh are ignored. A carriage return that
    ends the line belongs to no field, nor does text between a closing quote
    and the next space. Values are not trimmed or decoded; only U+FFFF, which
    text may not hold, is read as U+FFFD.
    """
    # Each step names the one before once: repeated steps make code that Java only interprets.
    known = F.translate(strip_trailing_cr(line), "\uffff", "\ufffd")
    mended = _without_empty_last_quotes(_end_at_closing_quote(known))
    tidy = F.when(line.rlike(UNUSUAL_LINE), mended).otherwise(line)
    return F.from_csv(tidy, LOG_LINE_SCHEMA.simpleString(), LINE_OPTIONS)


def render_log_line(*fields: Column) -> Column:
    """Join the eleven fields back into a line, NULL written as '-'.

    The request line, referrer, agent and trailer are always quoted, so a
    line rendered from parsed fields parses back to the same fields.
    """
    if len(fields) != len(LOG_FIELDS):
        raise ValueError(f"expected {len(LOG_FIELDS)} fields, got {len(fields)}")
    parts = []
    for name, col in zip(LOG_FIELDS, fields):
        text = F.coalesce(col, F.lit("-"))
        parts.append(F.concat(F.lit('"'), text, F.lit('"')) if name in QUOTED_FIELDS else text)
    return F.concat_ws(" ", *parts)
