"""Column-to-column functions: parsing, normalising and mutating log fields.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from logmill.functions.fields import (
    NO_DAY, clean_text, count_method, day_hour, day_partition, format_log_time, is_blank,
    parse_log_time, referrer_default, referrer_flag, request_method, request_target,
    scrub_url, size_kb, status_as_int, strip_brackets, strip_trailing_cr, us_time,
    utc_hour, utc_seconds,
)
from logmill.functions.mutate import (
    ip_step, reassign_method, repeatable_hash, shift_hour,
)
from logmill.functions.lines import parse_log_fields, render_log_line
