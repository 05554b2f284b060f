"""The jobs' results stated in DuckDB SQL, to check the Spark jobs against.

Each constant reads the log tables as views named after them (``access_log``,
``seed_log``) and returns the same columns as the job of the same purpose.
The statements are written independently of the Spark code: lines are split
with one regular expression per field and every rule is spelled out in SQL.
"""

from __future__ import annotations

from logmill.schemas import LOG_FIELDS

_FIELD = """CASE WHEN t[{i}] IS NULL OR t[{i}] = '' THEN NULL
        WHEN t[{i}][1] = '"' AND length(t[{i}]) >= 2 AND strpos(t[{i}][2:], '"') = length(t[{i}]) - 1
            THEN NULLIF(t[{i}][2:-2], '')
        WHEN t[{i}][1] = '"' AND strpos(t[{i}][2:], '"') = 0 THEN NULLIF(t[{i}][2:], '')
        ELSE t[{i}] END AS {name}"""

# {lines} is a relation with a column ``line`` (and any others to keep, listed in {keep}).
_FIELDS_TEMPLATE = """
SELECT {keep}{fields}
FROM (
    SELECT {keep}regexp_extract_all(l, '("[^"]*"|"[^"]*$|[^ ]*)( |$)', 1) AS t
    FROM (SELECT {keep}regexp_replace(line, '\\r$', '') AS l FROM {lines})
    WHERE trim(l, ' ') <> ''
)"""


def _fields(lines: str, keep: list[str]) -> str:
    fields = ",\n       ".join(_FIELD.format(i=i + 1, name=n) for i, n in enumerate(LOG_FIELDS))
    keep_sql = "".join(f"{k}, " for k in keep)
    return _FIELDS_TEMPLATE.format(keep=keep_sql, fields=fields, lines=lines)


_SCRUB = "regexp_replace({c}, '[%,-]|\\?=', '', 'g')"

_RAW_TEMPLATE = """
SELECT {keep}client_ip,
       replace(replace(split_part(time_token, ' ', 1), '[', ''), ']', '') AS datetime,
       split_part(request_line, ' ', 1) AS method,
       CASE WHEN strpos(request_line, ' ') > 0
            THEN """ + _SCRUB.format(c="split_part(request_line, ' ', 2)") + """ END AS request,
       status_code, size,
       CASE WHEN referrer = '-' THEN 'NA' WHEN referrer IS NULL THEN 'None'
            ELSE """ + _SCRUB.format(c="referrer") + """ END AS referrer,
       user_agent
FROM ({fields})"""


def _raw(lines: str, keep: list[str]) -> str:
    return _RAW_TEMPLATE.format(keep="".join(f"{k}, " for k in keep), fields=_fields(lines, keep))


_CLEAN = "NULLIF(trim({c}, ' ' || chr(9)), '')"

_MONTH = ("list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], "
          "lower(substr(datetime, 4, 3)))")

_CURATED_TEMPLATE = """
SELECT client_ip,
       CASE WHEN regexp_full_match(datetime, '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             AND try_cast(substr(datetime, 8, 4) || '-' || lpad(CAST(""" + _MONTH + """ AS VARCHAR), 2, '0')
                          || '-' || substr(datetime, 1, 2) AS DATE) IS NOT NULL
            THEN lpad(CAST(""" + _MONTH + """ AS VARCHAR), 2, '0') || '/' || substr(datetime, 1, 2) || '/'
                 || substr(datetime, 8, 4) || ' ' || substr(datetime, 13, 8) END AS datetime,
       method, request,
       CASE WHEN regexp_full_match(status_code, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(status_code) AS INTEGER) END AS status_code,
       CASE WHEN regexp_full_match(size, '[0-9]+')
            THEN coalesce(NULLIF(ltrim(substr(lpad(size, CAST(greatest(length(size), 4) AS INTEGER), '0'), 1,
                                              CAST(greatest(length(size), 4) AS INTEGER) - 3), '0'), ''), '0')
                 || '.' || coalesce(NULLIF(rtrim(right(lpad(size, CAST(greatest(length(size), 4) AS INTEGER), '0'), 3), '0'), ''), '0')
                 || ' KB' END AS size,
       user_agent,
       CASE WHEN referrer = 'NA' THEN 'N' ELSE 'Y' END AS referer_present
FROM (SELECT DISTINCT """ + ", ".join(_CLEAN.format(c=c) + f" AS {c}" for c in
                                      ["client_ip", "datetime", "method", "request", "status_code",
                                       "size", "referrer", "user_agent"]) + """
      FROM ({raw}))"""


def curated_rows_sql(lines: str) -> str:
    """Curated rows (without ids) of a relation of log lines."""
    return _CURATED_TEMPLATE.format(raw=_raw(lines, []))


def per_device_sql(lines: str) -> str:
    """Per-device hourly rollup of a relation of log lines."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY day_hour, client_ip NULLS FIRST) - 1 AS BIGINT) AS row_id,
       day_hour, client_ip, no_get, no_post, no_head
FROM (
    SELECT split_part(datetime, ':', 1) AS day_hour, client_ip,
           count(*) FILTER (WHERE method = 'GET') AS no_get,
           count(*) FILTER (WHERE method = 'POST') AS no_post,
           count(*) FILTER (WHERE method = 'HEAD') AS no_head
    FROM ({curated_rows_sql(lines)})
    WHERE datetime IS NOT NULL
    GROUP BY 1, 2
)"""


def across_device_sql(lines: str) -> str:
    """Across-device hourly rollup of a relation of log lines."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY day_hour) - 1 AS BIGINT) AS row_id, day_hour,
       count(client_ip) AS no_of_clients, CAST(sum(no_get) AS BIGINT) AS no_get,
       CAST(sum(no_post) AS BIGINT) AS no_post, CAST(sum(no_head) AS BIGINT) AS no_head
FROM ({per_device_sql(lines)})
GROUP BY day_hour"""


def status_classes_sql(lines: str) -> str:
    """Hourly requests by status class of a relation of log lines."""
    return f"""
SELECT split_part(datetime, ':', 1) AS day_hour, count(*) AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS no_2xx,
       count(*) FILTER (WHERE status_code BETWEEN 300 AND 399) AS no_3xx,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS no_4xx,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS no_5xx,
       count(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 599) AS no_other
FROM ({curated_rows_sql(lines)})
WHERE datetime IS NOT NULL
GROUP BY 1
ORDER BY 1"""


# Stored log lines as eleven positional fields.
ACCESS_LOG_FIELDS_SQL = _fields("access_log", ["file_name", "line_no"])

# Raw columns of every non-blank stored line, keyed by file and line number.
ACCESS_LOG_RAW_ROWS_SQL = _raw("access_log", ["file_name", "line_no"])

# Hourly per-client GET/POST/HEAD counts of the access log, numbered by hour text then client.
ACCESS_LOG_PER_DEVICE_SQL = per_device_sql("access_log")

# Hourly clients and GET/POST/HEAD totals of the access log, numbered by hour text.
ACCESS_LOG_ACROSS_DEVICE_SQL = across_device_sql("access_log")

# Hourly requests of the access log by status class.
ACCESS_LOG_STATUS_CLASSES_SQL = status_classes_sql("access_log")

# Row count of each of the five tables built from the access log.
LAYER_ROW_COUNTS_SQL = f"""
SELECT table_name, row_count FROM (
    SELECT 1 AS k, 'raw_log_details' AS table_name, count(*) AS row_count FROM ({_raw('access_log', [])})
    UNION ALL SELECT 2, 'cleansed_log_details', count(*) FROM ({curated_rows_sql('access_log')})
    UNION ALL SELECT 3, 'curated_log_details', count(*) FROM ({curated_rows_sql('access_log')})
    UNION ALL SELECT 4, 'log_agg_per_device', count(*) FROM ({per_device_sql('access_log')})
    UNION ALL SELECT 5, 'log_agg_across_device', count(*) FROM ({across_device_sql('access_log')})
) ORDER BY k"""

# Every access-log line as an unkeyed UTF-8 message.
ACCESS_LOG_MESSAGES_SQL = "SELECT CAST(NULL AS BLOB) AS key, encode(line) AS value FROM access_log"

# Seed log fields written back as log lines, NULL fields as '-'.
RENDERED_SEED_LINES_SQL = f"""
SELECT line_no,
       concat_ws(' ', coalesce(client_ip, '-'), coalesce(ident, '-'), coalesce(auth_user, '-'),
                 coalesce(time_token, '-'), coalesce(offset_token, '-'),
                 '"' || coalesce(request_line, '-') || '"', coalesce(status_code, '-'),
                 coalesce(size, '-'), '"' || coalesce(referrer, '-') || '"',
                 '"' || coalesce(user_agent, '-') || '"', '"' || coalesce(trailer, '-') || '"') AS line
FROM ({_fields('seed_log', ['line_no'])})"""


_ACCESS_FIELDS = _fields("access_log", ["file_name", "line_no"])

# Time text of a column named datetime as MM/dd/yyyy HH:mm:ss, NULL unless a valid log time.
_US_TIME = ("CASE WHEN regexp_full_match(datetime, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
            " AND try_cast(substr(datetime, 8, 4) || '-' || lpad(CAST(" + _MONTH + " AS VARCHAR), 2, '0')"
            " || '-' || substr(datetime, 1, 2) AS DATE) IS NOT NULL"
            " THEN lpad(CAST(" + _MONTH + " AS VARCHAR), 2, '0') || '/' || substr(datetime, 1, 2) || '/'"
            " || substr(datetime, 8, 4) || ' ' || substr(datetime, 13, 8) END")

# Size text of a column named size in kilobytes, NULL unless digits only.
_KB = ("CASE WHEN regexp_full_match(size, '[0-9]+') THEN"
       " coalesce(NULLIF(ltrim(substr(lpad(size, CAST(greatest(length(size), 4) AS INTEGER), '0'), 1,"
       " CAST(greatest(length(size), 4) AS INTEGER) - 3), '0'), ''), '0') || '.' ||"
       " coalesce(NULLIF(rtrim(right(lpad(size, CAST(greatest(length(size), 4) AS INTEGER), '0'), 3), '0'), ''), '0')"
       " || ' KB' END")

# The seven kept fields of every stored line, named as in the raw layer.
SELECTED_LOG_FIELDS_SQL = ACCESS_LOG_RAW_ROWS_SQL

# Request line with its method and unscrubbed target.
SPLIT_REQUEST_SQL = f"""
SELECT file_name, line_no, request_line, split_part(request_line, ' ', 1) AS method,
       CASE WHEN strpos(request_line, ' ') > 0 THEN split_part(request_line, ' ', 2) END AS target
FROM ({_ACCESS_FIELDS})"""

# Time field and its text without brackets.
STRIPPED_TIMES_SQL = f"""
SELECT file_name, line_no, time_token,
       replace(replace(split_part(time_token, ' ', 1), '[', ''), ']', '') AS datetime
FROM ({_ACCESS_FIELDS})"""

# Request target and referrer before and after scrubbing.
SCRUBBED_URLS_SQL = f"""
SELECT file_name, line_no, target, {_SCRUB.format(c='target')} AS request,
       referrer, {_SCRUB.format(c='referrer')} AS scrubbed_referrer
FROM (SELECT *, CASE WHEN strpos(request_line, ' ') > 0 THEN split_part(request_line, ' ', 2) END AS target
      FROM ({_ACCESS_FIELDS}))"""

# Referrer field and its raw-layer value.
REFERRER_DEFAULTS_SQL = f"""
SELECT file_name, line_no, referrer,
       CASE WHEN referrer = '-' THEN 'NA' WHEN referrer IS NULL THEN 'None'
            ELSE {_SCRUB.format(c='referrer')} END AS raw_referrer
FROM ({_ACCESS_FIELDS})"""

# Landed referrer and its Y/N flag.
REFERRER_FLAGS_SQL = """
SELECT row_id, referrer, CASE WHEN referrer = 'NA' THEN 'N' ELSE 'Y' END AS referer_present
FROM raw_landing"""

# Landed size and its kilobyte text.
LANDED_SIZES_KB_SQL = f"SELECT row_id, size, {_KB} AS size_kb FROM raw_landing"

# Landed time text and its MM/dd/yyyy HH:mm:ss form.
LANDED_US_TIMES_SQL = f"SELECT row_id, datetime, {_US_TIME} AS us_datetime FROM raw_landing"

# Distinct cleaned landed rows over the eight value columns.
DISTINCT_LANDED_REQUESTS_SQL = "SELECT DISTINCT " + ", ".join(
    _CLEAN.format(c=c) + f" AS {c}" for c in
    ["client_ip", "datetime", "method", "request", "status_code", "size", "referrer", "user_agent"]
) + " FROM raw_landing"
