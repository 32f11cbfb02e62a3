"""Building blocks of the reference SQL (DuckDB dialect) that tests compare queries with.

The SQL restates each query's definition independently of the DataFrame
code: the same line rules, a field split by regular expression, strict
number and time checks, and exact decimal rounding done in integers.
"""

from __future__ import annotations

from ledgerline.functions.text import WHITESPACE

# The white-space set of the library's trimming, as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
FIELD_RE = r""",("(?:[^"]|"")*"?[^,]*|[^,]*)"""
INT_RE = r"^[+-]?[0-9]+$"
DEC_RE = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def trim(expr: str) -> str:
    return f"trim({expr}, {WS})"


def decode(expr: str) -> str:
    """Unquote and trim one raw field."""
    body = f"""replace(regexp_extract({expr}, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract({expr}, '^"(?:[^"]|"")*"?(.*)$', 1)"""
    return trim(f"""CASE WHEN starts_with({expr}, '"') THEN {body} ELSE {expr} END""")


def records(table: str, prefixes: tuple[str, ...], extra: str = "") -> str:
    """SELECT of data lines with ``n`` (field count) and ``v`` (trimmed fields, 1-based list)."""
    not_header = " AND ".join(f"NOT starts_with(s, '{p}')" for p in prefixes)
    return f"""
    SELECT file, line_no, line{extra}, len(raw) AS n, list_transform(raw, lambda x: {decode("x")}) AS v
    FROM (
      SELECT *, regexp_extract_all(',' || s, '{FIELD_RE}', 1) AS raw
      FROM (SELECT *, {trim("coalesce(line, '')")} AS s FROM {table})
      WHERE s <> '' AND {not_header}
    )"""


def as_long(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{INT_RE}') THEN try_cast({expr} AS BIGINT) END"


def as_double(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '{DEC_RE}') AND isfinite(try_cast({expr} AS DOUBLE)) "
        f"THEN try_cast({expr} AS DOUBLE) END"
    )


def as_exact(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{DEC_RE}') THEN try_cast({expr} AS DECIMAL(38,10)) END"


def round_sum(expr: str, places: int = 2) -> str:
    """Exact decimal sum rounded half away from zero, as DOUBLE."""
    return f"CAST(round(sum(CAST({expr} AS DECIMAL(38,10))), {places}) AS DOUBLE)"


def round_ratio(total: str, count: str, places: int) -> str:
    """``total / count`` rounded half away from zero in integer arithmetic, as DOUBLE."""
    units = f"CAST(abs({total}) * 10000000000 AS HUGEINT)"
    step = f"(CAST({count} AS HUGEINT) * {10 ** (10 - places)})"
    q = f"(({units} * 2 + {step}) // ({step} * 2))"
    return f"CAST(sign({total}) * {q} AS DOUBLE) / {10 ** places}"


def event_time(expr: str) -> str:
    """Accepted event time of ``expr`` as a UTC TIMESTAMP, else NULL."""
    c = f"replace(replace({expr}, ' UTC', ''), 'Z', '')"
    dashed = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})[ T]([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(\.([0-9]{1,6}))?(([+-])([0-9]{2}):([0-9]{2}))?$"
    base = f"try_strptime(regexp_extract({c}, '{dashed}', 1) || ' ' || regexp_extract({c}, '{dashed}', 2), '%Y-%m-%d %H:%M:%S')"
    frac = f"coalesce(try_cast(rpad(nullif(regexp_extract({c}, '{dashed}', 4), ''), 6, '0') AS BIGINT), 0)"
    sign = f"CASE regexp_extract({c}, '{dashed}', 6) WHEN '-' THEN -1 ELSE 1 END"
    off = f"coalesce(try_cast(regexp_extract({c}, '{dashed}', 7) AS BIGINT) * 60 + try_cast(regexp_extract({c}, '{dashed}', 8) AS BIGINT), 0)"
    dashed_ts = f"{base} + to_microseconds({frac}) - to_minutes({sign} * {off})"
    compact = r"^[0-9]{8}T[0-9]{6}$"
    return (
        f"CASE WHEN regexp_matches({c}, '{dashed}') THEN {dashed_ts} "
        f"WHEN regexp_matches({c}, '{compact}') THEN try_strptime({c}, '%Y%m%dT%H%M%S') END"
    )


def window_start(ts: str, seconds: int) -> str:
    """Epoch-aligned window start of ``ts`` for windows of ``seconds``."""
    return f"make_timestamp((epoch_us({ts}) // {seconds * 1_000_000}) * {seconds * 1_000_000})"


def label(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%d %H:%M:%S UTC')"
