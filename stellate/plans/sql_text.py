"""DuckDB expressions for the reference SQL that states expected results.

The reference SQL lives beside each job as a module constant; these helpers
spell the shared rules (accepted date layouts, number shapes, cleaned place
keys) once, in DuckDB's dialect, so every statement applies them the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

# Spark datetime layout -> (DuckDB strptime format, regular expression of its shape).
DATE_FORMATS = {
    "M/d/yyyy": ("%m/%d/%Y", r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"),
    "M-d-yyyy": ("%m-%d-%Y", r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}"),
    "yyyy/M/d": ("%Y/%m/%d", r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"),
    "yyyy-M-d": ("%Y-%m-%d", r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"),
    "dd.MM.yyyy": ("%d.%m.%Y", r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"),
}
DEFAULT_LAYOUTS = ("M/d/yyyy", "M-d-yyyy", "yyyy/M/d", "yyyy-M-d")

INT_RE = r"[+-]?(0|[1-9][0-9]*)"
DIGITS_RE = r"[+-]?[0-9]+"
DECIMAL_RE = r"[+-]?[0-9]+\.[0-9]+([eE][+-]?[0-9]+)?"


def date(x: str, layouts: Sequence[str] = DEFAULT_LAYOUTS) -> str:
    """Date from text ``x`` in one of the layouts, else NULL."""
    arms = " ".join(
        f"WHEN regexp_full_match({x}, '{DATE_FORMATS[l][1]}') "
        f"THEN CAST(try_strptime({x}, '{DATE_FORMATS[l][0]}') AS DATE)" for l in layouts)
    return f"(CASE {arms} END)"


def timestamp(x: str, layouts: Sequence[str] = DEFAULT_LAYOUTS) -> str:
    """Local timestamp from ``date[ T]H:mm[:ss[.f]]`` text, else NULL."""
    dates = "|".join(DATE_FORMATS[l][1] for l in layouts)
    shape = f"({dates})[ T]([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9])(\\.([0-9]{{1,6}}))?)?"
    day = date(f"regexp_extract({x}, '{shape}', 1)", layouts)
    secs = f"coalesce(TRY_CAST(nullif(regexp_extract({x}, '{shape}', 5), '') AS INTEGER), 0)"
    micros = f"coalesce(TRY_CAST(rpad(nullif(regexp_extract({x}, '{shape}', 7), ''), 6, '0') AS INTEGER), 0)"
    return (f"(CASE WHEN regexp_full_match({x}, '{shape}') THEN CAST({day} AS TIMESTAMP)"
            f" + to_hours(CAST(regexp_extract({x}, '{shape}', 2) AS INTEGER))"
            f" + to_minutes(CAST(regexp_extract({x}, '{shape}', 3) AS INTEGER))"
            f" + to_seconds({secs}) + to_microseconds({micros}) END)")


def number(x: str) -> str:
    """Double from a 64-bit whole number or decimal text, else NULL."""
    return (f"(CASE WHEN (regexp_full_match({x}, '{INT_RE}') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"
            f" OR regexp_full_match({x}, '{DECIMAL_RE}') THEN TRY_CAST({x} AS DOUBLE) END)")


def whole(x: str, bits: int = 32, leading_zeros: bool = False) -> str:
    target = "INTEGER" if bits == 32 else "BIGINT"
    shape = DIGITS_RE if leading_zeros else INT_RE
    return f"(CASE WHEN regexp_full_match({x}, '{shape}') THEN TRY_CAST({x} AS {target}) END)"


def country_key(x: str = "country_region") -> str:
    return f"lower(trim({x}))"


def province_key(x: str = "province_state") -> str:
    return f"(CASE WHEN lower(trim({x})) IN ('', 'null', 'unknown') THEN NULL ELSE lower(trim({x})) END)"


def value_class(t: str) -> str:
    """Class code of trimmed text ``t``: 0 date, 1 timestamp, 2 int, 3 bigint, 4 double, 5 text."""
    return (f"(CASE WHEN {t} IS NULL OR {t} = '' THEN NULL "
            f"WHEN regexp_full_match({t}, '{INT_RE}') THEN "
            f"(CASE WHEN TRY_CAST({t} AS INTEGER) IS NOT NULL THEN 2 "
            f"WHEN TRY_CAST({t} AS BIGINT) IS NOT NULL THEN 3 ELSE 5 END) "
            f"WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN 4 "
            f"WHEN {date(t)} IS NOT NULL THEN 0 "
            f"WHEN {timestamp(t)} IS NOT NULL THEN 1 ELSE 5 END)")


def inferred_types(table: str, non_text: Sequence[str] = ()) -> str:
    """``(position, column_name, inferred_type)`` of every column of ``table``.

    ``non_text`` names the columns that are not text, which keep their type.
    """
    return f"""
      (WITH cols AS (
         SELECT column_name, CAST(ordinal_position - 1 AS INTEGER) AS position, data_type
         FROM information_schema.columns WHERE table_name = '{table}'),
       u AS {unpivot_text(table, non_text)},
       k AS (SELECT column_name, {value_class('trim(v)')} AS k FROM u),
       a AS (SELECT column_name, count(k) AS n, min(k) AS lo, max(k) AS hi FROM k GROUP BY column_name)
       SELECT cols.position, cols.column_name,
              CASE WHEN cols.data_type <> 'VARCHAR' THEN
                     CASE cols.data_type WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BIGINT' THEN 'bigint'
                          WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
                          ELSE lower(cols.data_type) END
                   WHEN coalesce(a.n, 0) = 0 THEN 'string'
                   WHEN a.hi = 0 THEN 'date'
                   WHEN a.hi <= 1 THEN 'timestamp_ntz'
                   WHEN a.lo >= 2 AND a.hi = 2 THEN 'int'
                   WHEN a.lo >= 2 AND a.hi <= 3 THEN 'bigint'
                   WHEN a.lo >= 2 AND a.hi <= 4 THEN 'double'
                   ELSE 'string' END AS inferred_type
       FROM cols LEFT JOIN a USING (column_name))"""


def unpivot_text(table: str, exclude: Sequence[str] = ()) -> str:
    """``(column_name, v)`` for every text value of ``table``, NULLs included."""
    sel = f"SELECT * EXCLUDE ({', '.join(exclude)}) FROM {table}" if exclude else f"SELECT * FROM {table}"
    return f"(SELECT column_name, v FROM ({sel}) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))"
