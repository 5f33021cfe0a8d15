"""Column expressions for cleaning raw text.

All helpers return Spark ``Column`` expressions built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a value before it is tested or converted.
WHITESPACE = " \t\n\r\f\u000b"

# Province spellings, after trimming and lower-casing, that mean "no province".
MISSING_PROVINCE = ("", "null", "unknown")


def col(name: str) -> Column:
    """Reference a column by its exact name, even with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_column(c: Column | str) -> Column:
    return col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim white space from both ends; NULL stays NULL."""
    return F.btrim(as_column(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for NULL and for values that are empty after trimming."""
    t = clean(c)
    return t.isNull() | (t == "")


def has_text(c: Column | str) -> Column:
    """True for values that are neither NULL nor empty after trimming."""
    t = clean(c)
    return t.isNotNull() & (t != "")


def name_key(c: Column | str) -> Column:
    """Matching key for a name: trimmed and lower-cased."""
    return F.lower(clean(c))


def province_key(c: Column | str) -> Column:
    """Matching key for a province; missing spellings become NULL."""
    k = name_key(c)
    return F.when(~k.isin(*MISSING_PROVINCE), k)


def nonblank_or_null(c: Column | str) -> Column:
    """Trimmed value, or NULL when it is empty."""
    t = clean(c)
    return F.when(t != "", t)
