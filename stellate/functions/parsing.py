"""Shape tests and conversions for text that holds dates, times and numbers.

Every test takes the *trimmed* text.  A shape is first checked with an
anchored regular expression (cheap, and it rejects prose around a value), and
only then converted with ``try_cast``, so impossible calendar days and
out-of-range numbers become NULL instead of failing the job under ANSI mode.

The tests mention their text many times, and Spark computes it anew for each.
Callers with many rows therefore trim in a ``select`` of its own first.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stellate.functions.text import as_column

# Date layouts: Spark datetime pattern -> regular expression of its shape.
# The first four are the accepted default layouts (month first where the year
# is last); the day-first dotted layout is available as an override.
DATE_LAYOUTS: dict[str, str] = {
    "M/d/yyyy": r"\d{1,2}/\d{1,2}/\d{4}",
    "M-d-yyyy": r"\d{1,2}-\d{1,2}-\d{4}",
    "yyyy/M/d": r"\d{4}/\d{1,2}/\d{1,2}",
    "yyyy-M-d": r"\d{4}-\d{1,2}-\d{1,2}",
    "dd.MM.yyyy": r"\d{2}\.\d{2}\.\d{4}",
}

DEFAULT_DATE_LAYOUTS: tuple[str, ...] = ("M/d/yyyy", "M-d-yyyy", "yyyy/M/d", "yyyy-M-d")

# Time of day after a date: hour 0-23, two-digit minute, optional seconds and
# an optional fraction of up to six digits.
TIME_SHAPE = r"([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,6}))?)?"

# Whole numbers: optional sign, no leading zero (a lone 0 is fine).
INT_SHAPE = r"\A[+-]?(?:0|[1-9]\d*)\z"
# Whole numbers whose type is forced by the caller: leading zeros allowed.
SIGNED_DIGITS_SHAPE = r"\A[+-]?\d+\z"
# Decimal numbers: sign, digits, dot, digits, optional exponent.
DECIMAL_SHAPE = r"\A[+-]?\d+\.\d+(?:[eE][+-]?\d+)?\z"
# Either of INT_SHAPE and DECIMAL_SHAPE, so that one test finds every number.
NUMBER_SHAPE = r"\A[+-]?(?:0|[1-9]\d*+|\d++\.\d++(?:[eE][+-]?\d+)?)\z"

# Doubles from -2**63 up to, but not including, 2**63 convert to a 64-bit integer.
_LONG_LIMIT = 2.0**63


def _layouts(layouts: Sequence[str] | None) -> tuple[str, ...]:
    chosen = tuple(layouts) if layouts else DEFAULT_DATE_LAYOUTS
    unknown = [x for x in chosen if x not in DATE_LAYOUTS]
    if unknown:
        raise ValueError(f"unknown date layouts: {unknown}; known: {sorted(DATE_LAYOUTS)}")
    return chosen


def _anchored(body: str) -> str:
    return r"\A(?:" + body + r")\z"


def _separator(layout: str) -> str:
    return next(c for c in "/.-" if c in layout)


def _is_laid_out(t: Column, layout: str) -> Column:
    """Whether the first separator stands where ``layout`` has it.

    That tells the layouts of dates apart, and is far cheaper than their shapes.
    """
    place = F.instr(t, _separator(layout))
    return place == 5 if layout.startswith("yyyy") else place.isin(2, 3)


def _iso_day(day: Column, layout: str) -> Column:
    """A day whose text has the shape of ``layout`` as year-month-day, which a cast reads faster than a format."""
    sep = _separator(layout)
    if layout.startswith("yyyy"):
        return F.replace(day, F.lit(sep), F.lit("-")) if sep != "-" else day
    first, year = F.substring_index(day, sep, 1), F.substring_index(day, sep, -1)
    second = F.substring_index(F.substring_index(day, sep, 2), sep, -1)
    month, number = (second, first) if layout.startswith("d") else (first, second)
    return F.concat(year, F.lit("-"), month, F.lit("-"), number)


def parse_date(text: Column | str, layouts: Sequence[str] | None = None, fits: bool = False) -> Column:
    """Date from trimmed text in one of the layouts; NULL when none fits.

    With ``fits`` all text is known to be such a date or blank, and its shape is not tested again.
    """
    t = as_column(text)
    expr = None
    for layout in _layouts(layouts):
        cond = _is_laid_out(t, layout)
        if not fits:
            cond = cond & t.rlike(_anchored(DATE_LAYOUTS[layout]))
        value = _iso_day(t, layout).try_cast("date")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def is_plain_date(text: Column | str, layouts: Sequence[str] | None = None, timed: bool = False) -> Column:
    """Whether trimmed text is a date up to the 28th of a month, which every month has.

    With ``timed`` a time of day has to follow it.  One shape test tells, without a conversion;
    other text may still be a date by :func:`parse_date` or a time by :func:`parse_timestamp`.
    """
    parts = {"yyyy": r"[1-9]\d{3}", "MM": r"(?:0[1-9]|1[0-2])", "dd": r"(?:0[1-9]|1\d|2[0-8])",
             "M": r"(?:1[0-2]|0?[1-9])", "d": r"(?:1\d|2[0-8]|0?[1-9])"}
    days = ["".join(parts.get(p, f"[{p}]") for p in re.split(r"([/.-])", layout)) for layout in _layouts(layouts)]
    return as_column(text).rlike(_anchored("(?:" + "|".join(days) + ")" + ("[ T]" + TIME_SHAPE if timed else "")))


def parse_timestamp(
    text: Column | str, layouts: Sequence[str] | None = None, allow_dates: bool = False, fits: bool = False
) -> Column:
    """Local date and time (timestamp_ntz) from trimmed text.

    The text is a date in one of the layouts, one space or ``T``, then
    ``H:mm[:ss[.ffffff]]``.  With ``allow_dates`` a plain date means midnight.
    With ``fits`` all text is known to be of these kinds or blank, as in :func:`parse_date`.
    """
    t = as_column(text)
    spaced = F.replace(t, F.lit("T"), F.lit(" "))
    day = F.substring_index(spaced, " ", 1)
    stamp = None
    for layout in _layouts(layouts):
        cond = t.contains(":") & _is_laid_out(t, layout)
        if not fits:
            cond = cond & t.rlike(r"\A" + DATE_LAYOUTS[layout] + "[ T]" + TIME_SHAPE + r"\z")
        value = F.concat(_iso_day(day, layout), F.lit(" "), F.substring_index(spaced, " ", -1))
        value = value.try_cast("timestamp_ntz")
        stamp = F.when(cond, value) if stamp is None else stamp.when(cond, value)
    if allow_dates:
        stamp = F.when(t.contains(":"), stamp).otherwise(parse_date(t, layouts, fits).cast("timestamp_ntz"))
    return stamp


def is_int_text(text: Column | str, bits: int = 32) -> Column:
    """Whole number without leading zero that fits a signed integer of ``bits``."""
    t = as_column(text)
    target = "int" if bits == 32 else "bigint"
    return t.rlike(INT_SHAPE) & t.try_cast(target).isNotNull()


def is_number_text(text: Column | str) -> Column:
    """A 64-bit whole number, or a decimal with optional exponent."""
    t = as_column(text)
    short = F.length(t) < 19  # fits 64 bits, whatever its digits
    return t.rlike(NUMBER_SHAPE) & (short | t.contains(".") | t.try_cast("bigint").isNotNull())


def to_double(text: Column | str) -> Column:
    """Double from trimmed numeric text; NULL for anything else."""
    t = as_column(text)
    return F.when(is_number_text(t), t.try_cast("double"))


def to_whole(text: Column | str) -> Column:
    """Number text cut toward zero to a 64-bit integer; NULL when out of range."""
    d = to_double(text)
    return F.when((d >= -_LONG_LIMIT) & (d < _LONG_LIMIT), d.cast("bigint"))


def to_integer(text: Column | str, bits: int = 32, leading_zeros: bool = False) -> Column:
    """Signed whole number of ``bits`` width; NULL for misfits."""
    t = as_column(text)
    target = "int" if bits == 32 else "bigint"
    shape = SIGNED_DIGITS_SHAPE if leading_zeros else INT_SHAPE
    return F.when(t.rlike(shape), t.try_cast(target))
