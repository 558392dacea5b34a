"""Parsing of amounts and dates held as text, exactly and without Python per row.

The ``*_stripped`` forms expect text already stripped of surrounding white space, so a
plan can strip each column once in one projection and parse it in the next (Spark does
not share a sub-expression between the branches of a CASE, so stripping inside the
parser would run the regular expression several times per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws

# A decimal number: optional sign, at least one digit, optional point, optional exponent.
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Exponent forms whose value is known from the text: a zero mantissa, and exponents of five
# digits or more. Casting those would first write out all their zeros.
_ZERO_MANTISSA = r"\A[+-]?[0.]+[eE]"
_VANISHING = r"[eE]-0*[1-9][0-9]{4}"
_ENORMOUS = r"[eE]\+?0*[1-9][0-9]{4}"

# yyyy, yyyy-M or yyyy-M-d with a four-digit year.
LOOSE_DATE = r"\A[0-9]{4}(?:-[0-9]{1,2}){0,2}\z"

# The loaders' date rule: four digits other than 0000, then one or two digits twice.
LOADER_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_stripped(s: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Stripped text to DECIMAL(precision, scale), rounding half up; NULL unless a number.

    Values that do not fit are NULL, so the expression never raises, ANSI mode or not.
    """
    s = _col(s)
    kind = f"decimal({precision},{scale})"
    return (
        F.when(~s.rlike(DECIMAL_TEXT), F.lit(None).cast(kind))
        .when(s.rlike(_ZERO_MANTISSA) | s.rlike(_VANISHING), F.lit(0).cast(kind))
        .when(~s.rlike(_ENORMOUS), s.try_cast(kind))
    )


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Like ``parse_decimal_stripped`` after stripping surrounding white space."""
    return parse_decimal_stripped(strip_ws(_col(c)), precision, scale)


def parse_loose_date_stripped(s: Column | str) -> Column:
    """Stripped text as yyyy-M-d, yyyy-M or yyyy (missing parts are 1), else NULL.

    Spark's date cast reads exactly these forms once the pattern is checked, and gives
    NULL for days that do not exist, such as 2024-02-30.
    """
    s = _col(s)
    return F.when(s.rlike(LOOSE_DATE), s.try_cast("date"))


def parse_loose_date(c: Column | str) -> Column:
    """Like ``parse_loose_date_stripped`` after stripping surrounding white space."""
    return parse_loose_date_stripped(strip_ws(_col(c)))


def is_calendar_date(c: Column | str) -> Column:
    """True when the text, unstripped, is yyyy-M-d naming a real day in a year from 0001."""
    s = F.coalesce(_col(c), F.lit(""))
    return F.coalesce(
        F.when(s.rlike(LOADER_DATE), s.try_cast("date").isNotNull()), F.lit(False)
    )


def month_key(c: Column | str) -> Column:
    """A date as its yyyy-MM month key."""
    return F.date_format(_col(c), "yyyy-MM")
