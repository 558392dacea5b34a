"""Text normalisation as column expressions.

All of these run inside the JVM (regular expressions and string built-ins), so they stay
in whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end, as Python's str.strip() sees it: every Unicode White_Space
# character plus the four separators U+001C to U+001F.
_EDGE_WHITESPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# Control characters U+0000 to U+001F and U+007F.
_CONTROL = r"[\x00-\x1f\x7f]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; inner characters are kept."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def clean(c: Column | str) -> Column:
    """The loaders' sanitiser: NULL reads as '', strip white space, then delete controls.

    Stripping comes first, so a tab or line break inside the text vanishes without
    leaving a space behind ('a<TAB>b' becomes 'ab').
    """
    return F.regexp_replace(strip_ws(F.coalesce(_col(c), F.lit(""))), _CONTROL, "")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only, like SQL TRIM."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Turn '' into NULL."""
    return F.nullif(_col(c), F.lit(""))
