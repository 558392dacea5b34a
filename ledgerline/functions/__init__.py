"""Column expressions shared by the loaders, the curation step and the reports."""

from ledgerline.functions.parse import (
    is_calendar_date,
    month_key,
    parse_decimal,
    parse_decimal_stripped,
    parse_loose_date,
    parse_loose_date_stripped,
)
from ledgerline.functions.text import blank_to_null, clean, strip_ws, trim_spaces

__all__ = [
    "blank_to_null",
    "clean",
    "is_calendar_date",
    "month_key",
    "parse_decimal",
    "parse_decimal_stripped",
    "parse_loose_date",
    "parse_loose_date_stripped",
    "strip_ws",
    "trim_spaces",
]
