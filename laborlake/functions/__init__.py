"""Column-level functions: parsing, folding and counting rules."""

from laborlake.functions.parsing import (
    decimal_comma_text,
    month_text,
    parse_decimal_comma,
    parse_decimal_comma_int,
    parse_year_month,
    to_period,
    year_text,
)
from laborlake.functions.rules import hire_flag
from laborlake.functions.text import ascii_fold, ascii_fold_text

__all__ = [
    "ascii_fold",
    "ascii_fold_text",
    "decimal_comma_text",
    "hire_flag",
    "month_text",
    "parse_decimal_comma",
    "parse_decimal_comma_int",
    "parse_year_month",
    "to_period",
    "year_text",
]
