"""Column expressions for the locale-formatted values of the movement files.

All of them stay inside Catalyst (no Python UDFs) and never raise under ANSI
mode: a value that does not follow the rule becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number once commas have become points: optional sign,
# digits and at most one point.  Exponents, thousands separators, NaN and
# empty text are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# An integer field of the old-layout text files: optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_comma_text(c: Column | str) -> Column:
    """The text of a decimal-comma number with every ',' turned into '.',
    surrounding spaces removed; NULL when what remains is not a number."""
    text = F.trim(F.regexp_replace(_col(c).cast("string"), ",", "."))
    return F.when(text.rlike(DECIMAL_PATTERN), text)


def parse_decimal_comma(c: Column | str) -> Column:
    """'1500,50' -> 1500.5, ',50' -> 0.5, '1.234,56' / 'abc' / '' -> NULL."""
    return decimal_comma_text(c).try_cast("double")


def parse_decimal_comma_int(c: Column | str) -> Column:
    """The decimal-comma number truncated toward zero: '37,50' -> 37, '-7,9' -> -7."""
    return parse_decimal_comma(c).try_cast("int")


def parse_year_month(c: Column | str) -> Column:
    """A ``yyyyMM`` number or text -> first day of that month.

    NULL for NULL input, for a month outside 1-12 (``202013``) and for
    anything that is not six digits (``20201``).
    """
    v = _col(c).try_cast("bigint")
    valid = v.between(100001, 999912) & (v % 100).between(1, 12)
    return F.when(valid, F.make_date((v / 100).cast("int"), (v % 100).cast("int"), F.lit(1)))


def year_text(date_col: Column | str) -> Column:
    """Year of a date as unpadded text ('2020'); NULL with the date."""
    return F.year(_col(date_col)).cast("string")


def month_text(date_col: Column | str) -> Column:
    """Month of a date as unpadded text ('1' .. '12'); NULL with the date."""
    return F.month(_col(date_col)).cast("string")


def to_period(c: Column | str) -> Column:
    """Text such as '2010-01-01' or '2010-01-01 00:00:00', or a date or
    timestamp, brought to a date.  Unreadable text raises (ANSI ``to_date``)."""
    col = _col(c)
    return F.to_date(F.substring(col.cast("string"), 1, 10), "yyyy-MM-dd")
