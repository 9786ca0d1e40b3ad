"""Lenient parsers for vendor text. Malformed values become null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    expr,
    last_day,
    lit,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)

from factorloom.functions import ColumnOrName, as_column, quoted

# Valid vendor years range from 1678 to 2261, which caps a monthly history at 7,008 rows.
_YEAR = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"

# Spark's casts are too permissive ("1D", "NaN", "2001", "2001-02-03T"), so text is also validated
# against these patterns. Only spaces may surround a value.
_DATE = rf"^ *{_YEAR}([/-])\d\d?\1\d\d? *\z"
_NUMBER = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_DIGITS = r"^ *[+-]?\d+ *\z"


def finite(name: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return expr(f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, null)")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def to_day(text: ColumnOrName) -> Column:
    """Parse ``year/month/day`` or ``year-month-day`` as a date."""
    text = as_column(text)
    iso_text = replace(text, lit("/"), lit("-"))
    return when(text.rlike(_DATE), iso_text.try_cast("date"))


def to_month_end(text: ColumnOrName) -> Column:
    """Parse a date and roll it forward to the last day of its month."""
    return last_day(to_day(text))


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional exponent; letter codes become null."""
    text = as_column(text)
    number = text.try_cast("double")
    return when((F.abs(number) < math.inf) & text.rlike(_NUMBER), number)


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, also accepting integral values such as ``10.0`` and ``1e1``."""
    text = as_column(text)
    # A higher-order function keeps the rare formats out of the generated code for the fast path.
    fallback = transform(array(text), _parse_exact_integer)[0]
    return when(text.rlike(_DIGITS), text.try_cast("bigint")).when(
        text.rlike(_NUMBER), fallback
    )


def _parse_exact_integer(number: Column) -> Column:
    """Return the nearest integer, or null if rounding changes the significant digits.

    Casts through decimal because a double would lose precision.
    """
    digits = _significant_digits(number)
    rounded = trim(number).try_cast("decimal(38,0)").try_cast("bigint")
    in_range = F.abs(number.try_cast("double")).between(0.5, 1e19)
    is_exact = _significant_digits(rounded.cast("string")) == digits
    return when(digits == "", 0).when(in_range & is_exact, rounded)


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))
