"""Lenient number parsing for cells that may hold text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendweave.functions.text import strip_ws

MONEY = "decimal(28,6)"

# A plain decimal number: sign, ASCII digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Texts that spreadsheet readers load as a missing number.
MISSING_MARKERS = ("NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN")


def to_decimal(c: Column, dtype: str = MONEY) -> Column:
    """Text to decimal; NULL for anything that is not a plain number."""
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def to_amount_or_zero(c: Column) -> Column:
    """Forecast cell value: non-numbers and missing cells count as 0."""
    return F.coalesce(to_decimal(c), F.lit(0).cast(MONEY))


def period_value(period: Column) -> Column:
    """The period text as a decimal number, NULL if it does not parse."""
    return to_decimal(period, "decimal(38,6)")


def period_month(period: Column) -> Column:
    """Month number of a period: truncate, and take YYYYMM modulo 100.

    '3', '3.0' and '202603' give 3; '13' and '202613' give 13; 'Mar' gives NULL.
    """
    p = period_value(period).try_cast("bigint")
    return F.when(p > 12, p % 100).otherwise(p)


def reporting_month(type_col: Column, month: Column) -> Column:
    """Actuals report one month earlier (January wraps to December).

    Other amount types report in their own month; results outside 1-12 are NULL.
    """
    shifted = (F.when(type_col == "Actual", F.when(month == 1, F.lit(12)).otherwise(month - 1))
               .when(type_col.isin("Accrual", "Reversal", "Reclass"), month))
    return F.when(shifted.between(1, 12), shifted.cast("int"))


def sign_is_negative_or_missing(sign: Column) -> Column:
    """True when a sign cell is missing, NaN or negative.

    Text that is neither a number nor a missing marker counts as 0, so False.
    """
    t = strip_ws(sign)
    low = F.lower(t)
    missing = sign.isNull() | (t == "") | sign.isin(*MISSING_MARKERS) | low.isin("nan", "+nan", "-nan")
    numeric = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    negative = (numeric < 0) | low.isin("-inf", "-infinity")
    return missing | F.coalesce(negative, F.lit(False))
