"""Purchase-order and expense-report key rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An expense-report number as a whole word anywhere in a text.
ER_WORD = r"(?i)\bER[0-9]+\b"
# An expense-report number at the very start of a PO, ending at a word boundary.
ER_LEADING_WORD = r"(?i)^ER[0-9]+\b"
# An expense-report prefix of a PO, with no boundary test after the digits.
ER_PREFIX = r"(?i)^ER[0-9]+"
# A PO that is exactly an expense-report number.
ER_ONLY = r"(?i)^ER[0-9]+\z"


def canonical_po(c: Column) -> Column:
    """Forecast PO text: digit strings with at most one dot become whole numbers.

    '4500000012.0' and '04500000012' give '4500000012', '0123.9' gives '123';
    other text is kept as it is, untrimmed.
    """
    numeric = c.rlike(r"^[0-9]*\.?[0-9]*\z") & c.rlike("[0-9]")
    whole = F.regexp_replace(F.regexp_extract(c, r"^([0-9]*)", 1), r"^0+", "")
    return F.when(numeric, F.when(whole == "", F.lit("0")).otherwise(whole)).otherwise(c)


def _first_match(c: Column, pattern: str) -> Column:
    return F.upper(F.nullif(F.regexp_extract(c, pattern, 0), F.lit("")))


def er_in_text(*texts: Column) -> Column:
    """First whole-word ER number of the first text that has one, upper-cased."""
    return F.coalesce(*[_first_match(t, ER_WORD) for t in texts])


def er_at_start(po: Column) -> Column:
    """ER number at the start of a PO ('ER77 - TRAVEL' gives ER77)."""
    return _first_match(po, ER_LEADING_WORD)


def display_po(po: Column) -> Column:
    """PO as shown in exception output: an ER prefix is cut out and upper-cased."""
    return F.coalesce(_first_match(po, ER_PREFIX), po)
