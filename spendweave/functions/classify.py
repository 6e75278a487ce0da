"""Transaction type of a ledger posting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendweave.functions.parse import sign_is_negative_or_missing


def keyword_type(doc_text: Column) -> Column:
    """Type named by the memo text, NULL when it names none.

    Case-insensitive substring tests in priority order: reversal, accrual,
    reclass, then invoice or vendor for an actual. Edge white space cannot be
    part of a keyword, so the memo (possibly several KB) is not trimmed first.
    """
    d = F.lower(doc_text)
    return (F.when(d.contains("reversal"), F.lit("Reversal"))
            .when(d.contains("accrual"), F.lit("Accrual"))
            .when(d.contains("reclass"), F.lit("Reclass"))
            .when(d.contains("invoice") | d.contains("vendor"), F.lit("Actual")))


def voucher_type(voucher: Column, sign: Column) -> Column:
    """Type from the AP voucher's first digit: 5 actual, 2 accrual or reversal, 9 reclass."""
    return (F.when(voucher.startswith("5"), F.lit("Actual"))
            .when(voucher.startswith("2"),
                  F.when(sign_is_negative_or_missing(sign), F.lit("Reversal")).otherwise(F.lit("Accrual")))
            .when(voucher.startswith("9"), F.lit("Reclass"))
            .otherwise(F.lit("Undefined")))


def posting_type(doc_text: Column, voucher: Column, sign: Column,
                 rules: Sequence[tuple[Column, str]] = ()) -> Column:
    """First match wins: user rules, memo keywords, then the voucher prefix."""
    user = [F.when(cond, F.lit(label)) for cond, label in rules]
    return F.coalesce(*user, keyword_type(doc_text), voucher_type(voucher, sign))
