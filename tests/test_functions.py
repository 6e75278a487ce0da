"""Column rules on small hand-made rows, odd values included."""

from decimal import Decimal

from pyspark.sql import functions as F

from spendweave.functions.classify import posting_type
from spendweave.functions.keys import canonical_po, display_po, er_at_start, er_in_text
from spendweave.functions.parse import period_month, reporting_month, to_decimal
from spendweave.functions.text import clean_key, clean_text


def one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_posting_type(spark):
    rows = [
        ("Auto-REVERSAL of accrual", "5001", "10"),  # keyword beats voucher
        ("  monthly Accrual ", "5001", None),
        ("reclass to capex", "2001", "5"),
        ("vendor invoice", None, None),
        ("nan", "5123", "1"),
        (None, "2123", None),  # missing sign: reversal
        (None, "2123", "NaN"),
        (None, "2123", "n/a"),
        (None, "2123", "tbd"),  # text counts as 0: accrual
        (None, "2123", "1,234.50"),
        (None, "2123", "-0.01"),
        (None, "2123", " 15 "),
        (None, "9001", "1"),
        (None, "7001", "1"),
        (None, None, None),
        (None, " 5001", "1"),  # voucher is read as text, not trimmed
    ]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "i int, doc_text string, voucher string, sign_amount string")
    got = [r[0] for r in df.orderBy("i").select(
        posting_type(F.col("doc_text"), F.col("voucher"), F.col("sign_amount"))).collect()]
    assert got == ["Reversal", "Accrual", "Reclass", "Actual", "Actual", "Reversal", "Reversal",
                   "Reversal", "Accrual", "Accrual", "Reversal", "Accrual", "Reclass", "Undefined",
                   "Undefined", "Undefined"]


def test_clean_key_and_text(spark):
    keys = [" 1007\t", " CAP-1 ", "#", "NaN", " none ", "", None, "cap-000123", "4500.0"]
    assert one_col(spark, keys, clean_key) == ["1007", "CAP-1", None, None, None, None, None,
                                               "cap-000123", "4500.0"]
    texts = ["  a  b ", "\t", None, "none"]
    assert one_col(spark, texts, clean_text) == ["a  b", None, None, "none"]


def test_to_decimal(spark):
    vals = ["12.50", " -3 ", "1e3", "1,234.50", "tbd", "NaN", "", None, ".5", "7."]
    assert one_col(spark, vals, to_decimal) == [
        Decimal("12.5"), Decimal("-3"), Decimal("1000"), None, None, None, None, None,
        Decimal("0.5"), Decimal("7")]


def test_period_and_reporting_month(spark):
    periods = ["3", "3.0", "202603", "202613", "13", "202512", "open", "Mar", None, " 7 ", "0"]
    assert one_col(spark, periods, period_month) == [3, 3, 3, 13, 13, 12, None, None, None, 7, 0]
    df = spark.createDataFrame(
        [(0, "Actual", 1), (1, "Actual", 13), (2, "Accrual", 13), (3, "Reversal", 0),
         (4, "Reclass", 5), (5, "Undefined", 5), (6, "Actual", 0), (7, "Actual", None)],
        "i int, t string, m bigint")
    got = [r[0] for r in df.orderBy("i").select(reporting_month(F.col("t"), F.col("m"))).collect()]
    assert got == [12, 12, None, None, 5, None, None, None]


def test_expense_report_numbers(spark):
    texts = ["trip er123 hotel", "REFER12", "ERROR", "ER12-x", None, "x ER5 and ER6"]
    assert one_col(spark, texts, er_in_text) == ["ER123", None, None, "ER12", None, "ER5"]
    pos = ["ER77 - TRAVEL", "er5", "ER77X", "4500", None]
    assert one_col(spark, pos, er_at_start) == ["ER77", "ER5", None, None, None]
    assert one_col(spark, pos, display_po) == ["ER77", "ER5", "ER77", "4500", None]


def test_er_from_descriptions_in_priority_order(spark):
    df = spark.createDataFrame([(None, "see ER2", "ER3"), ("ER1 x", "ER2", None)],
                               "a string, b string, c string")
    got = [r[0] for r in df.select(er_in_text(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert sorted(got) == ["ER1", "ER2"]


def test_canonical_po(spark):
    vals = ["4500000012.0", "04500000012", "0123.9", "000", " 4500000012", "PO 4500000012", None,
            "1.2.3", "ER5"]
    assert one_col(spark, vals, canonical_po) == ["4500000012", "4500000012", "123", "0",
                                                  " 4500000012", "PO 4500000012", None, "1.2.3",
                                                  "ER5"]
