"""The whole reconciliation on a small hand-made ledger, template and forecast set.

All PO numbers, cost centers and amounts below are made up for the test.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendweave.plans.reconcile import Reconciliation
from spendweave.settings import Settings
from spendweave.sources.tables import Inputs
from tests.builders import FORECAST_SCHEMA, ledger_rows, template_cells

P1, P2, P3 = "4500000001", "4500000002", "4500000003"


def small_ledger(spark):
    act = {"voucher": "5001"}
    return ledger_rows(spark, [
        {**act, "cost_center": "1001", "wbs": "W1", "po": P1, "period": "202603", "amount": "100.00"},
        {**act, "cost_center": "1003", "wbs": "W1", "po": P2, "period": "202603", "amount": "50.00"},
        {**act, "cost_center": "1003", "wbs": "W2", "po": P1, "period": "202604", "amount": "10.00"},
        {**act, "cost_center": "1007", "wbs": "W3", "po": P1, "period": "202605", "amount": "5.00"},
        {**act, "cost_center": "1003", "description": "trip ER77 x", "period": "4", "amount": "9"},
        {**act, "cost_center": "1003", "period": "4", "amount": "1"},
        {**act, "cost_center": "1003", "wbs": "W4", "period": "4", "amount": "1"},
        {**act, "cost_center": " 1003\t", "po": P3, "period": "4", "amount": "1"},
        {"voucher": "9001", "cost_center": "1001", "wbs": "W1", "po": P1, "period": "4",
         "amount": "2"},
        {**act, "cost_center": "9999", "wbs": "W1", "po": P1, "period": "4", "amount": "1"},
        {**act, "wbs": "W1", "po": P1, "period": "4", "amount": "1"},
        {**act, "cost_center": "1003", "wbs": "W2", "po": P1, "period": "202604", "amount": "1.00"},
        {**act, "cost_center": "1003", "wbs": "W1", "po": P1, "period": "202604", "amount": "3.00"},
    ])


def small_forecasts(spark):
    def sheet(file_ord, name, sheet_ord, sheet_name, rows):
        return [(file_ord, name, sheet_ord, sheet_name, r + 1, c + 1, v, "text")
                for r, row in enumerate(rows) for c, v in enumerate(row) if v is not None]
    cells = []
    cells += sheet(0, "a.xlsx", 0, "Read me", [["made-up notes"]])
    cells += sheet(0, "a.xlsx", 1, "Forecast", [
        ["PO #", "Vendor", "Jan 2026 - FTotal", "Feb 2026 - FTotal"],
        [P1 + ".0", "V", "100", "7"],
        ["0" + P1, "V", "5", None],
    ])
    cells += sheet(0, "a.xlsx", 2, "Forecast old", [["PO #", "Jan 2026 - FTotal"], [P1, "999"]])
    cells += sheet(1, "b.xlsx", 0, "Forecast", [
        ["PO #", "January 2026 - FTotal"], [P1, "1"], [P2, "40"]])
    cells += sheet(2, "c.xlsx", 0, "Sheet1", [["PO #", "Vendor"], [P3, "V"]])
    return spark.createDataFrame(cells, FORECAST_SCHEMA)


def small_template(spark):
    filled = [(21, 22, "0", "number"), (21, 26, "n/a", "text"), (21, 32, "  ", "text"),
              (21, 80, "0", "number"), (19, 80, "123", "number")]
    return template_cells(spark, ["1003", "1001", " 1007 ", "1001", "1020"],
                          [P1, "ER5", P2, "none", P1], extra=filled)


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(ledger=small_ledger(spark), forecast_cells=small_forecasts(spark),
                  template_cells=small_template(spark))


@pytest.fixture(scope="module", params=[1_000_000, 0], ids=["plain", "all-keys-hot"])
def rec(request, inputs):
    return Reconciliation(inputs, Settings(hot_key_rows=request.param))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_roster(rec):
    assert rows(rec.full_roster, "cost_center", "cc_ord") == [
        ("1001", 1), ("1003", 0), ("1007", 2), ("1020", 4)]


def test_exception_log_order_and_types(rec):
    got = [(r.seq, r.row_id, r.exception_type)
           for r in rec.exception_log.orderBy("seq").collect()]
    assert got == [(0, 1, "DUPLICATE_WBS"), (1, 5, "MISSING_WBS_AND_PO"), (2, 6, "MISSING_PO"),
                   (3, 7, "MISSING_WBS"), (4, 12, "DUPLICATE_WBS"), (5, 12, "DUPLICATE_PO"),
                   (6, 0, "DUPLICATE_WBS"), (7, 8, "Reclass"), (8, 3, "DUPLICATE_PO")]


def test_placement(rec):
    assert rows(rec.placement, "po", "cost_center", "wbs", "first_row_id") == [
        (P1, "1003", "W2", 2), (P2, "1003", "W1", 1), ("ER77", "1003", "ER", 4)]


def test_wbs_ownership(rec):
    assert rows(rec.wbs_ownership, "row_id", "owner_cost_center", "kept") == [
        (0, "1003", False), (1, "1003", True), (12, "1003", True)]


def test_ledger_monthly_collision(inputs):
    last = Reconciliation(inputs).ledger_monthly.where(F.col("po") == P1)
    summed = Reconciliation(inputs, Settings(collision="sum")).ledger_monthly.where(F.col("po") == P1)
    assert rows(last, "month", "actual") == [
        (2, Decimal("100")), (3, Decimal("11")), (4, Decimal("5"))]
    # Row 9 is out of scope but still counts: the totals read the whole ledger.
    assert dict(rows(summed, "month", "actual"))[3] == Decimal("15")


def test_forecasts(rec):
    assert rows(rec.forecast_sheets, "file_ord", "loaded", "sheet_ord") == [
        (0, True, 1), (1, True, 0), (2, False, None)]
    assert rows(rec.forecast_numbered, "file_ord", "row_no", "source_row") == [
        (0, 2, 0), (0, 3, 1), (1, 3, 2)]
    # The later 'January' header wins month 1, so file a's 'Jan' column never counts.
    assert rows(rec.forecast_monthly, "po", "month", "forecast") == [
        (P1, 1, Decimal("0")), (P1, 2, Decimal("7")), (P2, 1, Decimal("40")), (P2, 2, Decimal("0"))]
    lineage = {(r.po, r.month): list(r.source_rows) for r in rec.forecast_lineage.collect()}
    assert lineage == {(P1, 1): [], (P1, 2): [0], (P2, 1): [2], (P2, 2): []}
    assert rows(rec.forecast_duplicates, "po", "first_file_ord", "n_files") == [(P1, 0, 2)]


def test_facts(rec):
    assert rows(rec.facts, "po", "month", "actual", "forecast") == [
        (P1, 1, Decimal("0"), Decimal("0")), (P1, 2, Decimal("100"), Decimal("7")),
        (P1, 3, Decimal("11"), Decimal("0")), (P1, 4, Decimal("5"), Decimal("0")),
        (P2, 1, Decimal("0"), Decimal("40")), (P2, 2, Decimal("50"), Decimal("0"))]


def test_lines_and_appended_expense_line(rec):
    assert rows(rec.template_lines, "po", "line_no") == [(P1, 21), (P2, 19), ("ER5", 18)]
    assert rows(rec.appended_lines, "po", "cost_center", "line_no") == [("ER77", "1003", 23)]


def test_merge_keeps_occupied_cells(rec):
    cells = {(r.po, r.month, r.metric): (r.value, r.source) for r in rec.merged.collect()}
    assert cells[(P1, 2, "actual")] == (Decimal("0"), "kept")
    assert cells[(P1, 3, "accrual")] == (None, "kept")
    assert cells[(P1, 4, "actual")] == (Decimal("5"), "written")


def test_merge_overwrite(inputs):
    merged = Reconciliation(inputs, Settings(overwrite=True)).merged
    cells = {(r.po, r.month, r.metric): r.value for r in merged.collect()}
    assert cells[(P1, 2, "actual")] == Decimal("100")
    assert cells[(P1, 3, "accrual")] == Decimal("0")


def test_annual_total(rec):
    assert rows(rec.annual_total, "po", "computed", "total") == [
        (P1, Decimal("16"), Decimal("16")), (P2, Decimal("50"), Decimal("123"))]


def test_summaries_add_up(rec):
    n = rec.exception_log.count()
    by_type = {r.exception_type: r["count"] for r in rec.exceptions_by_type.collect()}
    assert by_type.pop("TOTAL") == n == sum(by_type.values())
    by_cc = rec.exceptions_by_cost_center.where(F.col("exception_type").isNull())
    assert sum(r["count"] for r in by_cc.collect()) == n
    dash = rec.exception_dashboard(None).where(F.col("exception_type") != "TOTAL")
    assert sum(r["count"] for r in dash.collect()) == n


def test_selection_changes_owners(inputs):
    scoped = Reconciliation(inputs, Settings(selection=("1001", "1020", "9999")))
    assert rows(scoped.roster, "cost_center", "cc_ord") == [("1001", 1), ("1020", 4)]
    # Without 1003 in scope, W1 is not shared and 1001 places P1.
    assert rows(scoped.placement, "po", "cost_center", "wbs") == [(P1, "1001", "W1")]


def test_budget_measure(spark, rec):
    from spendweave.operators.facts import add_measure
    # Made-up budget rows: one for a placed PO month, one new month, one unplaced PO.
    budget = spark.createDataFrame([(P1, 2, Decimal("90")), (P1, 7, Decimal("12")),
                                    ("4599999999", 1, Decimal("5"))],
                                   "po string, month int, value decimal(28,6)")
    got = add_measure(rec.facts, rec.placement, budget, "budget")
    by_key = {(r.po, r.month): (r.actual, r.budget) for r in got.collect()}
    assert by_key[(P1, 2)] == (Decimal("100"), Decimal("90"))
    assert by_key[(P1, 7)] == (Decimal("0"), Decimal("12"))
    assert by_key[(P1, 3)] == (Decimal("11"), Decimal("0"))
    assert not any(po == "4599999999" for po, _ in by_key)
