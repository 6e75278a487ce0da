"""Further measures in the report, and runs that follow an earlier one. All values are made up."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendweave.operators.quality import follow_up
from spendweave.plans import jobs
from spendweave.plans.reconcile import Reconciliation, Rerun
from spendweave.settings import Settings
from spendweave.sources.tables import Inputs
from tests.builders import ledger_rows
from tests.test_reconcile_small import P1, small_forecasts, small_ledger, small_template


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(ledger=small_ledger(spark), forecast_cells=small_forecasts(spark),
                  template_cells=small_template(spark))


def test_budget_reaches_the_report(spark, inputs):
    budget = spark.createDataFrame(
        [(P1, 2, Decimal("90")), (P1, 7, Decimal("12")), (P1, 8, None), (P1, 13, Decimal("1")),
         ("4599999999", 1, Decimal("5"))], "po string, month int, value decimal(28,6)")
    report = Reconciliation(inputs, Settings(measures=(("budget", budget),))).report
    assert report.columns[-3:] == ["budget", "variance", "total"]
    months = {r.month: (r.actual, r.budget, r.variance) for r in report.where(report.po == P1).collect()}
    # The filled cell of month 2 keeps its 0; the variance is that of the computed figures.
    assert months[2] == (0, 90, 93)
    assert months[7] == (0, 12, 0)
    assert months[8] == (0, 0, 0)
    assert months[3] == (11, 0, 11)
    assert months[12] == (None, None, None)
    assert len(months) == 12


def test_cells_that_no_longer_match(inputs):
    earlier = Reconciliation(replace(inputs, ledger=inputs.ledger.where("row_id < 11")))
    again = Rerun(inputs, earlier)
    assert {tuple(r) for r in again.restated.collect()} == {
        (P1, 2, "actual", 0, 100, 100, "template"),
        (P1, 3, "accrual", None, 0, None, "template"),
        (P1, 3, "actual", 10, 11, 1, "first run")}
    shown = {(r.po, r.month): r.actual for r in again.report.collect()}
    assert shown[(P1, 3)] == 10


def test_follow_up(spark):
    def log(*rows):
        return spark.createDataFrame(
            [(i, kind, "1001", None, po, "3", "1", "Actual") for i, kind, po in rows],
            "row_id long, exception_type string, cost_center string, wbs string, po string, "
            "month string, amount string, type string")

    found = follow_up(log((1, "MISSING_WBS", "a"), (2, "DUPLICATE_PO", "b")),
                      log((1, "MISSING_WBS", "a"), (2, "DUPLICATE_WBS", "b"), (3, "MISSING_WBS", None)))
    assert {(r.row_id, r.exception_type, r.status, r.po) for r in found.collect()} == {
        (1, "MISSING_WBS", "recurring", "a"), (2, "DUPLICATE_PO", "resolved", "b"),
        (2, "DUPLICATE_WBS", "new", "b"), (3, "MISSING_WBS", "new", None)}
    assert follow_up(log(), log()).collect() == []


def test_user_rules_take_rows_out_of_later_checks(spark, inputs, tmp_path):
    base = {"voucher": "5001", "cost_center": "1003", "wbs": "W1", "po": P1, "period": "3"}
    ledger = ledger_rows(spark, [{**base, "amount": "-1"}, {**base, "amount": "tbd"}, {**base, "amount": "2"},
                                 {**base, "amount": "-3", "po": None}, {**base, "amount": "4", "cost_center": "1001"}])
    dated = ledger.withColumn("invoice_date", F.when(F.col("row_id") != 2, F.lit("2026-03-01").cast("timestamp")))
    for name, table in (("ledger_postings", dated), ("template_cells", inputs.template_cells),
                        ("forecast_cells", inputs.forecast_cells),
                        ("po_watchlist", spark.createDataFrame([], "list_name string, po string"))):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.user_rule_exceptions(spark, str(tmp_path))
    assert sorted((r.row_id, r.exception_type) for r in found.collect()) == [
        (0, "INVALID_AMOUNT"), (1, "DUPLICATE_WBS"), (2, "MISSING_INVOICE_DATE"), (3, "MISSING_PO"),
        (4, "DUPLICATE_WBS")]
