"""Audits, report views and ledger summaries of the small run, with values worked out by hand.

All rows are made up; the tables are those of test_reconcile_small.
"""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendweave.operators.facts import dense_po_months
from spendweave.operators.forecast import forecast_coverage
from spendweave.plans.reconcile import Reconciliation
from spendweave.settings import Settings
from spendweave.sources.tables import Inputs
from tests.builders import template_cells
from tests.test_reconcile_small import P1, P2, P3, rows, small_forecasts, small_ledger, small_template


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(small_ledger(spark), small_forecasts(spark), small_template(spark))


@pytest.fixture(scope="module")
def rec(inputs):
    return Reconciliation(inputs)


def test_every_po_has_twelve_months(rec):
    found = dense_po_months(rec.ledger_monthly, rec.forecast_monthly)
    assert rows(found.groupBy("po").count(), "po", "count") == [(P1, 12), (P2, 12)]
    assert rows(found.where("forecast + actual + accrual + reversal > 0"), "po", "month", "forecast", "actual") == [
        (P1, 2, 7, 100), (P1, 3, 0, 11), (P1, 4, 0, 5), (P2, 1, 40, 0), (P2, 2, 0, 50)]


def test_placed_pos_without_a_line_are_skipped(spark, inputs):
    short = Reconciliation(Inputs(inputs.ledger, inputs.forecast_cells, template_cells(spark, ["1003", "1001"], [P1])))
    assert rows(short.matched, "po", "matched", "line_no") == [(P1, True, 17), (P2, False, None)]
    assert rows(short.skipped, "po", "cost_center") == [(P2, "1003")]


def test_forecast_audit_and_its_total(rec):
    assert rows(rec.forecast_audit, "source_row", "po", "jan", "feb", "dec") == [
        (0, P1, 0, 7, 0), (1, P1, 0, 0, 0), (2, P2, 40, 0, 0)]
    total = rec.forecast_audit_totals.first()
    assert (total.label, total.n_rows, total.jan, total.feb, total.mar) == ("PO Total", 3, 40, 7, 0)


def test_leading_columns_of_both_audits(inputs):
    chosen = Reconciliation(inputs, Settings(forecast_audit_columns=("Vendor", "feb", "no such header"),
                                             ledger_audit_columns=("amount", "no such column", "type", "row_id")))
    forecast, ledger = chosen.forecast_audit, chosen.ledger_audit
    assert forecast.columns[:6] == ["Vendor", "feb", "no such header", "source_row", "po", "jan"]
    assert rows(forecast.where("source_row <> 1"), "source_row", "Vendor", "feb") == [(0, "V", 7), (2, None, 0)]
    assert ledger.columns[:5] == ["amount", "type", "row_id", "source_file", "sheet_name"]
    usual = Reconciliation(inputs).ledger_audit
    assert rows(ledger, *usual.columns) == rows(usual, *usual.columns)


def test_ledger_audit_keeps_the_table_as_it_is(inputs):
    """All columns unchanged, in the table's order behind the leading ones, and type; nothing derived."""
    renamed = inputs.ledger.withColumnRenamed("po", "Order").withColumn("po_key", F.lit(" own "))
    rec = Reconciliation(inputs)
    assert rec.ledger_audit.columns == [
        "po", "voucher", "wbs", "gl_line_desc", "description", "sign_amount", "amount", "period", "type",
        "row_id", "source_file", "sheet_name", "sheet_row", "doc_text", "cost_center", "gl_trans_desc"]
    assert rows(rec.ledger_audit, "row_id") == [(i,) for i in (0, 1, 2, 3, 8, 9, 10, 11, 12)]
    roles = Settings().roles.__class__(po="Order")
    again = Reconciliation(Inputs(renamed, inputs.forecast_cells, inputs.template_cells), Settings(roles=roles)).ledger_audit
    assert again.columns[-1] == "po_key" and "Order" in again.columns and "po" not in again.columns
    assert again.where("po_key = ' own '").count() == 9


def test_first_group_places_a_po_in_the_totals(rec):
    """The group with the smallest parsed period counts: '4' comes before '202603'."""
    found = {r.po: (r.cost_center, r.wbs) for r in rec.po_attributes.collect()}
    assert found == {P1: ("9999", "W1"), P2: ("1003", "W1"), None: ("1003", "W4")}


def test_nested_hierarchy(rec):
    found = {r.cost_center: r.wbs_map for r in rec.nested_hierarchy.collect()}
    assert found.keys() == {"1001", "1003", "1007", "1020"}
    assert found["1001"] == found["1007"] == found["1020"] == {}
    one = found["1003"]
    assert {wbs: set(pos) for wbs, pos in one.items()} == {"W1": {P2}, "W2": {P1}, "ER": {"ER77"}}
    assert one["ER"]["ER77"] == {} and set(one["W2"][P1]) == {1, 2, 3, 4}
    assert one["W1"][P2][1].asDict() == {"reversal": 0, "forecast": 40, "accrual": 0, "actual": 0}


def test_wide_report(rec):
    found = {r.po: r for r in rec.wide_report.collect()}
    assert {po: r.line_no for po, r in found.items()} == {P1: 21, P2: 19, "ER5": 18, "ER77": 23}
    one = found[P1]
    # A filled 0 stays, a filled text has no number, and blank cells take the figures.
    assert (one.feb_actual, one.feb_forecast, one.mar_accrual, one.mar_actual, one.apr_actual) == (0, 7, None, 11, 5)
    assert one.may_actual is None and found["ER5"].jan_actual is None
    assert found[P2].jan_forecast == D(40)


def test_ledger_profile(rec):
    assert rec.ledger_profile.first().asDict() == {
        "rows": 13, "missing_po": 3, "missing_wbs": 3, "missing_cost_center": 1, "rekeyed_in_scope": 1}


def test_forecast_coverage(spark, rec):
    lists = spark.createDataFrame([("a", P1), ("a", None), ("a", "4599999999"), ("b", P2 + ".0"), ("b", P2), ("c", None)],
                                  "list_name string, po string")
    assert sorted(map(tuple, forecast_coverage(lists, rec.forecast_monthly).collect())) == [
        ("a", 2, 1, [P1]), ("b", 2, 2, [P2]), ("c", 0, 0, [])]


def test_exception_rows_have_no_nulls_in_texts(rec):
    found = {r.row_id: r.asDict() for r in rec.exception_rows.where("row_id IN (5, 7)").collect()}
    both = {"cost_center": "1003", "wbs": "", "month": "4", "amount": "1", "type": "Actual"}
    assert {k: found[7][k] for k in both} == both and (found[7]["po"], found[7]["exception_type"]) == (P3, "MISSING_WBS")
    assert {k: found[5][k] for k in both} == both and (found[5]["po"], found[5]["exception_type"]) == ("", "MISSING_WBS_AND_PO")


def test_exceptions_by_month(rec):
    found = rec.exceptions_by_month
    assert rows(found.where("breakdown = 'total'"), "month", "count") == [
        ("202603", 2), ("202604", 2), ("202605", 1), ("4", 4)]
    assert rows(found.where("month = '4' AND breakdown <> 'total'"), "breakdown", "item", "count") == [
        ("cost_center", "1001", 1), ("cost_center", "1003", 3), ("type", "MISSING_PO", 1), ("type", "MISSING_WBS", 1),
        ("type", "MISSING_WBS_AND_PO", 1), ("type", "Reclass", 1)]
