"""Physical plans: no Python after ingest, pushed filters, and no shuffle of the wide ledger for audits."""

import pytest

from spendweave.plans.reconcile import OutputRun, Reconciliation
from spendweave.settings import Settings
from spendweave.sources.tables import Inputs, read_inputs
from tests.builders import ledger_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_after_ingest(spark, data_dir):
    rec = Reconciliation(read_inputs(spark, str(data_dir / "sf0.001")))
    for df in (rec.ledger_monthly, rec.exception_log, rec.report, rec.exception_detail,
               rec.forecast_monthly, rec.wide_report):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_audit_matches_lines_by_broadcast(spark, data_dir):
    rec = Reconciliation(read_inputs(spark, str(data_dir / "sf0.001")))
    text = plan_text(rec.ledger_audit)
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "SortMergeJoin" not in text


def test_totals_read_the_staged_ledger_with_pushed_filters(spark, data_dir):
    rec = Reconciliation(read_inputs(spark, str(data_dir / "sf0.001")))
    text = plan_text(rec.ledger_monthly)
    assert "narrow_ledger" in text
    assert "PushedFilters: [In(type, [Accrual,Actual,Reversal])" in text
    assert "doc_text" not in text


def test_hierarchy_has_no_global_window(spark, data_dir):
    rec = Reconciliation(read_inputs(spark, str(data_dir / "sf0.001")))
    for df in (rec.placement, rec.po_ownership, rec.wbs_ownership, rec.survivors):
        assert "Window" not in plan_text(df)


def test_outputs_share_the_roster_and_the_forecast_headers(spark, data_dir):
    inputs = read_inputs(spark, str(data_dir / "sf0.001"))
    shared, plain = OutputRun(inputs), Reconciliation(inputs)
    for name in ("roster", "forecast_sheets", "forecast_months"):
        table = getattr(shared, name)
        assert plan_text(table).count("Scan parquet") == 1 and "_cells.parquet" not in plan_text(table)
        assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, getattr(plain, name).collect()), key=repr)
    # The details find the roster in the shared table, not in the template again.
    assert plan_text(shared.exception_detail).count("template_cells.parquet") == 0


@pytest.mark.parametrize("settings", [Settings(), Settings(collision="sum", er_amounts=True, missing="null")])
def test_totals_read_stored_months(spark, settings):
    # Made-up postings: odd and missing periods, keys and amounts, and rows that occur twice.
    rows = [{"po": po, "period": period, "voucher": voucher, "sign_amount": "1", "amount": amount, "cost_center": "1001",
             "wbs": wbs} for po in ("41", None) for period in ("1", "1.0", "202601", "13", "202613", "Mar", "", None)
            for voucher, amount in (("5001", "3"), ("2001", "4"), ("2001", "n/a"), ("9001", "5"), (None, None))
            for wbs in ("W1", "W2", None)]
    for ledger in (ledger_rows(spark, rows + rows), ledger_rows(spark, rows).limit(0)):
        inputs = Inputs(ledger, None, None)
        stored, plain = OutputRun(inputs, settings).ledger_monthly, Reconciliation(inputs, settings).ledger_monthly
        assert "isnotnull(reporting_month#" in plan_text(stored)
        assert stored.schema == plain.schema
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
