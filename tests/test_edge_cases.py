"""Odd headers, keys and settings, with expected values worked out by hand (all rows made up)."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from spendweave.operators import forecast, quality, report
from spendweave.plans import outputs
from spendweave.plans.reconcile import Reconciliation
from spendweave.settings import LedgerRoles, Settings
from spendweave.sources import template
from spendweave.sources.tables import Inputs
from tests.builders import FORECAST_SCHEMA, ledger_rows, template_cells
from tests.test_reconcile_small import small_forecasts, small_ledger, small_template


def test_repeated_forecast_headers(spark):
    table = [["PO #", "Note", "Note", "Jan 2026 - FTotal", "Jan 2026 - FTotal"], ["45", "a", "b", "5", "9"]]
    cells = spark.createDataFrame([(0, "a.xlsx", 0, "F", r, c, v, "text") for r, row in enumerate(table, 1)
                                   for c, v in enumerate(row, 1)], FORECAST_SCHEMA)
    cells = cells.union(cells)
    sheets = forecast.read_forecast_sheets(cells)
    row = forecast.data_rows(cells, sheets, forecast.month_columns(cells, sheets)).first()
    assert row.jan == 5
    assert row.extra == {"Note": "a", "Note.1": "b", "Jan 2026 - FTotal.1": "9"}


def test_total_header_with_no_break_space(spark):
    cells = template_cells(spark, ["1"], ["45"], extra=[(17, 81, "12", "number")]).replace("Total 2026", "Total\u00a02026")
    lines = template.lines(cells, marker=19)
    assert template.total_column(cells, lines).first().total_col == 80


def test_new_expense_lines_follow_the_placement(spark):
    placed = spark.createDataFrame([("ER1", "7", "er", 0, 1), ("ER8", "7", "ER", 0, 2), ("ER9", "7", "er", 0, 3)],
                                   "po string, cost_center string, wbs string, cc_ord int, first_row_id long")
    known = spark.createDataFrame([("ER1", 20)], "po string, line_no int")
    new = report.append_expense_lines(placed, known, 30).orderBy("line_no").collect()
    assert [r.po for r in new] == ["ER9", "ER8"]


def test_blank_months_and_quoted_labels(spark):
    log = spark.createDataFrame([("1", "it's", " \t"), ("1", "it's", None), ("1", "it's", "Feb")],
                                "cost_center string, exception_type string, month string")
    assert [r.month_text for r in quality.order_months(log).orderBy("rank").collect()] == ["Feb", "Unknown"]
    assert {(r.exception_type, r["count"]) for r in quality.exception_dashboard(log, types=["it's"]).collect()} == {
        ("it's", 3), ("TOTAL", 3)}


def test_renamed_headers_and_memo_rule(spark):
    ledger = (small_ledger(spark).withColumn("doc_text", F.when(F.col("row_id") == 0, "please CHECK"))
              .withColumnRenamed("po", "Order").drop("description"))
    settings = Settings(roles=LedgerRoles(po="Order"), exception_rules=((F.col("doc_text").contains("CHECK"), "CHECKED"),))
    rec = Reconciliation(Inputs(ledger, small_forecasts(spark), small_template(spark)), settings)
    found = rec.exception_detail.where("exception_type = 'CHECKED'").collect()
    assert [(r.source_row, r.doc_text, r.description) for r in found] == [(0, "please CHECK", None)]


def test_row_level_outputs_keep_empty_keys(spark, tmp_path):
    rows = ledger_rows(spark, [{"cost_center": c} for c in ("", None, "1003", "none", " ")]).select("row_id", "cost_center")
    for _ in range(2):
        outputs.write_table(rows, f"{tmp_path}/audit", split=True)
        back = outputs.read_output(spark, str(tmp_path), "audit", rows)
        assert back.columns == rows.columns and {tuple(r) for r in back.collect()} == {tuple(r) for r in rows.collect()}
