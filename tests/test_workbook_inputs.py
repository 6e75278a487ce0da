"""Workbook files as a run's inputs: damaged files, headers, and outputs that replace each other (all content made up)."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from spendweave.operators import forecast
from spendweave.plans import outputs
from spendweave.plans.reconcile import Reconciliation
from spendweave.plans.storage import intermediates, materialize, shared_folder
from spendweave.sources.tables import Inputs
from tests.builders import FORECAST_SCHEMA
from tests.test_reconcile_small import small_forecasts, small_ledger, small_template


def ledger_sheet(spark, *tables):
    return spark.createDataFrame([(f, f"{f}.xlsx", 0, "S", r, c, v, "text") for f, table in enumerate(tables)
                                  for r, row in enumerate(table, 1) for c, v in enumerate(row, 1) if v], FORECAST_SCHEMA)


def test_repeated_header_next_to_its_numbered_name(spark):
    table = [["PO #", "Note", "Note", "Note.1", "Note", "Jan 2026 - FTotal"], ["45", "a", "b", "c", "d", "5"]]
    cells = spark.createDataFrame([(0, "a.xlsx", 0, "F", r, c, v, "text") for r, row in enumerate(table, 1)
                                   for c, v in enumerate(row, 1)], FORECAST_SCHEMA)
    found = forecast.read_forecast_sheets(cells)
    row = forecast.data_rows(cells, found, forecast.month_columns(cells, found)).first()
    assert row.extra == {"Note": "a", "Note.2": "b", "Note.1": "c", "Note.3": "d"}


def test_second_run_replaces_the_first_and_leaves_no_intermediates(spark, tmp_path):
    def folders():
        at = shared_folder(spark).removeprefix("file://")
        return set(os.listdir(at)) if os.path.isdir(at) else set()

    before, out = folders(), str(tmp_path / "outputs")
    ledger = small_ledger(spark)
    for rows in (ledger, ledger.where("row_id <> 1")):
        with intermediates(spark):
            rec = Reconciliation(Inputs(rows, small_forecasts(spark), small_template(spark)))
            counts = dict(outputs.write_outputs(spark, rec, out).collect())
    assert folders() == before
    now = outputs.current_run(spark, out)
    assert counts["ledger_audit"] == spark.read.parquet(f"{now}/ledger_audit").count() == 8
    with_center = [name for name in outputs.OUTPUT_NAMES if "for_cost_center" in spark.read.parquet(f"{now}/{name}").columns]
    assert with_center == ["report", "ledger_audit", "exception_rows", "exception_detail"]
    with pytest.raises(ZeroDivisionError), intermediates(spark):
        materialize(ledger, "half-done")
        1 / 0
    assert folders() == before
