"""Unusable inputs fail early with errors that say what is missing (inputs made up for the test)."""

import pytest

from spendweave.operators.forecast import NoForecastLoadedError
from spendweave.operators.ledger import MissingHeadersError
from spendweave.plans.reconcile import Reconciliation
from spendweave.sources.tables import Inputs
from spendweave.sources.template import TemplateLayoutError
from tests.builders import FORECAST_SCHEMA, ledger_rows, template_cells


def forecasts(spark, headers):
    cells = [(0, "a.xlsx", 0, "Forecast", 1, i + 1, h, "text") for i, h in enumerate(headers)]
    cells.append((0, "a.xlsx", 0, "Forecast", 2, 1, "4500000001", "number"))
    return spark.createDataFrame(cells, FORECAST_SCHEMA)


def test_missing_ledger_headers_are_all_named(spark):
    ledger = ledger_rows(spark, [{"po": "1"}]).drop("period", "wbs")
    rec = Reconciliation(Inputs(ledger, forecasts(spark, ["PO #", "Jan 2026 - FTotal"]),
                                template_cells(spark, ["1001"], ["1"])))
    with pytest.raises(MissingHeadersError) as err:
        rec.validate()
    assert "period" in str(err.value) and "wbs" in str(err.value)


def test_no_forecast_file_loads(spark):
    rec = Reconciliation(Inputs(ledger_rows(spark, [{"po": "1"}]), forecasts(spark, ["PO #", "Vendor"]),
                                template_cells(spark, ["1001"], ["1"])))
    with pytest.raises(NoForecastLoadedError):
        rec.validate()


def test_template_without_stop_marker(spark):
    cells = template_cells(spark, ["1001"], ["1"]).where("value <> 'Previous Period Invoices'")
    rec = Reconciliation(Inputs(ledger_rows(spark, [{"po": "1"}]),
                                forecasts(spark, ["PO #", "Jan 2026 - FTotal"]), cells))
    with pytest.raises(TemplateLayoutError):
        rec.validate()
