"""Findings over time, open accruals and repeated postings. All rows are made up."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from spendweave.operators import followup, history
from spendweave.plans.reconcile import ComparedRun, Reconciliation, WithoutRepeats
from spendweave.settings import Settings
from spendweave.sources.tables import Inputs
from tests.builders import ledger_rows, template_cells
from tests.test_reconcile_small import P1, P2, small_forecasts, small_ledger, small_template

LOADS = [date(2026, m, 1) for m in (1, 2, 4, 5)]


@pytest.fixture(scope="module")
def landed(spark):
    """Rows of few POs, WBS codes and cost centers that land in four months in any order."""
    pick = Random(3)
    ledger = ledger_rows(spark, [
        {"voucher": pick.choice(["5001", "5001", "5001", "9001"]), "cost_center": pick.choice(["1001", "1003", "1007", "9999"]),
         "wbs": pick.choice(["W1", "W2", "W3", "W4", "W5", "W6", None]), "po": pick.choice(["41", "42", "43", "44", None]),
         "period": "3", "amount": "1"} for _ in range(70)])
    months = F.array(*[F.lit(f"{m} 12:00:00").cast("timestamp") for m in LOADS])
    ledger = ledger.withColumn("loaded_at", months[F.pmod(F.xxhash64("row_id"), F.lit(4)).cast("int")])
    return Inputs(ledger=ledger, forecast_cells=small_forecasts(spark),
                  template_cells=template_cells(spark, ["1003", "1001", "1007"], ["41"]))


@pytest.mark.parametrize("hot", [1_000_000, 0])
def test_history_holds_the_log_of_every_load(landed, hot):
    settings = Settings(hot_key_rows=hot)
    loads = history.load_months(landed.ledger)
    assert loads == LOADS
    whole = history.exception_history(Reconciliation(landed, settings).triaged_with("loaded_at"), loads, settings)
    found = [tuple(r) for r in whole.collect()]
    assert any(r[3] for r in found)
    extended = history.exception_history(Reconciliation(landed).triaged_with("loaded_at"), [])
    for load in loads:
        upto = Inputs(ledger=landed.ledger.where(history.load_month(F.col("loaded_at")) <= F.lit(load)),
                      forecast_cells=landed.forecast_cells, template_cells=landed.template_cells)
        log = Reconciliation(upto).exception_log.select(*[c for c in history.HISTORY_COLUMNS if c not in ("opened", "resolved")])
        still = sorted((r[:2] + r[4:] for r in found if r[2] <= load and (r[3] is None or r[3] > load)), key=repr)
        assert still == sorted(map(tuple, log.collect()), key=repr)
        extended = landed.ledger.sparkSession.createDataFrame(
            history.extend_history(extended, log, load).collect(), extended.schema)
    assert sorted(map(tuple, extended.collect()), key=repr) == sorted(found, key=repr)
    counts = {(r.load, r.exception_type): r.findings for r in history.open_findings(whole, loads).collect()}
    assert sum(n for (load, _), n in counts.items() if load == LOADS[-1]) == sum(r[3] is None for r in found)


def test_open_accruals(spark):
    monthly = spark.createDataFrame(
        [(P1, 1, 100, 0, 7), (P1, 2, 0, -100, 0), (P1, 3, 50, 0, 0), (P1, 4, 20, -30, 1), (P1, 12, 9, 0, 0),
         (None, 1, 0, -5, 0), (None, 6, 0, -5, 0)], "po string, month int, accrual int, reversal int, actual int")
    monthly = monthly.select("po", "month", *[F.col(c).cast("decimal(28,6)") for c in ("accrual", "reversal", "actual")])
    placement = spark.createDataFrame([(P1, "1003", "W1")], "po string, cost_center string, wbs string")
    assert {tuple(r) for r in followup.open_accruals(monthly, placement).collect()} == {
        (P1, 3, "1003", "W1", 50, -30, 20, 0), (P1, 4, "1003", "W1", 20, 0, 20, 1), (None, 5, None, None, 0, -5, -5, 0)}


@pytest.mark.parametrize("kind", [Reconciliation, ComparedRun])
@pytest.mark.parametrize("copies", [1, 3])
def test_repeated_postings_count_once(spark, copies, kind):
    ledger = small_ledger(spark)
    again = ledger.where("row_id IN (0, 1)").crossJoin(spark.range(1, copies + 1)).withColumns(
        {"row_id": F.col("row_id") + 100 * F.col("id"), "source_file": F.lit("later.xlsx")}).drop("id")
    differs = ledger.where("row_id = 1").withColumns({"row_id": F.lit(99).cast("long"), "po": F.lit(P2 + " ")})
    run = kind(Inputs(ledger=ledger.union(again).union(differs), forecast_cells=small_forecasts(spark),
                      template_cells=small_template(spark)), Settings(hot_key_rows=1))
    corrected = WithoutRepeats(run)
    assert {tuple(r) for r in corrected.repeats.collect()} == {(i + 100 * k, i) for i in (0, 1) for k in range(1, copies + 1)}
    changed = followup.changed_facts(run.facts, corrected.facts).collect()
    assert {(r.po, r.month, r.metric, r.reported, r.corrected, r.difference) for r in changed} == {
        (P1, 2, "actual", 100 * (copies + 1), 100, 100 * copies), (P2, 2, "actual", 50 * (copies + 1), 50, Decimal(50 * copies))}
    assert corrected.report.count() == run.report.count()


@pytest.mark.parametrize("hot", [1_000_000, 1])
def test_compared_runs_find_repeats_in_the_narrow_ledger(spark, hot):
    texts = [{}, {}, {"description": ""}, {"description": " "}, {"doc_text": "a", "description": "b"},
             {"doc_text": "ab"}, {"doc_text": "ab"}, {"row_id": 7, "po": "9"}, {"row_id": 7, "po": "9"}, {}]
    inputs = Inputs(ledger_rows(spark, texts), small_forecasts(spark), small_template(spark))
    run = ComparedRun(inputs, Settings(hot_key_rows=hot))
    assert {tuple(r) for r in WithoutRepeats(run).repeats.collect()} == {(1, 0), (9, 0), (6, 5)}
    read = run.postings._jdf.queryExecution().executedPlan().toString()
    assert "narrow_ledger" in read and "doc_text" not in read
    plain = Reconciliation(inputs, Settings(hot_key_rows=hot))
    for name in ("forecast_sheets", "forecast_months", "forecast_monthly"):
        shared = getattr(run, name)
        assert shared.inputFiles()
        assert sorted(map(tuple, shared.collect()), key=repr) == sorted(map(tuple, getattr(plain, name).collect()), key=repr)
    empty = ComparedRun(Inputs(inputs.ledger.limit(0), inputs.forecast_cells, inputs.template_cells))
    assert WithoutRepeats(empty).repeats.count() == 0
