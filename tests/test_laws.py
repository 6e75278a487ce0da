"""Properties that hold on the real tables: salting, broadcast choice and summary laws."""

from pyspark.sql import functions as F

from spendweave.operators import report as rp
from spendweave.plans.reconcile import Reconciliation
from spendweave.settings import Settings
from spendweave.sources.tables import read_inputs


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_salting_hot_keys_changes_nothing(spark, data_dir):
    inputs = read_inputs(spark, str(data_dir / "sf0.001"))
    plain = Reconciliation(inputs)
    salted = Reconciliation(inputs, Settings(hot_key_rows=20))
    assert same(plain.exception_log, salted.exception_log)
    assert same(plain.placement.drop("n_rows"), salted.placement.drop("n_rows"))
    assert same(plain.forecast_kept.select("file_ord", "row_no"),
                salted.forecast_kept.select("file_ord", "row_no"))


def test_audit_same_with_and_without_broadcast(spark, data_dir):
    rec = Reconciliation(read_inputs(spark, str(data_dir / "sf0.001")), Settings(hot_key_rows=20))
    a = rp.ledger_audit(rec.inputs.ledger, rec.lines, rec.settings, lines_fit_sheet=True)
    b = rp.ledger_audit(rec.inputs.ledger, rec.lines, rec.settings, lines_fit_sheet=False)
    assert same(a, b)


def test_source_rows_are_dense(spark, data_dir):
    rec = Reconciliation(read_inputs(spark, str(data_dir / "odd")))
    numbered = rec.forecast_numbered
    n = numbered.count()
    assert numbered.agg(F.max("source_row")).first()[0] + 1 == n
    assert numbered.select("source_row").distinct().count() == n
    seq = rec.exception_log
    assert seq.agg(F.max("seq")).first()[0] + 1 == seq.count() == seq.select("seq").distinct().count()


def test_summed_collisions_conserve_amounts(spark, data_dir):
    rec = Reconciliation(read_inputs(spark, str(data_dir / "odd")), Settings(collision="sum"))
    monthly = rec.ledger_monthly.agg(F.sum("actual"), F.sum("accrual"), F.sum("reversal")).first()
    months = rec.resolve_collisions.groupBy("type").agg(F.sum("summed_amount").alias("s"))
    by_type = {r.type: r.s for r in months.collect()}
    assert monthly[0] == by_type.get("Actual", 0)
    assert monthly[1] == by_type.get("Accrual", 0)
    assert monthly[2] == by_type.get("Reversal", 0)


def test_merge_is_idempotent(spark, data_dir):
    rec = Reconciliation(read_inputs(spark, str(data_dir / "sf0.001")))
    merged = rec.merged
    again = rp.merge_cells(rp.computed_cells(rec.facts, rec.matched),
                           merged.where(F.col("value").isNotNull() | (F.col("source") != "written"))
                           .select("po", "line_no", "month", "metric", "value"))
    cols = ["po", "line_no", "month", "metric", "value"]
    assert same(merged.select(*cols), again.select(*cols))


def test_cost_center_rollup_adds_up(spark, data_dir):
    from spendweave.operators.facts import cost_center_rollup
    rec = Reconciliation(read_inputs(spark, str(data_dir / "sf0.001")))
    roll = cost_center_rollup(rec.facts)
    totals = {r.cost_center: r.actual for r in roll.where(F.col("month").isNull()).collect()}
    brute = {r.cost_center: r.a for r in rec.facts.groupBy("cost_center").agg(F.sum("actual").alias("a")).collect()}
    assert totals == brute
    months = roll.where(F.col("month").isNotNull()).groupBy("cost_center").agg(F.sum("actual").alias("a"))
    assert {r.cost_center: r.a for r in months.collect()} == brute


def test_dashboard_for_one_month_keeps_axes(spark, data_dir):
    rec = Reconciliation(read_inputs(spark, str(data_dir / "sf0.001")))
    everything = rec.exception_dashboard(None)
    one = rec.exception_dashboard("202603")
    assert same(everything.select("cost_center", "exception_type"), one.select("cost_center", "exception_type"))
    want = rec.exception_log.where(F.col("month") == "202603").count()
    assert sum(r["count"] for r in one.where(F.col("exception_type") != "TOTAL").collect()) == want


def test_outputs_replace_and_count_back(spark, data_dir, tmp_path):
    from spendweave.plans import outputs
    rec = Reconciliation(read_inputs(spark, str(data_dir / "sf0.001")))
    folder = str(tmp_path / "run")
    first = dict(outputs.write_outputs(spark, rec, folder).collect())
    again = dict(outputs.write_outputs(spark, rec, folder).collect())
    assert first == again
    tables = outputs.output_tables(rec)
    assert set(first) == set(outputs.OUTPUT_NAMES)
    assert all(first[name] == df.count() for name, df in tables.items())
    report = outputs.read_output(spark, outputs.current_run(spark, folder), "report", rec.report)
    assert dict(report.dtypes)["cost_center"] == "string"
