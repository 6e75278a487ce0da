"""One job per result, each taking (spark, folder of input tables).

Every job reads the run's input tables from `folder` with default settings
unless its name says otherwise, and returns a lazy DataFrame. Jobs that
persist results write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendweave.functions.parse import to_decimal
from spendweave.operators import followup, forecast, history
from spendweave.operators import ledger as lg
from spendweave.operators import quality
from spendweave.plans import outputs
from spendweave.plans.reconcile import ComparedRun, OutputRun, Reconciliation, Rerun, WithoutRepeats
from spendweave.plans.storage import intermediates, run_folder, shared_folder
from spendweave.settings import Settings
from spendweave.sources import sheets
from spendweave.sources.tables import Inputs, read_inputs, read_table
from spendweave.sources.workbook_inputs import read_workbook_inputs

LEDGER_MONTHLY_COLUMNS = ["po", "month", "actual", "accrual", "reversal", "reclass"]
FACT_COLUMNS = ["cost_center", "wbs", "po", "month", "reversal", "forecast", "accrual", "actual"]
FINDING_COLUMNS = ["row_id", "exception_type", "cost_center", "wbs", "po", "month", "amount", "type"]


def run(spark: SparkSession, folder: str, settings: Settings = Settings(),
        kind: type[Reconciliation] = Reconciliation) -> Reconciliation:
    """The lazy reconciliation over the tables in `folder`."""
    return kind(read_inputs(spark, folder), settings)


def branch(spark: SparkSession, folder: str, settings: Settings = Settings()) -> Reconciliation:
    """The same for jobs that need either the monthly totals or the hierarchy, but not both."""
    return Reconciliation(read_inputs(spark, folder), settings, reads_once=True)


# ---- ledger rows ----------------------------------------------------------

def map_ledger_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which ledger roles are bound to a present header; fails naming missing required ones."""
    ledger = read_inputs(spark, folder).ledger
    roles = Settings().roles
    lg.check_headers(ledger.columns, roles)
    return spark.createDataFrame(lg.role_report(ledger.columns, roles),
                                 "role string, header string, required boolean, present boolean")


def classify_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Type of every ledger row from its memo text and voucher."""
    return run(spark, folder).prepared.select("row_id", "type")


def clean_ledger_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed, placeholder-free keys and descriptions of every ledger row."""
    return run(spark, folder).prepared.select(
        "row_id", F.col("po_clean").alias("po"), F.col("wbs_clean").alias("wbs"),
        F.col("cost_center_clean").alias("cost_center"),
        F.col("gl_line_desc_clean").alias("gl_line_desc"),
        F.col("gl_trans_desc_clean").alias("gl_trans_desc"),
        F.col("description_clean").alias("description"))


def parse_ledger_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Leniently parsed decimal amount of every ledger row."""
    return run(spark, folder).prepared.select("row_id", "amount_value")


def filter_valid_types(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of the valid types, the input of the totals."""
    rec = run(spark, folder)
    return lg.valid_rows(rec.prepared, rec.settings).select("row_id", "type")


def period_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month number parsed from every ledger row's period."""
    return run(spark, folder).prepared.select("row_id", "month")


def reporting_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting month of every amount-type row that has one in 1-12."""
    return (run(spark, folder).prepared.where(F.col("reporting_month").isNotNull())
            .select("row_id", "type", "reporting_month"))


def extract_er_number(spark: SparkSession, folder: str) -> DataFrame:
    """First expense-report number in each ledger row's descriptions."""
    return run(spark, folder).prepared.select("row_id", "er")


def rekey_expense_rows(spark: SparkSession, folder: str) -> DataFrame:
    """PO and WBS after re-keying WBS-less expense rows to their ER number."""
    return run(spark, folder).prepared.select("row_id", F.col("po_key").alias("po"),
                                              F.col("wbs_key").alias("wbs"), "rekeyed")


def stage_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The staged ledger written once to the shared folder and read back."""
    rec = run(spark, folder)
    lg.check_headers(rec.inputs.ledger.columns, rec.settings.roles, rec.settings.roles.sheet_required)
    path = f"{run_folder(spark, 'staged_ledger')}/ledger"
    rec.staged_ledger.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- totals ---------------------------------------------------------------

def ledger_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts summed by raw PO, period, type, cost center and WBS."""
    return branch(spark, folder).ledger_groups


def ledger_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Measures per raw PO and reporting month; colliding groups: the last wins."""
    return branch(spark, folder).ledger_monthly.select(*LEDGER_MONTHLY_COLUMNS)


def ledger_monthly_summed(spark: SparkSession, folder: str) -> DataFrame:
    """Measures per raw PO and reporting month with colliding groups added."""
    return branch(spark, folder, Settings(collision="sum")).ledger_monthly.select(*LEDGER_MONTHLY_COLUMNS)


def ledger_monthly_er_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Measures per PO and month with re-keyed expense rows under their ER number."""
    return branch(spark, folder, Settings(er_amounts=True)).ledger_monthly.select(*LEDGER_MONTHLY_COLUMNS)


def resolve_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per PO, month and type: groups that collided, the kept and the summed amount."""
    return branch(spark, folder).resolve_collisions


def po_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Cost center and WBS of each PO's first usable ledger group."""
    return branch(spark, folder).po_attributes


# ---- template -------------------------------------------------------------

def template_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered cost-center roster of the template."""
    return run(spark, folder).full_roster


def select_cost_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Roster restricted to the run's selection (empty: the whole roster)."""
    return run(spark, folder).roster


def select_cost_centers_subset(spark: SparkSession, folder: str,
                               selection: tuple[str, ...] = ("1001", "1020", "9999")) -> DataFrame:
    """Roster restricted to a selection; unknown cost centers are ignored."""
    return run(spark, folder, Settings(selection=selection)).roster


def template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """PO -> sheet row of the template's lines."""
    return run(spark, folder).template_lines


def template_values(spark: SparkSession, folder: str) -> DataFrame:
    """Already-filled month cells of the template's lines."""
    return run(spark, folder).template_values


def template_total_column(spark: SparkSession, folder: str) -> DataFrame:
    """Year-total column of the template and each line's existing total."""
    return run(spark, folder).template_totals


# ---- hierarchy ------------------------------------------------------------

def scope_to_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows on the roster with their roster position."""
    return branch(spark, folder).scoped.select("row_id", F.col("cost_center_clean").alias("cost_center"),
                                            "cc_ord")


def shared_wbs(spark: SparkSession, folder: str) -> DataFrame:
    """WBS codes used under two or more in-scope cost centers."""
    return branch(spark, folder).shared_wbs


def flag_reclass(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope Reclass rows, each a Reclass exception."""
    return (branch(spark, folder).triaged.where(F.col("finding") == "Reclass")
            .select("row_id", "cost_center", "cc_ord", F.col("po_clean").alias("po"),
                    F.col("wbs_clean").alias("wbs"), F.col("month_text").alias("month"),
                    F.col("amount_text").alias("amount")))


def flag_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope non-reclass rows missing a WBS, a PO or both after re-keying."""
    return (branch(spark, folder).triaged.where(F.col("finding").startswith("MISSING_"))
            .select("row_id", F.col("finding").alias("exception_type"), "cost_center",
                    F.col("po_key").alias("po"), F.col("wbs_key").alias("wbs")))


def wbs_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows of shared WBS codes with their owner and whether they are kept."""
    return branch(spark, folder).wbs_ownership.select("row_id", "wbs", "cost_center", "owner_cost_center",
                                                   "kept")


def po_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Each PO's placement under one cost center and WBS."""
    return branch(spark, folder).placement.drop("n_rows")


def po_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Survivor rows whose cost center and WBS differ from their PO's placement."""
    return branch(spark, folder).po_ownership.select("row_id", "po", "cost_center", "wbs",
                                                  "placed_cost_center", "placed_wbs")


def exception_log(spark: SparkSession, folder: str) -> DataFrame:
    """All findings of the hierarchy build, numbered in roster and row order."""
    return branch(spark, folder).exception_log.drop("cc_ord")


def ledger_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row and missing-key counts of the ledger, plus in-scope rows re-keyed to an ER."""
    return branch(spark, folder).ledger_profile


# ---- forecasts ------------------------------------------------------------

def read_forecast_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Per forecast file: whether it loads and which sheet."""
    return run(spark, folder).forecast_sheets


def canonical_forecast_po(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical PO of every forecast data row of a loaded sheet."""
    return run(spark, folder).forecast_rows.select("file_ord", "row_no", "po_raw", "po")


def first_file_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast rows kept because their file is the first to have their PO."""
    return run(spark, folder).forecast_kept.select("file_ord", "row_no", "po")


def number_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 0-based source row of every kept forecast row."""
    return run(spark, folder).forecast_numbered.select("file_ord", "row_no", "source_row")


def forecast_month_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast-total headers, their months and the winning header of each month."""
    return run(spark, folder).forecast_months


def stage_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept forecast rows by PO and month, written once to the shared folder and read back."""
    rec = run(spark, folder)
    rec.require_forecasts()
    path = f"{run_folder(spark, 'staged_forecasts')}/forecasts"
    rec.staged_forecasts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forecast_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast totals per canonical PO and month."""
    return run(spark, folder).forecast_monthly


def forecast_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Per PO and month, the source rows with a non-zero forecast."""
    return run(spark, folder).forecast_lineage


def forecast_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical POs found in more than one loaded forecast file."""
    return run(spark, folder).forecast_duplicates


def forecast_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per PO watch list, which POs have a forecast."""
    from spendweave.operators.forecast import forecast_coverage as coverage
    rec = run(spark, folder)
    return coverage(rec.inputs.watchlist, rec.forecast_monthly)


# ---- facts ----------------------------------------------------------------

def monthly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger and forecast measures per placed PO and month."""
    return run(spark, folder).facts.select(*FACT_COLUMNS)


def monthly_facts_null_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly facts with absent measures NULL instead of 0."""
    return run(spark, folder, Settings(missing="null")).facts.select(*FACT_COLUMNS)


def reporting_scope_run(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly facts of a run limited to cost centers 1001 and 1020."""
    return run(spark, folder, Settings(selection=("1001", "1020"))).facts.select(*FACT_COLUMNS)


def dense_po_months(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger or forecast PO x 12 months, zero-filled."""
    from spendweave.operators.facts import dense_po_months as dense
    rec = branch(spark, folder)
    return dense(rec.ledger_monthly, rec.forecast_monthly)


def variance_by_po_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly facts with actual minus forecast."""
    from spendweave.operators.facts import variance
    return variance(run(spark, folder).facts)


def cost_center_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Measures per cost center and month with a total row (month NULL) per cost center."""
    from spendweave.operators.facts import cost_center_rollup
    return cost_center_rollup(run(spark, folder).facts)


def nested_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Cost center -> WBS -> PO -> month -> measures as one nested value per cost center."""
    return run(spark, folder).nested_hierarchy


# ---- report ---------------------------------------------------------------

def append_expense_lines(spark: SparkSession, folder: str) -> DataFrame:
    """New template lines for placed ER numbers the template lacks."""
    return run(spark, folder).appended_lines


def match_template(spark: SparkSession, folder: str) -> DataFrame:
    """Placed POs with facts, matched to a template line or skipped."""
    return run(spark, folder).matched


def merge_template_values(spark: SparkSession, folder: str) -> DataFrame:
    """Template month cells after filling blanks from the facts."""
    return run(spark, folder).merged


def merge_template_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Template month cells after a merge that overwrites filled cells."""
    return run(spark, folder, Settings(overwrite=True)).merged


def wide_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per template line with its 48 month-metric cells."""
    return run(spark, folder).wide_report


def annual_total(spark: SparkSession, folder: str) -> DataFrame:
    """Year total of every matched template line."""
    return run(spark, folder).annual_total


def forecast_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast source rows of POs with a template line."""
    return run(spark, folder).forecast_audit


def forecast_audit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The 'PO Total' row of the forecast audit."""
    return run(spark, folder).forecast_audit_totals


def forecast_audit_totals_po(spark: SparkSession, folder: str) -> DataFrame:
    """The 'PO Total' row of the forecast audit for each PO in it."""
    return forecast.forecast_audit_totals_by_po(run(spark, folder).forecast_audit)


def ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose raw PO has a template line."""
    return run(spark, folder).ledger_audit


def audit_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger audit and the forecast audit with its total row; return the forecast audit."""
    rec = run(spark, folder)
    out = run_folder(spark, "audits")
    outputs.write_table(rec.ledger_audit, f"{out}/ledger_audit")
    total_row = rec.forecast_audit_totals.select(
        F.lit(None).cast("bigint").alias("source_row"), F.col("label").alias("po"),
        *[F.col(m) for m in ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct",
                             "nov", "dec")])
    audit = rec.forecast_audit.select(*total_row.columns)
    outputs.write_table(audit.unionByName(total_row), f"{out}/forecast_audit")
    return spark.read.parquet(f"{out}/forecast_audit").where(F.col("source_row").isNotNull())


# ---- exceptions -----------------------------------------------------------

def display_po(spark: SparkSession, folder: str) -> DataFrame:
    """Exception POs as displayed, ER prefixes cut out."""
    return quality.display_pos(branch(spark, folder).exception_log)


def exception_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compact exception table."""
    return branch(spark, folder).exception_rows


def exception_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Each exception with its full source ledger row."""
    return branch(spark, folder).exception_detail


def exceptions_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exception counts and percentages per type, with the total."""
    return branch(spark, folder).exceptions_by_type


def exceptions_by_cost_center(spark: SparkSession, folder: str) -> DataFrame:
    """Exception counts per cost center, overall and per type."""
    return branch(spark, folder).exceptions_by_cost_center


def exceptions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Exception counts per raw month, overall, by type and by cost center."""
    return branch(spark, folder).exceptions_by_month


def exception_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Cost center x exception type matrix over all months."""
    return branch(spark, folder).exception_dashboard(None)


def exception_dashboard_month(spark: SparkSession, folder: str, month: str = "202603") -> DataFrame:
    """Cost center x exception type matrix for one raw month, axes from the whole log."""
    return branch(spark, folder).exception_dashboard(month)


def order_months(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar order and labels of the months in the exception log."""
    return branch(spark, folder).order_months


def exception_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the detail rows and the summaries; return the compact exception rows."""
    rec = branch(spark, folder)
    out = run_folder(spark, "exceptions")
    outputs.write_table(rec.exception_detail, f"{out}/exception_detail")
    outputs.write_table(rec.exceptions_by_type, f"{out}/exceptions_by_type")
    outputs.write_table(rec.exceptions_by_cost_center, f"{out}/exceptions_by_cost_center")
    outputs.write_table(rec.exception_dashboard(None), f"{out}/exception_dashboard")
    outputs.write_table(rec.exception_rows, f"{out}/exception_rows")
    return outputs.read_output(spark, out, "exception_rows", rec.exception_rows,
                               ["row_id", "cost_center", "wbs", "po", "exception_type", "month",
                                "amount", "type"])


# ---- whole job ------------------------------------------------------------

def _current_outputs(spark: SparkSession, folder: str) -> str:
    """Where the outputs for an input folder stay, under the shared folder: the same for every run."""
    return f"{shared_folder(spark)}/outputs-of-{md5(folder.rstrip('/').encode()).hexdigest()[:12]}"


def reconcile_spend_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run: validate, write the outputs, return the report read back."""
    with intermediates(spark):
        return outputs.write_report(spark, run(spark, folder, kind=OutputRun), run_folder(spark, "reconciliation"))


def reconcile_workbooks(spark: SparkSession, ledger: Sequence[str], forecasts: Sequence[str], template: str,
                        out: str | None = None, settings: Settings = Settings()) -> DataFrame:
    """The whole run from .xlsx files: ledger extracts, ordered forecasts and the template.

    Outputs become the current ones of the folder `out`, by default a new one under the shared
    folder. They include skipped_forecasts, the forecast files that could not be used.
    """
    with intermediates(spark):
        rec = Reconciliation(read_workbook_inputs(spark, ledger, forecasts, template, settings), settings)
        return outputs.write_report(spark, rec, out or run_folder(spark, "reconciliation"))


def write_reconciliation_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six outputs of a run, replacing those of the run before; report their row counts read back."""
    with intermediates(spark):
        return outputs.write_outputs(spark, run(spark, folder, kind=OutputRun), _current_outputs(spark, folder))


def custom_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Exception log of a run with user rules: memo 'prepaid' rows are typed Prepaid
    before the built-in rules, and eligible rows whose amount does not parse are
    logged UNPARSEABLE_AMOUNT after the missing-key checks."""
    rules = Settings(
        classification_rules=((F.lower(F.col("doc_text")).contains("prepaid"), "Prepaid"),),
        exception_rules=((F.col("amount_value").isNull(), "UNPARSEABLE_AMOUNT"),))
    return branch(spark, folder, rules).exception_log.drop("cc_ord")


def budget_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report with each line's planned budget and its variance from the forecast."""
    budget = read_table(spark, folder, "budget").select("po", "month", to_decimal(F.col("value")).alias("value"))
    rec = run(spark, folder, Settings(measures=(("budget", budget),)))
    out = run_folder(spark, "budget-report")
    outputs.write_table(rec.report, f"{out}/report")
    return outputs.read_output(spark, out, "report", rec.report)


def user_rule_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Exceptions of a run that also reports negative actuals and actuals without an invoice date."""
    actual = F.col("type") == "Actual"
    rules = Settings(exception_rules=((actual & (F.col("amount_value") < 0), "INVALID_AMOUNT"),
                                      (actual & F.col("invoice_date").isNull(), "MISSING_INVOICE_DATE")))
    rec = branch(spark, folder, rules)
    out = run_folder(spark, "user-rules")
    outputs.write_table(rec.exception_detail, f"{out}/exception_detail", split=True)
    outputs.write_table(rec.exceptions_by_type, f"{out}/exceptions_by_type")
    outputs.write_table(rec.exceptions_by_cost_center, f"{out}/exceptions_by_cost_center")
    return rec.exception_log.select(*FINDING_COLUMNS)


def _before(inputs: Inputs, moment: str) -> Inputs:
    """The inputs as they were when only ledger rows loaded before `moment` existed."""
    return replace(inputs, ledger=inputs.ledger.where(F.col("loaded_at") < F.lit(moment).cast("timestamp")))


def exception_followup(spark: SparkSession, folder: str, since: str = "2026-07-01 00:00:00") -> DataFrame:
    """Which exceptions are new, recurring or resolved since a moment; counts are written beside them."""
    inputs = read_inputs(spark, folder)
    found = quality.follow_up(Reconciliation(_before(inputs, since)).exception_log,
                              Reconciliation(inputs).exception_log)
    out = run_folder(spark, "followup")
    outputs.write_table(found, f"{out}/findings")
    written = outputs.read_output(spark, out, "findings", found)
    outputs.write_table(written.groupBy("exception_type", "status").count(), f"{out}/counts")
    return written


def report_restatement(spark: SparkSession, folder: str, since: str = "2026-07-01 00:00:00") -> DataFrame:
    """Cells of the report as filled before a moment that no longer match the figures of all rows."""
    inputs = read_inputs(spark, folder)
    again = Rerun(inputs, Reconciliation(_before(inputs, since)))
    outputs.write_table(again.report, f"{run_folder(spark, 'restatement')}/report")
    return again.restated


def exception_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each finding appeared and was resolved, over all ledger loads.

    The history of the earlier loads is stored first and then extended by the
    last one; the findings open after each load are written beside it.
    """
    inputs = read_inputs(spark, folder)
    loads, out = history.load_months(inputs.ledger), run_folder(spark, "exception-history")
    earlier = Reconciliation(_before(inputs, f"{loads[-1]} 00:00:00") if loads else inputs)
    stored = history.exception_history(earlier.triaged_with("loaded_at"), loads[:-1], earlier.settings)
    outputs.write_table(stored, f"{out}/stored")
    if not loads:
        return stored
    extended = history.extend_history(outputs.read_output(spark, out, "stored", stored),
                                      Reconciliation(inputs, reads_once=True).exception_log, loads[-1])
    outputs.write_table(extended, f"{out}/history")
    written = outputs.read_output(spark, out, "history", extended)
    outputs.write_table(history.open_findings(written, loads), f"{out}/open_findings")
    return written


def open_accruals(spark: SparkSession, folder: str) -> DataFrame:
    """Accruals that the next month's reversals don't undo exactly, with who must follow them up."""
    rec = run(spark, folder, Settings(collision="sum"))
    return followup.open_accruals(rec.ledger_monthly, rec.placement)


def suggest_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """A PO and WBS for each posting that lacks them, from complete postings of its vendor and cost center."""
    rec = run(spark, folder)
    return followup.suggest_missing_keys(rec.triaged_with("vendor_name", "rekeyed"), rec.settings)


def double_counted_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Reported amounts that count a re-exported posting more than once.

    The repeats, and the report without them, are written.
    """
    reported = run(spark, folder, kind=ComparedRun)
    corrected, out = WithoutRepeats(reported), run_folder(spark, "double-counted")
    outputs.write_table(corrected.repeats, f"{out}/repeats")
    outputs.write_table(corrected.report, f"{out}/report")
    return followup.changed_facts(reported.facts, corrected.facts)


# ---- cell tables ----------------------------------------------------------

def sheet_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets of the forecast workbooks with data-row and column counts."""
    return sheets.sheet_catalog(read_inputs(spark, folder).forecast_cells)


def preview_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """First 50 rows under row 1 of every forecast sheet, with their headers."""
    return sheets.preview_sheets(read_inputs(spark, folder).forecast_cells)

