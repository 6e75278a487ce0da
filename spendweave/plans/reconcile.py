"""The whole reconciliation as one set of lazy DataFrames.

Reconciliation builds every intermediate result on first use and keeps it,
so the report, the audits and the exception outputs share one logical plan
for the steps they have in common:

    ledger -- classify, clean, re-key ---+-- valid types -- groups -- months -> ledger_monthly
                                         +-- scope -- triage -- WBS owners -- PO placement
    roster (template) -------------------+                 \\-> exception log -> summaries
    forecast cells -- sheets -- first file wins -- numbering -- months -> forecast_monthly
    placement + ledger_monthly + forecast_monthly -> facts
    facts + template lines (+ appended ER lines) + filled cells -> merge -> report, totals
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendweave.operators import facts as facts_ops
from spendweave.operators import followup as fu
from spendweave.operators import forecast as fc
from spendweave.operators import hierarchy as hi
from spendweave.operators import ledger as lg
from spendweave.operators import quality as qa
from spendweave.operators import report as rp
from spendweave.operators.broadcast import fits_sheet
from spendweave.plans.storage import materialize
from spendweave.settings import EXCEPTION_TYPES, Settings
from spendweave.sources import template as tp
from spendweave.sources.tables import Inputs


class Reconciliation:
    """Results of one run over `inputs` with `settings`, each built when first asked for.

    Some results write shared intermediate tables when they are first read.
    """

    def __init__(self, inputs: Inputs, settings: Settings = Settings(), reads_once: bool = False):
        """reads_once: only one branch of the ledger is wanted, so no copy is written for others to read."""
        self.inputs = inputs
        self.settings = settings
        self.reads_once = reads_once

    # ---- ledger ---------------------------------------------------------
    @cached_property
    def prepared(self) -> DataFrame:
        return lg.prepare(self.inputs.ledger, self.settings)

    @cached_property
    def narrow(self) -> DataFrame:
        """The typed, cleaned ledger without long text, written once per run.

        The totals branch and the hierarchy build both read it, so the wide
        ledger is scanned and classified once rather than once per branch.
        """
        rows = lg.narrow(self.prepared)
        return rows if self.reads_once else materialize(rows, "narrow_ledger")

    @cached_property
    def postings(self) -> DataFrame:
        """Every ledger row with the digest that only copies of its posting share."""
        return self.inputs.ledger.select("row_id", fu.posting_digest(self.inputs.ledger).alias("posting"))

    @cached_property
    def staged_ledger(self) -> DataFrame:
        return lg.stage(self.prepared)

    @cached_property
    def ledger_groups(self) -> DataFrame:
        return lg.ledger_groups(self.narrow, self.settings)

    @cached_property
    def ledger_monthly(self) -> DataFrame:
        return lg.ledger_monthly(self.narrow, self.settings)

    @cached_property
    def resolve_collisions(self) -> DataFrame:
        return lg.resolve_collisions(self.ledger_groups)

    @cached_property
    def po_attributes(self) -> DataFrame:
        return lg.po_attributes(self.narrow, self.settings)

    # ---- template -------------------------------------------------------
    @cached_property
    def full_roster(self) -> DataFrame:
        return tp.roster(self.inputs.template_cells, self.settings.template)

    @cached_property
    def roster(self) -> DataFrame:
        return hi.select_cost_centers(self.full_roster, self.settings.selection)

    @cached_property
    def marker(self) -> int:
        return tp.require_marker(self.inputs.template_cells, self.settings.template)

    @cached_property
    def template_lines(self) -> DataFrame:
        return tp.lines(self.inputs.template_cells, self.settings.template, self.marker)

    @cached_property
    def template_values(self) -> DataFrame:
        return tp.values(self.inputs.template_cells, self.template_lines, self.settings.template)

    @cached_property
    def template_totals(self) -> DataFrame:
        return tp.total_column(self.inputs.template_cells, self.template_lines, self.settings.template)

    # ---- hierarchy ------------------------------------------------------
    @cached_property
    def flagged(self) -> DataFrame:
        return hi.with_scope(self.narrow, self.roster)

    @cached_property
    def scoped(self) -> DataFrame:
        return self.flagged.where(F.col("cc_ord").isNotNull())

    @cached_property
    def ledger_profile(self) -> DataFrame:
        return lg.ledger_profile(self.flagged)

    @cached_property
    def triaged(self) -> DataFrame:
        return materialize(hi.triage(self.scoped, self.settings), "triaged")

    def triaged_with(self, *columns: str) -> DataFrame:
        """The triaged rows with further columns of the prepared ledger."""
        scoped = hi.scope_to_roster(self.prepared, self.roster)
        return materialize(hi.triage(scoped, self.settings, columns), "triaged")

    @cached_property
    def eligible(self) -> DataFrame:
        return hi.eligible(self.triaged)

    @cached_property
    def shared_wbs(self) -> DataFrame:
        return hi.shared_wbs(self.triaged)

    @cached_property
    def wbs_owners(self) -> DataFrame:
        return materialize(hi.wbs_owners(self.eligible, self.shared_wbs), "wbs_owners")

    @cached_property
    def wbs_ownership(self) -> DataFrame:
        return hi.wbs_ownership(self.eligible, self.wbs_owners, self.settings)

    @cached_property
    def survivors(self) -> DataFrame:
        return hi.survivors(self.eligible, self.wbs_owners, self.settings)

    @cached_property
    def placement(self) -> DataFrame:
        return materialize(hi.po_placement(self.survivors), "placement")

    @cached_property
    def po_ownership(self) -> DataFrame:
        return hi.po_ownership(self.survivors, self.placement, self.settings)

    @cached_property
    def exception_log(self) -> DataFrame:
        return hi.exception_log(self.triaged, self.wbs_ownership, self.po_ownership)

    # ---- forecasts ------------------------------------------------------
    @cached_property
    def forecast_sheets(self) -> DataFrame:
        return fc.read_forecast_sheets(self.inputs.forecast_cells, self.settings)

    @cached_property
    def forecast_months(self) -> DataFrame:
        return fc.month_columns(self.inputs.forecast_cells, self.forecast_sheets, self.settings)

    @cached_property
    def forecast_rows(self) -> DataFrame:
        return materialize(fc.data_rows(self.inputs.forecast_cells, self.forecast_sheets,
                                        self.forecast_months, self.settings), "forecast_rows")

    @cached_property
    def forecast_kept(self) -> DataFrame:
        return fc.first_file_wins(self.forecast_rows, self.settings)

    @cached_property
    def forecast_numbered(self) -> DataFrame:
        return fc.number_source_rows(self.forecast_kept)

    @cached_property
    def staged_forecasts(self) -> DataFrame:
        return fc.stage_long(self.forecast_numbered, self.forecast_months)

    @cached_property
    def forecast_monthly(self) -> DataFrame:
        return fc.forecast_monthly(self.staged_forecasts)

    @cached_property
    def forecast_lineage(self) -> DataFrame:
        return fc.forecast_lineage(self.staged_forecasts)

    @cached_property
    def forecast_duplicates(self) -> DataFrame:
        return fc.forecast_duplicates(self.forecast_rows)

    @cached_property
    def skipped_forecasts(self) -> DataFrame:
        """Forecast files that this run can't use, with the reason."""
        return fc.skipped_files(self.inputs.forecast_cells, self.forecast_sheets)

    def require_forecasts(self) -> None:
        fc.require_loaded(self.forecast_sheets)

    # ---- facts and report ----------------------------------------------
    @cached_property
    def facts(self) -> DataFrame:
        facts = facts_ops.monthly_facts(self.placement, self.ledger_monthly, self.forecast_monthly,
                                        self.settings)
        for name, source in self.settings.measures:
            facts = facts_ops.add_measure(facts, self.placement, source, name, self.settings.missing)
        return materialize(facts, "facts")

    @cached_property
    def appended_lines(self) -> DataFrame:
        return rp.append_expense_lines(self.placement, self.template_lines, self.marker)

    @cached_property
    def lines(self) -> DataFrame:
        return materialize(rp.all_lines(self.template_lines, self.appended_lines), "lines")

    @cached_property
    def lines_fit_sheet(self) -> bool:
        """Whether the report lines fit one worksheet, which bounds their broadcast."""
        return fits_sheet(self.lines)

    @cached_property
    def matched(self) -> DataFrame:
        return rp.match_template(self.placement, self.facts, self.lines)

    @cached_property
    def skipped(self) -> DataFrame:
        """Placed POs with facts that have no template line."""
        return self.matched.where(~F.col("matched")).select("po", "cost_center")

    @cached_property
    def merged(self) -> DataFrame:
        computed = rp.computed_cells(self.facts, self.matched)
        return rp.merge_cells(computed, self.template_values, self.settings.overwrite)

    @cached_property
    def wide_report(self) -> DataFrame:
        return rp.wide_report(self.lines, self.merged)

    @cached_property
    def annual_total(self) -> DataFrame:
        return rp.annual_total(self.merged, self.matched, self.template_totals, self.settings.overwrite)

    @cached_property
    def report(self) -> DataFrame:
        """Report rows; further measures bring their own columns and the variance with them."""
        report = rp.report_rows(self.lines, self.merged, self.placement, self.annual_total,
                                self.template_totals)
        names = [name for name, _ in self.settings.measures]
        return rp.with_measures(report, self.facts, names) if names else report

    @cached_property
    def nested_hierarchy(self) -> DataFrame:
        return facts_ops.nested_hierarchy(self.roster, self.placement, self.facts)

    # ---- audits ---------------------------------------------------------
    @cached_property
    def forecast_audit(self) -> DataFrame:
        return fc.forecast_audit(self.forecast_numbered, self.lines, self.settings,
                                 self.lines_fit_sheet)

    @cached_property
    def forecast_audit_totals(self) -> DataFrame:
        return fc.forecast_audit_totals(self.forecast_audit)

    @cached_property
    def ledger_audit(self) -> DataFrame:
        return rp.ledger_audit(self.inputs.ledger, self.lines, self.settings, self.lines_fit_sheet)

    # ---- exception outputs ---------------------------------------------
    @cached_property
    def exception_rows(self) -> DataFrame:
        return qa.exception_rows(self.exception_log)

    @cached_property
    def exception_detail(self) -> DataFrame:
        # Only rows on the roster can have findings; the others stay out of the join.
        ledger = lg.map_columns(self.inputs.ledger, self.settings.roles)
        return qa.exception_detail(self.exception_log, hi.on_roster(ledger, self.roster))

    @cached_property
    def exceptions_by_type(self) -> DataFrame:
        return qa.exceptions_by_type(self.exception_log)

    @cached_property
    def exceptions_by_cost_center(self) -> DataFrame:
        return qa.exceptions_by_cost_center(self.exception_log)

    @cached_property
    def exceptions_by_month(self) -> DataFrame:
        return qa.exceptions_by_month(self.exception_log)

    def exception_dashboard(self, month: str | None = None) -> DataFrame:
        types = EXCEPTION_TYPES + tuple(label for _, label in self.settings.exception_rules)
        return qa.exception_dashboard(self.exception_log, month, types)

    @cached_property
    def order_months(self) -> DataFrame:
        return qa.order_months(self.exception_log)

    def validate(self) -> None:
        """Fail early on unusable inputs: ledger headers, forecasts, stop marker."""
        lg.check_headers(self.inputs.ledger.columns, self.settings.roles)
        self.require_forecasts()
        _ = self.marker


class Rerun(Reconciliation):
    """A run whose template is the filled report of an earlier run."""

    def __init__(self, inputs: Inputs, earlier: Reconciliation, settings: Settings = Settings()):
        super().__init__(inputs, settings)
        self.earlier = earlier

    @cached_property
    def marker(self) -> int:
        return self.earlier.marker + self.earlier.appended_lines.count()

    @cached_property
    def template_lines(self) -> DataFrame:
        return self.earlier.lines

    @cached_property
    def filled(self) -> DataFrame:
        """The earlier run's cells, with where each came from."""
        return materialize(self.earlier.merged, "filled_report")

    @cached_property
    def template_values(self) -> DataFrame:
        return self.filled.drop("source")

    @cached_property
    def template_totals(self) -> DataFrame:
        totals = self.earlier.report.where("month = 1")
        return materialize(totals.select("po", "line_no", F.col("total").alias("existing_total")),
                           "filled_totals")

    @cached_property
    def restated(self) -> DataFrame:
        """Filled cells that differ from this run's figures."""
        return rp.restated_cells(self.filled, rp.computed_cells(self.facts, self.matched))


class SharedRun(Reconciliation):
    """A run that delivers several results: small tables that they have in common are written once.

    Otherwise each step that reads them would work them out from the forecast cells again.
    """

    @cached_property
    def forecast_sheets(self) -> DataFrame:
        return materialize(super().forecast_sheets, "forecast_sheets")

    @cached_property
    def forecast_months(self) -> DataFrame:
        return materialize(super().forecast_months, "forecast_months")


class OutputRun(SharedRun):
    """A run that writes all its outputs.

    Both the findings and their ledger rows are scoped by the roster, so it is written once too.
    """

    @cached_property
    def roster(self) -> DataFrame:
        return materialize(super().roster, "roster")

    @cached_property
    def ledger_monthly(self) -> DataFrame:
        return lg.ledger_monthly(self.narrow, self.settings, stored=True)


class ComparedRun(SharedRun):
    """A run that another one without its repeated postings is compared with.

    Its narrow ledger has the postings' digests too, so the wide ledger is read once for both.
    """

    @cached_property
    def prepared(self) -> DataFrame:
        ledger = self.inputs.ledger
        return lg.prepare(ledger.withColumn("_posting", fu.posting_digest(ledger)), self.settings)

    @cached_property
    def narrow(self) -> DataFrame:
        columns = lg.narrow(self.prepared).columns
        return materialize(self.prepared.select(*columns, "_posting"), "narrow_ledger")

    @cached_property
    def postings(self) -> DataFrame:
        return self.narrow.select("row_id", F.col("_posting").alias("posting"))

    @cached_property
    def forecast_monthly(self) -> DataFrame:
        return materialize(super().forecast_monthly, "forecast_monthly")


class WithoutRepeats(Reconciliation):
    """A run that counts each posting of another run once, however often it was exported.

    Copies agree in cost center, WBS and PO and the first one is kept, so
    placements and report lines are those of the other run.
    """

    def __init__(self, run: Reconciliation):
        super().__init__(run.inputs, run.settings)
        self.run = run

    @cached_property
    def repeats(self) -> DataFrame:
        """Rows left out, each with the row that is kept."""
        return materialize(fu.repeated_postings(self.run.postings, self.settings), "repeats")

    @cached_property
    def narrow(self) -> DataFrame:
        return self.run.narrow.join(self.repeats, "row_id", "left_anti")

    @cached_property
    def placement(self) -> DataFrame:
        return self.run.placement

    @cached_property
    def forecast_monthly(self) -> DataFrame:
        return self.run.forecast_monthly

    @cached_property
    def lines(self) -> DataFrame:
        return self.run.lines
