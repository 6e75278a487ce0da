"""The filled report: template lines, the cell merge, totals and audit extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendweave.functions.keys import ER_ONLY
from spendweave.functions.parse import MONEY
from spendweave.operators.joins import skew_join
from spendweave.operators.ledger import classify, map_columns
from spendweave.operators.numbering import dense_number
from spendweave.settings import METRICS, MONTH_LABELS, Settings


def append_expense_lines(placement: DataFrame, line_table: DataFrame, marker: int | None) -> DataFrame:
    """New lines for placed ER POs (WBS 'ER', PO 'ER' + digits) that the template lacks.

    Ordered by cost center (cc_ord), then WBS by its first placement row, then
    PO by first_row_id; the k-th gets line marker + k. No marker, no lines.
    """
    er = placement.where((F.upper(F.col("wbs")) == "ER") & F.col("po").rlike(ER_ONLY))
    new = er.join(line_table.select("po"), "po", "left_anti")
    if marker is None:
        return new.select("po", "cost_center", F.lit(None).cast("int").alias("line_no")).limit(0)
    wbs_first = placement.groupBy("cost_center", "wbs").agg(F.min("first_row_id").alias("wbs_first"))
    ordered = new.join(wbs_first, ["cost_center", "wbs"])
    numbered = dense_number(ordered, ["cc_ord", "wbs_first", "first_row_id"], "k")
    return numbered.select("po", "cost_center", (F.lit(marker) + F.col("k")).cast("int").alias("line_no"))


def all_lines(line_table: DataFrame, appended: DataFrame) -> DataFrame:
    """Template lines plus appended expense lines: (po, line_no)."""
    return line_table.select("po", "line_no").unionByName(appended.select("po", "line_no"))


def match_template(placement: DataFrame, facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Placed POs with facts, matched to a line by exact PO text or reported as skipped."""
    with_facts = placement.join(facts.select("po").distinct(), "po", "left_semi")
    return (with_facts.join(lines, "po", "left")
            .select("po", "cost_center", F.col("line_no").isNotNull().alias("matched"),
                    F.col("line_no").cast("int")))


def computed_cells(facts: DataFrame, matched: DataFrame) -> DataFrame:
    """Facts of matched POs as (po, line_no, month, metric, value), NULL values left out."""
    on_line = facts.join(matched.where("matched").select("po", "line_no"), "po")
    pairs = ", ".join(f"'{m}', {m}" for m in METRICS)
    return (on_line.select("po", "line_no", "month", F.expr(f"stack(4, {pairs}) as (metric, value)"))
            .where(F.col("value").isNotNull()))


def merge_cells(computed: DataFrame, existing: DataFrame, overwrite: bool = False) -> DataFrame:
    """Cell-level upsert of computed values into the template's filled cells.

    An occupied cell (any existing row, even 0 or non-numeric) keeps its value
    unless overwrite; a blank cell takes the computed value; cells without a
    computed value keep what they hold. source: 'kept', 'written' or 'existing'.
    """
    new = computed.select("po", F.col("line_no").alias("new_line"), "month", "metric",
                          F.col("value").alias("new"), F.lit(True).alias("has_new"))
    old = existing.select("po", F.col("line_no").alias("old_line"), "month", "metric",
                          F.col("value").alias("old"), F.lit(True).alias("has_old"))
    both = new.join(old, ["po", "month", "metric"], "full")
    has_new = F.coalesce(F.col("has_new"), F.lit(False))
    has_old = F.coalesce(F.col("has_old"), F.lit(False))
    keep = has_old & (~has_new | F.lit(not overwrite))
    source = (F.when(has_new & has_old & F.lit(not overwrite), F.lit("kept"))
              .when(has_new, F.lit("written")).otherwise(F.lit("existing")))
    return both.select("po", F.coalesce("new_line", "old_line").cast("int").alias("line_no"),
                       F.col("month").cast("int"), "metric",
                       F.when(keep, F.col("old")).otherwise(F.col("new")).cast(MONEY).alias("value"),
                       source.alias("source"))


def cell_name(month: int, metric: str) -> str:
    return f"{MONTH_LABELS[month - 1].lower()}_{metric}"


WIDE_CELLS = tuple(cell_name(m, k) for m in range(1, 13) for k in METRICS)


def wide_report(lines: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per line with the 48 merged month-metric cells; blank cells are NULL."""
    labels = F.array(*[F.lit(m.lower()) for m in MONTH_LABELS])
    named = merged.withColumn("cell", F.concat_ws("_", F.element_at(labels, F.col("month")), F.col("metric")))
    cells = named.groupBy("po").agg(*[F.max(F.when(F.col("cell") == c, F.col("value"))).alias(c)
                                      for c in WIDE_CELLS])
    return (lines.join(cells, "po", "left")
            .select(F.col("line_no").cast("int"), "po", *[F.col(c).cast(MONEY) for c in WIDE_CELLS]))


def annual_total(merged: DataFrame, matched: DataFrame, totals: DataFrame,
                 overwrite: bool = False) -> DataFrame:
    """Year total of each matched line from the merged cells.

    computed adds, per month, the first numeric one of actual, accrual,
    forecast (a present 0 counts); reversals are ignored. total keeps a
    non-zero existing total unless overwrite.
    """
    per_month = merged.groupBy("po", "month").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m)
          for m in ("actual", "accrual", "forecast")])
    computed = per_month.groupBy("po").agg(
        F.sum(F.coalesce("actual", "accrual", "forecast", F.lit(0))).alias("computed"))
    lines = matched.where("matched").select("po", "line_no")
    existing = totals.select("po", "existing_total")
    out = lines.join(computed, "po", "left").join(existing, "po", "left")
    comp = F.coalesce(F.col("computed"), F.lit(0)).cast(MONEY)
    keep = F.col("existing_total").isNotNull() & (F.col("existing_total") != 0) & F.lit(not overwrite)
    return out.select("po", F.col("line_no").cast("int"), comp.alias("computed"),
                      F.when(keep, F.col("existing_total")).otherwise(comp).cast(MONEY).alias("total"))


def report_rows(lines: DataFrame, merged: DataFrame, placement: DataFrame, annual: DataFrame,
                totals: DataFrame) -> DataFrame:
    """The report: one row per line and month 1-12 with its merged cells and the line total.

    Matched lines show annual_total's total; other lines their existing total.
    """
    grid = lines.select("po", "line_no", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    cells = merged.groupBy("po", "month").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).cast(MONEY).alias(m) for m in METRICS])
    total = (lines.select("po").join(annual.select("po", F.col("total").alias("t_matched")), "po", "left")
             .join(totals.select("po", F.col("existing_total").alias("t_existing")), "po", "left")
             .select("po", F.coalesce("t_matched", "t_existing").cast(MONEY).alias("total")))
    placed = placement.select("po", "cost_center", "wbs")
    return (grid.join(cells, ["po", "month"], "left").join(placed, "po", "left").join(total, "po", "left")
            .select(F.col("line_no").cast("int"), "po", "cost_center", "wbs", F.col("month").cast("int"),
                    *METRICS, "total"))


def with_measures(report: DataFrame, facts: DataFrame, names: list[str]) -> DataFrame:
    """Report rows with the facts' further measures and variance (actual - forecast).

    They are NULL where a line's PO has no facts for the month: the template
    holds no cells for them that could be kept.
    """
    variance = (F.col("actual") - F.col("forecast")).cast(MONEY).alias("variance")
    extra = facts.select("po", "month", *names, variance)
    before = [c for c in report.columns if c != "total"]
    return report.join(extra, ["po", "month"], "left").select(*before, *names, "variance", "total")


def restated_cells(filled: DataFrame, computed: DataFrame) -> DataFrame:
    """Filled cells whose number or text differs from the computed value.

    reported is NULL for a text, and then so is difference. origin tells a cell
    of the original template from one that the earlier run wrote.
    """
    new = computed.select("po", "month", "metric", F.col("value").alias("current"))
    return (filled.join(new, ["po", "month", "metric"])
            .where(~F.col("value").eqNullSafe(F.col("current")))
            .select("po", "month", "metric", F.col("value").alias("reported"),
                    F.col("current").cast(MONEY).alias("current"),
                    (F.col("current") - F.col("value")).cast(MONEY).alias("difference"),
                    F.when(F.col("source") == "written", "first run").otherwise("template").alias("origin")))


def match_lines(rows: DataFrame, lines: DataFrame, lines_fit_sheet: bool, settings: Settings,
                spread_by: tuple[str, ...]) -> DataFrame:
    """Rows whose po has a report line (exact text).

    Report lines are rows of one worksheet; when they fit one (the usual case)
    they are broadcast and the rows are matched where they are read, with no
    shuffle of the (wide) rows at all. Otherwise a salted shuffle join keeps
    a hot PO from landing in one task.
    """
    keys = lines.select("po").distinct()
    if lines_fit_sheet:
        return rows.join(F.broadcast(keys), "po", "left_semi")
    return skew_join(rows, keys, ["po"], "left_semi", hot_rows=settings.hot_key_rows,
                     spread_by=spread_by)


def ledger_audit(ledger: DataFrame, lines: DataFrame, settings: Settings = Settings(),
                 lines_fit_sheet: bool = False) -> DataFrame:
    """Ledger rows of any type or scope whose raw PO equals a line's PO exactly.

    Every column of the ledger table comes unchanged, under its own name, plus type.
    The configured columns lead, the rest follow in the table's order.
    """
    own = [c for c in ledger.columns if c != "type"]
    # The posting travels whole beside the renamed columns that its type is told by.
    mapped = map_columns(ledger.withColumn("_posting", F.struct(*[F.col(f"`{c}`") for c in own])), settings.roles)
    typed = mapped.select("po", "_posting", classify(mapped, settings).alias("type"),
                          F.xxhash64("_posting").alias("_spread"))
    rows = match_lines(typed, lines, lines_fit_sheet, settings, ("_spread",))
    lead = [c for c in dict.fromkeys(settings.ledger_audit_columns) if c in own or c == "type"]
    rest = [c for c in [*own, "type"] if c not in lead]
    return rows.select(*[F.col("type") if c == "type" else F.col("_posting")[c].alias(c) for c in lead + rest])
