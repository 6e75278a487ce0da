"""Regions of the report template, read from its active sheet's cell table.

The cell table has one row per non-empty cell: (row_no, col_no, value, kind).
Blank and zero stay different here: a cell holding text, a formula or 0 is
occupied, and only a missing or white-space-only cell is blank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendweave.functions.parse import MONEY, to_decimal
from spendweave.functions.text import is_blank, strip_ws
from spendweave.settings import METRICS, TemplateLayout


class TemplateLayoutError(ValueError):
    """The template lacks a region the report needs."""


def _present(cells: DataFrame, col_no: int) -> DataFrame:
    return cells.where((F.col("col_no") == col_no) & ~is_blank(F.col("value")))


def roster(cells: DataFrame, layout: TemplateLayout = TemplateLayout()) -> DataFrame:
    """Ordered cost centers down one column, from the start row to the first blank.

    The walk stops before the first missing or white-space-only cell (or after
    the optional end row). Values are trimmed; a repeated value keeps its first
    position, and cc_ord = that row - start row, so gaps remain after repeats.
    The first blank is a grouped minimum over an anti join, not a row loop.
    """
    start = layout.cost_center_start_row
    filled = _present(cells, layout.cost_center_col).where(F.col("row_no") >= start) \
        .select("row_no", strip_ws(F.col("value")).alias("cost_center"))
    rows = filled.select("row_no").distinct()
    gaps = rows.select((F.col("row_no") + 1).alias("row_no")).join(rows, "row_no", "left_anti")
    # The walk ends at the start row if that is blank, else at the first gap below it.
    first_blank = F.when(rows.agg(F.min("row_no")).scalar() == start,
                         gaps.agg(F.min("row_no")).scalar()).otherwise(F.lit(start))
    walked = filled.where(F.col("row_no") < first_blank)
    if layout.cost_center_end_row is not None:
        walked = walked.where(F.col("row_no") <= layout.cost_center_end_row)
    return (walked.groupBy("cost_center")
            .agg((F.min("row_no") - start).cast("int").alias("cc_ord")))


def marker_row(cells: DataFrame, layout: TemplateLayout = TemplateLayout()):
    """Row of the first exact stop marker in the marker column, or None. Runs a small job."""
    row = (cells.where((F.col("col_no") == layout.cost_center_col)
                       & (F.col("value") == layout.stop_marker))
           .agg(F.min("row_no")).first()[0])
    return row


def require_marker(cells: DataFrame, layout: TemplateLayout = TemplateLayout()) -> int:
    row = marker_row(cells, layout)
    if row is None:
        raise TemplateLayoutError(
            f"template has no stop marker '{layout.stop_marker}' in column {layout.cost_center_col}")
    return int(row)


def lines(cells: DataFrame, layout: TemplateLayout = TemplateLayout(), marker: int | None = None) -> DataFrame:
    """PO -> sheet row for PO cells strictly between the header row and the stop marker.

    Trimmed; blank and 'none' cells are skipped; a repeated PO keeps its last row.
    Fails when the marker is absent.
    """
    stop = require_marker(cells, layout) if marker is None else marker
    po = strip_ws(F.col("value"))
    return (cells.where((F.col("col_no") == layout.po_col) & (F.col("row_no") > layout.header_row)
                        & (F.col("row_no") < stop))
            .select("row_no", po.alias("po"))
            .where((F.col("po") != "") & (F.lower(F.col("po")) != "none"))
            .groupBy("po").agg(F.max("row_no").cast("int").alias("line_no")))


def month_cells(cells: DataFrame, layout: TemplateLayout = TemplateLayout()) -> DataFrame:
    """Cells of the month blocks with their month and metric; spacer columns drop out."""
    off = F.col("col_no") - layout.month_start_col
    k = F.pmod(off, F.lit(5))
    metric = F.element_at(F.array(*[F.lit(m) for m in METRICS]), (k + 1).cast("int"))
    return (cells.where((off >= 0) & (off < 60) & (k < 4))
            .withColumns({"month": (F.floor(off / 5) + 1).cast("int"), "metric": metric}))


def values(cells: DataFrame, line_table: DataFrame, layout: TemplateLayout = TemplateLayout()) -> DataFrame:
    """Filled month cells of each PO line: (po, line_no, month, metric, value).

    A row means the cell is occupied; value is NULL when its text is not a number.
    """
    filled = month_cells(cells, layout).where(~is_blank(F.col("value")))
    return (filled.join(line_table.withColumnRenamed("line_no", "row_no"), "row_no")
            .select("po", F.col("row_no").alias("line_no"), "month", "metric",
                    to_decimal(F.col("value")).alias("value")))


# A year-total header: 'total', white space, four digits, in any case.
TOTAL_HEADER = r"(?iU)total[\s\x1c-\x1f]+[0-9]{4}"


def total_column(cells: DataFrame, line_table: DataFrame,
                 layout: TemplateLayout = TemplateLayout()) -> DataFrame:
    """Year-total column (first match in row-major order) and each line's existing total."""
    last_row = layout.header_row + layout.total_search_depth
    found = (cells.where((F.col("row_no") <= last_row) & F.col("value").rlike(TOTAL_HEADER))
             .agg(F.min(F.struct("row_no", "col_no")).alias("at"))
             .select(F.col("at.col_no").alias("total_col")))
    col = found.scalar()
    at = cells.where(F.col("col_no") == col).select(
        F.col("row_no").alias("line_no"), to_decimal(F.col("value")).alias("existing_total"))
    return (line_table.where(col.isNotNull()).join(at, "line_no", "left")
            .select("po", "line_no", col.cast("int").alias("total_col"),
                    F.col("existing_total").cast(MONEY)))
