"""Vendor forecasts: from workbook cells to monthly totals per canonical PO.

Forecast files come as one cell table, ordered by file_ord. Each file gives
its first sheet that has a 'PO #' header and a '... - FTotal' header; a PO
claimed by an earlier file is ignored in all later files; month columns are
matched across files by header text; and every kept row gets a dense
0-based source row number, its reported "Source Row".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendweave.functions.keys import canonical_po
from spendweave.functions.parse import MONEY, to_decimal
from spendweave.functions.text import strip_ws
from spendweave.operators.joins import skew_join
from spendweave.operators.numbering import dense_number
from spendweave.settings import MONTH_LABELS, Settings

MONTH_COLUMNS = tuple(m.lower() for m in MONTH_LABELS)


class NoForecastLoadedError(ValueError):
    """No forecast file has a sheet with a PO header and a forecast-total header."""


def headers(cells: DataFrame) -> DataFrame:
    """Row-1 cells of every sheet: (file_ord, sheet_ord, col_no, header)."""
    return (cells.where(F.col("row_no") == 1)
            .select("file_ord", "sheet_ord", "col_no", F.col("value").alias("header")))


def read_forecast_sheets(cells: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per file: whether it loads, and its first qualifying sheet.

    A sheet qualifies with one header equal to the PO header and one ending in
    the forecast-total suffix. Files without one are skipped, not errors.
    """
    h = headers(cells)
    sheets = (h.groupBy("file_ord", "sheet_ord")
              .agg(F.max(F.col("header") == settings.forecast_po_header).alias("has_po"),
                   F.max(F.col("header").endswith(settings.forecast_total_suffix)).alias("has_total")))
    names = cells.groupBy("file_ord", "sheet_ord").agg(F.min("sheet_name").alias("sheet_name"))
    first = (sheets.where(F.col("has_po") & F.col("has_total"))
             .join(names, ["file_ord", "sheet_ord"])
             .groupBy("file_ord").agg(F.min(F.struct("sheet_ord", "sheet_name")).alias("s")))
    files = cells.groupBy("file_ord").agg(F.min("file_name").alias("file_name"))
    return (files.join(first, "file_ord", "left")
            .select("file_ord", "file_name", F.col("s").isNotNull().alias("loaded"),
                    F.col("s.sheet_ord").alias("sheet_ord"), F.col("s.sheet_name").alias("sheet_name")))


def skipped_files(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """(file_ord, file_name, reason) of every file that can't be used.

    reason is 'unreadable' for a file that could not be decoded, else 'no valid sheet'.
    """
    unread = (cells.where(F.col("error").isNotNull()) if "error" in cells.columns else cells.limit(0)).select("file_ord")
    skipped = sheets.where(~F.col("loaded")).select("file_ord", "file_name")
    why = F.when(F.col("unread"), "unreadable").otherwise("no valid sheet")
    return (skipped.join(unread.distinct().withColumn("unread", F.lit(True)), "file_ord", "left")
            .select("file_ord", "file_name", why.alias("reason")))


def loaded_sheets(sheets: DataFrame) -> DataFrame:
    """The (file_ord, sheet_ord) pairs to read; one per loaded file."""
    return sheets.where("loaded").select("file_ord", "sheet_ord")


def require_loaded(sheets: DataFrame) -> None:
    """Fail clearly when no forecast file loads. Runs a small job."""
    if sheets.where("loaded").limit(1).count() == 0:
        raise NoForecastLoadedError(
            "no forecast file has a sheet with a PO header and a '- FTotal' header")


def loaded_cells(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Cells of the loaded sheets (a semi join on the per-file table; AQE broadcasts it when small)."""
    return cells.join(loaded_sheets(sheets), ["file_ord", "sheet_ord"], "left_semi")


def month_columns(cells: DataFrame, sheets: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Forecast-total headers in combined order, their month, and which header wins.

    Combined order: by the first file a header text appears in, then its column
    there. label is the first three letters of the header's first word (case
    kept); month is 1-12 for Jan..Dec. For each month the last header wins.
    The table has one row per distinct header text, so its windows are tiny.
    """
    h = headers(loaded_cells(cells, sheets)).where(F.col("header").endswith(settings.forecast_total_suffix))
    first_seen = h.groupBy("header").agg(F.min(F.struct("file_ord", "col_no")).alias("at"))
    label = F.substring(F.split(strip_ws(F.col("header")), r"(?U)\s+").getItem(0), 1, 3)
    month = F.nullif(F.array_position(F.array(*[F.lit(m) for m in MONTH_LABELS]), label), F.lit(0))
    ordered = first_seen.withColumns({
        "position": (F.row_number().over(Window.orderBy("at.file_ord", "at.col_no")) - 1).cast("int"),
        "label": label, "month": month.cast("int")})
    last = F.max("position").over(Window.partitionBy("month"))
    return (ordered.withColumn("wins", F.col("month").isNotNull() & (F.col("position") == last))
            .select("header", "position", "label", "month", "wins"))


def _column_roles(cells: DataFrame, sheets: DataFrame, months: DataFrame,
                  settings: Settings) -> DataFrame:
    """Per loaded file and column: its header, winning month (if any) and PO flag.

    Of columns with the same header the first counts; later ones are renamed
    'header.1', 'header.2' and so on, past names that the sheet has itself, and
    carried as other cells.
    """
    h = headers(loaded_cells(cells, sheets)).drop("sheet_ord")
    again = F.dense_rank().over(Window.partitionBy("file_ord", "header").orderBy("col_no")) - 1
    h = h.withColumns({"again": again, "names": F.collect_set("header").over(Window.partitionBy("file_ord"))})
    numbered = F.transform(F.sequence(F.lit(1), F.col("again") + F.size("names")),
                           lambda i: F.concat("header", F.lit("."), i.cast("string")))
    free = F.get(F.array_except(numbered, F.col("names")), F.col("again") - 1)
    h = h.withColumn("header", F.when(F.col("again") > 0, free).otherwise(F.col("header"))).drop("again", "names")
    po_col = (h.where(F.col("header") == settings.forecast_po_header)
              .groupBy("file_ord").agg(F.min("col_no").alias("po_col")))
    winners = months.where("wins").select("header", "month")
    return (h.join(winners, "header", "left").join(po_col, "file_ord", "left")
            .select("file_ord", "col_no", "header", "month",
                    (F.col("col_no") == F.col("po_col")).alias("is_po")))


def data_rows(cells: DataFrame, sheets: DataFrame, months: DataFrame,
              settings: Settings = Settings()) -> DataFrame:
    """One wide row per data row (row 2 and below with a cell) of each loaded sheet.

    Columns: file_ord, row_no, po_raw, po (canonical), jan..dec (NULL where the
    file has no winning header or the cell is missing or not a number), and
    extra, a header -> text map of the other cells. One aggregate per sheet row;
    copies of a cell collapse because each cell is read with max().
    """
    roles = _column_roles(cells, sheets, months, settings)
    body = loaded_cells(cells, sheets).where(F.col("row_no") >= 2).join(roles, ["file_ord", "col_no"], "left")
    value = to_decimal(F.col("value"))
    month_vals = [F.max(F.when(F.col("month") == i + 1, value)).cast(MONEY).alias(name)
                  for i, name in enumerate(MONTH_COLUMNS)]
    other = F.when(~F.coalesce(F.col("is_po"), F.lit(False)) & F.col("month").isNull()
                   & F.col("header").isNotNull(), F.struct("header", "value"))
    rows = body.groupBy("file_ord", "row_no").agg(
        F.max(F.when(F.col("is_po"), F.col("value"))).alias("po_raw"),
        *month_vals,
        F.map_from_entries(F.array_sort(F.collect_set(other))).alias("extra"))
    return rows.withColumn("po", canonical_po(F.col("po_raw")))


def first_file_wins(rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep all rows of the earliest file that has each canonical PO; NULL is one key.

    Claims are counted per (po, file_ord), one row per PO and file, so the
    window that finds each PO's first file never sees row-level data. Rows are
    then matched to the winning claims with a hot-key-aware semi join.
    """
    claims = rows.where(F.col("po").isNotNull()).groupBy("po", "file_ord").agg(
        F.count(F.lit(1)).alias("n_rows"))
    wins = claims.withColumn("first", F.min("file_ord").over(Window.partitionBy("po"))) \
        .where(F.col("file_ord") == F.col("first")).drop("first")
    hot = wins.where(F.col("n_rows") > settings.hot_key_rows).select("po", "file_ord", "n_rows")
    kept = skew_join(rows, wins.select("po", "file_ord"), ["po", "file_ord"], "left_semi", hot=hot,
                     hot_rows=settings.hot_key_rows,
                     spread_by=("file_ord", "row_no"))
    no_po = rows.where(F.col("po").isNull())
    first_null = no_po.agg(F.min("file_ord")).scalar()
    return kept.unionByName(no_po.where(F.col("file_ord") == first_null))


def number_source_rows(kept: DataFrame) -> DataFrame:
    """Dense 0-based source_row over kept rows in (file_ord, row_no) order."""
    return dense_number(kept, ["file_ord", "row_no"], "source_row")


def stage_long(numbered: DataFrame, months: DataFrame) -> DataFrame:
    """One row per kept row and winning month: (file_ord, source_row, po, month, value).

    Missing cells, blanks and non-numbers count 0, as does a month the row's own
    file lacks. The winning months (at most 12) are broadcast.
    """
    pairs = ", ".join(f"{i + 1}, {m}" for i, m in enumerate(MONTH_COLUMNS))
    long = numbered.select("file_ord", "source_row", "po",
                           F.expr(f"stack(12, {pairs}) as (month, value)"))
    won = F.broadcast(months.where("wins").select("month").distinct())
    return (long.join(won, "month", "left_semi")
            .select("file_ord", "source_row", "po", F.col("month").cast("int"),
                    F.coalesce(F.col("value"), F.lit(0)).cast(MONEY).alias("value")))


def forecast_monthly(staged: DataFrame) -> DataFrame:
    """Forecast per canonical PO (NULL its own group) and winning month."""
    return staged.groupBy("po", "month").agg(F.sum("value").cast(MONEY).alias("forecast"))


def forecast_lineage(staged: DataFrame) -> DataFrame:
    """Per PO and month, the ascending distinct source rows with a non-zero value."""
    nz = F.when(F.col("value") != 0, F.col("source_row"))
    return staged.groupBy("po", "month").agg(F.sort_array(F.collect_set(nz)).alias("source_rows"))


def forecast_duplicates(rows: DataFrame) -> DataFrame:
    """Canonical POs found in two or more loaded files, sorted by PO text."""
    return (rows.where(F.col("po").isNotNull()).groupBy("po")
            .agg(F.min("file_ord").alias("first_file_ord"),
                 F.countDistinct("file_ord").alias("n_files"))
            .where(F.col("n_files") >= 2).orderBy("po"))


def forecast_coverage(watchlist: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per named watch list: rows listed, rows found among forecast POs, and the POs found."""
    listed = watchlist.withColumn("cpo", canonical_po(F.col("po")))
    watched = listed.where(F.col("cpo").isNotNull()).select(F.col("cpo").alias("po")).distinct()
    known = (monthly.where(F.col("po").isNotNull()).select("po").distinct()
             .join(watched, "po", "left_semi").select(F.col("po").alias("cpo"), F.lit(True).alias("found")))
    flagged = listed.join(known, "cpo", "left")
    found = F.col("found") & F.col("po").isNotNull()
    return flagged.groupBy("list_name").agg(
        F.count("po").alias("listed"),
        F.count_if(F.coalesce(found, F.lit(False))).alias("found"),
        F.sort_array(F.collect_set(F.when(found, F.col("cpo")))).alias("found_pos"))


def forecast_audit(numbered: DataFrame, line_table: DataFrame, settings: Settings = Settings(),
                   lines_fit_sheet: bool = False) -> DataFrame:
    """Kept forecast rows whose canonical PO has a template line, months 0 when absent.

    The configured columns lead. One that is no column of the audit is the source sheets'
    column with that header, as text, NULL where a file lacks it.
    """
    from spendweave.operators.report import match_lines
    rows = match_lines(numbered, line_table, lines_fit_sheet, settings, ("source_row",))
    own = {"source_row": F.col("source_row"), "po": F.col("po")}
    own |= {m: F.coalesce(F.col(m), F.lit(0)).cast(MONEY) for m in MONTH_COLUMNS}
    own |= {c: F.col(c) for c in ("file_ord", "row_no", "po_raw", "extra")}
    lead = {c: own.get(c, F.element_at("extra", c)) for c in settings.forecast_audit_columns}
    return rows.select(*[value.alias(c) for c, value in (lead | own).items()])


def forecast_audit_totals(audit: DataFrame, po: str | None = None) -> DataFrame:
    """One 'PO Total' row: row count and each month's sum over the (filtered) audit rows."""
    rows = audit if po is None else audit.where(F.col("po") == po)
    return rows.agg(F.lit("PO Total").alias("label"), F.count(F.lit(1)).alias("n_rows"),
                    *[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(m) for m in MONTH_COLUMNS])


def forecast_audit_totals_by_po(audit: DataFrame) -> DataFrame:
    """The 'PO Total' row of the audit filtered to one PO, for every PO in it."""
    return audit.groupBy("po").agg(F.first(F.lit("PO Total")).alias("label"), F.count(F.lit(1)).alias("n_rows"),
                                   *[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(m) for m in MONTH_COLUMNS])
