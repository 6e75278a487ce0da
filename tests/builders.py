"""Small input tables built inside the tests."""

LEDGER_COLUMNS = ("row_id", "source_file", "sheet_name", "sheet_row", "po", "period", "voucher",
                  "doc_text", "sign_amount", "amount", "cost_center", "wbs", "gl_line_desc",
                  "gl_trans_desc", "description")

LEDGER_SCHEMA = ("row_id bigint, source_file string, sheet_name string, sheet_row int, po string, "
                 "period string, voucher string, doc_text string, sign_amount string, amount string, "
                 "cost_center string, wbs string, gl_line_desc string, gl_trans_desc string, "
                 "description string")

CELL_SCHEMA = "row_no int, col_no int, value string, kind string"

FORECAST_SCHEMA = ("file_ord int, file_name string, sheet_ord int, sheet_name string, row_no int, "
                   "col_no int, value string, kind string")


def ledger_rows(spark, rows):
    """A ledger from dicts; absent fields are NULL and row_id is the list position."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in LEDGER_COLUMNS}
        base.update({"row_id": i, "source_file": "made-up.xlsx", "sheet_name": "Sheet1",
                     "sheet_row": i + 3})
        base.update(r)
        full.append(tuple(base[c] for c in LEDGER_COLUMNS))
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def template_cells(spark, roster, lines, marker_row=None, extra=()):
    """A template: roster in column 1 from row 9, header row 16, PO lines from row 17, then the marker."""
    cells = [(9 + i, 1, cc, "text") for i, cc in enumerate(roster)]
    cells += [(16, 1, "Cost Center", "text"), (16, 2, "PO Number", "text"), (3, 80, "Total 2026", "text")]
    cells += [(17 + i, 2, po, "text") for i, po in enumerate(lines)]
    stop = marker_row or 17 + len(lines) + 1
    cells.append((stop, 1, "Previous Period Invoices", "text"))
    cells += list(extra)
    return spark.createDataFrame(cells, CELL_SCHEMA)
