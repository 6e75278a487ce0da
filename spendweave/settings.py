"""Run settings: one frozen value passed to every step of the job."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame

# The four ledger types that carry amounts, in report order.
AMOUNT_TYPES = ("Actual", "Accrual", "Reversal", "Reclass")

# Exception types raised by the hierarchy build, in the order they are checked.
EXCEPTION_TYPES = (
    "Reclass",
    "MISSING_WBS_AND_PO",
    "MISSING_WBS",
    "MISSING_PO",
    "DUPLICATE_WBS",
    "DUPLICATE_PO",
)

# The four report metrics of a month block, left to right.
METRICS = ("reversal", "forecast", "accrual", "actual")

# Month labels used by forecasts, exceptions and the wide report.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


@dataclass(frozen=True)
class LedgerRoles:
    """Binds each ledger role to the header that carries it in the source."""

    po: str = "po"
    period: str = "period"
    voucher: str = "voucher"
    doc_text: str = "doc_text"
    sign_amount: str = "sign_amount"
    amount: str = "amount"
    cost_center: str = "cost_center"
    wbs: str = "wbs"
    gl_line_desc: str = "gl_line_desc"
    gl_trans_desc: str = "gl_trans_desc"
    description: str = "description"

    # Roles a ledger sheet must have to be loaded, then roles the totals need.
    sheet_required: tuple[str, ...] = ("po", "period", "sign_amount")
    totals_required: tuple[str, ...] = ("amount", "cost_center", "wbs")

    # Headers whose cells are dates; they are read from workbooks as timestamps.
    dates: tuple[str, ...] = ("invoice_date", "posting_date", "loaded_at")

    def roles(self) -> tuple[str, ...]:
        return ("po", "period", "voucher", "doc_text", "sign_amount", "amount",
                "cost_center", "wbs", "gl_line_desc", "gl_trans_desc", "description")

    def header(self, role: str) -> str:
        return getattr(self, role)

    def required(self) -> tuple[str, ...]:
        return self.sheet_required + self.totals_required


@dataclass(frozen=True)
class TemplateLayout:
    """Positions of the regions of the report template's active sheet."""

    header_row: int = 16
    po_col: int = 2
    stop_marker: str = "Previous Period Invoices"
    cost_center_col: int = 1
    cost_center_start_row: int = 9
    cost_center_end_row: int | None = None
    month_start_col: int = 14
    # The year-total header is searched in rows 1 .. header_row + total_search_depth.
    total_search_depth: int = 9


# Ledger columns that lead the ledger audit unless a run names others.
LEDGER_AUDIT_COLUMNS = ("po", "accounting_period", "voucher", "vendor_name", "wbs", "invoice_date",
                        "posting_date", "gl_line_desc", "description", "sign_amount", "amount",
                        "period", "ap01", "ap02", "ap03", "type")


@dataclass(frozen=True, eq=False)
class Settings:
    """Switches of one reconciliation run.

    collision: "last" keeps the last ledger group that lands on a PO, month and
        type (the report's historic behaviour); "sum" adds them.
    er_amounts: when true, expense rows re-keyed to an ER number count under
        that number in the monthly totals.
    missing: "zero" writes absent measures as 0; "null" keeps them NULL.
    overwrite: when true, computed values replace filled template cells.
    selection: cost centers to report on; empty means the whole roster.
    classification_rules: ordered (condition, type) pairs tried before the
        built-in classification; conditions see the raw ledger columns.
    exception_rules: ordered (condition, exception type) pairs tried after the
        missing-key checks; a matching row is logged and placed nowhere.
    measures: further (name, source) pairs for the facts and the report, such as a
        budget; a source has columns po, month and value.
    ledger_audit_columns: ledger columns, or 'type', that lead the ledger audit, in
        order; names that the ledger lacks are left out.
    forecast_audit_columns: columns that lead the forecast audit: its own, such as
        'po' or 'jan', or headers of the forecast sheets.
    hot_key_rows: a join key with more rows than this is treated as hot and
        joined through a broadcast of the (few) hot keys instead of a shuffle.
    """

    valid_types: tuple[str, ...] = ("Actual", "Accrual", "Reversal")
    collision: str = "last"
    er_amounts: bool = False
    missing: str = "zero"
    overwrite: bool = False
    selection: tuple[str, ...] = ()
    roles: LedgerRoles = field(default_factory=LedgerRoles)
    template: TemplateLayout = field(default_factory=TemplateLayout)
    forecast_po_header: str = "PO #"
    forecast_total_suffix: str = "- FTotal"
    classification_rules: tuple[tuple[Column, str], ...] = ()
    exception_rules: tuple[tuple[Column, str], ...] = ()
    measures: tuple[tuple[str, DataFrame], ...] = ()
    ledger_audit_columns: tuple[str, ...] = LEDGER_AUDIT_COLUMNS
    forecast_audit_columns: tuple[str, ...] = ()
    hot_key_rows: int = 1_000_000

    def __post_init__(self) -> None:
        if self.collision not in ("last", "sum"):
            raise ValueError(f"collision must be 'last' or 'sum', not {self.collision!r}")
        if self.missing not in ("zero", "null"):
            raise ValueError(f"missing must be 'zero' or 'null', not {self.missing!r}")

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)
