"""Ledger staging and the monthly totals branch.

The totals branch works on the raw keys exactly as they were posted: groups
of (PO, period, type, cost center, WBS) are summed, given a reporting month,
and then reduced to one value per PO, month and type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendweave.functions.classify import posting_type
from spendweave.functions.keys import er_at_start, er_in_text
from spendweave.functions.parse import (MONEY, period_month, period_value, reporting_month,
                                        to_decimal)
from spendweave.functions.text import clean_key, clean_text, strip_ws
from spendweave.settings import LedgerRoles, Settings

ROLE_COLUMNS = ("po", "period", "voucher", "doc_text", "sign_amount", "amount", "cost_center",
                "wbs", "gl_line_desc", "gl_trans_desc", "description")


class MissingHeadersError(ValueError):
    """A ledger lacks required headers; the message names every one of them."""


def role_report(columns: list[str], roles: LedgerRoles) -> list[tuple[str, str, bool, bool]]:
    """(role, header, required, present) for every ledger role."""
    present = set(columns)
    required = set(roles.required())
    return [(r, roles.header(r), r in required, roles.header(r) in present) for r in roles.roles()]


def check_headers(columns: list[str], roles: LedgerRoles, required: tuple[str, ...] | None = None,
                  source: str = "ledger") -> None:
    """Fail, naming every missing required role and its header."""
    need = roles.required() if required is None else required
    missing = [(r, roles.header(r)) for r in need if roles.header(r) not in set(columns)]
    if missing:
        names = ", ".join(f"{r} (header '{h}')" for r, h in missing)
        raise MissingHeadersError(f"{source} is missing required columns: {names}")


def map_columns(ledger: DataFrame, roles: LedgerRoles = LedgerRoles()) -> DataFrame:
    """Rename role headers to role names; absent optional roles become NULL.

    Columns that are not roles are carried unchanged. Fails on missing
    required headers before any data is read.
    """
    check_headers(ledger.columns, roles)
    present = set(ledger.columns)
    headers = {roles.header(r) for r in roles.roles()}
    out = [F.col(f"`{roles.header(r)}`").alias(r) if roles.header(r) in present
           else F.lit(None).cast("string").alias(r) for r in roles.roles()]
    rest = [F.col(f"`{c}`") for c in ledger.columns if c not in headers and c not in ROLE_COLUMNS]
    return ledger.select(*out, *rest)


def classify(ledger: DataFrame, settings: Settings = Settings()) -> Column:
    """Type column of a role-mapped ledger."""
    return posting_type(F.col("doc_text"), F.col("voucher"), F.col("sign_amount"),
                        settings.classification_rules)


def prepare(ledger: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add every derived per-row column the later steps read.

    Adds type, amount_value, period_value, month, reporting_month, the cleaned
    keys and descriptions (po_clean, wbs_clean, cost_center_clean, ...), the ER
    number found in the descriptions, and the re-keyed po_key / wbs_key with
    the rekeyed flag. Raw columns stay as they are.
    """
    df = map_columns(ledger, settings.roles)
    df = df.withColumns({
        "type": classify(df, settings),
        "amount_value": to_decimal(F.col("amount")),
        "period_value": period_value(F.col("period")),
        "month": period_month(F.col("period")),
        "po_clean": clean_key(F.col("po")),
        "wbs_clean": clean_key(F.col("wbs")),
        "cost_center_clean": clean_key(F.col("cost_center")),
        "gl_line_desc_clean": clean_text(F.col("gl_line_desc")),
        "gl_trans_desc_clean": clean_text(F.col("gl_trans_desc")),
        "description_clean": clean_text(F.col("description")),
    })
    df = df.withColumns({
        "reporting_month": reporting_month(F.col("type"), F.col("month")),
        "er": er_in_text(F.col("gl_line_desc_clean"), F.col("gl_trans_desc_clean"),
                         F.col("description_clean")),
    })
    # Rows without a WBS (Reclass excepted) stand for an expense report when an
    # ER number is found, first in the descriptions, then at the start of the PO.
    candidate = (F.col("type") != "Reclass") & F.col("wbs_clean").isNull()
    er_key = F.when(candidate, F.coalesce(F.col("er"), er_at_start(F.col("po_clean"))))
    df = df.withColumn("_er_key", er_key)
    rekeyed = F.col("_er_key").isNotNull()
    df = df.withColumns({
        "rekeyed": rekeyed,
        "po_key": F.when(rekeyed, F.col("_er_key")).otherwise(F.col("po_clean")),
        "wbs_key": F.when(rekeyed, F.lit("ER")).otherwise(F.col("wbs_clean")),
    }).drop("_er_key")
    # User exception rules may test any column, so they are decided here, on the whole row.
    found = F.lit(None).cast("string")
    for condition, label in reversed(settings.exception_rules):
        found = F.when(condition, F.lit(label)).otherwise(found)
    return df.withColumn("user_finding", found)


# Derived columns of the prepared ledger that later steps read.
DERIVED_COLUMNS = ("type", "amount_value", "period_value", "month", "reporting_month", "po_clean",
                   "wbs_clean", "cost_center_clean", "er", "rekeyed", "po_key", "wbs_key", "user_finding")


def narrow(prepared: DataFrame) -> DataFrame:
    """The prepared ledger without its long free text: row_id, the short role columns, derived values.

    This is what the totals branch and the hierarchy build read; the memo
    text (which can run to several KB) and carried columns stay behind.
    """
    roles = [c for c in ROLE_COLUMNS if c not in ("doc_text", "gl_line_desc", "gl_trans_desc",
                                                  "description")]
    return prepared.select("row_id", *roles, *DERIVED_COLUMNS)


def stage(prepared: DataFrame) -> DataFrame:
    """The staged ledger: typed and cleaned values beside the raw ones, one row per posting."""
    return prepared.select(
        "row_id", "type", "amount_value", "month", "reporting_month",
        F.col("po_clean").alias("po"), F.col("wbs_clean").alias("wbs"),
        F.col("cost_center_clean").alias("cost_center"), "er",
        F.col("po").alias("po_raw"), F.col("period").alias("period_raw"),
        F.col("cost_center").alias("cost_center_raw"), F.col("wbs").alias("wbs_raw"),
        F.col("amount").alias("amount_raw"))


def valid_rows(prepared: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Rows whose type is a configured valid type (exact, case-sensitive)."""
    return prepared.where(F.col("type").isin(*settings.valid_types))


def ledger_groups(prepared: DataFrame, settings: Settings = Settings(), by: Sequence[str] = ()) -> DataFrame:
    """Sum amounts by raw (po, period, type, cost_center, wbs) over the valid rows.

    NULL period, cost center or WBS drop the row; a NULL PO is its own group.
    With er_amounts, re-keyed rows use their ER number and WBS 'ER'. `by` names
    further columns to group by and keep.
    """
    rows = valid_rows(prepared, settings)
    if settings.er_amounts:
        rows = rows.withColumns({
            "po": F.when(F.col("rekeyed"), F.col("po_key")).otherwise(F.col("po")),
            "wbs": F.when(F.col("rekeyed"), F.col("wbs_key")).otherwise(F.col("wbs")),
        })
    return (rows.where(F.col("period").isNotNull() & F.col("cost_center").isNotNull()
                       & F.col("wbs").isNotNull())
            .groupBy("po", "period", "type", "cost_center", "wbs", *by)
            .agg(F.coalesce(F.sum("amount_value"), F.lit(0)).cast(MONEY).alias("amount")))


def group_months(groups: DataFrame) -> DataFrame:
    """Give each ledger group its reporting month, unless it has the column; groups without one drop out."""
    if "reporting_month" in groups.columns:
        return groups.where(F.col("reporting_month").isNotNull()).withColumn("period_value", period_value(F.col("period")))
    return (groups.withColumns({
        "period_value": period_value(F.col("period")),
        "month": period_month(F.col("period")),
    }).withColumn("reporting_month", reporting_month(F.col("type"), F.col("month")))
        .where(F.col("reporting_month").isNotNull()))


# Collision order: the last group by parsed period, cost center, WBS, raw period wins.
_LAST = "struct(period_value, cost_center, wbs, period)"


def resolve_collisions(groups: DataFrame) -> DataFrame:
    """Per (po, month, type): how many groups landed, the kept and the summed amount."""
    return (group_months(groups)
            .groupBy("po", F.col("reporting_month").alias("month"), "type")
            .agg(F.count(F.lit(1)).alias("n_groups"),
                 F.expr(f"max_by(amount, {_LAST})").cast(MONEY).alias("kept_amount"),
                 F.sum("amount").cast(MONEY).alias("summed_amount")))


def ledger_monthly(prepared: DataFrame, settings: Settings = Settings(), stored: bool = False) -> DataFrame:
    """Actual, accrual, reversal and reclass per raw PO and reporting month.

    One aggregate on (po, month) computes the four measures with FILTER
    clauses, so each PO-month is one shuffle key however many groups it has.
    stored: `prepared` is a written table, so its reporting months are read and
    not parsed again from every row's period.
    """
    by = ("reporting_month",) if stored else ()
    return monthly_from_groups(ledger_groups(prepared, settings, by), settings)


def monthly_from_groups(groups: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """ledger_monthly from already summed groups (po, period, type, cost_center, wbs, amount)."""
    g = group_months(groups)
    pick = "max_by(amount, {o})" if settings.collision == "last" else "sum(amount)"
    zero = settings.missing == "zero"
    measures = []
    for t in ("Actual", "Accrual", "Reversal", "Reclass"):
        m = F.expr(f"{pick.format(o=_LAST)} FILTER (WHERE type = '{t}')")
        if zero:
            m = F.coalesce(m, F.lit(0))
        measures.append(m.cast(MONEY).alias(t.lower()))
    return g.groupBy("po", F.col("reporting_month").alias("month")).agg(*measures)


def po_attributes(prepared: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Trimmed cost center and WBS of each PO's first group with a parseable period."""
    g = (ledger_groups(prepared, settings)
         .withColumns({"period_value": period_value(F.col("period")),
                       "month": period_month(F.col("period"))})
         .where(F.col("month").isNotNull()))
    first = F.expr("min_by(struct(cost_center, wbs), "
                   "struct(period_value, period, type, cost_center, wbs))")
    return (g.groupBy("po").agg(first.alias("f"))
            .select("po", strip_ws(F.col("f.cost_center")).alias("cost_center"),
                    strip_ws(F.col("f.wbs")).alias("wbs")))


def ledger_profile(flagged: DataFrame) -> DataFrame:
    """Row count, missing-key counts, and in-scope non-reclass rows re-keyed to an ER.

    `flagged` is the prepared ledger with cc_ord attached (NULL out of scope),
    so the whole profile is one aggregate over one scan.
    """
    return flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("po_clean").isNull()).alias("missing_po"),
        F.count_if(F.col("wbs_clean").isNull()).alias("missing_wbs"),
        F.count_if(F.col("cost_center_clean").isNull()).alias("missing_cost_center"),
        F.count_if(F.col("cc_ord").isNotNull() & (F.col("type") != "Reclass") & F.col("rekeyed"))
        .alias("rekeyed_in_scope"))
