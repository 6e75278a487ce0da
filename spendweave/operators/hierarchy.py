"""Cost center -> WBS -> PO placement and the data-quality findings it raises.

The business rule is an ordered pass over the roster's cost centers and
their rows. Two facts make it set-based: WBS ownership never depends on PO
ownership, and both owners are "first in (cc_ord, row_id) order". So WBS
owners and PO placements are grouped minima joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendweave.functions.text import clean_key
from spendweave.operators.broadcast import broadcast_sheet_table
from spendweave.operators.joins import skew_join
from spendweave.operators.numbering import dense_number
from spendweave.settings import Settings


def select_cost_centers(roster: DataFrame, selection: Sequence[str] = ()) -> DataFrame:
    """Roster entries whose cost center is selected (trimmed, exact); empty selects all.

    cc_ord keeps the roster position; unknown or repeated selections change nothing.
    """
    chosen = sorted({s.strip() for s in selection if s is not None})
    if not chosen:
        return roster
    return roster.where(F.col("cost_center").isin(*chosen))


def with_scope(prepared: DataFrame, roster: DataFrame) -> DataFrame:
    """Attach cc_ord to every prepared row whose cleaned cost center is on the roster.

    Out-of-scope rows keep a NULL cc_ord; the roster (one template column) is broadcast.
    """
    r = roster.select(F.col("cost_center").alias("cost_center_clean"), "cc_ord")
    return prepared.join(broadcast_sheet_table(r), "cost_center_clean", "left")


def scope_to_roster(prepared: DataFrame, roster: DataFrame) -> DataFrame:
    """Prepared rows on the roster, with cc_ord; NULL and unlisted cost centers drop out."""
    r = roster.select(F.col("cost_center").alias("cost_center_clean"), "cc_ord")
    return prepared.join(broadcast_sheet_table(r), "cost_center_clean", "inner")


def on_roster(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Role-mapped ledger rows whose cleaned cost center is on the roster, unchanged."""
    r = roster.select(F.col("cost_center").alias("on_roster"))
    return ledger.join(broadcast_sheet_table(r), clean_key(F.col("cost_center")) == F.col("on_roster"), "left_semi")


def triage(scoped: DataFrame, settings: Settings = Settings(), keep: Sequence[str] = ()) -> DataFrame:
    """Narrow per-row frame of the hierarchy build, with its finding.

    finding is 'Reclass', a missing-key type, a user exception type, or NULL for
    an eligible row. Only these few columns, and those in `keep`, travel through
    the ownership shuffles.
    """
    po, wbs = F.col("po_key"), F.col("wbs_key")
    finding = (F.when(F.col("type") == "Reclass", F.lit("Reclass"))
               .when(po.isNull() & wbs.isNull(), F.lit("MISSING_WBS_AND_PO"))
               .when(wbs.isNull(), F.lit("MISSING_WBS"))
               .when(po.isNull(), F.lit("MISSING_PO")))
    if settings.exception_rules:
        finding = F.coalesce(finding, F.col("user_finding"))
    return scoped.select(
        "row_id", "cc_ord", F.col("cost_center_clean").alias("cost_center"),
        "po_key", "wbs_key", "po_clean", "wbs_clean", "type",
        F.col("period").alias("month_text"), F.col("amount").alias("amount_text"),
        finding.alias("finding"), *keep)


def eligible(triaged: DataFrame) -> DataFrame:
    """Rows that reach the ownership checks, keyed by their re-keyed PO and WBS."""
    return (triaged.where(F.col("finding").isNull())
            .select("row_id", "cc_ord", "cost_center", F.col("po_key").alias("po"),
                    F.col("wbs_key").alias("wbs"), "type", "month_text", "amount_text"))


def shared_wbs(triaged: DataFrame) -> DataFrame:
    """Cleaned WBS codes used under two or more in-scope cost centers.

    Counted before re-keying over rows of any type, so the synthetic 'ER' never
    counts. Grouping by (wbs, cost_center) first collapses a hot WBS map-side.
    """
    return (triaged.where(F.col("wbs_clean").isNotNull())
            .groupBy(F.col("wbs_clean").alias("wbs"))
            .agg(F.countDistinct("cost_center").alias("n_cost_centers"))
            .where(F.col("n_cost_centers") >= 2))


def wbs_owners(elig: DataFrame, shared: DataFrame) -> DataFrame:
    """Owner of each shared WBS: its eligible row with the smallest cc_ord.

    Aggregates the rows per WBS before touching the shared list, so the join
    is between two per-WBS tables. n_rows says how hot each WBS is.
    """
    per_wbs = elig.groupBy("wbs").agg(
        F.min(F.struct("cc_ord", "cost_center")).alias("o"),
        F.count(F.lit(1)).alias("n_rows"))
    return (per_wbs.join(shared.select("wbs"), "wbs", "left_semi")
            .select("wbs", F.col("o.cc_ord").alias("owner_cc_ord"),
                    F.col("o.cost_center").alias("owner_cost_center"), "n_rows"))


def wbs_ownership(elig: DataFrame, owners: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Every eligible row of a shared WBS, with its owner and whether it is kept.

    Rows of an unshared WBS are not listed (they all continue).
    """
    hot = owners.where(F.col("n_rows") > settings.hot_key_rows).select("wbs", "n_rows")
    rows = skew_join(elig, owners.drop("n_rows"), ["wbs"], "inner", hot=hot,
                     hot_rows=settings.hot_key_rows)
    return rows.withColumn("kept", F.col("cc_ord") == F.col("owner_cc_ord"))


def survivors(elig: DataFrame, owners: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Eligible rows of unshared WBS codes plus the owners' rows of shared ones."""
    hot = owners.where(F.col("n_rows") > settings.hot_key_rows).select("wbs", "n_rows")
    rows = skew_join(elig, owners.drop("n_rows"), ["wbs"], "left", hot=hot,
                     hot_rows=settings.hot_key_rows)
    return (rows.where(F.col("owner_cc_ord").isNull() | (F.col("cc_ord") == F.col("owner_cc_ord")))
            .drop("owner_cc_ord", "owner_cost_center"))


def po_placement(surv: DataFrame) -> DataFrame:
    """Each PO's (cost center, WBS) from its first survivor row in (cc_ord, row_id) order.

    A grouped minimum of a struct: map-side partial aggregation keeps a hot PO
    from piling up in one task. n_rows is carried for skew-aware joins.
    """
    first = F.min(F.struct("cc_ord", "row_id", "cost_center", "wbs")).alias("f")
    return (surv.groupBy("po").agg(first, F.count(F.lit(1)).alias("n_rows"))
            .select("po", F.col("f.cost_center").alias("cost_center"),
                    F.col("f.cc_ord").alias("cc_ord"), F.col("f.wbs").alias("wbs"),
                    F.col("f.row_id").alias("first_row_id"), "n_rows"))


def po_ownership(surv: DataFrame, placement: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Survivor rows whose (cost center, WBS) differ from their PO's placement."""
    placed = placement.select("po", F.col("cost_center").alias("placed_cost_center"),
                              F.col("wbs").alias("placed_wbs"))
    hot = placement.where(F.col("n_rows") > settings.hot_key_rows).select("po", "n_rows")
    rows = skew_join(surv, placed, ["po"], "inner", hot=hot, hot_rows=settings.hot_key_rows)
    return rows.where((F.col("cost_center") != F.col("placed_cost_center"))
                      | (F.col("wbs") != F.col("placed_wbs")))


_LOG_COLUMNS = ("exception_type", "row_id", "cc_ord", "cost_center", "wbs", "po",
                "month", "amount", "type", "_rank")


def exception_log(triaged: DataFrame, wbs_rows: DataFrame, po_rows: DataFrame) -> DataFrame:
    """All findings in (cc_ord, row_id) order, DUPLICATE_WBS before DUPLICATE_PO.

    Reclass rows carry cleaned keys; all other findings carry re-keyed keys.
    seq numbers the findings from 0 without a single-task window.
    """
    flagged = triaged.where(F.col("finding").isNotNull()).select(
        F.col("finding").alias("exception_type"), "row_id", "cc_ord", "cost_center",
        F.when(F.col("finding") == "Reclass", F.col("wbs_clean")).otherwise(F.col("wbs_key")).alias("wbs"),
        F.when(F.col("finding") == "Reclass", F.col("po_clean")).otherwise(F.col("po_key")).alias("po"),
        F.col("month_text").alias("month"), F.col("amount_text").alias("amount"), "type",
        F.lit(0).alias("_rank"))

    def dup(df: DataFrame, name: str, rank: int) -> DataFrame:
        return df.select(F.lit(name).alias("exception_type"), "row_id", "cc_ord", "cost_center",
                         "wbs", "po", F.col("month_text").alias("month"),
                         F.col("amount_text").alias("amount"), "type", F.lit(rank).alias("_rank"))

    log = (flagged.unionByName(dup(wbs_rows, "DUPLICATE_WBS", 0))
           .unionByName(dup(po_rows, "DUPLICATE_PO", 1)))
    return (dense_number(log, ["cc_ord", "row_id", "_rank"], "seq")
            .select("seq", *[c for c in _LOG_COLUMNS if c != "_rank"]))
