"""What a month's close has to follow up: open accruals, postings without keys, postings counted twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendweave.functions.parse import MONEY
from spendweave.operators.joins import skew_join
from spendweave.plans.storage import materialize
from spendweave.settings import Settings

# Where and when a row was read; copies of one posting differ in these columns only.
EXPORT_COLUMNS = ("row_id", "source_file", "sheet_name", "sheet_row", "loaded_at")


def open_accruals(monthly: DataFrame, placement: DataFrame) -> DataFrame:
    """Accruals of months 1-11 that the reversals of the following month don't undo exactly.

    `monthly` has the summed amounts per raw PO and month. Reversals without an
    accrual count too, as negative open amounts. POs that aren't placed have no
    cost center.
    """
    zero = F.lit(0).cast(MONEY)
    accrued = monthly.select("po", "month", "accrual", zero.alias("reversal"), "actual")
    undone = monthly.select("po", (F.col("month") - 1).alias("month"), zero.alias("accrual"), "reversal",
                            zero.alias("actual"))
    amounts = (accrued.unionByName(undone).where(F.col("month").between(1, 11)).groupBy("po", "month")
               .agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("accrual", "reversal", "actual")])
               .withColumn("open_amount", (F.col("accrual") + F.col("reversal")).cast(MONEY))
               .where(F.col("open_amount") != 0))
    return (amounts.join(placement.select("po", "cost_center", "wbs"), "po", "left")
            .select("po", "month", "cost_center", "wbs", "accrual", "reversal", "open_amount", "actual"))


def suggest_missing_keys(triaged: DataFrame, settings: Settings = Settings(), vendor: str = "vendor_name") -> DataFrame:
    """For each row that lacks a PO or WBS, the pair that most complete postings like it have.

    Postings are alike if they agree in cost center, vendor (as written; NULL
    agrees with NULL) and the key that the row does have. Ties go to the smallest
    PO, then WBS. `triaged` has the vendor and `rekeyed` beside the triage columns.
    """
    agreed = lambda po, wbs: F.struct(F.col("cost_center"), F.col(vendor).alias("vendor"), po.alias("po"), wbs.alias("wbs"))
    none, po, wbs = F.lit(None).cast("string"), F.col("po_key"), F.col("wbs_key")
    # Counted once for each pair before they are compared, so a large vendor sends few rows.
    pairs = (triaged.where(F.col("finding").isNull() & ~F.col("rekeyed")).groupBy("cost_center", vendor, "po_key", "wbs_key")
             .agg(F.count("*").alias("n")))
    best = (pairs.select("n", po.alias("po"), wbs.alias("wbs"), F.explode(F.array(
        agreed(none, none), agreed(po, none), agreed(none, wbs))).alias("agreed"))
        .groupBy("agreed").agg(F.min(F.struct((-F.col("n")).alias("less"), "po", "wbs")).alias("b"),
                               F.sum("n").alias("candidates")))
    missing = triaged.where(F.col("finding").startswith("MISSING_")).select("row_id", "finding", agreed(po, wbs).alias("agreed"))
    return skew_join(missing, best, ["agreed"], "left", hot_rows=settings.hot_key_rows).select(
        "row_id", F.col("finding").alias("exception_type"), F.col("b.po").alias("suggested_po"),
        F.col("b.wbs").alias("suggested_wbs"), F.coalesce(-F.col("b.less"), F.lit(0)).cast("bigint").alias("support"),
        (-F.col("b.less") / F.col("candidates")).alias("share"))


def posting_digest(ledger: DataFrame, ignored: Sequence[str] = EXPORT_COLUMNS) -> Column:
    """What only the copies of one posting share: a SHA-256 digest of all columns but `ignored`, NULLs included."""
    sized = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-"))
             for name in sorted(ledger.columns) if name not in ignored for c in [F.col(f"`{name}`").cast("string")]]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def repeated_postings(postings: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """(row_id, kept_row_id) of every row that repeats a posting with a smaller row_id.

    `postings` has each row's digest as `posting`, so long texts aren't shuffled. The
    postings that occur again are written once, as both the join and its hot keys read them.
    """
    kept = materialize(postings.groupBy("posting").agg(F.min("row_id").alias("kept_row_id"), F.count("*").alias("n_rows"))
                       .where(F.col("n_rows") > 1), "kept_postings")
    hot = kept.where(F.col("n_rows") > settings.hot_key_rows).select("posting", "n_rows")
    return (skew_join(postings, kept.drop("n_rows"), ["posting"], "inner", hot=hot, hot_rows=settings.hot_key_rows)
            .where(F.col("row_id") != F.col("kept_row_id")).select("row_id", "kept_row_id"))


def changed_facts(reported: DataFrame, corrected: DataFrame) -> DataFrame:
    """Reversals, accruals and actuals that differ between two sets of monthly facts."""
    metrics = ("reversal", "accrual", "actual")
    side = lambda facts, name: facts.select("cost_center", "wbs", "po", "month", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(m, F.lit(0)).alias("value")) for m in metrics])).alias("v")).select(
            "cost_center", "wbs", "po", "month", "v.metric", F.col("v.value").alias(name))
    value = lambda c: F.coalesce(F.max(c), F.lit(0)).cast(MONEY).alias(c)
    return (side(reported, "reported").unionByName(side(corrected, "corrected"), allowMissingColumns=True)
            .groupBy("cost_center", "wbs", "po", "month", "metric").agg(value("reported"), value("corrected"))
            .withColumn("difference", (F.col("reported") - F.col("corrected")).cast(MONEY))
            .where(F.col("difference") != 0))
