"""When findings appeared and when later postings resolved them, load by load.

A load is a calendar month in which ledger rows landed. Instead of judging the
whole ledger again after each load, every row gets the loads between which a
check finds it: a WBS is shared from the load that brings its second cost center,
and a row leaves the placement of POs when a cost center higher on the roster
takes over its WBS. Only a PO's placement can change back and forth; it is kept
as one entry for each load.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendweave.operators.joins import skew_join
from spendweave.settings import Settings

HISTORY_COLUMNS = ("row_id", "exception_type", "opened", "resolved", "cost_center", "wbs", "po", "month",
                   "amount", "type")


def load_month(loaded_at: Column) -> Column:
    """First day of the month in which a row landed."""
    return F.trunc(loaded_at, "month")


def load_months(ledger: DataFrame) -> list[date]:
    """The ledger's loads in order: as many as it has calendar months."""
    months = ledger.select(load_month(F.col("loaded_at")).alias("m")).where("m IS NOT NULL").distinct()
    return sorted(r["m"] for r in months.collect())


def exception_history(triaged: DataFrame, loads: Sequence[date], settings: Settings = Settings()) -> DataFrame:
    """One row per finding and unbroken run of loads whose exception logs hold it.

    `triaged` has the ledger's loaded_at beside the triage columns; rows without
    it count from the last load. resolved is NULL while the last log still
    holds the finding. Without loads there is no history.
    """
    if not loads:
        loads, triaged = [date(1970, 1, 1)], triaged.limit(0)
    months = F.array(*[F.lit(m) for m in loads])
    place = F.array_position(months, load_month(F.col("loaded_at"))) - 1
    rows = triaged.withColumn("landed", F.coalesce(place, F.lit(len(loads) - 1)).cast("int"))
    reclass = F.col("finding") == "Reclass"
    lasting = rows.where(F.col("finding").isNotNull()).select(
        "row_id", F.col("finding").alias("exception_type"), F.col("landed").alias("first"),
        F.lit(len(loads)).alias("after"), "cost_center",
        F.when(reclass, F.col("wbs_clean")).otherwise(F.col("wbs_key")).alias("wbs"),
        F.when(reclass, F.col("po_clean")).otherwise(F.col("po_key")).alias("po"),
        F.col("month_text").alias("month"), F.col("amount_text").alias("amount"), "type")
    judged = _placed_between(rows, len(loads), settings)
    found = (lasting.unionByName(_shared_wbs_findings(judged, len(loads)))
             .unionByName(_placement_findings(judged, len(loads), settings)))
    return (found.withColumn("opened", F.element_at(months, F.col("first") + 1))
            .withColumn("resolved", F.when(F.col("after") < len(loads), F.try_element_at(months, F.col("after") + 1)))
            .select(*HISTORY_COLUMNS))


def _placed_between(rows: DataFrame, n_loads: int, settings: Settings) -> DataFrame:
    """Eligible rows with the load that shares their WBS, and the loads `landed` to `gone` in which they can place a PO."""
    seen = rows.where(F.col("wbs_clean").isNotNull()).groupBy("wbs_clean", "cost_center").agg(F.min("landed").alias("first"))
    # One entry for each cost center of the roster at most.
    shared = (seen.groupBy(F.col("wbs_clean").alias("wbs"))
              .agg(F.try_element_at(F.sort_array(F.collect_list("first")), F.lit(2)).alias("shared"))
              .where(F.col("shared").isNotNull()))
    eligible = rows.where(F.col("finding").isNull()).select(
        "row_id", "landed", "cc_ord", "cost_center", F.col("po_key").alias("po"), F.col("wbs_key").alias("wbs"),
        F.col("month_text").alias("month"), F.col("amount_text").alias("amount"), "type")
    higher = Window.partitionBy("wbs").orderBy("cc_ord").rowsBetween(Window.unboundedPreceding, -1)
    owners = (eligible.groupBy("wbs", "cc_ord").agg(F.min("landed").alias("first")).join(shared, "wbs")
              .withColumn("beaten", F.min("first").over(higher))
              .select("wbs", "cc_ord", "shared",
                      F.when(F.col("beaten").isNotNull(), F.greatest("shared", "beaten")).alias("gone")))
    return (skew_join(eligible, owners, ["wbs", "cc_ord"], "left", hot_rows=settings.hot_key_rows)
            .withColumn("gone", F.coalesce("gone", F.lit(n_loads))))


def _shared_wbs_findings(judged: DataFrame, n_loads: int) -> DataFrame:
    return (judged.where(F.col("shared").isNotNull())
            .withColumns({"exception_type": F.lit("DUPLICATE_WBS"), "first": F.greatest("landed", "shared"),
                          "after": F.lit(n_loads)})
            .drop("landed", "cc_ord", "shared", "gone"))


def _placement_findings(judged: DataFrame, n_loads: int, settings: Settings) -> DataFrame:
    """Rows that differ from their PO's placement, once for each unbroken run of loads."""
    placing = judged.where(F.col("landed") < F.col("gone"))
    first = F.min(F.struct("cc_ord", "row_id", "cost_center", "wbs")).alias("f")
    # Rows meet by PO and span first, so a hot PO brings few rows to the expansion by load.
    placed = (placing.groupBy("po", "landed", "gone").agg(first)
              .select("po", "f", F.explode(F.sequence(F.col("landed"), F.col("gone") - 1)).alias("load"))
              .groupBy("po", "load").agg(F.min("f").alias("f"))
              .groupBy("po").agg(F.collect_list(F.struct("load", "f.cost_center", "f.wbs")).alias("placed")))
    differs = lambda p: ((p["load"] >= F.col("landed")) & (p["load"] < F.col("gone"))
                         & ((p["cost_center"] != F.col("cost_center")) | (p["wbs"] != F.col("wbs"))))
    rows = (skew_join(placing, placed, ["po"], "inner", hot_rows=settings.hot_key_rows)
            .withColumn("at", F.array_sort(F.transform(F.filter("placed", differs), lambda p: p["load"])))
            .where(F.size("at") > 0))
    begins = F.filter("at", lambda t: ~F.array_contains("at", t - 1))
    ends = F.filter("at", lambda t: ~F.array_contains("at", t + 1))
    return (rows.withColumn("run", F.explode(F.arrays_zip(begins.alias("begin"), ends.alias("end"))))
            .withColumns({"exception_type": F.lit("DUPLICATE_PO"), "first": F.col("run.begin"),
                          "after": F.col("run.end") + 1})
            .drop("landed", "cc_ord", "shared", "gone", "placed", "at", "run"))


def extend_history(history: DataFrame, log: DataFrame, load: date) -> DataFrame:
    """The history after one more load, from the exception log over all rows landed by then."""
    key = ["row_id", "exception_type"]
    still = log.select(*key, F.lit(True).alias("held"))
    known = history.join(still, key, "left").withColumn(
        "resolved", F.when(F.col("resolved").isNull() & F.col("held").isNull(), F.lit(load)).otherwise(F.col("resolved")))
    new = (log.join(history.where("resolved IS NULL"), key, "left_anti")
           .withColumns({"opened": F.lit(load), "resolved": F.lit(None).cast("date")}))
    return known.select(*HISTORY_COLUMNS).unionByName(new.select(*HISTORY_COLUMNS))


def open_findings(history: DataFrame, loads: Sequence[date]) -> DataFrame:
    """(load, exception_type, findings): how many findings each load's log holds."""
    spans = history.groupBy("exception_type", "opened", "resolved").count()
    held = F.filter(F.array(*[F.lit(m) for m in loads]).cast("array<date>"), lambda m: (m >= F.col("opened")) & (
        F.col("resolved").isNull() | (m < F.col("resolved"))))
    return (spans.select("exception_type", "count", F.explode(held).alias("load"))
            .groupBy("load", "exception_type").agg(F.sum("count").alias("findings")))
