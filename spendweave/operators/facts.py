"""Monthly facts: ledger and forecast measures of each placed PO."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendweave.functions.parse import MONEY
from spendweave.settings import Settings

LEDGER_MEASURES = ("actual", "accrual", "reversal")


def monthly_facts(placement: DataFrame, ledger_months: DataFrame, forecast_months: DataFrame,
                  settings: Settings = Settings()) -> DataFrame:
    """Per placed PO and month present on either side: reversal, forecast, accrual, actual.

    Both sides are joined by PO text alone (the ledger's raw PO, the forecast's
    canonical PO). They are first cut down to placed POs, so the full join runs
    on small per-PO-month tables. Forecast-only POs and reclass amounts drop out.
    """
    placed = placement.select("po", "cost_center", "wbs")
    keys = placement.select("po")
    lm = ledger_months.join(keys, "po", "left_semi").select("po", "month", *LEDGER_MEASURES)
    fm = (forecast_months.join(keys, "po", "left_semi")
          .select("po", "month", "forecast"))
    both = lm.join(fm, ["po", "month"], "full")
    zero = settings.missing == "zero"

    def measure(name: str) -> F.Column:
        c = F.col(name)
        return (F.coalesce(c, F.lit(0)) if zero else c).cast(MONEY).alias(name)

    return (both.join(placed, "po")
            .select("cost_center", "wbs", "po", F.col("month").cast("int"),
                    measure("reversal"), measure("forecast"), measure("accrual"), measure("actual")))


def add_measure(facts: DataFrame, placement: DataFrame, source: DataFrame, name: str,
                missing: str = "zero") -> DataFrame:
    """Facts with one more measure from a (po, month, value) source, such as a budget.

    Like the ledger and forecast sides, the source is keyed by PO text alone
    and cut to placed POs first. A month the source has but the facts lack
    becomes a new row with the other measures absent (0, or NULL with
    missing='null'); source POs that are not placed and months outside 1-12 drop out.
    """
    placed = placement.select("po", "cost_center", "wbs")
    extra = (source.where(F.col("month").between(1, 12)).join(placed.select("po"), "po", "left_semi")
             .groupBy("po", F.col("month").cast("int").alias("month"))
             .agg(F.sum("value").cast(MONEY).alias(name)))
    both = facts.drop("cost_center", "wbs").join(extra, ["po", "month"], "full")
    measures = [c for c in facts.columns if c not in ("cost_center", "wbs", "po", "month")]

    def fill(c: str) -> F.Column:
        return (F.coalesce(F.col(c), F.lit(0)) if missing == "zero" else F.col(c)).cast(MONEY).alias(c)

    return (both.join(placed, "po")
            .select("cost_center", "wbs", "po", "month", *[fill(c) for c in measures], fill(name)))


def variance(facts: DataFrame) -> DataFrame:
    """Monthly facts with variance = actual - forecast, in exact decimals."""
    return facts.select("cost_center", "wbs", "po", "month", "actual", "forecast",
                        (F.col("actual") - F.col("forecast")).cast(MONEY).alias("variance"))


def dense_po_months(ledger_months: DataFrame, forecast_months: DataFrame) -> DataFrame:
    """Every non-NULL PO of either side x months 1-12, zero-filled, no hierarchy."""
    pos = (ledger_months.select("po").unionByName(forecast_months.select("po"))
           .where(F.col("po").isNotNull()).distinct())
    grid = pos.select("po", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    lm = ledger_months.select("po", "month", *LEDGER_MEASURES)
    fm = forecast_months.select("po", "month", "forecast")

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c)

    return (grid.join(lm, ["po", "month"], "left").join(fm, ["po", "month"], "left")
            .select("po", F.col("month").cast("int"), z("forecast"), z("actual"), z("accrual"),
                    z("reversal")))


def nested_hierarchy(roster: DataFrame, placement: DataFrame, facts: DataFrame) -> DataFrame:
    """Cost center -> WBS -> PO -> month -> measures, one nested value per roster entry.

    A presentation view: each level is built by a grouped collect over the level
    below (at most 12 months per PO), then left-joined from the roster so empty
    cost centers and POs without months keep their place.
    """
    measures = F.struct(*[F.col(m) for m in ("reversal", "forecast", "accrual", "actual")])
    months = facts.groupBy("po").agg(
        F.map_from_entries(F.collect_list(F.struct("month", measures))).alias("months"))
    pos = (placement.select("cost_center", "wbs", "po").join(months, "po", "left")
           .withColumn("months", F.coalesce("months", F.create_map().cast(
               "map<int,struct<reversal:decimal(28,6),forecast:decimal(28,6),"
               "accrual:decimal(28,6),actual:decimal(28,6)>>"))))
    wbs = pos.groupBy("cost_center", "wbs").agg(
        F.map_from_entries(F.collect_list(F.struct("po", "months"))).alias("pos"))
    ccs = wbs.groupBy("cost_center").agg(
        F.map_from_entries(F.collect_list(F.struct("wbs", "pos"))).alias("wbs_map"))
    empty = F.create_map().cast(
        "map<string,map<string,map<int,struct<reversal:decimal(28,6),forecast:decimal(28,6),"
        "accrual:decimal(28,6),actual:decimal(28,6)>>>>")
    return (roster.join(ccs, "cost_center", "left")
            .select("cost_center", "cc_ord", F.coalesce("wbs_map", empty).alias("wbs_map")))


def cost_center_rollup(facts: DataFrame) -> DataFrame:
    """Measures per cost center and month, with a month-NULL total row per cost center.

    A rollup over the facts (a few rows per PO), so its shuffle is small.
    """
    sums = [F.sum(m).cast(MONEY).alias(m) for m in ("reversal", "forecast", "accrual", "actual")]
    return (facts.rollup("cost_center", "month").agg(*sums, F.countDistinct("po").alias("n_pos"))
            .where(F.col("cost_center").isNotNull())
            .select("cost_center", F.col("month").cast("int"), "reversal", "forecast", "accrual",
                    "actual", "n_pos"))
