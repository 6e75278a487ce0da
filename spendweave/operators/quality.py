"""Exception outputs: compact and detailed rows, summaries and the dashboard matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendweave.functions.keys import display_po
from spendweave.functions.parse import period_month
from spendweave.functions.text import is_blank, strip_ws
from spendweave.settings import EXCEPTION_TYPES, MONTH_LABELS

_TEXT = ("cost_center", "wbs", "po", "exception_type", "month", "amount", "type")


def display_pos(log: DataFrame) -> DataFrame:
    """Each log row's PO as shown in exception output."""
    return log.select("row_id", "exception_type", "po", display_po(F.col("po")).alias("display_po"))


def exception_rows(log: DataFrame) -> DataFrame:
    """Compact exception table; NULL text becomes ''."""
    shown = log.withColumn("po", display_po(F.col("po")))
    return shown.select("row_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in _TEXT])


def exception_detail(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each exception with its whole source row: fixed leading columns, then the rest.

    `ledger` is role-mapped. Month and amount are the raw texts. The join is on
    the unique row_id, so it has no hot key; source rows are joined only here.
    """
    lead = log.select("row_id", "cost_center", "month", "wbs", display_po(F.col("po")).alias("po"),
                      "exception_type", F.col("row_id").alias("source_row"), "amount", "type")
    src = ledger.drop("po", "wbs", "cost_center", "type", "exception_type", "source_row", "month")
    rest = [c for c in src.columns if c not in ("row_id", "period", "amount", "description")]
    return (lead.join(src.select("row_id", "description", *rest), "row_id")
            .select("cost_center", "month", "wbs", "po", "exception_type", "source_row", "amount", "type",
                    "description", *rest))


def _unknown(c: str) -> F.Column:
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("Unknown")).otherwise(F.col(c))


def exceptions_by_type(log: DataFrame) -> DataFrame:
    """Count and percentage per type that occurs, plus a TOTAL row (100, or 0 when empty)."""
    per = log.groupBy("exception_type").agg(F.count(F.lit(1)).alias("count"))
    total = log.agg(F.lit("TOTAL").alias("exception_type"), F.count(F.lit(1)).alias("count"))
    both = per.unionByName(total)
    grand = log.agg(F.count(F.lit(1))).scalar()
    pct = F.when(grand == 0, F.lit(0.0)).otherwise(F.col("count") * 100.0 / grand)
    return both.select("exception_type", "count", pct.cast("double").alias("percentage"))


def exceptions_by_cost_center(log: DataFrame) -> DataFrame:
    """Per cost center ('Unknown' when missing): the total (type NULL) and per-type counts."""
    named = log.withColumn("cost_center", _unknown("cost_center"))
    return (named.groupingSets([["cost_center"], ["cost_center", "exception_type"]],
                               "cost_center", "exception_type")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("cost_center", "exception_type", "count"))


def exceptions_by_month(log: DataFrame) -> DataFrame:
    """Per raw month ('Unknown' when missing): total, per type, and per cost center."""
    named = log.withColumns({"month": _unknown("month"), "cost_center": _unknown("cost_center")})
    g = (named.groupingSets([["month"], ["month", "exception_type"], ["month", "cost_center"]],
                            "month", "exception_type", "cost_center")
         .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("gid")))
    breakdown = (F.when(F.col("gid") == 3, F.lit("total"))
                 .when(F.col("gid") == 1, F.lit("type")).otherwise(F.lit("cost_center")))
    item = (F.when(F.col("gid") == 1, F.col("exception_type"))
            .when(F.col("gid") == 2, F.col("cost_center")))
    return g.select("month", breakdown.alias("breakdown"), item.alias("item"), "count")


def exception_dashboard(log: DataFrame, month: str | None = None,
                        types: Sequence[str] = EXCEPTION_TYPES) -> DataFrame:
    """Cost center x type matrix for one raw month (or all), zero cells kept, with row totals.

    Axes come from the unfiltered log: a count_if per known type on one grouped
    pass over the log, unpivoted, then restricted to the types that occur.
    `types` lists every type the log can hold (built-in plus user rules).
    """
    named = log.withColumn("cost_center", _unknown("cost_center"))
    hit = F.lit(True) if month is None else (F.col("month") == month)
    hit = F.coalesce(hit, F.lit(False))
    counts = named.groupBy("cost_center").agg(
        *[F.count_if(hit & (F.col("exception_type") == t)).alias(f"t{i}") for i, t in enumerate(types)],
        F.count_if(hit).alias("total"))
    cells = F.array(*[F.struct(F.lit(t).alias("exception_type"), F.col(f"t{i}").alias("count"))
                      for i, t in enumerate(types)])
    long = counts.select("cost_center", F.inline(cells))
    occurring = F.broadcast(log.select("exception_type").distinct())
    cells = long.join(occurring, "exception_type", "left_semi")
    totals = counts.select("cost_center", F.lit("TOTAL").alias("exception_type"), F.col("total").alias("count"))
    return cells.select("cost_center", "exception_type", F.col("count").cast("bigint")) \
        .unionByName(totals.select("cost_center", "exception_type", F.col("count").cast("bigint")))


def order_months(log: DataFrame) -> DataFrame:
    """Distinct raw month texts of the log in calendar order, with labels.

    Whole month numbers (period rule) and month names or their first three
    letters map to 1-12; others and 'Unknown' sort last by text. The distinct
    month texts are few, so the ranking window is tiny.
    """
    month = F.when(is_blank(F.col("month")), F.lit("Unknown")).otherwise(F.col("month"))
    texts = log.select(month.alias("month_text")).distinct()
    p = period_month(F.col("month_text"))
    names = F.array(*[F.lit(m.lower()) for m in MONTH_LABELS])
    t = F.lower(strip_ws(F.col("month_text")))
    full = F.array(*[F.lit(n) for n in ("january", "february", "march", "april", "may", "june", "july",
                                         "august", "september", "october", "november", "december")])
    by_name = F.nullif(F.greatest(F.array_position(names, t), F.array_position(full, t)), F.lit(0))
    month = F.when(p.between(1, 12), p).otherwise(by_name).cast("int")
    rank = F.row_number().over(Window.orderBy(F.col("month").isNull(), "month", "month_text"))
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    with_month = texts.withColumn("month", F.when(F.col("month_text") != "Unknown", month))
    return with_month.select("month_text", "month",
                             F.coalesce(F.element_at(labels, F.col("month")), F.col("month_text")).alias("label"),
                             rank.cast("int").alias("rank"))


def follow_up(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Findings of two exception logs, each new, recurring or resolved.

    One row per (row_id, exception_type); both logs are grouped together, so
    no join is needed. Values come from the current log where it has the finding.
    """
    values = ["cost_center", "wbs", "po", "month", "amount", "type"]
    parts = [log.select("row_id", "exception_type", F.struct(F.lit(now).alias("now"), *values).alias("finding"))
             for log, now in ((earlier, False), (current, True))]
    found = (parts[0].unionByName(parts[1]).groupBy("row_id", "exception_type")
             .agg(F.max("finding").alias("finding"), F.bool_and("finding.now").alias("only_now")))
    status = (F.when(F.col("only_now"), "new").when(F.col("finding.now"), "recurring").otherwise("resolved"))
    return found.select("row_id", "exception_type", status.alias("status"), *[f"finding.{c}" for c in values])
