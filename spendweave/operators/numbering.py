"""Dense 0-based row numbers in a global order, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendweave.plans.storage import materialize


def dense_number(df: DataFrame, order_cols: Sequence[str], out_col: str) -> DataFrame:
    """Add out_col = position of each row in order_cols order, from 0, no gaps.

    order_cols must identify rows uniquely. Rows are range-partitioned on the
    order (balanced by sampling, into as many partitions as their measured size
    asks for) and sorted inside each partition; a row's
    number is its index in its partition plus the row count of all earlier
    partitions. Only the per-partition counts, one row per partition, are
    combined in order, so no task ever holds more than one range.
    The tagged rows are written once to the shared folder (see below).
    """
    order = list(order_cols)
    # Without a number of its own, Spark joins small partitions to ones of advisory size.
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    # Range bounds come from a sample of the input; read twice (for the counts
    # and for the rows), an input without a fixed order could be split twice
    # differently. Writing the tagged rows once makes both reads agree.
    tagged = materialize(tagged, "numbered")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
