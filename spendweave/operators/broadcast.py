"""Broadcast only what has a proven size bound; leave the rest to adaptive execution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A worksheet holds at most this many rows, so any table with at most one row
# per row of one sheet (the template's roster and lines) is bounded by it.
SHEET_ROWS = 1_048_576


def broadcast_sheet_table(df: DataFrame) -> DataFrame:
    """Broadcast a table with at most one row per row of a single worksheet.

    The bound is structural (SHEET_ROWS rows of a few short columns), so no
    count is needed. Tables without such a bound are joined unhinted: adaptive
    execution measures them at run time and broadcasts only those under
    spark.sql.adaptive.autoBroadcastJoinThreshold, shuffling the rest.
    """
    return F.broadcast(df)


def fits_sheet(df: DataFrame) -> bool:
    """True when a (small, already written) table has at most SHEET_ROWS rows. Runs a count."""
    return df.limit(SHEET_ROWS + 1).count() <= SHEET_ROWS
