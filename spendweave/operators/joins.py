"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most tasks one hot key's rows are spread over.
MAX_SALT_BUCKETS = 4096

_OUTER_LEFT = ("left", "left_outer", "leftouter")


def hot_keys(facts: DataFrame, keys: Sequence[str], hot_rows: int) -> DataFrame:
    """Keys with more than hot_rows rows, with their row count n_rows.

    There are at most rows / hot_rows of them, which bounds their broadcast.
    The count is a partial (map-side) aggregate, so a hot key costs nothing here.
    """
    return (facts.where(_all_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > hot_rows))


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def skew_join(facts: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "inner",
              hot: DataFrame | None = None, hot_rows: int = 1_000_000,
              spread_by: Sequence[str] = ("row_id",),
              max_buckets: int = MAX_SALT_BUCKETS) -> DataFrame:
    """Join row-level facts to a table with one row per key, salting only the hot keys.

    A hot key with n rows is spread over ceil(n / hot_rows) buckets (at least
    2, at most max_buckets), so each task of it gets about hot_rows rows
    however large the key grows. Its facts take a bucket from a hash of
    `spread_by` (a unique row identity) and its dimension row is copied once
    per bucket. Other keys use bucket 0 and shuffle as usual. Facts with a
    NULL key match nothing, so they are spread by the same hash (over
    max_buckets) instead of piling up in the NULL key's partition.

    `hot` lists the hot keys with their row count n_rows; it holds at most
    rows / hot_rows keys, which is what makes its broadcast safe. When absent
    it is counted from `facts`. Each input appears once in the plan (plus the
    hot-key count), so chained skew joins keep the plan linear in their number.
    """
    keys = list(keys)
    if hot is None:
        hot = hot_keys(facts, keys, hot_rows)
    n_buckets = F.least(F.lit(max_buckets),
                        F.greatest(F.lit(2), F.ceil(F.col("n_rows") / F.lit(max(hot_rows, 1)))))
    flags = F.broadcast(hot.select(*keys, n_buckets.cast("int").alias("_buckets")))
    hashed = F.xxhash64(*[F.col(c) for c in spread_by])
    salt = (F.when(F.col("_buckets").isNotNull(), F.pmod(hashed, F.col("_buckets")))
            .when(~_all_present(keys), F.pmod(hashed, F.lit(max_buckets)))
            .otherwise(F.lit(0)).cast("int"))
    f = facts.join(flags, keys, "left").withColumn("_salt", salt).drop("_buckets")
    every = F.sequence(F.lit(0), F.col("_buckets") - 1)
    d = (dim.join(flags, keys, "left")
         .withColumn("_salt", F.explode(F.when(F.col("_buckets").isNotNull(), every)
                                        .otherwise(F.array(F.lit(0)))))
         .drop("_buckets"))
    return f.join(d, [*keys, "_salt"], how).drop("_salt")

