"""Reconciling two versions of the daily coin mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARITY_METRICS = ["avg_price", "max_price", "min_price", "avg_volume", "avg_market_cap"]


def close(a: Column, b: Column, rel: float) -> Column:
    """Doubles agree within relative ``rel``; two nulls agree."""
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return both_null | (a.isNotNull() & b.isNotNull() & near)


def mart_parity(left: DataFrame, right: DataFrame, rel: float = 1e-9) -> DataFrame:
    """One row per (coin, day) on either side: equal, different, or only on one side."""
    keys = ["coin_id", "snapshot_date"]
    lhs = left.select(*keys, F.lit(True).alias("_l"), *[F.col(c).alias(f"l_{c}") for c in
                                                         (*PARITY_METRICS, "observations")])
    rhs = right.select(*keys, F.lit(True).alias("_r"), *[F.col(c).alias(f"r_{c}") for c in
                                                          (*PARITY_METRICS, "observations")])
    joined = lhs.join(rhs, keys, "full_outer")
    same = F.col("l_observations").eqNullSafe(F.col("r_observations"))
    for c in PARITY_METRICS:
        same = same & close(F.col(f"l_{c}"), F.col(f"r_{c}"), rel)
    status = (F.when(F.col("_r").isNull(), "only_left").when(F.col("_l").isNull(), "only_right")
              .when(same, "equal").otherwise("different"))
    return joined.select(*keys, status.alias("status"), F.col("l_avg_price").alias("left_avg_price"),
                         F.col("r_avg_price").alias("right_avg_price"))
