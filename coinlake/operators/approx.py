"""Approximate distinct counts and quantiles with a stated error.

``relative_error_quantiles`` is a log-bucketed histogram sketch computed with ordinary grouped
aggregation: each value falls into a bucket whose bounds differ by a factor
``gamma = (1 + alpha) / (1 - alpha)``, and a bucket is represented by the point within
relative error ``alpha`` of every value in it. Counting per (group, bucket) combines on the map
side, so a hot group costs no more shuffle than a cold one, and the number of buckets per group
is bounded by the value range (a few thousand for twelve orders of magnitude), not by the
number of rows. The bucket holding the value at rank ``ceil(q * n)`` then gives that quantile
within relative error ``alpha``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group_cols: Sequence[str], col: str, rsd: float = 0.01,
                    name: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` per group, as a double."""
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def relative_error_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                             probs: dict[str, float], alpha: float = 0.005) -> DataFrame:
    """Per group: exact ``n`` and, for each ``name: q`` in ``probs``, an estimate of the value at
    ascending rank ``ceil(q * n)`` within relative error ``alpha``. Nulls are skipped."""
    group_cols = list(group_cols)
    gamma = (1 + alpha) / (1 - alpha)
    log_gamma = math.log(gamma)
    v = F.col(value_col)
    sign = F.signum(v).cast("int")
    index = F.when(v == 0, F.lit(0)).otherwise(F.ceil(F.log(F.abs(v)) / F.lit(log_gamma)))
    buckets = (df.where(v.isNotNull())
               .select(*group_cols, sign.alias("_s"), index.cast("bigint").alias("_i"))
               .groupBy(*group_cols, "_s", "_i").agg(F.count(F.lit(1)).alias("_c")))
    order_key = F.col("_s") * F.col("_i")
    w_cum = Window.partitionBy(*group_cols).orderBy("_s", order_key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*group_cols)
    ranked = (buckets.withColumn("_cum", F.sum("_c").over(w_cum))
              .withColumn("n", F.sum("_c").over(w_all)))
    represent = (F.col("_s") * F.lit(2.0) * F.pow(F.lit(gamma), F.col("_i")) / F.lit(gamma + 1))
    aggs = []
    for name, q in probs.items():
        target = F.ceil(F.col("n").cast("decimal(20,0)") * F.lit(Decimal(str(q))))
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)
        aggs.append(F.max(F.when(hit, represent)).alias(name))
    return ranked.groupBy(*group_cols).agg(F.max("n").alias("n"), *aggs)
