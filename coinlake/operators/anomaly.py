"""Price anomaly scores against each coin's own recent behaviour.

The baseline of a capture is the distribution of the coin's log prices over the previous
``lookback_days`` logical days, taken from the warehouse history and the raw captures together.
Daily sums of log price and its square are grouped aggregates; a range window over each coin's
days (bounded by the calendar) turns them into trailing means and deviations; captures join
their (coin, day) baseline. A capture's score is its log price's distance from the baseline
mean in baseline standard deviations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.functions import nan_to_null


def _daily_log_stats(prices: DataFrame) -> DataFrame:
    lp = F.log(F.col("price"))
    return (prices.where(F.col("price") > 0)
            .groupBy("coin_id", "snapshot_date")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum(lp).alias("_s"), F.sum(lp * lp).alias("_ss")))


def price_anomaly_scores(captures: DataFrame, history: DataFrame, lookback_days: int = 7,
                         threshold: float = 4.0, min_baseline: int = 10) -> DataFrame:
    """Score each capture with a positive price.

    ``captures``: deduplicated captures (coin_id, timestamp, snapshot_date, price).
    ``history``: rows (coin_id, snapshot_date, price) the baseline is drawn from.
    Output: coin_id, timestamp, snapshot_date, price, baseline_captures,
    baseline_geomean_price, z_score, is_anomaly. The score is null when the baseline has fewer
    than ``min_baseline`` prices or no spread.
    """
    hist = history.select("coin_id", "snapshot_date", nan_to_null("price").alias("price"))
    daily = _daily_log_stats(hist)
    # Baselines are needed for every day that has captures, including days absent from history.
    days = captures.select("coin_id", "snapshot_date").distinct()
    all_days = daily.select("coin_id", "snapshot_date").unionByName(days).distinct()
    w = (Window.partitionBy("coin_id").orderBy(F.unix_date("snapshot_date"))
         .rangeBetween(-lookback_days, -1))
    stats = (all_days.join(daily, ["coin_id", "snapshot_date"], "left")
             .select("coin_id", "snapshot_date",
                     F.sum("_n").over(w).alias("bn"), F.sum("_s").over(w).alias("bs"),
                     F.sum("_ss").over(w).alias("bss")))
    mean = F.col("bs") / F.col("bn")
    var = F.greatest(F.col("bss") / F.col("bn") - mean * mean, F.lit(0.0))
    baseline = stats.select("coin_id", "snapshot_date", F.coalesce("bn", F.lit(0)).alias("baseline_captures"),
                            mean.alias("_mean"), F.sqrt(var).alias("_sd"))
    scored = (captures.select("coin_id", "timestamp", "snapshot_date", nan_to_null("price").alias("price"))
              .where(F.col("price") > 0)
              .join(baseline, ["coin_id", "snapshot_date"], "left"))
    ok = (F.col("baseline_captures") >= min_baseline) & (F.col("_sd") > 0)
    z = F.when(ok, (F.log("price") - F.col("_mean")) / F.col("_sd"))
    return scored.select(
        "coin_id", "timestamp", "snapshot_date", "price",
        F.col("baseline_captures").cast("bigint").alias("baseline_captures"),
        F.exp("_mean").alias("baseline_geomean_price"),
        z.alias("z_score"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"))
