"""Clusters of coins with similar daily-return behaviour.

Each coin is described by four features of its daily returns: mean, volatility (standard
deviation), correlation with the market's daily change in total market cap, and beta against
it. Features are grouped aggregates; they are standardized and clustered with Spark MLlib's
k-means, which runs distributed over the per-coin feature rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.operators.analyses import coin_daily_return, guarded_correlation, market_cap_change_series

FEATURES = ["mean_return", "volatility", "market_correlation", "market_beta"]


def return_features(coin_mart: DataFrame, market_mart: DataFrame) -> DataFrame:
    """The four behaviour features of each coin, null without any daily return. Correlation and beta
    are taken over the days that have both a return and a market change."""
    returns = coin_daily_return(coin_mart).select("coin_id", "snapshot_date", "daily_return")
    both = returns.join(market_cap_change_series(market_mart), "snapshot_date", "left")
    paired = F.col("daily_return").isNotNull() & F.col("market_change").isNotNull()
    x, y = F.when(paired, F.col("daily_return")), F.when(paired, F.col("market_change"))
    stats = both.groupBy("coin_id").agg(
        F.count("daily_return").alias("days"),
        F.avg("daily_return").alias("mean_return"),
        F.stddev_pop("daily_return").alias("volatility"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"))
    beta = F.when(F.col("_vy") > 0, F.col("_cov") / F.col("_vy"))
    corr = guarded_correlation("_cov", "_vx", "_vy")
    return (stats
            .select("coin_id", "days", "mean_return", "volatility",
                    F.coalesce(corr, F.lit(0.0)).alias("market_correlation"),
                    F.coalesce(beta, F.lit(0.0)).alias("market_beta")))


def coin_return_clusters(coin_mart: DataFrame, market_mart: DataFrame, k: int = 4,
                         seed: int = 7, min_days: int = 5) -> DataFrame:
    """Assign each coin to one of ``k`` behaviour clusters; one with fewer than ``min_days`` daily
    returns has a null cluster."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = return_features(coin_mart, market_mart)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    enough = features.where(F.col("days") >= min_days)
    clustered = pipeline.fit(enough).transform(enough)
    columns = ["coin_id", F.col("cluster").cast("int").alias("cluster"), "days", *FEATURES]
    return clustered.select(*columns).unionByName(
        features.where(F.col("days") < min_days).withColumn("cluster", F.lit(None).cast("int")).select(*columns))
