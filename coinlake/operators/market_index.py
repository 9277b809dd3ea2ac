"""A market index whose constituents change from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def market_index(coin_mart: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Chain each day's return of the coins quoted on that day and the loaded day before it.

    ``market_return`` weights each coin's price change by its market cap on the day before, so a
    coin that enters or leaves moves nothing. A coin needs a positive price on both days and a
    positive market cap on the day before; without any, the return is null and ``index_level``
    stays. The level is ``base_level`` on the first day. Its windows run over one row per day.
    """
    in_order = Window.orderBy("snapshot_date")
    days = coin_mart.select("snapshot_date").distinct().withColumn("prev_date", F.lag("snapshot_date").over(in_order))
    before = (coin_mart.where("avg_price > 0 and avg_market_cap > 0")
              .select("coin_id", F.col("snapshot_date").alias("prev_date"), F.col("avg_price").alias("prev_price"), "avg_market_cap"))
    returns = (coin_mart.where("avg_price > 0").select("coin_id", "snapshot_date", "avg_price").join(days, "snapshot_date")
               .join(before, ["coin_id", "prev_date"]).groupBy("snapshot_date")
               .agg(F.count("*").alias("constituents"),
                    (F.sum(F.col("avg_market_cap") * (F.col("avg_price") / F.col("prev_price") - 1)) / F.sum("avg_market_cap")).alias("market_return")))
    # A product of growth factors, all above zero, as a sum of logarithms.
    growth = F.exp(F.sum(F.log1p(F.coalesce("market_return", F.lit(0.0)))).over(in_order))
    return (days.join(returns, "snapshot_date", "left")
            .select("snapshot_date", "prev_date", F.coalesce("constituents", F.lit(0)).cast("long").alias("constituents"),
                    "market_return", (F.lit(base_level) * growth).alias("index_level")))
