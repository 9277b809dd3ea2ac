"""Analyses over the daily marts and the captured quotes.

Windows here are partitioned by coin over the daily coin mart, whose size per coin is bounded
by the number of calendar days, not by the number of captures. Windows over captures are
partitioned by coin and a time bucket for the same reason. Top-k per day uses a ranking filter,
which Spark turns into a partial per-group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.functions import epoch_seconds, floor_to_hour, seconds_between


def _day_number(c: str = "snapshot_date") -> Column:
    return F.unix_date(F.col(c))


def top_coins_by_price(coin_mart: DataFrame, day, k: int = 10) -> DataFrame:
    """The ``k`` highest average prices on ``day``; nulls last, ties by ``coin_id``."""
    order = [F.desc_nulls_last("avg_price"), F.asc("coin_id")]
    top = (coin_mart.where(F.col("snapshot_date") == F.lit(day))
           .select("coin_id", "avg_price").orderBy(*order).limit(k))
    # The window runs over the k rows that survive the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "coin_id", "avg_price")


def market_volume_change(market_mart: DataFrame) -> DataFrame:
    """Change in total volume since the previous loaded day, absolute and relative.

    The market mart has one row per logical day, so an unpartitioned window over it holds one
    row per calendar day of history: a few thousand rows for a decade.
    """
    w = Window.orderBy("snapshot_date")
    prev = market_mart.select(
        "snapshot_date", "total_volume",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("total_volume").over(w).alias("prev_total_volume"))
    change = F.col("total_volume") - F.col("prev_total_volume")
    return prev.select(
        "snapshot_date", "total_volume", "prev_date", "prev_total_volume",
        change.alias("change"),
        F.when(F.col("prev_total_volume") != 0, change / F.col("prev_total_volume")).alias("pct_change"))


def most_volatile_coins(coin_mart: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` coins with the widest relative price range, nulls last."""
    vol = F.when(F.col("min_price") != 0,
                 (F.col("max_price") - F.col("min_price")) / F.col("min_price"))
    scored = coin_mart.select("snapshot_date", "coin_id", vol.alias("volatility"))
    w = Window.partitionBy("snapshot_date").orderBy(F.desc_nulls_last("volatility"), F.asc("coin_id"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("snapshot_date", "rank", "coin_id", "volatility"))


def coin_daily_return(coin_mart: DataFrame) -> DataFrame:
    """Change in each coin's average price since its previous loaded day."""
    w = Window.partitionBy("coin_id").orderBy("snapshot_date")
    prev = coin_mart.select(
        "coin_id", "snapshot_date", "avg_price",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("avg_price").over(w).alias("prev_avg_price"))
    ret = F.when(F.col("prev_avg_price") > 0, F.col("avg_price") / F.col("prev_avg_price") - 1)
    return prev.select("coin_id", "snapshot_date", "prev_date", "avg_price", "prev_avg_price",
                       ret.alias("daily_return"))


def top_movers_per_day(coin_mart: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` coins with the largest absolute daily return."""
    returns = coin_daily_return(coin_mart).where(F.col("daily_return").isNotNull())
    w = Window.partitionBy("snapshot_date").orderBy(F.desc(F.abs("daily_return")), F.asc("coin_id"))
    return (returns.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("snapshot_date", "rank", "coin_id", "daily_return"))


def moving_average_price(coin_mart: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of daily average price over ``days`` calendar days ending on each day."""
    w = (Window.partitionBy("coin_id").orderBy(_day_number())
         .rangeBetween(-(days - 1), Window.currentRow))
    n = F.count("avg_price").over(w)
    return coin_mart.select(
        "coin_id", "snapshot_date",
        F.when(n > 0, F.avg("avg_price").over(w)).alias(f"ma{days}"),
        n.alias("days_in_window"))


def exponential_moving_average_price(coin_mart: DataFrame, alpha: float = 0.25) -> DataFrame:
    """Exponential moving average of each coin's daily average price over its loaded days.

    The recursion runs JVM-side with ``aggregate`` over the coin's days in date order (one
    array per coin, bounded by the calendar): the first non-null price starts the average, a
    day without a price carries it, and days before the first price have none.
    """
    series = (coin_mart.groupBy("coin_id")
              .agg(F.sort_array(F.collect_list(F.struct("snapshot_date", "avg_price"))).alias("_s")))

    def step(acc, x):
        p = x["avg_price"]
        e = (F.when(p.isNull(), acc["e"]).when(acc["e"].isNull(), p)
             .otherwise(F.lit(alpha) * p + F.lit(1 - alpha) * acc["e"]))
        return F.struct(e.alias("e"), F.concat(acc["out"], F.array(e)).alias("out"))

    start = F.struct(F.lit(None).cast("double").alias("e"),
                     F.array().cast("array<double>").alias("out"))
    emas = F.aggregate("_s", start, step, lambda acc: acc["out"])
    return (series.select("coin_id", F.inline(F.arrays_zip(
                F.col("_s").getField("snapshot_date").alias("snapshot_date"),
                F.col("_s").getField("avg_price").alias("avg_price"),
                emas.alias("ema")))))


def rank_descending(df: DataFrame, group_cols: list[str], value: str, rank_name: str = "rank",
                    buckets_per_decade: int = 16) -> DataFrame:
    """``rank()`` by ``value`` descending within each group, without a window over the group.

    The rank of a value is 1 plus the number of rows in its group with a strictly greater
    value, so ties share a rank and the next rank is skipped; null values get no rank. Equal
    values are first collapsed with their count (combined on the map side), values are placed
    in buckets on a signed log scale, and the rank adds the counts of all higher buckets (a
    window over a group's buckets, a few hundred at most) to the counts of greater values in
    the same bucket (a window over one bucket of distinct values). No task has to hold a whole
    group, even one holding most rows or many equal values.
    """
    v = F.col(value)
    scale = F.lit(float(buckets_per_decade))
    bucket = (F.signum(v) * (F.floor(F.log10(F.abs(v) + 1) * scale) + 1)).cast("bigint")
    values = (df.where(v.isNotNull()).groupBy(*group_cols, value)
              .agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_bucket", bucket))
    per_bucket = values.groupBy(*group_cols, "_bucket").agg(F.sum("_n").alias("_bn"))
    above = Window.partitionBy(*group_cols).orderBy(F.desc("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    higher = per_bucket.select(*group_cols, "_bucket",
                               F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_higher"))
    greater = Window.partitionBy(*group_cols, "_bucket").orderBy(F.desc(value)).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (values.withColumn("_within", F.coalesce(F.sum("_n").over(greater), F.lit(0)))
              .join(higher, [*group_cols, "_bucket"])
              .select(*group_cols, value,
                      (F.col("_higher") + F.col("_within") + 1).cast("int").alias(rank_name)))
    return df.join(ranked, [*group_cols, value], "left")


def market_cap_rank_per_day(coin_mart: DataFrame) -> DataFrame:
    """Rank by average market cap within each day; ties share a rank; nulls get no rank."""
    return rank_descending(coin_mart.select("coin_id", "snapshot_date", "avg_market_cap"),
                           ["snapshot_date"], "avg_market_cap", "cap_rank") \
        .select("coin_id", "snapshot_date", "avg_market_cap", "cap_rank")


def market_cap_dominance(coin_mart: DataFrame) -> DataFrame:
    """Each coin's share of the day's summed average market cap.

    The day totals are a grouped aggregate joined back by day, so no task holds a whole day.
    """
    totals = (coin_mart.groupBy("snapshot_date")
              .agg(F.sum("avg_market_cap").alias("_day_total")))
    share = F.when(F.col("avg_market_cap").isNotNull() & (F.col("_day_total") > 0),
                   F.col("avg_market_cap") / F.col("_day_total"))
    return (coin_mart.join(totals, "snapshot_date", "left")
            .select("coin_id", "snapshot_date", "avg_market_cap", share.alias("share")))


def _present_days(processed: DataFrame) -> DataFrame:
    return (processed.where(F.col("coin_id").isNotNull())
            .select("coin_id", "snapshot_date").distinct())


def coin_listing_streaks(processed: DataFrame) -> DataFrame:
    """Maximal runs of consecutive logical days on which each coin appears (gaps and islands)."""
    days = _present_days(processed)
    w = Window.partitionBy("coin_id").orderBy("snapshot_date")
    island = _day_number() - F.row_number().over(w)
    return (days.withColumn("_island", island)
            .groupBy("coin_id", "_island")
            .agg(F.min("snapshot_date").alias("streak_start"),
                 F.max("snapshot_date").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .drop("_island"))


def calendar_gaps_per_coin(processed: DataFrame) -> DataFrame:
    """Runs of missing logical days between consecutive appearances of each coin."""
    days = _present_days(processed)
    w = Window.partitionBy("coin_id").orderBy("snapshot_date")
    nxt = days.withColumn("_next", F.lead("snapshot_date").over(w))
    gap = F.datediff("_next", "snapshot_date")
    return (nxt.where(gap > 1)
            .select("coin_id", F.date_add("snapshot_date", 1).alias("gap_start"),
                    F.date_sub("_next", 1).alias("gap_end"),
                    (gap - 1).cast("int").alias("missing_days")))


def coin_first_last_seen(processed: DataFrame) -> DataFrame:
    """When each coin first and last appeared, on how many runs and logical days."""
    return (processed.where(F.col("coin_id").isNotNull())
            .groupBy("coin_id")
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"),
                 F.count_distinct("batch_id").alias("runs"),
                 F.count_distinct("snapshot_date").alias("days")))


def market_cap_change_series(market_mart: DataFrame) -> DataFrame:
    """Market series per day: total market cap over the previous loaded day's, minus one."""
    w = Window.orderBy("snapshot_date")
    prev = F.lag("total_market_cap").over(w)
    return market_mart.select(
        "snapshot_date",
        F.when(prev > 0, F.col("total_market_cap") / prev - 1).alias("market_change"))


def coin_correlation_with_market(coin_mart: DataFrame, market_mart: DataFrame,
                                 min_days: int = 10) -> DataFrame:
    """Pearson correlation of each coin's daily returns with the market's daily cap change.

    The market series has one row per day, so joining it to the returns by day is a join
    against a calendar-sized table.
    """
    returns = coin_daily_return(coin_mart).select("coin_id", "snapshot_date", "daily_return")
    market = market_cap_change_series(market_mart)
    both = returns.join(market, "snapshot_date", "left")
    paired = F.col("daily_return").isNotNull() & F.col("market_change").isNotNull()
    x = F.when(paired, F.col("daily_return"))
    y = F.when(paired, F.col("market_change"))
    stats = both.groupBy("coin_id").agg(
        F.count_if(paired).alias("days"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"))
    return stats.select("coin_id", "days",
                        guarded_correlation("_cov", "_vx", "_vy", F.col("days") >= min_days)
                        .alias("correlation"))


def guarded_correlation(cov: str, var_x: str, var_y: str, enough: Column | None = None) -> Column:
    """Pearson correlation from population covariance and variances; NULL when either series
    has no spread. (``corr`` itself raises on a zero variance in ANSI mode.)"""
    ok = (F.col(var_x) > 0) & (F.col(var_y) > 0)
    if enough is not None:
        ok = ok & enough
    return F.when(ok, F.col(cov) / F.sqrt(F.col(var_x) * F.col(var_y)))


def hourly_coin_bars(deduped: DataFrame) -> DataFrame:
    """Hourly open/high/low/close per coin from deduplicated captures with a price.

    Each (coin, timestamp) occurs once, so open and close are the prices at the earliest and
    latest capture of the hour; all four are partial aggregates combined before the shuffle.
    """
    priced = deduped.where(F.col("price").isNotNull())
    return (priced.withColumn("hour", floor_to_hour("timestamp"))
            .groupBy("coin_id", "hour")
            .agg(F.min_by("price", "timestamp").alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", "timestamp").alias("close"),
                 F.count(F.lit(1)).alias("captures")))


def exact_median(df: DataFrame, group_cols: list[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (the mean of the two middle values when their number
    is even). A group's distinct values meet in one buffer, so groups must be bounded, as a coin's
    day is by one capture a second."""
    return df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(F.median(value).alias(name))


def price_outliers_robust(deduped: DataFrame, factor: float = 1.5) -> DataFrame:
    """Captures whose price is more than ``factor`` times off the coin's median of the day.

    The exact median per (coin, day) comes from ``exact_median`` and is joined back by
    (coin, day).
    """
    priced = deduped.where(F.col("price").isNotNull() & (F.col("price") > 0))
    medians = exact_median(priced, ["coin_id", "snapshot_date"], "price", "day_median")
    ratio = F.col("price") / F.col("day_median")
    return (priced.join(medians, ["coin_id", "snapshot_date"])
            .select("coin_id", "timestamp", "snapshot_date", "price", "day_median",
                    ratio.alias("ratio"))
            .where((F.col("ratio") > factor) | (F.col("ratio") < 1 / factor)))


def ticker_feed_divergence(processed_with_feed: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """As-of join: each ticker capture against the latest ranked-market capture of the same coin
    at or before it, at most ``within_seconds`` earlier.

    Both feeds are reduced to the first row in run order per (feed, coin, timestamp). Market rows
    without a coin or time match nothing; ticker rows without one stay, unmatched. Market rows
    are copied into their own time bucket and the next one (buckets are ``within_seconds``
    wide), then a window per (coin, bucket) carries the latest market row forward to each
    ticker row. A hot coin is therefore split into bucket-sized tasks, and no pairs are formed.
    """
    from coinlake.operators.dedup import first_per_key
    from coinlake.operators.standardize import RUN_ORDER

    keyed = F.col("coin_id").isNotNull() & F.col("timestamp").isNotNull()
    rows = processed_with_feed.where((F.col("feed") == "ticker") | ((F.col("feed") == "markets") & keyed))
    firsts = first_per_key(rows, ["feed", "coin_id", "timestamp"], RUN_ORDER, ["price"])
    epoch = epoch_seconds("timestamp")
    bucket = F.floor(epoch / within_seconds)
    ticker = firsts.where(F.col("feed") == "ticker").select(
        "coin_id", F.col("timestamp").alias("ts"), F.lit(1).alias("_kind"),
        F.col("price").alias("ticker_price"), F.lit(None).cast("double").alias("_mprice"),
        bucket.alias("_bucket"))
    market = firsts.where(F.col("feed") == "markets").select(
        "coin_id", F.col("timestamp").alias("ts"), F.lit(0).alias("_kind"),
        F.lit(None).cast("double").alias("ticker_price"), F.col("price").alias("_mprice"),
        F.explode(F.array(bucket, bucket + 1)).alias("_bucket"))
    both = ticker.unionByName(market)
    w = (Window.partitionBy("coin_id", "_bucket").orderBy("ts", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_market = F.last(F.when(F.col("_kind") == 0, F.struct(F.col("ts").alias("mts"),
                                                                 F.col("_mprice").alias("mp"))),
                         ignorenulls=True).over(w)
    matched = (both.withColumn("_m", last_market).where(F.col("_kind") == 1))
    age = seconds_between("_m.mts", "ts")
    in_range = F.col("_m").isNotNull() & (age <= within_seconds)
    market_ts = F.when(in_range, F.col("_m.mts"))
    market_price = F.when(in_range, F.col("_m.mp"))
    diff = F.when((market_price != 0) & F.col("ticker_price").isNotNull(),
                  (F.col("ticker_price") - market_price) / market_price * 100)
    return matched.select("coin_id", F.col("ts").alias("ticker_timestamp"), "ticker_price",
                          market_ts.alias("market_timestamp"), market_price.alias("market_price"),
                          diff.alias("diff_pct"))


def stablecoin_peg_report(deduped: DataFrame, peg: float = 1.0, band: float = 0.02,
                          min_share: float = 0.9, min_captures: int = 10,
                          off_peg: float = 0.005) -> DataFrame:
    """Daily peg report for coins that trade as stable coins.

    A coin counts as pegged when at least ``min_share`` of its priced captures (and at least
    ``min_captures`` of them) lie within ``band`` of ``peg``: a count, so exact and additive
    however many captures a coin has. For each such coin and logical day: captures, price range,
    the largest deviation from the peg and the captures deviating by more than ``off_peg``.
    """
    priced = deduped.where(F.col("price").isNotNull())
    dev = F.abs(F.col("price") - F.lit(peg))
    # One pass over the captures; coins are chosen from the daily figures.
    daily = (priced.groupBy("coin_id", "snapshot_date")
             .agg(F.count(F.lit(1)).alias("captures"), F.min("price").alias("min_price"),
                  F.max("price").alias("max_price"), F.max(dev).alias("max_deviation"),
                  F.count_if(dev > off_peg).alias("off_peg_captures"), F.count_if(dev <= band).alias("_near")))
    pegged = (daily.groupBy("coin_id")
              .agg(F.sum("captures").alias("_n"), F.sum("_near").alias("_in"))
              .where((F.col("_n") >= min_captures) & (F.col("_in") >= F.lit(min_share) * F.col("_n")))
              .select("coin_id"))
    return daily.join(pegged, "coin_id", "left_semi").drop("_near")
