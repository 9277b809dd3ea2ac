"""Approximate jobs against exact answers, the forecast on held-out days, anomaly scores and
clusters on constructed cases."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coinlake import catalog
from coinlake.operators.anomaly import price_anomaly_scores
from coinlake.operators.approx import relative_error_quantiles
from coinlake.operators.clusters import coin_return_clusters
from coinlake.operators.forecast import naive_forecast
from coinlake.sources.tables import PRICE_FACTS_SCHEMA
from tests.conftest import data_dir


def _exact(values, q):
    v = sorted(values)
    return v[math.ceil(q * len(v)) - 1]


def _rel(a, b):
    return abs(a - b) / abs(b) if b else abs(a)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_within_one_percent(spark, folder):
    base = data_dir(folder)
    got = {(r["coin_id"], r["snapshot_date"]): r for r in catalog.approx_price_quantiles_per_day(spark, base).collect()}
    rows = catalog.dedup_facts_all_history(spark, base).where(F.col("price").isNotNull()).toPandas()
    for (coin, day), grp in rows.groupby(["coin_id", "snapshot_date"]):
        r = got[(coin, day)]
        assert r["n"] == len(grp)
        assert _rel(r["p50"], _exact(grp["price"].tolist(), 0.5)) <= 0.01
        assert _rel(r["p95"], _exact(grp["price"].tolist(), 0.95)) <= 0.01


def test_landing_delay_quantiles_and_distinct_coins(spark):
    base = data_dir("odd")
    got = {r["ingest_date"]: r for r in catalog.approx_landing_delay_quantiles(spark, base).collect()}
    raw = spark.read.parquet(f"{base}/raw_quotes.parquet").select("timestamp", "landed_at").toPandas()
    raw["delay"] = (raw["landed_at"] - raw["timestamp"]).dt.total_seconds()
    raw["d"] = raw["timestamp"].dt.date
    for day, grp in raw.groupby("d"):
        assert got[day]["n"] == len(grp)
        assert _rel(got[day]["p99_delay"], _exact(grp["delay"].tolist(), 0.99)) <= 0.01
        assert _rel(got[day]["p50_delay"], _exact(grp["delay"].tolist(), 0.5)) <= 0.01
    approx = {r["snapshot_date"]: r["approx_coins"] for r in catalog.approx_distinct_coins_per_day(spark, base).collect()}
    exact = (catalog.processed_rows(spark, base).where("coin_id is not null").groupBy("snapshot_date")
             .agg(F.count_distinct("coin_id").alias("n")).collect())
    assert len(approx) == len(exact)
    for r in exact:
        assert _rel(approx[r["snapshot_date"]], r["n"]) <= 0.05


def test_quantile_sketch_signs_and_zero(spark):
    values = [-5.0, -1.0, 0.0, 0.0, 2.0, 3.0, 1e-9, 1e9]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    r = relative_error_quantiles(df, ["g"], "v", {"a": 0.25, "b": 0.5, "c": 1.0}).collect()[0]
    assert r["n"] == 8 and _rel(r["a"], -1.0) <= 0.01 and r["b"] == 0.0 and _rel(r["c"], 1e9) <= 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_value(spark, folder):
    base = data_dir(folder)
    cutoff = dt.date(2023, 11, 20)
    pred = catalog.next_day_volume_forecast(spark, base, cutoff.isoformat()).toPandas()
    assert (pred["predicted_avg_volume"] > 0).all()
    facts = catalog.tables.price_facts(spark, base)
    mart = catalog.marts.coin_daily_metrics(facts)
    actual = mart.where((F.col("snapshot_date") == cutoff) & (F.col("avg_volume") > 0)) \
        .select("coin_id", F.col("avg_volume").alias("actual")).toPandas()
    naive = naive_forecast(catalog.marts.coin_daily_metrics(facts.where(F.col("snapshot_date") < cutoff))) \
        .toPandas().rename(columns={"predicted_avg_volume": "naive"})
    both = actual.merge(pred, on="coin_id").merge(naive, on="coin_id")
    assert len(both) > 0
    model_err = np.median(np.abs(np.log(both["predicted_avg_volume"]) - np.log(both["actual"])))
    naive_err = np.median(np.abs(np.log(both["naive"]) - np.log(both["actual"])))
    assert model_err <= naive_err


def test_anomaly_scores_match_a_brute_force_baseline(spark):
    # Made-up captures: a steady coin with one spike.
    rng = np.random.default_rng(3)
    rows = []
    for d in range(1, 12):
        for h in range(6):
            price = 100 * math.exp(rng.normal(0, 0.01))
            if d == 11 and h == 3:
                price = 200.0
            rows.append(("a", price, 1.0, 1.0, dt.datetime(2024, 1, d, h), dt.date(2024, 1, d)))
    facts = spark.createDataFrame(rows, PRICE_FACTS_SCHEMA)
    scores = price_anomaly_scores(facts, facts).toPandas()
    flagged = scores[scores["is_anomaly"]]
    assert list(flagged["price"]) == [200.0]
    pdf = pd.DataFrame(rows, columns=["coin", "price", "v", "m", "ts", "day"])
    day11 = pdf[(pdf["day"] >= dt.date(2024, 1, 4)) & (pdf["day"] <= dt.date(2024, 1, 10))]
    logs = np.log(day11["price"])
    z = (math.log(200.0) - logs.mean()) / logs.std(ddof=0)
    got = scores[scores["price"] == 200.0]["z_score"].iloc[0]
    assert abs(got - z) < 1e-6 * abs(z)


def test_clusters_separate_distinct_behaviours(spark):
    # Made-up coins: four calm coins and four wild ones.
    rows = []
    rng = np.random.default_rng(5)
    start = dt.date(2024, 1, 1)
    for i in range(8):
        wild = i >= 4
        p = 100.0
        for d in range(200):
            p *= math.exp(rng.normal(0, 0.3 if wild else 0.001))
            day = start + dt.timedelta(days=d)
            rows.append((f"c{i}", p, 1.0, 1.0, dt.datetime(day.year, day.month, day.day, 1), day))
    facts = spark.createDataFrame(rows, PRICE_FACTS_SCHEMA)
    mart = catalog.marts.coin_daily_metrics(facts)
    out = {r["coin_id"]: r["cluster"] for r in
           coin_return_clusters(mart, catalog.marts.market_daily_summary(facts), k=2).collect()}
    calm = {out[f"c{i}"] for i in range(4)}
    wild = {out[f"c{i}"] for i in range(4, 8)}
    assert len(calm) == 1 and len(wild) == 1 and calm != wild


def test_rank_descending_matches_window_rank(spark):
    from pyspark.sql import Window

    from coinlake.operators.analyses import rank_descending

    # Made-up values with ties, zeros, negatives, nulls and a hot repeated value.
    vals = [5.0, 5.0, 3.0, 0.0, -0.0, -2.0, None, 1e12, 1e12 + 1, 7.0] + [4.0] * 50
    df = spark.createDataFrame([(g, f"c{i}", v) for g in ("x", "y") for i, v in enumerate(vals)],
                               "g string, c string, v double")
    got = {(r["g"], r["c"]): r["rk"] for r in rank_descending(df, ["g"], "v", "rk").collect()}
    w = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))
    want = df.select("g", "c", F.when(F.col("v").isNotNull(), F.rank().over(w)).alias("rk")).collect()
    assert got == {(r["g"], r["c"]): r["rk"] for r in want}


def test_exact_median_matches_brute_force(spark):
    from coinlake.operators.analyses import exact_median

    # Made-up groups: odd and even sizes, ties, negatives, zeros and one hot repeated value.
    rng = np.random.default_rng(11)
    rows = []
    for g in range(12):
        n = int(rng.integers(1, 40))
        vals = list(np.round(rng.normal(0, 50, n), 2)) + ([7.5] * (60 if g == 3 else 0))
        vals += [0.0] * (g % 3)
        rows += [(f"g{g}", float(v)) for v in vals]
    rows.append(("g99", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m").collect()}
    want = pd.DataFrame(rows, columns=["g", "v"]).dropna().groupby("g")["v"].median().to_dict()
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-12 * max(1.0, abs(v)), k
