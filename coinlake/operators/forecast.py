"""Next-day volume forecast per coin.

Each coin's daily average volume is modelled in log space by simple exponential smoothing. The
smoothing weight is fitted per coin on its own history, choosing from a grid the weight with
the smallest median one-step-ahead absolute log error; a weight of 1 is the "repeat the last
value" forecast, so the fit only moves away from it when the history says that helps.

Spark groups the daily mart by coin and runs the fit per coin with ``applyInPandas``. A coin's
group holds one row per loaded day, so its size is bounded by the calendar, not by the number
of captures.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)

FORECAST_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("predicted_avg_volume", T.DoubleType()),
])


def smooth_forecast(log_values: np.ndarray, alphas=ALPHAS) -> float:
    """Fit the smoothing weight on one-step errors and return the next log value."""
    best_alpha, best_err = 1.0, np.inf
    for a in alphas:
        level = log_values[0]
        errors = []
        for x in log_values[1:]:
            errors.append(abs(x - level))
            level = a * x + (1 - a) * level
        err = float(np.median(errors)) if errors else np.inf
        if err < best_err - 1e-12:
            best_alpha, best_err = a, err
    level = log_values[0]
    for x in log_values[1:]:
        level = best_alpha * x + (1 - best_alpha) * level
    return float(level)


def _forecast_coin(pdf: pd.DataFrame, min_days: int) -> pd.DataFrame:
    pdf = pdf.sort_values("snapshot_date")
    known = pdf[pdf["avg_volume"].notna()]
    if len(known) < min_days:
        return pd.DataFrame(columns=["coin_id", "forecast_date", "predicted_avg_volume"])
    positive = known[known["avg_volume"] > 0]["avg_volume"].to_numpy(dtype=float)
    predicted = float(np.exp(smooth_forecast(np.log(positive)))) if len(positive) else 1.0
    last_day = pd.Timestamp(pdf["snapshot_date"].max())
    return pd.DataFrame({"coin_id": [pdf["coin_id"].iloc[0]],
                         "forecast_date": [(last_day + pd.Timedelta(days=1)).date()],
                         "predicted_avg_volume": [predicted]})


def next_day_volume_forecast(coin_mart: DataFrame, min_days: int = 14) -> DataFrame:
    """One row per coin with at least ``min_days`` loaded days of volume: the forecast of its
    average volume for the calendar day after its last loaded day."""
    series = coin_mart.select("coin_id", "snapshot_date", "avg_volume")
    return (series.groupBy("coin_id")
            .applyInPandas(lambda pdf: _forecast_coin(pdf, min_days), FORECAST_SCHEMA))


def naive_forecast(coin_mart: DataFrame) -> DataFrame:
    """The baseline: each coin's last known average volume."""
    known = coin_mart.where(F.col("avg_volume").isNotNull())
    return (known.groupBy("coin_id")
            .agg(F.max_by("avg_volume", "snapshot_date").alias("predicted_avg_volume")))
