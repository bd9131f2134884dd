"""Forecast daily purchases for each top-level category."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from eventmart.functions.events import is_purchase
from eventmart.functions.times import date_of
from eventmart.models.measures import save_metrics
from eventmart.sources.files import Location
from eventmart.sources.scratch import materialize

# Daily weights decay exponentially with a 14-day half-life.
_DECAY_BASE = 2 ** (1 / 14)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted median, or 0 if all weights are zero."""
    if not weights.any():
        return 0.0
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return values[order[cumulative_weights.searchsorted(cumulative_weights[-1] / 2)]]


def _recency_weights(totals: np.ndarray) -> np.ndarray:
    """Return daily decay weights, treating runs of 7+ days without purchases as missing data."""
    t = np.arange(len(totals))
    active_days = np.flatnonzero(totals)
    gaps = np.diff(np.r_[-1, active_days, len(totals)]) - 1
    is_missing = (totals == 0) & (gaps[active_days.searchsorted(t)] >= 7)
    return _DECAY_BASE ** (t - len(totals)) * ~is_missing


def forecast_series(totals: np.ndarray, days: int) -> np.ndarray:
    """Forecast a series of daily totals from its trend and weekly seasonality.

    Estimates are recency-weighted medians over the whole log-transformed series, so they are robust
    to sale days and outages. The trend compares the same weekday at lags of 1, 2, 4, ... weeks, and
    the seasonality is shrunk toward zero to the extent that noise could explain it.
    """
    log_totals = np.log1p(totals)
    t = np.arange(len(totals))
    weights = _recency_weights(totals)
    observed_weeks = np.count_nonzero(weights) / 7
    if observed_weeks < 2:
        return np.full(days, _weighted_median(totals, weights), float)
    lags = 7 << np.arange(((len(totals) - 1) // 7).bit_length())
    slopes = [(log_totals[lag:] - log_totals[:-lag]) / lag for lag in lags]
    # Longer lags get more weight because their slopes are less sensitive to noise.
    slope_weights = [lag * np.sqrt(weights[lag:] * weights[:-lag]) for lag in lags]
    slope = _weighted_median(np.concatenate(slopes), np.concatenate(slope_weights))
    detrended = log_totals - slope * t
    centered = detrended - _weighted_median(detrended, weights)
    seasonality = np.array(
        [_weighted_median(centered[i::7], weights[i::7]) for i in range(7)]
    )
    # 1.5 * MAD estimates the standard deviation; a median has 1.6 times the variance of a mean.
    noise_std = 1.5 * _weighted_median(np.abs(centered - seasonality[t % 7]), weights)
    sample_size = (weights / weights.max()).sum() / 7
    seasonality *= seasonality.var() / (
        seasonality.var() + 1.6 * noise_std**2 / sample_size + 1e-12
    )
    level = _weighted_median(detrended - seasonality[t % 7], weights)
    future_t = len(totals) + np.arange(days)
    return np.maximum(
        np.expm1(level + slope * future_t + seasonality[future_t % 7]), 0.0
    )


def category_demand_forecast(
    detail: DataFrame, first_day: date, model_path: str, days: int = 7
) -> DataFrame:
    """Forecast `days` days starting at `first_day`, alongside actual and prior-week counts.

    A single category is too sparse to estimate trend or weekly seasonality, so both are fitted on
    shop-wide totals (one value per day of history) and the forecast is allocated to categories by
    recency-weighted share. Forecast totals are saved as JSON at `model_path`, which must not exist.
    """
    offset, count = col("offset"), col("count")
    daily_counts = materialize(
        detail.filter(is_purchase())
        .withColumn("offset", datediff(date_of(), lit(first_day.isoformat())))
        .filter(offset < days)
        .groupBy("category_l1", "offset")
        .count()
    )
    is_history = offset < 0
    totals_by_day = dict(
        daily_counts.filter(is_history).groupBy("offset").agg(F.sum(count)).collect()
    )
    totals = np.array(
        [totals_by_day.get(day, 0) for day in range(min(totals_by_day, default=0), 0)]
    )
    total_weight = (
        sum(purchases * _DECAY_BASE**day for day, purchases in totals_by_day.items())
        or 1.0
    )
    forecast_totals = forecast_series(totals, days)
    Location(detail.sparkSession, model_path).write_json(
        {"daily_totals": forecast_totals.tolist()}
    )

    def get_purchase_count(day_offset):
        return coalesce(try_element_at("near", day_offset), lit(0))

    recent_counts = map_from_entries(
        collect_list(when(offset >= -7, struct(offset, count)))
    )
    weight = F.sum(when(is_history, count * F.pow(_DECAY_BASE, offset)).otherwise(0))
    forecasts = (
        daily_counts.groupBy("category_l1")
        .agg(
            F.min(offset).alias("first_seen"),
            recent_counts.alias("near"),
            weight.alias("weight"),
        )
        .filter(col("first_seen") < 0)
        .select("*", posexplode(lit(forecast_totals.tolist())).alias("offset", "total"))
        .select(
            "category_l1",
            date_add(lit(first_day.isoformat()), offset).alias("forecast_date"),
            get_purchase_count(offset).alias("actual_cnt"),
            get_purchase_count(offset - 7).alias("last_week_cnt"),
            (col("weight") / total_weight * col("total")).alias("forecast"),
        )
    )
    error_exprs = (
        f"sum(abs({name} - actual_cnt))" for name in ("forecast", "last_week_cnt")
    )
    model_error, naive_error = forecasts.selectExpr(*error_exprs).first()
    save_metrics(
        detail.sparkSession,
        model_path,
        first_day,
        error=model_error,
        last_week_error=naive_error,
    )
    return forecasts
