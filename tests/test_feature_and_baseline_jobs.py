"""Feature and baseline jobs against DuckDB statements, plus worked examples by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators import baselines, features
from panelcast.plans import baseline_jobs as B
from panelcast.plans import feature_jobs as FJ
from panelcast.settings import Frequency
from tests.oracle import assert_same, duck

CASES = {
    "lag_features": (FJ.lag_features, FJ.LAG_FEATURES_SQL, ["node_id", "ds"]),
    "rolling_mean": (FJ.rolling_mean_features, FJ.ROLLING_MEAN_SQL, ["node_id", "ds"]),
    "rolling_std": (FJ.rolling_std_features, FJ.ROLLING_STD_SQL, ["node_id", "ds"]),
    "regression_features": (FJ.regression_features, FJ.REGRESSION_FEATURES_SQL, ["node_id", "ds"]),
    "history_features_daily": (FJ.history_features_daily, FJ.HISTORY_FEATURES_DAILY_SQL, ["node_id", "ds"]),
    "history_features_monthly": (FJ.history_features_monthly, FJ.HISTORY_FEATURES_MONTHLY_SQL, ["node_id", "ds"]),
    "long_lag_features": (FJ.long_lag_features, FJ.LONG_LAG_FEATURES_SQL, ["node_id", "ds"]),
    "autocorrelation": (FJ.autocorrelation, FJ.AUTOCORRELATION_SQL, ["node_id", "lag"]),
    "seasonal_naive": (B.seasonal_naive, B.SEASONAL_NAIVE_SQL, ["node_id", "step"]),
    "random_walk_drift": (B.random_walk_drift, B.RANDOM_WALK_DRIFT_SQL, ["node_id", "step"]),
    "historic_average": (B.historic_average, B.HISTORIC_AVERAGE_SQL, ["node_id", "step"]),
    "structural_ensemble": (B.structural_ensemble, B.STRUCTURAL_ENSEMBLE_SQL, ["node_id", "step"]),
    "ses": (B.ses, B.SES_SQL, ["node_id", "step"]),
    "future_dates": (B.future_dates, B.FUTURE_DATES_SQL, ["node_id", "frequency", "step"]),
    "holdout_refit": (B.holdout_refit, B.HOLDOUT_REFIT_SQL, ["node_id", "split", "step"]),
    "rolling_backtest": (B.rolling_backtest, B.ROLLING_BACKTEST_SQL, ["model", "cutoff"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    fn, sql, key = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(fn(spark, data_dir), duck(data_dir, sql), key, rtol=1e-7, atol=1e-7)


def _series(spark, values, start=dt.date(2024, 1, 1)):
    rows = [(1, start.replace(month=1 + i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "node_id long, ds date, y_filled double")


def test_worked_example_baselines(spark):
    # A made-up monthly series with season 4 and horizon 2.
    hist = _series(spark, [10, 20, 30, 40, 14, 24, 34, 45])
    freq = Frequency("MS", "month", 2, 4)
    state = baselines.history_state(hist, season=4)
    got = {
        (r.model, r.step): r.yhat
        for r in baselines.forecast(state, freq, models=("SeasonalNaive", "RWD", "HistoricAverage", "Structural", "SES")).collect()
    }
    assert got[("SeasonalNaive", 1)] == 14 and got[("SeasonalNaive", 2)] == 24
    assert got[("RWD", 1)] == pytest.approx(50) and got[("RWD", 2)] == pytest.approx(55)
    assert got[("HistoricAverage", 1)] == pytest.approx(27.125)
    assert got[("Structural", 1)] == pytest.approx(32) and got[("Structural", 2)] == pytest.approx(39.5)
    assert got[("SES", 1)] == pytest.approx(36.828125)


def test_short_series_give_null(spark):
    hist = _series(spark, [5.0])
    state = baselines.history_state(hist, season=4)
    rows = baselines.forecast(state, Frequency("MS", "month", 3, 4)).collect()
    by_model = {r.model: r.yhat for r in rows if r.step == 1}
    assert by_model["SeasonalNaive"] is None and by_model["RWD"] is None
    assert by_model["HistoricAverage"] == 5.0 and by_model["Structural"] is None


def test_rolling_features_worked_example(spark):
    hist = _series(spark, [10, 20, 30, 40, 14, 24, 34, 45])
    out = hist.select("ds", features.rolling_mean("y_filled", 3, 1), features.rolling_std("y_filled", 3, 1)).orderBy("ds")
    rows = out.collect()[:5]
    assert [r.rolling_mean_3_lag1 for r in rows] == [None, None, None, 20.0, 30.0]
    assert [r.rolling_std_3_lag1 for r in rows] == [None, None, None, 10.0, 10.0]


def test_seasonal_naive_repeats_weekly(spark, sf001):
    fc = B.seasonal_naive(spark, sf001)
    a = fc.alias("a").join(fc.alias("b"), (F.col("a.node_id") == F.col("b.node_id")) & (F.col("b.step") == F.col("a.step") + 7))
    assert a.filter(~F.col("a.yhat").eqNullSafe(F.col("b.yhat"))).count() == 0
