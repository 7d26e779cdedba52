"""Plan shape and invariance checks.

Feature, baseline and metric plans must stay in built-in expressions (no Python stage) and
must not gather a panel into one task through an unpartitioned window. Forecasts made at a
cutoff must not see values after it, and results must not depend on row order or on how the
input is partitioned.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math

import pytest
from pyspark.sql import functions as F

from panelcast.operators import baselines, features, spine
from panelcast.plans import baseline_jobs as B
from panelcast.plans import feature_jobs as FJ
from panelcast.plans.submitted_jobs import Submissions
from panelcast.settings import Frequency

PYTHON_STAGES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

PLANS = {
    "lag_features": FJ.lag_features,
    "rolling_mean": FJ.rolling_mean_features,
    "rolling_std": FJ.rolling_std_features,
    "regression_features": FJ.regression_features,
    "history_features_daily": FJ.history_features_daily,
    "history_features_monthly": FJ.history_features_monthly,
    "long_lag_features": FJ.long_lag_features,
    "autocorrelation": FJ.autocorrelation,
    "seasonal_naive": B.seasonal_naive,
    "random_walk_drift": B.random_walk_drift,
    "historic_average": B.historic_average,
    "structural_ensemble": B.structural_ensemble,
    "ses": B.ses,
    "rolling_backtest": B.rolling_backtest,
    "scores": lambda spark, data_dir: Submissions(spark, data_dir).scores,
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_stays_in_builtin_expressions_and_partitioned_windows(spark, sf001, name):
    plan = _plan(PLANS[name](spark, sf001))
    assert not [s for s in PYTHON_STAGES if s in plan], plan
    assert "SinglePartition" not in plan, plan


CUTOFF = dt.date(2024, 3, 10)
DAILY_14 = Frequency("D", "day", 14, 7)


def _panel(spark, after_scale: float = 1.0):
    # Made up for the test: two nodes over 60 days with a weekly cycle, a trend, a gap of
    # three missing days and a null price; values after CUTOFF are multiplied by ``after_scale``.
    start = dt.date(2024, 1, 20)
    rows = []
    for node, level in ((1, 50.0), (2, -5.0)):
        for i in range(60):
            ds = start + dt.timedelta(days=i)
            if node == 2 and 20 <= i < 23:
                continue
            y = level + 3.0 * (i % 7) + 0.25 * i
            if node == 1 and i == 30:
                y = None
            if y is not None and ds > CUTOFF:
                y *= after_scale
            rows.append((node, ds, y))
    return spark.createDataFrame(rows, "node_id long, ds date, y double")


def _forecasts(panel):
    history = spine.cut_history(spine.regular_history(panel, "day"), CUTOFF)
    state = baselines.history_state(history, season=7)
    return baselines.forecast(state, DAILY_14).select("node_id", "model", "step", "ds", "yhat")


def _features(panel):
    history = spine.regular_history(panel, "day")
    return history.select(
        "node_id", "ds", "y_filled",
        features.lag("y_filled", 7), features.rolling_mean("y_filled", 7, 1), features.rolling_std("y_filled", 3, 1),
    )


def _sorted(df, key):
    return [tuple(r) for r in df.orderBy(*key).collect()]


def _same(a, b) -> bool:
    """Equal rows, floats within a relative 1e-12 (sums may run in another order)."""

    def close(x, y):
        if isinstance(x, float) and isinstance(y, float):
            return math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12)
        return x == y

    return len(a) == len(b) and all(len(r) == len(q) and all(map(close, r, q)) for r, q in zip(a, b))


def test_values_after_the_cutoff_change_no_forecast(spark):
    plain = _sorted(_forecasts(_panel(spark)), ["node_id", "model", "step"])
    changed = _sorted(_forecasts(_panel(spark, after_scale=10.0)), ["node_id", "model", "step"])
    assert len(plain) == 2 * len(baselines.MODEL_NAMES) * DAILY_14.horizon
    assert _same(plain, changed)


def test_features_up_to_the_cutoff_ignore_later_values(spark):
    def upto(df):
        return _sorted(_features(df).filter(F.col("ds") <= F.lit(CUTOFF)), ["node_id", "ds"])

    assert _same(upto(_panel(spark)), upto(_panel(spark, after_scale=-3.0)))


def test_row_order_and_partition_count_do_not_matter(spark):
    panel = _panel(spark)
    one = panel.repartition(1)
    many = panel.orderBy(F.rand(7)).repartition(5)
    key = ["node_id", "model", "step"]
    assert _same(_sorted(_forecasts(one), key), _sorted(_forecasts(many), key))
    assert _same(_sorted(_features(one), ["node_id", "ds"]), _sorted(_features(many), ["node_id", "ds"]))
