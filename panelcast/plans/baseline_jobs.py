"""Baseline forecasting jobs: single models, horizons, refits and a rolling backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import backtest, baselines
from panelcast.operators.spine import cut_history
from panelcast.plans.oracle_sql import with_panel
from panelcast.plans.study import Study
from panelcast.settings import DAILY, MONTHLY, STUDY


def _daily_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    study = Study(spark, data_dir)
    state = baselines.history_state(cut_history(study.daily_spine, STUDY.val_cutoff), DAILY.season)
    return baselines.single_model(state, DAILY, model)


def seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's next 365 days repeat its last observed week."""
    return _daily_model(spark, data_dir, "SeasonalNaive")


def random_walk_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's last value plus its average change per day, extended 365 days."""
    return _daily_model(spark, data_dir, "RWD")


def historic_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's mean over its whole history, for 365 days."""
    return _daily_model(spark, data_dir, "HistoricAverage")


def structural_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average of the seasonal naive and drift forecasts."""
    return _daily_model(spark, data_dir, "Structural")


def ses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple exponential smoothing with weight 0.5: a flat forecast at the last level."""
    return _daily_model(spark, data_dir, "SES")


# DuckDB restatements of the daily baselines, history cut at 2024-12-31.
_BASELINE_CTES = """, hist AS (SELECT * FROM spine WHERE ds <= DATE '2024-12-31'),
st AS (SELECT node_id, count(*) AS n, max(ds) AS last_ds, arg_min(y_filled, ds) AS y_first,
  arg_max(y_filled, ds) AS y_last, avg(y_filled) AS mean FROM hist GROUP BY 1),
recent AS (SELECT node_id, y_filled, row_number() OVER (PARTITION BY node_id ORDER BY ds DESC) AS rn FROM hist),
steps AS (SELECT st.*, CAST(unnest(range(1, 366)) AS INTEGER) AS step FROM st),
sn AS (SELECT s.node_id, s.step, r.y_filled AS yhat FROM steps s LEFT JOIN recent r
  ON r.node_id = s.node_id AND s.n >= 7 AND r.rn = 7 - ((s.step - 1) % 7)),
rwd AS (SELECT node_id, step, CASE WHEN n > 1 THEN y_last + step * (y_last - y_first) / (n - 1) END AS yhat FROM steps)
"""

SEASONAL_NAIVE_SQL = with_panel(
    _BASELINE_CTES
    + "SELECT s.node_id, s.step, CAST(s.last_ds + s.step AS DATE) AS ds, sn.yhat FROM steps s JOIN sn USING (node_id, step)"
)
RANDOM_WALK_DRIFT_SQL = with_panel(
    _BASELINE_CTES
    + "SELECT s.node_id, s.step, CAST(s.last_ds + s.step AS DATE) AS ds, rwd.yhat FROM steps s JOIN rwd USING (node_id, step)"
)
HISTORIC_AVERAGE_SQL = with_panel(
    _BASELINE_CTES + "SELECT node_id, step, CAST(last_ds + step AS DATE) AS ds, mean AS yhat FROM steps"
)
STRUCTURAL_ENSEMBLE_SQL = with_panel(
    _BASELINE_CTES
    + """SELECT s.node_id, s.step, CAST(s.last_ds + s.step AS DATE) AS ds, (sn.yhat + rwd.yhat) / 2 AS yhat
FROM steps s JOIN sn USING (node_id, step) JOIN rwd USING (node_id, step)"""
)
# Simple exponential smoothing restated as the recursion itself, one row per period.
SES_SQL = with_panel(
    _BASELINE_CTES
    + """, ordered AS (SELECT node_id, y_filled, row_number() OVER (PARTITION BY node_id ORDER BY ds) AS t FROM hist),
lvl AS (
  SELECT node_id, t, y_filled AS l FROM ordered WHERE t = 1
  UNION ALL
  SELECT o.node_id, o.t, 0.5 * o.y_filled + 0.5 * lvl.l FROM lvl JOIN ordered o ON o.node_id = lvl.node_id AND o.t = lvl.t + 1
)
SELECT s.node_id, s.step, CAST(s.last_ds + s.step AS DATE) AS ds, lvl.l AS yhat
FROM steps s JOIN lvl ON lvl.node_id = s.node_id AND lvl.t = s.n""",
    recursive=True,
)


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 365 days and 12 months after each node's last history date at the 2024-12-31 cutoff."""
    study = Study(spark, data_dir)
    parts = []
    for freq, spine in ((DAILY, study.daily_spine), (MONTHLY, study.monthly_spine)):
        last = cut_history(spine, STUDY.val_cutoff).groupBy("node_id").agg(F.max("ds").alias("last_ds"))
        rows = baselines.horizon(last, freq)
        parts.append(rows.select("node_id", F.lit(freq.code).alias("frequency"),
                                 F.col("step").cast("int").alias("step"), "ds"))
    return parts[0].unionByName(parts[1])


FUTURE_DATES_SQL = with_panel(
    """, d AS (SELECT node_id, max(ds) AS last_ds FROM spine WHERE ds <= DATE '2024-12-31' GROUP BY 1),
m AS (SELECT node_id, max(ds) AS last_ds FROM mspine WHERE ds <= DATE '2024-12-31' GROUP BY 1)
SELECT node_id, 'D' AS frequency, CAST(k AS INTEGER) AS step, CAST(last_ds + CAST(k AS INTEGER) AS DATE) AS ds
FROM (SELECT node_id, last_ds, unnest(range(1, 366)) AS k FROM d)
UNION ALL
SELECT node_id, 'MS', CAST(k AS INTEGER), CAST(last_ds + k * INTERVAL 1 MONTH AS DATE)
FROM (SELECT node_id, last_ds, unnest(range(1, 13)) AS k FROM m)"""
)


def holdout_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly historic average fitted to train (split val) and refitted to train + val (split test)."""
    study = Study(spark, data_dir)
    parts = []
    for split, cutoff in (("val", dt.date(2024, 12, 31)), ("test", STUDY.monthly_val_last)):
        state = baselines.history_state(cut_history(study.monthly_spine, cutoff), MONTHLY.season)
        fc = baselines.single_model(state, MONTHLY, "HistoricAverage")
        parts.append(fc.select("node_id", F.lit(split).alias("split"), "step", "ds", "yhat"))
    return parts[0].unionByName(parts[1])


HOLDOUT_REFIT_SQL = with_panel(
    """, h AS (SELECT 'val' AS split, * FROM mspine WHERE ds < DATE '2025-01-01'
  UNION ALL SELECT 'test', * FROM mspine WHERE ds <= DATE '2025-12-01'),
st AS (SELECT node_id, split, max(ds) AS last_ds, avg(y_filled) AS mean FROM h GROUP BY 1, 2)
SELECT node_id, split, CAST(k AS INTEGER) AS step, CAST(last_ds + k * INTERVAL 1 MONTH AS DATE) AS ds, mean AS yhat
FROM (SELECT *, unnest(range(1, 13)) AS k FROM st)"""
)

BACKTEST_CUTOFFS = tuple(
    dt.date(2024, m + 1, 1) - dt.timedelta(days=1) if m < 12 else dt.date(2024, 12, 31) for m in range(1, 13)
)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal naive and historic average scored at the twelve month ends of 2024, 28 days ahead."""
    study = Study(spark, data_dir)
    return backtest.backtest_scores(study.daily_spine, study.daily_panel, BACKTEST_CUTOFFS, season=7, horizon=28)


ROLLING_BACKTEST_SQL = with_panel(
    """, cuts AS (SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) - 1 AS cutoff),
h AS (SELECT c.cutoff, s.* FROM cuts c JOIN spine s ON s.ds <= c.cutoff),
st AS (SELECT cutoff, node_id, count(*) AS n, max(ds) AS last_ds, avg(y_filled) AS mean FROM h GROUP BY 1, 2),
recent AS (SELECT cutoff, node_id, y_filled, row_number() OVER (PARTITION BY cutoff, node_id ORDER BY ds DESC) AS rn FROM h),
steps AS (SELECT st.*, unnest(range(1, 29)) AS k FROM st),
fc AS (
  SELECT s.cutoff, s.node_id, CAST(s.last_ds + CAST(s.k AS INTEGER) AS DATE) AS ds, 'SeasonalNaive' AS model, r.y_filled AS yhat
  FROM steps s LEFT JOIN recent r ON r.cutoff = s.cutoff AND r.node_id = s.node_id AND s.n >= 7 AND r.rn = 7 - ((s.k - 1) % 7)
  UNION ALL
  SELECT cutoff, node_id, CAST(last_ds + CAST(k AS INTEGER) AS DATE), 'HistoricAverage', mean FROM steps),
pairs AS (SELECT fc.*, p.y FROM fc JOIN panel p ON p.node_id = fc.node_id AND p.ds = fc.ds
  WHERE p.y IS NOT NULL AND fc.yhat IS NOT NULL)
SELECT model, cutoff, count(*) AS n_rows, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
  avg(abs(y - yhat) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
  CASE WHEN sum(abs(y)) <> 0 THEN sum(abs(y - yhat)) / sum(abs(y)) END AS wape
FROM pairs GROUP BY 1, 2"""
)
