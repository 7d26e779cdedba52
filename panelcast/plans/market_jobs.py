"""Forecasts of each market's country-level daily series, the series the study sets out to forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import baselines, panel
from panelcast.operators.spine import cut_history, regular_history
from panelcast.plans.study import Study
from panelcast.settings import DAILY, STUDY

MARKET_MODELS = baselines.MODEL_NAMES + ("SES",)


def market_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and SES forecasts of every market's daily mean price for the validation year, with actuals.

    The market series (mean of its nodes each day) is made regular like a node's history,
    then forecast 365 days past 2024-12-31; each forecast carries that day's market mean.
    """
    study = Study(spark, data_dir, keep=True)
    series = panel.market_daily_series(study.daily_panel, study.table("price_nodes"), study.table("markets"))
    keyed = series.select(F.col("iso3_code").alias("node_id"), "ds", "y")
    spine = regular_history(keyed, "day")
    state = baselines.history_state(cut_history(spine, STUDY.val_cutoff), DAILY.season)
    fc = baselines.forecast(state, DAILY, MARKET_MODELS)
    joined = fc.join(keyed, ["node_id", "ds"], "left")
    return joined.select(F.col("node_id").alias("iso3_code"), "model", "step", "ds", "yhat", "y")
