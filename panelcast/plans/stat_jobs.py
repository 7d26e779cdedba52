"""Exponential smoothing jobs on the daily regular history cut at 2024-12-31."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import smoothing
from panelcast.operators.spine import cut_history
from panelcast.plans.study import Study
from panelcast.settings import DAILY, STUDY


def _daily(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    study = Study(spark, data_dir)
    hist = cut_history(study.daily_spine, STUDY.val_cutoff)
    return smoothing.smoothing_forecasts(hist, DAILY, (model,))


def holt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive level and trend smoothing fitted per node, 365 days ahead."""
    return _daily(spark, data_dir, "Holt").select("node_id", "step", "ds", "yhat")


def holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive level, trend and weekly season fitted per node, 365 days ahead."""
    return _daily(spark, data_dir, "HoltWinters").select("node_id", "step", "ds", "yhat")


def auto_ets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's trend and season form chosen by AICc, with the chosen form and its forecast."""
    return _daily(spark, data_dir, "AutoETS").select("node_id", "form", "step", "ds", "yhat")
