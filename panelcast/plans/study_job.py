"""The whole study in one restartable job: forecast, score, rank, band and export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import diagnostics, forecast_table, selection
from panelcast.plans import family_jobs
from panelcast.plans.study import Study
from panelcast.runs import new_run_dir
from panelcast.sources import stores


def run_study(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run every family, score and rank them, and write bands and the winner's exports to ``out_dir``.

    Returns the validation leaderboard. Family forecasts are committed stages, so after
    a stop a rerun recomputes only what was never committed.
    """
    study = Study(spark, data_dir, keep=True)
    # Scores, bands and exports all read the forecasts with their actuals, so these are joined once.
    joined = family_jobs.family_forecasts(study, *family_jobs.FAMILIES)
    joined.write.parquet(f"{out_dir}/forecasts")
    forecasts = spark.read.schema(joined.schema).parquet(f"{out_dir}/forecasts")
    sizes = forecasts.groupBy("family").agg(F.countDistinct("model").alias("family_size"))
    scores = forecast_table.score(forecasts, sizes)
    stores.write_metrics(scores, f"{out_dir}/metrics")
    scores = stores.read_metrics(spark, f"{out_dir}/metrics")
    board = selection.leaderboard(scores)
    stats = diagnostics.residual_stats(diagnostics.residuals(forecasts))
    diagnostics.prediction_band(forecasts, stats).write.parquet(f"{out_dir}/bands")
    winner = selection.top_n(board, n=1, frequencies=("D",)).select("model", "family", "frequency")
    chosen = forecasts.join(F.broadcast(winner), ["model", "family", "frequency"], "left_semi").filter(
        F.col("split") == "test"
    )
    january = chosen.filter(F.col("ds").between(F.lit(dt.date(2026, 1, 1)), F.lit(dt.date(2026, 1, 31))))
    stores.write_csv(january.select("node_id", "ds", "model", "yhat"), f"{out_dir}/export_period")
    monthly = chosen.filter(F.year("ds") == 2026).groupBy("node_id", F.trunc("ds", "month").alias("ds"), "model").agg(
        F.avg("yhat").alias("yhat"), F.count("yhat").cast("int").alias("n_days")
    )
    stores.write_csv(monthly, f"{out_dir}/export_monthly")
    return board


def forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study end to end on ``data_dir``; returns the validation leaderboard of all families."""
    return run_study(spark, data_dir, new_run_dir(spark, "study"))
