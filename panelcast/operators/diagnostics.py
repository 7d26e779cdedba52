"""Residuals, their spread, prediction bands and chart tables for chosen forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.forecast_table import daily_to_monthly
from panelcast.settings import Z_95


def residuals(forecasts: DataFrame, split: str = "val") -> DataFrame:
    """Matched forecast and actual pairs of one split, with ``residual = yhat - y``."""
    rows = forecasts.filter(
        (F.col("split") == split) & F.col("y").isNotNull() & F.col("yhat").isNotNull()
    )
    return rows.select(
        "node_id", "model", "frequency", "ds", "yhat", "y", (F.col("yhat") - F.col("y")).alias("residual")
    )


def residual_stats(res: DataFrame) -> DataFrame:
    """Per node, model and frequency: count, sample standard deviation and last matched date."""
    return res.groupBy("node_id", "model", "frequency").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("residual").alias("sd"),
        F.max("ds").alias("last_ds"),
    )


def prediction_band(forecasts: DataFrame, stats: DataFrame, z: float = Z_95, keep: Sequence[str] = ()) -> DataFrame:
    """Heuristic band ``z * sd * (1 + d / max(1, n/4))^0.25``, ``d`` days past the last matched date.

    Without a positive spread or a forecast the band is null. It carries no coverage
    guarantee. Columns named in ``keep`` stay.
    """
    joined = forecasts.join(stats, ["node_id", "model", "frequency"], "left")
    d = F.greatest(F.lit(0), F.datediff("ds", "last_ds"))
    widen = F.pow(F.lit(1.0) + d / F.greatest(F.lit(1.0), F.col("n") / 4.0), 0.25)
    ok = (F.col("sd") > 0) & F.col("yhat").isNotNull()
    margin = F.when(ok, F.lit(z) * F.col("sd") * widen)
    return joined.select(
        "node_id", "model", "frequency", "split", "ds", "yhat",
        margin.alias("margin"),
        (F.col("yhat") - margin).alias("lo"),
        (F.col("yhat") + margin).alias("hi"),
        *keep,
    )


def band_coverage(res: DataFrame, start: dt.date) -> DataFrame:
    """How often prices from ``start`` on lie in the bands that earlier residuals give, per model, frequency and month.

    Rows of nodes and models without a band (no earlier residuals, or no spread among them) are not tested.
    """
    earlier = residual_stats(res.filter(F.col("ds") < F.lit(start)))
    later = res.filter(F.col("ds") >= F.lit(start)).withColumn("split", F.lit("val"))
    tested = prediction_band(later, earlier, keep=("y",)).filter("margin is not null")
    inside = F.col("y").between(F.col("lo"), F.col("hi"))
    return tested.groupBy("model", "frequency", F.trunc("ds", "month").alias("ds")).agg(
        F.count("margin").alias("n_tested"), F.count_if(inside).alias("n_inside"),
        F.avg(inside.cast("int")).alias("coverage"), F.avg(F.col("hi") - F.col("lo")).alias("mean_width"),
    )


def plot_bounds(pairs: DataFrame) -> DataFrame:
    """Add ``lo_bound`` (0.9 x the node's smallest y or yhat) and ``hi_bound`` (1.05 x its largest)."""
    node = Window.partitionBy("node_id")
    return pairs.select(
        "node_id", "ds", "y", "yhat",
        (F.lit(0.9) * F.min(F.least("y", "yhat")).over(node)).alias("lo_bound"),
        (F.lit(1.05) * F.max(F.greatest("y", "yhat")).over(node)).alias("hi_bound"),
    )


def overlay(
    monthly_panel: DataFrame,
    forecasts: DataFrame,
    selected: DataFrame,
    start: dt.date,
    end: dt.date,
    split: str = "val",
) -> DataFrame:
    """Actuals and selected models' forecasts on one monthly timeline, ``start <= ds < end``."""
    in_period = (F.col("ds") >= F.lit(start)) & (F.col("ds") < F.lit(end))
    actual = monthly_panel.filter(in_period & F.col("y").isNotNull()).select(
        "node_id", F.lit("actual").alias("series"), "ds", F.col("y").alias("value")
    )
    chosen = forecasts.join(F.broadcast(selected.select("model", "frequency")), ["model", "frequency"], "left_semi")
    chosen = chosen.filter((F.col("split") == split) & in_period)
    daily = daily_to_monthly(chosen.filter(F.col("frequency") == "D")).select(
        "node_id", F.col("model").alias("series"), "ds", F.col("yhat").alias("value")
    )
    monthly = chosen.filter(F.col("frequency") == "MS").select(
        "node_id", F.col("model").alias("series"), "ds", F.col("yhat").alias("value")
    )
    both = actual.unionByName(daily).unionByName(monthly).filter(F.col("value").isNotNull())
    return both.withColumn("first_ds", F.min("ds").over(Window.partitionBy("node_id", "series")))


def low_periods(forecasts: DataFrame, quantile: float = 0.25) -> DataFrame:
    """Maximal runs of days whose forecast lies strictly below the node's own ``quantile``.

    ``forecasts`` has node_id, ds, issued_on, model and a yhat that is not null; the latest issue of a day
    counts. ``end_ds`` is the day after a run, and ``saving`` how far its mean lies below the node's.
    """
    latest = forecasts.groupBy("node_id", "ds").agg(F.max_by(F.struct("model", "yhat"), "issued_on").alias("f"))
    days = latest.select("node_id", "ds", "f.*")
    levels = days.groupBy("node_id").agg(F.percentile("yhat", quantile).alias("_low"), F.avg("yhat").alias("_mean"))
    low = days.join(levels, "node_id").filter("yhat < _low")
    # Days in a row stay the same distance from their number.
    run = F.date_sub("ds", F.row_number().over(Window.partitionBy("node_id").orderBy("ds")))
    return low.withColumn("_run", run).groupBy("node_id", "_run").agg(
        F.min("ds").alias("start_ds"), F.date_add(F.max("ds"), 1).alias("end_ds"), F.count("ds").cast("int").alias("n_days"),
        F.first("model").alias("model"), F.avg("yhat").alias("yhat"), (F.first("_mean") - F.avg("yhat")).alias("saving"),
    ).drop("_run")
