"""Baseline forecasters: seasonal naive, drift, historic average, their ensemble, and SES.

Each node's history is reduced to one small state row (length, first and last value,
mean, the last season of values and the smoothed level) by one window pass and one
aggregate; the horizon is then generated from that row with ``explode``. No history is
collected: the season array holds at most ``season`` values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import step_date
from panelcast.settings import Frequency

MODEL_NAMES = ("SeasonalNaive", "RWD", "HistoricAverage", "Structural")


def history_state(history: DataFrame, season: int, alpha: float = 0.5, value: str = "y_filled") -> DataFrame:
    """One row per node: ``n, last_ds, y_first, y_last, mean, season_values, ses_level``.

    ``season_values`` are the last ``season`` values, oldest first. ``ses_level`` is the
    simple-exponential-smoothing level ``l_T`` with ``l_1 = y_1``: the weighted sum
    ``alpha (1 - alpha)^(T - t) y_t`` for ``t >= 2`` plus ``(1 - alpha)^(T - 1) y_1``.
    """
    newest_first = Window.partitionBy("node_id").orderBy(F.desc("ds"))
    whole = Window.partitionBy("node_id")
    ranked = history.select(
        "node_id",
        "ds",
        F.col(value).alias("v"),
        F.row_number().over(newest_first).alias("rn"),
        F.count(F.lit(1)).over(whole).alias("n"),
    )
    rn, n, v = F.col("rn"), F.col("n"), F.col("v")
    weight = F.when(rn == n, F.pow(F.lit(1.0 - alpha), n - 1)).otherwise(
        F.lit(alpha) * F.pow(F.lit(1.0 - alpha), rn - 1)
    )
    state = ranked.groupBy("node_id").agg(
        F.max("n").alias("n"),
        F.max("ds").alias("last_ds"),
        F.max(F.when(rn == n, v)).alias("y_first"),
        F.max(F.when(rn == 1, v)).alias("y_last"),
        F.avg(v).alias("mean"),
        F.collect_list(F.when(rn <= season, F.struct(rn.alias("rn"), v.alias("v")))).alias("_recent"),
        F.sum(v * weight).alias("ses_level"),
    )
    oldest_first = F.transform(F.reverse(F.array_sort("_recent")), lambda s: s["v"])
    return state.withColumn("season_values", oldest_first).drop("_recent")


def seasonal_naive(step: Column, season: int) -> Column:
    """The value one whole number of seasons back: ``y[T - m + 1 + ((k - 1) mod m)]``."""
    values = F.col("season_values")
    return F.when(
        F.size(values) >= season, F.element_at(values, (F.pmod(step - 1, F.lit(season)) + 1).cast("int"))
    )


def drift(step: Column) -> Column:
    """Last value plus ``k`` times the mean change per period: ``y_T + k (y_T - y_1)/(T - 1)``."""
    slope = F.try_divide(F.col("y_last") - F.col("y_first"), (F.col("n") - 1).cast("double"))
    return F.when(F.col("n") > 1, F.col("y_last") + step * slope)


def model_columns(step: Column, season: int) -> dict[str, Column]:
    sn = seasonal_naive(step, season)
    rwd = drift(step)
    return {
        "SeasonalNaive": sn,
        "RWD": rwd,
        "HistoricAverage": F.col("mean"),
        "Structural": (sn + rwd) / 2,
        "SES": F.col("ses_level"),
    }


def horizon(state: DataFrame, freq: Frequency, steps: int | None = None) -> DataFrame:
    """``state`` with one row per step ``1..h`` and the step's date after ``last_ds``."""
    h = freq.horizon if steps is None else steps
    exploded = state.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(h))))
    return exploded.withColumn("ds", step_date(F.col("last_ds"), F.col("step"), freq.unit))


def forecast(state: DataFrame, freq: Frequency, models=MODEL_NAMES, season: int | None = None) -> DataFrame:
    """Long forecasts ``node_id, model, step, ds, yhat`` for the chosen baseline models."""
    m = freq.season if season is None else season
    rows = horizon(state, freq)
    cols = model_columns(F.col("step"), m)
    stacked = F.inline(
        F.array(*[F.struct(F.lit(name).alias("model"), cols[name].cast("double").alias("yhat")) for name in models])
    )
    return rows.select("node_id", F.col("step").cast("int").alias("step"), "ds", stacked).select(
        "node_id", "model", "step", "ds", "yhat"
    )


def single_model(state: DataFrame, freq: Frequency, model: str) -> DataFrame:
    """``node_id, step, ds, yhat`` of one baseline model."""
    rows = horizon(state, freq)
    yhat = model_columns(F.col("step"), freq.season)[model].cast("double")
    return rows.select("node_id", F.col("step").cast("int").alias("step"), "ds", yhat.alias("yhat"))
