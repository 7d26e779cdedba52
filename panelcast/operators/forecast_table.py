"""The long forecast table: import, actuals, complete periods, monthly roll-up and scores.

Forecasts stay long (one row per node, model, frequency, split and date) so every
family, however many models it has, flows through the same plans; wide tables are
only produced for output. Deduplication of resubmissions and scoring are hash
aggregates with map-side combine; the complete-period rule is a window over the
period key, so no model-by-model joins are needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.joins import bounded_broadcast
from panelcast.functions.metrics import metric_columns
from panelcast.operators.panel import clean_price
from panelcast.settings import STUDY

PERIOD = ["node_id", "ds", "family", "frequency", "split"]


def actuals(daily_panel: DataFrame) -> DataFrame:
    """``frequency, node_id, ds, y`` for both grains, the lookup every forecast joins to.

    Both grains come from one pass over the daily panel: each row stands for its day and
    for its month, and one aggregation averages per grain and period. A day holds one row,
    so its mean is its own value; a month's mean is the monthly panel's. Reading the panel
    once matters because it is the deduplicated price feed, the largest input; and the
    result is already partitioned by ``frequency, node_id, ds``, the join's keys.
    """
    periods = F.array(
        F.struct(F.lit("D").alias("frequency"), F.col("ds").alias("period")),
        F.struct(F.lit("MS").alias("frequency"), F.trunc("ds", "month").alias("period")),
    )
    rows = daily_panel.select("node_id", "y", F.inline(periods))
    return rows.groupBy("frequency", "node_id", F.col("period").alias("ds")).agg(F.avg("y").alias("y"))


def attach_actuals(forecasts: DataFrame, actual: DataFrame) -> DataFrame:
    """Left join the actual of each forecast's date; future dates keep a null ``y``.

    Monthly forecasts are matched on the month of their date.
    """
    key = F.when(F.col("frequency") == "MS", F.trunc("ds", "month")).otherwise(F.col("ds"))
    fc = forecasts.withColumn("_ak", key)
    act = actual.select("frequency", "node_id", F.col("ds").alias("_ak"), "y")
    return fc.join(act, ["frequency", "node_id", "_ak"], "left").drop("_ak")


def import_submissions(
    submitted: DataFrame, catalog: DataFrame, val_start: dt.date = STUDY.val_start
) -> DataFrame:
    """Normalise submitted forecasts: known models only, latest submission per key.

    Model names are trimmed and lower-cased; per node, model, frequency, issue date and
    target date the latest ``submitted_at`` wins, ties to the greater ``forecast_id``.
    NaN forecasts become null. ``split`` is val for runs issued before ``val_start``.
    """
    models = bounded_broadcast(catalog.select("model", "family"))
    norm = submitted.select(
        "node_id",
        F.lower(F.trim("model")).alias("model"),
        F.trim("frequency").alias("frequency"),
        "issued_on",
        F.col("target_date").alias("ds"),
        F.struct("submitted_at", "forecast_id", "yhat").alias("sub"),
    ).join(models, "model", "inner")
    latest = norm.groupBy("node_id", "family", "model", "frequency", "issued_on", "ds").agg(
        F.max("sub").alias("sub")
    )
    return latest.select(
        "node_id",
        "family",
        "model",
        "frequency",
        F.when(F.col("issued_on") < F.lit(val_start), "val").otherwise("test").alias("split"),
        "issued_on",
        "ds",
        clean_price(F.col("sub.yhat")).alias("yhat"),
    )


def family_sizes(catalog: DataFrame) -> DataFrame:
    """``family, family_size``: how many catalogued models a complete period needs."""
    return catalog.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))


def complete_flag(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``complete``: the period has an actual and a forecast from every model of its family."""
    w = Window.partitionBy(*PERIOD)
    with_size = rows.join(bounded_broadcast(sizes), "family", "left")
    # Distinct models: two runs of one model do not stand for two models.
    models = F.size(F.collect_set(F.when(F.col("yhat").isNotNull(), F.col("model"))).over(w))
    return with_size.withColumn(
        "complete",
        F.col("y").isNotNull() & (models == F.coalesce(F.col("family_size"), F.lit(-1))),
    ).drop("family_size")


def daily_to_monthly(daily: DataFrame) -> DataFrame:
    """Monthly means of daily forecasts and actuals per node, model and split, nulls skipped."""
    return daily.groupBy(
        "node_id", "family", "model", "split", F.trunc("ds", "month").alias("ds")
    ).agg(
        F.avg("yhat").alias("yhat"),
        F.avg("y").alias("y"),
        F.count("yhat").cast("int").alias("n_yhat"),
        F.count("y").cast("int").alias("n_y"),
    )


def scoring_rows(forecasts: DataFrame) -> DataFrame:
    """Rows to score: monthly forecasts as they are, daily ones averaged per month first.

    Daily rows keep the label ``D``. Their actual is one per node, split and month, the same
    for every model: the mean over all days that any model forecasts.
    """
    monthly = forecasts.filter(F.col("frequency") == "MS").select(
        "node_id", "family", "model", "frequency", "split", "ds", "yhat", "y"
    )
    by_day = forecasts.filter(F.col("frequency") == "D")
    month = ["node_id", "split", F.trunc("ds", "month").alias("ds")]
    days = by_day.groupBy("node_id", "split", "ds").agg(F.max("y").alias("y"))
    actual = days.groupBy(*month).agg(F.avg("y").alias("y"))
    means = by_day.groupBy(*month, "family", "model").agg(F.avg("yhat").alias("yhat"))
    daily = means.join(actual, ["node_id", "split", "ds"]).select(
        "node_id", "family", "model", F.lit("D").alias("frequency"), "split", "ds", "yhat", "y"
    )
    return monthly.unionByName(daily)


def score(forecasts: DataFrame, sizes: DataFrame, per_node: bool = False) -> DataFrame:
    """Pooled (or per-node) MAE, RMSE, MAPE and WAPE over complete periods.

    Every model, frequency and split present gets a row when pooled; with no complete
    period its ``n_rows`` is 0 and its metrics are null.
    """
    flagged = complete_flag(scoring_rows(forecasts), sizes)
    keys = (["node_id"] if per_node else []) + ["model", "family", "frequency", "split"]
    scored = flagged.groupBy(*keys).agg(*metric_columns(F.col("y"), F.col("yhat"), F.col("complete")))
    if per_node:
        scored = scored.filter(F.col("n_rows") > 0)
    return scored
