"""Ranking models by their scores and attaching the winners' forecasts.

Score tables have one row per model, frequency and split, so they are bounded by the
model catalog, not by the data; ordering them in a single partition is cheap. The
forecasts the winners select are joined with the small winner table broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["mae", "rmse", "mape", "wape"]


def leaderboard_order(metric: str = "wape") -> list[Column]:
    """Best first: the metric ascending with nulls last, then family, model and frequency."""
    return [F.asc_nulls_last(metric), F.asc("family"), F.asc("model"), F.asc("frequency")]


def leaderboard(scores: DataFrame, split: str = "val", metric: str = "wape") -> DataFrame:
    """Validation scores of every family and frequency with a unique ``position`` from 1."""
    rows = scores.filter(F.col("split") == split)
    w = Window.orderBy(*leaderboard_order(metric))
    return rows.select(
        F.row_number().over(w).cast("int").alias("position"),
        "model", "family", "frequency", *METRICS,
    )


def family_leaderboard(scores: DataFrame, split: str = "val") -> DataFrame:
    """Within each family, daily and monthly variants ranked together by MAPE."""
    rows = scores.filter(F.col("split") == split)
    w = Window.partitionBy("family").orderBy(F.asc_nulls_last("mape"), F.asc("model"), F.asc("frequency"))
    return rows.select(
        "family", F.row_number().over(w).cast("int").alias("rank"), "model", "frequency", *METRICS
    )


def top_n(board: DataFrame, n: int = 3, frequencies: Sequence[str] = ("D",)) -> DataFrame:
    """The first ``n`` leaderboard rows of the listed frequencies; ``n = -1`` keeps all. Ranks from 0."""
    rows = board.filter(F.col("frequency").isin(list(frequencies)))
    ranked = rows.withColumn("rank", (F.row_number().over(Window.orderBy("position")) - 1).cast("int"))
    if n >= 0:
        ranked = ranked.filter(F.col("rank") < n)
    return ranked.select("rank", "model", "family", "frequency", *METRICS)


def top_n_per_family(board: DataFrame, n: int = 2, frequencies: Sequence[str] = ("D", "MS")) -> DataFrame:
    """The first ``min(n, c)`` rows of each family, ``c`` the smallest family's row count."""
    rows = board.filter(F.col("frequency").isin(list(frequencies)))
    fam = Window.partitionBy("family")
    counted = rows.select(
        "*",
        F.row_number().over(fam.orderBy("position")).alias("_in_family"),
        F.count(F.lit(1)).over(fam).alias("_family_rows"),
    )
    smallest = counted.select(F.min("_family_rows").over(Window.partitionBy()).alias("_c"), "*")
    kept = smallest.filter(F.col("_in_family") <= F.least(F.lit(n), F.col("_c")))
    return kept.select(
        (F.row_number().over(Window.orderBy("position")) - 1).cast("int").alias("rank"),
        "model", "family", "frequency", *METRICS,
    )


def winner_forecasts(selected: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every forecast of each selected model at its own frequency, with its rank and metrics."""
    return F.broadcast(selected).join(forecasts, ["model", "family", "frequency"], "inner").select(
        "rank", "model", "family", "frequency", "node_id", "split", "ds", "yhat", "y", *METRICS
    )


def node_champions(node_scores: DataFrame, leader: DataFrame) -> DataFrame:
    """Each node's model of lowest validation WAPE, and what the overall leader (one row) scores there.

    A null WAPE ranks last; ties go to the first family, model and frequency.
    """
    val = node_scores.filter("split = 'val'").join(
        F.broadcast(leader.select("model", "family", "frequency", F.lit(True).alias("_leads"))),
        ["model", "family", "frequency"], "left",
    )
    order = F.struct(F.col("wape").isNull(), "wape", "family", "model", "frequency")
    return val.groupBy("node_id").agg(
        F.min(order).alias("best"), F.max(F.when(F.col("_leads"), F.col("wape"))).alias("leader_wape")
    ).select("node_id", "best.family", "best.model", "best.frequency", "best.wape", "leader_wape")


def wide_table(forecasts: DataFrame, models: Sequence[str], key_family: str = "base") -> DataFrame:
    """One column per model, keyed by the node, split and date where a ``key_family`` model has a row.

    A single aggregate with one conditional column per model lays the table out; the
    actual is attached once per key and never used to join.
    """
    agg = forecasts.groupBy("node_id", "split", "ds").agg(
        F.max("y").alias("y"),
        F.max((F.col("family") == key_family).cast("int")).alias("_keyed"),
        *[F.max(F.when(F.col("model") == m, F.col("yhat"))).alias(m) for m in models],
    )
    return agg.filter(F.col("_keyed") == 1).select("node_id", "split", "ds", "y", *models)
