"""Time-series cross-validation and holdout refits over many cutoffs.

Rather than copying each node's history once per cutoff, one ordered pass keeps running
sums and the last season of values on every row; the row at each cutoff (or the node's
last row, for nodes that stopped earlier) is then the whole state a forecast from that
cutoff needs. The work grows with the history, not with history times cutoffs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.metrics import metric_columns


def states_at_cutoffs(spine: DataFrame, cutoffs: Sequence[dt.date], season: int, value: str = "y_filled") -> DataFrame:
    """``node_id, cutoff, last_ds, n, mean, season_values`` for every node with history at each cutoff."""
    last_cut = max(cutoffs)
    hist = spine.filter(F.col("ds") <= F.lit(last_cut))
    ordered = Window.partitionBy("node_id").orderBy("ds")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = hist.select(
        "node_id",
        "ds",
        F.sum(value).over(running).alias("cum_sum"),
        F.count(F.lit(1)).over(running).alias("n"),
        F.array(*[F.lag(value, j).over(ordered) for j in range(season - 1, -1, -1)]).alias("season_values"),
        F.max("ds").over(Window.partitionBy("node_id")).alias("node_last"),
    )
    cut_array = F.array(*[F.lit(c) for c in sorted(cutoffs)])
    at_cut = rows.filter(F.col("ds").isin(list(cutoffs)) | (F.col("ds") == F.col("node_last")))
    served = F.filter(cut_array, lambda c: F.least(c, F.col("node_last")) == F.col("ds"))
    return at_cut.select(
        "node_id",
        F.explode(served).alias("cutoff"),
        F.col("ds").alias("last_ds"),
        "n",
        (F.col("cum_sum") / F.col("n")).alias("mean"),
        "season_values",
    )


def backtest_scores(
    spine: DataFrame,
    panel: DataFrame,
    cutoffs: Sequence[dt.date],
    season: int = 7,
    horizon: int = 28,
) -> DataFrame:
    """Seasonal naive and historic average scored per cutoff against the panel's actuals.

    Pairs with a missing actual or forecast are skipped; errors are pooled over nodes.
    """
    states = states_at_cutoffs(spine, cutoffs, season)
    steps = states.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    k = F.col("step")
    sn = F.when(
        F.col("n") >= season, F.element_at(F.col("season_values"), (F.pmod(k - 1, F.lit(season)) + 1).cast("int"))
    )
    fc = steps.select(
        "node_id",
        "cutoff",
        F.date_add("last_ds", k.cast("int")).alias("ds"),
        F.inline(
            F.array(
                F.struct(F.lit("SeasonalNaive").alias("model"), sn.alias("yhat")),
                F.struct(F.lit("HistoricAverage").alias("model"), F.col("mean").alias("yhat")),
            )
        ),
    )
    actual = panel.select("node_id", "ds", "y").filter(F.col("y").isNotNull())
    paired = fc.filter(F.col("yhat").isNotNull()).join(actual, ["node_id", "ds"], "inner")
    return paired.groupBy("model", "cutoff").agg(*metric_columns(F.col("y"), F.col("yhat")))
