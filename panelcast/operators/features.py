"""Lag, rolling and autocorrelation features over regular histories.

All features of one table share a single window specification (``node_id`` ordered by
``ds``) in one ``select``, so Spark plans one shuffle and one sort for all of them. The
regular history is already partitioned by ``node_id``, so that shuffle is usually
reused rather than repeated. Lags count rows, which equal periods on a regular history.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_node():
    return Window.partitionBy("node_id").orderBy("ds")


def lag(value: str, rows: int) -> Column:
    """The value ``rows`` rows earlier in the same node; null when there is none."""
    return F.lag(value, rows).over(by_node()).alias(f"lag_{rows}")


def rolling_mean(value: str, n: int, back: int) -> Column:
    """Mean of the ``n`` values ending ``back`` rows before the current one; null unless all exist."""
    frame = by_node().rowsBetween(-(back + n - 1), -back)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame)).alias(
        f"rolling_mean_{n}_lag{back}"
    )


def rolling_std(value: str, n: int, back: int) -> Column:
    """Sample standard deviation over the same frame as ``rolling_mean``; null unless full."""
    frame = by_node().rowsBetween(-(back + n - 1), -back)
    return F.when(F.count(value).over(frame) == n, F.stddev_samp(value).over(frame)).alias(
        f"rolling_std_{n}_lag{back}"
    )


def zero_if_null(c: Column, name: str) -> Column:
    return F.coalesce(c, F.lit(0.0)).alias(name)


def autocorrelation(spine: DataFrame, lags: Iterable[int], value: str = "y_filled") -> DataFrame:
    """``node_id, lag, acf, n_pairs``: lagged products of deviations from the node mean.

    The denominator is the sum of squared deviations over all rows; a constant node has
    a zero denominator and a null ``acf``. The mean of a constant node is its value
    exactly, so rounding cannot turn a flat series into noise.
    """
    lags = list(lags)
    whole = Window.partitionBy("node_id")
    mean = F.when(F.min(value).over(whole) == F.max(value).over(whole), F.min(value).over(whole)).otherwise(
        F.avg(value).over(whole)
    )
    dev = spine.select("node_id", "ds", (F.col(value) - mean).alias("d"))
    lagged = dev.select(
        "node_id", "d", *[F.lag("d", L).over(by_node()).alias(f"d_{L}") for L in lags]
    )
    sums = lagged.groupBy("node_id").agg(
        F.sum(F.col("d") * F.col("d")).alias("ss"),
        *[F.sum(F.col("d") * F.col(f"d_{L}")).alias(f"p_{L}") for L in lags],
        *[F.count(f"d_{L}").alias(f"n_{L}") for L in lags],
    )
    per_lag = F.inline(
        F.array(
            *[
                F.struct(F.lit(L).alias("lag"), F.col(f"p_{L}").alias("p"), F.col(f"n_{L}").alias("n_pairs"))
                for L in lags
            ]
        )
    )
    return sums.select("node_id", "ss", per_lag).select(
        "node_id",
        "lag",
        F.when((F.col("ss") != 0) & (F.col("n_pairs") > 0), F.col("p") / F.col("ss")).alias("acf"),
        "n_pairs",
    )
