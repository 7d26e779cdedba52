"""Summary tables of each node's monthly prices: seasonal profiles, histograms and box plots.

These are the tables behind the study's charts. Exact quartiles use ``percentile``,
which holds one node's values at a time (at most one per month of history); market-wide
quartiles use ``percentile_approx``, a mergeable sketch that combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_profile(monthly: DataFrame) -> DataFrame:
    """Mean of the monthly means by month of the year, with how many were averaged."""
    return monthly.groupBy("node_id", F.month("ds").cast("int").alias("month")).agg(
        F.avg("y").alias("y"), F.count("y").cast("int").alias("n_months")
    )


def year_profile(monthly: DataFrame) -> DataFrame:
    """Mean of the monthly means by calendar year."""
    return monthly.groupBy("node_id", F.year("ds").cast("int").alias("year")).agg(
        F.avg("y").alias("y"), F.count("y").cast("int").alias("n_months")
    )


def histogram(monthly: DataFrame, bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins from each node's minimum to its maximum, empty bins included.

    Bin ``b`` covers ``[min + b w, min + (b + 1) w)``; the last bin also holds the
    maximum. A node whose values are all equal gets one bin holding them all.
    """
    node = Window.partitionBy("node_id")
    rows = monthly.select(
        "node_id", "y", F.min("y").over(node).alias("lo0"), F.max("y").over(node).alias("hi0")
    )
    width = (F.col("hi0") - F.col("lo0")) / bins
    b = F.when(F.col("hi0") == F.col("lo0"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("y") - F.col("lo0")) / width), F.lit(bins - 1))
    ).cast("int")
    counts = rows.groupBy("node_id", "lo0", "hi0", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    nodes = counts.select("node_id", "lo0", "hi0").distinct()
    grid = nodes.select(
        "node_id", "lo0", "hi0",
        F.explode(
            F.when(F.col("hi0") == F.col("lo0"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))
        ).alias("bin"),
    )
    joined = grid.join(counts.select("node_id", "bin", "n"), ["node_id", "bin"], "left")
    w = (F.col("hi0") - F.col("lo0")) / bins
    return joined.select(
        "node_id",
        "bin",
        (F.col("lo0") + F.col("bin") * w).alias("lo"),
        F.when(F.col("hi0") == F.col("lo0"), F.col("hi0")).otherwise(F.col("lo0") + (F.col("bin") + 1) * w).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def box_stats(monthly: DataFrame) -> DataFrame:
    """Interpolated quartiles, whiskers within 1.5 IQR of the box, and the outlier count."""
    node = Window.partitionBy("node_id")
    q = F.percentile("y", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(node)
    rows = monthly.select("node_id", "y", q.alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[2]
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    return rows.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(q1).alias("q1"),
        F.first(F.col("q")[1]).alias("median"),
        F.first(q3).alias("q3"),
        F.min(F.when(F.col("y") >= lo_fence, F.col("y"))).alias("whisker_lo"),
        F.max(F.when(F.col("y") <= hi_fence, F.col("y"))).alias("whisker_hi"),
        F.count(F.when((F.col("y") < lo_fence) | (F.col("y") > hi_fence), 1)).alias("n_outliers"),
    )


def approximate_quartiles(rows: DataFrame, key: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count and mean with sketch quartiles; rank error at most ``n / accuracy``."""
    q = F.percentile_approx("y", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy(key).agg(
        F.count("y").alias("n"), q.alias("q"), F.avg("y").alias("mean")
    ).select(key, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "mean")


def month_year_matrix(monthly: DataFrame, years: Sequence[int]) -> DataFrame:
    """Monthly means laid out month by year: one row per node and month, one column per year."""
    return monthly.groupBy("node_id", F.month("ds").cast("int").alias("month")).agg(
        *[F.avg(F.when(F.year("ds") == y, F.col("y"))).alias(f"y_{y}") for y in years]
    )
