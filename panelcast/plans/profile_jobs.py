"""Chart tables over each node's monthly prices from 2015-01 to 2025-12."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import panel, profiles
from panelcast.plans.oracle_sql import with_panel
from panelcast.plans.study import Study

PROFILE_START = dt.date(2015, 1, 1)
PROFILE_END = dt.date(2025, 12, 1)
PROFILE_YEARS = tuple(range(2015, 2026))


def _monthly_values(study: Study) -> DataFrame:
    sliced = study.monthly_panel.filter(F.col("ds").between(F.lit(PROFILE_START), F.lit(PROFILE_END)))
    return sliced.filter(F.col("y").isNotNull()).select("node_id", "ds", "y")


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's average price by month of the year."""
    return profiles.month_profile(_monthly_values(Study(spark, data_dir)))


def year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's average price by calendar year."""
    return profiles.year_profile(_monthly_values(Study(spark, data_dir)))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's monthly prices counted in 50 equal-width bins."""
    return profiles.histogram(_monthly_values(Study(spark, data_dir)), 50)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's quartiles, whiskers and outlier count of monthly prices."""
    return profiles.box_stats(_monthly_values(Study(spark, data_dir)))


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of daily prices per market over the whole history."""
    study = Study(spark, data_dir)
    rows = panel.select_markets(study.daily_panel, study.table("price_nodes")).filter(F.col("y").isNotNull())
    return profiles.approximate_quartiles(rows, "iso3_code")


def month_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's monthly mean prices as a month by year matrix."""
    return profiles.month_year_matrix(_monthly_values(Study(spark, data_dir)), PROFILE_YEARS)


_VALUES = """, v AS (SELECT node_id, ds, y FROM monthly
  WHERE ds BETWEEN DATE '2015-01-01' AND DATE '2025-12-01' AND y IS NOT NULL)
"""

MONTH_PROFILE_SQL = with_panel(
    _VALUES + "SELECT node_id, CAST(month(ds) AS INTEGER) AS month, avg(y) AS y, CAST(count(*) AS INTEGER) AS n_months FROM v GROUP BY 1, 2"
)
YEAR_PROFILE_SQL = with_panel(
    _VALUES + "SELECT node_id, CAST(year(ds) AS INTEGER) AS year, avg(y) AS y, CAST(count(*) AS INTEGER) AS n_months FROM v GROUP BY 1, 2"
)
HISTOGRAM_SQL = with_panel(
    _VALUES
    + """, b AS (SELECT node_id, min(y) AS lo0, max(y) AS hi0, count(*) AS cnt FROM v GROUP BY 1),
c AS (SELECT v.node_id, CASE WHEN b.hi0 = b.lo0 THEN 0
    ELSE least(CAST(floor((v.y - b.lo0) / ((b.hi0 - b.lo0) / 50)) AS INTEGER), 49) END AS bin, count(*) AS n
  FROM v JOIN b USING (node_id) GROUP BY 1, 2),
g AS (SELECT node_id, lo0, hi0, CAST(unnest(CASE WHEN hi0 = lo0 THEN [0] ELSE range(0, 50) END) AS INTEGER) AS bin FROM b)
SELECT g.node_id, g.bin, g.lo0 + g.bin * ((g.hi0 - g.lo0) / 50) AS lo,
  CASE WHEN g.hi0 = g.lo0 THEN g.hi0 ELSE g.lo0 + (g.bin + 1) * ((g.hi0 - g.lo0) / 50) END AS hi,
  coalesce(c.n, 0) AS n
FROM g LEFT JOIN c USING (node_id, bin)"""
)
BOX_STATS_SQL = with_panel(
    _VALUES
    + """, q AS (SELECT node_id, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
  quantile_cont(y, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.node_id, q.n, q.q1, q.median, q.q3,
  min(v.y) FILTER (WHERE v.y >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
  max(v.y) FILTER (WHERE v.y <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
  count(*) FILTER (WHERE v.y < q.q1 - 1.5 * (q.q3 - q.q1) OR v.y > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v USING (node_id) GROUP BY q.node_id, q.n, q.q1, q.median, q.q3"""
)
MONTH_YEAR_PIVOT_SQL = with_panel(
    _VALUES
    + "SELECT node_id, CAST(month(ds) AS INTEGER) AS month, "
    + ", ".join(f"avg(y) FILTER (WHERE year(ds) = {y}) AS y_{y}" for y in PROFILE_YEARS)
    + " FROM v GROUP BY 1, 2"
)
