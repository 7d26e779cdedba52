"""Ingest and panel jobs: clean the raw feed, quarantine bad rows, resample and split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns
from panelcast.operators import calendars, panel, spine
from panelcast.plans.oracle_sql import with_panel
from panelcast.plans.study import Study
from panelcast.runs import new_run_dir
from panelcast.sources import stores


def prepare_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily panel keyed by node and day, stored partitioned by month and read back.

    Rows whose delivery day is blank or not real are stored beside it, with the reason.
    """
    study = Study(spark, data_dir)
    stores.write_quarantine(panel.quarantine_rows(study.parsed_prices), new_run_dir(spark, "quarantine"))
    out = new_run_dir(spark, "daily_panel")
    stores.write_daily_panel(study.daily_panel, out)
    return stores.read_daily_panel(spark, out)


DAILY_PANEL_SQL = with_panel("SELECT node_id, ds, y, iso3_code, published_at, n_versions FROM panel")


def quarantine_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose delivery day is blank or not a real yyyy-MM-dd day, with the reason."""
    study = Study(spark, data_dir)
    out = new_run_dir(spark, "quarantine")
    stores.write_quarantine(panel.quarantine_rows(study.parsed_prices), out)
    return stores.read_quarantine(spark, out)


QUARANTINE_SQL = with_panel(
    """SELECT node_id, country, iso3_code, price_date, price_eur_mwhe, published_at, source_file, remark,
       CASE WHEN t = '' THEN 'blank_date' ELSE 'bad_date' END AS reason
FROM parsed
WHERE NOT (regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(t, '%Y-%m-%d') IS NOT NULL)"""
)


def prepare_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean per node with split labels, stored partitioned by split and read back."""
    study = Study(spark, data_dir)
    out = new_run_dir(spark, "monthly_panel")
    stores.write_monthly_panel(study.monthly_panel, out)
    return stores.read_monthly_panel(spark, out)


MONTHLY_PANEL_SQL = with_panel("SELECT node_id, ds, y, n_days, split FROM monthly")


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily regular history: every day from a node's first value to its last row."""
    return Study(spark, data_dir).daily_spine


DATE_SPINE_SQL = with_panel("SELECT node_id, ds, y, y_filled, is_filled FROM spine")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily regular history with missing values replaced by -1, flagged."""
    return spine.fill_constant(Study(spark, data_dir).daily_spine, -1.0)


FILL_MISSING_SQL = with_panel(
    "SELECT node_id, ds, coalesce(y, -1.0) AS y_const, is_filled FROM spine"
)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel rows labelled train, val or test."""
    study = Study(spark, data_dir)
    return panel.time_split(study.daily_panel, study.calendar)


TIME_SPLIT_SQL = with_panel(
    """SELECT node_id, ds, y, CASE WHEN ds < DATE '2025-01-01' THEN 'train'
  WHEN ds < DATE '2025-12-23' THEN 'val' ELSE 'test' END AS split FROM panel"""
)


def history_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and val actuals of both frequencies from 2024-07-01 to 2025-06-30."""
    study = Study(spark, data_dir)
    return panel.history_slice(
        study.daily_panel, study.monthly_panel, dt.date(2024, 7, 1), dt.date(2025, 6, 30), study.calendar
    )


HISTORY_SLICE_SQL = with_panel(
    """SELECT * FROM (
  SELECT 'D' AS frequency, node_id, ds, y, CASE WHEN ds < DATE '2025-01-01' THEN 'train'
    WHEN ds < DATE '2025-12-23' THEN 'val' ELSE 'test' END AS split FROM panel
  UNION ALL SELECT 'MS', node_id, ds, y, split FROM monthly)
WHERE split IN ('train', 'val') AND ds BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'"""
)


def select_market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel of the market with the most panel rows.

    The market is chosen by a Spark aggregation and applied with a semi join, so no
    value passes through the driver.
    """
    study = Study(spark, data_dir)
    nodes = study.table("price_nodes")
    counted = panel.select_markets(study.daily_panel, nodes)
    top = (
        counted.groupBy("iso3_code").count()
        .orderBy(F.desc("count"), F.asc("iso3_code"))
        .limit(1)
        .select("iso3_code")
    )
    return counted.join(F.broadcast(top), "iso3_code", "left_semi").select("node_id", "ds", "y", "iso3_code")


SELECT_MARKET_SERIES_SQL = with_panel(
    """, sel AS (SELECT p.node_id, p.ds, p.y, upper(trim(n.iso3_code)) AS iso3_code
  FROM panel p JOIN price_nodes n ON n.node_id = p.node_id),
top AS (SELECT iso3_code FROM sel GROUP BY 1 ORDER BY count(*) DESC, iso3_code LIMIT 1)
SELECT node_id, ds, y, iso3_code FROM sel WHERE iso3_code IN (SELECT iso3_code FROM top)"""
)


def market_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily series per market: the mean of its nodes' prices."""
    study = Study(spark, data_dir)
    return panel.market_daily_series(study.daily_panel, study.table("price_nodes"), study.table("markets"))


MARKET_DAILY_SERIES_SQL = with_panel(
    """SELECT n.iso3_code, m.country, p.ds, avg(p.y) AS y, CAST(count(p.y) AS INTEGER) AS n_nodes
FROM panel p JOIN price_nodes n ON n.node_id = p.node_id LEFT JOIN markets m ON m.iso3_code = n.iso3_code
GROUP BY 1, 2, 3"""
)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's holidays as distinct dates with their names joined."""
    study = Study(spark, data_dir)
    return calendars.market_holidays(study.table("holiday_dates"), study.table("markets"))


HOLIDAY_CALENDAR_SQL = """SELECT m.iso3_code, h.holiday_date, string_agg(h.holiday_name, '; ' ORDER BY h.holiday_name) AS names,
  CAST(count(*) AS INTEGER) AS n_holidays
FROM markets m JOIN holiday_dates h ON h.calendar_code = m.calendar_code GROUP BY 1, 2"""


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily regular history flagged with the node's market holidays."""
    study = Study(spark, data_dir)
    rows = study.daily_spine.select("node_id", "ds")
    return calendars.holiday_flag(rows, study.node_calendars, study.holidays)


HOLIDAY_FLAG_SQL = with_panel(
    """SELECT s.node_id, s.ds, CAST(CASE WHEN h.holiday_date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday
FROM spine s LEFT JOIN node_cal c ON c.node_id = s.node_id
LEFT JOIN hol h ON h.calendar_code = c.calendar_code AND h.holiday_date = s.ds"""
)


def holiday_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly panel with the number of holidays in each node's month."""
    study = Study(spark, data_dir)
    rows = study.monthly_panel.select("node_id", "ds", "y")
    return calendars.holiday_count(rows, study.node_calendars, study.holidays)


HOLIDAY_COUNT_SQL = with_panel(
    """SELECT p.node_id, p.ds, p.y, CAST(count(h.holiday_date) AS INTEGER) AS count_holiday
FROM monthly p LEFT JOIN node_cal c ON c.node_id = p.node_id
LEFT JOIN hol h ON h.calendar_code = c.calendar_code AND date_trunc('month', h.holiday_date) = p.ds
GROUP BY 1, 2, 3"""
)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday (Monday 0), month, quarter and year of each regular-history day."""
    rows = Study(spark, data_dir).daily_spine
    return rows.select("node_id", "ds", *calendar_columns(F.col("ds")))


CALENDAR_FEATURES_SQL = with_panel(
    """SELECT node_id, ds, CAST(isodow(ds) - 1 AS INTEGER) AS day_of_week, CAST(month(ds) AS INTEGER) AS month,
  CAST(quarter(ds) AS INTEGER) AS quarter, CAST(year(ds) AS INTEGER) AS year FROM spine"""
)
