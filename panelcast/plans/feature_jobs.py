"""Feature tables over the regular histories: lags, rolling statistics, calendars, holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns, day_of_week
from panelcast.operators import calendars
from panelcast.operators.features import autocorrelation as acf_table
from panelcast.operators.features import lag, rolling_mean, rolling_std, zero_if_null
from panelcast.plans.oracle_sql import with_panel
from panelcast.plans.study import Study
from panelcast.settings import DAILY, STUDY, Frequency

DAILY_LAGS = (1, 2, 3, 7, 14, 28)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values 1, 2, 3, 7, 14 and 28 rows earlier in each node's daily regular history."""
    spine = Study(spark, data_dir).daily_spine
    return spine.select("node_id", "ds", *[lag("y_filled", L) for L in DAILY_LAGS])


LAG_FEATURES_SQL = with_panel(
    "SELECT node_id, ds, "
    + ", ".join(f"lag(y_filled, {L}) OVER (PARTITION BY node_id ORDER BY ds) AS lag_{L}" for L in DAILY_LAGS)
    + " FROM spine"
)


def _sql_mean(n: int, back: int) -> str:
    frame = f"PARTITION BY node_id ORDER BY ds ROWS BETWEEN {back + n - 1} PRECEDING AND {back} PRECEDING"
    return (
        f"CASE WHEN count(y_filled) OVER ({frame}) = {n} THEN avg(y_filled) OVER ({frame}) END"
        f" AS rolling_mean_{n}_lag{back}"
    )


def _sql_std(n: int, back: int) -> str:
    frame = f"PARTITION BY node_id ORDER BY ds ROWS BETWEEN {back + n - 1} PRECEDING AND {back} PRECEDING"
    return (
        f"CASE WHEN count(y_filled) OVER ({frame}) = {n} THEN stddev_samp(y_filled) OVER ({frame}) END"
        f" AS rolling_std_{n}_lag{back}"
    )


def rolling_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing means (n=3 ending 1 back, n=3 ending 7 back, n=14 ending 28 back), null unless full."""
    spine = Study(spark, data_dir).daily_spine
    return spine.select("node_id", "ds", rolling_mean("y_filled", 3, 1), rolling_mean("y_filled", 3, 7),
                        rolling_mean("y_filled", 14, 28))


ROLLING_MEAN_SQL = with_panel(
    f"SELECT node_id, ds, {_sql_mean(3, 1)}, {_sql_mean(3, 7)}, {_sql_mean(14, 28)} FROM spine"
)


def rolling_std_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of the three values ending one row back."""
    spine = Study(spark, data_dir).daily_spine
    return spine.select("node_id", "ds", rolling_std("y_filled", 3, 1))


ROLLING_STD_SQL = with_panel(f"SELECT node_id, ds, {_sql_std(3, 1)} FROM spine")


def regression_rows(study: Study, cutoff=STUDY.val_cutoff, freq: Frequency = DAILY) -> DataFrame:
    """Complete feature rows for the lag regression models, history up to ``cutoff``.

    The monthly grain keeps the daily settings (lags of 1, 7 and 28 periods), with the
    weekday of the month's first day, and the month's holiday count in ``is_holiday``.
    """
    spine = study.daily_spine if freq.code == "D" else study.monthly_spine
    hist = spine.filter(F.col("ds") <= F.lit(cutoff))
    feats = hist.select(
        "node_id",
        "ds",
        F.col("y_filled").alias("y"),
        lag("y_filled", 1),
        lag("y_filled", 7),
        lag("y_filled", 28),
        rolling_std("y_filled", 3, 1),
        rolling_mean("y_filled", 3, 7),
        rolling_mean("y_filled", 14, 28),
        *calendar_columns(F.col("ds"))[:3],
    )
    return holiday_feature(study, feats, freq).dropna()


def holiday_feature(study: Study, rows: DataFrame, freq: Frequency) -> DataFrame:
    """``is_holiday``: the day's flag for daily rows, the month's holiday count for monthly rows."""
    if freq.code == "D":
        return calendars.holiday_flag(rows, study.node_calendars, study.holidays)
    counted = calendars.holiday_count(rows, study.node_calendars, study.holidays)
    return counted.withColumnRenamed("count_holiday", "is_holiday")


REGRESSION_COLUMNS = (
    "lag_1", "lag_7", "lag_28", "rolling_std_3_lag1", "rolling_mean_3_lag7", "rolling_mean_14_lag28",
    "day_of_week", "month", "quarter", "is_holiday",
)


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lag-regression training rows to 2024-12-31; rows with incomplete history dropped."""
    return regression_rows(Study(spark, data_dir))


REGRESSION_FEATURES_SQL = with_panel(
    f""", h AS (SELECT * FROM spine WHERE ds <= DATE '2024-12-31'),
f AS (SELECT node_id, ds, y_filled AS y,
  lag(y_filled, 1) OVER (PARTITION BY node_id ORDER BY ds) AS lag_1,
  lag(y_filled, 7) OVER (PARTITION BY node_id ORDER BY ds) AS lag_7,
  lag(y_filled, 28) OVER (PARTITION BY node_id ORDER BY ds) AS lag_28,
  {_sql_std(3, 1)}, {_sql_mean(3, 7)}, {_sql_mean(14, 28)},
  CAST(isodow(ds) - 1 AS INTEGER) AS day_of_week, CAST(month(ds) AS INTEGER) AS month,
  CAST(quarter(ds) AS INTEGER) AS quarter FROM h)
SELECT f.*, CAST(CASE WHEN hd.holiday_date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday
FROM f LEFT JOIN node_cal c ON c.node_id = f.node_id
LEFT JOIN hol hd ON hd.calendar_code = c.calendar_code AND hd.holiday_date = f.ds
WHERE lag_28 IS NOT NULL AND rolling_std_3_lag1 IS NOT NULL AND rolling_mean_3_lag7 IS NOT NULL
  AND rolling_mean_14_lag28 IS NOT NULL"""
)


def daily_history_rows(study: Study) -> DataFrame:
    """Daily feature table for window models over the whole regular history, gaps as zero."""
    spine = study.daily_spine
    feats = spine.select(
        "node_id",
        "ds",
        F.col("y_filled").alias("y"),
        *[zero_if_null(lag("y_filled", L), f"lag_{L}") for L in DAILY_LAGS],
        day_of_week(F.col("ds")).alias("day_of_week"),
        zero_if_null(rolling_mean("y_filled", 3, 1), "rolling_mean_3_lag1"),
        zero_if_null(rolling_mean("y_filled", 3, 7), "rolling_mean_3_lag7"),
        zero_if_null(rolling_mean("y_filled", 14, 28), "rolling_mean_14_lag28"),
    )
    flagged = calendars.holiday_flag(feats, study.node_calendars, study.holidays)
    return flagged.select(
        "node_id", "ds", "y", "is_holiday", *[f"lag_{L}" for L in DAILY_LAGS], "day_of_week",
        "rolling_mean_3_lag1", "rolling_mean_3_lag7", "rolling_mean_14_lag28",
    )


def history_features_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily window-model features: holiday flag, six lags, weekday, three trailing means."""
    return daily_history_rows(Study(spark, data_dir))


HISTORY_FEATURES_DAILY_SQL = with_panel(
    """SELECT s.node_id, s.ds, s.y_filled AS y,
  CAST(CASE WHEN hd.holiday_date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday, """
    + ", ".join(
        f"coalesce(lag(s.y_filled, {L}) OVER (PARTITION BY s.node_id ORDER BY s.ds), 0.0) AS lag_{L}"
        for L in DAILY_LAGS
    )
    + """, CAST(isodow(s.ds) - 1 AS INTEGER) AS day_of_week, """
    + ", ".join(
        f"coalesce(CASE WHEN count(s.y_filled) OVER w{n}_{b} = {n} THEN avg(s.y_filled) OVER w{n}_{b} END, 0.0)"
        f" AS rolling_mean_{n}_lag{b}"
        for n, b in ((3, 1), (3, 7), (14, 28))
    )
    + """ FROM spine s LEFT JOIN node_cal c ON c.node_id = s.node_id
LEFT JOIN hol hd ON hd.calendar_code = c.calendar_code AND hd.holiday_date = s.ds
WINDOW w3_1 AS (PARTITION BY s.node_id ORDER BY s.ds ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
  w3_7 AS (PARTITION BY s.node_id ORDER BY s.ds ROWS BETWEEN 9 PRECEDING AND 7 PRECEDING),
  w14_28 AS (PARTITION BY s.node_id ORDER BY s.ds ROWS BETWEEN 41 PRECEDING AND 28 PRECEDING)"""
)

MONTHLY_LAGS = (1, 2, 3, 12)


def monthly_history_rows(study: Study) -> DataFrame:
    """Monthly feature table for window models over the whole regular history, gaps as zero."""
    spine = study.monthly_spine
    feats = spine.select(
        "node_id",
        "ds",
        F.col("y_filled").alias("y"),
        *[zero_if_null(lag("y_filled", L), f"lag_{L}") for L in MONTHLY_LAGS],
        F.month("ds").cast("int").alias("month"),
        zero_if_null(rolling_mean("y_filled", 3, 6), "rolling_mean_3_lag6"),
        zero_if_null(rolling_mean("y_filled", 12, 24), "rolling_mean_12_lag24"),
    )
    counted = calendars.holiday_count(feats, study.node_calendars, study.holidays)
    return counted.select(
        "node_id", "ds", "y", "count_holiday", *[f"lag_{L}" for L in MONTHLY_LAGS], "month",
        "rolling_mean_3_lag6", "rolling_mean_12_lag24",
    )


def history_features_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly window-model features: holiday count, four lags, month, two trailing means."""
    return monthly_history_rows(Study(spark, data_dir))


HISTORY_FEATURES_MONTHLY_SQL = with_panel(
    """, hc AS (SELECT calendar_code, date_trunc('month', holiday_date) AS ds, count(*) AS n FROM hol GROUP BY 1, 2)
SELECT s.node_id, s.ds, s.y_filled AS y, CAST(coalesce(hc.n, 0) AS INTEGER) AS count_holiday, """
    + ", ".join(
        f"coalesce(lag(s.y_filled, {L}) OVER (PARTITION BY s.node_id ORDER BY s.ds), 0.0) AS lag_{L}"
        for L in MONTHLY_LAGS
    )
    + """, CAST(month(s.ds) AS INTEGER) AS month,
  coalesce(CASE WHEN count(s.y_filled) OVER w3 = 3 THEN avg(s.y_filled) OVER w3 END, 0.0) AS rolling_mean_3_lag6,
  coalesce(CASE WHEN count(s.y_filled) OVER w12 = 12 THEN avg(s.y_filled) OVER w12 END, 0.0) AS rolling_mean_12_lag24
FROM mspine s LEFT JOIN node_cal c ON c.node_id = s.node_id
LEFT JOIN hc ON hc.calendar_code = c.calendar_code AND hc.ds = s.ds
WINDOW w3 AS (PARTITION BY s.node_id ORDER BY s.ds ROWS BETWEEN 8 PRECEDING AND 6 PRECEDING),
  w12 AS (PARTITION BY s.node_id ORDER BY s.ds ROWS BETWEEN 35 PRECEDING AND 24 PRECEDING)"""
)


def long_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-memory daily features: lags up to a year, weekly and monthly trailing means."""
    spine = Study(spark, data_dir).daily_spine
    return spine.select(
        "node_id", "ds", *[lag("y_filled", L) for L in (1, 7, 28, 365)],
        rolling_mean("y_filled", 7, 1), rolling_mean("y_filled", 30, 1),
    )


LONG_LAG_FEATURES_SQL = with_panel(
    "SELECT node_id, ds, "
    + ", ".join(f"lag(y_filled, {L}) OVER (PARTITION BY node_id ORDER BY ds) AS lag_{L}" for L in (1, 7, 28, 365))
    + f", {_sql_mean(7, 1)}, {_sql_mean(30, 1)} FROM spine"
)

ACF_LAGS = (1, 7, 30, 365)


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of each node's daily prices at lags 1, 7, 30 and 365."""
    return acf_table(Study(spark, data_dir).daily_spine, ACF_LAGS)


AUTOCORRELATION_SQL = with_panel(
    """, m AS (SELECT node_id, CASE WHEN min(y_filled) = max(y_filled) THEN min(y_filled) ELSE avg(y_filled) END AS mu
  FROM spine GROUP BY 1),
d AS (SELECT s.node_id, s.ds, s.y_filled - m.mu AS d FROM spine s JOIN m USING (node_id)),
lags AS (SELECT unnest([1, 7, 30, 365]) AS lag),
pairs AS (SELECT d.node_id, l.lag, d.d, lag(d.d, l.lag) OVER (PARTITION BY d.node_id, l.lag ORDER BY d.ds) AS dl
  FROM d CROSS JOIN lags l),
agg AS (SELECT node_id, lag, sum(d * dl) AS p, count(dl) AS n_pairs FROM pairs GROUP BY 1, 2),
ss AS (SELECT node_id, sum(d * d) AS ss FROM d GROUP BY 1)
SELECT agg.node_id, CAST(agg.lag AS INTEGER) AS lag,
  CASE WHEN ss.ss <> 0 AND agg.n_pairs > 0 THEN agg.p / ss.ss END AS acf, agg.n_pairs
FROM agg JOIN ss USING (node_id)"""
)


MEMORY_LAGS = (1, 3, 6, 12)


def monthly_memory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-memory monthly features: lags up to a year, trailing quarterly and yearly means, holidays, date parts."""
    study = Study(spark, data_dir)
    feats = study.monthly_spine.select(
        "node_id", "ds", "y", *[lag("y_filled", L) for L in MEMORY_LAGS],
        rolling_mean("y_filled", 3, 1), rolling_mean("y_filled", 12, 1),
    )
    counted = calendars.holiday_count(feats, study.node_calendars, study.holidays)
    return counted.select("*", *calendar_columns(F.col("ds"))[1:3])


MONTHLY_MEMORY_SQL = with_panel(
    """, hc AS (SELECT calendar_code, date_trunc('month', holiday_date) AS ds, count(*) AS n FROM hol GROUP BY 1, 2)
SELECT s.node_id, s.ds, s.y, """
    + ", ".join(f"lag(s.y_filled, {L}) OVER (PARTITION BY s.node_id ORDER BY s.ds) AS lag_{L}" for L in MEMORY_LAGS)
    + """, CASE WHEN count(*) OVER w3 = 3 THEN avg(s.y_filled) OVER w3 END AS rolling_mean_3_lag1,
  CASE WHEN count(*) OVER w12 = 12 THEN avg(s.y_filled) OVER w12 END AS rolling_mean_12_lag1,
  CAST(coalesce(hc.n, 0) AS INTEGER) AS count_holiday, CAST(month(s.ds) AS INTEGER) AS month,
  CAST(quarter(s.ds) AS INTEGER) AS quarter
FROM mspine s LEFT JOIN node_cal c ON c.node_id = s.node_id LEFT JOIN hc ON hc.calendar_code = c.calendar_code AND hc.ds = s.ds
WINDOW w3 AS (PARTITION BY s.node_id ORDER BY s.ds ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
  w12 AS (PARTITION BY s.node_id ORDER BY s.ds ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)"""
)
