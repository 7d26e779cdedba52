"""The rule-based holiday calendar against known Easter dates and monthly counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.operators import calendars


def test_easter_dates(spark):
    years = spark.createDataFrame([(y,) for y in (1900, 2000, 2008, 2019, 2024, 2025, 2100)], "year int")
    got = {r.year: r.e for r in years.select("year", calendars.easter_sunday("year").alias("e")).collect()}
    assert got == {
        1900: dt.date(1900, 4, 15), 2000: dt.date(2000, 4, 23), 2008: dt.date(2008, 3, 23),
        2019: dt.date(2019, 4, 21), 2024: dt.date(2024, 3, 31), 2025: dt.date(2025, 4, 20),
        2100: dt.date(2100, 3, 28),
    }


def test_monthly_counts_2025(spark):
    cal = calendars.rule_calendar(spark.createDataFrame([(2025,)], "year int"))
    per_month = {r.m: r.n for r in cal.groupBy(F.month("holiday_date").alias("m")).count().withColumnRenamed("count", "n").collect()}
    assert [per_month.get(m, 0) for m in range(1, 13)] == [2, 0, 0, 1, 2, 2, 0, 1, 0, 1, 1, 3]


def test_two_holidays_on_one_date_count_once(spark):
    cal = calendars.rule_calendar(spark.createDataFrame([(2008,)], "year int"))
    may_first = cal.filter(F.col("holiday_date") == F.lit(dt.date(2008, 5, 1)))
    assert may_first.count() == 2
    assert calendars.distinct_holidays(cal).filter(F.col("holiday_date") == F.lit(dt.date(2008, 5, 1))).count() == 1
