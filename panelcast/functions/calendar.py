"""Calendar columns as plain integers, and date stepping for both frequencies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(ds: Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6 (``weekday``, not ``dayofweek``)."""
    return F.weekday(ds).cast("int")


def calendar_columns(ds: Column) -> list[Column]:
    """Weekday, month, quarter and year of ``ds``."""
    return [
        day_of_week(ds).alias("day_of_week"),
        F.month(ds).cast("int").alias("month"),
        F.quarter(ds).cast("int").alias("quarter"),
        F.year(ds).cast("int").alias("year"),
    ]


def step_date(ds: Column, k: Column, unit: str) -> Column:
    """The date ``k`` days or months after ``ds``."""
    if unit == "day":
        return F.date_add(ds, k.cast("int"))
    if unit == "month":
        return F.add_months(ds, k.cast("int"))
    raise ValueError(f"unknown step unit {unit!r}")


def previous_step(ds: Column, unit: str) -> Column:
    """The date one step before ``ds``."""
    return step_date(ds, F.lit(-1), unit)


def date_range(start: Column, stop: Column, unit: str) -> Column:
    """Inclusive array of dates from ``start`` to ``stop`` in daily or monthly steps."""
    step = F.expr("interval 1 day") if unit == "day" else F.expr("interval 1 month")
    return F.sequence(start, stop, step)
