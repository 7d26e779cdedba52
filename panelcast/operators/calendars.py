"""Holiday calendars: per-market holiday lists, daily flags and monthly counts.

Calendars are a fixed-size dimension (a few calendars over a few decades), so after
a row-count check they are broadcast; the node table grows with the data and is joined
by ``node_id`` without a broadcast unless the planner measures it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.joins import bounded_broadcast


def node_calendars(nodes: DataFrame, markets: DataFrame) -> DataFrame:
    """``node_id, iso3_code, calendar_code`` for every node whose market is known."""
    return nodes.select("node_id", F.upper(F.trim("iso3_code")).alias("iso3_code")).join(
        bounded_broadcast(markets.select("iso3_code", "calendar_code")), "iso3_code", "inner"
    )


def distinct_holidays(holiday_dates: DataFrame) -> DataFrame:
    """One row per calendar and date, however many holidays share the date."""
    return holiday_dates.select("calendar_code", "holiday_date").distinct()


def market_holidays(holiday_dates: DataFrame, markets: DataFrame) -> DataFrame:
    """Each market's holidays as distinct dates, names sorted and joined with '; '."""
    joined = bounded_broadcast(markets.select("iso3_code", "calendar_code")).join(
        holiday_dates, "calendar_code", "inner"
    )
    return joined.groupBy("iso3_code", "holiday_date").agg(
        F.array_join(F.array_sort(F.collect_list("holiday_name")), "; ").alias("names"),
        F.count(F.lit(1)).cast("int").alias("n_holidays"),
    )


def holiday_flag(rows: DataFrame, node_cals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` (1 or 0) to ``node_id, ds`` rows; nodes without a calendar get 0."""
    flagged = bounded_broadcast(
        holidays.select("calendar_code", F.col("holiday_date").alias("ds"), F.lit(1).alias("_hit"))
    )
    with_cal = rows.join(node_cals.select("node_id", "calendar_code"), "node_id", "left")
    return with_cal.join(flagged, ["calendar_code", "ds"], "left").select(
        *[c for c in rows.columns], F.coalesce("_hit", F.lit(0)).cast("int").alias("is_holiday")
    )


def holiday_count(rows: DataFrame, node_cals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``count_holiday``: distinct holiday dates of the node's calendar in the month of ``ds``."""
    per_month = holidays.groupBy(
        "calendar_code", F.trunc("holiday_date", "month").alias("ds")
    ).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    with_cal = rows.join(node_cals.select("node_id", "calendar_code"), "node_id", "left")
    return with_cal.join(bounded_broadcast(per_month), ["calendar_code", "ds"], "left").select(
        *[c for c in rows.columns], F.coalesce("_n", F.lit(0)).cast("int").alias("count_holiday")
    )


# Public holidays of Austria, the rule set behind the default calendar: fixed dates as
# (month, day, name), then days after Easter Sunday as (offset, name).
FIXED_HOLIDAYS = (
    (1, 1, "New Year's Day"),
    (1, 6, "Epiphany"),
    (5, 1, "Labour Day"),
    (8, 15, "Assumption Day"),
    (10, 26, "National Day"),
    (11, 1, "All Saints' Day"),
    (12, 8, "Immaculate Conception"),
    (12, 25, "Christmas Day"),
    (12, 26, "St. Stephen's Day"),
)
EASTER_HOLIDAYS = (
    (1, "Easter Monday"),
    (39, "Ascension Day"),
    (50, "Whit Monday"),
    (60, "Corpus Christi"),
)


def easter_sunday(year: str) -> Column:
    """Gregorian Easter Sunday of an integer year column (anonymous Gregorian computus)."""
    y = F.col(year)
    a, b, c = y % 19, F.floor(y / 100), y % 100
    d, e = F.floor(b / 4), b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i, k = F.floor(c / 4), c % 4
    L = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * L) / 451)
    n = h + L - 7 * m + 114
    return F.make_date(y, F.floor(n / 31).cast("int"), (n % 31 + 1).cast("int"))


def rule_calendar(years: DataFrame, calendar_code: str = "rules", year: str = "year") -> DataFrame:
    """``calendar_code, holiday_date, holiday_name`` for every year in ``years`` from the rules above."""
    fixed = F.array(*[F.struct(F.lit(mo).alias("mo"), F.lit(dy).alias("dy"), F.lit(nm).alias("nm"))
                      for mo, dy, nm in FIXED_HOLIDAYS])
    moving = F.array(*[F.struct(F.lit(off).alias("off"), F.lit(nm).alias("nm")) for off, nm in EASTER_HOLIDAYS])
    ys = years.select(F.col(year).cast("int").alias("year")).distinct()
    a = ys.select("year", F.inline(fixed)).select(
        F.make_date("year", "mo", "dy").alias("holiday_date"), F.col("nm").alias("holiday_name")
    )
    b = ys.select(easter_sunday("year").alias("easter"), F.inline(moving)).select(
        F.date_add("easter", F.col("off")).alias("holiday_date"), F.col("nm").alias("holiday_name")
    )
    return a.unionByName(b).select(F.lit(calendar_code).alias("calendar_code"), "holiday_date", "holiday_name")
