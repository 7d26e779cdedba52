"""Raw price rows to a clean panel keyed by node and day, and the views built on it.

The panel is the one table everything else reads: ``node_id, ds, y`` with one row per
node and delivery day. Deduplication is a single aggregate on ``(node_id, ds)`` with
map-side partial aggregation, so even a feed where one node-day is copied millions of
times is reduced before the shuffle. The winning row is the maximum of a struct that
carries the market code, so Spark runs it sort-based, which spills rather than fails
when a task's groups outgrow memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.joins import bounded_broadcast
from panelcast.settings import STUDY, SplitCalendar

# Leading or trailing white space of any kind.
_EDGE_SPACE = r"^\s+|\s+$"
# The only accepted shape of a delivery day: four, two and two digits.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _stripped(text: Column) -> Column:
    """``text`` without white space at its edges; only text that holds some is rewritten, which is slow."""
    return F.when(text.rlike(r"\s"), F.regexp_replace(text, _EDGE_SPACE, "")).otherwise(text)


def parse_price_rows(raw: DataFrame) -> DataFrame:
    """Add ``ds`` (the strictly parsed delivery day) and ``reason`` (why a row is invalid).

    ``reason`` is ``blank_date`` for an empty date, ``bad_date`` for any other text that is
    not a real ``yyyy-MM-dd`` day, and null for valid rows.
    """
    text = _stripped(F.col("price_date"))
    parsed = F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))
    reason = (
        F.when(F.coalesce(text, F.lit("")) == "", F.lit("blank_date"))
        .when(parsed.isNull(), F.lit("bad_date"))
    )
    return raw.withColumn("ds", parsed).withColumn("reason", reason)


def clean_price(c: Column) -> Column:
    """NaN becomes null; zero, negative values and -1 are real prices and stay."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Rows that failed validation, raw columns unchanged, with their reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "node_id", "country", "iso3_code", "price_date", "price_eur_mwhe",
        "published_at", "source_file", "remark", "reason",
    )


def daily_panel(parsed: DataFrame) -> DataFrame:
    """One row per node and day from the valid rows; the latest publication wins.

    Ties on ``published_at`` go to the greater price, with null lowest. ``n_versions``
    counts every valid row of the node-day, exact copies included.
    """
    y = clean_price(F.col("price_eur_mwhe"))
    valid = parsed.filter(F.col("reason").isNull()).select(
        "node_id",
        "ds",
        F.struct(
            F.col("published_at").alias("published_at"),
            y.isNotNull().alias("has_y"),
            y.alias("y"),
            F.upper(_stripped(F.col("iso3_code"))).alias("iso3_code"),
        ).alias("version"),
    )
    best = valid.groupBy("node_id", "ds").agg(
        F.max("version").alias("best"), F.count(F.lit(1)).cast("int").alias("n_versions")
    )
    return best.select(
        "node_id",
        "ds",
        F.col("best.y").alias("y"),
        F.col("best.iso3_code").alias("iso3_code"),
        F.col("best.published_at").alias("published_at"),
        "n_versions",
    )


def daily_split(ds: Column, calendar: SplitCalendar = STUDY) -> Column:
    """train before ``val_start``, val up to ``val_end`` (exclusive), test after."""
    return (
        F.when(ds < F.lit(calendar.val_start), "train")
        .when(ds < F.lit(calendar.val_end), "val")
        .otherwise("test")
    )


def monthly_split(ds: Column, calendar: SplitCalendar = STUDY) -> Column:
    """train before ``val_start``, val through ``monthly_val_last``, test after."""
    return (
        F.when(ds < F.lit(calendar.val_start), "train")
        .when(ds <= F.lit(calendar.monthly_val_last), "val")
        .otherwise("test")
    )


def time_split(panel: DataFrame, calendar: SplitCalendar = STUDY) -> DataFrame:
    """Label every daily panel row train, val or test by its date."""
    return panel.select("node_id", "ds", "y", daily_split(F.col("ds"), calendar).alias("split"))


def monthly_panel(panel: DataFrame, calendar: SplitCalendar = STUDY) -> DataFrame:
    """Monthly means per node, labelled by month start; partial months stay.

    ``n_days`` counts the days with a value; ``y`` is null when every day is null.
    """
    monthly = panel.groupBy("node_id", F.trunc("ds", "month").alias("ds")).agg(
        F.avg("y").alias("y"), F.count("y").cast("int").alias("n_days")
    )
    return monthly.withColumn("split", monthly_split(F.col("ds"), calendar))


def history_slice(
    daily: DataFrame,
    monthly: DataFrame,
    start: dt.date,
    end: dt.date,
    calendar: SplitCalendar = STUDY,
) -> DataFrame:
    """Train and val actuals of both frequencies with ``start <= ds <= end``."""
    d = daily.select(
        F.lit("D").alias("frequency"), "node_id", "ds", "y",
        daily_split(F.col("ds"), calendar).alias("split"),
    )
    m = monthly.select(F.lit("MS").alias("frequency"), "node_id", "ds", "y", "split")
    both = d.unionByName(m)
    return both.filter(
        F.col("split").isin("train", "val") & F.col("ds").between(F.lit(start), F.lit(end))
    )


def normalise_code(c: Column) -> Column:
    return F.upper(F.trim(c))


def select_markets(panel: DataFrame, nodes: DataFrame, markets: Iterable[str] | None = None) -> DataFrame:
    """Keep the series of the listed markets, by each node's market in ``nodes``.

    ``markets=None`` keeps every node that has a market. The node table grows with the
    data, so it joins by a shuffle on ``node_id`` unless the planner sees it is small.
    """
    node_market = nodes.select("node_id", normalise_code(F.col("iso3_code")).alias("iso3_code"))
    if markets is not None:
        wanted = [m.strip().upper() for m in markets]
        node_market = node_market.filter(F.col("iso3_code").isin(wanted))
    return panel.select("node_id", "ds", "y").join(node_market, "node_id", "inner")


def market_daily_series(panel: DataFrame, nodes: DataFrame, markets: DataFrame) -> DataFrame:
    """One series per market: the mean of its nodes' prices each day.

    The country name comes from the clean market table, never from the raw feed. The
    aggregate runs partially on each task before the shuffle, so a market that holds a
    large share of all rows is combined map-side.
    """
    node_market = nodes.select("node_id", "iso3_code")
    names = markets.select("iso3_code", "country")
    per_day = (
        panel.select("node_id", "ds", "y")
        .join(node_market, "node_id", "inner")
        .groupBy("iso3_code", "ds")
        .agg(F.avg("y").alias("y"), F.count("y").cast("int").alias("n_nodes"))
    )
    return per_day.join(bounded_broadcast(names), "iso3_code", "left").select(
        "iso3_code", "country", "ds", "y", "n_nodes"
    )
