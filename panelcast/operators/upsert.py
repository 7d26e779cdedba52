"""Merging batches of raw price rows into a standing table, newest publication winning.

Batches are publication days. A run commits several days at once: within them, each
day's best row per node-day is compared with the best stored or seen before it, so
the outcome (value, first publication and number of updates) is exactly that of
applying the days one by one. Merging the same rows twice changes nothing, so
replaying a chunk after a crash is harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import clean_price

STANDING = ["node_id", "ds", "y", "published_at", "first_published_at", "n_updates"]


def version(published_at: Column, y: Column) -> Column:
    """Ordering of competing rows: later publication, then a value over none, then the greater value."""
    return F.struct(published_at.alias("published_at"), y.isNotNull().alias("has_y"), y.alias("y"))


def batch_rows(parsed: DataFrame) -> DataFrame:
    """Valid rows with their batch (publication day) and comparable version."""
    valid = parsed.filter(F.col("reason").isNull())
    y = clean_price(F.col("price_eur_mwhe"))
    return valid.select(
        "node_id", "ds", F.to_date("published_at").alias("batch"), "published_at",
        version(F.col("published_at"), y).alias("v"),
    )


def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Apply the day batches in ``incoming`` to ``stored``; returns every stored or new node-day.

    ``stored`` has the standing columns; ``incoming`` comes from ``batch_rows``. One full
    outer join on (node_id, ds) carries stored rows that no batch touches through
    unchanged, so the join, the per-node-day window and the final grouping all share
    one partitioning and the result needs no second pass over ``stored``.
    """
    per_batch = incoming.groupBy("node_id", "ds", "batch").agg(
        F.max("v").alias("best"), F.min("published_at").alias("first_pub")
    )
    before = stored.select(
        "node_id", "ds", version(F.col("published_at"), F.col("y")).alias("kept"),
        F.col("first_published_at").alias("kept_first"), F.col("n_updates").alias("kept_updates"),
    )
    joined = per_batch.join(before, ["node_id", "ds"], "full")
    seq = Window.partitionBy("node_id", "ds").orderBy("batch")
    earlier = F.max("best").over(seq.rowsBetween(Window.unboundedPreceding, -1))
    prior_best = F.when(F.col("kept").isNull(), earlier).when(earlier.isNull(), F.col("kept")).otherwise(
        F.greatest(F.col("kept"), earlier)
    )
    flagged = joined.withColumn("_ref", prior_best).withColumn(
        "_changed", (F.col("_ref").isNotNull() & (F.col("best") > F.col("_ref"))).cast("int")
    )
    merged = flagged.groupBy("node_id", "ds").agg(
        F.max("best").alias("best"),
        F.first("kept", ignorenulls=True).alias("kept"),
        F.min("first_pub").alias("first_pub"),
        F.first("kept_first", ignorenulls=True).alias("kept_first"),
        F.coalesce(F.first("kept_updates", ignorenulls=True), F.lit(0)).alias("kept_updates"),
        F.coalesce(F.sum("_changed"), F.lit(0)).alias("changes"),
    )
    winner = F.when(F.col("kept").isNull(), F.col("best")).when(F.col("best").isNull(), F.col("kept")).otherwise(
        F.greatest("kept", "best")
    )
    return merged.select(
        "node_id",
        "ds",
        winner["y"].alias("y"),
        winner["published_at"].alias("published_at"),
        F.least("kept_first", "first_pub").alias("first_published_at"),
        (F.col("kept_updates") + F.col("changes")).cast("int").alias("n_updates"),
    )
