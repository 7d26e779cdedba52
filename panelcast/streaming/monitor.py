"""Forecast errors followed live, as hourly prices stream in.

Every micro-batch first updates the daily prices (:mod:`panelcast.streaming.hourly`). The days it touched
are then joined to the forecast in force on each, and the running error of their nodes is worked out anew
from the first touched day on, since a late price changes the sums of all days after it. Rows are appended
with their batch's number and the newest counts, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources.tables import HOURLY_PRICES
from panelcast.streaming.hourly import merge_batch, read_days

MONITOR = (
    "node_id long, model string, ds date, issued_on date, yhat double, y double, abs_error double, "
    "wape_to_date double, batch_id long"
)


def in_force(forecasts: DataFrame) -> DataFrame:
    """(node_id, model, ds, issued_on, yhat): for each target day the forecast issued last before it."""
    before = forecasts.filter("frequency = 'D' and issued_on < ds")
    newest = before.groupBy("node_id", "model", "ds").agg(F.max(F.struct("issued_on", "yhat")).alias("f"))
    return newest.select("node_id", "model", "ds", "f.issued_on", "f.yhat")


def running_errors(days: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Absolute error and WAPE to date where a day (node_id, ds, y) and its forecast both have a value."""
    both = forecasts.join(days.select("node_id", "ds", "y"), ["node_id", "ds"]).filter("y is not null and yhat is not null")
    so_far = Window.partitionBy("node_id", "model").orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
    error = F.abs(F.col("yhat") - F.col("y"))
    wape = F.try_divide(F.sum(error).over(so_far), F.sum(F.abs("y")).over(so_far))
    return both.select("node_id", "model", "ds", "issued_on", "yhat", "y", error.alias("abs_error"), wape.alias("wape_to_date"))


def start_monitor(
    spark: SparkSession, source: str, forecasts_path: str, run_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Follow Parquet files of hourly prices at ``source`` against the stored :func:`in_force` forecasts.

    Everything the monitor keeps is under ``run_dir``; started again there, it goes on where it stopped.
    """
    messages, updates = f"{run_dir}/messages", f"{run_dir}/day_updates"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        merge_batch(session, batch, batch_id, messages, updates)
        touched = batch.groupBy("node_id").agg(F.min(F.to_date("delivery_start")).alias("since"))
        days = read_days(session, updates).join(touched, "node_id", "left_semi")
        errors = running_errors(days, session.read.parquet(forecasts_path))
        fresh = errors.join(touched, "node_id").filter("ds >= since").drop("since")
        fresh.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{run_dir}/monitor")

    reader = spark.readStream.schema(HOURLY_PRICES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.option("checkpointLocation", f"{run_dir}/checkpoint").foreachBatch(on_batch)
    return writer.trigger(availableNow=True).start()


def read_monitor(spark: SparkSession, run_dir: str) -> DataFrame:
    """The monitor table as of the last batch."""
    values = ["issued_on", "yhat", "y", "abs_error", "wape_to_date"]
    rows = spark.read.schema(MONITOR).parquet(f"{run_dir}/monitor")
    newest = rows.groupBy("node_id", "model", "ds").agg(F.max(F.struct("batch_id", *values)).alias("v"))
    return newest.select("node_id", "model", "ds", *[f"v.{name}" for name in values])
