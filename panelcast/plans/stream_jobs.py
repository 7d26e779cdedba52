"""Jobs over the hourly price stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans.oracle_sql import with_panel
from panelcast.plans.study import Study
from panelcast.plans.submitted_jobs import Submissions, submitted_sql
from panelcast.runs import new_run_dir
from panelcast.streaming import monitor
from panelcast.streaming.hourly import daily_from_hourly


def hourly_source(data_dir: str) -> str:
    """The hourly table as a file-stream source: a glob, since a stream reads folders or patterns."""
    return f"{data_dir.rstrip('/')}/hourly_prices.parque[t]"


def hourly_to_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean prices per node from the hourly message stream, repeats and late messages handled."""
    return daily_from_hourly(spark, hourly_source(data_dir), new_run_dir(spark, "hourly_stream"))


def hourly_vs_daily_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of the hourly feed beside the published daily prices, where both have a value."""
    hourly = hourly_to_daily_stream(spark, data_dir)
    daily = Study(spark, data_dir).daily_panel.select("node_id", "ds", F.col("y").alias("daily_y"))
    both = hourly.select("node_id", "ds", F.col("y").alias("hourly_y"), "n_hours").join(daily, ["node_id", "ds"], "inner")
    both = both.filter(F.col("hourly_y").isNotNull() & F.col("daily_y").isNotNull())
    return both.select(
        "node_id", "ds", "hourly_y", "daily_y",
        (F.col("hourly_y") - F.col("daily_y")).alias("diff"),
        (F.col("n_hours") == 24).alias("complete"),
    )


_HOURLY_CTES = """
msgs AS (SELECT DISTINCT ON (msg_id) * FROM hourly_prices ORDER BY msg_id),
marked AS (SELECT node_id, CAST(delivery_start AS DATE) AS ds, delivery_start, msg_id, price_eur_mwh AS p,
  received_at > CAST(CAST(delivery_start AS DATE) + 1 AS TIMESTAMP) + INTERVAL 48 HOUR AS late FROM msgs),
hourly AS (SELECT node_id, ds, avg(p) FILTER (WHERE NOT late) AS y,
  CAST(count(DISTINCT delivery_start) FILTER (WHERE NOT late) AS INTEGER) AS n_hours,
  CAST(count(DISTINCT msg_id) FILTER (WHERE late) AS INTEGER) AS n_late
  FROM marked GROUP BY 1, 2 HAVING count(*) FILTER (WHERE NOT late) > 0)
"""

HOURLY_TO_DAILY_STREAM_SQL = "WITH " + _HOURLY_CTES + "SELECT * FROM hourly"

HOURLY_VS_DAILY_CHECK_SQL = with_panel(
    "," + _HOURLY_CTES
    + """SELECT h.node_id, h.ds, h.y AS hourly_y, p.y AS daily_y, h.y - p.y AS diff, h.n_hours = 24 AS complete
FROM hourly h JOIN panel p USING (node_id, ds) WHERE h.y IS NOT NULL AND p.y IS NOT NULL"""
)


def live_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily model's error to date per node, kept current while hourly prices stream in."""
    run_dir = new_run_dir(spark, "forecast_monitor")
    forecasts = f"{run_dir}/in_force"
    monitor.in_force(Submissions(spark, data_dir).submitted).write.parquet(forecasts)
    monitor.start_monitor(spark, hourly_source(data_dir), forecasts, run_dir).awaitTermination()
    return monitor.read_monitor(spark, run_dir)


LIVE_FORECAST_MONITOR_SQL = submitted_sql(
    "," + _HOURLY_CTES
    + """, force AS (SELECT node_id, model, ds, issued_on, yhat FROM imp WHERE frequency = 'D' AND issued_on < ds
  QUALIFY row_number() OVER (PARTITION BY node_id, model, ds ORDER BY issued_on DESC) = 1),
pairs AS (SELECT f.*, h.y, abs(f.yhat - h.y) AS abs_error FROM force f JOIN hourly h USING (node_id, ds)
  WHERE h.y IS NOT NULL AND f.yhat IS NOT NULL)
SELECT *, CASE WHEN sum(abs(y)) OVER w > 0 THEN sum(abs_error) OVER w / sum(abs(y)) OVER w END AS wape_to_date FROM pairs
WINDOW w AS (PARTITION BY node_id, model ORDER BY ds)"""
)
