"""panelcast: forecasting and analysing many electricity price series at once on Spark.

The library turns raw daily price feeds into regular per-node series, adds calendar,
holiday, lag and rolling features, forecasts with baseline, exponential smoothing,
regression and windowed multi-horizon models, then scores, ranks and reports on them.
Every step is a DataFrame-to-DataFrame function; the jobs in ``panelcast.plans`` bind
them to a folder of Parquet tables.
"""

__all__ = ["settings"]
