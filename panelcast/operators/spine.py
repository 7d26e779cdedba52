"""Regular histories: one row per node and period, gaps made explicit.

The spine is built in a single pass over each node's rows ordered by date: every row
knows the next row's date (``lead``) and the last value seen so far, and emits itself
plus the missing periods up to the next row. There is no join against a calendar, so
the only shuffle is the one that gathers a node's rows, and the output stays
partitioned by ``node_id`` for the feature windows that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import date_range, previous_step


def regular_history(panel: DataFrame, unit: str = "day") -> DataFrame:
    """``node_id, ds, y, y_filled, is_filled`` from a ``node_id, ds, y`` panel.

    Each node runs from its first period with a value to its last period (whatever its
    value). ``y_filled`` carries the latest value forward; ``is_filled`` marks periods
    whose own value is missing. Nodes that never have a value give no rows.
    """
    w = Window.partitionBy("node_id").orderBy("ds")
    seen = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = panel.select(
        "node_id",
        "ds",
        "y",
        F.last("y", ignorenulls=True).over(seen).alias("carry"),
        F.lead("ds").over(w).alias("next_ds"),
    ).filter(F.col("carry").isNotNull())
    stop = F.coalesce(previous_step(F.col("next_ds"), unit), F.col("ds"))
    expanded = marked.select(
        "node_id",
        "ds",
        "y",
        "carry",
        F.posexplode(date_range(F.col("ds"), stop, unit)).alias("gap", "day"),
    )
    y = F.when(F.col("gap") == 0, F.col("y"))
    return expanded.select(
        "node_id",
        F.col("day").alias("ds"),
        y.alias("y"),
        F.col("carry").alias("y_filled"),
        y.isNull().alias("is_filled"),
    )


def fill_constant(spine: DataFrame, fill: float = -1.0) -> DataFrame:
    """Replace missing values with a constant, keeping the flag that tells a fill apart."""
    return spine.select(
        "node_id", "ds", F.coalesce("y", F.lit(float(fill))).alias("y_const"), "is_filled"
    )


def cut_history(spine: DataFrame, cutoff) -> DataFrame:
    """Rows on or before ``cutoff``: the history a forecast made at ``cutoff`` may use."""
    return spine.filter(F.col("ds") <= F.lit(cutoff))
