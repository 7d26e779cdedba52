"""Forecast error aggregates: MAE, RMSE, MAPE as a fraction, and WAPE.

Each function returns an aggregate expression; ``keep`` restricts it to the rows that
count, so one ``groupBy().agg`` scores every model in a single pass with partial
(map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.settings import EPSILON


def _kept(value: Column, keep: Column | None) -> Column:
    return value if keep is None else F.when(keep, value)


def metric_columns(y: Column, yhat: Column, keep: Column | None = None) -> list[Column]:
    """``n_rows, mae, rmse, mape, wape`` over the kept rows; null metrics when none are kept."""
    err = F.abs(y - yhat)
    kept_err = _kept(err, keep)
    return [
        F.count(kept_err).alias("n_rows"),
        F.avg(kept_err).alias("mae"),
        F.sqrt(F.avg(_kept(err * err, keep))).alias("rmse"),
        F.avg(_kept(err / F.greatest(F.abs(y), F.lit(EPSILON)), keep)).alias("mape"),
        F.try_divide(F.sum(kept_err), F.sum(_kept(F.abs(y), keep))).alias("wape"),
    ]
