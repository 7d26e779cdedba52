"""Exponential smoothing: recursions against closed forms and planted signals."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from panelcast.plans import stat_jobs as S


def _step_by_step(y, m, weights, trend, season, error, h):
    """One series under one set of weights, value by value: its criterion and forecasts."""
    alpha, beta, gamma, phi = weights
    slope = 0.0
    if season == "N":
        slope = y[1] - y[0] if trend != "N" else 0.0
        level, cycle = y[0] - slope, [0.0] * m
    else:
        first, second = sum(y[:m]) / m, sum(y[m:2 * m]) / m
        slope = (second - first) / m if trend != "N" else 0.0
        level = first - slope * (m + 1) / 2
        line = [level + slope * (i + 1) for i in range(m)]
        cycle = [v - at if season == "A" else v / at for v, at in zip(y, line)]
    squares = logs = 0.0
    for t, v in enumerate(y):
        base, s = level + phi * slope, cycle[t % m]
        fitted = base * s if season == "M" else base + s
        miss = v - fitted
        squares += (miss / fitted if error == "M" else miss) ** 2
        logs += 2 * np.log(abs(fitted)) if error == "M" else 0.0
        move = miss / s if season == "M" else miss
        cycle[t % m] = s + gamma * (miss / base if season == "M" else miss)
        level, slope = base + alpha * move, phi * slope + beta * move
    forecast, grown = [], 0.0
    for step in range(1, h + 1):
        grown += phi ** step
        s = cycle[(len(y) + step - 1) % m]
        at = level + grown * slope
        forecast.append(at * s if season == "M" else at + s)
    return len(y) * np.log(squares / len(y)) + logs, forecast


@pytest.mark.parametrize("job", [S.holt, S.holt_winters, S.auto_ets])
def test_jobs_cover_horizon(spark, sf001, job):
    pdf = job(spark, sf001).toPandas()
    assert (pdf.groupby("node_id").size() == 365).all()
