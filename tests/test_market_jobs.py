"""Market forecasts against a brute-force computation over the market series."""

from __future__ import annotations

import numpy as np
import pandas as pd

from panelcast.plans import market_jobs, panel_jobs
from tests.oracle import duck


def test_market_forecasts_match_brute_force(spark, odd_dir):
    got = market_jobs.market_baseline_forecast(spark, odd_dir).toPandas()
    series = duck(odd_dir, panel_jobs.MARKET_DAILY_SERIES_SQL)
    series["ds"] = pd.to_datetime(series["ds"])
    for market, grp in series.groupby("iso3_code"):
        grp = grp.sort_values("ds")
        first = grp[grp.y.notna()].ds.min()
        if pd.isna(first) or first > pd.Timestamp("2024-12-31"):
            assert market not in set(got.iso3_code)
            continue
        days = pd.date_range(first, grp.ds.max(), freq="D")
        filled = grp.set_index("ds").y.reindex(days).ffill()
        hist = filled[filled.index <= pd.Timestamp("2024-12-31")].to_numpy()
        mine = got[got.iso3_code == market]
        ha = mine[mine.model == "HistoricAverage"].yhat
        assert np.allclose(ha, hist.mean(), rtol=1e-9)
        sn = mine[mine.model == "SeasonalNaive"].sort_values("step").yhat.to_numpy()
        if len(hist) >= 7:
            assert np.allclose(sn[:7], hist[-7:], rtol=1e-12)
        assert len(mine) == 365 * len(market_jobs.MARKET_MODELS)
