"""Panel, history and calendar jobs against their DuckDB statements, on clean and odd tables."""

from __future__ import annotations

import pytest

from panelcast.plans import panel_jobs as J
from tests.oracle import assert_same, duck

CASES = {
    "daily_panel": (J.prepare_daily_panel, J.DAILY_PANEL_SQL, ["node_id", "ds"]),
    "quarantine": (J.quarantine_price_rows, J.QUARANTINE_SQL,
                   ["node_id", "price_date", "published_at", "source_file"]),
    "monthly_panel": (J.prepare_monthly_panel, J.MONTHLY_PANEL_SQL, ["node_id", "ds"]),
    "date_spine": (J.date_spine, J.DATE_SPINE_SQL, ["node_id", "ds"]),
    "fill_missing": (J.fill_missing, J.FILL_MISSING_SQL, ["node_id", "ds"]),
    "time_split": (J.time_split, J.TIME_SPLIT_SQL, ["node_id", "ds"]),
    "history_slice": (J.history_slice, J.HISTORY_SLICE_SQL, ["frequency", "node_id", "ds"]),
    "select_market_series": (J.select_market_series, J.SELECT_MARKET_SERIES_SQL, ["node_id", "ds"]),
    "market_daily_series": (J.market_daily_series, J.MARKET_DAILY_SERIES_SQL, ["iso3_code", "ds"]),
    "holiday_calendar": (J.holiday_calendar, J.HOLIDAY_CALENDAR_SQL, ["iso3_code", "holiday_date"]),
    "holiday_flag": (J.holiday_flag, J.HOLIDAY_FLAG_SQL, ["node_id", "ds"]),
    "holiday_count": (J.holiday_count, J.HOLIDAY_COUNT_SQL, ["node_id", "ds"]),
    "calendar_features": (J.calendar_features, J.CALENDAR_FEATURES_SQL, ["node_id", "ds"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    fn, sql, key = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(fn(spark, data_dir), duck(data_dir, sql), key)


def test_quarantine_and_panel_account_for_every_row(spark, odd_dir):
    raw = duck(odd_dir, "SELECT count(*) AS n FROM price_daily")["n"][0]
    bad = J.quarantine_price_rows(spark, odd_dir).count()
    versions = J.prepare_daily_panel(spark, odd_dir).agg({"n_versions": "sum"}).first()[0]
    assert bad + versions == raw
