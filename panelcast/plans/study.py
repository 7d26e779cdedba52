"""Shared inputs of one study run, built lazily and only once per job.

A job asks for what it needs (the clean daily panel, the regular histories, node
calendars, imported forecasts) and gets a lazy DataFrame; Catalyst prunes and pushes
down from there. Nothing here collects data.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import calendars, panel, spine
from panelcast.runs import ensure_checkpoint_dir
from panelcast.settings import STUDY, SplitCalendar
from panelcast.sources import tables


class Study:
    """Lazy inputs over one folder of tables.

    With ``keep=True`` the clean daily panel is checkpointed to the shared checkpoint
    folder the first time it is needed, so jobs that read it many times (model families,
    the window model's several passes) deduplicate the raw feed once and start every
    later plan from the stored panel instead of the raw files.
    """

    def __init__(self, spark: SparkSession, data_dir: str, calendar: SplitCalendar = STUDY, keep: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.calendar = calendar
        self.keep = keep

    def table(self, name: str) -> DataFrame:
        return tables.load(self.spark, self.data_dir, name)

    @cached_property
    def parsed_prices(self) -> DataFrame:
        return panel.parse_price_rows(self.table("price_daily"))

    @cached_property
    def daily_panel(self) -> DataFrame:
        built = panel.daily_panel(self.parsed_prices)
        if self.keep:
            ensure_checkpoint_dir(self.spark)
            built = built.checkpoint()
        return built

    def until(self, cutoff: dt.date) -> Study:
        """This study as if no day after ``cutoff`` had been priced, so that nothing later can shape a forecast."""
        earlier = Study(self.spark, self.data_dir, self.calendar)
        earlier.daily_panel = self.daily_panel.filter(F.col("ds") <= F.lit(cutoff))
        return earlier

    @cached_property
    def monthly_panel(self) -> DataFrame:
        return panel.monthly_panel(self.daily_panel.select("node_id", "ds", "y"), self.calendar)

    @cached_property
    def daily_spine(self) -> DataFrame:
        return spine.regular_history(self.daily_panel.select("node_id", "ds", "y"), "day")

    @cached_property
    def monthly_spine(self) -> DataFrame:
        return spine.regular_history(self.monthly_panel.select("node_id", "ds", "y"), "month")

    @cached_property
    def node_calendars(self) -> DataFrame:
        return calendars.node_calendars(self.table("price_nodes"), self.table("markets"))

    @cached_property
    def holidays(self) -> DataFrame:
        return calendars.distinct_holidays(self.table("holiday_dates"))
