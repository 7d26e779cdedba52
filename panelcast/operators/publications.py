"""When prices became known: histories as of past dates, and how completely a feed delivers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import clean_price


def history_as_known(parsed: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Each node's monthly means as they were known at each cutoff, beside the final ones.

    A publication holds from the first cutoff it was known at until a newer one of the same day is. These
    spans are summed by month before they are laid out over the cutoffs, so that the many days that never
    changed take one row a month. Months end with the cutoff's own.
    """
    cutoffs = sorted(cutoffs)
    published = F.to_date("published_at")
    since = reduce(add, [(published > F.lit(cutoff)).cast("int") for cutoff in cutoffs])
    y = clean_price(F.col("price_eur_mwhe"))
    versions = (
        parsed.filter(F.col("reason").isNull())
        .groupBy("node_id", "ds", since.alias("since"))
        .agg(F.max(F.struct("published_at", y.isNotNull().alias("has_y"), y.alias("y"))).alias("v"))
    )
    newer = F.lead("since").over(Window.partitionBy("node_id", "ds").orderBy("since"))
    spans = versions.select("node_id", F.trunc("ds", "month").alias("ds"), "v.y", "since",
                            F.coalesce(newer, F.lit(len(cutoffs) + 1)).alias("until"))
    by_span = spans.groupBy("node_id", "ds", "since", "until").agg(F.sum("y").alias("total"), F.count("y").alias("n"))
    # The place after the last cutoff stands for everything published.
    at = by_span.select("node_id", "ds", "total", "n", F.explode(F.expr("sequence(since, until - 1)")).alias("at"))
    means = at.groupBy("node_id", "ds", "at").agg((F.sum("total") / F.sum("n")).alias("y"), F.sum("n").cast("int").alias("n"))
    known = means.groupBy("node_id", "ds").agg(F.map_from_entries(F.collect_list(F.struct("at", F.struct("y", "n")))).alias("known"))
    places = F.array(*[F.struct(F.lit(cutoff).alias("cutoff"), F.lit(i).alias("at")) for i, cutoff in enumerate(cutoffs)])
    rows = known.select("node_id", "ds", "known", F.inline(places)).filter("ds <= cutoff")
    then, final = F.try_element_at("known", "at"), F.try_element_at("known", F.lit(len(cutoffs)))
    return rows.select(
        "cutoff", "node_id", "ds", then["y"].alias("y_known"), F.coalesce(then["n"], F.lit(0)).alias("n_known"),
        final["y"].alias("y_final"), final["n"].alias("n_final"),
    )


def feed_completeness(parsed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per market and month: node-days owed, delivered, priced, restated or unexpected, and the longest delay.

    Node-days owed are counted from each node's time in service, a row a month, never listed by day.
    """
    y = clean_price(F.col("price_eur_mwhe"))
    days = (
        parsed.filter(F.col("reason").isNull())
        .groupBy("node_id", "ds")
        .agg(F.max(F.struct("published_at", y.isNotNull().alias("has_y"))).alias("last"), F.min("published_at").alias("first"))
    )
    service = nodes.select("node_id", "iso3_code", "commissioned_on", "retired_on")
    served = (F.col("ds") >= F.col("commissioned_on")) & F.coalesce(F.col("ds") < F.col("retired_on"), F.lit(True))
    delivered = days.join(service, "node_id").withColumn("served", served).groupBy("iso3_code", F.trunc("ds", "month").alias("ds")).agg(
        F.count_if("served").alias("n_delivered"),
        F.count_if(F.col("served") & F.col("last.has_y")).alias("n_priced"),
        F.count_if(F.col("served") & (F.col("first") < F.col("last.published_at"))).alias("n_restated"),
        F.count_if(~F.col("served")).alias("n_unexpected"),
        F.max(F.when(F.col("served"), F.datediff(F.to_date("first"), "ds"))).alias("max_delay_days"),
    )
    opens, closes = parsed.filter(F.col("reason").isNull()).agg(F.min("ds"), F.max("ds")).first()
    after = F.date_add(F.lit(closes).cast("date"), 1)
    owed = service.select(
        "iso3_code", F.greatest("commissioned_on", F.lit(opens).cast("date")).alias("start"),
        F.least(after, F.coalesce("retired_on", after)).alias("end"),
    ).filter(F.lit(opens is not None) & (F.col("start") < F.col("end")))
    months = owed.withColumn("ds", F.explode(F.expr("sequence(trunc(start, 'month'), trunc(end - 1, 'month'), interval 1 month)")))
    in_month = F.datediff(F.least("end", F.add_months("ds", 1)), F.greatest("start", "ds"))
    expected = months.groupBy("iso3_code", "ds").agg(F.sum(in_month).alias("n_expected"))
    counts = ["n_expected", "n_delivered", "n_priced", "n_restated", "n_unexpected"]
    both = expected.unionByName(delivered, allowMissingColumns=True).groupBy("iso3_code", "ds").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in counts],
        F.max("max_delay_days").alias("max_delay_days"),
    )
    return both.withColumn("completeness", F.try_divide("n_priced", "n_expected"))
