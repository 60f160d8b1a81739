"""Weekly demand per product category: forecasts, with a backtest on known weeks.

A forecast is the median of a category's last weeks, which keeps the sum of
absolute errors low and ignores single busy weeks. How many weeks it looks
back is chosen on the weeks just before those to be forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.keys import with_scalars

LOOK_BACK = (4, 6, 8, 13, 26)


def weekly_units(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines sold per category and week (Monday), and ``last_week``, the last one that had ended at the latest purchase."""
    latest = orders.agg((F.date_trunc("week", F.max("order_purchase_timestamp")).cast("date") - 7).alias("last_week"))
    dated = lines.join(orders.where("order_purchase_timestamp IS NOT NULL").select("order_id", "order_purchase_timestamp"), "order_id")
    named = dated.join(products.select("product_id", F.col("category_name_english").alias("category")), "product_id")
    week = F.date_trunc("week", "order_purchase_timestamp").cast("date")
    return with_scalars(named.groupBy("category", week.alias("week_start")).agg(F.count(F.lit(1)).alias("units")), latest).where("week_start <= last_week")


def _medians(weeks_ago: int) -> list[Column]:
    """Median units over each look-back before the point ``weeks_ago``; 0 before the first week of all."""
    return [
        F.coalesce(F.median(F.when(F.col("ago").between(weeks_ago, weeks_ago + n - 1), F.col("units"))), F.lit(0.0)).alias(f"m{n}") for n in LOOK_BACK
    ]


def _forecast(series: DataFrame, weeks_ago: int, horizon: int) -> DataFrame:
    """Units a week per category, from the weeks before the point ``weeks_ago`` alone."""
    tried = series.groupBy("category").agg(*_medians(weeks_ago + horizon))
    known = series.where(F.col("ago").between(weeks_ago, weeks_ago + horizon - 1)).join(tried, "category")
    errors = known.agg(*[F.coalesce(F.sum(F.abs(F.col("units") - F.col(f"m{n}"))), F.lit(0.0)).alias(f"e{n}") for n in LOOK_BACK])
    best = F.array_min(F.array(*[F.struct(F.col(f"e{n}").alias("error"), F.lit(k).alias("k")) for k, n in enumerate(LOOK_BACK)]))["k"]
    current = with_scalars(series.groupBy("category").agg(*_medians(weeks_ago)), errors.select(best.alias("k")))
    return current.select("category", F.get(F.array(*[f"m{n}" for n in LOOK_BACK]), F.col("k")).alias("forecast_units"))


def demand_forecast(weekly: DataFrame, horizon: int = 8) -> DataFrame:
    """Forecasts for the next weeks, and for the last known ones as if they were still to come.

    ``weekly`` comes from :func:`weekly_units`. It has one row per category
    and week, so the series are small whatever the number of orders.
    """
    span = weekly.groupBy("category").agg(F.max("last_week").alias("last_week"))
    start = weekly.agg(F.min("week_start").alias("start"))
    weeks = with_scalars(span, start).select("category", "last_week", F.explode(F.sequence("start", "last_week", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = weeks.join(weekly.select("category", "week_start", "units"), ["category", "week_start"], "left").fillna(0, ["units"])
    series = filled.withColumn("ago", F.floor(F.datediff("last_week", "week_start") / 7))
    past = series.where(F.col("ago") < horizon).join(_forecast(series, horizon, horizon), "category")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    future = span.join(_forecast(series, 0, horizon), "category").select("category", "last_week", "forecast_units", ahead)
    columns = ["category", "week_start", "phase", "units", "forecast_units"]
    tested = past.withColumn("phase", F.lit("backtest")).select(*columns)
    coming = future.withColumns({"week_start": F.date_add("last_week", F.col("ahead") * 7), "phase": F.lit("future"), "units": F.lit(None).cast("long")})
    return tested.unionByName(coming.select(*columns))
