"""Jobs that look across the business: subtotals, restatements, baskets, distances, demand and complaints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import baskets, complaints, cube, distances, forecast, restatement
from emporium.plans.lake import Lake
from emporium.session import run_folder


def measure_cube(spark: SparkSession, root: str) -> DataFrame:
    """Core measures by year, customer state and category, with all subtotals."""
    lake = Lake.shared(spark, root)
    return cube.measure_cube(lake.fact_orders, lake.silver_customers, lake.silver_order_items, lake.product_categories)


def measure_time_calculations(spark: SparkSession, root: str, start: str = "2016-09", end: str = "2018-10", measures: Sequence[str] = tuple(cube.MEASURES)) -> DataFrame:
    """Year to date, prior month, prior year and growth of any measure by month."""
    return cube.measure_time_calculations(Lake.shared(spark, root).fact_orders, start, end, measures)


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each month's orders, deliveries and revenue as known at every later month start."""
    lake = Lake.shared(spark, root)
    return restatement.revenue_restatement(lake.feed("orders"), lake.feed("payments"))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same order, how often, and how much more than by chance."""
    return baskets.bought_together(Lake.shared(spark, root).silver_order_items)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments do not match what their lines cost."""
    lake = Lake.shared(spark, root)
    return baskets.payment_reconciliation(lake.silver_order_items, lake.silver_payments, lake.silver_orders)


def seller_geolocation_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each order's sellers to its customer."""
    return order_distances(Lake.shared(spark, root))


def order_distances(lake: Lake) -> DataFrame:
    return distances.seller_distances(lake.feed("geolocation"), lake.silver_orders, lake.silver_customers, lake.silver_order_items, lake.silver_sellers)


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units per category: the next eight weeks, and a backtest on the last eight."""
    lake, path = Lake.shared(spark, root), f"{run_folder(spark, 'demand')}/weekly_units"
    # The forecasts read the weekly series several times; written once, the order lines are read once.
    forecast.weekly_units(lake.silver_orders, lake.silver_order_items, lake.product_categories).write.parquet(path)
    return forecast.demand_forecast(spark.read.parquet(path))


def complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words typical of negative review comments."""
    return complaints.complaint_terms(Lake.shared(spark, root).silver_reviews)
