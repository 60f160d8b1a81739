"""Jobs for measures, time intelligence, concentration and reports.

Each job takes ``(spark, root)`` plus optional parameters with their
defaults, builds the gold tables it needs from the landing tables under
``root`` (see :class:`emporium.plans.lake.Lake`) and returns one DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import concentration, measures, periods, reports
from emporium.plans.lake import DEFAULT_AS_OF, Lake


def revenue_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, per-order and per-customer revenue, margins, freight share."""
    return measures.revenue_kpis(Lake.shared(spark, root).fact_orders)


def order_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, lines, average order value, items per order, basket size."""
    return measures.order_kpis(Lake.shared(spark, root).fact_orders)


def customer_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active customers, customer base, review score, five-star share."""
    lake = Lake.shared(spark, root)
    return measures.customer_kpis(lake.fact_orders, lake.dim_customers)


def product_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per-category products sold, revenue, freight, price, review rate and rank."""
    lake = Lake.shared(spark, root)
    return measures.product_kpis(lake.fact_order_items, lake.dim_products)


def seller_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active sellers, revenue and items per seller, top seller revenue."""
    lake = Lake.shared(spark, root)
    return measures.seller_kpis(lake.fact_order_items)


def delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly on-time, late and pending orders, delivery days and SLA status."""
    return measures.delivery_kpis(Lake.shared(spark, root).fact_orders)


def order_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order counts per status stage with cancellation and fulfilment rates."""
    return measures.order_funnel(Lake.shared(spark, root).silver_orders)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per payment method, card share and installments."""
    return measures.payment_mix(Lake.shared(spark, root).fact_orders)


def review_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly review score, low and high review orders, satisfaction rate."""
    return measures.review_kpis(Lake.shared(spark, root).fact_orders)


def basket_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly multi-item orders, cross-sell rate, distinct products per order."""
    return measures.basket_kpis(Lake.shared(spark, root).fact_orders)


def period_to_date(spark: SparkSession, root: str, start: str = "2016-09-01", end: str = "2018-10-31") -> DataFrame:
    """Daily revenue and orders with month-, quarter- and year-to-date totals."""
    return periods.period_to_date(Lake.shared(spark, root).fact_orders, start, end)


def previous_period(spark: SparkSession, root: str, start: str = "2016-09", end: str = "2018-10") -> DataFrame:
    """Monthly revenue and orders beside the previous month, quarter and year."""
    return periods.previous_period(Lake.shared(spark, root).fact_orders, start, end)


def period_growth(spark: SparkSession, root: str, start: str = "2016-09", end: str = "2018-10") -> DataFrame:
    """Month-over-month and year-over-year growth with its direction."""
    return periods.period_growth(Lake.shared(spark, root).fact_orders, start, end)


def moving_average(spark: SparkSession, root: str, start: str = "2016-09-01", end: str = "2018-10-31") -> DataFrame:
    """Trailing 7- and 30-day average daily revenue over days with orders."""
    return periods.moving_average(Lake.shared(spark, root).fact_orders, start, end)


def selected_period(spark: SparkSession, root: str, as_of: str = "2018-10-16") -> DataFrame:
    """Revenue and orders for MTD, QTD, YTD, the last 30 days and all time."""
    return periods.selected_period(Lake.shared(spark, root).fact_orders, as_of)


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue against the same month last year and the year's average."""
    return periods.seasonality(Lake.shared(spark, root).fact_orders)


def revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Months more than two population deviations from their year's mean."""
    return periods.revenue_anomalies(Lake.shared(spark, root).fact_orders)


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Cohort size and repeat rate by month of each person's first purchase."""
    lake = Lake.shared(spark, root)
    return reports.customer_cohorts(lake.silver_customers, lake.silver_orders)


def customer_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's revenue and cumulative revenue share."""
    lake = Lake.shared(spark, root)
    return concentration.customer_pareto(lake.fact_orders, lake.dim_customers)


def top_share(spark: SparkSession, root: str, fraction: float = 0.2) -> DataFrame:
    """Revenue of the top fraction of customers and its share."""
    lake = Lake.shared(spark, root)
    return concentration.top_share(lake.fact_orders, lake.dim_customers, fraction)


def abc_class(spark: SparkSession, root: str) -> DataFrame:
    """ABC class of each customer by cumulative revenue share."""
    lake = Lake.shared(spark, root)
    return concentration.abc_class(lake.fact_orders, lake.dim_customers)


def revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense revenue ranks of customer states and product categories."""
    lake = Lake.shared(spark, root)
    return concentration.revenue_rank(lake.fact_orders, lake.dim_customers, lake.fact_order_items, lake.dim_products)


def top_state_concentration(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Revenue of the top n customer states and their share of all revenue."""
    lake = Lake.shared(spark, root)
    return concentration.top_state_concentration(lake.fact_orders, lake.dim_customers, n)


def filter_orders(
    spark: SparkSession,
    root: str,
    date_from: str | None = None,
    date_to: str | None = None,
    states: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Orders with customer location, filtered as the dashboard and API serve them."""
    lake = Lake.shared(spark, root)
    return reports.filter_orders(lake.fact_orders, lake.dim_customers, date_from, date_to, states, statuses)


def headline_kpis(
    spark: SparkSession,
    root: str,
    date_from: str | None = None,
    date_to: str | None = None,
    states: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    revenue_column: str = "payment_value",
) -> DataFrame:
    """Headline figures of a filtered order set."""
    lake = Lake.shared(spark, root)
    kept = reports.filter_orders(lake.fact_orders, lake.dim_customers, date_from, date_to, states, statuses)
    return reports.headline_kpis(kept, lake.fact_orders, revenue_column)


def monthly_trend(spark: SparkSession, root: str, year: int = 2018, statuses: Sequence[str] | None = None) -> DataFrame:
    """Revenue and orders for each month of a year, empty months as 0."""
    return reports.monthly_trend(Lake.shared(spark, root).fact_orders, year, statuses)


def quarterly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, revenue and average value per year and quarter."""
    return reports.quarterly_revenue(Lake.shared(spark, root).fact_orders)


def top_states(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Customer states with the most revenue."""
    lake = Lake.shared(spark, root)
    return reports.top_states(lake.fact_orders, lake.dim_customers, n)


def state_order_value(spark: SparkSession, root: str, min_orders: int = 100, n: int = 10) -> DataFrame:
    """States with the highest average delivered order value."""
    lake = Lake.shared(spark, root)
    return reports.state_order_value(lake.fact_orders, lake.dim_customers, min_orders, n)


def late_rate_by_state(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Delivered and late orders per state, worst first."""
    lake = Lake.shared(spark, root)
    return reports.late_rate_by_state(lake.fact_orders, lake.dim_customers, n)


def top_categories(
    spark: SparkSession,
    root: str,
    date_from: str | None = None,
    date_to: str | None = None,
    states: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Best categories by units, units × mean price, and filtered item revenue."""
    lake = Lake.shared(spark, root)
    filtered = any([date_from, date_to, reports._active(states), reports._active(statuses)])
    kept = reports.filter_orders(lake.fact_orders, lake.dim_customers, date_from, date_to, states, statuses) if filtered else None
    return reports.top_categories(lake.fact_order_items, lake.dim_products, kept)


def top_products(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Best-selling products by units sold."""
    return reports.top_products(Lake.shared(spark, root).dim_products, n)


def top_sellers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Sellers with the highest item revenue."""
    return reports.top_sellers(Lake.shared(spark, root).dim_sellers, n)


def revenue_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and average value per payment method combination."""
    return reports.revenue_by_payment(Lake.shared(spark, root).fact_orders)


def installment_profile(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """Average payment by installment count for the lowest counts."""
    return reports.installment_profile(Lake.shared(spark, root).fact_orders, n)


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per status with review and delivery figures."""
    return reports.status_summary(Lake.shared(spark, root).fact_orders)


def value_distribution(spark: SparkSession, root: str, lo: float = 0.0, hi: float = 1000.0, bins: int = 40) -> DataFrame:
    """Review score frequencies and a payment value histogram."""
    lake = Lake.shared(spark, root)
    return reports.value_distribution(lake.silver_reviews, lake.fact_orders, lo, hi, bins)


def sample_per_group(spark: SparkSession, root: str, n: int = 3, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Top customers by spend in each state."""
    return reports.sample_per_group(Lake.shared(spark, root, as_of).dim_customers, n)


def month_state_category(spark: SparkSession, root: str, year: int = 2018, n: int = 50) -> DataFrame:
    """Orders, revenue and review by month, state and category; top combinations."""
    lake = Lake.shared(spark, root)
    return reports.month_state_category(lake.fact_orders, lake.dim_customers, lake.fact_order_items, lake.dim_products, year, n)
