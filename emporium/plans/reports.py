"""Report queries behind the dashboard and its API: filters, top-k lists,
distributions and cohorts.

Top-k lists sort on the measure and then on a key, so ties resolve the same
way every run; Spark plans ``orderBy().limit()`` as a partial top-k per task
followed by a final merge of k rows each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.keys import with_scalars
from emporium.functions.columns import month_start

MONEY = "decimal(38,2)"


def _active(values: Sequence[str] | None) -> bool:
    return bool(values) and "all" not in values


def filter_orders(
    facts: DataFrame,
    customers: DataFrame,
    date_from: str | None = None,
    date_to: str | None = None,
    states: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Orders with customer location, filtered by date range, states and statuses.

    Empty lists, or lists containing 'all', do not filter. No status filter
    is implied.
    """
    j = facts.join(customers.select("customer_id", "customer_state", "customer_city"), "customer_id", "left")
    d = F.col("order_purchase_date")
    if date_from:
        j = j.where(d >= F.lit(date_from).cast("date"))
    if date_to:
        j = j.where(d <= F.lit(date_to).cast("date"))
    if _active(states):
        j = j.where(F.col("customer_state").isin(list(states)))
    if _active(statuses):
        j = j.where(F.col("order_status").isin(list(statuses)))
    return j.select(
        "order_id", "customer_id", "customer_state", "customer_city", "order_status", "order_purchase_date",
        "payment_value", "total_value", "avg_review_score", "delivery_performance",
    )


def headline_kpis(filtered: DataFrame, facts: DataFrame, revenue_column: str = "payment_value") -> DataFrame:
    """Revenue, orders, share of all orders, customers, review, date range."""
    if revenue_column not in ("payment_value", "total_value"):
        raise ValueError("revenue_column must be payment_value or total_value")
    one = filtered.agg(
        F.coalesce(F.sum(revenue_column), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.avg("avg_review_score"), F.lit(0.0)).alias("avg_review"),
        F.min("order_purchase_date").alias("first_date"),
        F.max("order_purchase_date").alias("last_date"),
    )
    total = facts.agg(F.count(F.lit(1)).alias("_all"))
    return with_scalars(one, total).select(
        "revenue", "orders",
        F.when(F.col("_all") > 0, F.col("orders") / F.col("_all")).otherwise(F.lit(0.0)).alias("order_share"),
        "customers", "avg_review", "first_date", "last_date",
    )


def in_year(date: str, year: int) -> Column:
    """A range of dates, which lets the scan skip files and row groups outside it."""
    return F.col(date).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def monthly_trend(facts: DataFrame, year: int = 2018, statuses: Sequence[str] | None = None) -> DataFrame:
    """Revenue and orders for each of the twelve months of ``year``."""
    f = facts.where(in_year("order_purchase_date", year))
    if _active(statuses):
        f = f.where(F.col("order_status").isin(list(statuses)))
    monthly = f.groupBy(month_start("order_purchase_date").alias("month")).agg(
        F.sum("payment_value").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    spine = facts.sparkSession.range(1, 13).select(F.make_date(F.lit(year), F.col("id").cast("int"), F.lit(1)).alias("month"))
    return spine.join(monthly, "month", "left").select(
        "month", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"), F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders")
    )


def quarterly_revenue(facts: DataFrame, limit: int = 20) -> DataFrame:
    """Delivered orders, revenue and average value per year and quarter."""
    f = facts.where((F.col("order_status") == "DELIVERED") & F.col("order_purchase_date").isNotNull())
    g = f.groupBy(F.year("order_purchase_date").alias("year"), F.quarter("order_purchase_date").alias("quarter")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("payment_value").cast(MONEY).alias("revenue")
    )
    return g.withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders")).orderBy("year", "quarter").limit(limit)


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first n rows in ``order`` with rank 1..n (the window sees n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _with_state(facts: DataFrame, customers: DataFrame) -> DataFrame:
    return facts.join(customers.select("customer_id", "customer_state"), "customer_id", "inner").where(
        F.col("customer_state").isNotNull()
    )


def top_states(facts: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """States with the most revenue, with order counts."""
    g = _with_state(facts, customers).groupBy("customer_state").agg(
        F.sum("payment_value").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    return _ranked(g, [F.col("revenue").desc(), F.col("customer_state").asc()], n).select("rank", "customer_state", "revenue", "orders")


def state_order_value(facts: DataFrame, customers: DataFrame, min_orders: int = 100, n: int = 10) -> DataFrame:
    """States with the highest mean delivered order value, among busy states."""
    f = _with_state(facts.where(F.col("order_status") == "DELIVERED"), customers)
    g = f.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("payment_value").cast("double").alias("avg_order_value")
    ).where(F.col("orders") > min_orders)
    return _ranked(g, [F.col("avg_order_value").desc(), F.col("customer_state").asc()], n).select(
        "rank", "customer_state", "orders", "avg_order_value"
    )


def late_rate_by_state(facts: DataFrame, customers: DataFrame, n: int = 15) -> DataFrame:
    """Delivered and late orders per state with the late percentage."""
    f = _with_state(facts.where(F.col("order_status") == "DELIVERED"), customers)
    g = f.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("delivery_performance") == "LATE").alias("late")
    ).withColumn("late_pct", F.round(F.col("late").cast("decimal(38,6)") * 100 / F.col("delivered"), 2).cast("double"))
    return _ranked(g, [F.col("late_pct").desc(), F.col("delivered").desc(), F.col("customer_state").asc()], n).select(
        "rank", "customer_state", "delivered", "late", "late_pct"
    )


def top_categories(lines: DataFrame, products: DataFrame, kept_orders: DataFrame | None = None) -> DataFrame:
    """Categories by units, by units × mean price, and by item revenue.

    ``kept_orders`` (order ids passing the report filters) restricts the
    item revenue list; it is applied as a semi join.
    """
    j = lines.join(products.select("product_id", F.col("category_name_english").alias("category")), "product_id", "inner")
    per = j.groupBy("category").agg(F.count(F.lit(1)).alias("_units"), F.avg("price").alias("_avg"))
    kept = j if kept_orders is None else j.join(kept_orders.select("order_id"), "order_id", "left_semi")
    rev = kept.groupBy("category").agg(F.sum("price").cast("double").alias("value"))

    def lst(df: DataFrame, metric: str, n: int) -> DataFrame:
        return _ranked(df, [F.col("value").desc(), F.col("category").asc()], n).select(
            F.lit(metric).alias("metric"), "rank", "category", "value"
        )

    units = per.select("category", F.col("_units").cast("double").alias("value"))
    units_value = per.select("category", (F.col("_units") * F.col("_avg")).cast("double").alias("value"))
    return lst(units, "units", 10).unionByName(lst(units_value, "units_value", 5)).unionByName(lst(rev, "item_revenue", 10))


def top_products(products: DataFrame, n: int = 8) -> DataFrame:
    """Best-selling individual products by units sold."""
    order = [F.col("units_sold").desc_nulls_last(), F.col("product_id").asc()]
    return _ranked(products, order, n).select("rank", "product_id", "category_name_english", "units_sold", "avg_price")


def top_sellers(sellers: DataFrame, n: int = 10) -> DataFrame:
    """Sellers with the highest item revenue."""
    order = [F.col("total_revenue").desc(), F.col("seller_id").asc()]
    return _ranked(sellers, order, n).select(
        "rank", "seller_id", "seller_city", "seller_state", "total_orders", "total_items_sold", "total_revenue"
    )


def revenue_by_payment(facts: DataFrame) -> DataFrame:
    """Orders, revenue and mean value per combination of payment methods."""
    g = facts.where(F.col("payment_type").isNotNull()).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("payment_value").cast(MONEY).alias("revenue")
    )
    return g.withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders"))


def installment_profile(facts: DataFrame, n: int = 12) -> DataFrame:
    """Mean payment per installment count, for the n lowest counts present."""
    g = facts.where(F.col("payment_count") > 0).groupBy(F.col("max_installments").alias("installments")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("payment_value").cast("double").alias("avg_payment")
    )
    return g.orderBy(F.col("installments").asc_nulls_last()).limit(n)


def status_summary(facts: DataFrame) -> DataFrame:
    """Orders and revenue per status; review and delivery days over reviewed orders."""
    reviewed = F.col("review_count") > 0
    return facts.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.avg(F.when(reviewed, F.col("avg_review_score"))).alias("avg_review"),
        F.avg(F.when(reviewed, F.col("actual_delivery_days"))).alias("avg_delivery_days"),
    )


def value_distribution(reviews: DataFrame, facts: DataFrame, lo: float = 0.0, hi: float = 1000.0, bins: int = 40) -> DataFrame:
    """Review score frequencies and a fixed-width histogram of payments.

    Payment buckets: 1..bins inside [lo, hi), 0 below, bins + 1 at or above
    hi; every bucket is listed, empty ones with 0.
    """
    scores = reviews.groupBy(F.col("review_score").alias("bucket")).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("review_score").alias("part"), "bucket", "count"
    )
    v = F.col("payment_value").cast("decimal(38,10)")
    b = (
        F.when(v < F.lit(lo), F.lit(0))
        .when(v >= F.lit(hi), F.lit(bins + 1))
        .otherwise(F.floor((v - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)) + 1)
        .cast("bigint")
    )
    counts = facts.where(F.col("payment_value").isNotNull()).groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    spine = facts.sparkSession.range(0, bins + 2).select(F.col("id").alias("bucket"))
    pay = spine.join(counts, "bucket", "left").select(
        F.lit("payment_value").alias("part"), "bucket", F.coalesce("count", F.lit(0).cast("bigint")).alias("count")
    )
    return scores.unionByName(pay)


def sample_per_group(customers: DataFrame, n: int = 3) -> DataFrame:
    """The first n customers of each state by spend.

    ``row_number() <= n`` lets Spark keep only n rows per state in each task
    before the shuffle, so a state holding most customers never reaches one
    task whole.
    """
    w = Window.partitionBy("customer_state").orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    return (
        customers.where(F.col("customer_state").isNotNull())
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("customer_state", "position", "customer_id", "total_spent", "total_orders")
    )


def month_state_category(
    facts: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame, year: int = 2018, n: int = 50
) -> DataFrame:
    """Orders, revenue and review by month, state and category for one year.

    An order counts once in each category it has lines in: lines are reduced
    to distinct (order, category) pairs before they meet the order facts.
    """
    f = facts.where(in_year("order_purchase_date", year)).select(
        "order_id", "customer_id", "order_purchase_date", "payment_value", "avg_review_score"
    )
    f = f.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    cats = lines.select("order_id", "product_id").join(
        products.select("product_id", F.col("category_name_english").alias("category")), "product_id", "inner"
    ).select("order_id", "category").distinct()
    g = f.join(cats, "order_id", "inner").groupBy(
        month_start("order_purchase_date").alias("month"), "customer_state", "category"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("payment_value").cast(MONEY).alias("revenue"),
        F.avg("avg_review_score").alias("avg_review"),
    )
    order = [F.col("revenue").desc(), F.col("month").asc(), F.col("customer_state").asc(), F.col("category").asc()]
    return _ranked(g, order, n).select("rank", "month", "customer_state", "category", "orders", "revenue", "avg_review")


def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cohort size and repeat purchase rate by month of a person's first purchase."""
    persons = customers.where(
        (F.col("is_inferred") == 0) & F.col("customer_unique_id").isNotNull() & (F.col("customer_id") != "UNKNOWN")
    ).select("customer_id", "customer_unique_id")
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("customer_id", "order_id", "order_purchase_timestamp")
    per = persons.join(bought, "customer_id", "inner").groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("_first"), F.count_distinct("order_id").alias("_orders")
    )
    g = per.groupBy(F.date_format("_first", "yyyy-MM").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"), F.count_if(F.col("_orders") > 1).alias("repeat_customers")
    )
    return g.withColumn("repeat_purchase_rate", F.col("repeat_customers") / F.col("cohort_size"))
