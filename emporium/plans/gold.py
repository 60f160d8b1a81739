"""Gold layer: the star schema the reports and models read.

Child tables are aggregated per order *before* they are joined to the
order, so a join never multiplies payments by lines. Aggregates and the
order table share the ``order_id`` key, so Spark joins them on one hash
partitioning. The only broadcast sides are the two lookup seeds and the
calendar, whose sizes are fixed and do not grow with the feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import date_key
from emporium.operators.lookup import lookup_state_name

FACT_ORDERS_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
    "order_estimated_delivery_date", "order_purchase_date", "order_date_key", "actual_delivery_days",
    "estimated_delivery_days", "delivery_performance", "total_items", "distinct_products", "distinct_sellers",
    "total_product_value", "total_freight", "total_value", "payment_value", "payment_count", "max_installments",
    "payment_type", "avg_review_score", "review_count", "profit_margin", "profit_margin_pct", "freight_ratio_pct",
)

def zero_money() -> F.Column:
    return F.lit(0).cast("decimal(28,2)")


def line_totals(items: DataFrame) -> DataFrame:
    """Per order: lines, distinct products and sellers, price, freight, total.

    Products and sellers are collected as sets, which are as small as an
    order; counting them as distinct would send every line three times.
    """
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("distinct_products"),
        F.size(F.collect_set("seller_id")).cast("bigint").alias("distinct_sellers"),
        F.sum("price").alias("total_product_value"),
        F.sum("freight_value").alias("total_freight"),
        F.sum("total_item_value").alias("total_value"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: amount paid, payments, most installments, sorted method list.

    The method list collects distinct values only, so its size is bounded by
    the number of payment methods, not by the number of rows.
    """
    types = F.array_sort(F.collect_set("payment_type"))
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_installments").alias("max_installments"),
        F.when(F.size(types) > 0, F.array_join(types, ", ")).alias("payment_type"),
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"), F.count(F.lit(1)).alias("review_count")
    )


def _pct(num, den) -> F.Column:
    """num / den × 100 rounded half up to 2 decimals; 0 unless den > 0."""
    return F.when(den > 0, F.round(num * 100 / den, 2).cast("double")).otherwise(F.lit(0.0))


def fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per silver order (stubs included) with child totals and margins."""
    o = orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date", "order_purchase_date", "actual_delivery_days",
        "estimated_delivery_days", "delivery_performance",
    )
    joined = (
        o.join(line_totals(items), "order_id", "left")
        .join(payment_totals(payments), "order_id", "left")
        .join(review_totals(reviews), "order_id", "left")
    )
    money_cols = ("total_product_value", "total_freight", "total_value", "payment_value")
    filled = joined.withColumns(
        {
            **{c: F.coalesce(F.col(c), zero_money()).cast("decimal(28,2)") for c in money_cols},
            **{c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("total_items", "distinct_products", "distinct_sellers", "payment_count", "max_installments", "review_count")},
            "avg_review_score": F.coalesce(F.col("avg_review_score"), F.lit(0.0)),
            "order_date_key": date_key("order_purchase_date"),
        }
    )
    out = filled.withColumns(
        {
            "profit_margin": (F.col("payment_value") - F.col("total_product_value") - F.col("total_freight")).cast("decimal(28,2)"),
            "profit_margin_pct": _pct(F.col("payment_value") - F.col("total_value"), F.col("total_value")),
            "freight_ratio_pct": _pct(F.col("total_freight"), F.col("total_product_value")),
        }
    )
    return out.select(*FACT_ORDERS_COLUMNS)


FACT_ORDER_ITEMS_COLUMNS = (
    "order_item_key", "order_id", "order_item_id", "product_id", "seller_id", "customer_id",
    "order_purchase_date", "order_date_key", "price", "freight_value", "total_item_value",
)


def fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order line with its order's customer and purchase date."""
    o = orders.select("order_id", "customer_id", "order_purchase_date")
    return items.join(o, "order_id", "inner").withColumn("order_date_key", date_key("order_purchase_date")).select(*FACT_ORDER_ITEMS_COLUMNS)


DIM_CUSTOMERS_COLUMNS = (
    "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "customer_state_name", "first_order_date", "last_order_date", "total_orders", "total_spent", "recency_days",
    "avg_order_value", "customer_lifetime_days", "valid_from", "valid_to", "is_current",
)


def dim_customers(customers: DataFrame, facts: DataFrame, states: DataFrame, as_of: dt.date | str = "2018-12-31") -> DataFrame:
    """Customer attributes, state name and lifetime order statistics."""
    stats = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("payment_value").alias("total_spent"),
    )
    as_of_date = F.lit(str(as_of)).cast("date")
    joined = lookup_state_name(customers.join(stats, "customer_id", "left"), states, "customer_state", "customer_state_name")
    out = joined.withColumns(
        {
            "total_orders": F.coalesce("total_orders", F.lit(0).cast("bigint")),
            "total_spent": F.coalesce("total_spent", zero_money()).cast("decimal(28,2)"),
            "recency_days": F.datediff(as_of_date, F.to_date("last_order_date")),
            "customer_lifetime_days": F.datediff(F.to_date("last_order_date"), F.to_date("first_order_date")),
            "valid_from": F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
            "is_current": F.lit(True),
        }
    ).withColumn(
        "avg_order_value",
        F.when(F.col("total_orders") > 0, F.round(F.col("total_spent") / F.col("total_orders"), 2).cast("double")).otherwise(F.lit(0.0)),
    )
    return out.select(*DIM_CUSTOMERS_COLUMNS)


DIM_PRODUCTS_COLUMNS = (
    "product_id", "product_category_name", "category_name_english", "weight_g", "length_cm", "height_cm",
    "width_cm", "product_volume_cm3", "weight_category", "photos_qty", "total_orders", "total_sold_quantity",
    "units_sold", "avg_price", "avg_freight", "avg_review_score", "total_reviews", "positive_reviews",
    "negative_reviews",
)


def dim_products(products: DataFrame, items: DataFrame, reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with English category, line statistics and review counts.

    A review counts once per line of its order, so a product sold twice in a
    reviewed order sees that review twice.
    """
    sales = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("order_item_id").alias("total_sold_quantity"),
        F.count(F.lit(1)).alias("units_sold"),
        F.avg("price").cast("double").alias("avg_price"),
        F.avg("freight_value").cast("double").alias("avg_freight"),
    )
    line_reviews = (
        items.where(F.col("product_id").isNotNull())
        .select("product_id", "order_id")
        .join(reviews.where(F.col("order_id").isNotNull()).select("order_id", "review_score"), "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.avg("review_score").alias("avg_review_score"),
            F.count(F.lit(1)).alias("total_reviews"),
            F.count_if(F.col("review_score") >= 4).alias("positive_reviews"),
            F.count_if(F.col("review_score") <= 2).alias("negative_reviews"),
        )
    )
    english = F.broadcast(categories.select("product_category_name", F.col("product_category_name_english").alias("category_name_english")))
    joined = products.join(english, "product_category_name", "left").join(sales, "product_id", "left").join(line_reviews, "product_id", "left")
    zero = F.lit(0).cast("bigint")
    out = joined.withColumns(
        {
            "category_name_english": F.coalesce("category_name_english", F.lit("Other")),
            "total_orders": F.coalesce("total_orders", zero),
            "total_sold_quantity": F.coalesce("total_sold_quantity", zero),
            "units_sold": F.coalesce("units_sold", zero),
            "avg_price": F.coalesce("avg_price", F.lit(0.0)),
            "avg_freight": F.coalesce("avg_freight", F.lit(0.0)),
            "avg_review_score": F.coalesce("avg_review_score", F.lit(0.0)),
            "total_reviews": F.coalesce("total_reviews", zero),
            "positive_reviews": F.coalesce("positive_reviews", zero),
            "negative_reviews": F.coalesce("negative_reviews", zero),
        }
    )
    return out.select(*DIM_PRODUCTS_COLUMNS)


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """English category name per product, as in the product dimension but without its statistics."""
    english = F.broadcast(categories.select("product_category_name", F.col("product_category_name_english").alias("english")))
    return products.join(english, "product_category_name", "left").select("product_id", F.coalesce("english", F.lit("Other")).alias("category_name_english"))


DIM_SELLERS_COLUMNS = (
    "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "seller_state_name", "total_orders",
    "total_items_sold", "total_revenue", "avg_item_price", "first_sale_date", "last_sale_date",
)


def dim_sellers(sellers: DataFrame, items: DataFrame, orders: DataFrame, states: DataFrame) -> DataFrame:
    """Sellers with location, state name and sales statistics."""
    lines = items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id", "price").join(
        orders.select("order_id", "order_purchase_timestamp"), "order_id", "inner"
    )
    sales = lines.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        F.sum("price").alias("total_revenue"),
        F.avg("price").cast("double").alias("avg_item_price"),
        F.min("order_purchase_timestamp").alias("first_sale_date"),
        F.max("order_purchase_timestamp").alias("last_sale_date"),
    )
    joined = lookup_state_name(sellers.join(sales, "seller_id", "left"), states, "seller_state", "seller_state_name")
    out = joined.withColumns(
        {
            "total_orders": F.coalesce("total_orders", F.lit(0).cast("bigint")),
            "total_items_sold": F.coalesce("total_items_sold", F.lit(0).cast("bigint")),
            "total_revenue": F.coalesce("total_revenue", zero_money()).cast("decimal(28,2)"),
        }
    )
    return out.select(*DIM_SELLERS_COLUMNS)


# Brazilian national holidays flagged in the calendar, 2017 and 2018.
HOLIDAYS = (
    "2017-01-01", "2017-02-27", "2017-02-28", "2017-04-14", "2017-04-21", "2017-05-01",
    "2017-09-07", "2017-10-12", "2017-11-02", "2017-11-15", "2017-12-25",
    "2018-01-01", "2018-02-12", "2018-02-13", "2018-03-30", "2018-04-21", "2018-05-01",
    "2018-09-07", "2018-10-12", "2018-11-02", "2018-11-15", "2018-12-25",
)


def dim_time(spark: SparkSession, start: str = "2016-01-01", end: str = "2025-12-31", holidays=HOLIDAYS, as_of: str = "2018-12-31") -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``.

    The calendar is generated by Spark from a date sequence; its size is set
    by the range, never by the data, so joining it by broadcast is safe.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))).alias("d")
    )
    hol = [F.lit(h).cast("date") for h in holidays]
    today = F.lit(as_of).cast("date")
    d = F.col("d")
    q = F.quarter(d)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.trunc(d, "week").alias("week_start_date"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        q.alias("quarter_number"),
        F.concat(F.lit("Q"), q.cast("string")).alias("quarter_name"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.year(d).alias("year_number"),
        F.concat(F.lit("FY"), F.year(d).cast("string"), F.lit("-Q"), q.cast("string")).alias("fiscal_period"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (d.isin(*hol) if hol else F.lit(False)).alias("is_holiday"),
        (d == today).alias("is_today"),
        ((F.trunc(d, "month") == F.trunc(today, "month")) & (d <= today)).alias("is_current_mtd"),
    )
