"""Model features built from the star schema, one row per customer, seller
or order. All of it is grouping and column arithmetic in Spark; models in
:mod:`emporium.plans.models` read these tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.keys import with_scalars
from emporium.plans.lake import DEFAULT_AS_OF

RFM_FEATURES = ("recency_days", "frequency", "monetary", "avg_order_value", "lifespan_days", "purchase_regularity")


def _clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _half_up(c: Column, scale: int) -> Column:
    """Round half up on the decimal form of a double."""
    return F.round(c.cast("decimal(38,12)"), scale).cast("double")


def predicted_clv(monetary: Column, lifespan_days: Column) -> Column:
    """round(average order value × orders × max(lifespan / 365, 1/12), 2).

    Average order value × orders is the order total, so the product is
    computed exactly on decimals from ``monetary``.
    """
    m = monetary.cast("decimal(38,2)")
    years = F.when(lifespan_days * 12 >= 365, m * lifespan_days / 365).otherwise(m / 12)
    return F.round(years, 2).cast("double")


def customer_rfm_features(facts: DataFrame, customers: DataFrame, as_of: str = DEFAULT_AS_OF, key: str = "customer_id") -> DataFrame:
    """Recency, frequency, monetary, lifespan, peak month and regularity per customer."""
    if key not in ("customer_id", "customer_unique_id"):
        raise ValueError("key must be customer_id or customer_unique_id")
    orders = facts.where((F.col("order_status") == "DELIVERED") & F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_purchase_date", "payment_value"
    )
    who = customers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")
    j = orders.join(who, "customer_id", "inner").withColumn("customer_key", F.col(key))
    per = j.groupBy("customer_key").agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("payment_value").cast("decimal(38,2)").alias("monetary"),
        F.avg("payment_value").cast("double").alias("avg_order_value"),
        F.count_distinct("order_purchase_date").alias("purchase_days"),
        F.max_by(F.struct("customer_state", "customer_city"), F.struct("order_purchase_timestamp", "order_id")).alias("_where"),
    )
    peak = (
        j.groupBy("customer_key", F.month("order_purchase_date").alias("_m"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("customer_key")
        .agg(F.max("_n").alias("peak_month_orders"))
    )
    as_of_date = F.lit(as_of).cast("date")
    out = per.join(peak, "customer_key").withColumns(
        {
            "recency_days": F.datediff(as_of_date, F.to_date("last_purchase")),
            "lifespan_days": F.datediff(F.to_date("last_purchase"), F.to_date("first_purchase")),
        }
    )
    regularity = F.when(
        F.col("lifespan_days") > 0,
        F.round(F.col("purchase_days").cast("decimal(38,10)") * 100 / F.col("lifespan_days"), 2).cast("double"),
    ).otherwise(F.lit(0.0))
    return out.select(
        "customer_key", "first_purchase", "last_purchase", "frequency", "monetary", "avg_order_value", "purchase_days",
        "recency_days", "lifespan_days", "peak_month_orders", regularity.alias("purchase_regularity"),
        predicted_clv(F.col("monetary"), F.col("lifespan_days")).alias("predicted_clv"),
        F.col("_where.customer_state").alias("customer_state"), F.col("_where.customer_city").alias("customer_city"),
    )


def standardize(df: DataFrame, features: Sequence[str], key: str, prefix: str = "z_") -> DataFrame:
    """Nulls to 0, then (x − mean) / population deviation; 0 where it is 0.

    The means and deviations are one aggregate row, joined back by broadcast.
    """
    filled = df.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    stats = filled.agg(*[F.avg(c).alias(f"_m_{c}") for c in features], *[F.stddev_pop(c).alias(f"_s_{c}") for c in features])
    j = with_scalars(filled, stats)
    return j.select(
        key,
        *[
            F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0)).alias(f"{prefix}{c}")
            for c in features
        ],
    )


BEHAVIOR_FEATURES = ("avg_order_value", "avg_installments", "freight_ratio", "avg_review_score", "avg_delivery_delta")


def behavior_features(facts: DataFrame) -> DataFrame:
    """Per customer, delivered orders: value, installments, review, delay, freight ratio."""
    d = facts.where(F.col("order_status") == "DELIVERED")
    delta = F.coalesce(F.col("actual_delivery_days") - F.col("estimated_delivery_days"), F.lit(0))
    g = d.groupBy("customer_id").agg(
        F.avg("payment_value").cast("double").alias("avg_order_value"),
        F.avg("max_installments").alias("avg_installments"),
        F.avg("avg_review_score").alias("avg_review_score"),
        F.avg(delta).alias("avg_delivery_delta"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_freight").alias("_freight"),
        F.sum("total_value").alias("_total"),
    )
    divisor = F.when(F.col("_total") == 0, F.lit(1)).otherwise(F.col("_total"))
    ratio = _half_up(_clip(F.col("_freight").cast("double") / divisor.cast("double"), 0.0, 1.0), 4)
    return g.select(
        "customer_id",
        "avg_order_value",
        F.coalesce("avg_installments", F.lit(1.0)).alias("avg_installments"),
        F.coalesce("avg_review_score", F.lit(3.0)).alias("avg_review_score"),
        F.coalesce("avg_delivery_delta", F.lit(0.0)).alias("avg_delivery_delta"),
        "order_count",
        ratio.alias("freight_ratio"),
    )


def behavior_label(value, installments, review, delta, freight) -> Column:
    """The first matching behaviour rule, applied to (cluster) means."""
    return (
        F.when((review >= 4) & (installments <= 2), "Premium Cash Buyer")
        .when((review >= 4) & (installments > 3), "Satisfied Credit Shopper")
        .when((review < 2.5) | (delta > 10), "Detractor / Poor Experience")
        .when((value > 300) & (installments > 4), "High-Value Installment Buyer")
        .when(freight > 0.25, "Remote / High-Freight Buyer")
        .when((review >= 3.5) & (value < 100), "Convenience Budget Buyer")
        .otherwise("Average Buyer")
    )


def delay_features(facts: DataFrame) -> DataFrame:
    """Delivered or canceled orders with both delivery day counts, labelled late or not."""
    f = facts.where(
        F.col("order_status").isin("DELIVERED", "CANCELED")
        & F.col("actual_delivery_days").isNotNull()
        & F.col("estimated_delivery_days").isNotNull()
    )
    return f.select(
        "order_id",
        (F.col("actual_delivery_days") > F.col("estimated_delivery_days")).cast("int").alias("is_late"),
        F.col("total_freight").cast("double").alias("total_freight"),
        F.col("payment_value").cast("double").alias("payment_value"),
        "estimated_delivery_days",
        F.month("order_purchase_date").alias("purchase_month"),
        F.dayofweek("order_purchase_date").isin(1, 7).cast("int").alias("is_weekend_purchase"),
        "actual_delivery_days",
    )


def order_time_features(facts: DataFrame) -> DataFrame:
    """What is known about an order's delivery when it is placed."""
    return facts.select(
        "order_id",
        F.col("total_freight").cast("double").alias("total_freight"),
        F.col("payment_value").cast("double").alias("payment_value"),
        "estimated_delivery_days",
        F.month("order_purchase_date").alias("purchase_month"),
        F.dayofweek("order_purchase_date").isin(1, 7).cast("int").alias("is_weekend_purchase"),
    )


def with_distance(features: DataFrame, distances: DataFrame) -> DataFrame:
    """Adds the distance to each order's farthest seller, -1 where it is unknown."""
    farthest = distances.groupBy("order_id").agg(F.max("distance_km").alias("distance_km"))
    return features.join(farthest, "order_id", "left").fillna(-1.0, ["distance_km"])


DELAY_FEATURES = ("total_freight", "payment_value", "estimated_delivery_days", "purchase_month", "is_weekend_purchase")


def seller_features(sellers: DataFrame, lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Per seller: sales figures plus per-line review, delay and cancellation means."""
    o = facts.select(
        "order_id",
        "avg_review_score",
        F.coalesce(F.col("actual_delivery_days") - F.col("estimated_delivery_days"), F.lit(0)).alias("_delay"),
        F.coalesce(F.col("order_status").isin("CANCELED", "UNAVAILABLE"), F.lit(False)).cast("int").alias("_cancel"),
    )
    per = (
        lines.where(F.col("seller_id").isNotNull())
        .select("seller_id", "order_id")
        .join(o, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.avg("avg_review_score").alias("avg_review_score"),
            F.avg("_delay").alias("avg_delivery_delay"),
            (F.avg("_cancel") * 100).alias("cancellation_rate"),
        )
    )
    j = sellers.join(per, "seller_id", "left")
    return j.select(
        "seller_id", "seller_city", "seller_state", "total_revenue", "total_orders", "total_items_sold", "avg_item_price",
        F.coalesce("avg_review_score", F.lit(3.0)).alias("avg_review_score"),
        F.coalesce("avg_delivery_delay", F.lit(0.0)).alias("avg_delivery_delay"),
        F.coalesce("cancellation_rate", F.lit(0.0)).alias("cancellation_rate"),
    )


def seller_risk_score(review: Column, delay: Column, cancel: Column) -> Column:
    """0.4·(5 − clip(review,1,5)) + 0.35·clip(delay,0,30)/30 + 0.25·clip(cancel,0,100)/100."""
    score = (
        F.lit(0.4) * (F.lit(5.0) - _clip(review, 1.0, 5.0))
        + F.lit(0.35) * _clip(delay, 0.0, 30.0) / 30
        + F.lit(0.25) * _clip(cancel, 0.0, 100.0) / 100
    )
    return _half_up(score, 4)


SELLER_FEATURES = ("total_revenue", "total_orders", "avg_review_score", "avg_delivery_delay", "cancellation_rate")


def seller_label(revenue, orders, review, delay, cancel) -> Column:
    """The first matching seller rule, applied to (cluster) means."""
    return (
        F.when((review >= 4) & (delay <= 2) & (cancel < 3), "Top-Tier Reliable Seller")
        .when((orders > 100) & (delay > 7), "High-Volume / Chronically Delayed")
        .when((review < 2.5) | (cancel > 10), "High-Risk / Poor Quality")
        .when((revenue > 50000) & (review >= 3.5), "Established High-Revenue Seller")
        .when(orders < 10, "Low-Activity Seller")
        .otherwise("Average Seller")
    )


def satisfaction_features(facts: DataFrame) -> DataFrame:
    """Delivered orders with delay, freight ratio, installments, payment and label."""
    d = facts.where(F.col("order_status") == "DELIVERED")
    pay = F.col("payment_value").cast("double")
    divisor = F.when(pay == 0, F.lit(1.0)).otherwise(pay)
    score = F.col("avg_review_score")
    label = F.when(F.col("review_count") > 0, F.when(score >= 4, "POSITIVE").when(score >= 3, "NEUTRAL").otherwise("NEGATIVE"))
    return d.select(
        "order_id",
        F.coalesce(F.col("actual_delivery_days") - F.col("estimated_delivery_days"), F.lit(0)).cast("int").alias("delivery_delta"),
        _half_up(_clip(F.col("total_freight").cast("double") / divisor, 0.0, 1.0), 4).alias("freight_ratio"),
        "max_installments",
        pay.alias("payment_value"),
        label.alias("label"),
    )


SATISFACTION_FEATURES = ("delivery_delta", "freight_ratio", "max_installments", "payment_value")


def risk_tier(p: Column) -> Column:
    """LOW up to 0.35 (0 included), MEDIUM up to 0.65, else HIGH."""
    return F.when(p <= 0.35, "LOW RISK").when(p <= 0.65, "MEDIUM RISK").otherwise("HIGH RISK")
