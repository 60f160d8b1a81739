"""Silver layer: typed, cleansed, one current row per business key.

Each builder takes landing rows (text payload plus ``source_file`` and
``file_modified``), keeps the newest landing version of each key, types the
fields leniently (bad values become NULL rather than failing the load) and,
where a child can arrive before its parent, adds inferred parent rows
flagged ``is_inferred = 1``. Lineage columns ride along so a stored silver
table still says which file each row came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import (
    hours_crossed,
    blank_to_null,
    money,
    number,
    strict_timestamp,
    surrogate_key,
    title_words,
    whole_number,
    zip5,
)
from emporium.operators.keys import latest_per_key, missing_parents, with_stubs

NEWEST = ("file_modified", "source_file")

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

SILVER_ORDERS_COLUMNS = (
    "order_id", "customer_id", "order_status", *ORDER_TIMES, "order_purchase_date",
    "actual_delivery_days", "estimated_delivery_days", "delivery_performance", "is_inferred",
)


def _lineage(df: DataFrame) -> list[str]:
    return [c for c in ("source_file", "file_modified", "checksum", "loaded_at") if c in df.columns]


def order_keys(items: DataFrame) -> DataFrame:
    """Trimmed, non-empty order ids referenced by order lines."""
    return items.select(blank_to_null("order_id").alias("order_id"))


def silver_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders, one per order id, plus stubs for lines' unknown orders."""
    keyed = orders.withColumn("order_id", blank_to_null("order_id")).where(F.col("order_id").isNotNull())
    real = type_orders(latest_per_key(keyed, ["order_id"], NEWEST))
    stubs = missing_parents(order_keys(items), real, "order_id").select(
        "order_id",
        F.lit("UNKNOWN").alias("customer_id"),
        F.lit("UNAVAILABLE").alias("order_status"),
        F.lit("PENDING").alias("delivery_performance"),
    )
    out = with_stubs(real, stubs)
    return out.select(*SILVER_ORDERS_COLUMNS, *_lineage(real))


def type_orders(latest: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Type landing order fields: status, the five times and day counts; ``more`` columns stay as they landed."""
    real = latest.select(
        "order_id",
        blank_to_null("customer_id").alias("customer_id"),
        F.upper(F.trim("order_status")).alias("order_status"),
        *[strict_timestamp(c).alias(c) for c in ORDER_TIMES],
        *_lineage(latest),
        *more,
    )
    return real.withColumns(
        {
            "order_purchase_date": F.to_date("order_purchase_timestamp"),
            "actual_delivery_days": F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp")),
            "estimated_delivery_days": F.datediff(F.to_date("order_estimated_delivery_date"), F.to_date("order_purchase_timestamp")),
            "delivery_performance": F.when(F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"), "ON_TIME")
            .when(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), "LATE")
            .otherwise("PENDING"),
        }
    )


def clean_customer_fields(df: DataFrame) -> DataFrame:
    """Normalise customer attributes: zip, city, state and quality flags."""
    raw_zip = blank_to_null("customer_zip_code_prefix")
    city = blank_to_null("customer_city")
    return df.select(
        "customer_id",
        blank_to_null("customer_unique_id").alias("customer_unique_id"),
        zip5(raw_zip).alias("customer_zip_code_prefix"),
        title_words(city).alias("customer_city"),
        F.upper(blank_to_null("customer_state")).alias("customer_state"),
        (raw_zip.isNull() | (F.length(raw_zip) < 3)).alias("is_invalid_zip"),
        city.isNull().alias("is_missing_city"),
        *_lineage(df),
    )


def silver_customers(customers: DataFrame, orders_silver: DataFrame) -> DataFrame:
    """Current customers plus stubs for customers known only from orders.

    One 'UNKNOWN' customer is always present: stub orders point at it.
    """
    keyed = customers.withColumn("customer_id", blank_to_null("customer_id")).where(F.col("customer_id").isNotNull())
    real = clean_customer_fields(latest_per_key(keyed, ["customer_id"], NEWEST))
    referenced = orders_silver.select("customer_id").where(F.col("customer_id") != "UNKNOWN")
    unknown = real.sparkSession.range(1).select(F.lit("UNKNOWN").alias("customer_id"))
    stub_ids = missing_parents(referenced.unionByName(unknown), real, "customer_id")
    stubs = stub_ids.select(
        "customer_id",
        F.lit("UNKNOWN").alias("customer_unique_id"),
        F.lit("00000").alias("customer_zip_code_prefix"),
        F.lit("Unknown").alias("customer_city"),
        F.lit("UN").alias("customer_state"),
        F.lit(False).alias("is_invalid_zip"),
        F.lit(False).alias("is_missing_city"),
    )
    return with_stubs(real, stubs)


def silver_order_items(items: DataFrame) -> DataFrame:
    """Typed order lines, one per (order_id, order_item_id), money as decimals."""
    keyed = items.withColumns(
        {"order_id": blank_to_null("order_id"), "order_item_id": whole_number("order_item_id")}
    ).where(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
    latest = latest_per_key(keyed, ["order_id", "order_item_id"], NEWEST)
    price = money("price")
    freight = money("freight_value")
    return latest.select(
        surrogate_key("order_id", "order_item_id").alias("order_item_key"),
        "order_id",
        "order_item_id",
        blank_to_null("product_id").alias("product_id"),
        blank_to_null("seller_id").alias("seller_id"),
        strict_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        price.alias("price"),
        freight.alias("freight_value"),
        (price + freight).cast("decimal(18,2)").alias("total_item_value"),
        F.when(price > 0, F.round(freight * 100 / price, 2).cast("double")).otherwise(F.lit(0.0)).alias("freight_percentage"),
        *_lineage(latest),
    )


def silver_payments(payments: DataFrame) -> DataFrame:
    """Typed payments, one per (order_id, payment_sequential).

    Lines without an order id or a whole-number sequence (for example
    non-CSV text that landed in the file) are left out here and returned
    by :func:`quarantined_payments`.
    """
    keyed = _payment_keys(payments).where(F.col("order_id").isNotNull() & F.col("payment_sequential").isNotNull())
    latest = latest_per_key(keyed, ["order_id", "payment_sequential"], NEWEST)
    value = money("payment_value")
    installments = whole_number("payment_installments")
    return latest.select(
        surrogate_key("order_id", "payment_sequential").alias("payment_key"),
        "order_id",
        "payment_sequential",
        F.lower(blank_to_null("payment_type")).alias("payment_type"),
        installments.alias("payment_installments"),
        value.alias("payment_value"),
        F.when(installments > 0, F.round(value / installments, 2)).otherwise(value).cast("decimal(18,2)").alias("installment_value"),
        *_lineage(latest),
    )


def _payment_keys(payments: DataFrame) -> DataFrame:
    return payments.withColumns(
        {"order_id": blank_to_null("order_id"), "payment_sequential": whole_number("payment_sequential")}
    )


def quarantined_payments(payments: DataFrame) -> DataFrame:
    """Payment lines that cannot be keyed, kept as they landed."""
    return payments.where(blank_to_null("order_id").isNull() | whole_number("payment_sequential").isNull())


SILVER_PRODUCTS_COLUMNS = (
    "product_id", "product_category_name", "name_length", "description_length", "photos_qty", "weight_g",
    "length_cm", "height_cm", "width_cm", "product_volume_cm3", "weight_category", "is_inferred",
)


def weight_class(weight) -> F.Column:
    """LIGHT up to 500 g, MEDIUM to 2000, HEAVY to 10000, else VERY_HEAVY (NULL too)."""
    return (
        F.when(weight <= 500, "LIGHT")
        .when(weight <= 2000, "MEDIUM")
        .when(weight <= 10000, "HEAVY")
        .otherwise("VERY_HEAVY")
    )


def silver_products(products: DataFrame, items_silver: DataFrame) -> DataFrame:
    """Current products plus stubs for products sold but never described."""
    keyed = products.withColumn("product_id", blank_to_null("product_id")).where(F.col("product_id").isNotNull())
    latest = latest_per_key(keyed, ["product_id"], NEWEST)
    dims = {c: number(f"product_{c}") for c in ("weight_g", "length_cm", "height_cm", "width_cm")}
    real = latest.select(
        "product_id",
        F.lower(blank_to_null("product_category_name")).alias("product_category_name"),
        whole_number("product_name_lenght").alias("name_length"),
        whole_number("product_description_lenght").alias("description_length"),
        F.coalesce(whole_number("product_photos_qty"), F.lit(0).cast("bigint")).alias("photos_qty"),
        *[v.alias(k) for k, v in dims.items()],
        *_lineage(latest),
    )
    real = real.withColumns(
        {
            "product_volume_cm3": F.coalesce("length_cm", F.lit(0.0)) * F.coalesce("height_cm", F.lit(0.0)) * F.coalesce("width_cm", F.lit(0.0)),
            "weight_category": weight_class(F.col("weight_g")),
        }
    )
    stubs = missing_parents(items_silver.select("product_id"), real, "product_id").select(
        "product_id",
        F.lit("unknown").alias("product_category_name"),
        F.lit(1).cast("bigint").alias("name_length"),
        F.lit(1).cast("bigint").alias("description_length"),
        F.lit(0).cast("bigint").alias("photos_qty"),
        *[F.lit(0.0).alias(c) for c in ("weight_g", "length_cm", "height_cm", "width_cm", "product_volume_cm3")],
        F.lit("LIGHT").alias("weight_category"),
    )
    return with_stubs(real, stubs).select(*SILVER_PRODUCTS_COLUMNS, *_lineage(real))


def sentiment(score) -> F.Column:
    return F.when(score >= 4, "POSITIVE").when(score == 3, "NEUTRAL").when(score <= 2, "NEGATIVE")


def silver_reviews(reviews: DataFrame) -> DataFrame:
    """Current reviews keyed by review id alone, with sentiment and response time."""
    keyed = reviews.withColumns(
        {"review_id": blank_to_null("review_id"), "order_id": F.trim("order_id")}
    ).where(F.col("review_id").isNotNull())
    latest = latest_per_key(keyed, ["review_id"], (*NEWEST, "order_id"))
    score = whole_number("review_score")
    created = strict_timestamp("review_creation_date")
    answered = strict_timestamp("review_answer_timestamp")
    message = F.col("review_comment_message")
    return latest.select(
        "review_id",
        "order_id",
        score.alias("review_score"),
        sentiment(score).alias("review_sentiment"),
        F.nullif(F.col("review_comment_title"), F.lit("")).alias("review_comment_title"),
        F.nullif(message, F.lit("")).alias("review_comment_message"),
        F.coalesce(message.rlike(r"\S"), F.lit(False)).alias("has_comment"),
        created.alias("review_creation_date"),
        answered.alias("review_answer_timestamp"),
        hours_crossed(created, answered).alias("response_time_hours"),
        *_lineage(latest),
    )


def silver_sellers(sellers: DataFrame, items_silver: DataFrame) -> DataFrame:
    """Current sellers plus stubs for sellers known only from order lines."""
    keyed = sellers.withColumn("seller_id", blank_to_null("seller_id")).where(F.col("seller_id").isNotNull())
    latest = latest_per_key(keyed, ["seller_id"], NEWEST)
    real = latest.select(
        "seller_id",
        zip5(F.trim("seller_zip_code_prefix")).alias("seller_zip_code_prefix"),
        title_words(blank_to_null("seller_city")).alias("seller_city"),
        F.upper(blank_to_null("seller_state")).alias("seller_state"),
        *_lineage(latest),
    )
    stubs = missing_parents(items_silver.select("seller_id"), real, "seller_id").select(
        "seller_id",
        F.lit("00000").alias("seller_zip_code_prefix"),
        F.lit("Unknown").alias("seller_city"),
        F.lit("UN").alias("seller_state"),
    )
    return with_stubs(real, stubs)
