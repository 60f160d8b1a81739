"""The marketplace's landing feeds and lookup seeds.

A landing table holds one row per CSV line of a feed, every payload field
as the text it had in the file, plus ``source_file`` (the landing path) and
``file_modified`` (when the file landed). A NULL payload field means the
file's header lacked the column or the line was short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Feed:
    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    expected: tuple[str, ...]


# The eight feeds: payload columns in file order, business key, and the
# columns the load configuration declares as expected in every file.
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed(
            "orders",
            ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
             "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"),
            ("order_id",),
            ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
        ),
        Feed(
            "customers",
            ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
            ("customer_id",),
            ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
        ),
        Feed(
            "order_items",
            ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
            ("order_id", "order_item_id"),
            ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
        ),
        Feed(
            "payments",
            ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
            ("order_id", "payment_sequential"),
            ("order_id", "payment_type", "payment_value"),
        ),
        Feed(
            "products",
            ("product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
             "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
             "product_width_cm", "product_video_qty"),
            ("product_id",),
            ("product_id", "product_category_name"),
        ),
        Feed(
            "reviews",
            ("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
             "review_creation_date", "review_answer_timestamp"),
            ("review_id",),
            ("review_id", "order_id", "review_score"),
        ),
        Feed(
            "sellers",
            ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
            ("seller_id",),
            ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
        ),
        Feed(
            "geolocation",
            ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
             "geolocation_state"),
            (),
            ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
        ),
    )
}

LINEAGE = ("source_file", "file_modified")


def feed_path(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/raw_{feed}.parquet"


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Landing rows of one feed, payload columns in file order then lineage."""
    cols = list(FEEDS[feed].columns) + list(LINEAGE)
    return spark.read.parquet(feed_path(root, feed)).select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any other table kept next to the feeds (seeds, usage logs)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
