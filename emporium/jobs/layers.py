"""Jobs that return a silver or gold table built from a landing folder.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
landing tables, and returns the table with its published columns. The
stored tables written by a refresh also carry lineage columns.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import bronze
from emporium.plans.lake import DEFAULT_AS_OF, Lake
from emporium.plans.refresh import CLUSTER_BY, write_table
from emporium.plans.silver import SILVER_ORDERS_COLUMNS, SILVER_PRODUCTS_COLUMNS
from emporium.session import run_folder, work_root

SILVER_COLUMNS = {
    "silver_orders": SILVER_ORDERS_COLUMNS,
    "silver_customers": ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                         "customer_state", "is_invalid_zip", "is_missing_city", "is_inferred"),
    "silver_order_items": ("order_item_key", "order_id", "order_item_id", "product_id", "seller_id",
                           "shipping_limit_date", "price", "freight_value", "total_item_value", "freight_percentage"),
    "silver_payments": ("payment_key", "order_id", "payment_sequential", "payment_type", "payment_installments",
                        "payment_value", "installment_value"),
    "silver_products": SILVER_PRODUCTS_COLUMNS,
    "silver_reviews": ("review_id", "order_id", "review_score", "review_sentiment", "review_comment_title",
                       "review_comment_message", "has_comment", "review_creation_date", "review_answer_timestamp",
                       "response_time_hours"),
    "silver_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "is_inferred"),
}


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the work root and read it back.

    Fact tables are clustered by purchase date on the way.
    """
    path = f"{run_folder(spark, 'tables')}/{name}"
    write_table(df, path, CLUSTER_BY.get(name))
    return spark.read.parquet(path)


# Landing feeds each silver table is built from.
SILVER_INPUTS = {
    "silver_orders": ("orders", "order_items"),
    "silver_customers": ("customers", "orders", "order_items"),
    "silver_order_items": ("order_items",),
    "silver_payments": ("payments",),
    "silver_products": ("products", "order_items"),
    "silver_reviews": ("reviews",),
    "silver_sellers": ("sellers", "order_items"),
}

_bronze_lock = threading.Lock()


def session_bronze(spark: SparkSession, root: str, feeds: tuple[str, ...]) -> DataFrame:
    """Bronze for this session and landing folder, each file loaded once.

    Loads are idempotent, so a later job asking for a feed already loaded
    finds nothing pending and reads what is there.
    """
    tag = hashlib.md5(root.encode("utf-8")).hexdigest()[:10]
    folder = f"{work_root(spark)}/bronze-{spark.sparkContext.applicationId}-{tag}"
    with _bronze_lock:
        bronze.load_feeds(spark, bronze.landing_feeds(spark, root, feeds), f"{folder}/bronze", f"{folder}/lineage")
    return spark.read.schema(bronze.BRONZE_SCHEMA).parquet(f"{folder}/bronze")


def _silver(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        feeds = SILVER_INPUTS[name]
        loaded = session_bronze(spark, root, feeds)
        lake = Lake(spark, root, feeds={f: bronze.payload_rows(loaded, f) for f in feeds})
        return stored(spark, getattr(lake, name), name).select(*SILVER_COLUMNS[name])

    job.__name__ = name
    job.__doc__ = (
        f"The cleansed {name.removeprefix('silver_').replace('_', ' ')} table, built from the bronze records of its feeds "
        "and written with their file, checksum and load time."
    )
    return job


silver_orders = _silver("silver_orders")
silver_customers = _silver("silver_customers")
silver_order_items = _silver("silver_order_items")
silver_payments = _silver("silver_payments")
silver_products = _silver("silver_products")
silver_reviews = _silver("silver_reviews")
silver_sellers = _silver("silver_sellers")


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with item, payment and review totals and margins."""
    return stored(spark, Lake.shared(spark, root).fact_orders, "fact_orders")


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per order line with its order's customer and date keys."""
    return stored(spark, Lake.shared(spark, root).fact_order_items, "fact_order_items")


def dim_customers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension with lifetime order statistics as of a date."""
    return stored(spark, Lake.shared(spark, root, as_of).dim_customers, "dim_customers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with English category and sales/review statistics."""
    return stored(spark, Lake.shared(spark, root).dim_products, "dim_products")


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension with state name and sales statistics."""
    return stored(spark, Lake.shared(spark, root).dim_sellers, "dim_sellers")


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """The reporting calendar."""
    return Lake.shared(spark, root).dim_time


def payment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Payment lines set aside by cleansing: no order id or no whole-number sequence."""
    from emporium.plans.silver import quarantined_payments

    return quarantined_payments(Lake.shared(spark, root).feed("payments"))


def convert_currency(amount, rate: float = 0.20, precision: int = 2):
    """amount × rate rounded half up to ``precision`` decimals, exactly on decimals."""
    return F.round(amount.cast("decimal(28,2)") * F.lit(str(rate)).cast("decimal(18,6)"), precision).cast(f"decimal(28,{precision})")


def order_value_converted(spark: SparkSession, root: str, rate: float = 0.20, precision: int = 2) -> DataFrame:
    """Order payment and total values converted at a fixed rate."""
    f = Lake.shared(spark, root).fact_orders
    return f.select(
        "order_id",
        convert_currency(F.col("payment_value"), rate, precision).alias("payment_value_converted"),
        convert_currency(F.col("total_value"), rate, precision).alias("total_value_converted"),
    )

