"""History and incremental jobs: customer address history and the daily
incremental merge of silver orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import incremental
from emporium.plans.lake import Lake
from emporium.plans.silver import SILVER_ORDERS_COLUMNS
from emporium.session import run_folder


def customer_address_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of customer addresses, written and read back."""
    history = incremental.address_history(Lake.shared(spark, root).feed("customers"))
    path = f"{run_folder(spark, 'history')}/snap_customers"
    history.write.parquet(path)
    return spark.read.parquet(path)


def silver_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders maintained by merging each landing day in turn."""
    lake = Lake.shared(spark, root)
    stored = incremental.apply_daily(spark, lake.feed("orders"), lake.feed("order_items"), run_folder(spark, "incremental"))
    return stored.select(*SILVER_ORDERS_COLUMNS)
