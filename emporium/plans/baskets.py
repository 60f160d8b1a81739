"""Products bought together, and orders whose payments do not match their cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.keys import with_scalars


def bought_together(lines: DataFrame) -> DataFrame:
    """Every ordered pair of products that share an order, with confidence and lift.

    Pairs are counted one way round and mirrored afterwards. They are summed
    before the shuffle and only then meet the products' own counts, so a
    product in a third of all baskets adds one row per partner, not per basket.
    """
    baskets = lines.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    alone = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("order_id").alias("n_baskets"))
    other = baskets.withColumnRenamed("product_id", "other_product_id")
    pairs = baskets.join(other, "order_id").where("product_id < other_product_id").groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("orders_together"))
    ways = F.array(F.struct("product_id", "other_product_id"), F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))
    both = pairs.select(F.inline(ways), "orders_together")
    counted = both.join(alone, "product_id").join(alone.select(F.col("product_id").alias("other_product_id"), F.col("n").alias("n_other")), "other_product_id")
    confidence = F.col("orders_together") / F.col("n")
    return with_scalars(counted, total).select(
        "product_id", "other_product_id", "orders_together", confidence.alias("confidence"), (confidence / (F.col("n_other") / F.col("n_baskets"))).alias("lift")
    )


def payment_reconciliation(lines: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders that were not paid exactly what their lines cost, lines or payments missing included."""
    due = lines.groupBy("order_id").agg(F.coalesce(F.sum("total_item_value"), F.lit(0)).cast("decimal(38,2)").alias("due"))
    paid = payments.groupBy("order_id").agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(38,2)").alias("paid"))
    both = due.join(paid, "order_id", "full_outer")
    nothing = F.lit(0).cast("decimal(38,2)")
    result = F.when(F.col("paid").isNull(), "NO_PAYMENT").when(F.col("due").isNull(), "NO_ITEMS").when(F.col("paid") < F.col("due"), "UNDERPAID").when(F.col("paid") > F.col("due"), "OVERPAID")
    open_ = both.withColumn("result", result).where("result IS NOT NULL")
    amounts = {"amount_due": F.coalesce("due", nothing), "amount_paid": F.coalesce("paid", nothing)}
    found = open_.join(orders.select("order_id", "order_status"), "order_id", "left").withColumns(amounts)
    return found.select("order_id", "order_status", *amounts, (F.col("amount_paid") - F.col("amount_due")).cast("decimal(38,2)").alias("difference"), "result")
