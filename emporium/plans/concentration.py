"""Revenue concentration: Pareto curve, top share, ABC classes, ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.keys import with_scalars
from emporium.operators.ranking import cumulative_by_key

MONEY = "decimal(38,2)"


def customer_revenue(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer row, 0 for customers without orders."""
    per = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.sum("payment_value").alias("_rev"))
    return customers.select("customer_id").join(per, "customer_id", "left").select(
        "customer_id", F.coalesce("_rev", F.lit(0)).cast(MONEY).alias("revenue")
    )


def _share_table(revenue: DataFrame) -> DataFrame:
    """Per distinct revenue: customers and revenue at or above it."""
    return cumulative_by_key(
        revenue, "revenue", {"customers": F.count(F.lit(1)), "amount": F.sum("revenue")}, descending=True
    )


def _pareto(facts: DataFrame, customers: DataFrame) -> DataFrame:
    rev = customer_revenue(facts, customers)
    table = _share_table(rev).select("revenue", "amount_through")
    total = rev.agg(F.sum("revenue").alias("_total"))
    return with_scalars(rev.join(table, "revenue", "left"), total)


def customer_pareto(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's revenue and the share of all revenue held by customers
    earning at least as much. Ties share a value."""
    p = _pareto(facts, customers)
    share = F.when(F.col("_total") != 0, F.col("amount_through").cast("double") / F.col("_total").cast("double")).otherwise(F.lit(0.0))
    return p.select("customer_id", "revenue", share.alias("cumulative_share"))


def abc_class(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """A up to 80% cumulative share, B up to 95%, C the rest.

    The class boundaries are tested exactly on decimals (share ≤ 0.80 as
    amount × 100 ≤ total × 80), not on the rounded double share.
    """
    p = _pareto(facts, customers)
    amount, total = F.col("amount_through") * 100, F.col("_total")
    share = F.when(total != 0, F.col("amount_through").cast("double") / total.cast("double")).otherwise(F.lit(0.0))
    cls = (
        F.when((total == 0) | (amount <= total * 80), "A - High Value")
        .when(amount <= total * 95, "B - Medium Value")
        .otherwise("C - Low Value")
    )
    return p.select("customer_id", "revenue", share.alias("cumulative_share"), cls.alias("abc_class"))


def top_share(facts: DataFrame, customers: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Revenue of the top ``fraction`` of customers, ties at the cut kept."""
    rev = customer_revenue(facts, customers)
    totals = rev.agg(F.count(F.lit(1)).alias("total_customers"), F.sum("revenue").alias("_all"))
    n = F.round(F.col("total_customers").cast("decimal(38,10)") * F.lit(str(fraction)).cast("decimal(20,10)"), 0).cast("bigint")
    totals = totals.withColumn("top_n", n)
    table = _share_table(rev)
    # The cut value: the distinct revenue whose range of positions holds the n-th customer.
    cut = with_scalars(table, totals).where(
        (F.col("customers_before") < F.col("top_n")) & (F.col("customers_through") >= F.col("top_n"))
    ).select(F.col("customers_through").alias("top_customers"), F.col("amount_through").alias("top_revenue"))
    # Both sides hold at most one row.
    joined = totals.join(F.broadcast(cut), F.lit(True), "left")
    return joined.select(
        "total_customers", "top_n",
        F.coalesce("top_customers", F.lit(0).cast("bigint")).alias("top_customers"),
        F.coalesce("top_revenue", F.lit(0)).cast(MONEY).alias("top_revenue"),
        F.when(F.col("_all") != 0, F.coalesce(F.col("top_revenue"), F.lit(0)).cast("double") / F.col("_all").cast("double")).otherwise(F.lit(0.0)).alias("contribution"),
    )


def state_revenue(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer state (orders without a customer row left out)."""
    return (
        facts.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
        .groupBy(F.col("customer_state").alias("member"))
        .agg(F.sum("payment_value").cast(MONEY).alias("revenue"))
    )


def category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    return (
        lines.join(products.select("product_id", "category_name_english"), "product_id", "inner")
        .groupBy(F.col("category_name_english").alias("member"))
        .agg(F.sum("price").cast(MONEY).alias("revenue"))
    )


def revenue_rank(facts: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Dense revenue ranks of states (by payments) and categories (by price).

    Both inputs are aggregates with one row per state or category, so the
    ranking window partitions by dimension over a few dozen rows.
    """
    both = state_revenue(facts, customers).withColumn("dimension", F.lit("state")).unionByName(
        category_revenue(lines, products).withColumn("dimension", F.lit("category"))
    )
    w = Window.partitionBy("dimension").orderBy(F.col("revenue").desc())
    return both.select("dimension", "member", "revenue", F.dense_rank().over(w).alias("revenue_rank"))


def top_state_concentration(facts: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """Revenue of the top ``n`` states (ties at the cut kept) and its share."""
    states = state_revenue(facts, customers)
    # One row per state: the unpartitioned window spans a few dozen rows.
    w = Window.orderBy(F.col("revenue").desc())
    ranked = states.withColumn("_rank", F.rank().over(w))
    top = ranked.where(F.col("_rank") <= n).agg(
        F.count(F.lit(1)).alias("top_states"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("top_revenue")
    )
    total = facts.agg(F.sum("payment_value").cast("double").alias("_all"))
    return with_scalars(top, total).select(
        "top_states", "top_revenue",
        F.when(F.col("_all") != 0, F.col("top_revenue").cast("double") / F.col("_all")).otherwise(F.lit(0.0)).alias("concentration"),
    )
