"""Business measures over the star schema, by month or any other grouping.

Each function takes gold DataFrames and returns one row per group. ``by``
names the grouping columns: any column of the facts (join a dimension first to
group by its attributes, such as the customer's state), ``order_month`` or
``order_year``. Ratios are 0 when their divisor is 0. Orders without a
purchase time fall into the NULL month, which is its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from emporium.operators.keys import with_scalars
from emporium.functions.columns import format_brl, month_start, safe_ratio


MONTH = ("order_month",)


def _grouped(df: DataFrame, by: Sequence[str]) -> GroupedData:
    periods = {"order_month": month_start("order_purchase_date"), "order_year": F.year("order_purchase_date")}
    return df.withColumns({name: period for name, period in periods.items() if name in by}).groupBy(*by)


def _sum38(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


def revenue_kpis(facts: DataFrame, by: Sequence[str] = MONTH) -> DataFrame:
    """Revenue, per-order and per-customer revenue, margins, freight share."""
    g = _grouped(facts, by).agg(
        _sum38("payment_value").alias("total_revenue"),
        F.count(F.lit(1)).alias("_orders"),
        F.count_distinct("customer_id").alias("_customers"),
        _sum38("total_product_value").alias("total_product_value"),
        _sum38("total_freight").alias("total_freight"),
        _sum38("profit_margin").alias("total_profit_margin"),
        F.avg("profit_margin_pct").alias("avg_profit_margin_pct"),
    )
    return g.select(
        *by,
        "total_revenue",
        format_brl("total_revenue").alias("total_revenue_formatted"),
        safe_ratio("total_revenue", "_orders").alias("revenue_per_order"),
        safe_ratio("total_revenue", "_customers").alias("revenue_per_customer"),
        "total_product_value",
        "total_freight",
        "total_profit_margin",
        "avg_profit_margin_pct",
        safe_ratio("total_freight", "total_product_value").alias("freight_share_of_product"),
    )


def order_kpis(facts: DataFrame, by: Sequence[str] = MONTH) -> DataFrame:
    """Orders, lines, average order value, items per order and basket size.

    Lines per group are the sum of each order's line count, which equals
    counting the line facts by their order's group without a join.
    """
    g = _grouped(facts, by).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_items").cast("bigint").alias("total_order_items"),
        F.sum("payment_value").alias("_revenue"),
        F.avg(F.when(F.col("total_items") > 0, F.col("total_product_value"))).alias("_basket"),
    )
    return g.select(
        *by,
        "total_orders",
        "total_order_items",
        safe_ratio("_revenue", "total_orders").alias("average_order_value"),
        safe_ratio("total_order_items", "total_orders").alias("average_items_per_order"),
        F.coalesce(F.col("_basket").cast("double"), F.lit(0.0)).alias("average_basket_size"),
    )


def customer_kpis(facts: DataFrame, customers: DataFrame, by: Sequence[str] = MONTH) -> DataFrame:
    """Active customers, customer base, average review, five-star share."""
    base = customers.agg(F.count(F.lit(1)).alias("total_customer_base"))
    g = _grouped(facts, by).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.avg("avg_review_score").alias("average_review_score"),
        F.count_if(F.col("avg_review_score") >= 4.5).alias("_five"),
        F.count(F.lit(1)).alias("_orders"),
    )
    return with_scalars(g, base).select(
        *by, "active_customers", "total_customer_base", "average_review_score",
        safe_ratio("_five", "_orders").alias("five_star_share"),
    )


def product_kpis(lines: DataFrame, products: DataFrame, by: Sequence[str] = ("category_name_english",)) -> DataFrame:
    """Products sold, revenue, freight, price, review rate and rank by product attributes.

    Lines are summed per product before they meet the products. Groups
    without any line are left out.
    """
    with_freight = F.sum(F.col("price") + F.col("freight_value"))
    sales = lines.groupBy("product_id").agg(
        F.sum("price").alias("_price"), F.count("price").alias("_priced"), F.sum("freight_value").alias("_freight"), with_freight.alias("_both"),
        F.count(F.lit(1)).alias("_lines"),
    )
    g = products.join(sales, "product_id", "left").groupBy(*by).agg(
        F.count("_lines").alias("products_sold"),
        _sum38("_price").alias("item_revenue"),
        _sum38("_freight").alias("item_freight"),
        _sum38("_both").alias("revenue_with_freight"),
        F.try_divide(F.sum("_price").cast("double"), F.sum("_priced")).alias("average_item_price"),
        F.sum("positive_reviews").alias("_pos"),
        F.sum("total_reviews").alias("_all"),
    )
    # One row per group: the ranking window spans the list of groups only.
    rank = Window.orderBy(F.col("item_revenue").desc())
    return g.where("products_sold > 0").select(
        *by, "products_sold", "item_revenue", "item_freight", "revenue_with_freight", "average_item_price",
        safe_ratio("_pos", "_all").alias("positive_review_rate"), F.dense_rank().over(rank).alias("price_rank"),
    )


def seller_kpis(lines: DataFrame, by: Sequence[str] = MONTH) -> DataFrame:
    """Active sellers, revenue and items per seller, top seller revenue per group.

    Aggregated per group and seller first, so the distinct seller count and
    the top seller come from one small second-level aggregate.
    """
    per_seller = _grouped(lines, (*by, "seller_id")).agg(
        F.sum("price").alias("_rev"), F.count(F.lit(1)).alias("_lines")
    )
    g = per_seller.groupBy(*by).agg(
        F.count("seller_id").alias("active_sellers"),
        _sum38("_rev").alias("seller_revenue"),
        F.sum("_lines").alias("_lines"),
        F.max(F.when(F.col("seller_id").isNotNull(), F.col("_rev"))).cast("decimal(38,2)").alias("top_seller_revenue"),
    )
    return g.select(
        *by, "active_sellers", "seller_revenue",
        safe_ratio("seller_revenue", "active_sellers").alias("revenue_per_seller"),
        safe_ratio("_lines", "active_sellers").alias("items_per_seller"),
        "top_seller_revenue",
    )


def delivery_kpis(facts: DataFrame, by: Sequence[str] = MONTH) -> DataFrame:
    """On-time, late and pending orders and rates, delivery days, estimate gap."""
    perf = F.col("delivery_performance")
    g = _grouped(facts, by).agg(
        F.count_if(perf == "ON_TIME").alias("on_time_orders"),
        F.count_if(perf == "LATE").alias("late_orders"),
        F.count_if(perf == "PENDING").alias("pending_orders"),
        F.count(F.lit(1)).alias("_orders"),
        F.avg("actual_delivery_days").alias("avg_delivery_days"),
        F.avg("estimated_delivery_days").alias("_est"),
    )
    gap = F.col("_est") - F.col("avg_delivery_days")
    return g.select(
        *by, "on_time_orders", "late_orders", "pending_orders",
        safe_ratio("on_time_orders", "_orders").alias("on_time_rate"),
        safe_ratio("late_orders", "_orders").alias("late_rate"),
        "avg_delivery_days",
        gap.alias("delivery_gap"),
        F.when(gap >= 0, "Within SLA").when(gap < 0, "SLA Breached").alias("sla_status"),
    )


def order_funnel(orders: DataFrame, by: Sequence[str] = MONTH) -> DataFrame:
    """Orders per status stage, cancellation and fulfilment rates."""
    s = F.col("order_status")
    g = _grouped(orders, by).agg(
        F.count(F.lit(1)).alias("all_orders"),
        F.count_if(s == "DELIVERED").alias("orders_delivered"),
        F.count_if(s == "SHIPPED").alias("orders_shipped"),
        F.count_if(s == "CANCELED").alias("orders_canceled"),
        F.count_if(s == "PROCESSING").alias("orders_processing"),
        F.count_if(s == "INVOICED").alias("orders_invoiced"),
    )
    return g.withColumns(
        {
            "cancellation_rate": safe_ratio("orders_canceled", "all_orders"),
            "fulfillment_rate": safe_ratio("orders_delivered", "all_orders"),
        }
    )


def payment_mix(facts: DataFrame, by: Sequence[str] = MONTH) -> DataFrame:
    """Revenue per payment method (mixed orders count under each), card share."""
    t = F.col("payment_type")

    def paid_by(method: str) -> F.Column:
        return F.coalesce(F.sum(F.when(t.contains(method), F.col("payment_value"))), F.lit(0)).cast("decimal(38,2)")

    g = _grouped(facts, by).agg(
        paid_by("credit_card").alias("revenue_credit_card"),
        paid_by("boleto").alias("revenue_boleto"),
        paid_by("debit_card").alias("revenue_debit_card"),
        paid_by("voucher").alias("revenue_voucher"),
        F.sum("payment_value").alias("_all"),
        F.avg("max_installments").alias("avg_installments"),
    )
    return g.select(
        *by, "revenue_credit_card", "revenue_boleto", "revenue_debit_card", "revenue_voucher",
        safe_ratio("revenue_credit_card", "_all").alias("credit_card_share"), "avg_installments",
    )


def review_kpis(facts: DataFrame, by: Sequence[str] = MONTH) -> DataFrame:
    """Average score, low and high review orders, satisfaction rate."""
    r = F.col("avg_review_score")
    g = _grouped(facts, by).agg(
        F.avg(r).alias("avg_review_score"),
        F.count_if((r > 0) & (r < 3)).alias("low_review_orders"),
        F.count_if(r >= 4).alias("high_review_orders"),
        F.count(F.lit(1)).alias("_orders"),
    )
    return g.select(
        *by, "avg_review_score", "low_review_orders", "high_review_orders",
        safe_ratio("high_review_orders", "_orders").alias("satisfaction_rate"),
    )


def basket_kpis(facts: DataFrame, by: Sequence[str] = MONTH) -> DataFrame:
    """Multi-item orders, cross-sell rate, distinct products per order."""
    g = _grouped(facts, by).agg(
        F.count_if(F.col("total_items") > 1).alias("multi_item_orders"),
        F.count(F.lit(1)).alias("_orders"),
        F.avg("distinct_products").alias("avg_distinct_products"),
    )
    return g.select(
        *by, "multi_item_orders", safe_ratio("multi_item_orders", "_orders").alias("cross_sell_rate"),
        "avg_distinct_products",
    )
