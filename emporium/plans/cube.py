"""Core measures with all subtotals, and any measure over calendar periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import month_start, safe_ratio

DIMENSIONS = ("order_year", "customer_state", "category")


def orders_by_category(facts: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order and product category it has lines in; ``is_first`` marks one row of each order.

    An order without lines has one row without category, as have an order's
    lines without product. ``item_revenue`` is the price of the row's lines.
    """
    names = products.select("product_id", F.col("category_name_english").alias("category"))
    per_category = lines.join(names, "product_id", "left").groupBy("order_id", "category").agg(F.sum("price").alias("item_revenue"))
    per_order = per_category.groupBy("order_id").agg(F.collect_list(F.struct("category", "item_revenue")).alias("parts"))
    rows = facts.join(per_order, "order_id", "left").select(*facts.columns, F.posexplode_outer("parts").alias("part", "p"))
    return rows.select(*facts.columns, "p.category", "p.item_revenue", (F.coalesce("part", F.lit(0)) == 0).alias("is_first"))


def measure_cube(facts: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Measures for every combination of year, customer state and category, with all subtotals.

    An order counts whole in each of its categories, but once in rows that
    are not split by category. One pass over the orders feeds all levels.
    """
    needed = facts.select("order_id", "customer_id", F.year("order_purchase_date").alias("order_year"), "payment_value", "delivery_performance", "avg_review_score")
    placed = needed.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    rows = orders_by_category(placed, lines, products)

    def once(value: Column) -> tuple[Column, Column]:
        """A sum over all rows, for levels with category, and over one row per order, for the others."""
        return F.sum(value), F.sum(F.when(F.col("is_first"), value))

    late = (F.col("delivery_performance") == "LATE").cast("long")
    sums = {"total_orders": F.lit(1).cast("long"), "total_revenue": F.col("payment_value"), "late": F.coalesce(late, F.lit(0)), "score": F.col("avg_review_score")}
    # The last dimension has the lowest bit of the grouping id; it is set where rows are not split by it.
    whole = F.col("grouping").bitwiseAND(1) == 1
    cube = rows.cube(*DIMENSIONS).agg(
        F.grouping_id().alias("grouping"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("item_revenue").alias("item_revenue"),
        *[total.alias(f"{name}_{part}") for name, value in sums.items() for part, total in zip(("split", "whole"), once(value))],
    )
    cube = cube.withColumns({name: F.when(whole, F.col(f"{name}_whole")).otherwise(F.col(f"{name}_split")) for name in sums})
    used = [F.when(F.col("grouping").bitwiseAND(4 >> k) == 0, F.lit(d)) for k, d in enumerate(DIMENSIONS)]
    # An empty table has no orders to total.
    return cube.where("total_orders > 0").select(
        F.concat_ws("+", *used).alias("level"),
        *DIMENSIONS,
        "total_orders",
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        "active_customers",
        safe_ratio("total_revenue", "total_orders").alias("average_order_value"),
        safe_ratio("late", "total_orders").alias("late_delivery_rate"),
        safe_ratio("score", "total_orders").alias("average_review_score"),
        F.coalesce("item_revenue", F.lit(0)).cast("decimal(38,2)").alias("item_revenue"),
    )


#: Measures over any period, by the sums and counts that periods add up to.
MEASURES = {
    "total_revenue": ("revenue", None),
    "total_orders": ("orders", None),
    "active_customers": ("customers", None),
    "average_order_value": ("revenue", "orders"),
    "late_delivery_rate": ("late", "orders"),
}


def _base_by_month(facts: DataFrame) -> DataFrame:
    """What measures are made of, per month; ``new_customers`` ordered first in that month of the year."""
    dated = facts.where("order_purchase_date IS NOT NULL").withColumn("month", month_start("order_purchase_date"))
    sums = dated.groupBy("month").agg(
        F.sum("payment_value").cast("double").alias("revenue"),
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.count_distinct("customer_id").cast("double").alias("customers"),
        F.count_if(F.col("delivery_performance") == "LATE").cast("double").alias("late"),
    )
    first = dated.where("customer_id IS NOT NULL").groupBy("customer_id", F.year("month")).agg(F.min("month").alias("month"))
    return sums.join(first.groupBy("month").agg(F.count(F.lit(1)).cast("double").alias("new_customers")), "month", "left")


def measure_time_calculations(facts: DataFrame, start: str = "2016-09", end: str = "2018-10", measures: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """Each measure by month, with its year to date, prior month, prior year and growth.

    Periods are built from monthly sums, so any measure named in ``MEASURES``
    works alike. A customer counts once in a year to date: at the first month
    of that year in which they ordered.
    """
    if unknown := set(measures) - set(MEASURES):
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    first, last = (F.lit(f"{m}-01").cast("date") for m in (start, end))
    months = facts.sparkSession.range(1).select(F.explode(F.sequence(F.add_months(first, -12), last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    known = months.join(_base_by_month(facts), "month", "left").fillna(0.0)
    # One row per calendar month, so these windows stay small whatever the number of orders.
    year = Window.partitionBy(F.year("month")).orderBy("month")
    to_date = {"revenue": "revenue", "orders": "orders", "late": "late", "customers": "new_customers"}
    known = known.withColumns({f"{name}_to_date": F.sum(source).over(year) for name, source in to_date.items()})

    def value(name: str, suffix: str) -> Column:
        top, bottom = MEASURES[name]
        return safe_ratio(top + suffix, bottom + suffix) if bottom else F.col(top + suffix)

    each = F.array(*[F.struct(F.lit(m).alias("measure"), value(m, "").alias("current_value"), value(m, "_to_date").alias("year_to_date")) for m in measures])
    rows = known.select("month", F.inline(each))
    order = Window.partitionBy("measure").orderBy("month")
    prior = F.lag("current_value", 1).over(order)
    rows = rows.withColumns({"prior_month": prior, "prior_year": F.lag("current_value", 12).over(order)})
    growth = F.when(F.col("prior_month") != 0, (F.col("current_value") - F.col("prior_month")) / F.col("prior_month"))
    return rows.where(F.col("month") >= first).select("measure", "month", "current_value", "year_to_date", "prior_month", "prior_year", growth.alias("growth"))
