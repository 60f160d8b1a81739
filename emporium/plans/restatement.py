"""How past months looked at later dates, as late and corrected files arrived.

Every landed version of an order or payment holds from the first reporting
date after its landing until the next version's. Each order is reduced to
its changes between reporting dates (at most one a date), and the changes of
a month add up to its figures at each date: one pass, however many dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import blank_to_null, money, month_start, strict_timestamp, whole_number
from emporium.operators.keys import latest_per_key, union_all
from emporium.plans.silver import NEWEST


def month_starts(first: str = "2016-10-01", last: str = "2019-02-01") -> list[dt.date]:
    day, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    days = []
    while day <= end:
        days.append(day)
        day = dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)
    return days


def _with_known_at(landing: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Each row with the first date before whose start it had landed; rows after the last date go."""
    days = F.array(*[F.lit(d) for d in sorted(dates)])
    known = F.get(F.filter(days, lambda d: d.cast("timestamp_ntz") > F.col("file_modified")), F.lit(0))
    return landing.withColumn("known_at", known).where("known_at IS NOT NULL")


def _order_versions(orders: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Purchase month and delivery of each order, at each date at which a newer version was known."""
    keyed = _with_known_at(orders.withColumn("order_id", blank_to_null("order_id")).where("order_id IS NOT NULL"), dates)
    latest = latest_per_key(keyed, ["order_id", "known_at"], NEWEST)
    month = month_start(F.to_date(strict_timestamp("order_purchase_timestamp")))
    delivered = F.coalesce(F.upper(F.trim("order_status")) == "DELIVERED", F.lit(False))
    return latest.select("order_id", "known_at", F.struct(month.alias("month"), delivered.cast("long").alias("delivered")).alias("version"))


def _payment_changes(payments: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """By how much each order's payments changed, per date."""
    key = ["order_id", "payment_sequential"]
    keyed = payments.withColumns({"order_id": blank_to_null("order_id"), "payment_sequential": whole_number("payment_sequential")})
    versions = latest_per_key(_with_known_at(keyed.dropna(subset=key), dates), [*key, "known_at"], NEWEST)
    value = F.coalesce(money("payment_value"), F.lit(0))
    before = F.lag("value", 1, 0).over(Window.partitionBy(*key).orderBy("known_at"))
    changes = versions.select(*key, "known_at", value.cast("decimal(28,2)").alias("value"))
    return changes.withColumn("paid", F.col("value") - before).groupBy("order_id", "known_at").agg(F.sum("paid").cast("decimal(28,2)").alias("paid"))


def _month_changes(versions: DataFrame, payments: DataFrame) -> DataFrame:
    """What each date changed in each month: an order's old state leaves its month, the new one enters."""
    events = union_all([versions, payments], allow_missing=True).groupBy("order_id", "known_at").agg(F.max("version").alias("version"), F.sum("paid").alias("paid"))
    # An order has at most one event a date.
    so_far = Window.partitionBy("order_id").orderBy("known_at")
    state = F.struct(F.last("version", ignorenulls=True).over(so_far).alias("version"), F.coalesce(F.sum("paid").over(so_far), F.lit(0)).cast("decimal(28,2)").alias("paid"))
    states = events.select("order_id", "known_at", state.alias("new"))
    states = states.withColumn("old", F.lag("new").over(so_far))
    sides = F.array(F.struct(F.col("new").alias("state"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("state"), F.lit(-1).alias("sign")))
    rows = states.select("known_at", F.inline(sides)).where("state.version.month IS NOT NULL")
    return rows.groupBy(F.col("state.version.month").alias("order_month"), "known_at").agg(
        F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("state.version.delivered")).alias("delivered_orders"), F.sum(F.col("sign") * F.col("state.paid")).alias("revenue")
    )


def revenue_restatement(orders: DataFrame, payments: DataFrame, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Orders, deliveries and revenue of each purchase month as known at each date.

    Takes landing rows. A month has a row for every date at which at least
    one of its orders was known; ``change_in_revenue`` compares with the date
    before.
    """
    dates = sorted(dates or month_starts())
    changes = _month_changes(_order_versions(orders, dates), _payment_changes(payments, dates))
    # From here on there is one row per month and date.
    days = F.explode(F.array(*[F.lit(d) for d in dates])).alias("known_at")
    grid = changes.select("order_month").distinct().select("order_month", days).join(changes, ["order_month", "known_at"], "left")
    by_date = Window.partitionBy("order_month").orderBy("known_at")
    figures = {c: F.coalesce(F.sum(c).over(by_date), F.lit(0)) for c in ("orders", "delivered_orders", "revenue")}
    known = grid.select("known_at", "order_month", *[v.alias(c) for c, v in figures.items()])
    before = F.lag(F.when(F.col("orders") > 0, F.col("revenue"))).over(by_date)
    known = known.withColumn("change_in_revenue", F.col("revenue") - F.coalesce(before, F.lit(0)))
    return known.where("orders > 0").select(
        "known_at", "order_month", "orders", "delivered_orders", *[F.col(c).cast("decimal(38,2)").alias(c) for c in ("revenue", "change_in_revenue")]
    )
