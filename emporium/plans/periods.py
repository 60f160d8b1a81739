"""Time intelligence: to-date totals, prior periods, growth, moving averages.

Facts are aggregated to one row per day or month first; every comparison
then runs over a calendar generated from the requested range, so a day or
month without orders never shifts a comparison. The calendar's size is
set by the range, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.columns import month_start, safe_ratio

MONEY = "decimal(38,2)"


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def day_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))


def month_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """First days of the months from ``start`` to ``end`` (yyyy-MM or dates)."""
    s = F.trunc(F.lit(_as_date(start)).cast("date"), "month")
    e = F.trunc(F.lit(_as_date(end)).cast("date"), "month")
    return spark.range(1).select(F.explode(F.sequence(s, e, F.expr("interval 1 month"))).alias("month"))


def _as_date(s: str) -> str:
    return f"{s}-01" if len(s) == 7 else s


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Revenue and order count per purchase day (days with orders only)."""
    return facts.where(F.col("order_purchase_date").isNotNull()).groupBy(F.col("order_purchase_date").alias("day")).agg(
        F.sum("payment_value").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Revenue and order count per purchase month (months with orders only)."""
    return facts.where(F.col("order_purchase_date").isNotNull()).groupBy(month_start("order_purchase_date").alias("month")).agg(
        F.sum("payment_value").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def period_to_date(facts: DataFrame, start: str = "2016-09-01", end: str = "2018-10-31") -> DataFrame:
    """Daily revenue and orders with month-, quarter- and year-to-date totals."""
    spark = facts.sparkSession
    days = day_spine(spark, start, end).join(daily_revenue(facts), "day", "left").select(
        "day", F.coalesce("revenue", _zero()).alias("revenue"), F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders")
    )
    d = F.col("day")
    periods = days.withColumns({"_y": F.year(d), "_q": F.quarter(d), "_m": F.month(d)})

    def upto(*keys):
        return Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    m, q, y = upto("_y", "_m"), upto("_y", "_q"), upto("_y")
    return periods.select(
        "day", "revenue", "orders",
        F.sum("revenue").over(m).cast(MONEY).alias("revenue_mtd"),
        F.sum("revenue").over(q).cast(MONEY).alias("revenue_qtd"),
        F.sum("revenue").over(y).cast(MONEY).alias("revenue_ytd"),
        F.sum("orders").over(m).alias("orders_mtd"),
        F.sum("orders").over(q).alias("orders_qtd"),
        F.sum("orders").over(y).alias("orders_ytd"),
    )


def _shifted(spine: DataFrame, monthly: DataFrame, months: int, prefix: str) -> DataFrame:
    prev = monthly.select(
        F.add_months("month", months).alias("month"),
        F.col("revenue").alias(f"{prefix}_revenue"),
        F.col("orders").alias(f"{prefix}_orders"),
    )
    return spine.join(prev, "month", "left")


def previous_period(facts: DataFrame, start: str = "2016-09", end: str = "2018-10") -> DataFrame:
    """Each month's revenue and orders beside one, three and twelve months before."""
    monthly = monthly_revenue(facts)
    spine = month_spine(facts.sparkSession, start, end)
    cur = spine.join(monthly, "month", "left")
    for n, p in ((1, "m1"), (3, "m3"), (12, "m12")):
        cur = _shifted(cur, monthly, n, p)
    z, zi = _zero(), F.lit(0).cast("bigint")
    return cur.select(
        "month",
        F.coalesce("revenue", z).alias("revenue"),
        F.coalesce("orders", zi).alias("orders"),
        F.coalesce("m1_revenue", z).alias("revenue_prev_month"),
        F.coalesce("m3_revenue", z).alias("revenue_prev_quarter"),
        F.coalesce("m12_revenue", z).alias("revenue_prev_year"),
        F.coalesce("m1_orders", zi).alias("orders_prev_month"),
    )


def period_growth(facts: DataFrame, start: str = "2016-09", end: str = "2018-10") -> DataFrame:
    """Month-over-month and year-over-year growth as fractions, and its direction."""
    p = previous_period(facts, start, end)

    def growth(cur, prev):
        return safe_ratio(F.col(cur) - F.col(prev), prev)

    yoy = growth("revenue", "revenue_prev_year")
    return p.select(
        "month",
        growth("revenue", "revenue_prev_month").alias("revenue_mom_growth"),
        yoy.alias("revenue_yoy_growth"),
        growth("orders", "orders_prev_month").alias("orders_mom_growth"),
        F.when(yoy > 0, "up").when(yoy < 0, "down").otherwise("flat").alias("growth_direction"),
    )


def moving_average(facts: DataFrame, start: str = "2016-09-01", end: str = "2018-10-31", windows=(7, 30)) -> DataFrame:
    """Trailing averages of daily revenue over days that have orders.

    Each day with orders is fanned out to the days whose trailing window it
    falls in (at most the widest window, 30 copies), then averaged per
    target day. This is an equi-grouping on the target day, so the work is
    spread across tasks instead of running one ordered window over all days.
    """
    widest = max(windows)
    daily = daily_revenue(facts).select("day", F.col("revenue").cast("double").alias("revenue"))
    fanned = daily.select(
        "revenue", F.explode(F.sequence(F.lit(0), F.lit(widest - 1))).alias("_lag"), "day"
    ).select("revenue", "_lag", F.date_add("day", F.col("_lag")).alias("target"))
    fanned = fanned.where(F.col("target").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    agg = fanned.groupBy(F.col("target").alias("day")).agg(
        *[F.avg(F.when(F.col("_lag") < w, F.col("revenue"))).alias(f"revenue_ma_{w}") for w in windows]
    )
    return day_spine(facts.sparkSession, start, end).join(agg, "day", "left").select("day", *[f"revenue_ma_{w}" for w in windows])


def selected_period(facts: DataFrame, as_of: str = "2018-10-16") -> DataFrame:
    """Revenue and orders for MTD, QTD, YTD, the last 30 days and all time."""
    d = F.col("order_purchase_date")
    a = F.lit(as_of).cast("date")
    periods = {
        "MTD": d.between(F.trunc(a, "month"), a),
        "QTD": d.between(F.trunc(a, "quarter"), a),
        "YTD": d.between(F.trunc(a, "year"), a),
        "LAST_30_DAYS": d.between(F.date_sub(a, 29), a),
        "ALL": F.lit(True),
    }
    aggs = []
    for name, cond in periods.items():
        aggs += [
            F.coalesce(F.sum(F.when(cond, F.col("payment_value"))), F.lit(0)).cast(MONEY).alias(f"{name}_r"),
            F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{name}_o"),
        ]
    one = facts.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("period"), F.col(f"{n}_r").alias("revenue"), F.col(f"{n}_o").alias("orders")) for n in periods])
    return one.select(F.explode(rows).alias("p")).select("p.*")


def seasonality(facts: DataFrame) -> DataFrame:
    """Revenue against the same month last year and the year's average month."""
    monthly = monthly_revenue(facts)
    last = monthly.select(F.add_months("month", 12).alias("month"), F.col("revenue").alias("_ly"))
    year = Window.partitionBy(F.year("month"))
    out = monthly.join(last, "month", "left").withColumn("revenue_same_month_last_year", F.coalesce("_ly", _zero()))
    avg = F.avg(F.col("revenue").cast("double")).over(year)
    return out.select(
        "month", "revenue", "revenue_same_month_last_year",
        F.try_divide(F.col("revenue").cast("double"), F.nullif(F.col("revenue_same_month_last_year").cast("double"), F.lit(0.0))).alias("seasonality_index"),
        avg.alias("monthly_revenue_average"),
        (F.try_divide(F.col("revenue").cast("double"), F.nullif(avg, F.lit(0.0))) - 1).alias("month_vs_average"),
    )


def revenue_anomalies(facts: DataFrame) -> DataFrame:
    """Months more than two population deviations from their year's mean."""
    monthly = monthly_revenue(facts)
    year = Window.partitionBy(F.year("month"))
    r = F.col("revenue").cast("double")
    mean, sd = F.avg(r).over(year), F.stddev_pop(r).over(year)
    z = F.when(sd > 0, (r - mean) / sd).otherwise(F.lit(0.0))
    out = monthly.select("month", "revenue", z.alias("z_score"))
    anomaly = F.abs("z_score") > 2
    return out.withColumns(
        {
            "is_anomaly": anomaly,
            "direction": F.when(anomaly & (F.col("z_score") > 0), "up").when(anomaly & (F.col("z_score") < 0), "down").otherwise("none"),
        }
    )
