"""Quality jobs over the silver and gold tables and the landing feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import blank_to_null, hours_crossed, strict_timestamp
from emporium.operators.keys import latest_per_key, union_all
from emporium.plans import quality as q
from emporium.plans.lake import Lake
from emporium.plans.silver import NEWEST
from emporium.session import run_folder
from emporium.sources.feeds import FEEDS

DEFAULT_CHECK_TIME = "2018-12-31 00:00:00"


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return union_all(list(parts))


def _tables(lake: Lake) -> dict[str, DataFrame]:
    return {name: getattr(lake, name) for name in (*Lake.SILVER, *Lake.GOLD)}


# Columns declared as required.
REQUIRED_COLUMNS = (
    ("silver_orders", "customer_id"),
    ("silver_orders", "order_purchase_timestamp"),
    ("silver_order_items", "product_id"),
    ("silver_order_items", "price"),
    ("silver_payments", "payment_value"),
    ("silver_reviews", "review_score"),
    ("fact_orders", "order_date_key"),
)


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows where a declared required column is null."""
    t = _tables(Lake.shared(spark, root))
    return _union([
        q.check_not_null(t[table], col).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), q.row_key(q.TABLE_KEYS[table]).alias("row_key")
        )
        for table, col in REQUIRED_COLUMNS
    ])


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Business keys held by more than one landing row, with their counts."""
    lake = Lake.shared(spark, root)
    parts = []
    for feed in ("orders", "customers", "order_items", "payments", "products", "reviews", "sellers"):
        keys = FEEDS[feed].key
        df = lake.feed(feed).select(*[blank_to_null(k).alias(k) for k in keys])
        parts.append(
            q.check_unique(df, keys).select(
                F.lit(f"raw_{feed}").alias("table_name"), F.concat_ws("|", *keys).alias("key_value"), "row_count"
            )
        )
    return _union(parts)


def accepted_value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Statuses and payment types outside their declared lists."""
    lake = Lake.shared(spark, root)
    checks = (
        ("silver_orders", lake.silver_orders, "order_status", q.STATUSES),
        ("silver_payments", lake.silver_payments, "payment_type", q.PAYMENT_TYPES),
    )
    return _union([
        q.check_accepted_values(df, col, values).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            q.row_key(q.TABLE_KEYS[table]).alias("row_key"), F.col(col).alias("value"),
        )
        for table, df, col, values in checks
    ])


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Prices, review scores and order review averages outside inclusive bounds."""
    lake = Lake.shared(spark, root)
    checks = (
        ("silver_order_items", lake.silver_order_items, "price", 0, 100000),
        ("silver_reviews", lake.silver_reviews, "review_score", 1, 5),
        ("fact_orders", lake.fact_orders, "avg_review_score", 0, 5),
    )
    return _union([
        q.check_between(df, col, lo, hi).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            q.row_key(q.TABLE_KEYS[table]).alias("row_key"), F.col(col).cast("double").alias("value"),
        )
        for table, df, col, lo, hi in checks
    ])


def orphan_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign key has no real (non-stub) parent."""
    t = _tables(Lake.shared(spark, root))
    rels = (
        ("silver_orders", "customer_id", "silver_customers", "customer_id"),
        ("silver_order_items", "order_id", "silver_orders", "order_id"),
        ("silver_order_items", "product_id", "silver_products", "product_id"),
        ("silver_order_items", "seller_id", "silver_sellers", "seller_id"),
        ("silver_payments", "order_id", "silver_orders", "order_id"),
        ("silver_reviews", "order_id", "silver_orders", "order_id"),
    )
    return _union([
        q.check_relationship(t[c], col, t[p], fld, parent_where=F.col("is_inferred") == 0).select(
            F.lit(f"{c}.{col}").alias("relationship"), q.row_key(q.TABLE_KEYS[c]).alias("row_key"), F.col(col).alias("foreign_key")
        )
        for c, col, p, fld in rels
    ])


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows without a dimension row, null keys included."""
    t = _tables(Lake.shared(spark, root))
    rels = (
        ("fact_orders", "customer_id", "dim_customers", "customer_id"),
        ("fact_order_items", "product_id", "dim_products", "product_id"),
        ("fact_order_items", "seller_id", "dim_sellers", "seller_id"),
        ("fact_order_items", "order_id", "fact_orders", "order_id"),
    )
    return _union([
        q.count_orphans(t[f], col, t[d], fld).select(F.lit(f"{f}.{col}").alias("relationship"), "orphan_count")
        for f, col, d, fld in rels
    ])


def amount_outliers(spark: SparkSession, root: str, sigma: float = 3.0) -> DataFrame:
    """Order lines whose price is more than sigma sample deviations from the mean."""
    items = Lake.shared(spark, root).silver_order_items
    return q.check_outliers(items, "price", sigma).select(
        "order_id", "order_item_id", "price", F.col("_mean").alias("mean_price"), F.col("_sd").alias("stddev_price")
    )


def distribution_shift(
    spark: SparkSession, root: str, expected_mean: float = 160.0, expected_stddev: float = 220.0, sensitivity: float = 2.0
) -> DataFrame:
    """Compare the order payment distribution with an expected mean and deviation."""
    if expected_stddev <= 0:
        raise ValueError("expected_stddev must be positive")
    f = Lake.shared(spark, root).fact_orders
    v = F.col("payment_value").cast("double")
    one = f.agg(F.count(v).alias("non_null_count"), F.avg(v).alias("observed_mean"), F.stddev_samp(v).alias("observed_stddev"))
    shift = F.abs(F.col("observed_mean") - F.lit(expected_mean)) / F.lit(expected_stddev)
    ratio = F.col("observed_stddev") / F.lit(expected_stddev)
    return one.select(
        "non_null_count", "observed_mean", "observed_stddev", shift.alias("mean_shift"), ratio.alias("stddev_ratio"),
        (F.coalesce(shift > sensitivity, F.lit(False)) | F.coalesce(ratio > 3, F.lit(False)) | (F.col("non_null_count") < 100)).alias("failed"),
    )


def freshness_anomaly(
    spark: SparkSession, root: str, as_of: str = DEFAULT_CHECK_TIME, max_hours: int = 48, start_hour: int = 6, end_hour: int = 23
) -> DataFrame:
    """Flag stale orders or an unusual share of recent night-time purchases."""
    o = Lake.shared(spark, root).silver_orders
    ts = F.col("order_purchase_timestamp")
    now = F.lit(as_of).cast("timestamp_ntz")
    recent = (ts >= now - F.expr("INTERVAL 7 DAYS")) & (ts <= now)
    night = (F.hour(ts) < start_hour) | (F.hour(ts) > end_hour)
    one = o.where(ts.isNotNull()).agg(
        F.max(ts).alias("latest"), F.count(F.lit(1)).alias("total_rows"), F.count_if(recent & night).alias("off_hours_recent")
    )
    out = one.withColumns(
        {
            "hours_since_latest": hours_crossed(F.col("latest"), now),
            "is_stale": F.coalesce(hours_crossed(F.col("latest"), now) > max_hours, F.lit(True)),
            "is_off_hours": F.col("off_hours_recent") * 10 > F.col("total_rows"),
        }
    )
    return out.select(
        "latest", "hours_since_latest", "total_rows", "off_hours_recent", "is_stale", "is_off_hours",
        (F.col("is_stale") | F.col("is_off_hours")).alias("failed"),
    )


def shipping_before_order(spark: SparkSession, root: str) -> DataFrame:
    """Orders handed to the carrier or delivered before they were purchased."""
    o = Lake.shared(spark, root).silver_orders
    rules = (("carrier_before_purchase", "order_delivered_carrier_date"), ("delivered_before_purchase", "order_delivered_customer_date"))
    return _union([
        q.check_event_order(o, "order_purchase_timestamp", later).select(
            "order_id", F.lit(rule).alias("rule"), F.col("order_purchase_timestamp").alias("earlier_time"), F.col(later).alias("later_time")
        )
        for rule, later in rules
    ])


def source_freshness(spark: SparkSession, root: str, as_of: str = DEFAULT_CHECK_TIME) -> DataFrame:
    """Age of each feed's newest landing file with warn and error levels."""
    lake = Lake.shared(spark, root)
    now = F.lit(as_of).cast("timestamp_ntz")
    parts = [
        lake.feed(feed).agg(F.max("file_modified").alias("latest_file_modified")).select(F.lit(feed).alias("feed"), "latest_file_modified")
        for feed in FEEDS
    ]
    age = F.timestamp_diff("MICROSECOND", F.col("latest_file_modified"), now) / 3.6e9
    return _union(parts).withColumn("age_hours", age).withColumn(
        "status", F.when(F.col("age_hours") > 48, "error").when(F.col("age_hours") > 24, "warn").otherwise("pass")
    )


def row_count_check(spark: SparkSession, root: str, minimum: int = 100) -> DataFrame:
    """Silver and gold tables holding fewer rows than a minimum."""
    t = _tables(Lake.shared(spark, root))
    names = [n for n in (*Lake.SILVER, *Lake.GOLD) if n != "dim_time"]
    counts = _union([t[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names])
    return counts.where(F.col("row_count") < minimum)


def quality_report(spark: SparkSession, root: str, rules: Sequence[q.Rule] = q.DEFAULT_RULES) -> DataFrame:
    """Run the declared rules at warn severity over stored silver and gold tables.

    The tables are first written once to a new warehouse folder, so each
    rule scans stored Parquet instead of re-running the cleansing plans;
    every rule's failing rows are stored under ``quality/failing_rows``.
    """
    from emporium.plans.refresh import materialize, quality_summary

    warehouse = run_folder(spark, "warehouse")
    stored = materialize(spark, root, warehouse)
    tables = {n: getattr(stored, n) for n in (*Lake.SILVER, *Lake.GOLD)}
    return quality_summary(spark, tables, tuple(rules), f"{warehouse}/quality")


def repair_duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Keep only the newest row of each order in an orders table with duplicates."""
    raw = Lake.shared(spark, root).feed("orders")
    typed = raw.select(
        blank_to_null("order_id").alias("order_id"),
        F.upper(F.trim("order_status")).alias("order_status"),
        strict_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp"),
        "source_file", "file_modified",
    ).where(F.col("order_id").isNotNull())
    repaired = latest_per_key(typed, ["order_id"], NEWEST).select("order_id", "order_status", "order_purchase_timestamp", "file_modified")
    return rewrite(spark, repaired, "repaired_orders")


def repair_short_zips(spark: SparkSession, root: str) -> DataFrame:
    """Left-pad customer zips shorter than five characters with zeros."""
    raw = Lake.shared(spark, root).feed("customers").withColumn("customer_id", blank_to_null("customer_id")).where(F.col("customer_id").isNotNull())
    latest = latest_per_key(raw, ["customer_id"], NEWEST)
    z = blank_to_null("customer_zip_code_prefix")
    fixed = F.when(F.length(z) < 5, F.lpad(z, 5, "0")).otherwise(z)
    repaired = latest.select("customer_id", fixed.alias("customer_zip_code_prefix"), F.coalesce(fixed != z, F.lit(False)).alias("was_repaired"))
    return rewrite(spark, repaired, "repaired_customers")


def rewrite(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a repaired table to a new folder and read it back from there."""
    path = f"{run_folder(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


__all__ = [
    "null_violations", "duplicate_keys", "accepted_value_violations", "range_violations", "orphan_foreign_keys",
    "orphan_counts", "amount_outliers", "distribution_shift", "freshness_anomaly", "shipping_before_order",
    "source_freshness", "row_count_check", "quality_report", "repair_duplicate_orders", "repair_short_zips",
]
