"""The nightly refresh: landing files to bronze, silver and gold, then checks.

Every layer is written before the next reads it, so gold is built from the
stored silver tables rather than by re-running the cleansing plans, and the
quality rules read stored tables too. Silver and gold are rebuilt in full
on each run (each table a single overwrite); bronze only ever appends files
it does not hold yet, so a rerun over the same landing files leaves it
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.keys import union_all, with_scalars

from emporium.plans import bronze
from emporium.plans.lake import DEFAULT_AS_OF, Lake
from emporium.plans.quality import DEFAULT_RULES, Rule, all_failing_rows

# Layout of stored gold tables: range-partitioned and sorted by purchase
# date, so date filters prune whole files and row groups.
CLUSTER_BY = {"fact_orders": "order_purchase_date", "fact_order_items": "order_purchase_date"}


def write_table(df: DataFrame, path: str, cluster_by: str | None = None, partitions: int | None = None) -> None:
    """Replace the table at ``path``, optionally clustered by a column."""
    if cluster_by is not None:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
        df = df.repartitionByRange(n, cluster_by).sortWithinPartitions(cluster_by)
    df.write.mode("overwrite").parquet(path)


def quality_summary(spark: SparkSession, tables: dict[str, DataFrame], rules: tuple[Rule, ...], store: str) -> DataFrame:
    """Store every rule's failing rows once and summarise pass and warn per rule."""
    failing = all_failing_rows(rules, tables)
    failing.write.mode("overwrite").partitionBy("rule_id").parquet(f"{store}/failing_rows")
    counts = spark.read.schema("row_key string, detail string, rule_id string").parquet(f"{store}/failing_rows").groupBy("rule_id").agg(F.count(F.lit(1)).alias("failing_rows"))
    meta = spark.createDataFrame([(r.rule_id, r.kind, r.table) for r in rules], "rule_id string, rule_kind string, table_name string")
    out = meta.join(counts, "rule_id", "left").withColumn("failing_rows", F.coalesce("failing_rows", F.lit(0).cast("bigint")))
    out = out.withColumn("status", F.when(F.col("failing_rows") == 0, "pass").otherwise("warn"))
    passed = out.agg((F.count_if(F.col("status") == "pass") * 100.0 / F.count(F.lit(1))).alias("_rate"))
    return with_scalars(out, passed).withColumn("pass_rate", F.round("_rate", 1).cast("double")).drop("_rate")


def materialize(
    spark: SparkSession, root: str, warehouse: str, as_of: str = DEFAULT_AS_OF, feeds: dict[str, DataFrame] | None = None
) -> Lake:
    """Write silver from the landing rows, then gold from stored silver.

    ``feeds`` replaces the landing tables as silver's input, for instance
    with rows parsed back from bronze so silver keeps bronze's checksum and
    load time.
    """
    # Parents first, so the stub-adding builds read stored parents.
    first = ("silver_orders", "silver_order_items", "silver_payments", "silver_reviews")
    raw = Lake(spark, root, as_of=as_of, feeds=feeds)
    for name in first:
        write_table(getattr(raw, name), f"{warehouse}/{name}")
    parents = Lake.from_warehouse(spark, root, warehouse, as_of=as_of, stored=first)
    for name in Lake.SILVER:
        if name not in first:
            write_table(getattr(parents, name), f"{warehouse}/{name}")
    silver_only = Lake.from_warehouse(spark, root, warehouse, as_of=as_of, stored=Lake.SILVER)
    for name in Lake.GOLD:
        write_table(getattr(silver_only, name), f"{warehouse}/{name}", CLUSTER_BY.get(name))
    return Lake.from_warehouse(spark, root, warehouse, as_of=as_of)


def refresh(spark: SparkSession, root: str, warehouse: str, rules: tuple[Rule, ...] = DEFAULT_RULES, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the whole pipeline into ``warehouse``; return each table's row count."""
    feeds = bronze.landing_feeds(spark, root)
    bronze.load_feeds(spark, feeds, f"{warehouse}/bronze", f"{warehouse}/_file_lineage", f"{warehouse}/_schema_drift_log")
    loaded = spark.read.schema(bronze.BRONZE_SCHEMA).parquet(f"{warehouse}/bronze")
    from_bronze = {name: bronze.payload_rows(loaded, name) for name in feeds}
    stored = materialize(spark, root, warehouse, as_of, from_bronze)
    tables = {n: getattr(stored, n) for n in (*Lake.SILVER, *Lake.GOLD)}
    report = quality_summary(spark, tables, rules, f"{warehouse}/quality")
    write_table(report, f"{warehouse}/quality_report")
    names = ("bronze", *Lake.SILVER, *Lake.GOLD, "quality_report")
    counts = [
        spark.read.parquet(f"{warehouse}/{n}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return union_all(counts)
