"""Nothing is lost or repeated: interrupted loads, new checkpoints, ordinary CSV, other time zones, repeated runs."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.functions.columns import hours_crossed, whole_number
from emporium.plans import bronze, quality
from emporium.plans.lake import Lake
from emporium.plans.refresh import quality_summary
from emporium.plans.quality import Rule
from emporium.session import run_folder
from emporium.sources.feeds import FEEDS

SELLER = FEEDS["sellers"].columns


def test_a_half_loaded_file_gets_only_its_missing_rows(spark):
    work = run_folder(spark, "half")
    at = dt.datetime(2018, 1, 1)
    rows = [(f"s{k % 3}", "1", "c", "SP", "landing/sellers/a.csv", at) for k in range(4)]
    feed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SELLER) + ", source_file string, file_modified timestamp_ntz")
    half = bronze.envelope(feed, "sellers").limit(2)
    half.write.partitionBy("feed").parquet(f"{work}/bronze")
    bronze.load_feeds(spark, {"sellers": feed}, f"{work}/bronze", f"{work}/lineage")
    got = spark.read.parquet(f"{work}/bronze").groupBy("payload").count().collect()
    assert sorted(r["count"] for r in got) == [1, 1, 2]


def _write_csv(folder, feed, name, lines):
    path = folder / feed
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_text("\n".join(lines) + "\n")


def test_hours_do_not_depend_on_the_session_zone(spark):
    df = spark.sql("SELECT timestamp_ntz'2018-02-17 22:30:00' a, timestamp_ntz'2018-02-18 00:10:00' b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert df.select(hours_crossed("a", "b")).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_spotless_table_passes_its_rules(spark):
    rules = (Rule("r1", "not_null", "t", ("a",), {}),)
    got = quality_summary(spark, {"t": spark.range(3).select(F.col("id").alias("a"))}, rules, run_folder(spark, "rules")).collect()
    assert [(r.failing_rows, r.status) for r in got] == [(0, "pass")]


def test_row_rules_of_a_table_agree_with_single_checks(spark, sf0001):
    lake = Lake.shared(spark, sf0001)
    tables = {name: getattr(lake, name) for name in (*Lake.SILVER, *Lake.GOLD)}
    rules = [r for r in quality.DEFAULT_RULES if r.table in ("silver_orders", "silver_payments", "silver_order_items") and r.kind in quality.ROW_KINDS]
    together = quality.all_failing_rows(rules, tables)
    one_by_one = quality.union_all([quality.failing_rows(r, tables) for r in rules])
    assert one_by_one.count() > 0
    assert together.exceptAll(one_by_one).count() == 0 == one_by_one.exceptAll(together).count()


def test_whole_numbers_end_with_the_text(spark):
    got = spark.createDataFrame([("1",), ("40.0",), ("1\n2",), ("x",)], "c string").select(whole_number("c").alias("n")).collect()
    assert [r.n for r in got] == [1, 40, None, None]
