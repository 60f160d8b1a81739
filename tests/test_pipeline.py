"""Ingestion, history and incremental jobs on small built rows and sf0.001."""

import datetime as dt
import hashlib
import json
import os
import tempfile

from pyspark.sql import functions as F

from emporium.plans import bronze
from emporium.sources.feeds import FEEDS


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def sellers_rows(spark, rows):
    schema = "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string, source_file string, file_modified timestamp_ntz"
    return spark.createDataFrame(rows, schema)


T1, T2, T3 = dt.datetime(2018, 1, 1, 1), dt.datetime(2018, 1, 2, 1), dt.datetime(2018, 1, 3, 1)


def test_envelope_payload_is_compact_json_of_present_fields(spark):
    # made-up landing rows: a quote, a backslash, a line break, accents and an empty field
    df = sellers_rows(spark, [("s1", "", 'São "Paulo"\\\n', None, "landing/sellers/a.csv", T1)])
    row = bronze.envelope(df, "sellers").first()
    assert row["payload"] == json.dumps({"seller_id": "s1", "seller_zip_code_prefix": "", "seller_city": 'São "Paulo"\\\n'}, ensure_ascii=False, separators=(",", ":"))
    assert row["checksum"] == hashlib.sha256(row["payload"].encode("utf-8")).hexdigest()


def test_load_is_idempotent_and_audited(spark, sf0001):
    work = scratch()
    feeds = bronze.landing_feeds(spark, sf0001, ["orders", "sellers"])
    lineage = bronze.load_feeds(spark, feeds, f"{work}/b", f"{work}/l")
    first = spark.read.parquet(f"{work}/b").count()
    assert first == sum(df.count() for df in feeds.values())
    assert {r["ingestion_status"] for r in lineage.collect()} == {"SUCCESS"}
    bronze.load_feeds(spark, feeds, f"{work}/b", f"{work}/l")
    assert spark.read.parquet(f"{work}/b").count() == first


def test_resume_loads_only_missing_files(spark, sf0001):
    work = scratch()
    orders = bronze.landing_feeds(spark, sf0001, ["orders"])["orders"]
    cut = F.lit("2017-06-01 00:00:00").cast("timestamp_ntz")
    bronze.load_feeds(spark, {"orders": orders.where(F.col("file_modified") < cut)}, f"{work}/b", f"{work}/l")
    listing = bronze.landing_files(orders, "orders")
    pending = bronze.pending_files(listing, spark.read.parquet(f"{work}/b"))
    assert pending.count() == listing.where(F.col("file_modified") >= cut).count()
    bronze.load_feeds(spark, {"orders": orders}, f"{work}/b", f"{work}/l")
    assert spark.read.parquet(f"{work}/b").count() == orders.count()


def test_schema_drift_logs_baseline_added_removed(spark):
    rows = [
        ("s1", "1", "a", "SP", "f1", T1),
        ("s2", "2", "b", None, "f2", T2),
        ("s3", "3", None, None, "f2", T2),
        ("s4", "4", "c", "RJ", "f3", T3),
    ]
    drift = bronze.schema_drift({"sellers": sellers_rows(spark, rows)}).collect()
    kinds = sorted((r["source_file"], r["drift_type"], tuple(r["changed_columns"])) for r in drift)
    assert kinds == [
        ("f1", "BASELINE", ("seller_city", "seller_id", "seller_state", "seller_zip_code_prefix")),
        ("f2", "REMOVED", ("seller_state",)),
        ("f3", "ADDED", ("seller_state",)),
    ]


def test_profile_counts_nulls_distincts_and_lengths(spark):
    rows = [("s1", "", "ab", None, "f", T1), ("s1", "123", "ab", None, "f", T1), ("s2", None, "ção", None, "f", T1)]
    prof = {r["column_name"]: r for r in bronze.profile({"sellers": sellers_rows(spark, rows)}).collect()}
    assert prof["seller_id"]["distinct_count"] == 2 and prof["seller_id"]["null_count"] == 0
    assert prof["seller_zip_code_prefix"]["null_count"] == 1 and prof["seller_zip_code_prefix"]["min_length"] == 0
    assert prof["seller_city"]["max_length"] == 3
    assert prof["seller_state"]["null_pct"] == 100.0 and prof["seller_state"]["min_length"] is None


def test_split_batches_cut_contiguously(spark, sf0001):
    feeds = bronze.landing_feeds(spark, sf0001, ["orders"])
    total = feeds["orders"].count()
    out = {r["batch"]: r for r in bronze.split_batches(feeds, 4, out_path=scratch()).collect()}
    assert [out[b]["row_count"] for b in (1, 2, 3)] == [total // 4] * 3
    assert sum(r["row_count"] for r in out.values()) == total
    assert out[1]["last_file_modified"] <= out[2]["first_file_modified"]


def _write_csv(folder, feed, name, rows, when):
    cols = FEEDS[feed].columns
    path = os.path.join(folder, feed, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(cols) + "\n")
        for r in rows:
            fh.write(",".join("\\N" if v is None else '"' + v.replace('"', '""') + '"' for v in r) + "\n")
    ts = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (ts, ts))


def test_silver_from_bronze_payloads_equals_silver_from_landing(spark, sf0001):
    from emporium.plans import silver

    work = scratch()
    feeds = bronze.landing_feeds(spark, sf0001, ["orders", "order_items"])
    bronze.load_feeds(spark, feeds, f"{work}/b", f"{work}/l")
    stored = spark.read.parquet(f"{work}/b")
    from_bronze = silver.silver_orders(bronze.payload_rows(stored, "orders"), bronze.payload_rows(stored, "order_items"))
    direct = silver.silver_orders(feeds["orders"], feeds["order_items"])
    cols = list(silver.SILVER_ORDERS_COLUMNS)
    assert from_bronze.select(*cols).exceptAll(direct.select(*cols)).count() == 0
    assert direct.select(*cols).exceptAll(from_bronze.select(*cols)).count() == 0


def test_refresh_twice_over_the_same_files_changes_nothing(spark, sf0001):
    from emporium.plans.refresh import refresh

    warehouse = scratch()
    first = {r["table_name"]: r["row_count"] for r in refresh(spark, sf0001, warehouse).collect()}
    second = {r["table_name"]: r["row_count"] for r in refresh(spark, sf0001, warehouse).collect()}
    assert first == second
    landing_rows = sum(df.count() for df in bronze.landing_feeds(spark, sf0001).values())
    assert first["bronze"] == landing_rows
    silver_orders = spark.read.parquet(f"{warehouse}/silver_orders")
    assert {"source_file", "file_modified", "checksum", "loaded_at"} <= set(silver_orders.columns)
    assert silver_orders.where("is_inferred = 0 AND checksum IS NULL").count() == 0


def test_a_failing_file_does_not_stop_the_others(spark):
    work = scratch()
    rows = [("s1", "1", "a", "SP", "f_good", T1), ("s2", "2", "b", "RJ", "f_bad", T2), ("s3", "3", "c", "MG", "f_late", T3)]
    df = sellers_rows(spark, rows)
    # made-up failure: reading the bad file's city raises, as a corrupt file would
    broken = df.withColumn(
        "seller_city", F.when(F.col("source_file") == "f_bad", F.raise_error(F.lit("corrupt file"))).otherwise(F.col("seller_city"))
    )
    lineage = {r["source_file"]: r for r in bronze.load_feeds(spark, {"sellers": broken}, f"{work}/b", f"{work}/l").collect()}
    assert lineage["f_good"]["ingestion_status"] == "SUCCESS" and lineage["f_late"]["ingestion_status"] == "SUCCESS"
    assert lineage["f_bad"]["ingestion_status"] == "FAILED" and "corrupt file" in lineage["f_bad"]["error_message"]
    assert sorted(r["source_file"] for r in spark.read.parquet(f"{work}/b").collect()) == ["f_good", "f_late"]


def test_silver_job_keeps_bronze_lineage(spark, sf0001):
    from emporium.jobs import layers

    out = layers.silver_payments(spark, sf0001)
    written = spark.read.parquet(out.inputFiles()[0].rsplit("/", 1)[0])
    assert {"source_file", "file_modified", "checksum", "loaded_at"} <= set(written.columns)
    assert written.where("checksum IS NULL OR loaded_at IS NULL").count() == 0
    again = layers.silver_payments(spark, sf0001)
    assert again.count() == out.count()
