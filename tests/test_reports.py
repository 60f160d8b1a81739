"""Measures and reports over scored tables, on small rows with known answers."""

import datetime as dt
from decimal import Decimal

import pytest

from emporium.jobs import models as jobs
from emporium.plans import measures, periods, silver
from emporium.plans import reports as dashboards


def rows(df, *columns):
    return {tuple(r[c] for c in columns[:1])[0]: tuple(r[c] for c in columns[1:]) for r in df.collect()}


@pytest.fixture(scope="module")
def facts(spark):
    day = dt.date
    data = [
        ("c1", "SP", day(2017, 1, 5), 10, 8, 2), ("c1", "SP", day(2017, 1, 9), 20, 10, 5), ("c2", "RJ", day(2018, 1, 1), 30, 0, 0),
        ("c3", None, None, 5, 5, 0),
    ]
    money = "payment_value decimal(28,2), total_product_value decimal(28,2), total_freight decimal(28,2)"
    typed = [(c, s, d, *map(Decimal, m)) for c, s, d, *m in data]
    df = spark.createDataFrame(typed, f"customer_id string, customer_state string, order_purchase_date date, {money}")
    return df.selectExpr("*", "payment_value - total_product_value - total_freight as profit_margin", "0.5D as profit_margin_pct")


def test_revenue_by_month_state_and_year(spark, facts):
    by_month = rows(measures.revenue_kpis(facts), "order_month", "total_revenue", "revenue_per_order", "revenue_per_customer")
    assert by_month == {dt.date(2017, 1, 1): (30, 15.0, 30.0), dt.date(2018, 1, 1): (30, 30.0, 30.0), None: (5, 5.0, 5.0)}
    by_state = rows(measures.revenue_kpis(facts, ["customer_state"]), "customer_state", "total_revenue", "freight_share_of_product")
    assert by_state == {"SP": (30, 7 / 18), "RJ": (30, 0.0), None: (5, 0.0)}
    both = measures.revenue_kpis(facts, ["customer_state", "order_year"])
    assert {(r.customer_state, r.order_year, int(r.total_revenue)) for r in both.collect()} == {("SP", 2017, 30), ("RJ", 2018, 30), (None, None, 5)}


def test_product_measures_by_category_and_weight(spark):
    lines = spark.createDataFrame([("p1", Decimal(10), Decimal(1)), ("p1", Decimal(20), Decimal(1)), ("p2", Decimal(5), None), (None, Decimal(9), Decimal(9))], "product_id string, price decimal(18,2), freight_value decimal(18,2)")
    products = spark.createDataFrame([("p1", "toys", "LIGHT", 3, 4), ("p2", "art", "LIGHT", 0, 0), ("p3", "toys", "HEAVY", 0, 4), ("p4", "none", "HEAVY", 1, 1)], "product_id string, category_name_english string, weight_category string, positive_reviews long, total_reviews long")
    columns = ("products_sold", "item_revenue", "revenue_with_freight", "average_item_price", "positive_review_rate", "price_rank")
    by_category = rows(measures.product_kpis(lines, products), "category_name_english", *columns)
    assert by_category == {"toys": (1, 30, 32, 15.0, 0.375, 1), "art": (1, 5, 0, 5.0, 0.0, 2)}
    by_weight = rows(measures.product_kpis(lines, products, ["weight_category"]), "weight_category", "products_sold", "average_item_price")
    assert by_weight == {"LIGHT": (2, 35 / 3)}


@pytest.fixture(scope="module")
def valued(spark):
    data = [("a", "AV", 100.0, 10, 5, "Champions"), ("b", "AV", 200.0, 20, 15, "Champions"), ("c", "BX", 300.0, 30, 25, "Champions"), ("d", "AV", 5.0, 1, 400, "At Risk"), ("e", "BX", 7.0, 2, 500, "At Risk")]
    return spark.createDataFrame(data, "customer_key string, customer_state string, predicted_clv double, monetary int, recency_days int, segment_label string")


def test_customer_value_statistics_and_thresholds(spark, sf0001):
    values = jobs.customer_rfm_features(spark, sf0001).toPandas().predicted_clv
    stats = jobs.clv_stats(spark, sf0001).first()
    assert stats.customers == len(values)
    assert (stats.average_clv, stats.median_clv, stats.clv_stddev) == pytest.approx((values.mean(), values.median(), values.std(ddof=0)))
    sweep = rows(jobs.clv_threshold_sweep(spark, sf0001), "threshold", "customers_above")
    assert sweep == {t: ((values >= t).sum(),) for t in range(0, 5001, 50)}


def test_value_segments_follow_their_mean(spark, sf0001):
    table = jobs.clv_segments(spark, sf0001).toPandas()
    means = table.groupby("segment_label").predicted_clv.mean()
    assert list(means.sort_values(ascending=False).index) == ["Champions", "Loyal", "Potential", "At Risk"]


def test_growth_has_a_direction(spark):
    day = dt.date
    facts = spark.createDataFrame([("o1", day(2016, 9, 1), Decimal(10)), ("o2", day(2017, 8, 1), Decimal(40)), ("o3", day(2017, 9, 1), Decimal(30))], "order_id string, order_purchase_date date, payment_value decimal(28,2)")
    got = {r.month: r for r in periods.period_growth(facts, "2016-09", "2017-09").collect()}
    last = got[day(2017, 9, 1)]
    assert (last.revenue_mom_growth, last.revenue_yoy_growth, last.growth_direction) == (-0.25, 2.0, "up")
    assert got[day(2017, 8, 1)].growth_direction == "flat"


def test_best_categories_three_ways(spark):
    lines = spark.createDataFrame([("o1", "p1", Decimal(1)), ("o1", "p1", Decimal(1)), ("o2", "p2", Decimal(9)), ("o3", "p3", Decimal(5))], "order_id string, product_id string, price decimal(18,2)")
    products = spark.createDataFrame([("p1", "toys"), ("p2", "art"), ("p3", "art")], "product_id string, category_name_english string")
    kept = spark.createDataFrame([("o1",), ("o3",)], "order_id string")
    got = {(r.metric, r["rank"]): (r.category, r.value) for r in dashboards.top_categories(lines, products, kept).collect()}
    assert got == {("units", 1): ("art", 2), ("units", 2): ("toys", 2), ("units_value", 1): ("art", 14), ("units_value", 2): ("toys", 2), ("item_revenue", 1): ("art", 5), ("item_revenue", 2): ("toys", 2)}


def test_payment_lines_without_a_key_are_set_aside(spark):
    rows = [("o1", "1"), (" ", "1"), ("made-up text", None), ("o1", "x")]
    got = silver.quarantined_payments(spark.createDataFrame(rows, "order_id string, payment_sequential string")).collect()
    assert {tuple(r) for r in got} == set(rows[1:])


def test_model_runs_score_all_rows_and_register_once(spark, sf0001):
    registry = {r.model_name: r for r in jobs.model_registry(spark, sf0001).collect()}
    assert set(registry) == {"behavior_segments", "delivery_risk_model", "seller_segments", "satisfaction_model"}
    assert all((r.status == "RETAINED") == (r.metric_value >= r.threshold) for r in registry.values())
    summary = jobs.registry_summary(spark, sf0001)
    assert summary.first().total_models_run == summary.count() >= 4
    segments, features = jobs.seller_segments(spark, sf0001), jobs.seller_features(spark, sf0001)
    assert segments.count() == features.count() == registry["seller_segments"].records_scored
    buyers = jobs.behavior_segments(spark, sf0001)
    assert buyers.count() == jobs.behavior_features(spark, sf0001).count() and buyers.where("segment_label IS NULL").isEmpty()
    satisfied = jobs.satisfaction_model(spark, sf0001)
    assert satisfied.where("confidence NOT BETWEEN 0 AND 1 OR predicted_category NOT IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE')").isEmpty()
    version = jobs.clv_model_versions(spark, sf0001).first()
    assert version.customers == jobs.customer_rfm_features(spark, sf0001).count() and -1 <= version.silhouette <= 1
    risks = jobs.open_order_risk(spark, sf0001)
    assert risks.where("is_overdue != (days_left < 0) OR delay_probability NOT BETWEEN 0 AND 1").isEmpty() and risks.count() > 0
