"""Cross-business reports and open landing files, on small made-up rows with known answers."""

import datetime as dt
import gzip
from decimal import Decimal

import pytest

from emporium.plans import baskets, complaints, cube, forecast, restatement

DAY = dt.date


@pytest.fixture(scope="module")
def sales(spark):
    facts = spark.createDataFrame(
        [
            ("o1", "c1", DAY(2017, 1, 5), Decimal(30), "LATE", 4.0),
            ("o2", "c1", DAY(2017, 2, 5), Decimal(10), "ON_TIME", 0.0),
            ("o3", "c2", DAY(2018, 1, 9), Decimal(5), "PENDING", 2.0),
            ("o4", None, None, Decimal(1), "PENDING", 0.0),
        ],
        "order_id string, customer_id string, order_purchase_date date, payment_value decimal(28,2), delivery_performance string, avg_review_score double",
    )
    lines = spark.createDataFrame(
        [("o1", "p1", Decimal(8)), ("o1", "p1", Decimal(8)), ("o1", "p2", Decimal(4)), ("o2", "p2", Decimal(9)), ("o2", None, Decimal(1)), ("o3", "p1", None)],
        "order_id string, product_id string, price decimal(18,2)",
    )
    products = spark.createDataFrame([("p1", "toys"), ("p2", "art")], "product_id string, category_name_english string")
    customers = spark.createDataFrame([("c1", "SP"), ("c2", "RJ")], "customer_id string, customer_state string")
    return facts, customers, lines, products


def test_an_order_counts_once_where_rows_are_not_split_by_category(spark, sales):
    rows = {(r.level, r.order_year, r.customer_state, r.category): r for r in cube.measure_cube(*sales).collect()}
    total = rows["", None, None, None]
    assert (total.total_orders, total.total_revenue, total.active_customers, total.item_revenue) == (4, 46, 2, 30)
    assert (total.average_order_value, total.late_delivery_rate, total.average_review_score) == (11.5, 0.25, 1.5)
    by_category = {k[3]: (r.total_orders, r.total_revenue, r.item_revenue) for k, r in rows.items() if k[0] == "category"}
    assert by_category == {"toys": (2, 35, 16), "art": (2, 40, 13), None: (2, 11, 1)}
    assert rows["order_year+customer_state", 2017, "SP", None].total_orders == 2
    assert rows["order_year", None, None, None].total_orders == 1
    assert {k[0] for k in rows} == {"", "order_year", "customer_state", "category", "order_year+customer_state", "order_year+category", "customer_state+category", "order_year+customer_state+category"}


def test_a_customer_counts_once_in_the_year_to_date(spark, sales):
    got = {(r.measure, r.month): r for r in cube.measure_time_calculations(sales[0], "2017-01", "2018-01").collect()}
    assert len(got) == 5 * 13
    february = got["active_customers", DAY(2017, 2, 1)]
    assert (february.current_value, february.year_to_date, february.prior_month, february.growth) == (1, 1, 1, 0)
    assert got["average_order_value", DAY(2017, 12, 1)].year_to_date == 20 and got["average_order_value", DAY(2017, 12, 1)].current_value == 0
    january = got["total_revenue", DAY(2018, 1, 1)]
    assert (january.current_value, january.year_to_date, january.prior_year, january.growth) == (5, 5, 30, None)
    with pytest.raises(ValueError):
        cube.measure_time_calculations(sales[0], measures=["profit"])


def test_figures_change_when_a_newer_version_was_known(spark):
    orders = spark.createDataFrame(
        [
            ("o1", "created", "2017-01-05 10:00:00", dt.datetime(2017, 1, 6)),
            ("o1", " delivered", "2017-01-05 10:00:00", dt.datetime(2017, 2, 1)),  # lands at a reporting date: known at the next
            ("o2", "delivered", "2017-01-09 10:00:00", dt.datetime(2017, 1, 9)),
            ("o2", "delivered", "2017-02-09 10:00:00", dt.datetime(2017, 2, 9)),  # corrected: moves to another month
        ],
        "order_id string, order_status string, order_purchase_timestamp string, file_modified timestamp_ntz",
    ).selectExpr("*", "'f' as source_file")
    payments = spark.createDataFrame(
        [("o1", "1", "10", dt.datetime(2017, 1, 6)), ("o1", "1", "12", dt.datetime(2017, 2, 20)), ("o2", "1", "5", dt.datetime(2017, 1, 9)), ("o9", "1", "5", dt.datetime(2017, 1, 9))],
        "order_id string, payment_sequential string, payment_value string, file_modified timestamp_ntz",
    ).selectExpr("*", "'f' as source_file")
    dates = restatement.month_starts("2017-02-01", "2017-04-01")
    got = {(r.known_at.month, r.order_month.month): tuple(r)[2:] for r in restatement.revenue_restatement(orders, payments, dates).collect()}
    assert got == {(2, 1): (2, 1, 15, 15), (3, 1): (1, 1, 12, -3), (4, 1): (1, 1, 12, 0), (3, 2): (1, 1, 5, 5), (4, 2): (1, 1, 5, 0)}


def test_pairs_of_products_both_ways(spark):
    lines = spark.createDataFrame([("o1", "a"), ("o1", "b"), ("o1", "b"), ("o2", "a"), ("o3", "c"), ("o4", None)], "order_id string, product_id string")
    got = {(r.product_id, r.other_product_id): tuple(r)[2:] for r in baskets.bought_together(lines).collect()}
    assert got == {("a", "b"): (1, 0.5, 1.5), ("b", "a"): (1, 1.0, 1.5)}


def test_orders_that_do_not_balance(spark):
    lines = spark.createDataFrame([("o1", Decimal(5)), ("o1", None), ("o2", Decimal(5)), ("o3", Decimal(5))], "order_id string, total_item_value decimal(18,2)")
    payments = spark.createDataFrame([("o1", Decimal(3)), ("o1", Decimal(2)), ("o2", Decimal("5.01")), ("o4", None)], "order_id string, payment_value decimal(18,2)")
    orders = spark.createDataFrame([("o2", "SHIPPED")], "order_id string, order_status string")
    got = {tuple(r) for r in baskets.payment_reconciliation(lines, payments, orders).collect()}
    assert got == {("o2", "SHIPPED", 5, Decimal("5.01"), Decimal("0.01"), "OVERPAID"), ("o3", None, 5, 0, -5, "NO_PAYMENT"), ("o4", None, 0, 0, 0, "NO_ITEMS")}


def test_words_keep_their_marks_and_count_once_a_review(spark):
    reviews = spark.createDataFrame(
        [(True, "NEGATIVE", "Não não! café 123"), (True, "NEGATIVE", "\U0001f600 ruim\r\nNÃO"), (True, "POSITIVE", "bom, não"), (True, "NEUTRAL", "x"), (False, "NEGATIVE", None)],
        "has_comment boolean, review_sentiment string, review_comment_message string",
    )
    got = {r.word: tuple(r)[1:3] for r in complaints.complaint_terms(reviews).collect()}
    assert got == {"não": (2, 1), "café": (1, 0), "ruim": (1, 0), "bom": (0, 1)}


def test_later_sales_do_not_change_the_backtest(spark):
    monday = DAY(2018, 1, 1)
    weeks = [("toys", monday + dt.timedelta(7 * k), 5 + k % 2 + 9 * (k == 20), monday + dt.timedelta(7 * 40)) for k in range(41)]
    schema = "category string, week_start date, units long, last_week date"
    got = forecast.demand_forecast(spark.createDataFrame(weeks, schema)).collect()
    more = forecast.demand_forecast(spark.createDataFrame([(c, w, u + 50 * (w > monday + dt.timedelta(7 * 32)), last) for c, w, u, last in weeks], schema)).collect()
    tested, future = ([r for r in got if r.phase == phase] for phase in ("backtest", "future"))
    assert [r.week_start for r in sorted(future, key=lambda r: r.week_start)] == [monday + dt.timedelta(7 * k) for k in range(41, 49)]
    assert all(5 <= r.forecast_units <= 6 for r in tested) and all(r.units is None for r in future)
    assert {(r.week_start, r.forecast_units) for r in tested} == {(r.week_start, r.forecast_units) for r in more if r.phase == "backtest"}
