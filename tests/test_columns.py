"""Column helpers on small hand-made rows, edge cases included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.functions import columns as c
from emporium.plans.features import risk_tier, seller_risk_score
from emporium.plans.silver import sentiment, weight_class


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_timestamp_rejects_bad_text(spark):
    got = one_col(spark, ["2017-02-28 10:00:00", "2017-02-30 10:00:00", "INVALID-DATE", "", " 2017-02-28 10:00:00", None], c.strict_timestamp)
    assert got == [dt.datetime(2017, 2, 28, 10), None, None, None, None, None]


def test_whole_number_accepts_zero_fraction_only(spark):
    got = one_col(spark, ["40", "40.0", "40.00", "40.5", "", "abc", " 7 ", None], c.whole_number)
    assert got == [40, 40, 40, None, None, None, 7, None]


def test_money_is_exact_and_lenient(spark):
    got = one_col(spark, ["1.5", "-999.99", "999999.99", "x", "", None], c.money)
    assert got == [Decimal("1.50"), Decimal("-999.99"), Decimal("999999.99"), None, None, None]


def test_title_words_splits_spaces_and_hyphens(spark):
    got = one_col(spark, ["mogi-guacu", "SÃO  paulo", "monte nona-mirim", None], c.title_words)
    assert got == ["Mogi-Guacu", "São  Paulo", "Monte Nona-Mirim", None]


def test_zip5_pads_and_cuts(spark):
    assert one_col(spark, ["1234", "XXXXX", "123456", "12"], c.zip5) == ["01234", "XXXXX", "12345", "00012"]


def test_weight_class_edges_and_null(spark):
    got = one_col(spark, [0.0, 500.0, 500.5, 2000.0, 10000.0, 10000.1, None], weight_class, "double")
    assert got == ["LIGHT", "LIGHT", "MEDIUM", "MEDIUM", "HEAVY", "VERY_HEAVY", "VERY_HEAVY"]


def test_sentiment(spark):
    assert one_col(spark, [1, 2, 3, 4, 5, 6, None], sentiment, "bigint") == ["NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "POSITIVE", "POSITIVE", None]


def test_risk_tier_edges(spark):
    got = one_col(spark, [0.0, 0.35, 0.3501, 0.65, 0.6501, 1.0], risk_tier, "double")
    assert got == ["LOW RISK", "LOW RISK", "MEDIUM RISK", "MEDIUM RISK", "HIGH RISK", "HIGH RISK"]


def test_hours_crossed_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1, 10, 59), dt.datetime(2018, 1, 1, 11, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(c.hours_crossed("a", "b")).first()[0] == 1


def test_format_brl(spark):
    got = one_col(spark, [Decimal("1234.5"), Decimal("-1234567.891"), Decimal("0")], c.format_brl, "decimal(20,3)")
    assert got == ["R$ 1,234.50", "R$ -1,234,567.89", "R$ 0.00"]


def test_seller_risk_score_range(spark):
    df = spark.createDataFrame([(5.0, 0.0, 0.0), (1.0, 30.0, 100.0), (0.0, 99.0, 500.0)], "r double, d double, c double")
    got = [x[0] for x in df.select(seller_risk_score(F.col("r"), F.col("d"), F.col("c"))).collect()]
    assert got == [0.0, 2.2, 2.2]


def test_surrogate_key_is_md5_of_joined_text(spark):
    import hashlib

    df = spark.createDataFrame([("abc", 1)], "a string, b bigint")
    assert df.select(c.surrogate_key("a", "b")).first()[0] == hashlib.md5(b"abc-1").hexdigest()
