"""Distributed operators against brute-force answers on small built rows."""

import random

import numpy as np

from emporium.operators.keys import latest_per_key, union_all
from emporium.plans.gold import line_totals


def test_latest_per_key_picks_newest_then_breaks_ties(spark):
    rows = [("k1", 1, "a", "x"), ("k1", 2, "a", "y"), ("k1", 2, "b", "z"), ("k2", 5, "a", "w"), ("k2", 5, "a", "w")]
    df = spark.createDataFrame(rows, "k string, t int, f string, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["t", "f"]).collect()}
    assert got == {"k1": "z", "k2": "w"}


def test_union_all_keeps_every_part(spark):
    parts = [spark.createDataFrame([(i,)], "x int") for i in range(7)]
    assert sorted(r.x for r in union_all(parts).collect()) == list(range(7))


def test_line_totals_send_each_line_once(spark):
    # made-up order lines
    lines = spark.createDataFrame([("o1", "p1", "s1"), ("o1", "p1", "s2"), ("o1", None, "s2"), ("o2", None, None)], "order_id string, product_id string, seller_id string")
    totals = line_totals(lines.selectExpr("*", "1.0 price", "1.0 freight_value", "2.0 total_item_value"))
    assert {tuple(r)[:4] for r in totals.collect()} == {("o1", 3, 1, 2), ("o2", 1, 0, 0)}
    assert "Expand" not in totals._jdf.queryExecution().toString()
