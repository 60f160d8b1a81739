import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emporium.jobs import models as jobs
from emporium.plans import features


@pytest.fixture
def counted(spark):
    """Adds a column to a table, and counts how often its rows are computed."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count(x):
        seen.add(1)
        return x

    return seen, lambda df, c: df.withColumn(c, count.asNondeterministic()(c))


def test_value_segments_compute_the_features_once(spark, counted, monkeypatch):
    seen, count = counted
    rows = spark.range(60).selectExpr(
        "cast(id as string) customer_key", "cast(id % 7 as int) recency_days", "id % 3 frequency", "cast(id % 5 as decimal(38,2)) monetary",
        "cast(id % 5 as double) avg_order_value", "cast(id % 2 as int) lifespan_days", "0D purchase_regularity", "cast(id % 5 as double) predicted_clv",
    )
    monkeypatch.setattr(jobs, "customer_rfm_features", lambda *_: count(rows, "predicted_clv"))
    assert jobs.clv_segments(spark, "value-features").count() == 60
    assert seen.value == 60


def test_behavior_segments_compute_the_features_once(spark, counted, monkeypatch):
    seen, count = counted
    rng = np.random.default_rng(1)
    rows = pd.DataFrame({c: rng.random(60) for c in features.BEHAVIOR_FEATURES}).assign(customer_id=[str(k) for k in range(60)], order_count=1)
    monkeypatch.setattr(jobs, "behavior_features", lambda *_: count(spark.createDataFrame(rows), "freight_ratio"))
    assert jobs.behavior_segments(spark, "behavior-features").count() == 60
    assert seen.value == 60
