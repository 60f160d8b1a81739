"""Model jobs: features, segmentations, classifiers, and their records.

Jobs that fit a model write the scored table (with ``model_version`` and
``predicted_at``) and append a registry or version row below a new folder
under the session's work root, then return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.jobs.market import order_distances
from emporium.operators.keys import with_scalars
from emporium.plans import features as fe
from emporium.plans import model_reports as mr
from emporium.plans import models as mo
from emporium.plans.lake import DEFAULT_AS_OF, Lake
from emporium.plans.versions import read_kept
from emporium.session import kept_folder, run_folder
from emporium.sources.feeds import FEEDS, read_feed


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


@contextmanager
def _persisted(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept on the executors' disks until the block ends, failed or not."""
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


def _stamp(df: DataFrame, at: dt.datetime) -> DataFrame:
    return df.withColumns(
        {"model_version": F.lit(mo.version_stamp(at)), "predicted_at": F.lit(at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")}
    )


def _write(spark: SparkSession, df: DataFrame, folder: str, name: str, mode: str = "overwrite") -> DataFrame:
    df.write.mode(mode).parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{name}")


_registering = threading.Lock()


def _register(spark: SparkSession, root: str, row: DataFrame) -> None:
    """Append a registry row, one at a time: two appends to one folder at once can lose rows."""
    with _registering:
        _write(spark, row, kept_folder(spark, "models", root), "ml_model_registry", mode="append")


# customer value ----------------------------------------------------------------

def customer_rfm_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, key: str = "customer_id") -> DataFrame:
    """Recency, frequency, monetary and lifetime value features per customer."""
    lake = Lake.shared(spark, root, as_of)
    return fe.customer_rfm_features(lake.fact_orders, lake.dim_customers, as_of, key)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """The six value features scaled to zero mean and unit population variance."""
    return fe.standardize(customer_rfm_features(spark, root), fe.RFM_FEATURES, "customer_key")


def select_k(spark: SparkSession, root: str, k_min: int = 2, k_max: int = 10, restarts: int = 10) -> DataFrame:
    """Inertia and silhouette of k-means for each k; the best k is flagged."""
    z = standardize_features(spark, root)
    zcols = [f"z_{c}" for c in fe.RFM_FEATURES]
    return mo.select_k(z, "customer_key", zcols, range(k_min, k_max + 1), restarts=restarts)


def _clv_run(spark: SparkSession, root: str, k: int = 4):
    with _persisted(customer_rfm_features(spark, root)) as feats:
        return _fit_clv(spark, root, feats, k)


def _fit_clv(spark: SparkSession, root: str, feats: DataFrame, k: int):
    z = fe.standardize(feats, fe.RFM_FEATURES, "customer_key")
    at = _now()
    folder = run_folder(spark, "clv")
    table, s, n = mo.clv_segments(feats, z, k, model_path=f"{folder}/models/{mo.version_stamp(at)}")
    stored = _write(spark, _stamp(table, at), folder, "customer_clv")
    version = spark.createDataFrame(
        [(mo.version_stamp(at), int(k), float(s), int(n), list(fe.RFM_FEATURES), at)],
        "model_version string, k int, silhouette double, customers bigint, features array<string>, run_at timestamp_ntz",
    )
    versions = _write(spark, version, kept_folder(spark, "models", root), "clv_model_versions", mode="append")
    return stored, versions.where(F.col("model_version") == mo.version_stamp(at))


def clv_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Customers clustered on value features and named Champions to Hibernating."""
    stored, _ = _clv_run(spark, root, k)
    return stored.drop("model_version", "predicted_at")


def customer_value_table(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """The stored customer value table, with its model version and scoring time."""
    stored, _ = _clv_run(spark, root, k)
    return stored


def clv_model_versions(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """The version record appended by a customer value model run."""
    _, versions = _clv_run(spark, root, k)
    return versions


def clv_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of predicted lifetime value and the mean RFM features."""
    from emporium.operators.stats import exact_quantiles

    f = customer_rfm_features(spark, root)
    median = exact_quantiles(f, "predicted_clv", [0.5])[0.5]
    one = f.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("predicted_clv").alias("average_clv"),
        F.coalesce(F.sum("predicted_clv"), F.lit(0.0)).alias("total_clv"),
        F.stddev_pop("predicted_clv").alias("clv_stddev"),
        F.avg("recency_days").alias("average_recency"),
        F.avg("frequency").alias("average_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("average_monetary"),
        F.avg("purchase_regularity").alias("average_regularity"),
        F.avg("lifespan_days").alias("average_lifespan_days"),
    )
    return one.select(
        "customers", "average_clv", "total_clv", F.lit(median).cast("double").alias("median_clv"), "clv_stddev",
        F.when(F.col("average_clv") != 0, F.col("clv_stddev") / F.col("average_clv")).otherwise(F.lit(0.0)).alias("clv_cv"),
        "average_recency", "average_frequency", "average_monetary", "average_regularity", "average_lifespan_days",
    )


def clv_threshold_sweep(spark: SparkSession, root: str, step: int = 50, top: int = 5000) -> DataFrame:
    """Customers and revenue at or above each lifetime value threshold 0..5000.

    Each customer falls in the bucket of the highest threshold it reaches;
    per-bucket totals (101 rows) are summed from the top down.
    """
    lake = Lake.shared(spark, root)
    f = customer_rfm_features(spark, root).select(F.col("customer_key").alias("customer_id"), "predicted_clv")
    revenue = lake.fact_orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.sum("payment_value").alias("_rev"))
    per = f.join(revenue, "customer_id", "left")
    buckets = top // step
    b = F.least(F.floor(F.col("predicted_clv") / step), F.lit(buckets)).cast("int")
    agg = per.where(F.col("predicted_clv") >= 0).groupBy(b.alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("_rev"), F.lit(0)).alias("_r")
    )
    total = f.agg(F.count(F.lit(1)).alias("_all"))
    spine = spark.range(0, buckets + 1).select(F.col("id").cast("int").alias("_b"))
    from pyspark.sql import Window

    # 101 rows: one per threshold.
    down = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = with_scalars(spine.join(agg, "_b", "left"), total)
    return j.select(
        (F.col("_b") * step).alias("threshold"),
        F.coalesce(F.sum("_n").over(down), F.lit(0)).cast("bigint").alias("customers_above"),
        F.when(F.col("_all") > 0, F.coalesce(F.sum("_n").over(down), F.lit(0)) / F.col("_all")).otherwise(F.lit(0.0)).alias("share_above"),
        F.coalesce(F.sum("_r").over(down), F.lit(0)).cast("decimal(38,2)").alias("revenue_above"),
    )


# behaviour ---------------------------------------------------------------------

def behavior_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer behaviour features from delivered orders."""
    return fe.behavior_features(Lake.shared(spark, root).fact_orders)


def _behavior_run(spark: SparkSession, root: str, folder: str):
    with _persisted(behavior_features(spark, root).withColumn("_key", F.coalesce("customer_id", F.lit("")))) as feats:
        return _fit_behavior(spark, root, feats, folder)


def _fit_behavior(spark: SparkSession, root: str, feats: DataFrame, folder: str):
    n = feats.count()
    if n < 10:
        raise ValueError(f"behaviour segmentation needs 10 customers, found {n}")
    at = _now()
    members, s, k = mo.segment_by_rule(feats, "_key", fe.BEHAVIOR_FEATURES, fe.BEHAVIOR_FEATURES, fe.behavior_label, range(2, 9))
    table = members.select(
        "customer_id", "cluster_id", "segment_label", "avg_order_value", "avg_installments", "freight_ratio", "avg_review_score",
        "avg_delivery_delta", "order_count", (F.col("avg_order_value") * F.col("order_count")).alias("predicted_clv"),
    )
    stored = _write(spark, _stamp(table, at), folder, "customer_segments")
    reg = mo.registry_row(spark, "behavior_segments", at, "silhouette", s, 0.30, n, f"k={k}")
    _register(spark, root, reg)
    return stored


def behavior_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers clustered on behaviour and named by the cluster-mean rule."""
    return _behavior_run(spark, root, run_folder(spark, "models")).drop("model_version", "predicted_at")


# delivery risk -----------------------------------------------------------------

def delay_features(spark: SparkSession, root: str, with_distance: bool = False) -> DataFrame:
    """Labelled delivered or canceled orders for late-delivery prediction, on request with the sellers' distance."""
    lake = Lake.shared(spark, root)
    features = fe.delay_features(lake.fact_orders)
    return fe.with_distance(features, order_distances(lake)) if with_distance else features


def stratified_split(spark: SparkSession, root: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """An 80/20 train/test split within each lateness class."""
    return mo.stratified_split(delay_features(spark, root), "order_id", "is_late", test_fraction, seed)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the lateness labels."""
    return mo.class_weights(delay_features(spark, root), "is_late")


def _delivery_run(spark: SparkSession, root: str, folder: str, with_actual_days: bool = False):
    with _persisted(delay_features(spark, root)) as feats:
        return _fit_delivery(spark, root, feats, folder, with_actual_days)


def _delay_forest(feats: DataFrame, cols: list[str]):
    """A forest fitted on the training part of the labelled rows, and the rows with their part."""
    split = mo.stratified_split(feats, "order_id", "is_late")
    weights = mo.class_weights(feats, "is_late").select("is_late", "weight")
    data = feats.join(split.select("order_id", "split"), "order_id").join(F.broadcast(weights), "is_late")
    return mo.train_forest(data.where(F.col("split") == "train"), cols, "is_late", trees=150, depth=8, weight="weight"), data


def _delay_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("delay_probability", F.round(F.element_at("_p", 2).cast("decimal(38,12)"), 4).cast("double"))


def _fit_delivery(spark: SparkSession, root: str, feats: DataFrame, folder: str, with_actual_days: bool):
    n = feats.count()
    if n < 50:
        raise ValueError(f"delivery risk model needs 50 rows, found {n}")
    cols = list(fe.DELAY_FEATURES) + (["actual_delivery_days"] if with_actual_days else [])
    at = _now()
    model, data = _delay_forest(feats, cols)
    scored = mo.forest_scores(model, data, cols)
    risk = _delay_probability(scored).select(
        "order_id", "split", F.col("is_late").alias("is_late_actual"), "delay_probability"
    ).withColumns({"is_late_predicted": (F.col("delay_probability") > 0.5).cast("int"), "risk_tier": fe.risk_tier(F.col("delay_probability"))})
    table = risk.select("order_id", "is_late_actual", "is_late_predicted", "delay_probability", "risk_tier", "split")
    stored = _write(spark, _stamp(table, at), folder, "delivery_risk")
    test = stored.where(F.col("split") == "test")
    f1 = mo.f1_of(test, F.col("is_late_actual"), F.col("is_late_predicted"), 1)
    reg = mo.registry_row(spark, "delivery_risk_model", at, "f1", f1, 0.65, n, "features: " + ", ".join(cols))
    _register(spark, root, reg)
    return stored


def delivery_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest late-delivery probabilities and risk tiers per order."""
    out = _delivery_run(spark, root, run_folder(spark, "models"))
    return out.select("order_id", "is_late_actual", "is_late_predicted", "delay_probability", "risk_tier")


UNDER_WAY = ("CREATED", "APPROVED", "INVOICED", "PROCESSING", "SHIPPED")


def open_order_risk(spark: SparkSession, root: str, as_of: str = "2018-10-16") -> DataFrame:
    """Late-delivery risk of orders still under way, from what had landed before ``as_of`` alone."""
    midnight = F.lit(as_of).cast("date").cast("timestamp_ntz")
    feeds = {name: read_feed(spark, root, name).where(F.col("file_modified") < midnight) for name in FEEDS}
    folder = run_folder(spark, "open-orders")
    known = Lake(spark, root, as_of=as_of, feeds=feeds)
    # Training and scoring read the same orders and distances, each built once.
    facts = _write(spark, known.fact_orders, folder, "fact_orders")
    distances = _write(spark, order_distances(known), folder, "distances")
    cols = [*fe.DELAY_FEATURES, "distance_km"]
    with _persisted(fe.with_distance(fe.delay_features(facts), distances)) as feats:
        n = feats.count()
        if n < 50:
            raise ValueError(f"delivery risk model needs 50 rows, found {n}")
        at = _now()
        model, data = _delay_forest(feats, cols)
        tested = _delay_probability(mo.forest_scores(model, data.where("split = 'test'"), cols))
        f1 = mo.f1_of(tested, F.col("is_late"), (F.col("delay_probability") > 0.5).cast("int"), 1)
    under_way = facts.where(F.col("order_status").isin(*UNDER_WAY) & F.col("order_delivered_customer_date").isNull() & F.col("estimated_delivery_days").isNotNull())
    scored = _delay_probability(mo.forest_scores(model, fe.with_distance(fe.order_time_features(under_way), distances), cols))
    left = F.datediff(F.to_date("order_estimated_delivery_date"), F.lit(as_of).cast("date"))
    dated = under_way.select("order_id", "order_status", left.alias("days_left")).join(scored.select("order_id", "delay_probability"), "order_id")
    table = dated.select("order_id", "order_status", "days_left", (F.col("days_left") < 0).alias("is_overdue"), "delay_probability", fe.risk_tier(F.col("delay_probability")).alias("risk_tier"))
    stored = _write(spark, _stamp(table, at), folder, "open_order_risk")
    reg = mo.registry_row(spark, "open_order_risk", at, "f1", f1, 0.65, stored.count(), "features: " + ", ".join(cols))
    _register(spark, root, reg)
    return stored.drop("model_version", "predicted_at")


# sellers -----------------------------------------------------------------------

def seller_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-seller sales, review, delay and cancellation features."""
    lake = Lake.shared(spark, root)
    return fe.seller_features(lake.dim_sellers, lake.fact_order_items, lake.fact_orders)


def seller_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted risk score per seller."""
    f = seller_features(spark, root)
    return f.select("seller_id", fe.seller_risk_score(F.col("avg_review_score"), F.col("avg_delivery_delay"), F.col("cancellation_rate")).alias("risk_score"))


def _seller_run(spark: SparkSession, root: str, folder: str):
    with _persisted(seller_features(spark, root)) as feats:
        return _fit_sellers(spark, root, feats, folder)


def _fit_sellers(spark: SparkSession, root: str, feats: DataFrame, folder: str):
    n = feats.count()
    if n < 5:
        raise ValueError(f"seller segmentation needs 5 sellers, found {n}")
    at = _now()
    members, s, k = mo.segment_by_rule(feats, "seller_id", fe.SELLER_FEATURES, fe.SELLER_FEATURES, fe.seller_label, range(2, 7))
    table = members.select(
        "seller_id", "cluster_id", "segment_label", "total_revenue", "total_orders", "avg_review_score", "avg_delivery_delay",
        "cancellation_rate",
        fe.seller_risk_score(F.col("avg_review_score"), F.col("avg_delivery_delay"), F.col("cancellation_rate")).alias("risk_score"),
    )
    stored = _write(spark, _stamp(table, at), folder, "seller_segments")
    reg = mo.registry_row(spark, "seller_segments", at, "silhouette", s, 0.35, n, f"k={k}")
    _register(spark, root, reg)
    return stored


def seller_segments(spark: SparkSession, root: str) -> DataFrame:
    """Sellers clustered on risk features and named by the cluster-mean rule."""
    return _seller_run(spark, root, run_folder(spark, "models")).drop("model_version", "predicted_at")


# satisfaction ------------------------------------------------------------------

SATISFACTION_CLASSES = ("POSITIVE", "NEUTRAL", "NEGATIVE")


def satisfaction_features(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders with satisfaction features and labels where reviewed."""
    return fe.satisfaction_features(Lake.shared(spark, root).fact_orders)


def _satisfaction_run(spark: SparkSession, root: str, folder: str):
    with _persisted(satisfaction_features(spark, root)) as feats:
        return _fit_satisfaction(spark, root, feats, folder)


def _fit_satisfaction(spark: SparkSession, root: str, feats: DataFrame, folder: str):
    labelled = feats.where(F.col("label").isNotNull())
    n_lab = labelled.count()
    if n_lab < 50:
        raise ValueError(f"satisfaction model needs 50 labelled rows, found {n_lab}")
    split = mo.stratified_split(labelled, "order_id", "label")
    weights = mo.class_weights(labelled, "label").select("label", "weight")
    indexed, order = mo.index_labels(labelled.join(split.select("order_id", "split"), "order_id").join(F.broadcast(weights), "label"), "label", SATISFACTION_CLASSES)
    at = _now()
    cols = list(fe.SATISFACTION_FEATURES)
    model = mo.train_forest(indexed.where(F.col("split") == "train"), cols, "_label_idx", trees=200, depth=10, weight="weight")
    scored = mo.forest_scores(model, feats.join(split.select("order_id", "split"), "order_id", "left"), cols)
    names = F.array(*[F.lit(x) for x in order])
    best = F.array_position(F.col("_p"), F.array_max("_p"))
    table = scored.select(
        "order_id", F.col("label").alias("actual_label"),
        F.element_at(names, best.cast("int")).alias("predicted_category"),
        F.round(F.array_max("_p").cast("decimal(38,12)"), 4).cast("double").alias("confidence"),
        "split",
    )
    stored = _write(spark, _stamp(table, at), folder, "predicted_satisfaction")
    from emporium.operators.stats import classification_metrics

    test = stored.where(F.col("split") == "test")
    metrics = classification_metrics(test, "actual_label", "predicted_category", SATISFACTION_CLASSES)
    macro = metrics.where((F.col("metric") == "macro_f1")).first()["value"]
    reg = mo.registry_row(spark, "satisfaction_model", at, "macro_f1", macro, 0.60, feats.count(), "three classes, balanced weights")
    _register(spark, root, reg)
    return stored


def satisfaction_model(spark: SparkSession, root: str) -> DataFrame:
    """Three-class satisfaction predictions with confidence for delivered orders."""
    out = _satisfaction_run(spark, root, run_folder(spark, "models"))
    return out.select("order_id", "actual_label", "predicted_category", "confidence")


def model_registry(spark: SparkSession, root: str) -> DataFrame:
    """Run the four scored models once, side by side, and return the registry rows they appended.

    A fit is a long row of short jobs, which leave cores idle that another
    model's jobs can use.
    """
    folder, began = run_folder(spark, "models"), _now()
    seller_features(spark, root)  # plans the tables that the models share once, before the threads ask for them
    runs = (_behavior_run, _delivery_run, _seller_run, _satisfaction_run)
    with ThreadPoolExecutor(len(runs)) as pool:
        for done in [pool.submit(run, spark, root, folder) for run in runs]:
            done.result()
    registry = spark.read.parquet(f"{kept_folder(spark, 'models', root)}/ml_model_registry")
    return registry.where(F.col("run_timestamp") >= F.lit(str(began)).cast("timestamp_ntz"))


def registry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Models run, retained and dropped, with all stored registry rows newest first; nothing is fitted unless no run is stored."""
    stored = read_kept(spark, f"{kept_folder(spark, 'models', root)}/ml_model_registry")
    return mr.registry_summary(model_registry(spark, root) if stored is None else stored)
