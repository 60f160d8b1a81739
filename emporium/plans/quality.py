"""Data-quality checks. A check returns its failing rows; empty means pass.

Row checks (not null, accepted values, ranges, event order) are filters and
stream through the scan. Key checks (uniqueness, relationships) aggregate
or anti-join on the key, so their work is spread by key hash; a foreign key
shared by a third of all child rows is one hash partition of the parent
side, which is a single row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.keys import union_all, with_scalars

# Business key of each silver and gold table, in key order.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "silver_orders": ("order_id",),
    "silver_customers": ("customer_id",),
    "silver_order_items": ("order_id", "order_item_id"),
    "silver_payments": ("order_id", "payment_sequential"),
    "silver_products": ("product_id",),
    "silver_reviews": ("review_id",),
    "silver_sellers": ("seller_id",),
    "fact_orders": ("order_id",),
    "fact_order_items": ("order_id", "order_item_id"),
    "dim_customers": ("customer_id",),
    "dim_products": ("product_id",),
    "dim_sellers": ("seller_id",),
    "dim_time": ("date_key",),
}


def row_key(keys: Sequence[str]) -> Column:
    """Key parts as text joined by '|' (integers as plain digits)."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with ``row_count``.

    Rows with a NULL key part are ignored, as a single-column uniqueness
    rule ignores NULLs.
    """
    keyed = df
    for c in columns:
        keyed = keyed.where(F.col(c).isNotNull())
    return keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-null values outside the list, compared in the stored case."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def outside(column: str, lo: float | None = None, hi: float | None = None) -> Column:
    """Whether a value lies outside the inclusive bounds; either bound may be absent, and null never does."""
    value = F.col(column)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (value < F.lit(lo))
    if hi is not None:
        bad = bad | (value > F.lit(hi))
    return value.isNotNull() & bad


def check_between(df: DataFrame, column: str, lo: float | None = None, hi: float | None = None) -> DataFrame:
    return df.where(outside(column, lo, hi))


def check_relationship(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    field_: str,
    child_where: Column | None = None,
    parent_where: Column | None = None,
) -> DataFrame:
    """Child rows whose non-null key has no parent row.

    An anti join, so a NULL key among the parents hides nothing (unlike
    ``NOT IN``).
    """
    c = child if child_where is None else child.where(child_where)
    p = parent if parent_where is None else parent.where(parent_where)
    keys = p.select(F.col(field_).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return c.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_pk"), "left_anti")


def count_orphans(fact: DataFrame, column: str, dim: DataFrame, field_: str) -> DataFrame:
    """One row: fact rows whose key is NULL or has no dimension row."""
    keys = dim.select(F.col(field_).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    missing = fact.join(keys, F.col(column) == F.col("_pk"), "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphan_count"))


def check_outliers(df: DataFrame, column: str, sigma: float = 3.0) -> DataFrame:
    """Rows more than ``sigma`` sample deviations from the mean.

    The mean and deviation are one aggregate row joined back by broadcast.
    """
    stats = df.agg(F.avg(column).cast("double").alias("_mean"), F.stddev_samp(column).cast("double").alias("_sd"))
    joined = with_scalars(df.where(F.col(column).isNotNull()), stats)
    dev = F.abs(F.col(column).cast("double") - F.col("_mean"))
    return joined.where(F.col("_sd").isNotNull() & (F.col("_sd") > 0) & (dev > F.lit(sigma) * F.col("_sd")))


def check_event_order(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Rows where both times are present and ``later`` precedes ``earlier``."""
    return df.where(F.col(earlier).isNotNull() & F.col(later).isNotNull() & (F.col(later) < F.col(earlier)))


@dataclass(frozen=True)
class Rule:
    """A declared quality rule over one silver or gold table."""

    rule_id: str
    kind: str
    table: str
    columns: tuple[str, ...]
    args: dict = field(default_factory=dict)


STATUSES = ("DELIVERED", "SHIPPED", "CANCELED", "UNAVAILABLE", "INVOICED", "PROCESSING", "CREATED", "APPROVED")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def _nn(table: str, *cols: str) -> list[Rule]:
    return [Rule(f"not_null_{table}_{c}", "not_null", table, (c,)) for c in cols]


def _uq(table: str, *cols: str) -> Rule:
    return Rule(f"unique_{table}_{'_'.join(cols)}", "unique", table, tuple(cols))


def _rel(table: str, col: str, parent: str, field_: str) -> Rule:
    return Rule(f"relationship_{table}_{col}", "relationship", table, (col,), {"parent": parent, "field": field_})


# The rules declared for the silver and gold tables, every one at warn severity.
DEFAULT_RULES: tuple[Rule, ...] = (
    *_nn("silver_orders", "order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    _uq("silver_orders", "order_id"),
    Rule("accepted_values_silver_orders_order_status", "accepted_values", "silver_orders", ("order_status",), {"values": STATUSES}),
    Rule("accepted_values_silver_orders_delivery_performance", "accepted_values", "silver_orders", ("delivery_performance",), {"values": ("ON_TIME", "LATE", "PENDING")}),
    *_nn("silver_customers", "customer_id", "customer_zip_code_prefix", "customer_state"),
    _uq("silver_customers", "customer_id"),
    *_nn("silver_order_items", "order_id", "order_item_id", "product_id", "seller_id", "price"),
    _uq("silver_order_items", "order_id", "order_item_id"),
    Rule("between_silver_order_items_price", "between", "silver_order_items", ("price",), {"lo": 0, "hi": 100000}),
    Rule("between_silver_order_items_freight_value", "between", "silver_order_items", ("freight_value",), {"lo": 0}),
    _rel("silver_order_items", "order_id", "silver_orders", "order_id"),
    _rel("silver_order_items", "product_id", "silver_products", "product_id"),
    _rel("silver_order_items", "seller_id", "silver_sellers", "seller_id"),
    *_nn("silver_payments", "order_id", "payment_sequential", "payment_type", "payment_value"),
    _uq("silver_payments", "order_id", "payment_sequential"),
    Rule("accepted_values_silver_payments_payment_type", "accepted_values", "silver_payments", ("payment_type",), {"values": PAYMENT_TYPES}),
    Rule("between_silver_payments_payment_value", "between", "silver_payments", ("payment_value",), {"lo": 0}),
    _rel("silver_payments", "order_id", "silver_orders", "order_id"),
    *_nn("silver_products", "product_id"),
    _uq("silver_products", "product_id"),
    Rule("accepted_values_silver_products_weight_category", "accepted_values", "silver_products", ("weight_category",), {"values": ("LIGHT", "MEDIUM", "HEAVY", "VERY_HEAVY")}),
    *_nn("silver_reviews", "review_id", "order_id", "review_score"),
    _uq("silver_reviews", "review_id"),
    Rule("between_silver_reviews_review_score", "between", "silver_reviews", ("review_score",), {"lo": 1, "hi": 5}),
    Rule("accepted_values_silver_reviews_review_sentiment", "accepted_values", "silver_reviews", ("review_sentiment",), {"values": ("POSITIVE", "NEUTRAL", "NEGATIVE")}),
    _rel("silver_reviews", "order_id", "silver_orders", "order_id"),
    *_nn("silver_sellers", "seller_id"),
    _uq("silver_sellers", "seller_id"),
    *_nn("fact_orders", "order_id", "customer_id", "order_date_key"),
    _uq("fact_orders", "order_id"),
    Rule("between_fact_orders_avg_review_score", "between", "fact_orders", ("avg_review_score",), {"lo": 0, "hi": 5}),
    Rule("between_fact_orders_payment_value", "between", "fact_orders", ("payment_value",), {"lo": 0}),
    Rule("between_fact_orders_total_items", "between", "fact_orders", ("total_items",), {"lo": 0}),
    Rule("accepted_values_fact_orders_delivery_performance", "accepted_values", "fact_orders", ("delivery_performance",), {"values": ("ON_TIME", "LATE", "PENDING")}),
    _rel("fact_orders", "customer_id", "dim_customers", "customer_id"),
    _rel("fact_orders", "order_date_key", "dim_time", "date_key"),
    *_nn("fact_order_items", "order_item_key", "order_id", "product_id", "seller_id"),
    _uq("fact_order_items", "order_item_key"),
    Rule("between_fact_order_items_price", "between", "fact_order_items", ("price",), {"lo": 0}),
    Rule("between_fact_order_items_total_item_value", "between", "fact_order_items", ("total_item_value",), {"lo": 0}),
    _rel("fact_order_items", "order_id", "fact_orders", "order_id"),
    _rel("fact_order_items", "customer_id", "dim_customers", "customer_id"),
    _rel("fact_order_items", "order_date_key", "dim_time", "date_key"),
    _rel("fact_order_items", "product_id", "dim_products", "product_id"),
    _rel("fact_order_items", "seller_id", "dim_sellers", "seller_id"),
    *_nn("dim_customers", "customer_id"),
    _uq("dim_customers", "customer_id"),
    Rule("between_dim_customers_total_orders", "between", "dim_customers", ("total_orders",), {"lo": 0}),
    Rule("between_dim_customers_total_spent", "between", "dim_customers", ("total_spent",), {"lo": 0}),
    *_nn("dim_products", "product_id", "category_name_english"),
    _uq("dim_products", "product_id"),
    Rule("between_dim_products_avg_review_score", "between", "dim_products", ("avg_review_score",), {"lo": 0, "hi": 5}),
    *_nn("dim_sellers", "seller_id"),
    _uq("dim_sellers", "seller_id"),
    *_nn("dim_time", "date_key"),
    _uq("dim_time", "date_key"),
    Rule("between_dim_time_day_of_week", "between", "dim_time", ("day_of_week",), {"lo": 0, "hi": 6}),
    Rule("between_dim_time_month_number", "between", "dim_time", ("month_number",), {"lo": 1, "hi": 12}),
)


#: Rules that a row passes or fails on its own.
ROW_KINDS = ("not_null", "accepted_values", "between")


def failing_rows_of_table(table: str, rules: Sequence[Rule], tables: dict[str, DataFrame]) -> DataFrame:
    """What all row rules of a table reject, in one scan; a row appears once for each rule it fails."""
    found = []
    for rule in rules:
        column = F.col(rule.columns[0])
        if rule.kind == "not_null":
            bad, detail = column.isNull(), F.lit(None).cast("string")
        elif rule.kind == "accepted_values":
            bad, detail = ~column.isin(list(rule.args["values"])), column.cast("string")
        else:
            bad, detail = outside(rule.columns[0], rule.args.get("lo"), rule.args.get("hi")), column.cast("string")
        found.append(F.when(bad, F.struct(F.lit(rule.rule_id).alias("rule_id"), detail.alias("detail"))))
    failed = F.explode(F.array_compact(F.array(*found))).alias("f")
    return tables[table].select(row_key(TABLE_KEYS[table]).alias("row_key"), failed).select("f.rule_id", "row_key", "f.detail")


def all_failing_rows(rules: Sequence[Rule], tables: dict[str, DataFrame]) -> DataFrame:
    """The rows that any rule rejects: ``rule_id``, ``row_key`` and ``detail``."""
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.kind in ROW_KINDS and rule.table in TABLE_KEYS:
            by_table.setdefault(rule.table, []).append(rule)
    alone = [r for r in rules if r not in by_table.get(r.table, [])]
    return union_all([*[failing_rows_of_table(t, some, tables) for t, some in by_table.items()], *[failing_rows(r, tables) for r in alone]])


def failing_rows(rule: Rule, tables: dict[str, DataFrame]) -> DataFrame:
    """The rows a rule rejects, as ``rule_id``, ``row_key`` and ``detail`` text."""
    df = tables[rule.table]
    keys = TABLE_KEYS.get(rule.table, rule.columns)
    col = rule.columns[0]
    if rule.kind == "not_null":
        bad = check_not_null(df, col).select(row_key(keys).alias("row_key"), F.lit(None).cast("string").alias("detail"))
    elif rule.kind == "unique":
        bad = check_unique(df, rule.columns).select(
            row_key(rule.columns).alias("row_key"), F.concat(F.lit("rows="), F.col("row_count").cast("string")).alias("detail")
        )
    elif rule.kind == "accepted_values":
        bad = check_accepted_values(df, col, rule.args["values"]).select(row_key(keys).alias("row_key"), F.col(col).cast("string").alias("detail"))
    elif rule.kind == "between":
        bad = check_between(df, col, rule.args.get("lo"), rule.args.get("hi")).select(
            row_key(keys).alias("row_key"), F.col(col).cast("string").alias("detail")
        )
    elif rule.kind == "relationship":
        parent = tables[rule.args["parent"]]
        # A stub parent row does not satisfy a relationship: only real rows count.
        pw = F.col("is_inferred") == 0 if "is_inferred" in parent.columns else None
        bad = check_relationship(df, col, parent, rule.args["field"], parent_where=pw).select(
            row_key(keys).alias("row_key"), F.col(col).cast("string").alias("detail")
        )
    else:
        raise ValueError(f"unknown rule kind {rule.kind!r}")
    return bad.select(F.lit(rule.rule_id).alias("rule_id"), "row_key", "detail")
