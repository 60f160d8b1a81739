"""Lookups against the small, fixed-size seed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_state_name(df: DataFrame, states: DataFrame, state_col: str, name_col: str) -> DataFrame:
    """Add the state's full name, matching the code without regard to case.

    Unknown codes keep the code itself. The seed lists one row per state
    (27 rows), a size that does not grow with the data, so it is broadcast.
    """
    seed = F.broadcast(
        states.select(F.upper("state_code").alias("_code"), F.col("state_name").alias("_name"))
    )
    joined = df.join(seed, F.upper(df[state_col]) == seed["_code"], "left")
    return joined.withColumn(name_col, F.coalesce(F.col("_name"), F.col(state_col))).drop("_code", "_name")


def lookup_category(df: DataFrame, categories: DataFrame, default: str = "Other") -> DataFrame:
    """Add the English category name, exact match, ``default`` otherwise."""
    seed = F.broadcast(
        categories.select("product_category_name", F.col("product_category_name_english").alias("category_name_english"))
    )
    return df.join(seed, "product_category_name", "left").withColumn(
        "category_name_english", F.coalesce("category_name_english", F.lit(default))
    )
