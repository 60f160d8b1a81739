"""Key handling: newest version per key, late-arriving parents, checksums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest.

    Written as ``max(struct(order..., row))`` per key, so Spark aggregates
    partially on the map side before the shuffle: a key that holds a third
    of all rows is reduced to one row per input partition, never gathered
    into a single task. Ties on ``order`` fall to the rest of the row, which
    makes the pick deterministic; rows equal in every column are copies.
    Each column is packed once, which keeps the sorted and shuffled rows small.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*order, *[c for c in rest if c not in order])
    return df.groupBy(*keys).agg(F.max(packed).alias("_m")).select(*keys, *[F.col(f"_m.{c}").alias(c) for c in rest])


def missing_parents(child_keys: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys of ``child_keys`` with no row in ``parent``.

    Used to add inferred ('stub') members for children that arrived before
    their parent. ``distinct`` and ``left_anti`` both aggregate or join on
    the key, so the work is spread by key hash.
    """
    keys = child_keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    return keys.join(parent.select(key).where(F.col(key).isNotNull()), on=key, how="left_anti")


def with_stubs(real: DataFrame, stubs: DataFrame) -> DataFrame:
    """Union real members (``is_inferred`` 0) with inferred ones (1)."""
    return real.withColumn("is_inferred", F.lit(0)).unionByName(
        stubs.withColumn("is_inferred", F.lit(1)), allowMissingColumns=True
    )


def payload_json(columns: Sequence[str]) -> Column:
    """Compact JSON object of the non-null payload fields, in column order."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "true"})


def sha256_hex(c: Column) -> Column:
    return F.sha2(c, 256)


def union_all(parts: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union many DataFrames by name as a balanced tree.

    Chaining ``unionByName`` re-analyses an ever larger plan at each step;
    pairing neighbours keeps the plan depth logarithmic in the part count.
    """
    parts = list(parts)
    if not parts:
        raise ValueError("nothing to union")
    while len(parts) > 1:
        paired = [
            parts[i].unionByName(parts[i + 1], allowMissingColumns=allow_missing) if i + 1 < len(parts) else parts[i]
            for i in range(0, len(parts), 2)
        ]
        parts = paired
    return parts[0]


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (totals, means, marks) to every row.

    ``one_row`` must be a global aggregate, which has exactly one row, so
    this is a broadcast of that single row rather than a pairing of rows.
    """
    return df.crossJoin(F.broadcast(one_row))
