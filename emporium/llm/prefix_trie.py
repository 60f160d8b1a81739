"""The trie of conversation prefixes, aggregated with ROLLUP over positional columns.

Conversations that begin with the same turns share nodes, which tells how
much of a corpus is repeated context. Eight turns at a time become eight
columns of turn ids; one ROLLUP over them aggregates all prefixes of a
block, and ``grouping_id`` gives each row's depth. Longer conversations go on
in the next block below the node where the last one ended, but only while
they share it: the rest of a conversation that is alone is a plain chain.

A second ROLLUP over the nodes themselves, last block first, sums up what
lies below each node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.common import stored

#: Turns in a block.
WIDTH = 8
TURNS = [f"t{j}" for j in range(WIDTH)]
_EMPTY = hashlib.sha256(b"").hexdigest()
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _blocks(turns: DataFrame, also: DataFrame | None) -> DataFrame:
    """One row per conversation and block of turns: ids as columns, and the conversation's length.

    A turn's id is a hash of its role and text together with the text's length.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", F.struct(F.xxhash64(role, text).alias("hash"), F.char_length(text).alias("size")).alias("id"))
    if also is not None:
        rows = rows.unionByName(also.select("conv_id").distinct(), allowMissingColumns=True)
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy(F.col("id").isNull(), F.col("turn").asc_nulls_first(), "id")
    numbered = rows.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "id",
        F.when(F.col("id").isNull(), 0).otherwise(F.row_number().over(ordered) - 1).alias("at"),
        F.count("id").over(whole).alias("length"),
    )
    columns = [F.max(F.when(F.col("at") % WIDTH == j, F.col("id"))).alias(t) for j, t in enumerate(TURNS)]
    return numbered.groupBy("conv_id", F.floor(F.col("at") / WIDTH).alias("block")).agg(F.max("length").alias("length"), *columns)


def _key(level: Column) -> Column:
    """Identifies the prefix of a block's first ``level`` turns below its top node."""
    prefix = [F.col("top"), level.cast("int"), *[F.when(level > j, F.col(t)) for j, t in enumerate(TURNS)]]
    return F.struct(F.xxhash64(*prefix).alias("a"), F.xxhash64(F.lit(1), *prefix).alias("b"))


def _rollup(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregates of every prefix in ``rows``, with the prefix's length as ``level``; 0 is the top node."""
    level = (F.lit(WIDTH) - F.bit_count(F.grouping_id())).alias("level")
    rolled = rows.rollup("top", *TURNS).agg(level, *aggregates)
    # Past the end of a conversation its columns are null; those are no prefixes.
    return rolled.where("level >= 0").where((F.col("level") == 0) | F.get(F.array(*TURNS), F.col("level") - 1).isNotNull())


def _ends(active: DataFrame, before: int) -> DataFrame:
    """Hash of the sorted ids of the conversations that end at each node; ids stream through, however many there are."""
    ended = active.where(F.col("length") <= before + WIDTH).select(_key(F.col("length") - before).alias("key"), "conv_id")
    rows = ended.select("key.a", "key.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        found: list[tuple[int, int, str]] = []
        for (a, b), group in groupby(ids, lambda row: row[:2]):
            digest = hashlib.sha256(str(next(group)[2]).encode())
            for row in group:
                digest.update(f",{row[2]}".encode())
            found.append((a, b, digest.hexdigest()))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["a", "b", "ends"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["a", "b", "ends"])

    return rows.mapInArrow(hashed, "a long, b long, ends string").select(F.struct("a", "b").alias("key"), "ends")


def _chains(blocks: DataFrame, alone: DataFrame, before: int) -> DataFrame:
    """The nodes of conversations from turn ``before`` on, where they share nothing with others any more."""
    at = F.col("block") * WIDTH + F.col("j") + 1
    last = at == F.col("length")
    rows = blocks.where(F.col("block") * WIDTH >= before).join(alone, "conv_id")
    return rows.select("conv_id", "block", "length", F.posexplode(F.array(*TURNS)).alias("j", "id")).where("id IS NOT NULL").select(
        "conv_id",
        at.cast("long").alias("depth"),
        F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(_EMPTY).alias("ends_sha256"),
    )


def _sums(prefixes: DataFrame, below: DataFrame | None, before: int) -> DataFrame:
    """Each node of a block with its children and what its whole subtree holds."""
    goes_on = (F.col("level") == WIDTH) & (F.col("longest") > before + WIDTH)
    size = F.coalesce(F.get(F.array(*TURNS), F.col("level") - 1)["size"], F.lit(0))
    rows = prefixes.where("level > 0") if before else prefixes
    if below is None:
        rows = rows.withColumns({c: F.lit(None).cast("long") for c in ("below_children", "below_leaves", "below_saved")})
    else:
        rows = rows.join(below, (F.col("conv_id") == F.col("below_top")) & goes_on, "left")
    own = rows.select(
        "top",
        *TURNS,
        "conv_id",
        "n_convs",
        F.col("level").alias("own_level"),
        F.when(goes_on, F.coalesce("below_children", F.lit(1))).otherwise(0).alias("next_children"),
        F.when(goes_on, F.coalesce("below_leaves", F.lit(1))).when(F.col("longest") == before + F.col("level"), 1).otherwise(0).alias("leaves"),
        ((F.col("n_convs") - 1) * size + F.coalesce("below_saved", F.lit(0))).alias("saved"),
    )
    children = [F.count_if(F.col("own_level") == k + 1).alias(f"c{k}") for k in range(WIDTH)]
    total = _rollup(
        own,
        F.min("conv_id").alias("conv_id"),
        F.max("n_convs").alias("n_convs"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
        F.sum("next_children").alias("next_children"),
        *children,
    )
    counted = F.coalesce(F.get(F.array(*[f"c{k}" for k in range(WIDTH)]), F.col("level")), F.col("next_children"))
    return total.withColumn("n_children", counted).drop("next_children", *[f"c{k}" for k in range(WIDTH)])


def prefix_trie(turns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of conversation prefixes.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``; ``also`` may name conversations (``conv_id``) that count as
    members of the root even without turns. A node is a distinct sequence of
    first turns, told apart by role and text. Returns per node:

    * ``conv_id``, its smallest member, and ``depth``, which together identify it;
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root (depth 0);
    * ``n_convs``, ``n_children`` and ``n_leaves`` (childless nodes in its subtree);
    * ``saved_tokens``: characters of context in its subtree that sharing would save;
    * ``ends_sha256``: of the ids of the conversations that end there, ascending and comma-joined.

    Turns without a number come first; of equal numbers the order is fixed by
    content. Null roles and texts count as empty; rows without ``conv_id``
    are left out; repeated rows are turns of their own. Texts are only hashed,
    so their length does not matter. Further columns are ignored, and an empty
    table gives no nodes.
    """
    blocks = stored(_blocks(turns, also), "turn-blocks")
    root = blocks.agg(F.min("conv_id")).first()[0]
    active = blocks.where("block = 0").withColumn("top", F.lit(root).cast("long"))
    levels: list[tuple[DataFrame, DataFrame]] = []
    nodes: list[DataFrame] = []
    while True:
        before = len(levels) * WIDTH
        prefixes = _rollup(active, F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("longest"))
        prefixes = stored(prefixes, "trie-prefixes")
        levels.append((prefixes, active))
        deepest = prefixes.where(F.col("level") == WIDTH).where(F.col("longest") > before + WIDTH)
        if deepest.isEmpty():
            break
        ends = deepest.select(_key(F.lit(WIDTH)).alias("key"), F.col("conv_id").alias("next_top"), "n_convs")
        onward = active.where(F.col("length") > before + WIDTH).select("conv_id", _key(F.lit(WIDTH)).alias("key")).join(ends, "key")
        nodes.append(_chains(blocks, onward.where("n_convs = 1").select("conv_id"), before + WIDTH))
        shared = onward.where("n_convs > 1").select("conv_id", F.col("next_top").alias("top"))
        active = stored(blocks.where(F.col("block") == len(levels)).join(shared, "conv_id"), "trie-active")
        if active.isEmpty():
            break

    below = None
    for number in range(len(levels) - 1, -1, -1):
        prefixes, active = levels[number]
        sums = stored(_sums(prefixes, below, number * WIDTH), "trie-sums")
        below = sums.where("level = 0").select(
            F.col("top").alias("below_top"), F.col("n_children").alias("below_children"), F.col("n_leaves").alias("below_leaves"), F.col("saved_tokens").alias("below_saved")
        )
        # A first turn's parent is the top node; it is joined to itself, so that no key is crowded by them.
        above = F.when(F.col("level") > 1, F.col("level") - 1).otherwise(F.col("level"))
        found = sums.where("level > 0") if number else sums
        keyed = found.withColumns({"key": _key(F.col("level")), "up": _key(above)})
        parents = keyed.select(F.col("key").alias("up"), F.col("conv_id").alias("above"))
        parent = F.when(F.col("level") > 1, F.col("above")).when(F.col("level") == 1, F.col("top"))
        complete = keyed.join(parents, "up").join(_ends(active, number * WIDTH), "key", "left")
        nodes.append(
            complete.select(
                "conv_id",
                (F.col("level") + number * WIDTH).cast("long").alias("depth"),
                parent.alias("parent_conv_id"),
                "n_convs",
                "n_children",
                "n_leaves",
                "saved_tokens",
                F.coalesce("ends", F.lit(_EMPTY)).alias("ends_sha256"),
            )
        )
    result = nodes[0]
    for more in nodes[1:]:
        result = result.unionByName(more)
    return result.select(*NODE)
