"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is a weighted set: its runs of five words, each weighing as often
as it occurs. Darts fall at random, but the same for all documents, on a
plane of weight and rank for every run. A document keeps the darts inside
its weights up to a rank that shrinks as the document grows, so it looks at
some hundreds of darts whatever its length. The earliest dart at each
coordinate is its signature; two signatures agree at a coordinate with the
probability of the weighted Jaccard similarity.

Documents that agree on a band of coordinates meet. All of them are first
compared with a few of their bucket, which joins the copies of common texts at
the cost of the bucket's size. Where a bucket then still holds several classes,
all members of different classes are compared. A large bucket is first split
by further bands, several ways at once, so that similar documents stay together
in one of the parts. Copies of one text enter as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import stored, texts
from emporium.llm.components import components
from emporium.llm.hashing import mix, shingles

COORDINATES = 160
BAND = 5
#: So many documents are compared with each other; more are split.
PART = 1000
#: Further bands that a large part is split by. Texts that are 0.8 alike agree on one band in three, so more than three ways keep them together at any depth.
WAYS = 4


def dart_signatures(documents: list[str], size: int = 5, coordinates: int = COORDINATES) -> np.ndarray:
    """A row per document: for each coordinate 31 bits that name its earliest dart; -1 where there is none."""
    runs, owner = shingles(documents, size)
    elements = _copies(runs, owner)
    weight = np.bincount(owner, minlength=len(documents))
    # So many darts that a coordinate stays empty once in a thousand times.
    reach = coordinates * (np.log(1000.0)) / np.maximum(weight, 1)
    earliest = np.full(len(documents) * coordinates, np.iinfo(np.uint64).max, np.uint64)
    rank, thrown, at_once = np.zeros(len(elements)), 0, 1
    while len(elements):
        throws = np.arange(thrown, thrown + at_once, dtype=np.uint64)
        darts = mix(elements[:, None] + throws * np.uint64(0xD1342543DE82EF95))
        ranks = rank[:, None] - np.cumsum(np.log(((darts >> np.uint64(11)).astype(float) + 1) / 2**53), axis=1)
        row, column = np.nonzero(ranks < reach[owner, None])
        names = mix(darts[row, column])
        place = owner[row] * coordinates + (names >> np.uint64(32)).astype(np.int64) % coordinates
        # A positive float sorts like its bits; the low half makes room for the dart's name.
        packed = (ranks[row, column].view(np.uint64) & np.uint64(0xFFFFFFFF00000000)) | (names & np.uint64(0x7FFFFFFF))
        np.minimum.at(earliest, place, packed)
        rank = ranks[:, -1]
        going = rank < reach[owner]
        elements, owner, rank = elements[going], owner[going], rank[going]
        thrown, at_once = thrown + at_once, min(16, 2 * at_once if thrown else 1)
    names = (earliest & np.uint64(0x7FFFFFFF)).astype(np.int32)
    names[earliest == np.iinfo(np.uint64).max] = -1
    return names.reshape(len(documents), coordinates)


def _copies(runs: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Tell the copies of a run inside a document apart: the unit cells of its weight."""
    keys = mix(runs + owner.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][: len(keys)]
    first = np.flatnonzero(new)
    copy = np.empty(len(keys), np.uint64)
    copy[order] = np.arange(len(keys)) - np.repeat(first, np.diff(np.r_[first, len(keys)]))
    return mix(runs + copy * np.uint64(0xE7037ED1A0B428DB))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            names = dart_signatures(part.column("text").to_pylist())
            flat = pa.array(names.ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, names.size + 1, COORDINATES, dtype=np.int32)), flat)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("digest"), lists], names=["doc_id", "digest", "signature"])


def links_within(classes: np.ndarray, signatures: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of rows that agree on ``least`` coordinates and join all classes that such pairs connect."""
    label, columns, found = classes.copy(), np.ascontiguousarray(signatures.T), []
    for k in range(len(label) - 1):
        other = label[k + 1 :] != label[k]
        if other.any():
            agree = (columns[:, k + 1 :] == columns[:, k, None]).sum(axis=0, dtype=np.int16)
            near = k + 1 + np.flatnonzero(other & (agree >= least))
            joined, first = np.unique(label[near], return_index=True)
            found += [(k, j) for j in near[first]]
            label[np.isin(label, joined)] = label[k]
    return found


def _compared(parts: DataFrame, least: float) -> DataFrame:
    """Links (``a``, ``b``) between the classes of each part; ``parts`` has part, node, root and signature."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([b for b in (rest, batch) if b is not None]).combine_chunks() if rest or batch else None
            if not rows:
                continue
            part, node, root = (rows.column(c).to_numpy() for c in ("part", "node", "root"))
            signatures = rows.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            # The last part may go on in the next batch.
            ends = np.r_[starts[1:], len(part)] if batch is None else starts[1:]
            found = [(node[a + i], node[a + j]) for a, b in zip(starts, ends) for i, j in links_within(root[a:b], signatures[a:b], least)]
            rest = rows.slice(starts[-1]).combine_chunks().to_batches()[0] if batch is not None else None
            links = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return parts.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "a long, b long")


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (node, root) after linked nodes' classes have become one."""
    between = links.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b").where("root_a != root_b")
    new = components(between.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))).toDF("root", "new")
    return stored(roots.join(new, "root", "left").select("node", F.coalesce("new", "root").alias("root")), "roots")


def _roots(nodes: DataFrame, least: float) -> DataFrame:
    """``node`` and ``root``: nodes share a root if links of at least ``least`` equal coordinates connect them."""
    signatures = nodes.select("node", "signature")
    bands = F.array(*[F.xxhash64(F.lit(k), F.slice("signature", k + 1, BAND)) for k in range(0, COORDINATES - BAND + 1, BAND)])
    every = F.sequence(F.lit(0), F.lit(COORDINATES // BAND - 1))
    some = nodes.where("exists(signature, s -> s != -1)")
    parts = some.select("node", F.posexplode(bands).alias("band", "part")).select("node", "part", F.array("band").alias("used"))
    roots = nodes.select("node", F.col("node").alias("root"))
    left, right = signatures.toDF("a", "left"), signatures.toDF("b", "right")
    agree = F.aggregate(F.zip_with("left", "right", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    while True:
        leaders = parts.groupBy("part").agg(F.min("node").alias("one"), F.min(F.struct(F.xxhash64("node"), "node"))["node"].alias("two"), F.max("node").alias("last"), F.count(F.lit(1)).alias("n")).where("one != last")
        met = stored(parts.join(leaders, "part"), "parts")
        pairs = met.select("node", F.explode(F.array_distinct(F.array("one", "two", "last"))).alias("leader")).where("node != leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
        roots = _joined(roots, pairs.join(left, "a").join(right, "b").where(agree >= least).select("a", "b"))

        # In parts of up to three, everyone has met everyone.
        open_parts = met.where("n > 3").select("part", "node", "used", "n").join(roots, "node")
        several = open_parts.groupBy("part").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("part")
        mixed = stored(open_parts.join(several, "part"), "mixed-parts")
        small = mixed.where(F.col("n") <= PART).join(signatures, "node").select("part", "node", "root", "signature")
        roots = _joined(roots, _compared(small, least))
        large = mixed.where(F.col("n") > PART)
        if large.isEmpty():
            return roots
        # All members of a part draw the same further bands.
        drawn = F.slice(F.array_sort(F.transform(F.array_except(every, "used"), lambda b: F.named_struct(F.lit("order"), F.xxhash64("part", b), F.lit("band"), b))), 1, WAYS)
        split = large.select("node", "part", "used", F.explode(F.transform(drawn, lambda d: d["band"])).alias("band")).join(nodes.select("node", bands.alias("bands")), "node")
        parts = split.select("node", F.xxhash64("part", "band", F.col("bands")[F.col("band")]).alias("part"), F.array_append("used", F.col("band")).alias("used"))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Classes of documents that are linked by a similarity of at least ``similarity``.

    Returns one row per document: ``doc_id``, ``class_id`` (the smallest id
    of its class), ``class_size``, ``kept`` (true for the first of a class) and
    ``digest`` (MD5 of the text). The
    similarity is estimated from 160 coordinates, with a standard error of
    0.03 near 0.8. Texts of fewer than five words match only if they have the
    same words; null and empty texts form one class. Further columns are
    ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    source = texts(docs).select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"), "text")
    rows = stored(source.mapInArrow(_signed, f"doc_id {id_type}, digest string, signature array<int>"), "signatures")
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "signature")).alias("f"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(first.select(F.monotonically_increasing_id().alias("node"), "digest", F.col("f.doc_id").alias("doc_id"), "copies", F.col("f.signature").alias("signature")), "distinct-texts")

    of_root = nodes.select("node", "digest", "doc_id", "copies").join(_roots(nodes, similarity * COORDINATES), "node")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")).alias("first")
    classes = of_root.groupBy("root").agg(first, F.sum("copies").alias("class_size"))
    by_digest = of_root.select("digest", "root").join(classes, "root").select("digest", "first", "class_size")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    return rows.select("doc_id", "digest").join(by_digest, "digest").select("doc_id", F.col("first.doc_id").alias("class_id"), "class_size", kept.alias("kept"), "digest")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id from each class, all columns as they were.

    Repeated rows with the same id and text stay or go together.
    """
    rejected = near_duplicate_classes(docs).where("not kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    digest = F.md5(F.coalesce(docs["text"], F.lit("")).cast("binary"))
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["_id"]) & (digest == rejected["_digest"]), "left_anti")
