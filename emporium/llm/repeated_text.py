"""Removal of text that repeats earlier text, byte for byte, by longest previous factors.

A byte goes if it lies in a string of at least 100 bytes that also starts
earlier in the corpus. A suffix array answers that: the suffixes that share
100 bytes stand together in suffix order, and the nearest one with a smaller
position gives the longest previous factor. One array over a whole corpus
fits nowhere, so the strings are first dealt out in a way that brings equal
ones together.

Of the short grams inside a string of 100 bytes, the one with the smallest
hash is its anchor; equal strings have equal anchors at equal places.
Consecutive strings with one anchor form a run. Runs whose anchor occurs
once repeat nothing. Runs with the same anchor and the same text repeat the
first of them. Only the rest, runs at the edges of repeated passages, meet
as text, and there suffix order decides string by string.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import flat_bytes, stored, texts
from emporium.llm.hashing import BASE, INVERSE, mix, powers, window_minima

LENGTH = 100
GRAM = 20
#: Bytes that are hashed at once; positions among them take 24 bits.
_AT_ONCE = 1_000_000
#: Text that one suffix array covers, about; and runs of one anchor beyond which their strings are compared by hash instead.
_BLOCK, _CROWD = 1_000_000, 2_000
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def string_runs(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The runs of all texts in ``data``; text k is ``data[ends[k]:ends[k + 1]]``.

    ``text``: its number; ``first``, ``last``: where the run's first and last
    string start in it; ``anchor``: hash of the anchor; ``content``: hash of
    the run's text and of the anchor's place in it.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("text", "first", "last", "anchor", "content")}
    size = 1 << int(len(data)).bit_length()
    inverse = powers(INVERSE, size)
    upto = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(BASE, size)[: len(data)], out=upto[1:])
    grams = mix((upto[GRAM:] - upto[:-GRAM]) * inverse[: len(data) - GRAM + 1])
    anchor = window_minima(grams, LENGTH - GRAM + 1)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    inside = text[:n] == text[LENGTH - 1 :]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:n] != text[: n - 1])]
    start = np.flatnonzero(new & inside)
    stop = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True])
    content = mix((upto[stop + LENGTH] - upto[start]) * inverse[start] + (anchor[start] - start).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    base = ends[text[start]]
    return {"text": text[start], "first": start - base, "last": stop - base, "anchor": grams[anchor[start]].view(np.int64), "content": content.view(np.int64)}


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows in portions of about a megabyte of text; a longer text comes alone."""
    size, at = 0, 0
    for k, n in enumerate(batch.column("n_bytes").to_pylist()):
        if size and size + n > _AT_ONCE:
            yield batch.slice(at, k - at)
            size, at = 0, k
        size += n
    if at < batch.num_rows:
        yield batch.slice(at)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _parts(batch):
            data, ends = flat_bytes(part.column("text"))
            for at in range(0, max(1, len(data) - LENGTH + 1), _AT_ONCE):  # more than one only for a huge text
                piece = data[at : at + _AT_ONCE + LENGTH - 1]
                runs = string_runs(piece, np.clip(ends - at, 0, len(piece)))
                shift = at if len(ends) == 2 else 0
                owner = pa.array(runs.pop("text"))
                runs["first"], runs["last"] = (runs[k] + shift for k in ("first", "last"))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id").take(owner), "mark": part.column("mark").take(owner)} | {k: pa.array(v) for k, v in runs.items()})


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [zlib.compress(t.encode(), 1) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("mark"), pa.array(packed, pa.binary())], names=["doc_id", "mark", "packed"])


def repeats_earlier(strings: list[bytes]) -> np.ndarray:
    """For each start of ``LENGTH`` bytes in ``strings``, in order: whether they occur at an earlier start.

    Suffixes are sorted to that depth by doubling, equal ones by position. In
    this order the previous smaller position of a suffix, if it shares the
    full depth, stands right before it.
    """
    data = np.frombuffer(b"".join(strings) + bytes(LENGTH), np.uint8)
    size = np.array([len(s) for s in strings])
    rank = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        rank = rank << np.uint64(8) | data[k : k + len(rank)]
    depth = 8
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        _, rank = np.unique(rank, return_inverse=True)
        rank = rank[:-step].astype(np.uint64) << np.uint64(32) | rank[step:].astype(np.uint64)
        depth += step
    begin = np.cumsum(size) - size
    starts = np.concatenate([np.arange(b, b + n - LENGTH + 1) for b, n in zip(begin, size)]) if len(size) else np.zeros(0, np.int64)
    order = np.argsort(rank[starts], kind="stable")
    ordered = rank[starts][order]
    found = np.zeros(len(starts), bool)
    found[order[1:]] = ordered[1:] == ordered[:-1]
    return found


def _spans(found: np.ndarray, first: np.ndarray, last: np.ndarray) -> pd.DataFrame:
    """The stretches of found starts in each run, as row number, first and last start."""
    n = last - first + 1
    row = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[row]
    edge = row[1:] != row[:-1]
    begin = np.flatnonzero(found & np.r_[True, ~found[:-1] | edge][: len(found)])
    end = np.flatnonzero(found & np.r_[~found[1:] | edge, True][: len(found)])
    return pd.DataFrame({"row": row[begin], "first": place[begin], "last": place[end]})


def repeated_strings(source: DataFrame) -> DataFrame:
    """Where strings start that also start earlier: ``doc_id``, ``mark``, ``first``, ``last``."""
    id_type = source.schema["doc_id"].dataType.simpleString()
    keys = f"doc_id {id_type}, mark int"
    place = F.struct("doc_id", "mark", "first", "last")
    runs = source.mapInArrow(_runs, f"{keys}, first long, last long, anchor long, content long")
    # Stored first, so that both sides of the join are shuffled plainly and a frequent anchor can be split.
    again = stored(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    shared = stored(runs.join(again, "anchor", "left_semi"), "shared-runs")
    contents = stored(shared.groupBy("anchor", "content").agg(F.min(place).alias("earliest")), "contents")
    later = shared.join(contents, ["anchor", "content"]).where(place != F.col("earliest")).select("doc_id", "mark", "first", "last")

    differing = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = contents.join(differing, "anchor").select("anchor", "n", "earliest.*")
    per_doc = edges.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("anchor", "n", "first", "last")).alias("edges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("edges").to_pylist()
            text = [zlib.decompress(p) for p in batch.column("packed").to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(rows)), [len(r) for r in rows]))
            flat = [e for r in rows for e in r]
            out = {"doc_id": batch.column("doc_id").take(owner), "mark": batch.column("mark").take(owner)} | {k: pa.array([e[k] for e in flat], pa.int64()) for k in ("anchor", "n", "first", "last")}
            yield pa.RecordBatch.from_pydict(out | {"text": pa.array([t[e["first"] : e["last"] + LENGTH] for t, r in zip(text, rows) for e in r], pa.binary())})

    with_text = source.mapInArrow(_packed, f"{keys}, packed binary").join(per_doc, ["doc_id", "mark"])
    edge_texts = stored(with_text.mapInArrow(cut, f"{keys}, anchor long, n long, first long, last long, text binary").dropDuplicates(["doc_id", "mark", "first"]), "edge-texts")
    blocks = max(1, edge_texts.where(F.col("n") <= _CROWD).count() * (LENGTH + 40) // _BLOCK)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "mark", "first"])
        spans = _spans(repeats_earlier(block["text"].tolist()), block["first"].to_numpy(), block["last"].to_numpy())
        own = block[["doc_id", "mark"]].iloc[spans["row"]].reset_index(drop=True)
        return own.assign(first=spans["first"], last=spans["last"])

    few = edge_texts.where(F.col("n") <= _CROWD).withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks)))
    compared = few.groupBy("block").applyInPandas(compare, f"{keys}, first long, last long")
    # An anchor that a large part of all documents share: its strings are told apart by hash, each with its earliest place.
    string = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last") - F.col("first")))
    many = edge_texts.where(F.col("n") > _CROWD).select("doc_id", "mark", "first", "text", string.alias("k"))
    content = F.substring("text", F.col("k").cast("int") + 1, F.lit(LENGTH))
    hashed = many.select("doc_id", "mark", (F.col("first") + F.col("k")).alias("first"), (F.col("first") + F.col("k")).alias("last"), F.xxhash64(content).alias("hash"))
    crowd = hashed.join(hashed.groupBy("hash").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1"), "hash")
    return later.unionByName(compared).unionByName(crowd.where(place != F.col("earliest")).select("doc_id", "mark", "first", "last"))


def without_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Remove all bytes that repeat 100 bytes or more of earlier text.

    Earlier means in a document with a smaller ``doc_id``, or further up in
    the same one. Returns one row per document: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (stretches removed) and ``kept_sha256``; with
    ``with_text`` also ``kept``, the bytes that stay. Null and empty texts
    have nothing to remove. Rows that share id and text are one document and
    get the same result. Different texts under one id come in an order that
    is fixed but has no meaning. Further columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    source = texts(docs).select("doc_id", F.hash("text").alias("mark"), "text", F.octet_length("text").alias("n_bytes"))
    spans = repeated_strings(source).groupBy("doc_id", "mark").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, packed, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "packed", "spans"))):
                text, kept, at, n_spans, n_removed = zlib.decompress(packed), [], 0, 0, 0
                reach = -1
                for first, last in sorted((s["first"], s["last"] + LENGTH) for s in found or ()):
                    if first > reach:
                        n_spans += 1
                        kept.append(text[at:first])
                    n_removed += max(0, last - max(first, reach))
                    reach = at = max(reach, last)
                kept.append(text[at:])
                rest = b"".join(kept)
                out.append((doc_id, len(text), n_removed, n_spans, hashlib.sha256(rest).hexdigest(), rest if with_text else None))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=names), schema=pa.schema([batch.schema.field("doc_id"), *((n, t) for n, t in zip(names[1:], (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))]))

    packed = source.mapInArrow(_packed, f"doc_id {id_type}, mark int, packed binary")
    done = packed.join(spans, ["doc_id", "mark"], "left").mapInArrow(removed, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return done if with_text else done.drop("kept")
