"""Documents that contain benchmark items, word for word or paraphrased, by latent semantic retrieval.

Documents are read in overlapping passages, cut anew for items of each
length class, so that a short question is not looked for in a long passage.
A passage is kept if it has enough words of one item that it could contain
it whatever words were replaced. The kept ones become TF-IDF vectors, a
randomised singular value decomposition over all of them gives a latent
space, and passages near an item there are candidates. A candidate counts if
a stretch of about the item's length has most of its words in its order, and
most of those that the answer depends on.

The benchmark is held in memory by every task; it does not grow with the
corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import stored, texts
from emporium.llm.hashing import word_hashes

#: Dimensions of the latent space, and further random ones that the decomposition starts from.
RANK, SPARE = 128, 8
#: Documents whose words are hashed at once.
TEXTS = 500
#: So many of an item's rarer words are left in every copy that counts.
LEFT = 5


@dataclass
class Items:
    """The benchmark: each item's words, and which of them the answer depends on."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]

    @property
    def classes(self) -> np.ndarray:
        """Each item's length rounded up to a power of two, 16 at least."""
        return np.array([max(16, 1 << (len(w) - 1).bit_length()) for w in self.words])


@dataclass
class Terms:
    """The words that items are looked for by, with their weights, and the items that each belongs to."""

    hashes: np.ndarray
    weight: np.ndarray
    #: Pairs of a term's number and an item's, by term; ``first`` and ``count`` tell where a term's pairs are.
    item: np.ndarray
    first: np.ndarray
    count: np.ndarray
    #: How many of its terms an item needs.
    needed: np.ndarray


def choose_terms(items: Items, vocabulary: np.ndarray, frequency: np.ndarray, total: int, in_order: float) -> Terms:
    """The rarer words of each item: as many as may be replaced, and ``LEFT`` more.

    Any text with a share ``in_order`` of an item's words thus has at least
    ``LEFT`` of its terms, even if its rarest words were replaced.
    """
    pairs, needed = [], []
    for number, words in enumerate(items.words):
        at = np.searchsorted(vocabulary, np.unique(words))
        lost = int((1 - in_order) * len(words))
        chosen = at[np.argsort(frequency[at], kind="stable")[: lost + LEFT]]
        pairs += [(t, number) for t in chosen]
        needed.append(max(1, min(LEFT, len(at) - lost)))
    term, item = np.array(sorted(pairs)).T
    used, first, count = np.unique(term, return_index=True, return_counts=True)
    weight = np.log((total + 2) / (frequency[used] + 1)).astype(np.float32)
    return Terms(vocabulary[used], weight, item, first, count, np.array(needed))


def read_items(benchmark: DataFrame) -> Items:
    """Items with any words. An ``answer`` column gives the answer; without one it is the last third of the text."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.where("item_id is not null").select("item_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(answer, F.lit("")).alias("answer")).distinct().orderBy("item_id", "text").collect()
    words = [word_hashes([r.text], True)[0] for r in rows]
    answers = [word_hashes([r.answer], True)[0] if r.answer else w[-(-2 * len(w) // 3) :] for r, w in zip(rows, words)]
    some = [k for k, w in enumerate(words) if len(w)]
    return Items([rows[k].item_id for k in some], [words[k] for k in some], [answers[k] for k in some])


def _word_frequencies(source: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each word of the vocabulary occurs in all documents, and the number of all words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, found = 0, np.zeros(len(vocabulary), np.int64)
        for some in (b["text"].iloc[at : at + TEXTS] for b in batches for at in range(0, len(b), TEXTS)):
            words, _ = word_hashes(some.tolist(), True)
            at = np.searchsorted(vocabulary, words) % len(vocabulary)
            found += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
            total += len(words)
        yield pd.DataFrame({"term": np.r_[-1, np.arange(len(vocabulary))], "n": np.r_[total, found]})

    rows = source.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    by_term = {r.term: r.n for r in rows}
    return np.array([by_term.get(k, 0) for k in range(len(vocabulary))]), by_term.get(-1, 0)


def _find(words: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that are terms, and the terms' numbers."""
    at = np.searchsorted(terms, words) % len(terms)
    hit = np.flatnonzero(terms[at] == words)
    return hit, at[hit]


def _passages(source: DataFrame, items: Items, terms: Terms) -> DataFrame:
    """Passages that may contain an item: for items of up to ``size`` words twice that long, one starting every ``size`` words."""
    classes = items.classes

    def places(words: np.ndarray, per_text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Text and first word of each passage, by size."""
        first = np.cumsum(per_text) - per_text
        hit, term = _find(words, terms.hashes)
        # Every hit once for each item that the term belongs to.
        copies = np.repeat(np.arange(len(hit)), terms.count[term])
        nth = np.arange(len(copies)) - np.repeat(np.cumsum(terms.count[term]) - terms.count[term], terms.count[term])
        item = terms.item[terms.first[term[copies]] + nth]
        owner = np.searchsorted(first + per_text, hit, "right")
        for size in np.unique(classes):
            of_size = np.flatnonzero(classes[item] == size)
            k = copies[of_size]
            block = (hit[k] - first[owner[k]]) // size
            # A word lies in the passage that starts with its block and in the one before.
            keys = np.concatenate([np.column_stack([owner[k], block - back, item[of_size], term[k]]) for back in (0, 1)])
            keys = np.unique(keys[keys[:, 1] >= 0], axis=0)
            found, n = np.unique(keys[:, :3], axis=0, return_counts=True)
            found = np.unique(found[n >= terms.needed[found[:, 2]], :2], axis=0)
            yield size, np.column_stack([found[:, 0], found[:, 1] * size])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
            words, per_text = word_hashes(batch.column("text").to_pylist(), True)
            first = np.cumsum(per_text) - per_text
            for size, found in places(words, per_text):
                start = first[found[:, 0]] + found[:, 1]
                end = np.minimum(start + 2 * size, (first + per_text)[found[:, 0]])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(found[:, 0])),
                        pa.array(np.full(len(found), size)),
                        pa.array(found[:, 1]),
                        pa.array([words[a:b].view(np.int64) for a, b in zip(start, end)], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "size", "start_word", "words"],
                )

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {id_type}, size long, start_word long, words array<long>")


@dataclass
class Vectors:
    """TF-IDF vectors of unit length, by their entries that are not 0."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray
    rows: int

    @classmethod
    def of(cls, passages: list[np.ndarray], terms: Terms) -> Vectors:
        owner = np.repeat(np.arange(len(passages)), [len(w) for w in passages])
        hit, term = _find(np.concatenate(passages) if passages else np.zeros(0, np.uint64), terms.hashes)
        entries, times = np.unique(np.column_stack([owner[hit], term]), axis=0, return_counts=True)
        row, term = entries.T
        value = np.log1p(times) * terms.weight[term]
        length = np.sqrt(np.bincount(row, value**2, len(passages)))
        return cls(row, term, value / length[row], len(passages))

    @staticmethod
    def _sums(group: np.ndarray, parts: np.ndarray, groups: int) -> np.ndarray:
        """Sum of the parts of each group; ``group`` is sorted."""
        out = np.zeros((groups, parts.shape[1]))
        if len(group):
            start = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            out[group[start]] = np.add.reduceat(parts, start)
        return out

    def times(self, basis: np.ndarray) -> np.ndarray:
        return self._sums(self.row, self.value[:, None] * basis[self.term], self.rows)

    def transposed_times(self, other: np.ndarray, terms: int) -> np.ndarray:
        order = np.argsort(self.term, kind="stable")
        return self._sums(self.term[order], self.value[order, None] * other[self.row[order]], terms)


def _latent_space(passages: DataFrame, items: Items, terms: Terms) -> np.ndarray:
    """The leading right singular vectors of all passages and items: terms x dimensions."""
    n = len(terms.hashes)
    own = Vectors.of(items.words, terms)
    basis = np.random.default_rng(11).standard_normal((n, min(RANK + SPARE, n)))

    def times_gram(basis: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(basis.shape)
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    rows = Vectors.of([w.view(np.uint64) for w in batch["words"].iloc[at : at + 1000]], terms)
                    total += rows.transposed_times(rows.times(basis), n)
            if len(met := np.flatnonzero(total.any(axis=1))):
                yield pd.DataFrame({"term": met, "row": list(total[met])})

        total = own.transposed_times(own.times(basis), n)
        # Some partial sums per core, each as large as the result; Spark adds them up.
        spread = passages.select("words").coalesce(4 * passages.sparkSession.sparkContext.defaultParallelism)
        parts = spread.mapInPandas(part, "term int, row array<double>")
        for r in parts.groupBy("term").agg(vector_to_array(Summarizer.sum(array_to_vector("row"))).alias("row")).collect():
            total[r.term] += r.row
        return total

    basis, _ = np.linalg.qr(times_gram(basis))
    _, turn = np.linalg.eigh(basis.T @ times_gram(basis))
    return (basis @ turn[:, ::-1])[:, :RANK]


def common_subsequence(places: dict[int, int], size: int, words: np.ndarray) -> int:
    """Length of the longest common subsequence of an item and ``words``.

    ``places`` has, for each word of the item, a bit for each of its places;
    a whole row of the usual table is one number.
    """
    row = full = (1 << size) - 1
    for word in words:
        if met := places.get(word, 0) & row:
            row = ((row + met) | (row - met)) & full
    return size - row.bit_count()


def best_stretch(places: dict[int, int], size: int, words: list[int]) -> tuple[int, int]:
    """The most words of an item that a stretch of one and a half times its length has in order, and where that starts."""
    step, width = max(1, size // 2), -(-3 * size // 2)
    starts = range(0, max(1, len(words) - size + step), step)
    return max((common_subsequence(places, size, words[at : at + width]), -at) for at in starts)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, near: float = 0.3, in_order: float = 0.7, answered: float = 0.5) -> DataFrame:
    """Documents that contain benchmark items.

    Returns a row per document and item: ``doc_id``, ``item_id``, ``overlap``
    (share of the item's words found in order) and ``start_word`` of the
    stretch. A candidate has a cosine of at least ``near`` in the latent
    space; it counts with ``in_order`` of the item's words and ``answered``
    of the answer's. Null and empty texts contain nothing; very long ones are
    searched whole; rows repeated under one ``doc_id`` give one result. An
    empty table or benchmark gives no rows, and further columns are ignored.
    """
    source = texts(docs)
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, overlap double, start_word long"
    items = read_items(benchmark)
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    vocabulary = np.unique(np.concatenate(items.words))
    frequency, total = _word_frequencies(source, vocabulary)
    terms = choose_terms(items, vocabulary, frequency, total, in_order)
    passages = stored(_passages(source, items, terms), "passages")
    space = _latent_space(passages, items, terms)

    def latent(words: list[np.ndarray]) -> np.ndarray:
        rows = Vectors.of(words, terms).times(space)
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    targets, classes = latent(items.words), items.classes

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = []
        for words in items.words:
            places.append({})
            for k, word in enumerate(words.tolist()):
                places[-1][word] = places[-1].get(word, 0) | 1 << k
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                words = [w.view(np.uint64) for w in part["words"]]
                alike = (latent(words) @ targets.T >= near) & (part["size"].to_numpy()[:, None] == classes)
                found = []
                for row, item in np.argwhere(alike):
                    size = len(items.words[item])
                    common, back = best_stretch(places[item], size, words[row].tolist())
                    if common >= in_order * size and np.isin(items.answers[item], words[row]).mean() >= answered:
                        found.append((part["doc_id"].iloc[row], items.ids[item], common / size, part["start_word"].iloc[row] - back))
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "overlap", "start_word"])

    best = F.max(F.struct("overlap", (-F.col("start_word")).alias("back")))
    hits = passages.mapInPandas(search, schema).groupBy("doc_id", "item_id").agg(best.alias("b"))
    return hits.select("doc_id", "item_id", "b.overlap", (-F.col("b.back")).alias("start_word"))
