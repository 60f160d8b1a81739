"""Toxicity of texts by a weighted lexicon.

Texts are folded first: letter case, letters of other scripts that look
Latin, and digits or signs put in place of letters. An Aho-Corasick
automaton then finds all lexicon entries in one pass. Entries are word
beginnings, so that inflected forms count too; their weights come from
labelled documents. The sum of weights is normalised by the length of the
text, and a phrase on the exception list hides the entries inside it.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import labelled_sample, stored, texts

#: Letters of other scripts that look like Latin ones, each over its twin.
_LOOKALIKES = dict(zip("абвгдекмнорстухіјѕԁԛԝһαβγειικνορτυχω", "a6brдekmhopctyxijsdqwhabyeiikvoptuxw"))
#: Digits and signs that stand for letters.
_SUBSTITUTES = dict(zip("013457@$!|", "oieastasii"))
#: Word beginnings that the lexicon may hold: so many characters.
_STEM = range(4, 11)
#: Harmless phrases with words that are insults elsewhere; more are learnt from clean documents.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "sore loser rule", "pond scum")
#: A phrase learnt as harmless is in so many clean documents, and in no toxic one.
_HARMLESS = 3


#: A sign before a word: part of it ("$cum") or not ("@name").
_LEADING = re.compile(r"(?<![\w@$!|])[@$!|]++(\w+)")


class _Fold(dict):
    """What characters are folded to: lower case, a Latin twin, nothing for marks and invisible ones, else a space."""

    def __init__(self):
        for ch, twin in (_LOOKALIKES | _SUBSTITUTES).items():
            self[ord(ch)] = self[ord(ch.upper())] = twin

    def __missing__(self, code: int) -> str:
        ch = chr(code)
        value = self[code] = ch.lower()[0] if ch.isalpha() else "" if unicodedata.category(ch) in ("Mn", "Me", "Cf") else " "
        return value


_FOLD = _Fold()


def folded(text: str) -> str:
    """The text in lower-case letters and spaces, look-alikes as the letters they imitate.

    A word after a sign is there twice, with the sign as a letter and without
    it. Words with accents follow once more without them, at the end.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        apart = {w: unicodedata.normalize("NFKD", w) for w in text.split() if not w.isascii()}
        text = " ".join([text, *sorted(split for w, split in apart.items() if len(split) > len(w))])
    return _LEADING.sub(r"\g<0> \1", text).translate(_FOLD)


@dataclass
class ToxicityModel:
    """Lexicon weights, and how a text's normalised weight turns into a probability."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float = 4.0
    bias: float = -3.0

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def weight(self, text: str) -> float:
        return self.folded_weight(folded(text), len(text))

    def folded_weight(self, text: str, size: int) -> float:
        """Sum of the weights found in a folded text, normalised by the length that it had before."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                self._automaton.add_word(f" {stem}", (len(stem), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(f" {folded(phrase)}", (len(phrase), None))
            self._automaton.make_automaton()
        if not self.weights:
            return 0.0
        found = list(self._automaton.iter(f" {text}"))
        hidden = [(end - n, end) for end, (n, w) in found if w is None]
        total, last = 0.0, -1
        for end, (n, w) in found:
            start = end - n
            if w is not None and start != last and not any(a <= start and end <= b for a, b in hidden):
                total += w
                last = start  # of the stems at one place, one counts
        return total / math.sqrt(1 + size / 1000)

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.weight(text) + self.bias))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, exceptions: Sequence[str] = EXCEPTIONS) -> ToxicityModel:
    """Learn lexicon and weights from at most ``sample`` labelled documents outside the held-out third.

    A word beginning enters the lexicon if it is so much more common in
    toxic documents that chance does not explain it. Without toxic or without
    clean documents among them, the lexicon stays empty.
    """
    fold = F.pandas_udf(lambda t: t.map(folded), "string")
    known = labelled_sample(docs, labels, "toxic", sample)
    # Folded once, since several passes follow.
    rows = stored(known.select(fold("text").alias("folded"), F.char_length("text").alias("size"), (F.col("y") > 0).alias("toxic")), "toxicity-sample")
    size = rows.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).first()
    if not size.toxic or not size.clean:
        return ToxicityModel({}, tuple(exceptions))
    # So common a stem is one of a few hundred for each word of a text, whatever the sample.
    toxic = _stem_counts(rows.where("toxic"), max(3, size.toxic / 200))
    clean = _stem_counts(rows.where("not toxic"), 1, frozenset(toxic))
    chosen = [(s, n) for s, n in toxic.items() if n / size.toxic > 20 * (clean.get(s, 0) + 0.5) / size.clean]
    kept: dict[str, int] = {}
    for stem, times in sorted(chosen, key=lambda c: (-c[1], -len(c[0]), c[0])):
        covered = any(stem[:n] in kept for n in range(_STEM[0], len(stem)))  # a longer stem adds nothing to its beginning
        if not covered and not any(s.startswith(stem) and n > 0.9 * times for s, n in kept.items()):
            kept[stem] = times
    model = ToxicityModel(dict.fromkeys(kept, 1.0), (*exceptions, *_harmless_phrases(rows, set(kept))))
    top = max(kept.values(), default=1)
    model.weights = {s: round(0.5 + 0.5 * n / top, 4) for s, n in kept.items()}
    return _calibrated(model, rows)


def _stem_counts(rows: DataFrame, least: float, among: frozenset[str] | None = None) -> dict[str, int]:
    """In how many texts each word beginning is, if in ``least`` or more; with ``among``, only for those."""

    def stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_word = lru_cache(maxsize=300_000)(lambda w: [w[:n] for n in _STEM if len(w) >= n and (among is None or w[:n] in among)])
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["folded"]:
                seen.update({stem for word in set(text.split()) for stem in of_word(word)})
        yield pd.DataFrame(seen.items(), columns=["stem", "n"])

    counts = rows.select("folded").mapInPandas(stems, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))
    return {r.stem: r.n for r in counts.where(F.col("n") >= least).collect()}


def _harmless_phrases(rows: DataFrame, stems: set[str]) -> list[str]:
    """Pairs of words, one of them in the lexicon, that only clean documents have."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = lru_cache(maxsize=300_000)(lambda w: any(w[:n] in stems for n in _STEM))
        for batch in batches:
            found = []
            for text, toxic in zip(batch["folded"], batch["toxic"]):
                words = text.split()
                hit = [k for k, w in enumerate(words) if listed(w)]
                found += [(phrase, toxic) for phrase in {" ".join(words[a : a + 2]) for k in hit for a in (k - 1, k) if 0 <= a < len(words) - 1}]
            yield pd.DataFrame(found, columns=["phrase", "toxic"])

    counts = rows.select("folded", "toxic").mapInPandas(pairs, "phrase string, toxic boolean").groupBy("phrase").agg(F.count_if("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    return [r.phrase for r in counts.where((F.col("toxic") == 0) & (F.col("n") >= _HARMLESS)).orderBy("phrase").collect()]


def _calibrated(model: ToxicityModel, rows: DataFrame) -> ToxicityModel:
    """Slope and bias by logistic regression on the same sample."""
    weigh = F.pandas_udf(lambda text, size: pd.Series(map(model.folded_weight, text, size), dtype=float), "double")
    sample = rows.select(weigh("folded", "size").alias("x"), F.col("toxic").cast("double").alias("y")).toPandas()
    x, y = sample["x"].to_numpy(), sample["y"].to_numpy()
    a, b = model.slope, model.bias
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        g = np.array([((p - y) * x).sum() + 0.01 * a, (p - y).sum() + 0.01 * b])
        w = p * (1 - p)
        h = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        step = np.linalg.solve(h, g)
        a, b = a - np.clip(step[0], -2, 2), b - np.clip(step[1], -2, 2)
    model.slope, model.bias = float(a), float(b)
    return model


def toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with their toxicity from 0 to 1 in ``column``, in place of any column of that name.

    Null and empty texts get the score of a text without any lexicon entry.
    Texts of any length are read whole, repeated rows are scored each, and an
    empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = F.pandas_udf(lambda t: t.map(shared.value.score).astype(float), "double")
    return docs.withColumn(column, score(F.coalesce(docs["text"], F.lit(""))))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every document, by a model fitted on ``labels``."""
    scored = toxicity(texts(docs), fit_toxicity(docs, labels))
    return scored.select("doc_id", F.col("toxicity").alias("score"), (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
