"""Exact token counts at every prefix of a text, for a byte-level BPE vocabulary.

Counts build up from left to right. The count at the end of a word is the
count before it plus the word's own; words repeat, so theirs are remembered.
Inside a word, the tokens of a prefix end in the one vocabulary entry that
may follow the last token of a shorter prefix, which gives the count at each
character. Length, truncation and budget questions are sums and look-ups in
these tables, without encoding a text again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import texts

#: Words, and pieces of them, that a worker remembers at a time.
KEPT = 300_000
#: A word with the white space before it. No piece reaches across the end of a word.
_WORD = re.compile(r"\s*\S+|\s+")
#: White space to Python, but not to the vocabulary.
_SEPARATOR = re.compile(r"[\x1c-\x1f]")
#: How the vocabulary splits texts into pieces. Only used on letters up to U+024F, on which all versions of Unicode agree.
_PIECES = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BEYOND = re.compile(r"[^\0-\u024f]")


def byte_names() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte: itself if printable, else the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def as_bytes(text: str) -> str:
    """The UTF-8 form of a text, one character per byte."""
    return text.encode().decode("latin-1")


class _Kept(dict):
    """A cache that is emptied when full."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        if len(self) >= KEPT:
            self.clear()
        value = self[key] = self.make(key)
        return value


class PrefixCounter:
    """Token counts of texts and of all their prefixes, as ``tokenizers`` gives them without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(path)
        self._library_split = tok.pre_tokenizer.pre_tokenize_str
        self._tokenize = tok.model.tokenize
        special = [t.content for t in tok.get_added_tokens_decoder().values() if t.special]
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._names = byte_names()
        back = {ord(name): chr(b) for b, name in self._names.items()}
        self._vocab = {t.translate(back) for t in tok.get_vocab(with_added_tokens=False)}
        self._longest = max(map(len, self._vocab))
        self._adjacent = _Kept(self._may_follow)
        self._heads = _Kept(self._table)
        self._prefixes: dict[str, tuple[int, str]] = {}
        self._words = _Kept(self._total)

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        """Whether the vocabulary keeps two tokens apart when they meet."""
        return [t.value for t in self._tokenize("".join(pair).translate(self._names))] == [t.translate(self._names) for t in pair]

    def _split(self, text: str) -> list[str]:
        if _BEYOND.search(text):
            return [text[a:b] for _, (a, b) in self._library_split(text)]
        if text[text[:1] == " " :].isalpha():
            return [text]
        return _PIECES.findall(text)

    def _table(self, piece: str) -> list[tuple[int, str]]:
        """Token count and last token at each prefix of a piece, the empty one first; one character per byte.

        Many pieces begin alike, so the tables of their first 4 and 8 bytes are remembered.
        """
        vocab, adjacent = self._vocab, self._adjacent
        head = 8 if len(piece) > 8 else 4 if len(piece) > 4 else 0
        known = self._heads[piece[:head]].copy() if head else [(0, "")]
        last = known[-1][1]
        for i in range(len(known), len(piece) + 1):
            # One start fits. Most often it is that of the token that ended one byte earlier, else a near one.
            grown = i - 1 - len(last)
            for j in (grown, *range(i - 1, grown, -1), *range(grown - 1, max(-1, i - 1 - self._longest), -1)):
                token = piece[j:i]
                if token in vocab and (not j or adjacent[known[j][1], token]):
                    break
            known.append((known[j][0] + 1, token))
            last = token
        return known

    def _prefix(self, piece: str) -> tuple[int, str]:
        """Token count and last token of a piece; one character per byte."""
        known = self._prefixes
        if piece not in known:
            if len(known) >= KEPT:
                known.clear()
            known[piece] = (1, piece) if piece in self._vocab else self._table(piece)[-1]
        return known[piece]

    def _total(self, text: str) -> int:
        return sum(self._prefix(as_bytes(piece))[0] for piece in self._split(text))

    def table(self, text: str) -> list[int]:
        """Counts at each prefix of a text without special tokens, the empty one first."""
        table, done, before = [0], 0, None
        for piece in self._split(text):
            start, coded, at = len(table), as_bytes(piece), 0
            counts = self._table(coded)
            for ch in piece:
                at += len(ch.encode())
                table.append(done + counts[at][0])
            if len(piece) == 3 and piece[0] == "'" and piece[1:].isalpha():
                table[start + 1] = done + 2  # cut short, a contraction is an apostrophe and a letter
            if before and piece[0].isspace():  # up to here, white space is a single piece
                table[start] = before[0] + self._prefix(as_bytes(before[1] + piece[0]))[0]
            before = (done, piece) if piece.isspace() else None
            done += counts[-1][0]
        return table

    def _parts(self, text: str) -> Iterator[tuple[int, str, bool]]:
        """Stretches of a text and where they start; True for special tokens."""
        at = 0
        for m in self._special.finditer(text) if self._special and "<" in text else ():
            yield at, text[at : m.start()], False
            yield m.start(), m[0], True
            at = m.end()
        yield at, text[at:], False

    def _split_words(self, text: str) -> list[str]:
        return [text] if _SEPARATOR.search(text) else _WORD.findall(text)

    def count(self, text: str) -> int:
        return sum(1 if special else sum(map(self._words.__getitem__, self._split_words(part))) for _, part, special in self._parts(text))

    def fit(self, text: str, budget: int) -> int:
        """Characters of the longest prefix of at most ``budget`` tokens; special tokens are never cut."""
        used = 0
        for start, part, special in self._parts(text):
            if special:
                if used == budget:
                    return start
                used += 1
                continue
            at = start
            for word in self._split_words(part):
                n = self._words[word]
                if used + n > budget:
                    return at + max(i for i, c in enumerate(self.table(word)) if used + c <= budget)
                used += n
                at += len(word)
        return len(text)


_counters: dict[str, PrefixCounter] = {}


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Token counts of every whole text.

    ``tokenizer`` is the path of a byte-level BPE file, readable on every
    executor. Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``over_limit`` and ``fit_chars``, the characters that may stay when the
    text is cut to ``limit`` tokens. Null and empty texts have 0 tokens;
    repeated rows are counted each; further columns are ignored.
    """

    @F.pandas_udf("n_tokens long, fit_chars long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if tokenizer not in _counters:
            _counters[tokenizer] = PrefixCounter(tokenizer)
        counter = _counters[tokenizer]
        for batch in batches:
            n = [counter.count(t) for t in batch]
            yield pd.DataFrame({"n_tokens": n, "fit_chars": [len(t) if k <= limit else counter.fit(t, limit) for t, k in zip(batch, n)]})

    return (
        texts(docs)
        .withColumn("c", counted("text"))
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "c.n_tokens", (F.col("c.n_tokens") > limit).alias("over_limit"), "c.fit_chars")
    )


def default_tokenizer(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
