"""Packing of documents into training sequences of a fixed length.

Documents are tokenised and cut into pieces no longer than a sequence. The
pieces are dealt evenly into blocks of bounded size, and each block is
packed on its own by best-two-fit: fill a sequence greedily, then replace
its smallest piece with two pieces that use the room better. A block wastes
at most its last sequences, whatever the number of blocks.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import stored, texts
from emporium.llm.token_counts import as_bytes, byte_names

#: Pieces that are packed together.
BLOCK = 10_000
#: Words whose ids a worker remembers at a time.
KEPT = 300_000
#: How the vocabulary splits a word. Only used on letters up to U+024F, on which all versions of Unicode agree.
_PIECES = regex.compile(r"'(?:[stmd]|re|ve|ll)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_BEYOND = re.compile("[^\0-\u012f\u0131-\u024f]")
#: White space to Python, but not to the tokenizer.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordEncoder:
    """Token ids of texts under a vocabulary that drops white space, so that words can be encoded one by one."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tok = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tok.get_added_tokens_decoder().values()]
        self._names = byte_names()
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if _BEYOND.search(word):
            split = self._tok.pre_tokenizer.pre_tokenize_str(self._tok.normalizer.normalize_str(word))
            return b"".join(self._piece(piece) for piece, _ in split)
        word = word.lower()
        return b"".join(self._piece(as_bytes(piece).translate(self._names)) for piece in ([word] if word.isalpha() else _PIECES.findall(word)))

    def _piece(self, piece: str) -> bytes:
        if piece not in self._pieces:
            self._pieces[piece] = array("I", [t.id for t in self._tok.model.tokenize(piece)]).tobytes()
        return self._pieces[piece]

    def encode(self, text: str) -> bytes:
        """The ids, without added special tokens, as little-endian unsigned 32-bit numbers."""
        if any(s in text for s in self._special) or any(c in text for c in _SEPARATORS):
            return np.array(self._tok.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words, known = text.split(), self._words
        if len(known) > KEPT:
            known.clear()
            self._pieces.clear()
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's ids, followed by ``end_id``, in pieces of at most ``length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before the piece),
    ``length`` and ``ids_crc32``. A null or empty text is one piece with the
    end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("array<struct<piece int, start long, length long, ids_crc32 long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        encoder = _encoders[tokenizer]
        for batch in batches:
            out = []
            for text in batch:
                ids = encoder.encode(text) + end
                parts = [ids[i : i + 4 * length] for i in range(0, len(ids), 4 * length)]
                out.append([{"piece": k, "start": k * length, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for k, p in enumerate(parts)])
            yield pd.Series(out)

    return texts(docs).select("doc_id", F.inline(cut("text")))


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length; no sequence exceeds ``capacity``."""
    waiting: dict[int, list[int]] = {}
    for k in np.argsort(lengths, kind="stable")[::-1]:
        waiting.setdefault(int(lengths[k]), []).append(int(k))
    sizes = sorted(waiting)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(size: int) -> int:
        found = waiting[size].pop()
        if not waiting[size]:
            del waiting[size]
            sizes.remove(size)
        return found

    number = 0
    while sizes:
        room, packed = capacity, []
        while (at := bisect_right(sizes, room)) > 0:
            room -= (size := sizes[at - 1])
            packed.append((size, take(size)))
        if room and sizes and len(packed) > 1:
            size, smallest = packed[-1]
            if pair := _best_pair(sizes, waiting, size, size + room):
                packed[-1:] = [(s, take(s)) for s in pair]
                if size not in waiting:
                    sizes.insert(bisect_right(sizes, size), size)
                waiting.setdefault(size, []).append(smallest)
        at = 0
        for size, k in packed:
            bins[k], offsets[k] = number, at
            at += size
        number += 1
    return bins, offsets


def _best_pair(sizes: list[int], waiting: dict[int, list[int]], above: int, room: int) -> tuple[int, int] | None:
    """Two waiting sizes whose sum is the largest in (above, room]."""
    have = np.array(sizes)
    partner = np.searchsorted(have, room - have, "right") - 1
    ok = partner >= 0
    alone = ok & (partner == np.arange(len(have))) & np.array([len(waiting[s]) < 2 for s in sizes])
    partner[alone] -= 1
    ok &= partner >= 0
    total = np.where(ok, have + have[partner], 0)
    best = int(total.argmax())
    return (sizes[best], sizes[int(partner[best])]) if total[best] > above else None


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a word-level BPE file, readable on every
    executor. Only documents longer than a sequence are cut. Returns a row
    per piece: the columns of ``token_pieces``, ``sequence_id`` and
    ``offset`` (gapless from 0 within a sequence). Null and empty texts take
    one token, repeated rows are packed each, an empty table gives no rows,
    and further columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer, length, end_id).withColumn("row", F.monotonically_increasing_id()), "pieces")
    blocks = max(1, -(-pieces.count() // BLOCK))

    def packed(block: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_two_fit(block["length"].to_numpy(), length)
        return block.assign(sequence_id=block["block"].to_numpy() * BLOCK * 2 + bins, offset=offsets)[columns]

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        pieces.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
        .groupBy("block")
        .applyInPandas(packed, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
