"""Exact SentencePiece ids of whole texts, and their text again, from a table of distinct marked words.

SentencePiece writes each space as a marker and puts one before the text. No
piece of the vocabulary has a marker after another character, so no piece
reaches from one marked word into the next and each can be segmented alone.
A task segments every distinct marked word once, keeps its ids in a table,
and joins them back by position. Nothing is shuffled: a table shared by all
tasks would have to carry every word's position through the network.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import texts

#: The character that stands for a space.
MARKER = "▁"
#: Characters of distinct words that a task's table holds before it starts anew.
KEPT_CHARACTERS = 8_000_000
_MARKED_WORDS = re.compile(f"{MARKER}+[^{MARKER}]*")


class PieceTable:
    """Ids and decoded text of marked words under one SentencePiece model.

    The model must leave characters as they are apart from spaces and must
    have no piece across a marker; others raise ``ValueError``.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_file=path)
        size = self._library.get_piece_size()
        pieces = [self._library.id_to_piece(i) for i in range(size)]
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError(f"{path} has pieces that reach across spaces")
        probe = " A  ﬁ "
        if self._library.normalize(probe) != (MARKER + probe).replace(" ", MARKER):
            raise ValueError(f"{path} changes texts before it segments them")
        is_byte = self._library.is_byte
        self._bytes = [bytes([int(p[1:-1], 16)]) if is_byte(i) else p.replace(MARKER, " ").encode() for i, p in enumerate(pieces)]
        self._begin, self._end = (np.array([i], "<u4").tobytes() for i in (self._library.bos_id(), self._library.eos_id()))
        self._table: dict[str, tuple[bytes, bytes]] = {}
        self._held = 0

    def _add(self, words: list[str]) -> None:
        # The library puts a marker before each text it is given, so the first one is left out here.
        for word, ids in zip(words, self._library.encode([w[1:] for w in words], num_threads=1)):
            if word == MARKER:
                ids = [self._library.piece_to_id(MARKER)]
            self._table[word] = (np.array(ids, "<u4").tobytes(), b"".join([self._bytes[i] for i in ids]))
            self._held += len(word)

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """All ids of a text, begin and end included, as little-endian 32-bit integers, and the text they decode to."""
        words = _MARKED_WORDS.findall(MARKER + text.replace(" ", MARKER)) if text else []
        if self._held > KEPT_CHARACTERS:
            self._table.clear()
            self._held = 0
        if new := [w for w in set(words) if w not in self._table]:
            self._add(new)
        found = [self._table[w] for w in words]
        decoded = b"".join([d for _, d in found])
        return self._begin + b"".join([ids for ids, _ in found]) + self._end, decoded[1:]


_tables: dict[str, PieceTable] = {}


def piece_ids(docs: DataFrame, model: str, with_ids: bool = False) -> DataFrame:
    """Every whole text encoded with begin and end ids, and decoded again.

    ``model`` is the path of a SentencePiece model that every executor can
    read. Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8), and with ``with_ids`` also ``ids`` and
    ``decoded`` themselves.

    Null and empty texts have only the begin and end ids. Texts of any length
    are encoded whole, each in one task; repeated rows are encoded each; an
    empty table gives no rows; further columns are ignored.
    """
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<long>, decoded string" * with_ids

    @F.pandas_udf(fields)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if model not in _tables:
            _tables[model] = PieceTable(model)
        for batch in batches:
            rows = []
            for text in batch:
                ids, decoded = _tables[model].encode(text)
                row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())
                rows.append(row + (np.frombuffer(ids, "<u4").astype("int64"), decoded.decode()) * with_ids)
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in fields.split(", ")])

    return texts(docs).withColumn("e", encoded("text")).select("doc_id", "e.*")
