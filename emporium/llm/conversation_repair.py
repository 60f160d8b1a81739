"""Cheapest repair of damaged conversations, by depth-first branch and bound.

A sound conversation has an optional system turn, then user and assistant
turns in pairs, none blank, repeated or cut off. Each turn can be kept,
given the other role or deleted, and empty turns can be inserted. The search
walks through the turns with an explicit stack. Its nodes are a turn and the
role due there; a table keeps for every node the cost of the cheapest way on,
which eliminates worse ones and bounds every prefix from below. A prefix is
left as soon as its bound does not beat the best repair found, so an empty
stack proves that repair optimal.

Each conversation reaches one task as a sorted stream: first a few bytes per
turn, from which the repair is found, then the texts, which pass through one
at a time. A conversation of many million turns needs about 200 bytes of
memory a turn, however long its texts are.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: White space for blank turns and turn ends.
_SPACE = " \t\n\x0b\x0c\r"
_SYSTEM, _USER, _ASSISTANT, _OTHER = range(4)
_SOUND, _BLANK, _TRUNCATED, _DUPLICATE = range(4)
#: What came last: nothing, a system turn, an assistant turn (a complete pair), a user turn.
_START, _AFTER_SYSTEM, _PAIRED, _OPEN = range(4)
_ALTERNATE = (_OPEN, _OPEN, _OPEN, _PAIRED)
_LEGAL = {(_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)}
#: Arrow batches of results hold this many rows.
_BATCH = 2_000


def _edits(role: int, fault: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: the edit's initial, its cost, and the state after it."""
    edits = [("D", DELETE, state)]
    if fault in (_SOUND, _TRUNCATED):
        extra = CUT_OFF * (fault == _TRUNCATED)
        due = _ASSISTANT if state == _OPEN else _USER
        if role == _SYSTEM and state == _START:
            edits.append(("K", extra, _AFTER_SYSTEM))
        if role == due:
            edits.append(("K", extra, _ALTERNATE[state]))
        edits.append(("R", extra + REROLE, _ALTERNATE[state]))
    return edits


#: Edits by turn code (role + 4 x fault) and state.
_EDITS = [[_edits(code % 4, code // 4, state) for state in range(4)] for code in range(16)]


def _with_inserts(costs: list[int]) -> list[int]:
    start, system, paired, opened = costs
    opened, paired = min(opened, INSERT + paired), min(paired, INSERT + opened)
    return [min(start, INSERT + opened), min(system, INSERT + opened), paired, opened]


def suffix_bounds(turns: bytes) -> array:
    """The least cost from each turn and state to the end, at index 4 x turn + state."""
    bounds = array("q", bytes(32 * (len(turns) + 1)))
    far = 2 * INSERT + 1
    after = _with_inserts([0, far, 0, far])
    bounds[4 * len(turns) :] = array("q", after)
    for i in range(len(turns) - 1, -1, -1):
        after = _with_inserts([min([cost + after[to] for _, cost, to in edits]) for edits in _EDITS[turns[i]]])
        bounds[4 * i : 4 * i + 4] = array("q", after)
    return bounds


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and edit initials of the cheapest repair; of equally cheap ones the least string.

    ``turns`` has one code a turn, role + 4 x fault.
    """
    bounds, n = suffix_bounds(turns), len(turns)
    best_cost, best = bounds[_START] + 1, ""
    path: list[str] = []
    stack = [(0, _START, 0, 0, "")]
    while stack:
        i, state, cost, depth, edit = stack.pop()
        if cost + bounds[4 * i + state] >= best_cost:
            continue
        del path[depth:]
        path.append(edit)
        if i == n and state in (_START, _PAIRED):
            best_cost, best = cost, "".join(path)
            continue
        ways = [(e, i + 1, to, cost + c) for e, c, to in _EDITS[turns[i]][state]] if i < n else []
        ways.append(("I", i, _ALTERNATE[state], cost + INSERT))
        # The least initial is tried first, so a later repair must be cheaper to be better.
        for e, row, to, total in sorted(ways, reverse=True):
            if total + bounds[4 * row + to] < best_cost:
                stack.append((row, to, total, depth + 1, e))
    return best_cost, best


def _judge(records: Iterator[tuple]) -> tuple[bytes, dict[str, int]]:
    """Codes of a conversation's turns with duplicates marked, and what is wrong with them."""
    codes, seen = bytearray(), set()
    first = last = None
    numbers = illegal = 0
    for _, _, turn, digest, code, _, _ in records:
        if code is None:
            continue
        if code // 4 != _BLANK and digest in seen:
            code = code % 4 + 4 * _DUPLICATE
        seen.add(digest)
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        illegal += bool(codes) and (codes[-1] % 4, code % 4) not in _LEGAL
        codes.append(code)
    faults = [sum(codes.count(role + 4 * fault) for role in range(4)) for fault in range(4)]
    gaps = last - first + 1 - numbers if numbers else 0
    return bytes(codes), {"gaps": gaps, "blank": faults[_BLANK], "duplicate": faults[_DUPLICATE], "truncated": faults[_TRUNCATED], "illegal": illegal}


def _repaired(audit: str, records: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that a repaired conversation has."""
    user_due = True
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(records)[5:]
        if edit == "D":
            continue
        if edit != "K":
            role = "user" if user_due else "assistant"
        yield edit, role, text
        user_due = role[0] != "u"


def _report(conv_id, found: dict[str, int], cost: int, audit: str, turns: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for k, (_, role, text) in enumerate(turns):
        digest.update(f"{chr(10) * (k > 0)}{role}:{text}".encode())
    yield conv_id, *found.values(), cost, audit, digest.hexdigest()


def _turns(conv_id, found: dict[str, int], cost: int, audit: str, turns: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
    for k, turn in enumerate(turns):
        yield conv_id, k, *turn


def _records(turns: DataFrame, also: DataFrame | None) -> DataFrame:
    """Two records a turn, dealt by conversation and sorted: all codes of a conversation, then its texts."""
    blank = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", _SYSTEM).when(initial == "u", _USER).when(initial == "a", _ASSISTANT).otherwise(_OTHER)
    fault = F.when(end == "", _BLANK).when(end.isin(".", "!", "?"), _SOUND).otherwise(_TRUNCATED)
    nothing = F.lit(None).cast("string")
    code = F.struct(F.lit(0).alias("part"), "turn", "digest", (role + 4 * fault).alias("code"), nothing.alias("role"), nothing.alias("text"))
    text = F.struct(F.lit(1).alias("part"), "turn", "digest", F.lit(None).cast("int").alias("code"), "role", "text")
    records = rows.withColumn("digest", F.xxhash64("role", "text")).select("conv_id", F.inline(F.array(code, text)))
    if also is not None:
        records = records.unionByName(also.select("conv_id", F.lit(0).alias("part")), allowMissingColumns=True)
    return records.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "digest")


def _repair(turns: DataFrame, also: DataFrame | None, fields: str, result: Callable[..., Iterator[tuple]]) -> DataFrame:
    schema = StructType([turns.select("conv_id").schema[0], *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for conv_id, records in groupby(rows, itemgetter(0)):
            parts = groupby(records, itemgetter(1))
            codes, found = _judge(next(parts)[1])
            cost, audit = cheapest_edits(codes)
            texts = next(parts)[1] if codes else iter(())
            yield from result(conv_id, found, cost, audit, _repaired(audit, texts))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = results(batches)
        while rows := list(islice(found, _BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return _records(turns, also).mapInArrow(repair, schema)


def repair_report(turns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``also`` may
    name further conversations (``conv_id``) that get a row even if no turn of
    theirs is left. Returns per conversation:

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate`` (role and text seen earlier in it) and
      ``truncated`` (no full stop, exclamation or question mark at the end)
      turns, each counted once under its first fault;
    * ``illegal``: neighbours other than system-user, user-assistant and
      assistant-user, told by the roles' initials;
    * ``cost`` and ``audit``: the cheapest repair, as initials of its edits
      (keep 0, rerole 3, delete 4, insert 3; 3 more for a truncated turn that
      stays; blank and duplicate turns must go);
    * ``repaired_sha256`` of the repaired ``role:text`` lines.

    Turns without a number come first; of equal numbers the order is fixed
    by content. Null roles and texts count as one space. Rows with a null
    ``conv_id`` form one conversation. Further columns are ignored, and an
    empty table gives no rows.
    """
    fields = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _repair(turns, also, fields, _report)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``edit`` (K, R or I), ``role`` and ``text``.

    Takes the same rows as :func:`repair_report` and treats them alike.
    """
    return _repair(turns, None, "position long, edit string, role string, text string", _turns)
