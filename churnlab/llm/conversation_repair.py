"""Least-cost repair of damaged conversations, so that turns alternate between user and assistant.

A repaired conversation may open with a system turn; then come exchanges of one user and one assistant turn. The
repair is the lightest derivation of that form: an item says "the first i turns are repaired, and the last role is r".
Deductions join an item with the fact of the next turn, which is free and known from the start, and add one edit. An
agenda gives out items in order of cost, then of the letters of their edits. An edit never makes a derivation lighter
nor changes the order of two derivations of one item, so each item is final when it leaves the agenda.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
BLOCK = 256  # turns whose repairs are searched at a time
BATCH_ROWS, BATCH_CHARS = 10_000, 8 << 20
ROLES = {"u": "user", "a": "assistant"}

Derivation = tuple[str, int, str]  # last role's initial, cost, letters of the edits


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One step of a repair: the turn it found, if any, and the role it has afterwards, if it stays."""
    edit: str
    found: Turn | None
    role: str | None


def faults(rows: Iterable[tuple[int | None, str | None, str | None]]) -> Iterator[Turn]:
    """Turns with their first fault: ``blank``, ``duplicate`` of an earlier turn, or ``truncated`` before the end of a sentence."""
    seen = set()
    for turn, role, text in rows:
        role, text = role or "", text or ""
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        fault = "blank" if not last else "duplicate" if mark in seen else None if last in ".!?" else "truncated"
        seen.add(mark)
        yield Turn(turn, role, text, fault)


def code(turn: Turn) -> str:
    """What the search needs to know of a turn: its role's initial, in upper case if truncated; ``-`` if it must go."""
    first = turn.role[:1] if turn.role[:1] in ("s", "u", "a") else "?"
    return "-" if turn.fault in ("blank", "duplicate") else "!" if first == "?" and turn.fault else first.upper() if turn.fault else first


def next_role(last: str) -> str:
    return "a" if last == "u" else "u"


@lru_cache(1 << 16)
def lightest(starts: tuple[Derivation, ...], codes: str, ends_here: bool) -> tuple[Derivation, ...]:
    """The lightest derivations over the turns ``codes`` from the given ones: that of the whole repair if the conversation
    ends here, otherwise one for each possible last role."""
    agenda = [(cost, audit, 0, last) for last, cost, audit in starts]
    heapq.heapify(agenda)
    final, found = set(), []
    while agenda:
        cost, audit, at, last = heapq.heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        follows = next_role(last)
        if at == len(codes):
            if not ends_here:
                found.append((last, cost, audit))
            elif last in ("", "a"):
                return ((last, cost, audit),)
        else:
            turn = codes[at]
            heapq.heappush(agenda, (cost + COSTS[DELETE], audit + DELETE, at + 1, last))
            if turn != "-":
                extra = TRUNCATED_COST if turn.isupper() or turn == "!" else 0
                heapq.heappush(agenda, (cost + extra + COSTS[REROLE], audit + REROLE, at + 1, follows))
                if turn.lower() == follows or (last == "" and turn.lower() == "s"):
                    heapq.heappush(agenda, (cost + extra, audit + KEEP, at + 1, turn.lower()))
        heapq.heappush(agenda, (cost + COSTS[INSERT], audit + INSERT, at, follows))
    return tuple(found)


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits of one conversation in order; of equally cheap ones, those whose letters sort first.

    Turns are read in blocks. Edits on which all derivations still open agree are given out at once, so only the turns
    after them are held.
    """
    starts, held, last = (("", 0, ""),), deque(), ""
    blocks = batched(turns, BLOCK)
    block = next(blocks, ())
    while block is not None:
        after = next(blocks, None)
        held.extend(block)
        starts = lightest(starts, "".join(map(code, block)), after is None)
        agreed = os.path.commonprefix([audit for _, _, audit in starts])
        for edit in agreed:
            found = None if edit == INSERT else held.popleft()
            role = found.role if edit == KEEP else None if edit == DELETE else ROLES[next_role(last)]
            last = role[:1] if role else last
            yield Edit(edit, found, role)
        least = min(cost for _, cost, _ in starts)
        starts = tuple((end, cost - least, audit[len(agreed):]) for end, cost, audit in starts)
        block = after


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of limited length and text size."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == BATCH_ROWS or chars > BATCH_CHARS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def by_conversation(turns: DataFrame, work: Callable[[int | None, Iterator[Edit]], Iterable[tuple]], schema: pa.Schema,
                    columns: str) -> DataFrame:
    """Apply ``work`` to the repair of each conversation, in one pass over turns dealt out and sorted by Spark."""
    def run(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done = (out for conv, group in groupby(rows, lambda r: r[0]) for out in work(conv, repair(faults(r[1:] for r in group))))
        yield from in_batches(done, schema)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every step of the cheapest repair of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns
    are ignored): ``conv_id``, ``step`` from 0, ``edit`` (K keep, R change the role, D delete, I insert an empty turn), ``fault``
    and ``turn`` of the turn found, and the ``role`` and ``text`` that stand there afterwards (NULL if deleted).

    Turns follow each other by ``turn``, NULL first, then role and text. A NULL role or text counts as empty, and a role
    that is none of system, user and assistant must be changed or deleted. Turns with a NULL ``conv_id`` form one
    conversation. A repeated row is a duplicate. A task reads a conversation as a stream: it holds the turns whose repair
    is still open and 16 bytes for each different turn.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("fault", pa.string()),
                        ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def steps(conv, edits):
        for step, (edit, found, role) in enumerate(edits):
            yield (conv, step, edit, found and found.fault, found and found.turn, role,
                   None if role is None else found.text if found else "")

    return by_conversation(turns, steps, schema, "conv_id long, step long, edit string, fault string, turn long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation in ``turns`` (see ``repair_conversations``): ``gaps``, the turn numbers missing between its first and last; turns
    that are ``blank``, ``duplicate`` or ``truncated``; ``illegal``, neighbouring turns whose roles may not follow each other; the ``cost`` and the letters
    (``audit``) of its repair, and the SHA-256 of the repaired lines ``role:text``.

    That hash takes the lines in order, which is why one task reads a whole conversation.
    """
    schema = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                       + [("audit", pa.string()), ("repaired_sha256", pa.string())])

    def total(conv, edits):
        count, numbers, low, high, before = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0), 0, None, None, None
        audit, text = [], hashlib.sha256()
        lines = 0
        for edit, found, role in edits:
            audit.append(edit)
            count["cost"] += COSTS[edit]
            if found:
                if found.fault:
                    count[found.fault] += 1
                    count["cost"] += TRUNCATED_COST * (found.fault == "truncated" and edit != DELETE)
                count["illegal"] += before is not None and before + found.role[:1] not in ("su", "ua", "au")
                before = found.role[:1]
                if found.turn is not None and found.turn != high:
                    numbers, high = numbers + 1, found.turn
                    low = high if low is None else low
            if role is not None:
                text.update(f"{chr(10) if lines else ''}{role}:{found.text if found else ''}".encode("utf-8", "replace"))
                lines += 1
        gaps = high - low + 1 - numbers if numbers else 0
        yield (conv, gaps, *count.values(), "".join(audit), text.hexdigest())

    return by_conversation(turns, total, schema, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                                 "cost long, audit string, repaired_sha256 string")
