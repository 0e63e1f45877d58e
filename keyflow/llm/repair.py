"""Repairs conversations whose turns are blank, repeated, cut off or out of order.

A chat model learns from ``user`` and ``assistant`` turns that alternate, after at most
one ``system`` turn. Each conversation is reduced to a signature, one letter per turn for
its role and fault. All signatures together form a word graph that shares suffixes:
sorted by their reversed letters, those with equal endings lie side by side. For each
node, which stands for one ending, and each state of the grammar, the cheapest repair
of the ending is worked out once, from the end on. A conversation then reads its edits
off the path from its start.

Long conversations are streamed in turn order. A task holds about 20 bytes for each
turn of one conversation, but never its texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, groupby, islice, tee
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import keep, map_batches

SPACES = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that breaks off costs if it stays.
CUT_OFF_COST = 5
#: States: before the first turn, after system, after user, after assistant. Each names the role that it lacks and what follows.
START, SYSTEM, USER, ASSISTANT = range(4)
NEEDS = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
ENDS = {START, ASSISTANT}
#: Initials of roles that may follow each other.
LEGAL = {"su", "ua", "au"}
#: A turn that has to go; other turns have their role's initial, in capitals if they break off.
GONE = "x"
BATCH = 10_000
COUNTS = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal"], "long")


def after(state: int, initial: str) -> int | None:
    """The state after a turn that stays, or None if it can't follow."""
    if initial == "s":
        return SYSTEM if state == START else None
    role, following = NEEDS[state]
    return following if initial == role[0] else None


def _with_inserts(options: list[list[tuple[int, str, int]]]) -> tuple[tuple[int, str, int], ...]:
    """The best ``(cost, edit, next state)`` for each state, where a turn may also be inserted first. Ties go by letter."""
    best = [min(own, default=None) for own in options]
    for _ in best:  # an insert leads to another state of the same node
        for state, (_, following) in NEEDS.items():
            if best[following]:
                inserted = (best[following][0] + COST[INSERT], INSERT, following)
                best[state] = min(inserted, best[state] or inserted)
    return tuple(best)


@cache
def prepend(costs: tuple[int, ...], letter: str) -> tuple[tuple[int, ...], int, tuple[tuple[int, str, int], ...]]:
    """The node for one more turn before an ending.

    ``costs`` has the cost from each state of the ending above its cheapest state. Returns
    the same for the new node, by how much its cheapest state rose, and its best edits.
    """
    options = []
    for state in NEEDS:
        own = [(costs[state] + COST[DELETE], DELETE, state)]
        if letter != GONE:
            extra, following = CUT_OFF_COST * letter.isupper(), after(state, letter.lower())
            own.append((costs[NEEDS[state][1]] + COST[REROLE] + extra, REROLE, NEEDS[state][1]))
            if following is not None:
                own.append((costs[following] + COST[KEEP] + extra, KEEP, following))
        options.append(own)
    best = _with_inserts(options)
    least = min(cost for cost, *_ in best)
    return tuple(cost - least for cost, *_ in best), least, best


def _end() -> tuple[tuple[int, ...], int, tuple[tuple[int, str, int], ...]]:
    best = _with_inserts([[(0, "", state)] if state in ENDS else [] for state in NEEDS])
    return tuple(cost for cost, *_ in best), 0, best


def cheapest_edits(reversed_signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """The cost and edits of each signature, given in reversed letters. Sorted ones share the work for equal endings."""
    nodes, rises = [_end()], [0]
    last, found = None, (0, "")
    for letters in reversed_signatures:
        if letters != last:
            shared = len(commonprefix([letters, last or ""]))
            del nodes[shared + 1 :], rises[shared + 1 :]
            for letter in letters[shared:]:
                nodes.append(prepend(nodes[-1][0], letter))
                rises.append(rises[-1] + nodes[-1][1])
            edits, state, at = [], START, len(letters)
            while True:
                _, edit, following = nodes[at][2][state]
                if not edit:
                    break
                edits.append(edit)
                state, at = following, at - (edit != INSERT)
            last, found = letters, (rises[-1] + nodes[-1][0][START], "".join(edits))
        yield found


def _stream(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """Apply a function from rows to rows to each partition as it is read."""
    names, kinds = list(columns), [{"long": pa.int64(), "string": pa.string()}[kind] for kind in columns.values()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = work(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        while out := list(islice(found, BATCH)):
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    return map_batches(rows, run, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def _prepared(turns: DataFrame) -> DataFrame:
    """The turns with nulls as one space, and what their order goes by."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    return turns.withColumns({"head": F.substring("text", 1, 100), "digest": F.sha1(F.concat_ws("\0", "role", "text"))})


def _sorted(rows: DataFrame, first: list[str], last: list[str]) -> DataFrame:
    """Each conversation in one partition, in the order of its turns; nulls come first."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "head", "digest", *last)


def _signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each conversation's letters from the last turn to the first, and counts of its faults."""
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        letters, faults, places, first, last, illegal, before = [], Counter(), 0, None, None, 0, None
        for _, turn, initial, fault in own:
            if fault is None:
                continue
            letters.append(GONE if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
            faults[fault] += 1
            illegal += before is not None and before + initial not in LEGAL
            before = initial
            if turn is not None:
                places += turn != last
                first, last = turn if first is None else first, turn
        gaps = last - first + 1 - places if places else 0
        yield conversation, "".join(reversed(letters)), gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal


def _plans(rows: Iterator[tuple]) -> Iterator[tuple]:
    ahead, rows = tee(rows)
    for (conversation, _, *counts), found in zip(rows, cheapest_edits(row[1] for row in ahead), strict=True):
        yield conversation, *counts, *found


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find each conversation's faults and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns go by
    ``turn``, nulls first, and equal ones by role and text. A null role or text is one
    space. The roles' initials must become ``(s?(ua)+)?``. To keep a turn (K) costs 0, to make
    it a user's or assistant's (R) 1, to delete it (D) 2 and to insert an empty one (I) 5.
    Blank and repeated turns are always deleted; one that breaks off costs 5 more if it stays.

    One row per conversation: ``conv_id``; ``gaps``, the numbers missing between its turns;
    ``blank``, ``duplicate`` and ``truncated``, turns by their first fault; ``illegal``, neighbours
    whose roles can't follow each other; ``cost``; and ``audit``, the edits in order, of equally
    cheap ones the first in the alphabet. ``conversations`` may name further ids that have no
    turns left: they get zeros and no edits. A null id counts as a conversation.
    """
    end = F.right(F.btrim("text", F.lit(SPACES)), F.lit(1))
    seen = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    rows = _prepared(turns).withColumn("end", end).drop("text").withColumn("again", seen)
    fault = F.when(F.col("end") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("end").isin(*".!?"), "truncated").otherwise("")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    rows = rows.withColumns({"initial": initial, "fault": fault}).drop("end")
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    rows = _stream(_sorted(rows, [], ["again"]).select("conv_id", "turn", "initial", "fault"), _signatures, {"conv_id": "long", "letters": "string"} | COUNTS)
    dealt = keep(rows).repartitionByRange("letters", "conv_id").sortWithinPartitions("letters")
    return _stream(dealt, _plans, {"conv_id": "long"} | COUNTS | {"cost": "long", "audit": "string"})


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of one conversation after its edits, which its first row holds."""
    edits, state = iter(next(rows)[-1]), START
    for _, role, text, _ in chain(rows, [(None, None, None, None)]):
        for edit in edits:
            if edit == INSERT:
                made, state = NEEDS[state]
                yield made, ""
                continue
            if edit == REROLE:
                role, state = NEEDS[state]
            elif edit == KEEP:
                state = after(state, role[0])
            if edit != DELETE:
                yield role, text
            break


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    rows = _prepared(turns).withColumn("planned", F.lit(1)).unionByName(
        plans.select("conv_id", "audit", F.lit(0).alias("planned")), allowMissingColumns=True
    )
    return _sorted(rows, ["planned"], []).select("conv_id", "role", "text", "audit")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of ``plan_repairs``: ``conv_id``, ``turn`` from 0, ``role`` and ``text``."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            for turn, (role, text) in enumerate(_edited(own)):
                yield conversation, turn, role, text

    return _stream(_with_plans(turns, plans), work, {"conv_id": "long", "turn": "long", "role": "string", "text": "string"})


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each planned conversation: its repaired turns as lines of ``role:text``."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for turn, (role, text) in enumerate(_edited(own)):
                digest.update(f"{chr(10) * (turn > 0)}{role}:{text}".encode())
            yield conversation, digest.hexdigest()

    return _stream(_with_plans(turns, plans), work, {"conv_id": "long", "repaired_sha256": "string"})
