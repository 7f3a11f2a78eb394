"""Mend conversations whose turns don't alternate, or are blank, repeated or cut off, by the cheapest edits.

A mended conversation is empty, or a system turn, if any, and then pairs of a user's and an
assistant's turn.  Edits are one letter each: ``K``eep (free), ``R`` give the turn to the other role
(1), ``D``elete (2), ``I``nsert an empty turn (5).  Blank and repeated turns must go; each cut-off turn
that stays costs 5 more.  Of equally cheap lists of edits the alphabetically least is taken.

The search is iterative-deepening A*: depth first in the order of the letters, within a bound on
the cost that rises to the next cost that can be reached.  What is learned from failed states, the
least that finishing from there costs, stays in a table for all later bounds.

Every turn is sent to its conversation's task twice, first its traits and then its text, so a task holds
a few bytes for each turn of one conversation, but never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SOUND, CUT_OFF, REPEATED, BLANK = range(4)
ROLES = {"u": "user", "a": "assistant"}

# What has been said: nothing, a system turn, a user's turn, a whole pair.  Which role comes next, and what follows.
_NEXT = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
_COMPLETE = (0, 3)

Move = tuple[str, int, int, int]  # letter, cost, turns used up, what has been said then


@cache
def moves(turn: tuple[str, int] | None, said: int) -> tuple[Move, ...]:
    """Edits that are possible at a turn (initial of its role, fault), or behind the last one, by letter."""
    role, then = _NEXT[said]
    insert = ("I", 5, 0, then)
    if turn is None:
        return (insert,)
    initial, fault = turn
    found = [("D", 2, 1, said), insert]
    if fault in (SOUND, CUT_OFF):
        extra = 5 * (fault == CUT_OFF)
        if initial == role:
            found.append(("K", extra, 1, then))
        elif initial == "s" and said == 0:
            found.append(("K", extra, 1, 1))
        found.append(("R", 1 + extra, 1, then))
    return tuple(found)


def _least(turns: list[tuple[str, int]]) -> list[int]:
    """A cost that mending the turns from each one on can't go below.

    Faulty turns cost 2, those of unknown roles 1, as do two neighbours of the same role and all
    system turns but one.
    """
    cost, systems, out = 0, 0, [0]
    pair_from = len(turns)
    for i in range(len(turns) - 1, -1, -1):
        initial, fault = turns[i]
        if fault != SOUND:
            cost += 2
        elif initial == "s":
            systems += 1
        elif initial not in ROLES:
            cost += 1
        elif i + 1 < pair_from and turns[i + 1] == turns[i]:
            cost += 1
            pair_from = i
        out.append(cost + max(0, systems - 1))
    return out[::-1]


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; each turn is its role's initial and its fault."""
    needed = [cost for cost in _least(turns) for _ in range(4)]  # at turn i, with this much said: 4 * i + said
    ahead = [*turns, None]
    never = 1 << 60
    while True:
        bound = needed[0]
        path: list[list] = [[0, bound, 0, never, "", 0]]  # state, cost left, next move, least that fails, letter, its cost
        while path:
            here = path[-1]
            state, left, at = here[:3]
            i, said = divmod(state, 4)
            if ahead[i] is None and said in _COMPLETE:
                return bound - left, "".join(step[4] for step in path)
            options = moves(ahead[i], said)
            if at == len(options):
                needed[state] = max(needed[state], here[3])
                path.pop()
                if path:
                    path[-1][3] = min(path[-1][3], here[5] + needed[state])
                continue
            letter, cost, used, then = options[at]
            here[2] += 1
            state = 4 * (i + used) + then
            if cost + needed[state] <= left:
                path.append([state, left - cost, 0, never, letter, cost])
            else:
                here[3] = min(here[3], cost + needed[state])


_EDITS = "conversation long, place int, edit string, role string, text string, cost int, fault int, turn long, original string"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of every conversation, from rows sorted by it, with all traits before the first text."""
    current, turns, seen, edits = None, [], set(), iter("")
    place, said, cost = 0, 0, 0
    rows: list[tuple] = []

    def inserts(letter: str) -> str:
        """Put out what is inserted before the next turn, and return that turn's letter."""
        nonlocal place, said
        while letter == "I":
            role, said = _NEXT[said]
            rows.append((current, place, "I", ROLES[role], "", cost, None, None, None))
            place += 1
            letter = next(edits, "")
        return letter

    def take(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)
        rows.clear()
        return out

    for batch in batches:
        for conversation, with_text, role, digest, fault, turn, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conversation != current:
                inserts(next(edits, ""))
                current, turns, seen, edits, place, said = conversation, [], set(), None, 0, 0
            if not with_text:
                if fault != BLANK and digest in seen:
                    fault = REPEATED
                seen.add(digest)
                turns.append((role[:1], fault))
                continue
            if edits is None:
                seen = set()
                cost, letters = cheapest_edits(turns)
                edits, faults = iter(letters), iter(turns)
            letter = inserts(next(edits))
            fault, given = next(faults)[1], role
            if letter == "K" and role[:1] == "s":
                said = 1
            elif letter != "D":
                needs, said = _NEXT[said]
                given = ROLES[needs] if letter == "R" else role
            rows.append((current, place, letter, given, text, cost, fault, turn, role))
            place += 1
        if rows:
            yield take(batch)
    if edits is not None:
        inserts(next(edits, ""))
    if rows:
        yield take(batch)


_NAMES = [c.split()[0] for c in _EDITS.split(", ")]
_TYPES = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.string()]


def edited_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with its edit, and the inserted ones, in the order of the mended conversation.

    Columns: ``conversation``, ``place`` (counts all rows, deleted ones too), ``edit``, ``role`` and ``text`` after
    it, ``cost`` (of the whole conversation), and for given turns ``fault``, ``turn`` and ``original`` role.
    A role counts by its first letter.  Null roles and texts are empty, turns without a number come first, and
    those with the same one go by role and text.  Rows without a conversation are left out.  The rows
    of a conversation follow each other.
    """
    text_ = F.coalesce(F.col(text), F.lit(""))
    last = F.right(F.regexp_replace(text_, r"[\x20\x09-\x0D]+$", ""), F.lit(1))
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), CUT_OFF).otherwise(SOUND)
    plain = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conversation"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), text_.alias("text")
    )
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = plain.withColumn("number", F.row_number().over(order))
    content = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    twice = numbered.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text")).select(
        "conversation", "with_text", "role",
        F.when(~F.col("with_text"), content).alias("digest"),
        F.when(~F.col("with_text"), fault).alias("fault"),
        "turn",
        F.when(F.col("with_text"), F.col("text")).alias("text"),
        "number",
    )
    return twice.sortWithinPartitions("conversation", "with_text", "number").drop("number").mapInArrow(_search, _EDITS)


_SUMMARY = (
    "conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, rows = None, []
    names = [c.split()[0] for c in _SUMMARY.split(", ")]
    types = [*[pa.int64()] * 7, pa.string(), pa.string()]

    def close():
        gaps = high - low + 1 - distinct if distinct else 0
        rows.append((current, gaps, faults[BLANK], faults[REPEATED], faults[CUT_OFF], illegal, total, "".join(audit), running.hexdigest()))

    for batch in batches:
        for conversation, _, edit, role, text, cost, fault, turn, original in zip(*(c.to_pylist() for c in batch.columns)):
            if conversation != current:
                if current is not None:
                    close()
                current, audit, total, running, empty = conversation, [], cost, hashlib.sha256(), True
                faults, illegal, before = [0, 0, 0, 0], 0, None
                low = high = None
                distinct = 0
            audit.append(edit)
            if edit != "D":
                running.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                empty = False
            if edit != "I":
                faults[fault] += 1
                illegal += before is not None and before + original[:1] not in ("su", "ua", "au")
                before = original[:1]
                if turn is not None and turn != high:  # turns come in ascending order
                    low, high, distinct = turn if low is None else low, turn, distinct + 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
            rows = []
    if current is not None:
        close()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def repair_summary(edited: DataFrame) -> DataFrame:
    """One row for each conversation of ``edited_turns``: faults as given, cost, edits, and a hash of the result.

    ``gaps`` counts the numbers missing between the first and the last turn, ``illegal`` the neighbours that don't
    follow each other in a sound conversation.  The hash is over lines ``role:text`` of the turns that stay.
    """
    return edited.mapInArrow(_summarise, _SUMMARY)
