import hashlib
import heapq
import random
import re

import pytest

from carewright.llm import conversation_repair as repair
from carewright.llm.conversation_repair import BLANK, CUT_OFF, REPEATED, SOUND


def brute(turns):
    """Cheapest edits, ties by letter: all sequences in order of (cost, letters) until one fits."""
    queue = [(0, "", 0, "")]
    while True:
        cost, letters, i, roles = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for r in "ua":
            heapq.heappush(queue, (cost + 5, letters + "I", i, roles + r))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(queue, (cost + 2, letters + "D", i + 1, roles))
            if fault in (SOUND, CUT_OFF):
                extra = 5 * (fault == CUT_OFF)
                heapq.heappush(queue, (cost + extra, letters + "K", i + 1, roles + (initial or " ")))
                for r in "ua":
                    heapq.heappush(queue, (cost + 1 + extra, letters + "R", i + 1, roles + r))


def test_search_against_all_edits():
    rng = random.Random(3)
    for _ in range(400):
        turns = [(rng.choice("uuuaaas t"), rng.choice([SOUND] * 5 + [CUT_OFF, REPEATED, BLANK])) for _ in range(rng.randrange(7))]
        assert repair.cheapest_edits(turns) == brute(turns), turns


def test_long_conversation_ends_soon():
    rng = random.Random(4)
    turns = [(rng.choice("ua") if rng.random() < 0.1 else "ua"[i % 2], rng.choice([SOUND] * 6 + [CUT_OFF, REPEATED])) for i in range(4000)]
    cost, letters = repair.cheapest_edits(turns)
    assert len(letters) >= len(turns) and cost >= 2 * sum(f != SOUND for _, f in turns)


def expected(rows):
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    marks, seen = [], set()
    for _, _, role, text in rows:
        words = text.strip(" \t\n\r\x0b\x0c")
        fault = BLANK if not words else REPEATED if (role, text) in seen else SOUND if words[-1] in ".!?" else CUT_OFF
        seen.add((role, text))
        marks.append((role[:1], fault))
    cost, letters = brute(marks)
    kept, at, next_role = [], iter(rows), "user"
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(at)[2:]
        if letter == "D":
            continue
        role = next_role if letter in "IR" else role
        kept.append(f"{role}:{text}")
        next_role = "assistant" if role[0] == "u" else "user"
    numbers = {t for known, t, _, _ in rows if known}
    pairs = zip([m[0] for m in marks], [m[0] for m in marks[1:]])
    faults = [sum(m[1] == f for m in marks) for f in (BLANK, REPEATED, CUT_OFF)]
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *faults, sum(a + b not in ("su", "ua", "au") for a, b in pairs), cost, letters, hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.mark.parametrize("batch", [3, 10_000])
def test_conversations_against_brute_force(spark, batch):
    rng = random.Random(6)
    # Made-up turns, many of them blank, repeated or cut off on purpose.
    texts = ["Ja.", "Nein!", "what? ", "cut off", "", " \n", None, "é", " ", "A.\nB"]
    conversations = {i: [(rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "user", "assistant", "system", None]), rng.choice(texts)) for _ in range(rng.randrange(1, 7))] for i in range(120)}
    rows = [(c, *turn, "x") for c, turns in conversations.items() for turn in turns] + [(None, 1, "user", "No id.", "x")]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    found = repair.repair_summary(repair.edited_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string"))).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(conversations)
    for row in found:
        assert tuple(row)[1:] == expected(conversations[row.conversation]), conversations[row.conversation]


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair.repair_summary(repair.edited_turns(none)).count() == 0
