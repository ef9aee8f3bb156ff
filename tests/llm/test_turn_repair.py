"""Dialogue repair against trying out edits from the cheapest on."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from gridledger.llm.turn_repair import repair_turns

TYPES = "conv_id long, turn long, role string, text string, gaps int"
ORDER = re.compile(r"(s?(ua)+)?")


def search(turns):
    """Cost, audit and result of the cheapest edits, found by extending the cheapest start again and again."""
    seen, faults = set(), []
    for turn in turns:
        end = re.sub(r"[\x20\x09-\x0D]+$", "", turn[1])[-1:]
        faults.append("b" if not end else "d" if turn in seen else "t" if end not in ".!?" else "")
        seen.add(turn)
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, i, out = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in out)
        if i == len(turns) and ORDER.fullmatch(initials):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in out), faults
        if not any(ORDER.fullmatch(initials + end) for end in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            if not out or out[-1][0] != role:
                heapq.heappush(heap, (cost + 2, audit + "I", i, (*out, (role, ""))))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, out))
            if faults[i] not in ("b", "d"):
                more = faults[i] == "t"
                if role:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", i + 1, (*out, (new, text))))


def test_repair_equals_a_search_of_all_edits(spark):
    # dialogues made up for the test
    rng, rows = random.Random(3), []
    for conv in range(150):
        for turn in range(rng.randrange(1, 8)):
            role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", None, ""])
            rows.append((conv if conv else None, rng.choice([turn, turn, 2 * turn, None]), role, rng.choice(["Yes.", "No!", "Why", " ", "", None, "Well\n", f"{turn}?"]), 1))
    got = {r.conv_id: r for r in repair_turns(spark.createDataFrame(rows, TYPES)).collect()}
    dialogues = {}
    for conv, turn, role, text, _ in rows:
        dialogues.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert set(got) == set(dialogues)
    for conv, turns in dialogues.items():
        turns.sort()
        cost, audit, text, faults = search([t[2:] for t in turns])
        row, numbers = got[conv], {t[1] for t in turns if t[0]}
        initials = [t[2][:1] for t in turns]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, sha256(text.encode()).hexdigest()), turns
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in "bdt"]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_a_long_dialogue_and_an_empty_table(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.", 0) for i in range(5001)]
    row = repair_turns(spark.createDataFrame(turns, TYPES)).first()
    assert row.cost == 2 and row.audit == "K" * 5001 + "I"
    assert repair_turns(spark.createDataFrame([], TYPES)).count() == 0
