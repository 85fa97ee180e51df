"""Conversation repair against trying all edits, on made-up conversations."""

import hashlib
import random
import re
from functools import cache

from linepulse.llm.conversation_repair import repair_conversations, repair_report


def cheapest(turns):
    """Cost, edits and result by comparing all ways through one conversation."""
    seen, faults = set(), []
    for role, text in turns:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, before, inserts):
        """Least (cost, edits, result) from turn ``i`` on, where ``before`` is the role initial so far."""
        ways = [(0, "", ())] if i == len(turns) and before in ("", "a") else []
        reply = "assistant" if before == "u" else "user"
        if inserts:
            cost, edits, rest = best(i, reply[0], inserts - 1)
            ways.append((cost + 3, "I" + edits, ((reply, ""), *rest)))
        if i < len(turns):
            role, text = turns[i]
            cost, edits, rest = best(i + 1, before, 3)
            ways.append((cost + 4, "D" + edits, rest))
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                if role and before + role[0] in ("s", "u", "su", "ua", "au"):
                    cost, edits, rest = best(i + 1, role[0], 3)
                    ways.append((cost + extra, "K" + edits, (turns[i], *rest)))
                cost, edits, rest = best(i + 1, reply[0], 3)
                ways.append((cost + extra + 3, "R" + edits, ((reply, text), *rest)))
        return min(ways, default=(10**9, "", ()))

    return faults, *best(0, "", 3)


def conversations():
    rng, rows = random.Random(5), []
    for conversation in range(120):
        turn = 0
        for _ in range(rng.choice([1, 2, 5, 9, 14])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]) if conversation % 3 else "user"
            rows.append((conversation, turn, role, rng.choice(["", " \n", "Yes.", "No?\n", "well", f"Made up {rng.random()}.", f"cut {rng.random()}"])))
            turn += rng.choice([1, 1, 1, 2])
    return rows


def check(spark, rows, most_turns):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r.conv_id: r for r in repair_report(repair_conversations(frame, most_turns)).collect()}
    assert set(found) == {row[0] for row in rows}
    for conversation, report in found.items():
        own = sorted((row[1:] for row in rows if row[0] == conversation), key=lambda row: row[0])
        faults, cost, audit, result = cheapest([(role, text) for _, role, text in own])
        assert (report.cost, report.audit) == (cost, audit), own
        assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest()
        assert [report.blank, report.duplicate, report.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        letters = [role[:1] for _, role, _ in own]
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        places = {turn for turn, _, _ in own}
        assert report.gaps == max(places) - min(places) + 1 - len(places)


def test_edits_are_the_cheapest(spark):
    check(spark, conversations(), 20_000)


def test_parts_agree_with_whole_conversations(spark):
    """Parts of two turns, so that costs and roles pass over many borders."""
    check(spark, conversations(), 2)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 4, "assistant", "Yes."), (None, 1, "user", "Alone?"),
            (2, 7, "user", "Same."), (2, 7, "user", "Same."), (2, 7, "user", "Same.")]
    frame = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.audit) for r in repair_report(repair_conversations(frame)).collect()}
    assert found == {1: (0, 1, 0, "DKK"), None: (0, 0, 0, "KI"), 2: (0, 0, 2, "KDDI")}
    assert repair_report(repair_conversations(frame.limit(0))).count() == 0
