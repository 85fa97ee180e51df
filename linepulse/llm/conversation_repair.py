"""Repair the turns of conversations with the cheapest edits.

A repaired conversation is an opening system turn, if there is one, and then user and
assistant turns in pairs.  Turns may be kept, deleted or given the other role, and empty
ones inserted.  What the edits after a place cost depends only on the role before it, so
the costs of a whole conversation follow from the last turn back to the first.

Long conversations are cut into parts, which work in parallel by rank convergence:

1. Every part starts from a speculative vector of costs, the one that is right at a
   conversation's end, and passes back the vector at its own start.
2. Fix-up passes run parts again from each vector that the next part passes back and
   they have not tried.  Only differences between costs matter, so vectors that differ
   by a constant are the same; when no vector is new, all parts are settled.
3. Stitching picks the right vector for every part, last to first, and then the role
   each begins after, first to last.  It reads one short row per part.

With these every part traces its edits alone: of the edits that lead to the least
cost it takes the first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linepulse.llm.tables import keep

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: What came last: nothing, the system, the user, the assistant.  Only the first and last may end a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NAMES = {"u": "user", "a": "assistant"}
#: Initials of roles that may follow each other.
ORDERLY = {"su", "ua", "au"}
BLANKS = "\t\n\v\f\r "
#: Bytes of text after which a part is full.
PART_BYTES = 8_000_000
Costs = tuple[int, int, int, int]
PART = ("part long, turns string, said array<struct<role: string, text: string>>, "
        "first_turn long, last_turn long, turn_numbers long")
RUN = "part long, vector array<int>, before array<int>, leads array<int>"
STITCH = "part long, vector array<int>, state int, is_last boolean"
REPAIR = ("part long, repaired array<struct<role: string, text: string>>, audit string, cost long, blank long, duplicate long, "
          "truncated long, illegal long, first_role string, last_role string, first_turn long, last_turn long, turn_numbers long")
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def _reply(state: int) -> str:
    """The role that may follow, the system's aside."""
    return "a" if state == USER else "u"


def _with_inserts(costs: list[float]) -> list[float]:
    """Let inserted turns lead from one state to the next where that is cheaper."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state, _reply(state)]]) for state, cost in enumerate(costs)]
    return costs


END: Costs = tuple(_with_inserts([0, float("inf"), float("inf"), 0]))


def _choices(turn: str, state: int) -> Iterator[tuple[str, str, int, int]]:
    """Ways to deal with a turn: the edit, the role it leaves, its cost and the state after it.

    A turn is ``b`` or ``d`` if it is blank or a duplicate and must go.  Else it is its role's
    first letter, or ``o`` for other roles, in capitals if it is truncated.
    """
    yield "D", "", DELETE, state
    if turn not in "bd":
        extra, role, reply = TRUNCATED if turn.isupper() else 0, turn.lower(), _reply(state)
        if (state, role) in NEXT:
            yield "K", role, KEEP + extra, NEXT[state, role]
        yield "R", reply, REROLE + extra, NEXT[state, reply]


def _costs_at(turn: str, after: Costs) -> list[int]:
    """The least cost from a turn on in every state."""
    return _with_inserts([min(cost + after[to] for _, _, cost, to in _choices(turn, state)) for state in range(4)])


@lru_cache(maxsize=None)
def costs_before(turn: str, after: Costs) -> Costs:
    """The vector of costs at a turn, given the one after it, less its smallest cost."""
    costs = _costs_at(turn, after)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def edits_at(turn: str, after: Costs, state: int) -> tuple[str, str, int, int]:
    """The first of the cheapest edits up to a turn, the roles they leave, their cost and the state after them."""
    costs, edits, roles, spent, edit = _costs_at(turn, after), "", "", 0, "I"
    while edit == "I":
        reply = _reply(state)
        options = [(edit, role, cost, to) for edit, role, cost, to in _choices(turn, state) if cost + after[to] == costs[state]]
        if INSERT + costs[NEXT[state, reply]] == costs[state]:
            options.append(("I", reply, INSERT, NEXT[state, reply]))
        edit, role, cost, state = min(options)
        edits, roles, spent = edits + edit, roles + role, spent + cost
    return edits, roles, spent, state


def vectors(turns: str, end: Costs) -> list[Costs]:
    """The vector of costs before every turn of a part, and at its end."""
    found = [end]
    for turn in reversed(turns):
        found.append(costs_before(turn, found[-1]))
    return found[::-1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one; few are Python objects at a time, as texts may be long."""
    return (row for batch in batches for i in range(0, len(batch), 100) for row in batch.slice(i, 100).to_pylist())


def _in_batches(work, frame: DataFrame, columns: str) -> DataFrame:
    """Map the rows of each partition, in their order, to rows with ``conv_id`` and the given columns."""
    kind = frame.schema["conv_id"].dataType
    ddl = f"conv_id {kind.simpleString()}, {columns}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row, weight in work(_rows(batches)):
            held.append(row)
            size += weight
            if size >= PART_BYTES or len(held) >= 1000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return frame.mapInArrow(run, ddl)


def _gatherer(most_turns: int):
    def parts(rows: Iterator[dict]) -> Iterator[tuple[dict, int]]:
        """Gather sorted turns into parts of conversations, numbered in their order."""
        number, turns, size = TaskContext.get().partitionId() << 32, [], 0

        def part() -> tuple[dict, int]:
            places = [turn["turn"] for turn in turns if turn["turn"] is not None]
            return {"conv_id": turns[0]["conv_id"], "part": number, "turns": "".join(turn["code"] for turn in turns),
                    "said": [{"role": turn["role"], "text": turn["text"]} for turn in turns],
                    "first_turn": places[0] if places else None, "last_turn": places[-1] if places else None,
                    "turn_numbers": len(set(places))}, size

        for turn in rows:
            if turns and (turn["conv_id"] != turns[0]["conv_id"] or len(turns) >= most_turns or size >= PART_BYTES):
                yield part()
                number, turns, size = number + 1, [], 0
            turns.append(turn)
            size += len(turn["text"])
        if turns:
            yield part()
    return parts


def _run(rows: Iterator[dict]) -> Iterator[tuple[dict, int]]:
    """Run parts back from a vector at their end; also tells where each state at their start leads."""
    for row in rows:
        costs = vectors(row["turns"], tuple(row["vector"]))
        leads = []
        for state in range(4):
            for turn, after in zip(row["turns"], costs[1:]):
                state = edits_at(turn, after, state)[3]
            leads.append(state)
        yield row | {"before": costs[0], "leads": leads}, 0


def _right_vectors(runs: Iterator[dict]) -> Iterator[tuple[dict, int]]:
    """From last to first, each part's run from the vector that the part after it passes back."""
    conversation, part, wanted = object(), None, END
    for run in runs:
        is_last = run["conv_id"] != conversation
        if is_last:
            conversation, part, wanted = run["conv_id"], None, END
        if run["part"] != part and tuple(run["vector"]) == wanted:
            yield run | {"is_last": part is None}, 0
            part, wanted = run["part"], tuple(run["before"])


def _right_states(runs: Iterator[dict]) -> Iterator[tuple[dict, int]]:
    """From first to last, the state in which the part before each one ends."""
    conversation, state = object(), START
    for run in runs:
        if run["conv_id"] != conversation:
            conversation, state = run["conv_id"], START
        yield run | {"state": state}, 0
        state = run["leads"][state]


def _stitched(parts: DataFrame) -> DataFrame:
    """The right vector at the end, and the state at the start, of each part of a conversation that has several."""
    in_order = Window.partitionBy("conv_id").orderBy("part")
    several = keep(parts.select("conv_id", "part", "turns", F.lead("part").over(in_order).alias("next_part"),
                                F.lag("part").over(in_order).alias("previous"))
                   .where("next_part IS NOT NULL OR previous IS NOT NULL"), "repair-long")
    new = several.select("conv_id", "part", "turns", F.array(*map(F.lit, END)).alias("vector"))
    runs = None
    while runs is None or not new.isEmpty():
        done = keep(_in_batches(_run, new, RUN), "repair-runs")
        runs = runs.unionByName(done) if runs else done
        passed_back = done.select(F.col("conv_id").alias("id"), F.col("part").alias("from_part"), F.col("before").alias("vector")).distinct()
        tried = runs.select(F.col("conv_id").alias("id"), F.col("part").alias("run_part"), F.col("vector").alias("run_vector"))
        wanted = several.join(passed_back, several.conv_id.eqNullSafe(passed_back.id) & (F.col("next_part") == F.col("from_part")))
        new = keep(wanted.select("conv_id", "part", "turns", "vector").join(
            tried, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("part") == F.col("run_part"))
            & (F.col("vector") == F.col("run_vector")), "left_anti"), "repair-passes")
    back = runs.repartition("conv_id").sortWithinPartitions("conv_id", F.col("part").desc())
    forth = (_in_batches(_right_vectors, back, f"{RUN}, is_last boolean")
             .repartition("conv_id").sortWithinPartitions("conv_id", "part"))
    return keep(_in_batches(_right_states, forth, STITCH), "repair-stitched")


def _repair(rows: Iterator[dict]) -> Iterator[tuple[dict, int]]:
    """Trace every part's edits and apply them."""
    for row in rows:
        turns, state = row["turns"], row["state"]
        audit, total, repaired = [], 0, []
        for turn, after, said in zip(turns, vectors(turns, tuple(row["vector"]))[1:], row["said"]):
            edits, roles, cost, state = edits_at(turn, after, state)
            audit.append(edits)
            total += cost
            for edit, role in zip(edits.replace("D", ""), roles):
                repaired.append(said if edit == "K" else {"role": NAMES[role], "text": said["text"] if edit == "R" else ""})
        while row["is_last"] and state not in (START, ASSISTANT):
            audit.append("I")
            total += INSERT
            repaired.append({"role": NAMES[_reply(state)], "text": ""})
            state = NEXT[state, _reply(state)]
        letters = [said["role"][:1] for said in row["said"]]
        yield row | {
            "audit": "".join(audit), "cost": total, "repaired": repaired, "blank": turns.count("b"), "duplicate": turns.count("d"),
            "truncated": sum(map(str.isupper, turns)), "illegal": sum(a + b not in ORDERLY for a, b in zip(letters, letters[1:])),
            "first_role": letters[0], "last_role": letters[-1]}, sum(len(said["text"]) for said in row["said"])


def repair_conversations(turns: DataFrame, most_turns: int = 20_000) -> DataFrame:
    """Edit conversations at the least cost until roles take turns and no turn is blank or said before.

    ``turns`` has ``conv_id, turn, role, text``.  A turn's first fault counts: it is blank
    (nothing but space, tab and the line breaks 10 to 13), a duplicate (role and text seen
    earlier in the conversation) or truncated (does not end in a full stop, question or
    exclamation mark).  Keeping a turn costs 0, giving it the role user or assistant 3, deleting it 4, which
    blank turns and duplicates need; an empty user or assistant turn may be inserted anywhere for 3; a
    truncated turn that stays adds 3.  The result is at most one system turn, then pairs of user and
    assistant.  ``audit`` spells the edits (Keep, Rerole, Delete, Insert); of the cheapest the
    first in the alphabet is taken.

    Returns the parts of each conversation, of at most ``most_turns`` turns: ``conv_id, part`` (their order),
    ``repaired`` (roles and texts), ``audit, cost``, the counts of faults, and ``illegal``, neighbours in the part
    whose roles may not follow each other; the columns after it serve :func:`repair_report`.

    Turns go by number, nulls first, then by role and a hash of the text.  Null roles and texts count
    as one space; roles other than system, user and assistant, told by their first letter, cannot
    stay.  Turns without ``conv_id`` are one conversation.  Other columns are left out; an empty table gives no rows.
    """
    told = keep(turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"))
        .withColumn("said", F.struct(F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "role", "text")))
        .withColumn("row", F.monotonically_increasing_id()), "repair-turns")
    repeated = (told.groupBy(F.col("conv_id").alias("id"), F.col("said").alias("words"))
                .agg(F.min(F.struct("turn", "row")).alias("first"), F.count("*").alias("times")).where("times > 1")
                .select("id", "words", F.col("first.row").alias("first_row")))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    letter = F.left("role", F.lit(1))
    role = F.when(letter.isin("s", "u", "a"), letter).otherwise("o")
    code = (F.when(end == "", "b").when(F.col("row") != F.col("first_row"), "d")
            .when(end.isin(".", "!", "?"), role).otherwise(F.upper(role)))
    coded = (told.join(repeated, told.conv_id.eqNullSafe(repeated.id) & (told.said == repeated.words), "left")
             .select("conv_id", "turn", "role", "text", "said", "row", code.alias("code")))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "said", "row"]
    in_order = coded.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = keep(_in_batches(_gatherer(most_turns), in_order, PART), "repair-parts", (told,))
    right = _stitched(parts).withColumnsRenamed({"conv_id": "id", "part": "right_part"})
    ready = parts.join(right, parts.conv_id.eqNullSafe(right.id) & (parts.part == right.right_part), "left").select(
        *parts.columns, F.coalesce("vector", F.array(*map(F.lit, END))).alias("vector"),
        F.coalesce("state", F.lit(START)).alias("state"), F.coalesce("is_last", F.lit(True)).alias("is_last"))
    return _in_batches(_repair, ready, REPAIR)


def _reports(parts: Iterator[dict]) -> Iterator[tuple[dict, int]]:
    """Add up the parts of each conversation, which follow each other, and the checksum of what was said."""
    sums = ("blank", "duplicate", "truncated", "illegal", "cost")
    report, before, digest, audit = None, None, None, []

    def finished() -> tuple[dict, int]:
        turns = report.pop("turns")
        gaps = report["last"] - report["first"] + 1 - turns if turns else 0
        return report | {"gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}, sum(map(len, audit))

    for part in parts:
        if report is None or part["conv_id"] != report["conv_id"]:
            if report:
                yield finished()
            report = {"conv_id": part["conv_id"], "turns": 0, "first": None, "last": None} | dict.fromkeys(sums, 0)
            before, digest, audit, begun = None, hashlib.sha256(), [], False
        for name in sums:
            report[name] += part[name]
        if before:
            report["illegal"] += before["last_role"] + part["first_role"] not in ORDERLY
        report["turns"] += part["turn_numbers"] - (part["turn_numbers"] > 0 and part["first_turn"] == report["last"])
        if part["turn_numbers"]:
            report["first"] = part["first_turn"] if report["first"] is None else report["first"]
            report["last"] = part["last_turn"]
        for said in part["repaired"]:
            digest.update(f"{chr(10) if begun else ''}{said['role']}:{said['text']}".encode())
            begun = True
        audit.append(part["audit"])
        before = {"last_role": part["last_role"]}
    if report:
        yield finished()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation from :func:`repair_conversations`.

    ``conv_id``; ``gaps``, turn numbers missing between the first and the last; counts of faults;
    ``illegal`` neighbours; ``cost`` and ``audit`` of all edits; ``repaired_sha256`` of the repaired turns as
    ``role:text`` lines.  A checksum takes its text in order, so a conversation passes through one task, part by part.
    """
    return _in_batches(_reports, repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part"), REPORT)
