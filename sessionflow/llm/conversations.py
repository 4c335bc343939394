"""Repair of chat transcripts, so that user and assistant take turns.

A sound conversation is an optional system turn, then pairs of a user and an assistant
turn, or nothing at all. Of all ways to get there by keeping, deleting, inserting and
re-attributing turns the cheapest is taken, and of those the one whose edits (``D``, ``I``,
``K``, ``R`` in order) read least in ASCII.

The costs of finishing from a turn onwards are computed backwards. Only those at every
n-th turn are kept, n being the square root of the conversation's length; walking forwards,
the costs in between are computed again for one stretch at a time. A turn takes one
character in all of this, its text is not needed.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionflow.operators.ordered import put_in_order

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: States between turns: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a user or assistant turn leads to. No state allows both.
FOLLOWS = [USER, USER, ASSISTANT, USER]
#: Initials of the roles that lead to each state; a turn of any other role can't be kept.
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ADDED = {USER: "u", ASSISTANT: "a"}
FAULTS = NO_FAULT, BLANK, DUPLICATE, CUT_OFF = range(4)
SOUND_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

SPACE = " \t\n\x0b\x0c\r"
#: The edits of up to 4096 turns are handed back together.
STRETCH_BITS = 12


def finish(costs: list[float]) -> list[float]:
    """The costs from each state on when turns may also be inserted first."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    return [min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, min(costs[ASSISTANT], INSERT + user)]


END = finish([0, math.inf, math.inf, 0])


def options(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the edit, its cost and the state after it."""
    role, fault = divmod(turn, 4)
    yield "D", DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED if fault == CUT_OFF else 0
    if role == FOLLOWS[state] or (role == SYSTEM and state == START):
        yield "K", extra, role
    yield "R", REROLE + extra, FOLLOWS[state]


#: ``options`` of every turn code and state.
OPTIONS = [[list(options(turn, state)) for state in range(4)] for turn in range(16)]


def costs_before(turn: int, after: list[float]) -> list[float]:
    """The costs of finishing from before a turn, given those from after it."""
    return finish([min(cost + after[to] for _, cost, to in OPTIONS[turn][state]) for state in range(4)])


def tight_edits(codes: str) -> Iterator[str]:
    """The edits at each turn of a conversation, so that all together cost the least.

    ``codes`` has a hexadecimal digit for each turn: four times the state its role leads to,
    plus its fault. ``I`` and ``R`` are followed by the initial of the role they give.
    """
    turns = [int(code, 16) for code in codes]
    size = math.isqrt(len(turns)) + 1
    checkpoints, costs = {}, END
    for at in range(len(turns) - 1, -1, -1):
        costs = costs_before(turns[at], costs)
        if at % size == 0:
            checkpoints[at] = costs
    checkpoints[len(turns)], state = END, START
    for begin in range(0, len(turns), size):
        end = min(begin + size, len(turns))
        stretch = [checkpoints[end]]
        for at in range(end - 1, begin - 1, -1):
            stretch.append(costs_before(turns[at], stretch[-1]))
        for at in range(begin, end):
            now, after, edits = stretch[end - at], stretch[end - at - 1], ""
            while True:
                tight = {edit: to for edit, cost, to in OPTIONS[turns[at]][state] if cost + after[to] == now[state]}
                if "D" in tight or now[state] != INSERT + now[FOLLOWS[state]]:
                    break
                state = FOLLOWS[state]
                edits += "I" + ADDED[state]
            edit = min(tight)
            state = tight[edit]
            edits += edit + (ADDED[state] if edit == "R" else "")
            while at == len(turns) - 1 and END[state]:
                state = FOLLOWS[state]
                edits += "I" + ADDED[state]
            yield edits


def turn_codes(turns: DataFrame) -> DataFrame:
    """``conv_id, at, code`` of stored turns: role and first fault as a hexadecimal digit."""
    text, role = F.rtrim("text", F.lit(SPACE)), F.lit(START)
    for initial, state in INITIALS.items():
        role = F.when(F.startswith("role", F.lit(initial)), state).otherwise(role)
    rows = turns.select(
        "conv_id", "at", F.sha2(F.concat("role", F.lit("\0"), "text"), 256).alias("content"), role.alias("role"),
        (text == "").alias("blank"), F.right(text, F.lit(1)).isin(*".!?").alias("complete"),
    )
    firsts = rows.groupBy("conv_id", "content").agg(F.min("at").alias("first_at")).select("first_at")
    rows = rows.join(firsts, F.col("at") == F.col("first_at"), "left")
    fault = F.when(F.col("blank"), BLANK).when(F.col("first_at").isNull(), DUPLICATE).when(~F.col("complete"), CUT_OFF).otherwise(NO_FAULT)
    return rows.select("conv_id", "at", F.hex(4 * F.col("role") + fault).alias("code"))


def find_edits(codes: DataFrame) -> DataFrame:
    """``conv_id, first_at, codes, edits``: the edits of each conversation's turns from ``first_at`` on.

    What a task holds of a conversation is one character a turn.
    """
    listed = F.sort_array(F.collect_list(F.struct("at", "code")))
    stretches = codes.groupBy("conv_id", F.shiftright("at", STRETCH_BITS)).agg(F.min("at").alias("first_at"), listed.alias("turns"))
    stretches = stretches.select("conv_id", F.struct("first_at", F.array_join("turns.code", "").alias("codes")).alias("stretch"))
    # A fixed number of tasks: by size alone, Spark would leave all this work to a few.
    tasks = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    conversations = stretches.repartition(tasks, "conv_id").groupBy("conv_id").agg(F.sort_array(F.collect_list("stretch")).alias("stretches"))
    schema = StructType([conversations.schema["conv_id"], *StructType.fromDDL("first_at long, codes string, edits array<string>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stretches in enumerate(batch.column(1).to_pylist()):
                edits = tight_edits("".join(x["codes"] for x in stretches))
                for x in stretches:
                    found = pa.array([list(itertools.islice(edits, len(x["codes"])))], pa.list_(pa.string()))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1), pa.array([x["first_at"]]), pa.array([x["codes"]]), found], names=schema.names)

    return conversations.mapInArrow(run, schema)


def repair(turns: DataFrame) -> DataFrame:
    """Every turn (``conv_id, turn, role, text``) with its ``fault``, its ``edits`` and the turns it ``becomes``.

    Turns are ordered by ``turn`` (null first), then role and text; ``at`` grows in that order.
    Null roles and texts are read as a space. The first fault counts: 1 for a turn without
    text, 2 for one that repeats an earlier turn's role and text, 3 for a text that doesn't
    end with ``.``, ``!`` or ``?``. ``edits`` are letters, ``I`` and ``R`` with the initial of a
    role: ``D``eleted, another turn ``I``nserted before (after the last turn also behind), ``K``ept,
    given another ``R``ole. ``state`` tells what the turn's own role leads to. Columns besides the four are left out.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    stored = put_in_order(rows, ["conv_id", F.asc_nulls_first("turn"), "role", "text"])
    found = find_edits(turn_codes(stored)).withColumnRenamed("conv_id", "of")
    same = F.shiftright("at", STRETCH_BITS) == F.shiftright("first_at", STRETCH_BITS)
    place = (F.col("at") - F.col("first_at")).cast("int")
    code = F.conv(F.substring("codes", place + 1, F.lit(1)), 16, 10).cast("int")
    rows = stored.join(found, same & F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "at", "turn", "role", "text", (code % 4).alias("fault"), F.shiftright(code, 2).alias("state"), F.get("edits", place).alias("edits"),
    )
    becomes = """transform(filter(regexp_extract_all(edits, '[DIKR][ua]?', 0), edit -> edit != 'D'), edit -> struct(
        case right(edit, 1) when 'u' then 'user' when 'a' then 'assistant' else role end as role, if(edit like 'I%', '', text) as text))"""
    return rows.withColumn("becomes", F.expr(becomes))


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Report:
    """What is told of one conversation, gathered turn by turn in order."""

    def __init__(self):
        self.turns, self.first, self.last = 0, None, None
        self.faults, self.illegal, self.cost, self.state = [0] * len(FAULTS), 0, 0, None
        self.audit, self.hash, self.begun = [], hashlib.sha256(), False

    def add(self, turn: int | None, fault: int, state: int, edits: str, becomes: list[dict]) -> None:
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first
        self.faults[fault] += 1
        self.illegal += self.state is not None and (self.state, state) not in SOUND_PAIRS
        self.state = state
        letters = edits.replace("u", "").replace("a", "")
        self.audit.append(letters)
        self.cost += sum({"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[x] for x in letters) + TRUNCATED * (fault == CUT_OFF and "D" not in letters)
        for new in becomes:
            self.hash.update(f"{chr(10) * self.begun}{new['role']}:{new['text']}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults[BLANK:], self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


def report(repaired: DataFrame) -> DataFrame:
    """A row for each conversation of ``repair``: faults found, cost and letters of all edits, digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the
    neighbours whose roles don't follow each other. The digest is the SHA-256 of the sound
    conversation's ``role:text`` lines. Turns pass through one at a time.
    """
    columns = ["turn", "fault", "state", "edits", "becomes"]
    rows = repaired.select("conv_id", "at", *columns).repartition("conv_id").sortWithinPartitions("conv_id", "at").drop("at")
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(REPORT).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, now = None, None
        done = lambda: pa.RecordBatch.from_arrays([own, *(pa.array([x]) for x in now.row())], names=schema.names)
        for batch in batches:
            ids = batch.column(0)
            for i, values in enumerate(zip(*(column.to_pylist() for column in batch.columns[1:]))):
                if now is None or ids[i] != own[0]:
                    if now is not None:
                        yield done()
                    own, now = ids.slice(i, 1), Report()
                now.add(*values)
        if now is not None:
            yield done()

    return rows.mapInArrow(run, schema)
