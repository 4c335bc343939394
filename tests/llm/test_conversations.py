"""Conversation repair against a search through all edits."""

import hashlib
import itertools
import re

from sessionflow.llm.conversations import repair, report, tight_edits

NAMES = {"u": "user", "a": "assistant"}


def _search(turns):
    """The cheapest, then ASCII-least edits of ``(role initial, fault)`` turns, by growing all partial repairs."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", "")}

    def add(found, state, cost, audit, edits):
        found[state] = min(found.get(state, (cost, audit, edits)), (cost, audit, edits))

    def with_inserts(found):
        for _ in range(3):
            for state, (cost, audit, edits) in list(found.items()):
                add(found, follows[state], cost + 3, audit + "I", edits + "I" + follows[state])
        return found

    for role, fault in turns:
        found = {}
        for state, (cost, audit, edits) in with_inserts(best).items():
            add(found, state, cost + 4, audit + "D", edits + "D")
            if fault not in (1, 2):
                extra, to = 3 * (fault == 3), follows[state]
                if role == to or (role == "s" and not state):
                    add(found, role, cost + extra, audit + "K", edits + "K")
                add(found, to, cost + extra + 3, audit + "R", edits + "R" + to)
        best = found
    return min(found for state, found in with_inserts(best).items() if state in ("", "a"))


def test_all_short_conversations():
    for length in range(5):
        for turns in itertools.product([(role, fault) for role in "sua-" for fault in (0, 1, 3)], repeat=length):
            codes = "".join(f"{4 * '-sua'.index(role) + fault:X}" for role, fault in turns)
            assert "".join(tight_edits(codes)) == _search(turns)[2]


def _expected(turns):
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append(1 if not bare else 2 if (role, text) in seen else 0 if bare[-1] in ".!?" else 3)
        seen.add((role, text))
    cost, audit, edits = _search([(role[:1], fault) for (_, role, _), fault in zip(turns, faults)])
    lines, own = [], iter(turns)
    for edit in re.findall("[DIKR][ua]?", edits):
        _, role, text = (None, None, "") if edit[0] == "I" else next(own)
        if edit != "D":
            lines.append(f"{NAMES.get(edit[1:], role)}:{text}")
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(i) for i in (1, 2, 3)],
            sum(x not in ("su", "ua", "au") for x in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports(spark):
    # Made-up chat turns with faults of every kind.
    q, a = ("user", "Why?"), ("assistant", "Because.")
    conversations = [
        [(0, "system", "Be kind."), (1, *q), (2, *a)], [(0, *q)], [(0, *a), (1, *q)], [(3, *q), (7, *a), (7, *a)],
        [(None, None, None), (0, "tool", "x"), (1, "user", "no end"), (1, "assistant", "\n\t")], [(0, "", "Why?"), (None, *q), (None, *a)],
        [(0, "system", "Only this.")], [(i, *(q, a)[i % 3 == 1]) for i in range(30)],
        [(i, ("user", "assistant", "system")[i * i % 7 % 3], f"turn {i}" + "." * (i % 5 > 0)) for i in range(9000)],
    ]
    rows = [(i, *turn, "kept", 5) for i, turns in enumerate(conversations) for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string, fault int").repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in report(repair(table)).collect()}
    assert got == {i: _expected(turns) for i, turns in enumerate(conversations)}
    assert report(repair(table.limit(0))).count() == 0
