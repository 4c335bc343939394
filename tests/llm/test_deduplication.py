"""Exact and near duplicates against brute force over small made-up texts."""

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa

from sessionflow.llm.components import components
from sessionflow.llm.exact_dedup import build_slots, find_slots, group_texts, index_texts, text_digests
from sessionflow.llm.near_duplicates import _shared_places, near_duplicates
from sessionflow.llm.texts import SPACED, hash_words


def test_every_digest_has_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    levels, taken, slots = build_slots(digests)
    assert sorted(slots) == list(range(5000)) and taken.sum() == 5000
    assert (find_slots(digests, levels, taken) == slots).all()
    assert len(build_slots(digests[:0])[2]) == 0


def test_exact_groups(documents, odd_texts):
    texts = [*odd_texts, *["hot"] * 40, "b", "b"]
    digests = text_digests(documents(texts))
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in group_texts(digests, index_texts(digests)).collect()}
    same = defaultdict(list)
    for i, text in enumerate(texts):
        same[text or ""].append(i)
    assert got == {i: (max(same[t or ""]), len(same[t or ""]), i == max(same[t or ""])) for i, t in enumerate(texts)}


def test_later_deliveries(documents):
    index = index_texts(text_digests(documents(["old", "old", "once"])))
    got = group_texts(text_digests(documents(["new", "old", "new", "once", "own"])), index)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got.collect()} == {
        0: (2, 2, False), 1: (1, 2, False), 2: (2, 2, True), 3: (2, 1, False), 4: (4, 1, True)
    }


def test_rows_repeated_with_their_id_keep_one(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    digests = text_digests(rows)
    assert sorted(r.kept for r in group_texts(digests, index_texts(digests)).collect()) == [False, False, True, True]
    assert group_texts(text_digests(rows.limit(0)), index_texts(text_digests(rows.limit(0)))).count() == 0


def _groups(texts):
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x1c", "\x00").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_near_duplicates(documents, odd_texts):
    random.seed(5)
    word = lambda: random.choice("abcdefghij") + random.choice("klmnopqrst")
    texts = list(odd_texts)
    for size in (4, 6, 8, 12, 15, 18, 19, 20, 40, 150):
        base = [word() for _ in range(size)]
        for _ in range(8):
            copy = list(base)
            for _ in range(random.randint(0, 1 + size // 30)):
                copy[random.choice((0, -1, random.randrange(size)))] = word()
            texts.append(" ".join(copy[random.randint(0, 1) :]))
    got = near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups(texts)
    assert sum(r.first for r in got) == len({group for _, group in _groups(texts).values()})
    assert near_duplicates(documents(texts).limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(10, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, 100: 100, 101: 100}


def test_places_of_sets_seen_by_two_tasks_stay_apart(spark):
    sets = [(1, 0, [10]), (2, 0, [10]), (3, 0, [11]), (4, 0, [11])]
    shared = _shared_places(spark.createDataFrame(sets * 2, "set_key long, own_part int, places array<long>")).collect()
    assert sorted((r.set_key, r.n) for r in shared) == [(1, 1), (2, 1), (3, 1), (4, 1)]
    assert len({r.place for r in shared}) == 2


def test_words_are_hashed_in_little_memory():
    texts = ["some words and more " * 50] * 2000 + ["x" * 200_000, None, "some", "more"]
    tracemalloc.start()
    words, bounds = hash_words(pa.array(texts), SPACED)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 << 20
    assert np.diff(bounds).tolist() == [200] * 2000 + [1, 0, 1, 1]
    assert len(set(words.tolist())) == 5 and (words[:400_000:4] == words[-2]).all() and (words[3:400_000:4] == words[-1]).all()
