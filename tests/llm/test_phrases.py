"""Phrase mining against counts of all phrases of small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sessionflow.llm import phrases
from sessionflow.llm.phrases import CELLS, collocations, name_phrases


def _expected(rows, least, most_phrases):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang, text = lang or "und", "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    parts = {(lang, p[i:j]): n for (lang, p), n in sorted(found.items(), key=lambda x: x[1]) for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
    ranked = {}
    for (lang, p), a in found.items():
        if parts.get((lang, p), 0) >= a:
            continue
        cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        ranked.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, x, y, totals[lang], -score) for lang, all_ in ranked.items()
            for i, (score, a, p, x, y) in enumerate(sorted(all_)[:most_phrases])}


@pytest.mark.parametrize("shards", [1, 3])
def test_all_counts_and_ranks(spark, odd_texts, shards):
    random.seed(4)
    words = ["new", "York", "CITY", "of", "é", "日本", "a\x00b"]
    texts = [(" ".join(random.choices(words, (9, 9, 5, 3, 2, 1, 1), k=random.randint(0, 30))), random.choice(["en", "fr", None])) for _ in range(60)]
    texts += [("In the beginning there was nothing;  \t in the beginning", "en")] * 9 + [(text, "en") for text in odd_texts] + [(" " * 50_000 + "x", "en")]
    rows = spark.createDataFrame([(i, *row, 1, "n") for i, row in enumerate(texts)], "doc_id long, text string, lang string, n int, phrase string")
    got = collocations(rows.repartition(4), least_count=8, most_phrases=40, shards=shards)
    assert {tuple(r) for r in got.collect()} == _expected(texts, 8, 40)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_a_task_spells_out_each_phrase_once():
    part = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "seed": [7, 7], "plain": ["red cat sat\n", "red cat\n"]})
    named = pa.Table.from_batches(name_phrases([part] * 20, np.zeros(CELLS, np.uint8), 3))
    assert sorted(named["name"].to_pylist()) == ["cat", "cat sat", "red", "red cat", "red cat sat", "sat"]
    assert len(set(named["phrase"].to_pylist())) == 6 and set(named["lang"].to_pylist()) == {"en"}


def test_phrases_in_many_tasks_are_spelled_out_a_few_times(spark, monkeypatch):
    spelled, scan = [], phrases._scan

    def watched(texts, table, read, schema):
        found, shipped = scan(texts, table, read, schema)
        if schema == phrases.NAMES:
            spelled.append(found.count())
        return found, shipped

    monkeypatch.setattr(phrases, "_scan", watched)
    # Words made up for the test: each of 100 is in 60 texts, and all 40 tasks see most of them.
    random.seed(5)
    words = [f"w{i}" for i in range(100)] * 60
    random.shuffle(words)
    texts = [(". ".join(words[i : i + 3]), "en") for i in range(0, len(words), 3)]
    rows = spark.createDataFrame(texts, "text string, lang string").repartition(40)
    folder = phrases.work_dir(spark, "phrases-test")
    stored = phrases.store_texts(phrases.prepare_texts(rows), f"{folder}/texts", 2)
    with_small_tasks = {"spark.sql.files.maxPartitionBytes": "1k", "spark.sql.files.openCostInBytes": "1k"}
    before = {key: spark.conf.get(key) for key in with_small_tasks}
    for key, value in with_small_tasks.items():
        spark.conf.set(key, value)
    try:
        counts = phrases.count_phrases(stored, f"{folder}/counts", 50, 2, 2).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(tuple(r) for r in counts) == sorted(("en", f"w{i}", 60) for i in range(100))
    assert sum(spelled) < 1000
