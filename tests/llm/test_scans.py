"""Scans of texts for languages, benchmark passages, secrets, licences and personal data."""

import random
import time

from corpus_pipeline import with_language
from sessionflow.llm.decontamination import find_benchmark
from sessionflow.llm.language import identify, learn_profiles
from sessionflow.llm.licenses import NOTICES, find_licenses
from sessionflow.llm.personal_data import find_personal_data
from sessionflow.llm.secrets import find_secrets


def test_language(spark, documents, odd_texts):
    known = [("the cat and the dog that were in the house with them", "en"), ("der Hund und die Katze, die nicht im Haus sind", "de")]
    profiles = learn_profiles(spark.createDataFrame([*known, (None, "en"), ("x", None)], "text string, lang string"))
    got = identify(documents(["the house and the dog", "die Katze und das Haus", *odd_texts]), profiles).collect()
    assert [r.lang_pred for r in got[:2]] == ["en", "de"]
    assert {r.lang_pred for r in got if not any(c.isalpha() for c in r.text or "")} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)
    assert [r.lang_pred for r in identify(documents(["a"]), {}).collect()] == ["und"]


def test_documents_without_any_known_language_stay(documents, spark):
    unlabelled = documents(["the house and the dog", "日本語", "12 + 3", "", None]).selectExpr("*", "cast(null as string) lang")
    assert sorted(r.doc_id for r in with_language(spark, unlabelled, "").collect()) == [0, 1]


def test_benchmark_windows_in_one_and_in_many_passes(spark, documents, odd_texts):
    random.seed(3)
    words = lambda n: [random.choice("abcdefgh") * random.randint(1, 3) for _ in range(n)]
    items = [words(n) for n in (3, 9, 10, 11, 25, 60, 60)]
    texts = [[*words(20), *item[random.randint(0, 3) :], *words(9)] for item in items for _ in range(6)]
    windows = [({tuple(item[i : i + 10]) for i in range(max(1, len(item) - 9))}, str(n)) for n, item in enumerate(items)]
    want = {}
    for i, text in enumerate(texts):
        hits, found = set(), set()
        for own, name in windows:
            size = len(next(iter(own)))
            for at in range(len(text) - size + 1):
                if tuple(text[at : at + size]) in own:
                    hits.update(range(at, at + size))
                    found.add(name)
        want[i] = len(text), len(hits), sorted(found)
    benchmark = spark.createDataFrame([*enumerate(" ".join(x) for x in items), (8, None), (9, "")], "item_id long, text string")
    rows = documents([*(", ".join(text).upper() for text in texts), *odd_texts])
    for pass_bytes in (1 << 20, 150):
        got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in find_benchmark(rows, benchmark, pass_bytes=pass_bytes).collect()}
        assert len(got) == len(texts) + len(odd_texts)
        assert {i: got[i] for i in want} == want
    assert {r.n_hit for r in find_benchmark(rows, benchmark.limit(0)).collect()} == {0}


def test_secrets(documents, odd_texts):
    # Made-up credentials.
    key = "q7Zk2VdX9bLr4TnW8sYc3HfJ6mPg5RaE"
    texts = ["password: hunter22 x", "AKIA" + "A1B2" * 4, "id " + "0a1b2c3d" * 3, f"key {key}", "Secret=abc", *odd_texts]
    rows = find_secrets(documents(texts)).orderBy("doc_id").collect()
    got = [[tuple(x) for x in r.secrets] for r in rows]
    assert got[:5] == [[(0, 0, 18)], [(0, 1, 20)], [(3, 2, 27)], [(4, 3, 36)], []]
    assert not any(got[5:])


def test_keys_in_urls_and_paths(documents):
    # A made-up key.
    key = "q7Zk2VdX9bLr4TnW8sYc3HfJ6mPg5RaE"
    before = ["https://host/reset-password/", "my-bucket/", "a+b-", ""]
    got = find_secrets(documents([f"{x}{key}" for x in before])).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.secrets] for r in got] == [[(len(x), 3, len(x) + len(key))] for x in before]


def test_licenses(documents, odd_texts):
    notice = NOTICES["mit"].replace("Software", "Program", 2)
    texts = ["Released Under the MIT-License, cc by nc", f"Copyright A. Nobody. {notice}", "permission is hereby granted", *odd_texts]
    got = find_licenses(documents(texts)).collect()
    assert (got[0].phrase_starts, got[0].phrase_labels) == ([1, 5], ["mit", "cc-by-nc"])
    assert [x.label for x in got[1].notices] == ["mit"] and 0.5 < got[1].notices[0].share <= 1
    assert not any(r.notices or r.phrase_starts for r in got[2:])


def test_licenses_named_in_a_sentence(documents):
    cc = "This work is licensed under the Creative Commons Attribution"
    lines = {
        "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
        "It is distributed under the terms of the GNU General Public License v2": ["gpl-2"],
        "Licensed under the GNU Lesser General Public License, version 2.1": ["lgpl-2"],
        "This work is licensed under the GNU General Public License.": ["gpl"],
        "Released under the BSD License": ["bsd"],
        "Licensed under CC BY-SA 4.0.": ["cc-by-sa"],
        f"{cc} 4.0 International License": ["cc-by"],
        f"{cc}-ShareAlike 4.0 International License": ["cc-by-sa"],
        f"{cc}-NonCommercial 4.0 International License": ["cc-by-nc"],
        f"{cc}-Noncommercial-Share Alike 3.0 Unported License": ["cc-by-nc-sa"],
        f"This work is licensed under the GNU General Public License, version 3. {cc} 4.0 International License": ["gpl-3", "cc-by"],
        "This work is licensed under the terms of the house": [],
        **{NOTICES[label]: [label] for label in NOTICES},
        NOTICES["gpl-3"].replace("version 3", "version 1"): ["gpl"],
    }
    got = find_licenses(documents(list(lines))).orderBy("doc_id").collect()
    assert {line: [x.label for x in r.notices] for line, r in zip(lines, got)} == lines


def test_accounts_end_where_their_country_says(documents):
    # Published example accounts.
    texts = ["GB82 WEST 1234 5698 7654 32 BIC WESTGB22", "GB82WEST12345698765432 EUR 500", "DE89 3704 0044 0532 0130 00 12 March",
             "NO93 8601 1117 947 AND BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 33 BIC"]
    got = find_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [[(x.start, x.end) for x in r.iban] for r in got] == [[(0, 27)], [(0, 22)], [(0, 27)], [(0, 18), (23, 42)], []]


def test_context_holds_for_a_list(documents):
    # Made-up numbers.
    number, far = "123-45-6789", " and nothing of the kind for a long while "
    texts = [f"SSN: {number}, {number}, {number}; {number}", f"ssn {number}{far}{number}", f"ssn 1.2 {number}", f"{number}, {number}"]
    got = find_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [[x.start for x in r.national_id] for r in got] == [[5, 18, 31, 44], [4], [8], []]


def test_personal_data(documents, odd_texts):
    # Made-up or published example data.
    texts = ["😀 a.b@c.org, x@y", "1.2.3.4 1.2.3.256", "card 4111 1111 1111 1111 4111111111111112", "+44 20 7946 0958",
             "GB82 WEST 1234 5698 7654 32", "ssn 123-45-6789", "no 123-45-6789", "7" * 60_000, *odd_texts]
    rows = {r.doc_id: r for r in find_personal_data(documents(texts)).collect()}
    found = {i: {k: [(x.start, x.end) for x in v] for k, v in r.asDict().items() if isinstance(v, list) and v} for i, r in rows.items()}
    assert found[0] == {"email": [(2, 11)]} and found[1] == {"ip": [(0, 7)]}
    assert found[3] == {"phone": [(0, 16)]} and found[4] == {"iban": [(0, 27)]}
    assert found[5] == {"national_id": [(4, 15)]} and not any(found[i] for i in range(6, len(texts)))


def test_personal_data_in_very_long_texts(documents):
    # Made-up addresses, and runs without any.
    texts = ["a" * 1_000_000, "1" * 1_000_000, "a@b.co " * 100_000, "1.2." * 250_000, "a@b.c%d@e.f 1.2.3.4.5.6.7.8"]
    started = time.monotonic()
    got = find_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert time.monotonic() - started < 60
    assert [len(r.email) for r in got] == [0, 0, 100_000, 0, 2] and [len(r.ip) for r in got] == [0, 0, 0, 125_000, 2]
    assert got[2].email[-1][:2] == (699_993, 699_999) and [x[:2] for x in got[4].email + got[4].ip] == [(0, 5), (5, 11), (12, 19), (20, 27)]


def test_added_columns_replace_those_spelled_in_capitals(spark, scratch):
    # A made-up credential, and two letters that only look like those of a keyword.
    rows = spark.createDataFrame([("password: hunter22", 1, 2), ("ſecret=hunter22", 1, 2)], "text string, SECRETS int, Email int")
    found = find_personal_data(find_secrets(rows))
    found.write.parquet(f"{scratch}/found")
    assert {r.text[0]: len(r.secrets) for r in found.collect()} == {"p": 1, "ſ": 0}
