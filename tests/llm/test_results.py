"""Every column of the document jobs against plain Python, over documents with odd rows.

The expected spans, words and groups are found text by text with simple patterns and loops.
"""

import hashlib
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from sessionflow.llm.decontamination import document_contamination
from sessionflow.llm.exact_dedup import document_copies
from sessionflow.llm.language import document_languages
from sessionflow.llm.licenses import document_licenses
from sessionflow.llm.near_duplicates import document_near_duplicates
from sessionflow.llm.personal_data import document_personal_data
from sessionflow.llm.secrets import document_secrets
from sessionflow.llm.token_counts import document_token_counts, read_counts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up credentials and personal data, or published example numbers.
PLANTED = [
    'API_KEY = "abc/def+12" secret:short Token: abcdef AKIA' + "Z9" * 10 + " " + "0f" * 12 + " password='" + "a1" * 13 + "'",
    "x@y.org,a@b@c.d.e 10.0.0.1.2.3.4 1.2.3.999 4111 1111-1111 1111 4111111111111112 +44 (20) 7946-0958 +1 2 +" + "9" * 20,
    "Under the MIT license, Apache License\nVersion 2 and CC-BY-NC; under the mit licenses cc by nc",
]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, odd_dir, odd_texts, tmp_path_factory):
    """The odd documents, with made-up ones behind them, and the benchmark."""
    path = str(tmp_path_factory.mktemp("documents"))
    given = spark.read.parquet(f"{odd_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    passage = " ".join(max((words(r.text) for r in benchmark.collect()), key=len)[:11])
    texts = [*PLANTED, *odd_texts, f"{passage}, and more", *[" ".join(f"w{i}" for i in range(n, n + 60)) for n in (0, 3, 6, 9, 30)]]
    made = spark.createDataFrame([(10**9 + i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    given.unionByName(made, allowMissingColumns=True).write.parquet(f"{path}/documents.parquet")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def rows(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def compare(found, expected, columns):
    got = Counter(tuple(r) for r in found.select("doc_id", *columns).collect())
    assert got == Counter(expected)
    for i in range(1, len(columns) + 1):
        assert len({row[i] for row in got}) > 1, f"{columns[i - 1]} is the same everywhere"


def test_languages(spark, folder, rows):
    got = {r.doc_id: r for r in document_languages(spark, folder).collect()}
    assert len(got) == len(rows)
    held = {r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 4 == 2}
    assert {i for i, r in got.items() if r.held_out} == held
    learned = {r.lang for r in rows if r.text is not None and r.lang is not None and r.doc_id not in held}
    assert all(r.lang_pred in learned | {"und"} and 0 <= r.score <= 1 for r in got.values())
    silent = {r.doc_id for r in rows if not any(c.isalpha() for c in r.text or "")}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == silent
    tests = [r for r in rows if r.doc_id in held - silent and r.lang in learned]
    assert len(tests) > 100 and sum(got[r.doc_id].lang_pred == r.lang for r in tests) >= 0.97 * len(tests)


def test_contamination(spark, folder, rows):
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = words(item.text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(str(item.item_id))
    sizes = {len(w) for w in windows}
    expected = []
    for r in rows:
        own, hits, items = words(r.text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                found = windows.get(tuple(own[i : i + size]))
                if found:
                    hits.update(range(i, i + size))
                    items |= found
        expected.append((r.doc_id, len(own), len(hits), len(items), digest(",".join(sorted(items))), bool(hits)))
    compare(document_contamination(spark, folder), expected, ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def test_copies(spark, folder, rows):
    same = defaultdict(list)
    for r in rows:
        same[r.text or ""].append(r.doc_id)
    expected = [(r.doc_id, max(g), len(g), r.doc_id == max(g), digest(r.text or "")) for r in rows for g in [same[r.text or ""]]]
    compare(document_copies(spark, folder), expected, ["keep_id", "group_size", "kept", "text_sha256"])


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_secrets(spark, folder, rows):
    assign = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    expected = []
    for r in rows:
        text = r.text or ""
        spans = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        count = Counter(kind for kind, *_ in spans)
        spans.sort(key=lambda x: (x[1], ("assign", "access", "hex").index(x[0])))
        expected.append((r.doc_id, count["assign"], count["access"], count["hex"], digest(listed(spans))))
    found = document_secrets(spark, folder)
    compare(found, expected, ["n_assign", "n_access", "n_hex", "base_sha256"])
    base = {row[0]: row[4] for row in expected}
    for r in found.collect():
        assert digest(",".join(x for x in r.spans.split(",") if x.split(":")[0] in ("assign", "access", "hex"))) == base[r.doc_id]


def test_licenses(spark, folder, rows):
    phrases = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]
    expected = []
    for r in rows:
        own = words(r.text)
        places = [(i, label) for phrase, label in phrases for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        expected.append((r.doc_id, len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    found = document_licenses(spark, folder)
    compare(found, expected, ["n_words", "n_base", "first_word", "last_word", "base_labels"])
    for r in found.collect():
        labels = r.labels.split(",") if r.labels else []
        assert labels == sorted(set(labels)) and set(filter(None, r.base_labels.split(","))) <= set(labels)
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(labels)


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_personal_data(spark, folder, rows):
    bare = lambda text: re.sub(r"[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(bare(x)) <= 19 and luhn(bare(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(bare(x)) <= 15),
    }
    expected = []
    for r in rows:
        # A run of 70,000 letters has no address, but takes this pattern minutes.
        text = re.sub("x{9999,}", lambda m: "\n" * len(m[0]), r.text or "")
        spans = [(kind, *m.span()) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text) if holds(m[0])]
        count = Counter(kind for kind, *_ in spans)
        expected.append((r.doc_id, *[count[kind] for kind in kinds], digest(listed(spans))))
    found = document_personal_data(spark, folder)
    compare(found, expected, ["n_email", "n_ip", "n_card", "n_phone", "base_sha256"])
    base = {row[0]: row[5] for row in expected}
    for r in found.collect():
        assert digest(",".join(x for x in r.spans.split(",") if x.split(":")[0] in kinds)) == base[r.doc_id]


def test_near_duplicates(spark, folder, rows):
    sets = {}
    for r in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(LOWER))
        sets[r.doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    holders, group = defaultdict(list), {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sorted(sets):
        shared = Counter(other for run in sets[i] for other in holders[run])
        for other, n in shared.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[other]) - n):
                low, high = sorted((find(i), find(other)))
                group[high] = low
        for run in sets[i]:
            holders[run].append(i)
    compare(document_near_duplicates(spark, folder), [(i, len(s), find(i)) for i, s in sets.items()], ["n_shingles", "component_id"])


def test_token_counts(spark, folder, rows, scratch):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for r in rows:
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        expected.append((r.doc_id, len((r.text or "").encode()), n, n > 1024))
    for _ in range(2):  # the second run finds every count in the table
        compare(document_token_counts(spark, folder, counts_path=f"{scratch}/counts"), expected, ["n_bytes", "n_tokens", "over_limit"])
    assert read_counts(spark, f"{scratch}/counts").count() == len({r.text or "" for r in rows})
