"""Licence notices in texts: fixed phrases, and passages of known licence texts.

The known texts are kept as one suffix automaton of words. While a text's words stream
through it, the automaton's state gives the longest run ending at each word that occurs in
any known text. Long runs that follow each other in both texts are chained, so that a
notice is recognised although names, years or line breaks were changed. The share of the
known text that a chain covers is its score.

Known texts are whole notices and the short sentences that name a licence. Those of sibling
licences differ in a word or two, so each also lists the words that tell it apart, and of
the known texts found in the same words only the one that covers most of them counts.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.texts import ALPHANUMERIC, add_columns, hash_words
from sessionflow.sources.tables import read_table

#: Phrases that name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices that licences ask to be copied into files, by label.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}

#: The notice of the GNU licences, and by label their names and versions. Without a version the label says only which licence it is.
GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    {name} as published by the Free Software Foundation, either version {version} of the License, or (at
    your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
    WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
    {name} for more details."""
GNU = {
    "gpl-2": ("General Public License", "2"), "gpl-3": ("General Public License", "3"), "gpl": ("General Public License", ""),
    "lgpl-2": ("Lesser General Public License", "2.1"), "lgpl-3": ("Lesser General Public License", "3"),
    "lgpl": ("Lesser General Public License", ""), "agpl-3": ("Affero General Public License", "3"),
    "agpl": ("Affero General Public License", ""),
}

#: The notice of the Creative Commons licences, and by label the spellings of what follows "Attribution" in their names.
CC_NOTICE = "This work is licensed under the Creative Commons Attribution {terms} 4.0 International License."
CC = {
    "cc-by": ("",),
    "cc-by-nc": ("NonCommercial", "Non-Commercial"),
    "cc-by-sa": ("ShareAlike", "Share Alike"),
    "cc-by-nd": ("NoDerivatives", "NoDerivs", "No Derivative Works"),
    "cc-by-nc-sa": ("NonCommercial-ShareAlike", "NonCommercial-Share Alike", "Non-Commercial-ShareAlike", "Non-Commercial-Share Alike"),
    "cc-by-nc-nd": ("NonCommercial-NoDerivatives", "NonCommercial-NoDerivs", "NonCommercial-No Derivative Works", "Non-Commercial-NoDerivs"),
}

NOTICES |= {label: GNU_NOTICE.format(name=name, version=version) for label, (name, version) in GNU.items()}
NOTICES |= {label: CC_NOTICE.format(terms=terms[0]) for label, terms in CC.items()}

#: Other licences' names as short sentences have them.
NAMES = {
    "mit": ("MIT License",),
    "apache-2": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "bsd": ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "2-Clause BSD License", "3-Clause BSD License"),
    "isc": ("ISC License",),
    "mpl-2": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
}


@dataclass(frozen=True)
class Known:
    """A known text of a licence, and phrases that must all stand where it is found."""

    label: str
    text: str
    telling: tuple[str, ...] = ()


def known_texts() -> list[Known]:
    """``NOTICES``, and the short sentences that name each licence."""
    telling = {label: (f"GNU {name}", *([f"version {version}"] if version else [])) for label, (name, version) in GNU.items()}
    telling |= {label: (f"Commons Attribution {terms[0]}",) for label, terms in CC.items()}
    known = [Known(label, text, telling.get(label, ())) for label, text in NOTICES.items()]
    for label, names in NAMES.items():
        verbs = ("licensed", "released", "distributed", "published", "available")
        known += [Known(label, f"{verb} under the {name}", (name,)) for name in names for verb in verbs]
    for label, (name, version) in GNU.items():
        short = label.split("-")[0]
        names = [f"GNU {name}"]
        if version:
            names = [f"{x} {v}{version}" for x in (f"GNU {name}", f"GNU {short}", short) for v in ("version ", "v", "")]
            names.append(f"version {version} of the GNU {name}")
        known += [Known(label, f"licensed under the {x}", (x,)) for x in names]
    for label, spellings in CC.items():
        for terms in spellings:
            name = f"Creative Commons Attribution {terms}"
            known += [Known(label, f"This work is licensed under {article} {name}", (name,)) for article in ("the", "a")]
        short = label.replace("-", " ")
        known += [Known(label, f"licensed under {short} {version}", (f"{short} {version}",)) for version in ("4.0", "3.0", "2.5", "2.0")]
    return known


#: Words of a run that counts, words that may lie between two runs of a chain, and the share of a notice that a chain covers.
LEAST_RUN = 5
MOST_GAP = 30
LEAST_SHARE = 0.5

FOUND = "n_words long, phrase_starts array<int>, phrase_labels array<string>, notices array<struct<label: string, start: int, end: int, share: double>>"


@dataclass
class State:
    """Runs of words that end at the same places; ``ends`` has one such place for each notice."""

    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)


class RunFinder:
    """The generalised suffix automaton of several word sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [State(0)]
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.states[last].ends.setdefault(number, at)
        for state in sorted(self.states[1:], key=lambda state: -state.length):
            for number, at in state.ends.items():
                self.states[state.link].ends.setdefault(number, at)

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        known = states[last].next.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is None:
            states.append(State(states[last].length + 1))
            new, at = len(states) - 1, last
            while at >= 0 and word not in states[at].next:
                states[at].next[word] = new
                at = states[at].link
            states[new].link = 0 if at < 0 else self._split(at, word)
            return new
        return self._split(last, word)

    def _split(self, at: int, word: int) -> int:
        """The state of exactly the runs of ``at`` followed by ``word``."""
        states = self.states
        whole = states[at].next[word]
        if states[whole].length == states[at].length + 1:
            return whole
        old = states[whole]
        states.append(State(states[at].length + 1, old.link, dict(old.next), dict(old.ends)))
        old.link = part = len(states) - 1
        while at >= 0 and states[at].next.get(word) == whole:
            states[at].next[word] = part
            at = states[at].link
        return part

    def runs(self, words: list[int]) -> list[tuple[int, int, dict[int, int]]]:
        """``(end, length, ends)`` of each longest run that the next word doesn't continue."""
        found, state, length = [], 0, 0
        for at, word in enumerate(words):
            before = state, length
            while state and word not in self.states[state].next:
                state = self.states[state].link
                length = self.states[state].length
            follows = self.states[state].next.get(word)
            state, length = (follows, length + 1) if follows is not None else (0, 0)
            if length <= before[1] and before[1] >= LEAST_RUN:
                found.append((at - 1, before[1], self.states[before[0]].ends))
        if length >= LEAST_RUN:
            found.append((len(words) - 1, length, self.states[state].ends))
        return found


class LicenseFinder:
    """Finds phrases and notices in texts."""

    def __init__(self, phrases: dict[str, str], notices: list[Known]):
        texts = [*phrases, *(notice.text for notice in notices)]
        words, bounds = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        parts = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self.phrases = list(zip(parts, phrases.values()))
        self.labels, self.sizes = [notice.label for notice in notices], [len(x) for x in parts[len(phrases) :]]
        self.telling = [[self._key(phrase) for phrase in notice.telling] for notice in notices]
        self.finder = RunFinder([x.tolist() for x in parts[len(phrases) :]])
        self.maybe = np.zeros(1 << 16, bool)
        self.known = np.unique(words[bounds[len(phrases)] :])
        self.maybe[(self.known & np.uint64(0xFFFF)).astype(np.int64)] = True

    @staticmethod
    def _key(phrase: str) -> bytes:
        return hash_words(pa.array([phrase], pa.string()), ALPHANUMERIC)[0].tobytes()

    def places(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, str]]:
        """``(text, first word, label)`` of every phrase."""
        found = []
        for phrase, label in self.phrases:
            at = np.flatnonzero(words[: len(words) - len(phrase) + 1] == phrase[0]) if len(words) >= len(phrase) else []
            for i in range(1, len(phrase)):
                at = at[words[at + i] == phrase[i]] if len(at) else at
            text = np.searchsorted(bounds, at, side="right") - 1
            found += [(int(t), int(a - bounds[t]), label) for t, a in zip(text, at) if a + len(phrase) <= bounds[t + 1]]
        return sorted(found)

    def notices(self, words: np.ndarray, bounds: np.ndarray) -> dict[int, list[dict]]:
        """By text the notices of which a chain of runs covers enough, each word counting for one notice."""
        known = self.maybe[(words & np.uint64(0xFFFF)).astype(np.int64)]
        at = np.flatnonzero(known)
        known[at] = np.isin(words[at], self.known)
        edge = np.zeros(len(words) + 1, bool)
        edge[bounds] = True
        edge[1:-1] |= known[1:] != known[:-1]
        edges = np.flatnonzero(edge)
        long = np.flatnonzero((np.diff(edges) >= LEAST_RUN) & known[edges[:-1]]) if len(words) else []
        runs: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for a, b in zip(edges[:-1][long].tolist(), edges[1:][long].tolist()):
            text = int(np.searchsorted(bounds, a, side="right")) - 1
            for end, length, ends in self.finder.runs(words[a:b].tolist()):
                for notice, there in ends.items():
                    runs.setdefault((text, notice), []).append((a + end + 1 - length - int(bounds[text]), there + 1 - length, length))
        chained: dict[int, list[tuple]] = {}
        for (text, notice), own in runs.items():
            for start, end, covered, parts in chains(own):
                if covered >= LEAST_SHARE * self.sizes[notice]:
                    # Runs too short to count may hold the telling words.
                    near = words[max(bounds[text], bounds[text] + start - LEAST_RUN) : min(bounds[text + 1], bounds[text] + end + LEAST_RUN)]
                    if all(has_words(near, phrase) for phrase in self.telling[notice]):
                        order = -covered, -len(self.telling[notice]), -covered / self.sizes[notice], notice, start
                        chained.setdefault(text, []).append((order, end, parts))
        found: dict[int, list[dict]] = {}
        for text, own in chained.items():
            taken: set[int] = set()
            for (_, _, share, notice, start), end, parts in sorted(own):
                there = {i for a, b in parts for i in range(a, b)}
                if 2 * len(there & taken) < len(there):
                    taken |= there
                    found.setdefault(text, []).append({"label": self.labels[notice], "start": start, "end": end, "share": -share})
            found[text].sort(key=lambda x: (x["start"], x["end"]))
        return found

    def find(self, texts: pa.Array) -> list[pa.Array]:
        words, bounds = hash_words(texts, ALPHANUMERIC)
        starts: list[list[int]] = [[] for _ in range(len(texts))]
        labels: list[list[str]] = [[] for _ in range(len(texts))]
        for text, start, label in self.places(words, bounds):
            starts[text].append(start)
            labels[text].append(label)
        notices = self.notices(words, bounds)
        notice = pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("share", pa.float64())])
        return [
            pa.array(np.diff(bounds), pa.int64()), pa.array(starts, pa.list_(pa.int32())), pa.array(labels, pa.list_(pa.string())),
            pa.array([notices.get(i, []) for i in range(len(texts))], pa.list_(notice)),
        ]


def has_words(words: np.ndarray, phrase: bytes) -> bool:
    """Whether the words (hashes) of ``phrase`` stand there one after another."""
    data, at = words.tobytes(), -1
    while (at := data.find(phrase, at + 1)) >= 0:
        if at % words.itemsize == 0:
            return True
    return False


def chains(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, list[tuple[int, int]]]]:
    """``(start, end, words covered, runs)`` of runs ``(start, start in the notice, length)`` chained in order.

    A run continues the chain if it starts after it in the text, at most ``MOST_GAP`` words
    on, and further on in the notice; otherwise it begins another.
    """
    found: list[tuple[int, int, int, list[tuple[int, int]]]] = []
    begin = end = reach = -1
    for start, there, length in sorted(runs):
        cut = max(0, end - start, reach - there) if found else 0
        if found and there > begin and there + length > reach and start + length > end and start - end <= MOST_GAP and cut < length:
            first, _, covered, parts = found[-1]
            parts.append((start, start + length))
            found[-1] = first, start + length, covered + length - cut, parts
        elif found and start + length <= end:
            continue
        else:
            found.append((start, start + length, length, [(start, start + length)]))
            begin = there
        end, reach = start + length, there + length
    return found


@functools.cache
def known_licenses() -> LicenseFinder:
    """The worker's finder of ``PHRASES`` and ``known_texts``."""
    return LicenseFinder(PHRASES, known_texts())


def find_licenses(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the columns ``FOUND``: words, phrases by first word, notices by words covered.

    Null texts are empty.
    """
    return add_columns(documents, lambda texts: known_licenses().find(texts), FOUND, keep)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document.

    ``score`` is 1 where a phrase names a licence, else the largest share of a notice found.
    """
    found = find_licenses(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    notices = F.transform("notices", lambda x: x["label"])
    return found.select(
        "doc_id", "n_words", F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").cast("long").alias("first_word"), F.array_max("phrase_starts").cast("long").alias("last_word"),
        joined("phrase_labels").alias("base_labels"), joined(F.concat("phrase_labels", notices)).alias("labels"),
        F.when(F.size("phrase_starts") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0))
        ).alias("score"),
    )
