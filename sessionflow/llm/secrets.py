"""Secrets in texts: known shapes, and strings that pass tests of randomness.

Keys are random strings in some encoding; names, words and numbers are not. Each long
string that mixes letters and digits is tested against the encoding its characters fit:
whether all symbols are equally frequent (chi-squared), whether high and low symbols
alternate as often as by chance (runs) and whether neighbours are related (serial
correlation). A string is cleared when it is too regular for a key. How small a p-value
clears it is set for each length class over all texts by the Benjamini-Hochberg rule, so
that of the cleared strings at most ``CLEARED_KEYS`` are expected to be keys.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.texts import add_columns
from sessionflow.sources.tables import read_table, work_dir

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Strings to test: long enough for the tests to tell keys from names.
STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}")
#: Parts of such strings that may be keys of their own: of paths, then of names.
PARTS = (re.compile(r"[^/]{24,}"), re.compile(r"[^/_-]{24,}"))
KINDS = ("assign", "access", "hex", "random")
CLEARED_KEYS = 0.05

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings of keys by their symbols in order of value, the smallest first.
ENCODINGS = (
    DIGITS + LOWER[:6], DIGITS + UPPER[:6], UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER,
    UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_",
)

SPAN = "struct<start: int, kind: int, end: int>"
WHOLE = "struct<length_class: int, p: double>"
FOUND = f"base array<{SPAN}>, tested array<struct<start: int, end: int, length_class: int, p: double, wholes: array<{WHOLE}>>>"


def known_shapes(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of assigned passwords and keys, access key ids and long hex strings."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def randomness(string: str) -> float | None:
    """The p-value of the string as random symbols of its encoding; None if it fits no encoding.

    The smallest of the three tests' p-values, times three.
    """
    if not re.search("[0-9]", string) or not re.search("[A-Za-z]", string):
        return None
    symbols = next((x for x in ENCODINGS if set(string) <= set(x)), None)
    if symbols is None:
        return None
    n, k = len(string), len(symbols)
    values = np.array([symbols.index(c) for c in string])
    chi = float((np.bincount(values, minlength=k) ** 2).sum()) * k / n - n
    scores = [(chi - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)]
    high = values >= k / 2
    ups = int(high.sum())
    if 0 < ups < n:
        mean = 2 * ups * (n - ups) / n + 1
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        scores.append((1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)
    else:
        scores.append(math.inf)
    centred = values - values.mean()
    scores.append(float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9)) * math.sqrt(n))
    tails = [math.erfc(scores[0] / math.sqrt(2)) / 2, *(math.erfc(abs(z) / math.sqrt(2)) for z in scores[1:])]
    return min(1.0, 3 * min(tails))


def tested_parts(text: str, start: int, end: int, split: int = 0, wholes: tuple[dict, ...] = ()) -> Iterator[dict]:
    """The tests of a string and of its long parts, each with those of the strings it is a part of."""
    p = randomness(text[start:end])
    if p is not None:
        own = {"length_class": (end - start).bit_length(), "p": p}
        yield {"start": start, "end": end, **own, "wholes": list(wholes)}
        wholes = (*wholes, own)
    for number, pattern in enumerate(PARTS[split:], split + 1):
        parts = [m.span() for m in pattern.finditer(text, start, end)]
        if parts != [(start, end)]:
            for part in parts:
                yield from tested_parts(text, *part, number, wholes)
            return


def _scan(texts: pa.Array) -> list[pa.Array]:
    base, tested = [], []
    for text in texts.to_pylist():
        text = text or ""
        spans = known_shapes(text)
        base.append([dict(zip(("start", "kind", "end"), x)) for x in spans])
        strings, i, reach = [], 0, 0
        for m in STRING.finditer(text):
            while i < len(spans) and spans[i][0] < m.end():
                reach, i = max(reach, spans[i][2]), i + 1
            if reach <= m.start():
                strings += tested_parts(text, m.start(), m.end())
        tested.append(strings)
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    whole = pa.struct([("length_class", pa.int32()), ("p", pa.float64())])
    string = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("length_class", pa.int32()), ("p", pa.float64()), ("wholes", pa.list_(whole))])
    return [pa.array(base, pa.list_(span)), pa.array(tested, pa.list_(string))]


def clearing_levels(found: DataFrame) -> dict[int, float]:
    """By length class the largest p-value that clears a string (-1: none does).

    P-values are counted in steps of a tenth of a power of ten, upper ends taken, so the
    counts that are compared have a fixed size whatever was found.
    """
    step = F.ceil(F.log10(F.greatest("p", F.lit(1e-30))) * 10) / 10
    counts = found.select(F.explode("tested").alias("x")).select("x.length_class", F.col("x.p").alias("p"))
    counts = counts.groupBy("length_class", F.pow(F.lit(10.0), step).alias("level")).agg(F.count("*").alias("n"))
    own = Window.partitionBy("length_class")
    ranked = counts.withColumn("rank", F.sum("n").over(own.orderBy("level"))).withColumn("all", F.sum("n").over(own))
    clears = F.col("level") <= CLEARED_KEYS * F.col("rank") / F.col("all")
    levels = ranked.groupBy("length_class").agg(F.max(F.when(clears, F.col("level"))).alias("level"))
    return {row.length_class: -1.0 if row.level is None else row.level for row in levels.collect()}


def find_secrets(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``secrets``: start, kind, end of each span, in characters, by start and kind.

    ``kind`` indexes ``KINDS``. Null texts are empty. Spans of known shapes always stay;
    random strings are added where they overlap none, parts of strings where the whole isn't random. Texts are read once; what was found
    goes through a work table.
    """
    keep = [c for c in (documents.columns if keep is None else keep) if c.lower() != "secrets"]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "text")
    path = work_dir(documents.sparkSession, "secrets")
    add_columns(rows, _scan, FOUND, ["row"]).write.parquet(path)
    found = documents.sparkSession.read.parquet(path)
    levels = F.create_map(*[F.lit(x) for level in {0: -1.0, **clearing_levels(found)}.items() for x in level])
    is_random = lambda x: x["p"] > levels[x["length_class"]]
    stays = F.filter("tested", lambda x: is_random(x) & ~F.exists(x["wholes"], is_random))
    added = F.transform(stays, lambda x: F.struct(x["start"].alias("start"), F.lit(3).alias("kind"), x["end"].alias("end")))
    return found.select("row.*", F.array_sort(F.concat("base", added)).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, as counts, a digest of the known shapes and a list."""
    names = F.array(*map(F.lit, KINDS))
    found = find_secrets(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ","
    )
    known = F.filter("secrets", lambda x: x["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed("secrets").alias("spans"),
    )
