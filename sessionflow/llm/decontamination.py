"""Benchmark decontamination by winnowed fingerprints.

Texts are word sequences. A window is a run of ``WINDOW`` benchmark words (a shorter item
is one window), and every document word inside an occurrence of a window is hit. Of each
run of k-gram hashes that a window spans, winnowing keeps the smallest: two equal windows
keep the same one, so documents whose fingerprints match no benchmark fingerprint share no
window. Around each match, the windows that contain it are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.texts import ALPHANUMERIC, add_columns, gram_starts, hash_words, word_grams
from sessionflow.sources.tables import read_table, work_dir

WINDOW = 10
GRAM = 5
#: Bytes of benchmark text that one pass over the documents looks for; more text takes more passes.
PASS_BYTES = 64 << 20

HITS = "n_words long, n_hit long, hit_words binary, item_ids array<string>"


def winnow(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Word positions of the kept k-grams: the smallest hash (leftmost if equal) in every window."""
    starts = gram_starts(bounds, WINDOW)
    if not len(starts):
        return starts
    grams = word_grams(words, GRAM)
    place, least = starts.copy(), grams[starts]
    for i in range(1, WINDOW - GRAM + 1):
        smaller = grams[starts + i] < least
        place[smaller] = starts[smaller] + i
        least = np.minimum(least, grams[starts + i])
    return np.unique(place)


@dataclass
class WindowIndex:
    """The benchmark's fingerprints, and by length its windows with the items that hold each."""

    fingerprints: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    items: list[str]

    @classmethod
    def build(cls, items: list[str], texts: pa.Array) -> WindowIndex:
        words, bounds = hash_words(texts, ALPHANUMERIC)
        sizes = np.minimum(np.diff(bounds), WINDOW)
        windows = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            starts = gram_starts(bounds, size)
            holder = np.searchsorted(bounds, starts, side="right") - 1
            starts, holder = starts[sizes[holder] == size], holder[sizes[holder] == size]
            pairs = np.unique(np.rec.fromarrays([word_grams(words, size)[starts], holder], names="window,item"))
            hashes, first = np.unique(pairs["window"], return_index=True)
            windows[size] = hashes, np.append(first, len(pairs)), pairs["item"]
        return cls(np.unique(word_grams(words, GRAM)[winnow(words, bounds)]), windows, items)

    def find(self, texts: pa.Array, hit_before: pa.Array | None = None, items_before: pa.Array | None = None) -> list[pa.Array]:
        """The columns ``HITS`` of each text: words, hit words, a bit for every word (1: hit), items found.

        What an earlier pass found with another part of the benchmark is added to them.
        """
        words, bounds = hash_words(texts, ALPHANUMERIC)
        change = np.zeros(len(words) + 1, np.int64)
        found: list[set[int]] = [set() for _ in range(len(texts))]
        for size, (hashes, first, holders) in self.windows.items():
            starts = gram_starts(bounds, size)
            if size == WINDOW:
                kept = winnow(words, bounds)
                kept = kept[np.isin(word_grams(words, GRAM)[kept], self.fingerprints)] if len(kept) else kept
                near = np.unique(kept[:, None] - np.arange(WINDOW - GRAM + 1))
                starts = np.intersect1d(near, starts, assume_unique=True)
            if not len(starts):
                continue
            grams = word_grams(words, size)[starts]
            at = np.minimum(np.searchsorted(hashes, grams), len(hashes) - 1)
            same = hashes[at] == grams
            starts, at = starts[same], at[same]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + size, -1)
            texts_at = np.searchsorted(bounds, starts, side="right") - 1
            for text, window in set(zip(texts_at.tolist(), at.tolist())):
                found[text].update(holders[first[window] : first[window + 1]].tolist())
        hit = np.cumsum(change[:-1]) > 0
        own = [{self.items[i] for i in x} for x in found]
        if hit_before is not None:
            for a, b, bits in zip(bounds[:-1], bounds[1:], hit_before.to_pylist()):
                hit[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
            own = [x.union(before) for x, before in zip(own, items_before.to_pylist())]
        total = np.append(0, np.cumsum(hit))
        return [
            pa.array(np.diff(bounds), pa.int64()),
            pa.array(np.diff(total[bounds]), pa.int64()),
            pa.array([np.packbits(hit[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
            pa.array([sorted(x) for x in own], pa.list_(pa.string())),
        ]


def find_benchmark(documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                   pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` and ``item_ids`` (of items with a window in the text).

    ``benchmark`` has ``item_id`` and ``text``. Null texts have no words. Items that repeat
    count once, and an item without an id has the id ``''``. The benchmark is sent to the
    tasks in parts of about ``pass_bytes``; each part after the first reads the documents
    again from a work table that also holds what was found so far.
    """
    spark = documents.sparkSession
    keep = [c for c in (documents.columns if keep is None else keep) if c.lower() not in ("n_words", "n_hit", "item_ids")]
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "text")
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        index = spark.sparkContext.broadcast(
            WindowIndex.build(own["item_id"].to_pylist(), pa.array(own["text"].to_pylist(), pa.string()))
        )
        last = part == parts - 1
        rows = add_columns(
            rows, lambda *columns, index=index: index.value.find(*columns), HITS,
            ["row"] if last else ["row", "text"], using=("hit_words", "item_ids") if part else (),
        )
        if not last:
            path = work_dir(spark, "decontamination")
            rows.write.parquet(path)
            rows = spark.read.parquet(path)
    return rows.select("row.*", "n_words", "n_hit", "item_ids")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats benchmark items: hit words and the items found in it.

    ``items_sha256`` is the digest of the found item ids, sorted as strings and joined by
    commas.
    """
    found = find_benchmark(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
