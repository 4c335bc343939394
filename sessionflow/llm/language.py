"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three characters, within
words and their edges) by rank. A document gets the language whose profile is nearest to
the document's own list: the out-of-place distance sums how far each n-gram's rank is
from its rank in the profile. N-grams are kept as 16-bit hashes, so counts have a fixed
size whatever the corpus holds.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.texts import add_columns, text_slices
from sessionflow.sources.tables import read_table

GRAM_HASHES = 1 << 16
PROFILE_SIZE = 300
UNDETERMINED = "und"


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def count_grams(text: str | None) -> np.ndarray:
    """How often each n-gram hash occurs in the text's words."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32)
    letter = _is_letter()[points]
    a = np.where(letter, points, np.uint32(32))
    one = a[letter] * np.uint32(0x9E3779B1)
    two = (a[:-1] * np.uint32(0x85EBCA6B) + a[1:])[letter[:-1] | letter[1:]] * np.uint32(0x9E3779B1)
    three = (a[:-2] * np.uint32(0xC2B2AE35) + a[1:-1] * np.uint32(0x27D4EB2F) + a[2:])[letter[1:-1]]
    grams = np.concatenate([one, two, three * np.uint32(0x9E3779B1)])
    return np.bincount(grams >> np.uint32(16), minlength=GRAM_HASHES)


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """Each language's most frequent n-gram hashes, most frequent first.

    All labelled rows count; rows without text or language are left out. A task sums its
    rows before the shuffle, and only the profiles reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch):
                for language, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    totals[language] = totals.get(language, 0) + count_grams(value)
        for language, total in totals.items():
            grams = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(total[grams])],
                names=["lang", "gram", "n"],
            )

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for row in ranked.filter(F.col("rank") <= PROFILE_SIZE).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(documents: DataFrame, profiles: dict[str, list[int]], keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (1: the profile's own order, 0: nothing shared) and ``has_letters``.

    Null texts and texts without letters, and all texts when there are no profiles, are
    ``und`` with score 0; ``has_letters`` tells them apart. Equal distances go to the alphabetically first language.
    """
    names = sorted(profiles)

    def compute(texts: pa.Array) -> list[pa.Array]:
        places = np.full((len(names), GRAM_HASHES), PROFILE_SIZE)
        for row, name in zip(places, names):
            row[profiles[name]] = np.arange(len(profiles[name]))
        found, scores, letters = [], [], []
        for text in texts.to_pylist():
            counts = count_grams(text)
            grams = np.flatnonzero(counts)
            grams = grams[np.argsort(-counts[grams], kind="stable")][:PROFILE_SIZE]
            letters.append(len(grams) > 0)
            if not len(grams) or not names:
                found.append(UNDETERMINED)
                scores.append(0.0)
                continue
            there = places[:, grams]
            away = np.where(there < PROFILE_SIZE, np.abs(there - np.arange(len(grams))), PROFILE_SIZE).sum(axis=1)
            best = int(np.argmin(away))
            found.append(names[best])
            scores.append(1 - float(away[best]) / (PROFILE_SIZE * len(grams)))
        return [pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(letters, pa.bool_())]

    return add_columns(documents, compute, "lang_pred string, score double, has_letters boolean", keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents, chosen by a checksum of their id, is held out of learning,
    so that its predictions can be compared with ``lang``.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(documents.filter(~held_out))
    found = identify(documents.select("doc_id", held_out.alias("held_out"), "text"), profiles, ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")
