"""Texts of a DataFrame as arrays inside Spark tasks: slices, words and word n-grams.

Tasks read texts as UTF-8 buffers and work on a bounded slice of them at a time. Words
and n-grams are 64-bit hashes; equal words have equal hashes everywhere.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
#: Bytes whose words are hashed together, and the number whose powers tell a word's letters apart by place.
HASHED_BYTES = 1 << 16
BASE = 0xD6E8FEB86659FD93


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: empty) one after another, and where each begins and ends."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose last column holds about ``SLICE_BYTES`` (one row at least)."""
    ends = text_bytes(batch.column(batch.num_columns - 1))[1]
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(ends, ends[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def add_columns(documents: DataFrame, compute: Callable[..., Sequence[pa.Array]], added: str,
                keep: Sequence[str] | None = None, text: str = "text", using: Sequence[str] = ()) -> DataFrame:
    """``documents`` with the columns ``added`` (DDL), computed from slices of their texts.

    ``compute`` gets the texts, then the columns named in ``using``. ``keep`` names the
    columns to carry along, all by default. A carried column with the name of an added one
    is replaced by it.
    """
    new = StructType.fromDDL(added)
    keep = [c for c in (documents.columns if keep is None else keep) if c.lower() not in {name.lower() for name in new.names}]
    rows = documents.select(*[F.col(f"`{c}`") for c in [*keep, *using, text]])
    schema = StructType([*rows.schema.fields[: len(keep)], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                kept, used = part.columns[: len(keep)], part.columns[len(keep) :]
                yield pa.RecordBatch.from_arrays([*kept, *compute(used[-1], *used[:-1])], names=schema.names)

    return rows.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_codes(letters: Sequence[int]) -> np.ndarray:
    """A 64-bit code for each byte that belongs to words, 0 for the others; A-Z count as a-z."""
    codes = np.zeros(256, np.uint64)
    codes[list(letters)] = mix(np.array(list(letters), np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    codes[65:91] = codes[97:123]
    return codes


#: Words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = letter_codes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
#: Words of everything but ASCII white space.
SPACED = letter_codes([b for b in range(256) if b != 32 and not 9 <= b <= 13])


@functools.lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``BASE`` and of its inverse, modulo 2 ** 64."""
    powers = np.full((2, size), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    powers[:, 0] = 1
    return tuple(np.cumprod(powers, axis=1))


def hash_words(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, text after text, and the bounds of each text's words.

    A word's hash is the sum of its letters' codes, each times a power of ``BASE``: the
    difference of two running sums. These are taken over few texts at a time, as the
    numbers then stay in the processor's cache.
    """
    data, ends = text_bytes(texts)
    hashes, bounds = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    start = found = 0
    while start < len(texts):
        end = max(int(np.searchsorted(ends, ends[start] + HASHED_BYTES, side="right")) - 1, start + 1)
        code, part = codes[data[ends[start] : ends[end]]], ends[start : end + 1] - ends[start]
        inside = code != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        # A word also begins and ends with its text.
        begins, stops = part[:-1][part[:-1] < part[1:]], part[1:][part[:-1] < part[1:]] - 1
        first[begins], last[stops] = inside[begins], inside[stops]
        starts = np.flatnonzero(first)
        up, down = _powers(HASHED_BYTES) if len(code) <= HASHED_BYTES else _powers.__wrapped__(len(code))
        sums = np.append(np.uint64(0), np.cumsum(code * up[: len(code)]))
        hashes.append(mix((sums[1:][last] - sums[starts]) * down[starts]))
        bounds.append(np.searchsorted(starts, part[1:]) + found)
        start, found = end, found + len(starts)
    return np.concatenate(hashes), np.concatenate(bounds)


def word_grams(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, by its first word."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return mix(total)


def gram_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Where runs of ``size`` words lie within one text, for texts with these word bounds."""
    inside = np.zeros(bounds[-1] + 1, np.int64)
    full = np.diff(bounds) >= size
    np.add.at(inside, bounds[:-1][full], 1)
    np.add.at(inside, bounds[1:][full] - size + 1, -1)
    return np.flatnonzero(np.cumsum(inside[:-1]))
