"""Phrases whose words stand together more often than chance would have it.

Counts come from dynamic itemset counting. The texts lie in shards that are scanned in
turn, round after round, and phrases of all lengths are counted side by side: words from
the first scan on, a longer phrase from the scan after both its parts (all but its last
word, all but its first) have reached the threshold. Each phrase is counted for one full
cycle of shards, wherever that begins, so its count is that of the whole corpus.

Tasks learn which phrases have reached the threshold from a table of fixed size. It holds
a number for each of ``CELLS`` hash values: the scan from which phrases with that hash may
be extended. Where hashes meet, a phrase is counted that need not have been; none is lost.

Phrases are counted as 64-bit hashes, as most of them turn out to be rare. The frequent ones are
spelled out last: first those that a small part of the texts holds, then from more texts those
still missing. So a phrase is spelled out a few times, however many tasks come across it.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.texts import add_columns, hash_words, letter_codes, mix, text_bytes, text_slices
from sessionflow.sources.tables import read_table, work_dir

LEAST_COUNT = 100
MOST_WORDS = 5
MOST_PHRASES = 2000
#: More shards let longer phrases begin sooner, but carry unfinished counts through more scans.
SHARDS = 2
CELL_BITS = 25
CELLS = 1 << CELL_BITS
NEVER = 255

#: All bytes but the space and the line feed, which stand between words of prepared texts.
WORDS = letter_codes([b for b in range(256) if b not in (10, 32)])
COUNTS = "phrase long, since int, size int, n long"
NAMES = "phrase long, lang string, name string"
#: Cells of a task's table of phrases that it has spelled out.
NAMED_BITS = 22
#: Of 64 texts, those read by the end of each turn of spelling out phrases.
TURNS = (1, 8, 64)
MISSING, NAMED = 0, 1


def _plain_bytes() -> np.ndarray:
    """What each byte of a text becomes: A-Z their small letters, tabs spaces, and marks that end a piece line feeds."""
    plain = np.arange(256, dtype=np.uint8)
    plain[65:91] += 32
    plain[9], plain[[*b".,;:!?", *range(10, 14)]] = 32, 10
    return plain


PLAIN = _plain_bytes()


def prepare_slice(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The texts with one space between words and a line feed after the last word of each piece; their numbers of words."""
    texts = pc.binary_join_element_wise(texts.fill_null("").cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    data, bounds = text_bytes(texts)
    data = PLAIN[data]
    is_word = (data != 10) & (data != 32)
    ends = np.flatnonzero(is_word[:-1] & ~is_word[1:]) + 1
    marks = np.flatnonzero(data == 10)
    # A word ends its piece if a mark comes before the next word.
    nexts = np.append(np.flatnonzero(~is_word[:-1] & is_word[1:]) + 1, len(data))
    nexts = nexts[nexts > ends[0]] if len(ends) else nexts[:0]
    data[ends] = np.where(np.searchsorted(marks, nexts) > np.searchsorted(marks, ends), 10, 32)
    is_word[ends] = True
    offsets = np.append(0, np.cumsum(is_word))[bounds]
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[is_word]))
    return plain.cast(pa.string()), pa.array(np.diff(np.searchsorted(ends, bounds)))


def prepare_texts(documents: DataFrame) -> DataFrame:
    """``lang`` (null: ``und``), ``seed`` (its hash), ``plain`` text and number of ``words`` of each document.

    Pieces end at the marks ``.,;:!?``, at line breaks and with the text.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    rows = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text")
    return add_columns(rows, prepare_slice, "plain string, words long", keep=["lang", "seed"]).filter("words > 0")


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` from ``starts`` to ``ends`` as strings."""
    offsets = np.append(0, np.cumsum(ends - starts))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places])).cast(pa.string())


def _cells(phrases: np.ndarray) -> np.ndarray:
    return phrases >> np.uint64(64 - CELL_BITS)


def find_phrases(seeds: pa.Array, texts: pa.Array, ready: np.ndarray, most_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size the hash of the phrase at every word of some prepared texts, and the scan it counts from.

    Phrases of different languages differ. Those that would cross the end of a piece never count.
    """
    data, _ = text_bytes(texts)
    ends_piece = data[(data == 10) | (data == 32)] == 10
    words, bounds = hash_words(texts, WORDS)
    words = mix(words ^ np.repeat(seeds.to_numpy().view(np.uint64), np.diff(bounds)))
    phrases, since = words, np.zeros(len(words), np.uint8)
    yield 1, phrases, since
    for size in range(2, most_words + 1):
        extends = np.maximum(since, ready[_cells(phrases)])
        since = np.where(ends_piece[: len(extends) - 1], NEVER, np.maximum(extends[:-1], extends[1:]))
        phrases = mix(phrases[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size - 1 :])
        yield size, phrases, since


def count_slice(seeds: pa.Array, texts: pa.Array, ready: np.ndarray, scan: int, shards: int, most_words: int) -> Iterator[pa.RecordBatch]:
    """The phrases of some prepared texts that are due in this scan, with their counts (``COUNTS``)."""
    for size, phrases, since in find_phrases(seeds, texts, ready, most_words):
        due = np.flatnonzero((since <= scan) & (scan < since.astype(np.int64) + shards))
        found, first, counts = np.unique(phrases[due], return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([
            pa.array(found.view(np.int64)), pa.array(since[due[first]].astype(np.int32)), pa.array(np.full(len(found), size, np.int32)), pa.array(counts),
        ], names=["phrase", "since", "size", "n"])


def name_phrases(slices: Iterable[pa.RecordBatch], frequent: np.ndarray, most_words: int) -> Iterator[pa.RecordBatch]:
    """The phrases of prepared texts (``lang, seed, plain``) that may be frequent and ``MISSING``, spelled out (``NAMES``).

    ``frequent`` says of each cell whether its frequent phrases are ``MISSING`` or ``NAMED``, or that it has none (``NEVER``). A table of fixed size holds the last phrase of each cell. Those that share a cell may come again.
    """
    named = np.zeros(1 << NAMED_BITS, np.uint64)
    named[0] = ~named[0]  # The first cell's phrases begin with zeros; as yet it has none of them.
    for langs, seeds, texts in (part.columns for part in slices):
        data, bounds = text_bytes(texts)
        ends = np.flatnonzero((data == 10) | (data == 32))
        starts = np.append(0, ends[:-1] + 1)
        for size, phrases, since in find_phrases(seeds, texts, frequent, most_words):
            due = np.flatnonzero((since != NEVER) & (frequent[_cells(phrases)] == MISSING))
            due = due[named[phrases[due] >> np.uint64(64 - NAMED_BITS)] != phrases[due]]
            found, first = np.unique(phrases[due], return_index=True)
            named[found >> np.uint64(64 - NAMED_BITS)] = found
            first = due[first]
            yield pa.RecordBatch.from_arrays([
                pa.array(found.view(np.int64)), langs.take(pa.array(np.searchsorted(bounds, starts[first], side="right") - 1)),
                _strings(data, starts[first], ends[first + size - 1]),
            ], names=["phrase", "lang", "name"])


def _marked(phrases: DataFrame) -> np.ndarray:
    """The cells of these phrases, in order. Whatever their number, a bitmap of all cells is the most that is sent."""
    at = F.shiftrightunsigned("phrase", 64 - CELL_BITS) + 1  # these bitmaps count from 1
    bitmaps = phrases.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    marked = np.zeros(CELLS, bool)
    for row in bitmaps.collect():
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        marked[(row.bucket - 1) * len(bits) :][: len(bits)] = bits
    return np.flatnonzero(marked)


def _scan(texts: DataFrame, table: np.ndarray, read: Callable[..., Iterator[pa.RecordBatch]], schema: str) -> tuple[DataFrame, Broadcast]:
    """What ``read`` makes of each task's slices of the texts and ``table``, which is shipped compressed."""
    shipped = texts.sparkSession.sparkContext.broadcast(zlib.compress(table.tobytes(), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(zlib.decompress(shipped.value), np.uint8)
        yield from read((part for batch in batches for part in text_slices(batch)), known)

    return texts.mapInArrow(run, schema), shipped


def store_texts(texts: DataFrame, folder: str, shards: int) -> DataFrame:
    """``texts`` as a table in ``folder``, dealt to shards and, at random, to the ``turn`` in which they are read for names."""
    row = F.monotonically_increasing_id()
    place = F.pmod(F.xxhash64(row), F.lit(TURNS[-1]))
    dealt = texts.withColumns({"shard": row % shards, "place": place})
    turn = sum((F.col("place") >= end).cast("int") for end in TURNS[:-1])
    dealt.withColumn("turn", turn).drop("place").write.partitionBy("shard").parquet(folder)
    return texts.sparkSession.read.schema("lang string, seed long, plain string, words long, turn int, shard int").parquet(folder)


def spell_out(texts: DataFrame, counts: DataFrame, folder: str, most_words: int) -> DataFrame:
    """``lang, phrase, n`` of the frequent phrases whose hashes (``phrase``) and ``n`` are ``counts``, kept in ``folder``.

    Each turn reads other texts (``store_texts``), and only for phrases that those before did not hold.
    """
    spark, missing = texts.sparkSession, counts
    frequent = np.full(CELLS, NEVER, np.uint8)
    for turn in range(len(TURNS)):
        cells = _marked(missing)
        if turn and not len(cells):
            break
        frequent[frequent == MISSING] = NAMED
        frequent[cells] = MISSING
        part = texts.filter(F.col("turn") == turn).select("lang", "seed", "plain")
        names, shipped = _scan(part, frequent, functools.partial(name_phrases, most_words=most_words), NAMES)
        names.dropDuplicates(["phrase"]).join(missing, "phrase").write.parquet(f"{folder}/turn={turn}")
        shipped.destroy()
        missing = counts.join(spark.read.parquet(folder), "phrase", "left_anti")
    return spark.read.parquet(folder).select("lang", F.col("name").alias("phrase"), "n")


def count_phrases(texts: DataFrame, folder: str, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS, shards: int = SHARDS) -> DataFrame:
    """``lang, phrase, n`` of every phrase of up to ``most_words`` words that occurs ``least_count`` times in its language.

    ``texts`` come from ``store_texts``. The counts of each scan are a table in ``folder``.
    """
    spark = texts.sparkSession
    ready, scan, last = np.full(CELLS, NEVER, np.uint8), 0, 0
    while scan < last + shards:
        shard = texts.filter(F.col("shard") == scan % shards).select("seed", "plain")
        count = lambda slices, known, scan=scan: (
            counts for part in slices for counts in count_slice(*part.columns, known, scan, shards, most_words)
        )
        counts, shipped = _scan(shard, ready, count, COUNTS)
        if scan:
            unfinished = spark.read.parquet(f"{folder}/hashes/scan={scan - 1}").filter(F.col("since") + shards > scan)
            counts = counts.unionByName(unfinished)
        counts = counts.groupBy("phrase").agg(F.max("since").alias("since"), F.max("size").alias("size"), F.sum("n").alias("n"))
        counts.filter((F.col("since") + shards - 1 > scan) | (F.col("n") >= least_count)).write.parquet(f"{folder}/hashes/scan={scan}")
        shipped.destroy()
        extended = spark.read.parquet(f"{folder}/hashes/scan={scan}").filter((F.col("n") >= least_count) & (F.col("size") < most_words))
        new = _marked(extended)
        new = new[ready[new] == NEVER]
        scan += 1
        if len(new):
            ready[new], last = scan, scan
    complete = spark.read.parquet(f"{folder}/hashes").filter((F.col("since") + shards - 1 == F.col("scan")) & (F.col("n") >= least_count))
    complete.select("phrase", "n").write.parquet(f"{folder}/frequent")
    return spell_out(texts, spark.read.parquet(f"{folder}/frequent"), f"{folder}/phrases", most_words)


def without_parts(phrases: DataFrame) -> DataFrame:
    """``phrases`` but for those that only occur inside a longer one: a phrase one word longer is as frequent.

    (A phrase inside one that is longer still is then as frequent as all between the two.)
    """
    longer = phrases.withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 2)
    parts = F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))
    inside = longer.select("lang", F.explode(F.transform(parts, lambda words: F.array_join(words, " "))).alias("phrase"), "n")
    return phrases.join(inside, ["lang", "phrase", "n"], "left_anti")


def collocations(documents: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS, most_phrases: int = MOST_PHRASES,
                 shards: int = SHARDS) -> DataFrame:
    """The ``most_phrases`` strongest phrases of each language (``lang``, null: ``und``), ranked.

    A phrase of two words or more that occurs ``least_count`` times is cut into two parts. Its
    ``score`` is 1000 times as often as it occurs (``a``) for each time chance would put its
    parts (``l`` and ``r`` times) together among ``n`` words, rounded down; of all cuts the one
    with the lowest score counts, then the first. Phrases that only occur inside a longer one
    are left out. Null and empty texts have no words; other columns play no part.
    """
    folder = work_dir(documents.sparkSession, "phrases")
    texts = store_texts(prepare_texts(documents), f"{folder}/texts", shards)
    totals = texts.groupBy("lang").agg(F.sum("words").alias("total"))
    counts = count_phrases(texts, f"{folder}/counts", least_count, most_words, shards)
    whole = without_parts(counts.filter(F.contains("phrase", F.lit(" "))))
    cuts = whole.select("lang", "phrase", F.col("n").alias("a"), F.size(F.split("phrase", " ")).alias("words"))
    cuts = cuts.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", "a", "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - words)").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: f"cast({c} as decimal(15, 0))" for c in ("a", "l", "r", "total")}
    score = F.expr(f"(1000 * {exact['a']} * {exact['total']}) div ({exact['l']} * {exact['r']})")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    rank = F.row_number().over(strongest).cast("long")
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= most_phrases).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
