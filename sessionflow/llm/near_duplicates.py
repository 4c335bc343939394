"""Near duplicates: an exact Jaccard join of the texts' sets of word n-grams.

Two texts link when their sets of five-word runs share at least 80 % of their union. Such
sets have a run in common among the first few of each, if all sets are put in one order;
with the rarest runs first, few other texts share them. Small sets meet in pairs of their
first runs, which are more selective; larger sets, for which pairs would be too many, meet
in the list of texts of each single run. The size from which lists are cheaper follows
from how many runs occur in several texts.

Within a list not all pairs are compared. A list's leader is the set with the smallest part
of runs that are its own: of many edited copies, the one with the fewest edits, which the
others resemble most. Each set is first compared with the leader that shares most lists
with it. Only sets of one list that this leaves in different components are then compared
with each other, so groups of thousands of copies cost what their members cost. Of these
pairs most are ruled out by a bitmap of each set, and the texts of the rest are compared.
Texts with the same set count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.components import components
from sessionflow.llm.texts import SPACED, add_columns, hash_words, mix, text_slices, word_grams
from sessionflow.sources.tables import read_table, work_dir

RUN_WORDS = 5
#: Runs counted at a time when looking for frequent ones, the least count that sets a run back, and how many are set back.
COUNTED_RUNS = 4_000_000
LEAST_COUNT = 8
FREQUENT_RUNS = 500_000
#: Sets on each side of a block of comparisons.
BLOCK_SETS = 64
#: Runs of the pairs that one call compares.
COMPARED_RUNS = 200_000
#: 64-bit words of a set's bitmap.
BITMAP_WORDS = 32
#: Sets whose postings a task doesn't repeat.
REMEMBERED_SETS = 1_000_000


def least_overlap(size):
    """Runs that a set of this size shares with any set it links to, at least."""
    return (4 * size + 4) // 5


def run_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs; a shorter text is one run, an empty one has none."""
    words, bounds = hash_words(texts, SPACED)
    runs = word_grams(words, RUN_WORDS)
    places = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
    for a, b in places:
        runs[a : max(a, b - RUN_WORDS + 1)].sort()
    new, sets = np.append(True, runs[1:] != runs[:-1]), []
    for a, b in places:
        if b - a >= RUN_WORDS:
            new[a] = True
            sets.append(runs[a : b - RUN_WORDS + 1][new[a : b - RUN_WORDS + 1]])
        else:
            sets.append(word_grams(words[a:b], b - a) if a < b else runs[:0])
    return sets


def frequent_runs(documents: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Hashes and counts of the most frequent runs, and the share of all runs that repeat.

    Each task counts the runs of some thousand texts at a time and passes on those it saw
    twice. The counts only order the runs: any order gives the same links.
    """

    def tally(sets: list[np.ndarray]) -> pa.RecordBatch:
        runs, counts = np.unique(np.concatenate(sets), return_counts=True)
        again = counts > 1
        runs, counts = np.append(runs[again].view(np.int64), 0), np.append(counts[again], counts.sum())
        total = np.arange(len(runs)) == len(runs) - 1
        return pa.RecordBatch.from_arrays([pa.array(runs, mask=total), pa.array(counts)], names=["run", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in batches:
            for part in text_slices(batch):
                new = run_sets(part.column(0))
                sets, size = sets + new, size + sum(map(len, new))
                if size > COUNTED_RUNS:
                    yield tally(sets)
                    sets, size = [], 0
        if sets:
            yield tally(sets)

    path = work_dir(documents.sparkSession, "frequent-runs")
    counts = documents.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    counts.filter(F.col("run").isNull() | (F.col("n") >= LEAST_COUNT)).write.parquet(path)
    counts = documents.sparkSession.read.parquet(path)
    repeats = counts.agg(F.sum(F.when(F.col("run").isNotNull(), F.col("n"))), F.sum(F.when(F.col("run").isNull(), F.col("n")))).first()
    top = counts.filter("run is not null").orderBy(F.desc("n"), "run").limit(FREQUENT_RUNS).toArrow()
    runs, n = top["run"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(runs)
    return runs[order], n[order], (repeats[0] or 0) / max(repeats[1] or 0, 1)


def largest_small_set(repeating: float) -> int:
    """The largest size for which pairs of first runs cost no more than the runs' lists.

    A set that has to share ``o`` of ``n`` runs meets others in its first ``p = n - o + 1``
    runs, or in the ``p (p + 1) / 2`` pairs of its first ``p + 1``. A pair costs a row. A
    run costs a row and, if it repeats, a comparison.
    """
    size = 1
    while (size + 1 - least_overlap(size + 1) + 2) / 2 <= 1 + repeating:
        size += 1
    return size


def meeting_places(runs: np.ndarray, small: int) -> np.ndarray:
    """Where a set, given rarest run first, meets all sets it may link to."""
    size = len(runs)
    if size < 2:
        return runs[:0]
    first, places = size - least_overlap(size) + 1, []
    if size <= small:
        a, b = np.triu_indices(first + 1, 1)
        places.append(mix(runs[a] * np.uint64(0x9E3779B97F4A7C15) + runs[b]))
    if size >= least_overlap(small + 1):
        places.append(runs[:first])
    return np.concatenate(places)


def bitmap(runs: np.ndarray, size: int) -> np.ndarray:
    """A bit for each run, at its hash modulo ``size``, packed to bytes."""
    there = np.zeros(size, bool)
    there[(runs % np.uint64(size)).astype(np.int64)] = True
    return np.packbits(there)


def link(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> bool:
    """Whether two sets link, each given with a bitmap; the bitmaps alone rule out most that don't."""
    runs, others = len(a[0]), len(b[0])
    if len(a[1]) == len(b[1]) and 9 * int(np.bitwise_count(a[1] & ~b[1]).sum()) > 5 * runs - 4 * others:
        return False
    shared = len(np.intersect1d(a[0], b[0], assume_unique=True))
    return 100 * shared >= 80 * (runs + others - shared)


def _summaries(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, set_key, own_part, bits, places`` of every document, as a written table.

    ``bits`` has a bit set for each run, by hash. ``own_part`` is the part of runs that aren't frequent, in thousandths. ``places`` is
    null where the task has seen the same set before.
    """
    spark = documents.sparkSession
    runs, counts, repeating = frequent_runs(documents)
    frequent, small = spark.sparkContext.broadcast((runs, counts)), largest_small_set(repeating)
    seen: set[int] = set()

    def summarise(texts: pa.Array) -> list[pa.Array]:
        known, n = frequent.value
        sizes, keys, parts, bits, places = [], [], [], [], []
        sets = run_sets(texts)
        every = np.concatenate(sets)
        at = np.minimum(np.searchsorted(known, every), max(len(known) - 1, 0))
        rank = np.where(known[at] == every, n[at], 0) if len(known) else np.zeros(len(every), np.int64)
        ranks = np.split(rank, np.cumsum([len(x) for x in sets])[:-1])
        for own, rank in zip(sets, ranks):
            key = int(mix(own).sum(dtype=np.uint64).view(np.int64)) if len(own) else None
            sizes.append(len(own))
            keys.append(key)
            parts.append(int(1000 * np.mean(rank == 0)) if len(own) else None)
            bits.append(bitmap(own, 64 * BITMAP_WORDS).view(np.int64))
            if key in seen:
                places.append(None)
                continue
            if len(seen) >= REMEMBERED_SETS:
                seen.clear()
            seen.add(key)
            places.append(meeting_places(own[np.argsort(rank, kind="stable")], small).view(np.int64))
        longs = pa.list_(pa.int64())
        return [
            pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(parts, pa.int32()), pa.array(bits, longs), pa.array(places, longs)
        ]

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    path = work_dir(spark, "run-sets")
    added = "n_shingles long, set_key long, own_part int, bits array<long>, places array<long>"
    add_columns(rows, summarise, added, ["doc_id", "text_hash"]).write.parquet(path)
    return spark.read.parquet(path)


def _shared_places(summaries: DataFrame) -> DataFrame:
    """``place, set_key, leader, n`` of the places where different sets meet, as a written table.

    Places where the same sets meet are one, and ``n`` is how many they are. Several tasks
    may have seen a set; it counts once, or places whose sets all came twice would be one.
    """
    there = Window.partitionBy("place")
    # Most places have one set. Dealt by place first, so that finding the others needs no second exchange.
    rows = summaries.select("set_key", F.explode("places").alias("place")).filter("place is not null").repartition("place")
    met = rows.groupBy("place").agg(F.min("set_key").alias("least"), F.max("set_key").alias("most")).filter("least != most")
    rows = rows.join(met.select("place").hint("shuffle_hash"), "place", "left_semi").distinct()
    rows = rows.join(summaries.groupBy("set_key").agg(F.min("own_part").alias("own_part")), "set_key")
    leader = F.min(F.struct("own_part", "set_key")).over(there)["set_key"]
    members = F.bit_xor(F.xxhash64("set_key")).over(there)
    rows = rows.select("set_key", leader.alias("leader"), members.alias("place"))
    path = work_dir(summaries.sparkSession, "shared-places")
    rows.groupBy("place", "set_key", "leader").agg(F.count("*").alias("n")).write.parquet(path)
    return summaries.sparkSession.read.parquet(path)


def _can_link(a: str, b: str) -> Column:
    """Whether sets can link by the columns ``<name>_size`` and ``<name>_bits`` of both.

    Linked sets share at least 4/9 of the sum of their sizes. A bit that only one set has
    stands for a run at least that the other lacks. Unlike sets mostly differ enough in
    the first quarter of their bits, so the others are seldom looked at.
    """

    def lacks(x: Column, y: Column) -> Column:
        return F.bit_count(x.bitwiseAND(F.bitwise_not(y)))

    def lacks_few(a: str, b: str) -> Column:
        x, y, most = F.col(f"{a}_bits"), F.col(f"{b}_bits"), 5 * F.col(f"{a}_size") - 4 * F.col(f"{b}_size")
        first = [lacks(x[i], y[i]) for i in range(BITMAP_WORDS // 4)]
        every = F.aggregate(F.zip_with(x, y, lacks), F.lit(0), lambda total, n: total + n)
        return (9 * sum(first[1:], first[0]) <= most) & (9 * every <= most)

    return lacks_few(a, b) & lacks_few(b, a)


def _sets(summaries: DataFrame, name: str) -> DataFrame:
    """Each set once: its key as ``name``, its size and bitmap."""
    sets = summaries.filter("places is not null").groupBy("set_key")
    return sets.agg(F.first("n_shingles").alias(f"{name}_size"), F.first("bits").alias(f"{name}_bits")).withColumnRenamed("set_key", name)


def _linked(pairs: DataFrame, documents: DataFrame, summaries: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` of set keys whose sets link, as a written table.

    The pairs of one ``block`` are compared together, and each text goes there once. Small
    blocks share a task's call, up to about ``COMPARED_RUNS`` of the pairs' ``runs``.
    """

    def compare(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        sets = {}
        for batch in texts.to_batches():
            for part in text_slices(batch.select(["set_key", "text"])):
                for key, runs in zip(part["set_key"].to_pylist(), run_sets(part["text"])):
                    sets[key] = runs, bitmap(runs, 64 << len(runs).bit_length())
        pairs = pairs.select(["a", "b"])
        return pairs.filter(pa.array([link(sets[a], sets[b]) for a, b in zip(*(x.to_pylist() for x in pairs.columns))], pa.bool_()))

    spark = documents.sparkSession
    path = work_dir(spark, "near-links")
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    calls = 1 + (pairs.agg(F.sum("runs")).first()[0] or 0) // COMPARED_RUNS
    pairs = pairs.withColumn("block", F.pmod("block", F.lit(calls)))
    source = summaries.groupBy("set_key").agg(F.min("text_hash").alias("text_hash"))
    wanted = pairs.select(F.col("block").alias("there"), F.explode(F.array("a", "b")).alias("set_key")).distinct().join(source, "set_key")
    texts = documents.groupBy(F.xxhash64("text").alias("text_hash")).agg(F.any_value("text").alias("text"))
    sides = texts.join(wanted, "text_hash").select("there", "set_key", "text")
    links = sides.groupBy("there").cogroup(pairs.groupBy("block")).applyInArrow(compare, "a long, b long")
    links.write.parquet(f"{path}/links")
    return spark.read.parquet(f"{path}/links")


def _led(shared: DataFrame, summaries: DataFrame) -> DataFrame:
    """Pairs of each set and the leader that shares most places with it, each a block."""
    led = shared.filter("set_key != leader").groupBy("set_key", "leader").agg(F.sum("n").alias("n"))
    led = led.groupBy("set_key").agg(F.max_by("leader", F.struct("n", "leader")).alias("leader"))
    pairs = led.select(F.least("set_key", "leader").alias("a"), F.greatest("set_key", "leader").alias("b")).distinct()
    return pairs.join(_sets(summaries, "a"), "a").join(_sets(summaries, "b"), "b").filter(_can_link("a", "b")).select(
        "a", "b", (F.col("a_size") + F.col("b_size")).alias("runs"), F.xxhash64("a", "b").alias("block")
    )


def _apart(shared: DataFrame, summaries: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of sets that meet, can link and lie in different groups.

    In every place the sets outside its largest group are paired with the others, so a
    large group is never paired with itself. A pair belongs to the largest place where it
    meets, which is cut into blocks of about ``BLOCK_SETS`` sets by as many others.
    """
    rows = shared.select("place", F.col("set_key").alias("a")).distinct()
    rows = rows.join(groups.select(F.col("node").alias("a"), F.col("component").alias("a_group")), "a", "left")
    rows = rows.withColumn("a_group", F.coalesce("a_group", "a"))
    mixed = rows.groupBy("place", "a_group").agg(F.count("*").alias("n")).groupBy("place").agg(
        F.max_by("a_group", F.struct("n", "a_group")).alias("main"), F.sum("n").alias("members"), F.count("*").alias("groups")
    ).filter("groups > 1").drop("groups")
    rows = rows.join(mixed, "place").join(_sets(summaries, "a"), "a")
    others = rows.filter("a_group != main").select(
        F.col("place").alias("there"), *[F.col(f"a{x}").alias(f"b{x}") for x in ("", "_group", "_size", "_bits")]
    )
    pairs = rows.join(others, (F.col("place") == F.col("there")) & (F.col("a_group") != F.col("b_group")) & _can_link("a", "b"))
    pairs = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.max(F.struct("members", "place")).alias("at"), F.first(F.col("a_size") + F.col("b_size")).alias("runs")
    )
    part = lambda key: F.pmod(F.xxhash64(key), F.ceil(F.col("at.members") / BLOCK_SETS))
    return pairs.select("a", "b", "runs", F.xxhash64("at.place", part("a"), part("b")).alias("block"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, first`` of every row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included. Texts without words, and null texts, have no set and link with nothing.
    ``first`` marks the row with this id (of several the one with the least ``text_hash``,
    Spark's ``xxhash64`` of the text), and rows without links.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summaries = _summaries(documents)
    shared = _shared_places(summaries)
    links = _linked(_led(shared, summaries), documents, summaries)
    links = links.unionByName(_linked(_apart(shared, summaries, components(links)), documents, summaries))
    groups = components(links)
    rows = summaries.drop("places").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    rows = rows.withColumn("component", F.coalesce("component", "set_key"))
    # Rows without an id come last.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = rows.filter("component is not null").groupBy("component").agg(F.min(order).alias("least"))
    linked = rows.join(first, "component").select(
        "doc_id", "text_hash", "n_shingles", F.col("least.doc_id").alias("component_id"), (order == F.col("least")).alias("first")
    )
    alone = rows.filter("component is null").select(
        "doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("first")
    )
    return linked.unionByName(alone)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its set of five-word runs and its group of near duplicates."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")
