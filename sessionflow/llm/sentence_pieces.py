"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

A BPE segmentation is the one path through a text on which every token *follows* the one
before: merging the two tokens' characters alone gives the same two tokens. As a max-plus
problem, a step has weight 0 if the token follows and minus infinity if not, and the path
of weight 0 is sought. No vocabulary piece has a space after another character, so at the
start of each word any token follows; between such places, words are encoded once and
remembered.

A giant document is split into chunks, by tasks of their own. Where a chunk can't end
before a word, the state there is the token that covers the last character. A chunk's
transfer matrix tells which states at its end can be reached from which at its start.
Matrices are multiplied along the document, which leaves one state at every cut, and each
chunk is then traced back between its two states without the others.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sessionflow.llm.texts import text_slices
from sessionflow.sources.tables import read_table, work_dir

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
SPACES = re.compile(f"{SPACE}*")
WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
CHUNK_CHARACTERS = 1 << 16
MOST_WORDS = 500_000

#: A token that covers the last character before a cut, and how many characters it reaches beyond.
State = tuple[str, int]
#: The state at a document's ends and before a word.
OPEN: State = ("", 0)


class PieceModel:
    """A SentencePiece BPE model that leaves characters as they are and sets a space before the text."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=definition)
        if self.model.normalize(" a  ﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError("the model changes characters or spaces of the text")
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.vocab_size())]
        special = lambda i: self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i) or self.model.is_unused(i)
        self.scores = {piece: self.model.get_score(i) for i, piece in pieces if not special(i)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("the model merges across the start of a word")
        self.longest = max(map(len, self.scores))
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i)
            else piece.replace(SPACE, " ").encode() for i, piece in pieces
        ]
        self.words: dict[str, bytes] = {}
        self.follows = functools.lru_cache(1_000_000)(self._follows)

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored pair of neighbours merges, the first if equal."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _follows(self, token: str, following: str) -> bool:
        return self.merge(token + following) == [token, following]

    def states(self, before: str, after: str) -> list[State]:
        """All states at a cut between these characters."""
        if not before or not after or (before[-1] != SPACE and after[0] == SPACE):
            return [OPEN]
        found = [(before[-1], 0)]
        for start in range(1, min(len(before), self.longest) + 1):
            for end in range(min(len(after), self.longest - start) + 1):
                token = before[len(before) - start :] + after[:end]
                if token in self.scores and len(token) > 1:
                    found.append((token, end))
        return found

    def reach(self, text: str, after: str, entries: list[State]) -> list[dict[str, tuple[int, set[str]]]]:
        """For every place the tokens that end there: the entries they are reached from (bits), and what precedes them.

        ``text`` is followed by ``after``; tokens begin in ``text`` and may end beyond it.
        """
        whole = text + after
        places: list[dict[str, tuple[int, set[str]]]] = [{} for _ in range(len(whole) + 1)]
        for bit, (token, end) in enumerate(entries):
            places[end][token] = places[end].get(token, (0, set()))[0] | 1 << bit, set()
        for at in range(len(text)):
            for size in range(1, min(self.longest, len(whole) - at) + 1) if places[at] else ():
                token = whole[at : at + size]
                if size > 1 and token not in self.scores:
                    continue
                for before, (bits, _) in places[at].items():
                    if not before or self.follows(before, token):
                        known, previous = places[at + size].get(token, (0, set()))
                        places[at + size][token] = known | bits, previous | {before}
        return places

    def transfer(self, before: str, text: str, after: str) -> list[tuple[State, State]]:
        """The chunk's matrix, as its pairs of start and end state with weight 0."""
        entries, exits = self.states(before, text), self.states(text, after)
        if entries == [OPEN] and exits == [OPEN]:
            return [(OPEN, OPEN)]
        if entries == [OPEN]:
            text = text[self.spaces_apart(text) :]
        places = self.reach(text, after, entries)
        pairs = []
        for state in exits:
            ends = places[len(text)] if state == OPEN else {state[0]: places[len(text) + state[1]].get(state[0], (0, set()))}
            bits = functools.reduce(int.__or__, (bits for bits, _ in ends.values()), 0)
            pairs += [(entry, state) for bit, entry in enumerate(entries) if bits >> bit & 1]
        return pairs

    def trace(self, text: str, after: str, entry: State, exit: State) -> bytes:
        """Ids of the tokens that begin in the chunk, between its start and end state."""
        if entry == OPEN and exit == OPEN:
            return self.encode_words([text])[0]
        apart = self.spaces_apart(text) if entry == OPEN else 0
        text = text[apart:]
        places = self.reach(text, after, [entry])
        at = len(text) + exit[1]
        token, tokens = exit[0] or next(iter(places[at])), []
        while at > entry[1] or (token, at) != entry:
            tokens.append(token)
            at, token = at - len(token), next(iter(places[at][token][1]))
        tokens.reverse()
        if apart and tokens[0] == SPACE:
            apart, tokens = apart + 1, tokens[1:]
        ids = self.encode_words([SPACE * apart])[0] if apart else b""
        return ids + np.array([i for token in tokens for i in self.ids(token)], "<i4").tobytes()

    @staticmethod
    def spaces_apart(text: str) -> int:
        """How many of the first spaces merge with spaces only: all but the one before the word.

        Runs of spaces all have the same score, so which of them merge first is not for
        the tokens' order to say, and the model itself encodes them.
        """
        return max(0, SPACES.match(text).end() - 1)

    def ids(self, token: str) -> list[int]:
        """A token's id, or those of its bytes if it isn't in the vocabulary."""
        if token in self.scores:
            return [self.model.piece_to_id(token)]
        return [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in token.encode()]

    def encode_words(self, texts: list[str]) -> list[bytes]:
        """Ids (32-bit) of texts that begin and end with whole words, spaces written as ``SPACE``."""
        cut = [WORD.findall(text) for text in texts]
        if len(self.words) > MOST_WORDS:
            self.words.clear()
        self.words[SPACE] = np.array(self.ids(SPACE), "<i4").tobytes()
        new = list({word for words in cut for word in words} - self.words.keys())
        # The model itself sets the first space.
        for word, ids in zip(new, self.model.encode([word[1:] for word in new], num_threads=1)):
            self.words[word] = np.array(ids, "<i4").tobytes()
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a document's ids."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:].decode(errors="replace")


@functools.lru_cache(maxsize=1)
def piece_model(definition: bytes) -> PieceModel:
    """The worker's model, which keeps its words from task to task."""
    return PieceModel(definition)


def written(text: str | None) -> str:
    """The text as the model sees it."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def chunks(text: str, size: int, context: int) -> Iterator[tuple[str, str, str]]:
    """``(before, chunk, after)`` with some characters of context.

    A chunk has whole words, or a part of one word that is longer than ``size``. The first
    part of a word has all the spaces before it.
    """
    start, inside = 0, False
    while start < len(text):
        word = WORD_START.search(text, start + 1)
        end = word.start() if word else len(text)
        spaces = 0 if inside else SPACES.match(text, start).end() - start
        if end - start > spaces + size:
            end, inside = start + spaces + size, True
        elif inside:
            inside = False
        else:
            last = len(text) if len(text) <= start + size else text.rfind(SPACE, start, start + size + 1)
            while start < last < len(text) and text[last - 1] == SPACE:
                last -= 1
            end = max(end, last)
        yield text[max(0, start - context) : start], text[start:end], text[end : end + context]
        start = end


def _arrays(encoded: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def _join_chunks(matrices: pa.Table) -> pa.Table:
    """The state at each chunk's start and end on the document's path."""
    rows = sorted(matrices.to_pylist(), key=lambda row: row["number"])
    pairs = [[((p["token"], p["reach"]), (p["next_token"], p["next_reach"])) for p in row["pairs"]] for row in rows]
    reached = [{OPEN}]
    for matrix in pairs:
        reached.append({b for a, b in matrix if a in reached[-1]})
    states = [OPEN]
    for matrix, before in zip(reversed(pairs), reversed(reached[:-1])):
        states.append(next(a for a, b in matrix if b == states[-1] and a in before))
    states.reverse()
    return pa.table({
        "document": [row["document"] for row in rows], "number": pa.array([row["number"] for row in rows], pa.int32()),
        "token": [a for a, _ in states[:-1]], "reach": pa.array([b for _, b in states[:-1]], pa.int32()),
        "next_token": [a for a, _ in states[1:]], "next_reach": pa.array([b for _, b in states[1:]], pa.int32()),
    })


STATES = "token string, reach int, next_token string, next_reach int"


def encode_giants(texts: DataFrame, definition, chunk_characters: int) -> DataFrame:
    """``document, ids`` of ``texts`` (``document``: a key, ``text``), every chunk a row of its own until the end."""
    spark = texts.sparkSession

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = piece_model(definition.value).longest
        for batch in batches:
            for document, text in zip(*(column.to_pylist() for column in batch.columns)):
                for number, (before, chunk, after) in enumerate(chunks(written(text), chunk_characters, context)):
                    yield pa.RecordBatch.from_pylist(
                        [{"document": document, "number": number, "before": before, "chunk": chunk, "after": after}],
                        pa.schema({"document": pa.string(), "number": pa.int32(), "before": pa.string(), "chunk": pa.string(), "after": pa.string()}),
                    )

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(definition.value)
        pair = pa.struct({"token": pa.string(), "reach": pa.int32(), "next_token": pa.string(), "next_reach": pa.int32()})
        for batch in batches:
            matrices = [
                [dict(zip(("token", "reach", "next_token", "next_reach"), (*a, *b))) for a, b in model.transfer(*chunk)]
                for chunk in zip(*(batch[c].to_pylist() for c in ("before", "chunk", "after")))
            ]
            yield pa.RecordBatch.from_arrays([batch["document"], batch["number"], pa.array(matrices, pa.list_(pair))], names=["document", "number", "pairs"])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(definition.value)
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("chunk", "after", "token", "reach", "next_token", "next_reach")))
            ids = [model.trace(chunk, after, (a, i), (b, j)) for chunk, after, a, i, b, j in rows]
            yield pa.RecordBatch.from_arrays([batch["document"], batch["number"], _arrays(ids)], names=["document", "number", "ids"])

    path = work_dir(spark, "text-chunks")
    texts.mapInArrow(split, "document string, number int, before string, chunk string, after string").repartition(
        "document", "number"
    ).write.parquet(path)
    parts = spark.read.parquet(path)
    matrices = parts.mapInArrow(transfer, f"document string, number int, pairs array<struct<{STATES}>>")
    states = matrices.groupBy("document").applyInArrow(_join_chunks, f"document string, number int, {STATES}")
    traced = parts.join(states, ["document", "number"]).mapInArrow(trace, "document string, number int, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("number", "ids")))
    return traced.groupBy("document").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("ids"))


def encode(documents: DataFrame, model_file: str, keep: list[str] | None = None,
           chunk_characters: int = CHUNK_CHARACTERS) -> DataFrame:
    """``documents`` with ``ids`` of their texts, as the model itself gives them; null texts have none.

    Texts longer than ``chunk_characters`` are encoded in chunks by several tasks, equal
    ones once.
    """
    spark = documents.sparkSession
    keep = [c for c in (documents.columns if keep is None else keep) if c.lower() != "ids"]
    with open(model_file, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "text")
    giant = F.coalesce(F.length("text"), F.lit(0)) > chunk_characters

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(definition.value)
        for batch in batches:
            for part in text_slices(batch):
                ids = model.encode_words([written(text) for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), _arrays(ids)], names=["row", "ids"])

    whole = rows.filter(~giant).mapInArrow(encode_whole, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>")
    giants = rows.filter(giant).withColumn("document", F.sha2("text", 256))
    encoded = encode_giants(giants.select("document", "text").dropDuplicates(["document"]), definition, chunk_characters)
    return whole.unionByName(giants.drop("text").join(encoded, "document").select("row", "ids")).select("row.*", "ids")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the text of its ``ids`` as ``decoded``."""
    with open(model_file, "rb") as file:
        definition = encoded.sparkSession.sparkContext.broadcast(file.read())
    rows = encoded.drop("decoded")
    schema = StructType([*rows.schema.fields, StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [model.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in part["ids"]]
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    return rows.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text again."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.xxhash64(text).alias("text_hash"), "text")
    decoded = decode(encode(documents, model_file, keep=["doc_id", "text_hash"]), model_file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", (F.xxhash64("decoded") == F.col("text_hash")).alias("restored")
    )
