"""Whole-text encoding with public tokenizer files, remembering pieces already encoded.

Two kinds of ``tokenizers`` files cut a text into pieces before they merge: byte-level
ones, where a word keeps the space before it, and those that cut out words and drop white
space. No token crosses such a cut, so a piece has the same tokens in every text, and each
task encodes a piece once. It also remembers words with what stands around them. Texts with characters or special strings for which the cuts
could differ, and all texts of other tokenizers, are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable, Sequence

import numpy as np

#: Characters whose letter, digit and space classes all regular-expression engines agree on.
PLAIN = re.compile(r"[\t-\r -~\x85\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-įı-ɏ‐-‧]*")
WITH_SPACES = re.compile(r"'?[^\W\d_]+| [^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
WITHOUT_SPACES = re.compile(r"'?[^\W\d_]+|\d+|(?:[^\w\s]|_)+")
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
]}
LETTERS = re.compile(r" ?[^\W\d_]+")
#: Where a text can't be cut before each of its spaces.
SPACE_BEFORE_SPACE = re.compile(r" \s")
MOST_REMEMBERED, LONGEST_REMEMBERED = 800_000, 100


def _cuts(definition: dict) -> re.Pattern | None:
    """The pattern of pieces that the tokenizer never merges across; None if not known."""
    step = definition.get("pre_tokenizer") or {}
    first = (step.get("pretokenizers") or [{}])[0]
    if step.get("type") == "ByteLevel" and step["use_regex"] and not step["add_prefix_space"] and not definition["normalizer"]:
        return WITH_SPACES
    if first.get("type") == "Split" and first["pattern"] == {"Regex": WORD_SPLIT} and definition["normalizer"] == LOWER_CASE:
        return WITHOUT_SPACES
    return None


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: 256 + i for i, byte in enumerate(hidden)}


class Remembered(dict):
    """Values of a function, computed once for each short key."""

    def __init__(self, function: Callable[[str], bytes]):
        self.function = function

    def __missing__(self, key: str) -> bytes:
        value = self.function(key)
        if len(key) <= LONGEST_REMEMBERED:
            self[key] = value
        return value


class TextEncoder:
    """Token ids of whole texts for one tokenizer file (``tokenizers`` JSON or SentencePiece model)."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.cuts, self.special = None, []
        self.pieces = Remembered(self._encode_piece)
        self.words = Remembered(lambda word: b"".join(map(self.pieces.__getitem__, self.cuts.findall(word))))
        if definition.lstrip()[:1] == b"{":
            from tokenizers import Tokenizer

            parsed = json.loads(definition)
            tokenizer = Tokenizer.from_str(definition.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.size = tokenizer.get_vocab_size()
            self.cuts = _cuts(parsed)
            self.special = [x["content"] for x in parsed["added_tokens"]]
            self._encode = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self._merge = tokenizer.model.tokenize
            self._characters = _byte_characters()
        else:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=definition)
            self.size = model.vocab_size()
            self._encode = lambda texts: model.encode(texts, num_threads=1)
        self.code = "H" if self.size <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text (null: empty) as integers of ``dtype``."""
        for known in (self.words, self.pieces):
            if len(known) > MOST_REMEMBERED:
                known.clear()
        return [self._encode_text(text or "") for text in texts]

    def _encode_text(self, text: str) -> bytes:
        if not self.cuts or not PLAIN.fullmatch(text) or any(x in text for x in self.special):
            return self._pack(self._encode([text])[0])
        if SPACE_BEFORE_SPACE.search(text):
            return b"".join(map(self.pieces.__getitem__, self.cuts.findall(text)))
        return b"".join(map(self.words.__getitem__, text.replace(" ", "\0 ").split("\0")))

    def _encode_piece(self, piece: str) -> bytes:
        """Letters, which no tokenizer cuts further, come straight from its merges, without the steps before."""
        if not LETTERS.fullmatch(piece):
            return self._pack(self._encode([piece])[0])
        if self.cuts is WITHOUT_SPACES:
            piece = piece.lstrip(" ").lower()
        return self._pack([token.id for token in self._merge(piece.encode().decode("latin-1").translate(self._characters))])

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()


@functools.lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """The worker's encoder of a tokenizer file, which keeps its pieces from task to task."""
    return TextEncoder(definition)
