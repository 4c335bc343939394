"""Token operators against the libraries' own encoding of whole texts."""

import os
import random
import zlib

import numpy as np
import pytest

from sessionflow.llm.sentence_pieces import decode, encode
from sessionflow.llm.token_counts import count_tokens, read_counts
from sessionflow.llm.token_files import checksum_tokens, write_tokens
from sessionflow.llm.tokenizing import TextEncoder

FOLDER = os.environ["TOKENIZER_DIR"]


def _texts(count, length):
    random.seed(2)
    kinds = ["ab c'sS  \n\t.,!?'\"12", "the 's're 'll DON'T éß½", "  \n \r\n\xa0x", "日本 á \x1c\x85 _-_ ’s", "0123 4.5,6'7"]
    texts = ["".join(random.choice(kinds[i % 5]) for _ in range(random.randint(0, length))) for i in range(count)]
    return texts + ["a <|endoftext|> b", "\n<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_pieces_change_nothing(name):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, name)
    with open(path, "rb") as file:
        encoder = TextEncoder(file.read())
    library, texts = Tokenizer.from_file(path), _texts(3000, 40)
    got = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)]
    assert got == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_counts_are_stored_once(documents, odd_texts, scratch):
    from tokenizers import Tokenizer

    path, table = os.path.join(FOLDER, "byte_bpe_50k.json"), f"{scratch}/counts"
    library = Tokenizer.from_file(path)
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(odd_texts), path, table).collect()}
        assert got == {i: (len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in enumerate(odd_texts)}
        assert read_counts(documents([]).sparkSession, table).count() == len({t or "" for t in odd_texts})


def test_files_give_back_each_document(documents, odd_texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library, start, want = Tokenizer.from_file(path), 0, {}
    for i, text in enumerate(odd_texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[i] = start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)
    places = write_tokens(documents(odd_texts).repartition(5), path, scratch)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in checksum_tokens(places).collect()} == want
    assert write_tokens(documents([]), path, f"{scratch}/empty").count() == 0


def test_chunks_give_the_library_s_pieces(documents, odd_texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = [*odd_texts[:8], *odd_texts[9:], *_texts(60, 300), "abcdeforithesn" * 30, " " * 50 + "theinof" * 20 + " on"]
    got = decode(encode(documents(texts), path, chunk_characters=20), path).collect()
    assert {r.doc_id: r.ids for r in got} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.decoded for r in got} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.row for r in got} == {"kept"}
