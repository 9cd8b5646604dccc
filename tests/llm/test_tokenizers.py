"""The SentencePiece codec and the token counter agree with the libraries on odd and random texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from clinicstats.llm.sentencepiece_codec import PieceCodec, decode_documents, encode_documents, load_pieces, round_trip_digests
from clinicstats.llm.token_counts import TokenCounter, count_tokens

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
BYTE_BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PIECES), reason="TOKENIZER_DIR is not set")

# Made-up texts with awkward spaces, marks, control characters and scripts.
ODD = [
    "", " ", "  a  b ", "a\tb\n\nc", "<s>hi</s><unk>", "▁x▁ y", " a", "é", "\x00a\x1c b\x1f", "﻿a", "𐍈 日本語 text",
    "a b　 c", "\r\n \n", "the the the", "x<|endoftext|>y <|endoftext|>", "don't we'll I'M", " " * 40 + "b", "a" * 3000,
    "thethethe" * 200, "  " * 700, "12345 67,8", "tail   ", "\n foo", " \nbar", "!!! ???", "\x85x", "word" + " " * 3 + "\n\n  next",
]


def random_texts(n: int) -> list[str]:
    draw = random.Random(7)
    alphabet = "aaeeiionnrstthh   \n\t.,'!0159éèß▁日 🙂_-"
    return ["".join(draw.choices(alphabet, k=draw.randint(0, 120))) for _ in range(n)]


def test_pieces_match_the_library():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    codec = PieceCodec(load_pieces(PIECES))
    texts = ODD + random_texts(3000)
    ids, sizes = codec.encode(pa.array(texts))
    decoded = codec.decode(ids, sizes)
    for text, part, back in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), decoded):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert part.tolist() == expected, repr(text[:80])
        assert back.decode() == library.decode(expected), repr(text[:80])


def test_token_counts_match_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BYTE_BPE)
    with open(BYTE_BPE, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    every_character = ["a" + chr(c) + " " + chr(c) + chr(c) + "b!" + chr(c) + "!" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    texts = ODD + random_texts(3000) + every_character
    expected = [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]
    wrong = [repr(t[:60]) for t, a, b in zip(texts, counter.count(pa.array(texts)).tolist(), expected) if a != b]
    assert not wrong


def test_documents_with_nulls_repeats_and_extra_columns(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c", None), (2, None, "y"), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {(r.doc_id, r.n_tokens, r.decoded_sha256) for r in round_trip_digests(docs, PIECES).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert {(2, 2, empty), (3, 2, empty)} <= got and len(got) == 4
    texts = sorted((r.doc_id or 0, r.text) for r in decode_documents(encode_documents(docs, PIECES), PIECES).collect())
    assert texts == [(0, "c"), (1, "a b"), (1, "a b"), (2, ""), (3, "")]
    counts = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, BYTE_BPE, limit=1).collect())
    assert counts == [(0, 1, 1, False), (1, 3, 2, True), (1, 3, 2, True), (2, 0, 0, False), (3, 0, 0, False)]
    assert round_trip_digests(docs.limit(0), PIECES).count() == 0 == count_tokens(docs.limit(0), BYTE_BPE).count()
