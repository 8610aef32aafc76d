"""Token encodings against the tokenizer libraries, and exact round trips.
All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.piece_encoding import PieceEncoder, encode_pieces
from ledgerline.llm.token_files import DirectCodes, WordTokens, read_token_files, write_token_files

TEXTS = [None, "", " ", "a  b\n\n c ", "x▁y", "naïve 漢字 😀\x00", "''s's don't", "a\u00a0 b \u3000 c", "<|endoftext|> </s>", "ab" * 20_000, "one two. " * 3000]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def noise(count: int):
    rng = random.Random(4)
    parts = ["a", "e", "th", "ing", " ", "  ", "\n", "\t", "é", "漢", "😀", ".", ",", "'s", "12", "²", "\u00a0", "\x1c", "▁", "aaaa"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(count)]


def test_pieces_equal_the_library(tokenizers):
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        encoder = PieceEncoder(file.read())
    for text in TEXTS[1:] + noise(5000):
        assert encoder.encode(text).tolist() == encoder.library.encode(text, add_eos=True), text[:80]


def test_encode_pieces(spark, tokenizers):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    library = SentencePieceProcessor(model_file=model)
    for row in encode_pieces(df, model).collect():
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_eos=True)
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids))
    assert encode_pieces(df.limit(0), model).collect() == []


def test_words_equal_the_library(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        words = WordTokens(file.read())
    for text in TEXTS[1:] + noise(5000):
        expected = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == expected, text[:80]


@pytest.mark.parametrize("high", [1, 255, 256, 50_000, 2**32 - 1])
def test_any_stretch_of_direct_codes(high):
    rng = np.random.default_rng(high)
    ids = (rng.random(5000) ** 3 * high).astype(np.uint32)
    codes = DirectCodes.encode(ids)
    assert np.array_equal(codes.read(0, 5000), ids)
    for start, length in zip(rng.integers(0, 5000, 200), rng.integers(0, 900, 200)):
        assert np.array_equal(codes.read(int(start), int(min(5000, start + length))), ids[start : start + length])
    assert len(DirectCodes.encode(ids[:0]).read(0, 0)) == 0


def test_token_files_round_trip(spark, tokenizers, tmp_path):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = [(900 - i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (900, "same id")]
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), file, str(tmp_path), file_tokens=9000)
    assert files.count() > 1
    found = read_token_files(files).orderBy("start").collect()
    with open(file, encoding="utf-8") as f:
        words = WordTokens(f.read())
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(found, ordered, strict=True):
        tokens = words.encode(text) + bytes(4)
        assert (row["doc_id"], row["start"], bytes(row["tokens"])) == (doc_id, start, tokens)
        start += len(tokens) // 4
    empty = write_token_files(spark.createDataFrame([], "doc_id long, text string"), file, str(tmp_path))
    assert read_token_files(empty).collect() == []
