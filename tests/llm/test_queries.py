"""Corpus jobs on small tables, each column against plain Python or a library
set up as its own documentation says.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
from conftest import rows
from made_tables import ODD_TEXTS, document_rows, write_tables
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from ledgerline.llm import queries
from ledgerline.llm.embedding_links import embedding_links

SPECIAL = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y  <|endoftext|>\n z", "<|endoftext> </s> <s>"]


def by_id(df):
    found = rows(df)
    made = {r[0]: r[1:] for r in found}
    assert len(made) == len(found)
    return made


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_duplicate_documents(spark, tmp_path):
    docs = document_rows([*ODD_TEXTS, "a  b", "a b", "a\tb", "a b ", "a\u00a0b"] * 2)
    found = by_id(queries.duplicate_documents(spark, write_tables(spark, tmp_path, documents=docs)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text, *_ in docs}
    for i, text in plain.items():
        same = [j for j, other in plain.items() if other == text]
        assert found[i] == (min(same), len(same), i == min(same), digest(text))


def test_near_duplicate_documents(spark, tmp_path):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(300)]
    texts = [*ODD_TEXTS, "a b", "A B"]
    for _ in range(25):
        text = rng.choices(words, k=400)
        texts += [" ".join(text), " ".join([*text[:200], "new", *text[200:]]), " ".join(text[:-1])]
    docs = document_rows(texts)
    found = by_id(queries.near_duplicate_documents(spark, write_tables(spark, tmp_path, documents=docs)).select("doc_id", "fingerprint", "component_id"))

    def fingerprint(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        held = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = [held[k : k + 3] for k in range(max(1, len(held) - 2))] if held else []
        hashes = [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = {i: fingerprint(text) for i, text, *_ in docs}
    least = dict(zip(codes, codes))
    for _ in codes:
        least = {i: min(least[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 2) for i in codes}
    assert found == {i: (f"{code:016x}", least[i]) for i, code in codes.items()}
    assert len(set(least.values())) < len(least)


def test_piece_tokens(spark, tmp_path):
    docs = document_rows([*ODD_TEXTS, *SPECIAL])
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = by_id(queries.piece_tokens(spark, write_tables(spark, tmp_path, documents=docs)))
    for i, text, *_ in docs:
        ids = library.encode(text or "", add_eos=True)
        assert found[i] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))


def test_stored_tokens(spark, tmp_path):
    docs = document_rows([*ODD_TEXTS, *SPECIAL, "word. " * 50, "don't  stop\u00a0now"])
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, start = by_id(queries.stored_tokens(spark, write_tables(spark, tmp_path, documents=docs))), 0
    for i, text, *_ in sorted(docs, key=lambda d: d[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_source_mixture(spark, tmp_path):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, *([""] * 40), *(" ".join(["w"] * rng.randrange(1, 60)) for _ in range(900))]
    docs = document_rows(texts, sources=("b", "a", "a", "a", None, "c", "a"))
    found = by_id(queries.source_mixture(spark, write_tables(spark, tmp_path, documents=docs)).select("doc_id", "size", "source_size", "target", "taken"))
    source = {i: s for i, _, _, s, _ in docs}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in docs}
    total = {s: sum(size[i] for i in size if source[i] == s) for s in source.values()}
    weight = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    target, full = {}, set()
    while True:  # by hand: full sources get twice their size, the others share the rest
        rest = 1.5 * sum(total.values()) - sum(2 * total[s] for s in full)
        share = sum(w for s, w in weight.items() if s not in full)
        target = {s: 2 * total[s] if s in full else rest * w / share for s, w in weight.items()}
        more = {s for s in target if target[s] > 2 * total[s]}
        if not more:
            break
        full |= more
    taken = dict.fromkeys(total, 0)
    for i, (words, whole, due, copies) in found.items():
        assert (words, whole) == (size[i], total[source[i]]) and abs(due - target[source[i]]) < 1e-6 * due
        assert 0 <= copies <= 2 * words
        taken[source[i]] += copies
    assert len(found) == len(docs) and all(abs(taken[s] - target[s]) <= max(60, 0.01 * target[s]) for s in total)


def test_vectors_that_share_an_id_keep_their_own_links(spark):
    near = lambda k, e: [1.0 if j == k else e if j == k + 1 else 0.0 for j in range(8)]
    given = [(1, near(0, 0.0), "x"), (1, near(4, 0.0), "y"), (2, near(0, 0.1), "x"), (3, near(4, 0.1), "y"), (4, near(2, 0.0), "x")]
    found = embedding_links(spark.createDataFrame(given, "vec_id long, embedding array<double>, label string"))
    assert sorted(rows(found)) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False), (4, 0, 4, True)]
