"""Resampling towards a target, against plain Python over whole texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from conftest import rows
from made_tables import ODD_TEXTS, document_rows, write_tables
from ledgerline.llm import queries
from ledgerline.llm.resampling import resample_like


def drawn_by_hand(documents, target):
    """``{id: (n_features, weight, score, rank)}`` for ``{id: text}``."""

    def buckets(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(run.encode()) % 10000 for run in words + pairs]

    seen = {i: buckets(text) for i, text in documents.items()}
    s = Counter(b for _, found in seen.values() for b in found)
    t = Counter(b for text in target for b in buckets(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    made = {}
    for i, (_, found) in seen.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        made[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, (words, _) in seen.items() if words >= 20), key=lambda i: (-made[i][2], i))
    rank = {i: k for k, i in enumerate(able[: 25 * len(able) // 100], 1)}
    return {i: (*row, rank.get(i)) for i, row in made.items()}


def test_query_equals_plain_python(spark, tmp_path):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(200)] + ["É", "Straße", "don't", "a-b"]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(150)]
    target = [None, "", *(" ".join(rng.choices(words[:50], k=40)) for _ in range(30))]
    docs = document_rows(texts)
    found = queries.resampled_documents(spark, write_tables(spark, tmp_path, documents=docs, benchmark=list(enumerate(target))))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: r[1:] for r in rows(found)} == drawn_by_hand({d[0]: d[1] for d in docs}, target)


def test_empty_tables_and_longer_runs(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None)], "doc_id long, text string")
    assert resample_like(none, none).count() == 0
    found = resample_like(some, none, percent=100, least_words=1, longest=3).orderBy("doc_id", "rank").collect()
    assert [r["n_features"] for r in found] == [6, 6, 6, 0]
    assert sorted(r["rank"] for r in found[:3]) == [1, 2, 3] and found[3]["rank"] is None
