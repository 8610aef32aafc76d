"""Exact copies, fingerprints, embeddings and components against brute force.
All texts and vectors are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm.components import connected_components
from ledgerline.llm.embedding_links import CapFilters, embedding_links
from ledgerline.llm.exact_copies import exact_copies, mark_first_copies
from ledgerline.llm.simhash import fingerprint, simhash_groups

DOCS = "doc_id long, text string"
# Null, empty, blank, repeated and very long texts; repeated and null ids.
ODD = [(5, None), (3, ""), (4, " \t\n"), (9, "a  b"), (2, "a\tb"), (2, "a b"), (None, "a b"), (7, "A b"), (8, "word " * 50_000), (1, "\u00a0b")]


def groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_exact_copies_of_odd_rows(spark):
    df = spark.createDataFrame([(*r, "x") for r in ODD], DOCS + ", kept string")  # a clashing column
    found = {(r["doc_id"], r["text"]): r for r in exact_copies(df).collect()}
    assert len(found) == len(ODD)
    assert {k[0]: (r["keep_id"], r["group_size"]) for k, r in found.items() if k[1] in (None, "")} == {5: (3, 2), 3: (3, 2)}
    same = [r for k, r in found.items() if re.fullmatch(r"a\s+b", k[1] or "")]
    assert {r["keep_id"] for r in same} == {2} and {r["group_size"] for r in same} == {4}
    assert sum(r["kept"] for r in same) == 1
    assert found[4, " \t\n"]["kept"] and found[7, "A b"]["kept"] and found[1, "\u00a0b"]["kept"]


def test_exact_copies_keep_other_columns(spark):
    names = ["_keep", "_group", "_key", "_rows"]
    df = spark.createDataFrame([(1, "a", *names), (2, "a", *names)], ["doc_id", "text", *names])
    found = exact_copies(df)
    assert found.columns[:6] == df.columns
    assert [tuple(r)[2:7] for r in found.collect()] == [(*names, 1)] * 2


def test_exact_copies_of_an_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], DOCS)).collect() == []


def test_full_table_goes_on_in_spill_files():
    texts = [f"text {i % 700} " * 9 for i in range(3000)]
    random.Random(1).shuffle(texts)
    batch = pa.record_batch({"text": texts, "_row": list(range(3000))})
    found = {}
    for out in mark_first_copies([batch.slice(0, 999), batch.slice(999)], "text", "_row", table_bytes=20_000):
        found |= dict(zip(out["_row"].to_pylist(), out["_first"].to_pylist()))
    same = {}
    for row, first in found.items():
        assert texts[row] == texts[first]
        same.setdefault(texts[row], set()).add(first)
    assert len(found) == 3000 and all(len(x) == 1 for x in same.values())


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    rows = list(ODD)
    for i in range(100, 220, 4):
        base = rng.choices(words, k=120)
        for k in range(4):
            rows.append((i + k, " ".join(base[:k] + ["edit"] * (k > 0) + base[k:])))
    found = simhash_groups(spark.createDataFrame(rows, DOCS)).collect()
    codes = {i: fingerprint((t or "").encode()) for i, t in rows if i not in (2, None)}
    near = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 2]
    expected = groups(near, codes)
    got = {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] in codes}
    assert len(found) == len(rows)
    assert {i: c for i, c in got.items() if i >= 100} == {i: c for i, c in expected.items() if i >= 100}
    assert got[3] == got[4] == got[5] == 3
    assert {r["fingerprint"] for r in found if r["doc_id"] in (3, 4, 5)} == {"0" * 16}
    assert simhash_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 24))
    vectors = [(centres[i % 30] + 0.12 * rng.standard_normal(24)).tolist() for i in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(1000 + i, vectors[i], i % 2) for i in range(5)]
    odd = [None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf")] + [1.0] * 23]
    odd_rows = [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, vectors[0], None), (3001, [1e-300, 1e-300], 0), (3002, [2.0, 2.0], 0)]
    df = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in embedding_links(df).collect()}
    assert len(found) == len(rows) + len(odd_rows)
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    ids = [r[0] for r in rows]
    expected = groups([(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))], ids)
    assert near.sum() > 500
    missed = sum(abs(found[i]["n_links"] - n) for i, n in zip(ids, near.sum(1)))
    assert missed <= 0.01 * near.sum()
    assert sum(found[i]["component_id"] != c for i, c in expected.items()) <= 3
    for i in [2000 + k for k in range(len(odd))] + [3000]:
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    assert found[3002]["component_id"] == 3001


@pytest.mark.parametrize("dims, weight", [(64, "even"), (64, "falling"), (64, "first third"), (256, "falling"), (2, "even"), (3, "even"), (8, "even"), (12, "falling")])
def test_close_vectors_share_a_filter(dims, weight):
    place = np.arange(dims)
    scale = {"even": np.ones(dims), "falling": 1 / (place + 1), "first third": np.where(place < dims // 3, 1, 0.05)}[weight]
    rng = np.random.default_rng(4)
    a, aside = rng.standard_normal((2, 1000, dims)) * scale
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    aside -= (aside * a).sum(axis=1, keepdims=True) * a
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * aside
    filters = CapFilters(dims, 64, 40)
    met = [bool(np.isin(x, y).any()) for x, y in zip(filters.decode(a), filters.decode(b))]
    assert np.mean(met) >= 0.985


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (202, 201), (201, 202)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 202: 201}
