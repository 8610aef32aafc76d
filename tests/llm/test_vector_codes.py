"""Vector codes, against plain Python on unlimited integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from conftest import rows
from made_tables import write_tables
from ledgerline.llm import queries
from ledgerline.llm.vector_codes import compress_vectors, exact_product


def codes_by_hand(vectors, parts=16, entries=64, rounds=2):
    """``({id: (code, error, label_error)}, digest)`` for ``(id, vector, label)`` rows."""
    kept = sorted(r for r in vectors if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    width = len(kept[0][1]) // parts
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in kept}
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i, *_ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for i in cut:
                held.setdefault(nearest(cut[i][p], book)[1], []).append(cut[i][p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*held[k])) if k in held else entry for k, entry in enumerate(book)]
    found, errors = {}, {}
    for i, _, label in kept:
        best = [nearest(part, book) for part, book in zip(cut[i], books)]
        found[i] = "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label
        errors[label] = errors.get(label, 0) + found[i][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: (code, error, errors[label]) for i, (code, error, label) in found.items()}, digest


def test_query_equals_plain_python(spark, tmp_path):
    rng = random.Random(5)
    made = [(k * 31 % 499, [rng.gauss(0, 0.3) for _ in range(32)], rng.choice([1, 2, None])) for k in range(300)]
    made[10] = (made[10][0], made[11][1], 1)  # equal vectors
    made[20] = (made[20][0], [0.0] * 32, 2)
    made[21] = (made[21][0], [30000.0, -30000.0] * 16, 2)
    for k, bad in enumerate((None, [None] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31)):
        made[30 + k] = (made[30 + k][0], bad, 1)
    found = rows(queries.vector_codes(spark, write_tables(spark, tmp_path, embeddings=made)))
    expected, digest = codes_by_hand(made)
    assert {r[0]: r[1:4] for r in found} == expected and len(found) == 296
    assert {r[4] for r in found} == {digest}


def test_few_odd_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string"
    found, books = compress_vectors(spark.createDataFrame([], schema))
    assert found.count() == 0 and books is None
    given = [(1, [1.0, 2.0, 3.0], None), (1, [1.0, 2.0, 3.0], None), (2, [1.0], "x"), (3, [], "x"), (4, [1e300, 0.0, 0.0], "y")]
    found, books = compress_vectors(spark.createDataFrame(given, schema), parts=2)
    made = {r["vec_id"]: r for r in found.collect()}
    assert found.count() == 5 and made[2]["code"] is None and made[3]["error"] is None
    assert made[1]["error"] == 0 and made[1]["label_error"] == 0 and books.entries.shape == (2, 3, 2)


def test_products_are_exact_where_floats_are_not():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**29), 2**29, (2, 5, 9)), rng.integers(-(2**29), 2**29, (2, 9, 4))
    assert (exact_product(a, b) == a.astype(object) @ b.astype(object)).all()
    assert (exact_product(a, b) != (a.astype(float) @ b.astype(float)).astype(np.int64)).any()
