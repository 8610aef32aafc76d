"""Short codes for vectors: each part of a vector becomes the number of the most
similar entry in that part's codebook.

All arithmetic is on whole numbers and exact, so codes don't depend on how rows
are spread over tasks.  Distances come from fast floating-point matrix products
nevertheless: numbers are cut into limbs so small that no sum of their products
reaches 2**53, and the products are put together again as 64-bit integers.
"""

from __future__ import annotations

from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.session import new_work_dir
from ledgerline.sinks.files import write_table


def _limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Lowest first, each with the sign of its number."""
    sign, rest, found = np.sign(numbers), np.abs(numbers), []
    while not found or rest.any():
        found.append((sign * (rest & ((1 << bits) - 1))).astype(np.float64))
        rest = rest >> bits
    return found


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for 64-bit integers, exact as long as the result fits."""
    bits = (53 - a.shape[-1].bit_length()) // 2
    total = np.zeros(1, np.int64)
    for i, left in enumerate(_limbs(a, bits)):
        for j, right in enumerate(_limbs(b, bits)):
            total = total + ((left @ right).astype(np.int64) << (bits * (i + j)))
    return total


class Codebooks:
    """``entries[part, entry, place]``, and how vectors become whole numbers in parts."""

    def __init__(self, entries: np.ndarray, dims: int, scale: int):
        self.entries, self.dims, self.scale = entries, dims, scale

    @classmethod
    def of(cls, vectors: np.ndarray, parts: int, scale: int) -> Codebooks:
        """Codebooks whose entries are the parts of the given vectors."""
        books = cls(np.zeros((parts, 0, -(-vectors.shape[1] // parts)), np.int64), vectors.shape[1], scale)
        books.entries = books.cut(vectors)
        return books

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """``[part, vector, place]`` of ``floor(scale * x)``; a last part that falls
        short is filled with zeros, numbers whose squares could overflow a distance
        are held at the bound."""
        most = isqrt(2**62 // max(self.dims, 1)) // 2
        whole = np.clip(np.floor(self.scale * vectors), -most, most).astype(np.int64)
        parts, _, width = self.entries.shape
        whole = np.pad(whole, ((0, 0), (0, parts * width - self.dims)))
        return whole.reshape(len(whole), parts, width).transpose(1, 0, 2)

    def nearest(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part of each vector the nearest entry, the first among equals, and
        its squared distance."""
        apart = (self.entries**2).sum(2)[:, None] - 2 * exact_product(cut, self.entries.transpose(0, 2, 1))
        code = apart.argmin(2)
        return code, np.take_along_axis(apart, code[..., None], 2)[..., 0] + (cut**2).sum(2)

    def digest(self) -> str:
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), dims)


def _part_sums(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``(part, entry, place, total, count)`` over the vector parts nearest to each entry."""

    def run(batches):
        parts, size, width = books.entries.shape
        totals, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for batch in slices(batches, 2000):
            cut = books.cut(_matrix(batch.column(0), books.dims))
            slot = (books.nearest(cut)[0] + size * np.arange(parts)[:, None]).ravel()
            order = np.argsort(slot, kind="stable")
            used, first = np.unique(slot[order], return_index=True)
            totals[used] += np.add.reduceat(cut.reshape(-1, width)[order], first, axis=0)
            counts += np.bincount(slot, minlength=len(counts))
        slot, place = (x.ravel() for x in np.indices(totals.shape))
        seen = counts[slot] > 0
        columns = [slot // size, slot % size, place, totals.ravel(), counts[slot]]
        yield pa.RecordBatch.from_arrays([pa.array(c[seen]) for c in columns], ["part", "entry", "place", "total", "count"])

    sums = vectors.mapInArrow(run, "part long, entry long, place long, total long, count long")
    return sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))


def train_codebooks(vectors: DataFrame, first: np.ndarray, parts: int, scale: int, rounds: int) -> Codebooks:
    """Codebooks that start as the parts of ``first`` and move ``rounds`` times to
    the middle of what is nearest.  A round brings back one row per entry and
    place; entries that nothing is nearest to stay."""
    books = Codebooks.of(first, parts, scale)
    for _ in range(rounds):
        moved = books.entries.copy()
        for part, entry, place, total, count in _part_sums(vectors, books).collect():
            moved[part, entry, place] = total // count
        books = Codebooks(moved, books.dims, scale)
    return books


def _is_sound(vector: Column) -> Column:
    """Not null, and all its components are finite numbers."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def compress_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, Codebooks | None]:
    """The codes of all vectors, and the codebooks that read them.

    One row per row of ``df`` whose vector is sound: its id, ``code`` (a byte per
    part), ``error`` (squared distance in units of ``1 / scale``) and
    ``label_error`` (the errors of its label added up, null labels together).
    Rows whose vector is null or holds null or non-finite components are left
    out.  The codebooks start from the ``entries`` (256 at most) smallest ids.
    The first of these also sets the length: vectors of another length have no
    code and no error.  Equal vectors get equal codes; without a sound vector
    the result is empty and has no codebooks; other columns are not read.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, so 1 to 256 entries")
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")).where(_is_sound(F.col("vector")))
    start = [r["vector"] for r in rows.orderBy("id", "vector").limit(entries).select("vector").collect()]
    if not start:
        none = [F.lit(None).cast(kind).alias(name) for name, kind in (("code", "binary"), ("error", "long"), ("label_error", "long"))]
        return rows.select(F.col("id").alias(id_col), *none), None
    dims = len(start[0])
    fits = F.size("vector") == dims
    first = np.array([v for v in start if len(v) == dims], np.float64)
    books = train_codebooks(rows.where(fits).select("vector"), first, parts, scale, rounds)

    def run(batches):
        for batch in slices(batches, 2000):
            code, apart = books.nearest(books.cut(_matrix(batch.column(2), dims)))
            codes = [c.tobytes() for c in code.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.binary()), pa.array(apart.sum(0))], ["id", "label", "code", "error"])

    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("id", "label")}
    coded = rows.where(fits).select("id", "label", "vector").mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, code binary, error long")
    others = rows.where(~fits).select("id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    coded = write_table(coded.unionByName(others), new_work_dir(df.sparkSession, "vector-codes"))
    errors = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.equal_null("label", "own"), "left").select(F.col("id").alias(id_col), "code", "error", "label_error"), books
