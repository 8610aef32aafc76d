"""Near-duplicate embeddings by spherical-cap filters.

Filters are directions on the sphere.  They come from a random product code:
the vectors are turned at random, so that their weight is even over the
dimensions, these are split into three blocks, each block has a small set of
random directions, and any choice of one per block makes a filter.  A vector
is decoded to all filters it points along closely enough, vectors that share a
filter are compared, and only pairs similar enough are linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.session import new_work_dir
from ledgerline.sinks.files import write_table

_BLOCKS = 3
# Shorter vectors are turned into a space of so many dimensions: in blocks of few,
# the directions crowd and close vectors pass different filters.
_LEAST_DIMS = 64
_VECTORS = 1000


class CapFilters:
    """``size ** 3`` filter directions, of which each vector passes ``passed``: its
    cap is as wide as that takes, so that none is left without filters."""

    def __init__(self, dims: int, size: int, passed: int, seed: int = 7):
        random = np.random.default_rng([seed, dims])
        self.size, self.passed = size, passed
        space = max(dims, _LEAST_DIMS)
        turn = np.linalg.qr(random.standard_normal((space, dims)))[0].T
        self.codes = []
        for block in np.array_split(turn, _BLOCKS, axis=1):
            code = random.standard_normal((block.shape[1], size))
            # Turning the code back once spares turning every vector.
            self.codes.append(block @ (code / np.linalg.norm(code, axis=0)))
        # With every block's directions ranked by score, a choice of ranks beats all
        # choices of lower ranks, so only these can be among the best.
        rank = np.indices((min(size, passed),) * _BLOCKS).reshape(_BLOCKS, -1)
        self.ranks = rank[:, np.prod(rank + 1, axis=0) <= passed]

    def decode(self, vectors: np.ndarray) -> np.ndarray:
        """The numbers of the filters that each unit vector passes, a row each."""
        total, number = 0.0, 0
        for code, rank in zip(self.codes, self.ranks):
            scores = vectors @ code
            best = np.argsort(-scores, axis=1, kind="stable")[:, rank]
            total = total + np.take_along_axis(scores, best, axis=1)
            number = number * self.size + best
        return np.take_along_axis(number, np.argsort(-total, axis=1, kind="stable")[:, : self.passed], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest part first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _passed(batches, size: int, passed: int):
    made: dict[int, CapFilters] = {}
    for whole in batches:
        for start in range(0, len(whole), _VECTORS):
            batch = whole.slice(start, _VECTORS)
            lengths = np.asarray(batch.column(1).value_lengths())
            for dims in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == dims))
                if dims not in made:
                    made[dims] = CapFilters(dims, size, passed)
                numbers = made[dims].decode(_unit(_matrix(rows.column(1))))
                node = rows.column(0).take(pa.array(np.repeat(np.arange(len(rows)), numbers.shape[1])))
                columns = [node, pa.array(np.full(numbers.size, dims, np.int32)), pa.array(numbers.ravel().astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "dims", "filter"])


def _similar(batches, least: float):
    for batch in batches:
        lengths = np.asarray(batch.column(2).value_lengths())
        for dims in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == dims))
            cosine = np.einsum("ij,ij->i", _unit(_matrix(rows.column(2))), _unit(_matrix(rows.column(3))))
            yield rows.filter(pa.array(cosine >= least)).select(["a", "b"])


def embedding_links(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    least_cosine: float = 0.93,
    code_size: int = 64,
    filters_passed: int = 40,
) -> DataFrame:
    """One row per row of ``df``: its id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept`` (it is that smallest one).

    Vectors of one label are linked when their cosine, in double precision, is
    at least ``least_cosine``.  A vector links with nothing if its label is
    null or it is null, empty, zero or holds a null or non-finite part; vectors
    of different lengths never link.  Equal vectors count as one in the search
    and separately in ``n_links``.  Rows that share an id keep their own links.
    Ids are whole numbers; other columns of ``df`` are not read.  More ``filters_passed`` miss fewer pairs near the
    bound and compare more.
    """
    vector = F.col("vector")
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    size = F.aggregate(vector, F.lit(0.0), lambda s, x: F.greatest(s, F.abs(x.cast("double"))))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x))
    sound = F.col("label").isNotNull() & F.col("id").isNotNull() & (F.size(vector) > 0) & ~odd & (size > 0) & (size < float("inf"))
    classes = rows.where(sound).groupBy("label", "vector").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    # Written with a number of their own, since ids may repeat.
    classes = classes.withColumn("node", F.monotonically_increasing_id())
    classes = write_table(classes, new_work_dir(df.sparkSession, "vector-classes"))

    passed = classes.select("node", "vector").mapInArrow(
        lambda batches: _passed(batches, code_size, filters_passed), "node long, dims int, filter long"
    )
    passed = passed.join(classes.select("node", "label"), "node")
    other = passed.select("label", "dims", "filter", F.col("node").alias("b"))
    met = passed.withColumnRenamed("node", "a").join(other, ["label", "dims", "filter"]).where("a < b").select("a", "b").distinct()
    vectors = classes.select("node", "vector")
    pairs = met.join(vectors.toDF("a", "va"), "a").join(vectors.toDF("b", "vb"), "b").select("a", "b", "va", "vb")
    links = pairs.mapInArrow(lambda batches: _similar(batches, least_cosine), "a long, b long")
    links = write_table(links, new_work_dir(df.sparkSession, "vector-links"))

    ends = links.union(links.select("b", "a")).toDF("node", "other")
    linked = ends.join(classes.select(F.col("node").alias("other"), "copies"), "other")
    linked = linked.groupBy("node").agg(F.sum("copies").alias("others"))
    named = classes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = (
        named.join(linked, "node", "left")
        .join(least, "component")
        .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    )
    plain = rows.where(~F.coalesce(sound, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    alike = rows.where(sound).join(found, ["label", "vector"]).select("id", "n_links", "component_id")
    both = alike.unionByName(plain)
    return both.select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
