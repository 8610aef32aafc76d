"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within ``max_bits`` of each other agree on all but ``max_bits``
of ``max_bits + 3`` bit blocks, so each is sent to one place per choice of
agreeing blocks.  There, a Gray-order index finds the links: fingerprints are
sorted by Gray rank, neighbours in that order share most bits, and a tree keeps
the bits that all members of a node share.  Two nodes whose shared bits already
differ too often are left out with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.batches import map_texts
from ledgerline.llm.components import connected_components
from ledgerline.session import new_work_dir
from ledgerline.sinks.files import write_table

_SEED = 42
_FAN = 8
_AT_ONCE = 1 << 18
_ROWS = 1 << 17


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64 bits, each set where over half of the shingles' XXH64 values have it set."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _AT_ONCE):
        octets = hashes[i : i + _AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, code)`` for every row; the code is the fingerprint as a signed long."""

    def run(batches):
        for batch in batches:
            codes = [fingerprint(t, shingle_words) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(codes, np.uint64).view(np.int64))], ["id", "code"])

    kind = df.schema[id_col].dataType.simpleString()
    return map_texts(df.select(id_col, text_col), run, f"id {kind}, code long")


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _root(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        up = parent[nodes]
        if np.array_equal(up, nodes):
            return nodes
        nodes = up


def gray_index_groups(codes: np.ndarray, keys: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the position of its group's representative, where codes with
    equal keys and at most ``max_bits`` differing bits are linked.  Rows must be
    sorted by key, then Gray rank."""
    # A node: the bits its members share, which bits those are, and its key range.
    levels = [(codes, np.full(len(codes), 2**64 - 1, np.uint64), keys, keys)]
    while len(levels[-1][0]) > _FAN:
        bits, mask, low, high = levels[-1]
        at = np.arange(0, len(bits), _FAN)
        mask = np.bitwise_and.reduceat(mask, at) & ~(np.bitwise_and.reduceat(bits, at) ^ np.bitwise_or.reduceat(bits, at))
        levels.append((bits[at] & mask, mask, low[at], high[np.minimum(at + _FAN, len(high)) - 1]))
    parent = np.arange(len(codes))
    top = np.arange(len(levels[-1][0]))
    work = [(len(levels) - 1, np.repeat(top, len(top)), np.tile(top, len(top)))]
    while work:
        level, i, j = work.pop()
        if len(i) > _AT_ONCE:
            work += [(level, i[k : k + _AT_ONCE], j[k : k + _AT_ONCE]) for k in range(0, len(i), _AT_ONCE)]
            continue
        bits, mask, low, high = levels[level]
        near = (i <= j if level else i < j) & (low[j] <= high[i])
        i, j = i[near], j[near]
        near = np.bitwise_count((bits[i] ^ bits[j]) & mask[i] & mask[j]) <= max_bits
        i, j = i[near], j[near]
        if level:
            child = np.arange(_FAN)
            i = np.repeat(i[:, None] * _FAN + child, _FAN, axis=1).ravel()
            j = np.tile(j[:, None] * _FAN + child, (1, _FAN)).ravel()
            there = (i < len(levels[level - 1][0])) & (j < len(levels[level - 1][0]))
            work.append((level - 1, i[there], j[there]))
            continue
        while len(i):
            i, j = _root(parent, i), _root(parent, j)
            apart = i != j
            i, j = i[apart], j[apart]
            np.minimum.at(parent, np.maximum(i, j), np.minimum(i, j))
    return _root(parent, np.arange(len(codes)))


def _links(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the ids of near codes; rows arrive sorted by key.  Whole keys
    are handled together, small ones many at a time."""

    def found(columns):
        keys, codes, ids = columns
        order = np.lexsort((_gray_rank(codes), keys))
        keys, codes, ids = keys[order], codes[order], ids[order]
        root = gray_index_groups(codes, keys, max_bits)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    held: list[list[np.ndarray]] = []
    for batch in batches:
        key, code, node = (c.to_numpy() for c in batch.columns)
        held.append([key, code.view(np.uint64), node])
        if sum(len(x[0]) for x in held) >= _ROWS and held[0][0][0] != key[-1]:
            columns = [np.concatenate(c) for c in zip(*held)]
            end = np.searchsorted(columns[0], key[-1])  # the last key may go on
            yield found([c[:end] for c in columns])
            held = [[c[end:] for c in columns]]
    if held:
        yield found([np.concatenate(c) for c in zip(*held)])


def near_codes(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes of ``codes(node, code)`` whose
    distinct codes differ in at most ``max_bits`` bits, directly or in steps.

    A key fixes at least three of ``max_bits + 3`` blocks, which leaves
    ``64 * max_bits / (max_bits + 3)`` free bits: that bounds the codes any key
    can have, however many documents are alike.
    """
    n = max_bits + 3
    edges = [64 * k // n for k in range(n + 1)]
    keys = []
    for choice, blocks in enumerate(combinations(range(n), 3)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in blocks)
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.lit(choice), F.col("code").bitwiseAND(F.lit(mask))))
    spread = codes.select(F.explode(F.array(*keys)).alias("key"), "code", "node")
    spread = spread.repartition("key").sortWithinPartitions("key")
    return spread.mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long").distinct()


def simhash_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per row of ``df``: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over fingerprints that differ in
    at most ``max_bits`` bits (itself included).

    Words are lower-cased in A-Z and parted by ASCII white space.  A text with
    no words (null, empty, blank) has fingerprint zero and is linked like any
    other; one with fewer words than a shingle is one shingle.  Ids are whole
    numbers; a row without an id gets its group's component.  An empty table
    gives an empty result; other columns of ``df`` are not read.
    """
    rows = fingerprints(df, id_col, text_col, shingle_words)
    rows = write_table(rows, new_work_dir(df.sparkSession, "fingerprints"))
    # Documents with one fingerprint are one node, named by their smallest id.
    nodes = rows.groupBy("code").agg(F.min("id").cast("long").alias("node"))
    components = connected_components(near_codes(nodes.where("node is not null"), max_bits))
    named = nodes.join(components, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "code").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )
