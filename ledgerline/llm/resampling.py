"""Drawing the documents that read most like a target collection.

A document is seen as its short runs of words, each hashed into a bucket.  How
much more often the target fills a bucket than the documents do is the bucket's
gain, and a document weighs as much as its buckets gain on average.  Gumbel
noise on the weights makes the highest scores a random draw without
replacement by those weights.

Words come from bytes: one table of 256 bytes lower-cases them and blanks all
separators, and a run's checksum goes on from that of the run one word shorter.
"""

from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_texts, slices
from ledgerline.operators.browse import number_rows
from ledgerline.session import new_work_dir
from ledgerline.sinks.files import write_table

# A to Z in lower case; whatever else of ASCII is no letter or digit becomes a space.
_PLAIN = bytes(b if b >= 128 or bytes([b]).isalnum() else 32 for b in range(256)).lower()


def run_checksums(text: bytes | None, longest: int) -> tuple[int, list[int]]:
    """The number of words of a UTF-8 text, and the CRC-32 of every run of 1 to
    ``longest`` words joined by one space."""
    words = (text or b"").translate(_PLAIN).split()
    runs = list(map(crc32, words))
    found = runs[:]
    following = [b" " + word for word in words]
    for length in range(1, longest):
        runs = list(map(crc32, following[length:], runs))
        found += runs
    return len(words), found


def bucket_counts(df: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How often the runs of all texts fall into each bucket.

    Each task counts its own texts, Spark adds the tasks up, and what comes
    back has at most one row per bucket.
    """

    def run(batches):
        held = Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                _, runs = run_checksums(text, longest)
                held.update((np.array(runs, np.int64) % buckets).tolist())
        yield pa.RecordBatch.from_pydict({"bucket": list(held), "times": list(held.values())}, pa.schema({"bucket": pa.int64(), "times": pa.int64()}))

    counts = map_texts(df.select(F.col(text_col).cast("binary")), run, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times"))
    found = np.zeros(buckets, np.int64)
    for bucket, times in counts.collect():
        found[bucket] = times
    return found


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its
    share in the documents, one added to every count."""
    all_counts, all_target = (int(c.sum()) + len(c) for c in (counts, target))
    pairs = zip(counts.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * all_counts / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def resample_like(
    df: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 25,
    least_words: int = 20,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """One row per row of ``df``: its id, ``n_words``, ``n_features`` (its runs of
    words), ``weight``, ``score`` and ``rank`` among those drawn, else null.

    Of the rows with ``least_words`` or more, ``percent`` in a hundred are drawn,
    those with the highest scores, the smaller id first.  A null or empty text
    weighs 0 and is never drawn unless ``least_words`` allows it; rows that share
    an id share their noise and are ranked one after another; a null id comes
    first.  An empty ``df`` gives an empty result, an empty target favours
    documents of rare words; other columns are not read.
    """
    gains = bucket_gains(*(bucket_counts(side, text_col, longest, buckets) for side in (df, target)))

    def run(batches):
        for batch in slices(batches):
            made = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, runs = run_checksums(text, longest)
                weight = int(gains[np.array(runs, np.int64) % buckets].sum()) // max(len(runs), 1)
                draw = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
                noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
                made.append((words, len(runs), weight, weight + noise))
            columns = [pa.array(c, pa.int64()) for c in zip(*made)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_features", "weight", "score"])

    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col), F.col(text_col).cast("binary"))
    rows = map_texts(rows, run, f"id {kind}, n_words long, n_features long, weight long, score long")
    rows = write_table(rows, new_work_dir(df.sparkSession, "resampling"))
    able = F.col("n_words") >= least_words
    drawn = rows.where(able).count() * percent // 100
    ranked = number_rows(rows, [F.desc(able), F.desc("score"), F.asc("id"), F.asc("n_features")], "rank")
    return ranked.select(
        F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )
