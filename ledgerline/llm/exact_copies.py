"""Exact duplicate removal by Grace hashing.

Rows are first reduced inside each input partition, so however many copies a
text has, at most one row per partition and text is shuffled.  Both steps use
the same Grace hash table: complete texts are compared in an open-addressing
table (a Python ``dict``), and once the table is full, rows that are not in it
go to spill files by hash and each file is handled the same way in turn.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_texts
from ledgerline.session import new_work_dir
from ledgerline.sinks.files import write_table

_BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_BUCKETS = 16
# What a table entry takes beside its text.
_ENTRY_BYTES = 150


def normalised(text: bytes | None) -> bytes:
    """The UTF-8 text with each run of ASCII white space as one space; null is empty."""
    text = (text or b"").translate(_BLANKS)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _spilled(path: str) -> Iterator[pa.RecordBatch]:
    with pa.OSFile(path) as file, pa.ipc.open_stream(file) as reader:
        yield from reader


def mark_first_copies(
    batches: Iterable[pa.RecordBatch], text: str, row: str, table_bytes: int, depth: int = 0
) -> Iterator[pa.RecordBatch]:
    """Each row with ``_first``, the ``row`` value of the first row with an equal
    text, and the text's SHA-256.  Holds about ``table_bytes`` of texts at a time."""
    table: dict[bytes, int] = {}
    used = 0
    files: dict[int, tuple] = {}
    with tempfile.TemporaryDirectory() as folder:
        for batch in batches:
            here, first, digest, away = [], [], [], defaultdict(list)
            texts = batch.column(text).cast(pa.binary()).to_pylist()
            for i, number in enumerate(batch.column(row).to_pylist()):
                content = normalised(texts[i])
                known = table.get(content)
                if known is None:
                    size = len(content) + _ENTRY_BYTES
                    if files or (table and used + size > table_bytes):
                        bucket = hash((depth, content)) % _BUCKETS
                        if bucket not in files:
                            file = pa.OSFile(os.path.join(folder, str(bucket)), "wb")
                            files[bucket] = file, pa.ipc.new_stream(file, batch.schema)
                        away[bucket].append(i)
                        continue
                    table[content] = known = number
                    used += size
                here.append(i)
                first.append(known)
                digest.append(hashlib.sha256(content).hexdigest())
            for bucket, rows in away.items():
                files[bucket][1].write_batch(batch.take(pa.array(rows)))
            kept = batch.take(pa.array(here, pa.int64())) if away else batch
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(first, pa.int64()), pa.array(digest, pa.string())],
                [*kept.schema.names, "_first", "text_sha256"],
            )
        table.clear()
        for file, writer in files.values():
            writer.close()
            file.close()
        for bucket in files:
            path = os.path.join(folder, str(bucket))
            yield from mark_first_copies(_spilled(path), text, row, table_bytes, depth + 1)
            os.remove(path)


def _marked(df: DataFrame, text: str, table_bytes: int) -> DataFrame:
    schema = df.select("*", F.lit(0).cast("long").alias("_first"), F.lit("").alias("text_sha256")).schema
    return map_texts(df, lambda batches: mark_first_copies(batches, text, "_row", table_bytes), schema)


def exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = 96 << 20) -> DataFrame:
    """Every row of ``df`` with what became of it: ``keep_id`` (id of the row of
    its group that stays), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after runs of ASCII white space became one
    space; null counts as empty.  The row with the smallest id stays; null ids
    come last, and of rows that share an id too, one stays.  An empty table
    gives an empty result.  Columns of ``df`` named like a result column, or
    ``_row`` and ``_first``, are replaced.
    """
    rows = df.drop("keep_id", "group_size", "kept", "text_sha256", "_first")
    columns = [c for c in rows.columns if c != "_row"]
    # Written once: row numbers must not change if a lost executor's work is redone.
    marked = _marked(rows.withColumn("_row", F.monotonically_increasing_id()), text_col, table_bytes)
    marked = write_table(marked, new_work_dir(df.sparkSession, "exact-copies"))
    firsts = marked.where(F.col("_row") == F.col("_first")).select("_row", text_col, F.col("text_sha256").alias("_key"))
    met = _marked(firsts.repartition("_key").drop("_key"), text_col, table_bytes)
    met = met.select(F.col("_row").alias("_first"), F.col("_first").alias("_group"))
    # Which row names a group depends on the order rows arrive in, so this is written once, too.
    met = write_table(met, new_work_dir(df.sparkSession, "exact-copy-groups"))
    rank = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col("_row").alias("row"))
    within = marked.groupBy("_first").agg(F.count(F.lit(1)).alias("_rows"), F.min(rank).alias("_least"))
    # A group has at most one row per input partition here.
    group = Window.partitionBy("_group")
    groups = within.join(met, "_first").select(
        "_first", F.min("_least").over(group).alias("keep_id"), F.sum("_rows").over(group).alias("group_size")
    )
    return marked.join(groups, "_first").select(
        *columns, F.col("keep_id.id").alias("keep_id"), "group_size", (F.col("_row") == F.col("keep_id.row")).alias("kept"), "text_sha256"
    )
