"""Token ids in files of directly addressable codes.

An id is cut into bytes.  The first level holds the lowest byte of every id
and a bitmap of those that go on; the next level holds the next byte of just
those, and so on.  A rank directory counts the bitmap's ones, which leads from
any token's place on one level to its place on the next, so any token or
document can be read without decoding what lies before it.
"""

from __future__ import annotations

import io
import json
import re
import struct
import uuid
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerline.llm.batches import map_texts
from ledgerline.session import new_work_dir
from ledgerline.sinks.files import write_table

_MAGIC = b"TOKDAC1\n"
_RUN = 512  # tokens between two entries of a rank directory
_WORDS_HELD = 1_000_000  # about 200 MB
_LONGEST_HELD = 40  # longer words are rare, or text without spaces


class DirectCodes:
    """An array of unsigned 32-bit integers with access to any stretch of it."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels  # (bytes, bitmap of ids that go on, ones before each run)

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], np.asarray(ids, np.uint32)
        while len(rest) or not levels:
            low, rest = rest.astype(np.uint8), rest >> np.uint32(8)
            more = rest > 0
            ones = np.add.reduceat(more, np.arange(0, len(more), _RUN), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
            levels.append((low, np.packbits(more, bitorder="little"), np.cumsum(ones) - ones))
            rest = rest[more]
        return cls(levels)

    def _going_on(self, level: int, start: int, end: int) -> np.ndarray:
        bits = np.unpackbits(self.levels[level][1][start // 8 : -(-end // 8)], bitorder="little")
        return bits[start % 8 : start % 8 + end - start].view(bool)

    def read(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Ids ``start`` up to ``end``."""
        ids = self.levels[level][0][start:end].astype(np.uint32)
        more = self._going_on(level, start, end)
        if count := int(more.sum()):
            run = start // _RUN
            rank = int(self.levels[level][2][run]) + int(self._going_on(level, run * _RUN, start).sum())
            ids[more] |= self.read(rank, rank + count, level + 1) << np.uint32(8)
        return ids


def pack_documents(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """A file's content: the magic bytes, all arrays one after another, then their
    types and places as JSON and the length of that."""
    arrays = [doc_ids, ends, *(a for level in DirectCodes.encode(ids).levels for a in level)]
    out, places = io.BytesIO(), []
    out.write(_MAGIC)
    for array in arrays:
        places.append([array.dtype.str, out.tell(), len(array)])
        out.write(array.tobytes())
    index = json.dumps(places).encode()
    out.write(index + struct.pack("<I", len(index)))
    return out.getvalue()


def unpack_documents(data: bytes) -> tuple[np.ndarray, np.ndarray, DirectCodes]:
    """Document ids, where each document ends, and the codes of a file's content."""
    if data[: len(_MAGIC)] != _MAGIC:
        raise ValueError("not a token file")
    size = struct.unpack("<I", data[-4:])[0]
    arrays = [np.frombuffer(data, kind, count, at) for kind, at, count in json.loads(data[-4 - size : -4])]
    return arrays[0], arrays[1], DirectCodes([tuple(arrays[k : k + 3]) for k in range(2, len(arrays), 3)])


class WordTokens(dict):
    """Token ids by a byte-level BPE tokenizer, remembered by word.

    Such a tokenizer never joins text with white space after it, so words (with
    the white space before them) can be encoded one by one.  White space
    outside the usual four characters is rare and its rules are left to the
    tokenizer: a text that holds any is encoded whole.  So is one that holds the
    name of a special token, which stands for that token unless
    ``names_are_text``.
    """

    _words = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
    _odd = re.compile(r"[^\S \t\n\r]")

    def __init__(self, tokenizer: str, names_are_text: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = names_are_text
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        # The model sees bytes as characters: printable ones as they are, others from 256 on.
        shown = set(ByteLevel.alphabet())
        hidden = [b for b in range(256) if chr(b) not in shown]
        self.shown = {b: 256 + k for k, b in enumerate(hidden)}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if word[-1] in ".," and word[-2:-1].isalpha():  # a letter and a stop are never joined
            found = self[word[:-1]]
            found = found and found + self[word[-1]]
        elif word.removeprefix(" ").isalpha() and max(word) < "\u0250":  # Latin letters: nothing to part
            shown = word.encode().decode("latin-1").translate(self.shown)
            found = array("I", [token.id for token in self.model.tokenize(shown)]).tobytes()
        else:
            found = None if self._odd.search(word) else self.whole(word)
        if len(word) <= _LONGEST_HELD:
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of the text as little-endian 32-bit integers; null is empty."""
        if not text:
            return b""
        if any(name in text for name in self.names):
            return self.whole(text)
        if len(self) > _WORDS_HELD:
            self.clear()
        try:
            return b"".join(map(self.__getitem__, self._words.findall(text)))
        except TypeError:  # a word with other white space
            return self.whole(text)


@lru_cache(2)
def _tokens(tokenizer: str, names_are_text: bool) -> WordTokens:
    """Kept between the tasks of a Python worker."""
    return WordTokens(tokenizer, names_are_text)


def write_token_files(
    df: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_tokens: int = 1 << 24,
    names_are_text: bool = False,
) -> DataFrame:
    """Write every text of ``df`` into token files under ``folder``, in ascending
    id order, ``end_id`` after each; returns the files in that order:
    ``file``, ``start`` (tokens in all files before it), ``documents``, ``tokens``.

    Null texts are empty, null ids come first and are stored as the lowest long,
    rows that share an id are kept apart, in the order of their texts.  A file
    ends with the document that fills ``file_tokens``.  The name of a special
    token in a text becomes that token, unless ``names_are_text``.  An empty table gives no
    files.  Any executor must reach ``folder``; a task that is run again writes
    files with new names, and only those of the run that counted are listed.
    """
    spark = df.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())  # a vocabulary, of fixed size
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        words = _tokens(tokenizer.value, names_are_text)
        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        held: list[tuple[int, bytes]] = []
        filled = place = 0

        def flush():
            ids = np.frombuffer(b"".join(tokens for _, tokens in held), "<u4")
            ends = np.cumsum([len(tokens) // 4 for _, tokens in held])
            name = f"{base}/tokens-{part:06d}-{place:04d}-{uuid.uuid4().hex}.dac"
            with store.open_output_stream(name) as out:
                out.write(pack_documents(np.array([i for i, _ in held], np.int64), ends, ids))
            row = {"part": part, "place": place, "file": f"{folder}/{name.rpartition('/')[2]}", "documents": len(held), "tokens": len(ids)}
            return pa.RecordBatch.from_pylist([row], pa.schema({"part": pa.int32(), "place": pa.int32(), "file": pa.string(), "documents": pa.int64(), "tokens": pa.int64()}))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = words.encode(text) + end
                held.append((-(2**63) if doc_id is None else doc_id, tokens))
                filled += len(tokens) // 4
                if filled >= file_tokens:
                    yield flush()
                    held, filled, place = [], 0, place + 1
        if held:
            yield flush()

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = map_texts(rows, run, "part int, place int, file string, documents long, tokens long")
    files = write_table(files, new_work_dir(spark, "token-file-list"))
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "documents", "tokens")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of the ``files`` that ``write_token_files`` returned: its id,
    ``start`` (tokens of all documents before it) and ``tokens``, its ids as
    little-endian unsigned 32-bit integers in one binary value."""

    def run(batches):
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_stream(path) as data:
                    doc_ids, ends, codes = unpack_documents(data.read())
                begins = np.concatenate([[0], ends[:-1]])
                for k in range(0, len(ends), 1000):
                    first, last = int(begins[k]), int(ends[k : k + 1000][-1])
                    stretch = codes.read(first, last).tobytes()
                    bounds = zip((4 * (begins[k : k + 1000] - first)).tolist(), (4 * (ends[k : k + 1000] - first)).tolist())
                    tokens = [stretch[a:b] for a, b in bounds]
                    doc_id = doc_ids[k : k + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_id, mask=doc_id == -(2**63)), pa.array(begins[k : k + 1000] + start), pa.array(tokens, pa.binary())],
                        [id_col, "start", "tokens"],
                    )

    # A range of starts per task spreads the files evenly.
    tasks = max(1, files.count())
    spread = files.select("file", "start").repartitionByRange(tasks, "start")
    return spread.mapInArrow(run, f"`{id_col}` long, start long, tokens binary")
