"""SentencePiece encoding and decoding of whole texts.

Encoding gives exactly what merging pairs step by step gives, without doing
the merges: the longest piece that fits is taken (all fitting pieces come from
one Aho-Corasick pass), as long as merging its text together with the piece
before it would give these same two pieces.  Where no piece goes on, the last
one is taken back and that position is marked, so that it isn't tried again.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.batches import map_texts, slices

_SPACE = "▁"  # stands for a space inside pieces
_WORDS_HELD = 500_000  # about 125 MB
_LONGEST_HELD = 40  # longer words are rare, or text without spaces


class PieceEncoder(dict):
    """Token ids of text by a SentencePiece BPE model with byte fallback.

    Also the table of the words seen so far, with their ids as little-endian
    32-bit integers; it is emptied when it gets too large.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        ids = {self.library.id_to_piece(i): i for i in plain}
        self.order = {piece: -self.library.get_score(i) for piece, i in ids.items()}
        self.coded = {piece: i.to_bytes(4, "little") for piece, i in ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>").to_bytes(4, "little") for b in range(256)]
        self.found = ahocorasick.Automaton()
        self.shorter: dict[str, str | None] = {}  # the next piece that a piece begins with
        usable = {piece for piece in ids if self.merged(piece) == [piece]}
        for piece in usable:
            self.found.add_word(piece, (len(piece) - 1, piece))
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in usable), None)
        self.found.make_automaton()
        # No piece has a space after other text, so words can be encoded one by
        # one; a line break that is in no piece parts them too.
        if any(_SPACE in piece.lstrip(_SPACE) for piece in ids):
            self.words = re.compile("(?s).+")
        elif any("\n" in piece for piece in ids):
            self.words = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        else:
            self.words = re.compile(f"\n|{_SPACE}*[^{_SPACE}\n]+|{_SPACE}+")
        self.fits = lru_cache(1 << 18)(lambda left, right: not left or self.merged(left + right) == [left, right])

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best pair again and again."""
        parts = list(text)
        while True:
            pairs = [(self.order[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.order]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text of known characters, by longest match and backtracking."""
        # Ends ascend, so the longest piece that starts at a place is the last one found.
        longest = {end - before: piece for end, (before, piece) in self.found.iter(text)}
        dead = bytearray(len(text) + 1)
        taken, at, piece = [""], 0, longest.get(0)
        while at < len(text):
            while piece and (dead[at + len(piece)] or not self.fits(taken[-1], piece)):
                piece = self.shorter[piece]
            if piece:
                taken.append(piece)
                at += len(piece)
                piece = longest.get(at)
            else:
                dead[at] = 1
                piece = taken.pop()
                at -= len(piece)
                piece = self.shorter[piece]
        return taken[1:]

    def __missing__(self, word: str) -> bytes:
        if all(map(self.coded.__contains__, word)):
            found = b"".join(map(self.coded.__getitem__, self.pieces(word)))
        else:  # characters that are no piece part the text and become their bytes
            found = b"".join(
                self[part] if known else b"".join(self.bytes[b] for b in part.encode())
                for known, part in ((k, "".join(g)) for k, g in groupby(word, self.coded.__contains__))
            )
        if len(word) <= _LONGEST_HELD:
            self[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text with the end id; null is empty."""
        end = np.array([self.library.eos_id()], "<i4")
        if not text:
            return end
        if len(self) > _WORDS_HELD:
            self.clear()
        words = self.words.findall(_SPACE + text.replace(" ", _SPACE))
        return np.append(np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4"), end)


@lru_cache(2)
def _encoder(model: bytes) -> PieceEncoder:
    """Kept between the tasks of a Python worker."""
    return PieceEncoder(model)


def encode_pieces(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, decoded)`` for every row of ``df``: the token ids of its whole
    text with the end id, and the text that they decode to.

    A null or empty text has the end id alone and decodes to an empty text.
    Equal texts get equal ids; an empty table gives an empty result; other
    columns are not read.  The model file is read once, by the caller.
    """
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, of fixed size

    def run(batches):
        encoder = _encoder(model.value)
        for batch in slices(batches):
            ids = [encoder.encode(t) for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            decoded = pa.array([encoder.library.decode(i.tolist()) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, decoded], [id_col, "ids", "decoded"])

    kind = df.schema[id_col].dataType.simpleString()
    return map_texts(df.select(F.col(id_col), F.col(text_col)), run, f"`{id_col}` {kind}, ids array<int>, decoded string")
