"""URL filtering with a bit-parallel wildcard automaton.

All glob rules are laid out in one row of bits, one bit per place in a rule,
packed into 64-bit words.  A step of the Shift-And automaton advances every
rule over one character with a few word operations, here for a whole batch of
URLs at once.  In a rule ``*`` stands for any text without ``/``, ``**`` for
any text and ``?`` for one character.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ONE, _TOP = np.uint64(1), np.uint64(63)
_URLS = 4096


@dataclass(frozen=True)
class UrlRule:
    """``name`` is a host and path like ``example.com/en/``."""

    name: str
    verdict: str

    def globs(self) -> tuple[str, str]:
        return f"{self.name}**", f"*.{self.name}**"


class GlobAutomaton:
    """Finds which of many globs match a whole string."""

    def __init__(self, globs: Sequence[str]):
        places = []  # (character or None for any, loop: '' no, '*' but for '/', '**' any)
        self.starts, self.ends = [], []
        for glob in globs:
            self.starts.append(len(places))
            # The start state of each rule is a bit of its own, alive before the first character.
            places.append(["", ""])
            i = 0
            while i < len(glob):
                if glob[i] == "*":
                    loop = "**" if glob[i : i + 2] == "**" else "*"
                    places[-1][1] = max(places[-1][1], loop)
                    i += len(loop)
                else:
                    places.append([None if glob[i] == "?" else glob[i], ""])
                    i += 1
            self.ends.append(len(places) - 1)
        self.words = max(1, -(-len(places) // 64))
        self.alphabet = np.array(sorted({ord(c) for c, _ in places if c} | {ord("/")}), np.uint32)
        # The last row of each table serves all characters that no rule names.
        known = [chr(c) for c in self.alphabet] + [None]
        self.steps = np.stack([self._mask(k for k, (c, _) in enumerate(places) if c is None or c and c == x) for x in known])
        self.loops = np.stack([self._mask(k for k, (_, loop) in enumerate(places) if loop == "**" or loop and x != "/") for x in known])
        self.first = self._mask(self.starts)

    def _mask(self, places) -> np.ndarray:
        bits = np.zeros(self.words, np.uint64)
        for k in places:
            bits[k // 64] |= _ONE << np.uint64(k % 64)
        return bits

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """A row per text, a column per glob."""
        state = np.tile(self.first, (len(texts), 1))
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order], np.int64)
        codes = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le", "surrogatepass"), np.uint32)
        place = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        place = np.where(self.alphabet[place] == codes, place, len(self.alphabet))
        begins = np.cumsum(lengths) - lengths
        for k in range(int(lengths.max(initial=0))):
            live = np.searchsorted(-lengths, -k)  # longest first: these have a character k
            at, now = place[begins[:live] + k], state[:live]
            carried = now << _ONE
            carried[:, 1:] |= now[:, :-1] >> _TOP
            state[:live] = (carried & self.steps[at]) | (now & self.loops[at])
        ends = np.array(self.ends, np.int64)
        back = np.empty(len(texts), np.int64)
        back[order] = np.arange(len(texts))
        return (state[:, ends // 64] >> (ends % 64).astype(np.uint64) & _ONE).astype(bool)[back]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def filter_urls(
    df: DataFrame, rules: Sequence[UrlRule], blocked_globs: Sequence[str] = (), id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``df``.

    A rule fits its host and all subdomains where the path starts with the
    rule's, as written; the longest one that fits decides (of equal ones the
    first given).  Where none fits, ``rule`` is null and the URL is blocked if
    its host and path match one of ``blocked_globs``, else allowed.  A null URL
    or one without a host is judged like an empty one.  Other columns are not
    read.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([g for r in ranked for g in r.globs()] + list(blocked_globs))
    fixed = 2 * len(ranked)

    def judge(found: np.ndarray) -> tuple[str | None, str]:
        hit = int(found.argmax()) if found.any() else -1  # rules come first, longest first
        if 0 <= hit < fixed:
            return ranked[hit // 2].name, ranked[hit // 2].verdict
        return None, "block" if hit >= 0 else "allow"

    def run(batches):
        for whole in batches:
            for start in range(0, len(whole), _URLS):
                batch = whole.slice(start, _URLS)
                urls = [h + p for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
                judged = [judge(row) for row in automaton.matches(urls)]
                rule, verdict = (pa.array([j[k] for j in judged], pa.string()) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], [id_col, "host", "path", "rule", "verdict"])

    host, path = url_parts(F.col(url_col))
    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col), host.alias("host"), path.alias("path"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
