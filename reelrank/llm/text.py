"""Words, lines and their hashes over whole Arrow text columns.

Tasks hand a column of texts to :class:`TextBlock`, which works on the UTF-8
bytes of all of them at once with numpy.  Nothing here keeps state between
batches, and memory follows the size of one block (see :func:`text_blocks`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once, few enough for a processor cache; a longer single text is a block of its own.
BLOCK_BYTES = 1 << 19

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def byte_set(chars: str) -> np.ndarray:
    """Lookup table that is true for the bytes of the given ASCII characters."""
    table = np.zeros(256, bool)
    table[np.frombuffer(chars.encode("ascii"), np.uint8)] = True
    return table


SEPARATOR = byte_set(" \t\n\x0b\x0c\r")
CONTINUATION = (np.arange(256) & 0xC0) == 0x80
UPPER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = byte_set("abcdefghijklmnopqrstuvwxyz")
DIGIT = byte_set("0123456789")
SYMBOL = byte_set("[#*$%&|<>]"[1:-1])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((_ODD, _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


class Spans(NamedTuple):
    """Byte ranges inside a block, the row of each, and a hash of its bytes."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


class TextBlock:
    """The texts of one Arrow array; a null text counts as an empty one."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, fold_case: bool = False):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        n = len(column)
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.rows = n
        self.data = raw[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        if fold_case:
            self.data = self.data + (UPPER[self.data] * np.uint8(32))

    @cached_property
    def _prefix(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power_tables(len(self.data) + 1)[0][: len(self.data)], out=out[1:])
        return out

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal byte ranges get equal hashes, wherever they stand."""
        inverse = _power_tables(len(self.data) + 1)[1]
        return mix((self._prefix[end] - self._prefix[start]) * inverse[start] + (end - start).astype(np.uint64))

    def gram_hashes(self, n: int) -> np.ndarray:
        """The hash of the n bytes that start at each byte, whatever text they belong to."""
        places = len(self.data) - n + 1
        return mix((self._prefix[n:] - self._prefix[:places]) * _power_tables(len(self.data) + 1)[1][:places] + np.uint64(n))

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Number of true bytes per text, from one flag per byte."""
        return self.within(flags, self.offsets[:-1], self.offsets[1:])

    def within(self, flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of true bytes in each byte range."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[end] - total[start]

    def runs(self, inside: np.ndarray) -> Spans:
        """Longest runs of true bytes that stay within one text."""
        filled = self.offsets[:-1][np.diff(self.offsets) > 0]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[filled] = inside[filled]
        ends = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        last[ends] = inside[ends]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        return Spans(start, end, self.row_of(start), self.hashes(start, end))

    def row_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, position, "right") - 1

    @cached_property
    def words(self) -> Spans:
        """Runs of characters other than ASCII white space."""
        return self.runs(~SEPARATOR[self.data])

    @cached_property
    def lines(self) -> Spans:
        """Pieces between line feeds, empty ones included; an empty text has none."""
        breaks = np.flatnonzero(self.data == 10)
        filled = np.diff(self.offsets) > 0
        start = np.sort(np.concatenate([self.offsets[:-1][filled], breaks + 1]))
        end = np.sort(np.concatenate([self.offsets[1:][filled], breaks]))
        doc = np.sort(np.concatenate([np.flatnonzero(filled), self.row_of(breaks)]))
        return Spans(start, end, doc, self.hashes(start, end))


def run_hashes(value: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run value[first:end]; equal runs get equal hashes, wherever they stand."""
    power, inverse = _power_tables(len(value) + 1)
    total = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(value * power[: len(value)], out=total[1:])
    return mix((total[end] - total[first]) * inverse[first] + (end - first).astype(np.uint64))


def shingles(words: Spans, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of n words inside one text.

    A text of fewer than n words, but at least one, has one shingle: all of it.
    """
    total = len(words.doc)
    if not total:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    doc = np.concatenate([words.doc, np.full(n, -1)])
    value = np.concatenate([words.hash, np.zeros(n, np.uint64)])
    whole = doc[n - 1 : n - 1 + total] == words.doc
    opening = np.ones(total, bool)
    opening[1:] = words.doc[1:] != words.doc[:-1]
    at = np.flatnonzero(whole | opening)
    out = np.zeros(len(at), np.uint64)
    for j in range(n):
        same = doc[at + j] == words.doc[at]
        out = out * np.uint64(_ODD) + np.where(same, value[at + j], np.uint64(0))
    return at, mix(out)


def repeated(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values of texts: whether the same text holds the value twice or more, and whether it held it before."""
    if not len(doc):
        return np.zeros(0, bool), np.zeros(0, bool)
    key = mix(value ^ mix(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    many, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return many, later


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
