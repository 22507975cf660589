"""Words of many texts at once: where they are and a 64-bit hash of each.

A word is a run of ASCII letters, digits and any non-ASCII characters; A-Z
count as a-z. All functions work on the UTF-8 bytes of a block of texts with
numpy, so no Python code runs per word."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RANDOM = np.random.default_rng(20_240_229)
_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_IN_WORD = np.zeros(256, dtype=bool)
for _low, _high in (("0", "9"), ("A", "Z"), ("a", "z")):
    _IN_WORD[ord(_low):ord(_high) + 1] = True
_IN_WORD[128:] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {base: np.ones(1, dtype=np.uint64) for base in (_BASE, _BASE_INVERSE)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for later calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of a block of texts, in order. ``doc`` is the index of the text
    a word belongs to; ``start`` and ``end`` are byte positions in ``data``,
    which holds the texts one after another; text i begins at ``first_byte[i]``."""

    data: bytes
    first_byte: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    sums: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=len(self.first_byte) - 1)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first word and hash of every run of ``length``
        words inside one text."""
        n = len(self.hash) - length + 1
        if n <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        total = np.zeros(n, dtype=np.uint64)
        for j in range(length):
            total = total * np.uint64(_BASE) + self.hash[j:j + n]
        inside = np.flatnonzero(self.doc[:n] == self.doc[length - 1:])
        return inside, mix(total[inside])


def find_words(texts: list[bytes]) -> Words:
    """The words of ``texts`` (UTF-8; an empty text has none)."""
    data = b"\n".join(texts) + b"\n"
    first = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=first[1:])
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = _IN_WORD[codes].view(np.int8)
    edges = np.flatnonzero(np.diff(inside, prepend=np.int8(0)))
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[codes] * _powers_of(_BASE, len(codes)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers_of(_BASE_INVERSE, len(codes))[start])
    doc = np.searchsorted(first, start, side="right") - 1
    return Words(data, first, doc, start, end, hashes, sums)


def run_hashes(words: Words, n: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and hash of every run of ``n`` bytes inside the chosen words."""
    start = words.start[chosen]
    sizes = np.maximum(words.end[chosen] - start - n + 1, 0)
    at = np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)
    inverse = _powers_of(_BASE_INVERSE, len(words.data))
    return at, mix((words.sums[at + n] - words.sums[at]) * inverse[at])


def return_memory() -> None:
    """Give memory that is free but still held by the allocators back to the
    system. Python workers outlive their tasks, and what one stage holds back
    the next one lacks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``max_bytes`` in
    each piece (one longer text makes a piece of its own): memory in a task
    stays in proportion to the longest text, not to the batch. Free memory is
    returned at the end."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to
        del batch
    return_memory()


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a Spark schema given as text."""
    return to_arrow_schema(StructType.fromDDL(ddl))
