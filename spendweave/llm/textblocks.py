"""Texts inside Arrow tasks as numpy arrays: bytes, words and hashes of word runs.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
Texts are handled in blocks of a few megabytes, so a task's memory does not
depend on how many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that near inputs give unrelated outputs."""
    x = values.astype(np.uint64) + np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(_BYTES + 1)
_powers = np.ones(1, np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches with about `limit` bytes of text each, nulls read as empty texts."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, end to end, and where each text starts (one entry more than texts)."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


class Words(NamedTuple):
    """Words of a block: byte ranges, hashes, and the index of each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> Words:
    """Words of every text; equal words have equal 64-bit hashes. `between` marks the byte values around words."""
    inside = ~between[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, offsets)
    return Words(start, end, hash_spans(data, start, end), first)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans data[start:end], which are in order and do not overlap."""
    if not len(start):
        return np.zeros(0, np.uint64)
    reach = np.diff(start, append=end[-1])
    place = np.arange(start[0], end[-1]) - np.repeat(start, reach)
    values = _BYTE_VALUES[data[start[0]:end[-1]]] * np.take(_powers_to(int(reach.max())), place)
    values[place >= np.repeat(end - start, reach)] = 0
    return mix(np.add.reduceat(values, start - start[0]))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values that start at each place; the last n - 1 places lack values."""
    total, length, part, size = np.zeros_like(hashes), 0, hashes, 1
    shifted = lambda a, k: np.concatenate([a[k:], np.zeros(min(k, len(a)), np.uint64)])
    times = lambda k: np.uint64(pow(_BASE, k, 1 << 64))
    while size <= n:
        if n & size:
            total = total + times(length) * shifted(part, length)
            length += size
        part = part + times(size) * shifted(part, size)
        size *= 2
    return mix(total)


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)


def list_column(values: np.ndarray, lengths: Iterable[int], kind: pa.DataType = pa.int64()) -> pa.Array:
    """A list column out of flat values and the length of each row's list."""
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def run_least(values: np.ndarray, n: int) -> np.ndarray:
    """Least of the n values that start at each place; shorter towards the end."""
    least, size = values, 1
    while size < n:
        step = min(size, n - size)
        least = np.minimum(least, np.concatenate([least[step:], least[len(least) - step:]])[:len(least)])
        size += step
    return least
