"""Words of many texts at once, as spans in one array of UTF-8 bytes.

Words are runs of bytes other than the space and the five ASCII controls from tab to
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_random = np.random.default_rng(64)
BYTE_CODES = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first`` to ``last`` with their bytes and the offsets of each text in these.

    A slice holds about a megabyte, or a single longer text, which bounds the memory.
    Null texts are empty ones.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, "<i8")[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        yield first, last, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def spans(inside: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds; every position in ``cuts`` ends a run."""
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside.copy()
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside.copy()
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    before[cuts] = False
    after[cuts - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; spans must be in order and not empty."""
    lengths = ends - starts
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    powers = np.concatenate(([np.uint64(1)], np.full(lengths.max() - 1, BASE))).cumprod(dtype=np.uint64)
    return mixed(np.add.reduceat(BYTE_CODES[data[place + np.repeat(starts, lengths)]] * powers[place], first))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ codes >> np.uint64(32)


def windows(codes: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within one group."""
    if len(codes) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    count = len(codes) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * BASE + codes[i:i + count]
    first = np.flatnonzero(group[:count] == group[size - 1:])
    return first, mixed(total[first])


def repeated(codes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes occur twice or more in their group, and which are not the first there."""
    order = np.lexsort((codes, group))
    same = (codes[order][1:] == codes[order][:-1]) & (group[order][1:] == group[order][:-1])
    again, twice = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    again[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, again
