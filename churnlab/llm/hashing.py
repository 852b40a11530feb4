"""Word and shingle hashes of whole batches of texts, computed with NumPy over the Arrow buffers.

Words are runs of bytes other than ASCII white space, with A to Z lower-cased. Every hash is the same on all
machines and in all runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20  # bytes hashed at a time; bounds the memory of a step whatever the length of a text
U = np.uint64
BASE = U(0x9E3779B97F4A7C15)  # any large odd number serves as base of the polynomial hash

_bytes = np.arange(256)
SPACE = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint64) + U(1)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the whole 64-bit result."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U(27))
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def powers() -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, built once per process."""
    if not _powers:
        for base in (int(BASE), pow(int(BASE), -1, 2**64)):
            steps = np.full(CHUNK + 1, base, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array end to end, and the offsets of its texts; a NULL is an empty text."""
    if pa.types.is_large_string(texts.type) or pa.types.is_string_view(texts.type):
        texts = texts.cast(pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``size`` bytes; a longer text stands alone."""
    at, n = 0, len(bounds) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, min(end, n)
        at = min(end, n)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, their start bytes, and for each text (and the end) the number of words before it."""
    gap = SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= gap[:-1]
    after[:-1] |= gap[1:]
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    hashes = np.empty(len(starts), np.uint64)
    up, down = powers()
    at = 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(ends, low + CHUNK, "right"))
        if to <= at:  # one word longer than a chunk
            word = bytes(data[low:ends[at]]).lower()
            hashes[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            at += 1
            continue
        part = LOWER[data[low:ends[to - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = mix((sums[e] - sums[s]) * down[s])
        at = to
    return hashes, starts, np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with repeats, and where each text's runs begin.

    A text with fewer words has its whole sequence as one shingle; a text without words has none.
    """
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    run = np.zeros(len(hashes), np.uint64)
    out = np.empty(bounds[-1], np.uint64)
    for k in range(1, size + 1):
        run = run[:len(hashes) - k + 1]
        run = mix(run * BASE + hashes[k - 1:] + U(k))
        if k < size:
            short = np.flatnonzero(counts == k)
            out[bounds[short]] = run[first[short]]
    full = np.flatnonzero(counts >= size)
    if len(full):
        n = made[full]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        out[np.repeat(bounds[full], n) + step] = run[np.repeat(first[full], n) + step]
    return out, bounds


def span_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums modulo 2**64 of consecutive spans of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def outlines(items: np.ndarray, bounds: np.ndarray, words: int = 4) -> pa.Array:
    """For each set its size and 64 * ``words`` bits, of which every item turns over one."""
    which, bit = (items >> U(6)) % U(words), U(1) << (items & U(63))
    bits = np.zeros((len(bounds) - 1, words), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    for w in range(words if len(full) else 0):
        bits[full, w] = np.bitwise_xor.reduceat(np.where(which == U(w), bit, U(0)), bounds[full])
    return pa.StructArray.from_arrays([pa.array(np.diff(bounds).astype(np.int32)), list_array(
        bits.reshape(-1), np.arange(len(bounds)) * words)], ["n", "bits"])


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list array of 64-bit integers over a flat array, without a copy."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))
