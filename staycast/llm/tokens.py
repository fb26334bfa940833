"""Words, shingles and n-grams of whole Arrow text columns, hashed with numpy.

A text column arrives as one UTF-8 buffer with offsets. All texts of a slice
are cut into words and hashed together, with no Python loop over words, so a
pass over a corpus costs little more than reading it. Slices are bounded in
bytes; only a single text longer than the bound makes a larger slice.

Equal words have equal 64-bit hashes in every task, so hashes can be
shuffled, joined and counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
HASH_BLOCK = 1 << 19
SEED = 20_250_101


def byte_class(keep: str) -> np.ndarray:
    """A 256-entry flag table: bytes that belong to words.

    ``"spaced"`` takes everything but ASCII white space, ``"alnum"`` takes
    ASCII letters, digits and every non-ASCII character.
    """
    table = np.ones(256, dtype=bool)
    if keep == "spaced":
        table[[0x20, *range(0x09, 0x0E)]] = False
    elif keep == "alnum":
        table[:0x80] = False
        for lo, hi in (("0", "9"), ("A", "Z"), ("a", "z")):
            table[ord(lo):ord(hi) + 1] = True
    else:
        raise ValueError(f"unknown word rule {keep!r}")
    return table


SPACED = byte_class("spaced")
ALNUM = byte_class("alnum")


def _random_odd(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE_VALUES = _random_odd(256, SEED)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = int(_random_odd(1, SEED + 1)[0]) & ~7 | 3
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BASE = np.uint64(int(_random_odd(1, SEED + 2)[0]) & ~7 | 3)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_TABLES: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES.get("up", ())) < n:
        _TABLES["up"], _TABLES["down"] = _powers(_BASE, n), _powers(_INVERSE, n)
    return _TABLES["up"][:n], _TABLES["down"]


@dataclass
class Slice:
    """Some neighbouring texts of a batch: rows ``first`` to ``last``, bytes and offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``limit`` bytes; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(column):
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        lo, hi = offsets[first], offsets[last]
        yield Slice(first, last, data[lo:hi], offsets[first:last + 1] - lo)
        first = last


@dataclass
class Words:
    """Word spans in a slice; text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(part: Slice, table: np.ndarray) -> Words:
    """Longest runs of word bytes; a run never crosses from one text to the next."""
    inside = table[part.data]
    n = len(inside)
    cuts = part.offsets[1:-1]
    before, after = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[cuts[cuts < n]] = False
    after[cuts[cuts > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


def word_hashes(part: Slice, words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``lower`` folds A-Z to a-z.

    Every prefix of a block gets a running polynomial sum; a word's hash is
    the difference of two of them, moved to position zero.
    """
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    out = np.empty(len(words.starts), dtype=np.uint64)
    i = 0
    while i < len(out):
        lo = words.starts[i]
        j = max(i + 1, int(np.searchsorted(words.ends, lo + HASH_BLOCK, "right")))
        hi = words.ends[j - 1]
        up, down = _power_tables(int(hi - lo))
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(values[part.data[lo:hi]] * up, out=sums[1:], dtype=np.uint64)
        begin, end = words.starts[i:j] - lo, words.ends[i:j] - lo
        out[i:j] = (sums[end] - sums[begin]) * down[begin]
        i = j
    return mix(out)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` neighbouring values from each position on, text borders ignored."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:size].copy()
    for k in range(1, n):
        out = out * _WORD_BASE + hashes[k:k + size]
    return mix(out + np.uint64(n))


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, n: int) -> list[np.ndarray]:
    """Per text, its distinct ``n``-word shingles, sorted; a shorter text is one shingle."""
    grams = ngrams(hashes, n)
    out = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if hi - lo >= n:
            found = np.sort(grams[lo:hi - n + 1])
            keep = np.empty(len(found), dtype=bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            out.append(found[keep])
        else:
            out.append(ngrams(hashes[lo:hi], hi - lo) if hi > lo else np.zeros(0, dtype=np.uint64))
    return out


def _whole_runs(part: Slice, n: int) -> np.ndarray:
    """Flags of the positions whose run of ``n`` bytes stays within one text."""
    whole = np.ones(max(len(part.data) - n + 1, 0), dtype=bool)
    for border in part.offsets[1:-1].tolist():
        whole[max(border - n + 1, 0):min(border, len(whole))] = False
    return whole


def byte_runs(part: Slice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each run of ``n`` bytes (at most 7) as a number, first byte highest, and the number of runs per text.

    Runs never cross from one text to the next; a text shorter than ``n`` bytes has none.
    """
    whole = _whole_runs(part, n)
    runs = np.zeros(len(whole), dtype=np.int64)
    for k in range(n if len(whole) else 0):
        runs <<= 8
        runs |= part.data[k:k + len(whole)]
    return runs[whole], np.maximum(np.diff(part.offsets) - n + 1, 0)


def byte_grams(part: Slice, n: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each run of ``n`` bytes and of its first ``n - 1``, and the number of runs per text.

    Runs never cross from one text to the next; a text shorter than ``n`` bytes has none.
    """
    size = len(part.data) - n + 1
    counts = np.maximum(np.diff(part.offsets) - n + 1, 0)
    if size <= 0:
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.uint32), counts
    whole = _whole_runs(part, n)
    start = part.data[:size].astype(np.uint32)
    for k in range(1, n - 1):
        start = start * np.uint32(0x01000193) + part.data[k:k + size]
    full = start * np.uint32(0x01000193) + part.data[n - 1:n - 1 + size]
    spread, shift = np.uint32(2_654_435_761), np.uint32(32 - bits)
    return start[whole] * spread >> shift, full[whole] * spread >> shift, counts
