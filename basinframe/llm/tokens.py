"""Hashes of all words in a batch of texts, computed on whole byte buffers at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kinds of bytes: 0 parts words, equal neighbours of another kind form one word.
SPACES = np.ones(256, np.uint8)
SPACES[[0x20, *range(0x09, 0x0E)]] = 0
# Letters, digits and everything outside ASCII are 1; signs are words of their own kind.
SIGNS = np.full(256, 2, np.uint8)
SIGNS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
SIGNS[[0x20, *range(0x09, 0x0E)]] = 0
# Only letters, digits and bytes outside ASCII.
LETTERS = np.where(SIGNS == 1, 1, 0).astype(np.uint8)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values so that all their bits count in each bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        size = 1 << size.bit_length()
        inverse = pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, b, np.uint64))))
                        for b in (_BASE, inverse))
    return _powers


def word_hashes(texts: list[bytes], kinds: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the A-Z lower-cased words of all texts, and each word's text number."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = LOWER[np.frombuffer(b"".join(texts), np.uint8)]
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    kind = kinds[data]
    new = np.empty(len(data), bool)
    new[0] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    first = np.cumsum(sizes) - sizes
    new[first[sizes > 0]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    words = kind[starts] > 0
    starts, ends = starts[words], ends[words]
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(np.cumsum(sizes), starts, side="right")


def text_groups(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a text column into runs of rows of about ``most`` bytes; nulls become empty texts."""
    column = column.cast(pa.large_binary())
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(sizes // most)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(column)]):
        if end > start:
            yield start, [t or b"" for t in column.slice(start, end - start).to_pylist()]
