"""Hashed word shingles of whole batches of texts, computed with NumPy over UTF-8 bytes.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; the letters A-Z are lower-cased.  All hashes are 64 bits wide, so two different words or
shingles of one corpus coincide with negligible probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 4 << 20


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2^64."""
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in order, and the offset of each text's first word.

    A null text has no words.  The second array has one more entry than there are texts.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    in_word = ~_SPACE[data]
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = in_word[inner]
    last = in_word.copy()
    last[:-1] &= ~in_word[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    size = 1 << (len(data) - 1).bit_length()
    up, down = _powers(size)
    sums = np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends] - before) * down[starts]), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words of one text; a shorter text gives one run of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out = mix(out * _BASE + words[k : k + n])
    return out


def batches_of_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of an array of texts of about ``limit`` bytes each, with the position of their first text."""
    sizes = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0), np.int64))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, part in batches_of_texts(texts):
        words, bounds = word_hashes(part)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(shingle_hashes(words[a:b], size))
