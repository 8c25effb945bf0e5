"""Words, word hashes and shingles of whole Arrow columns, computed with numpy.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return, with A-Z lower-cased.  Every word
gets a 64-bit hash, so later steps handle fixed-width numbers and never build
Python strings.  Two different words share a hash with a chance of about
2^-64, which the operators built on this module accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the memory of the arrays below (about 40 bytes per byte of text).
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = np.ones(256, bool)  # everything but ASCII letters, digits and non-ASCII characters
_PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts in order; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    key: np.ndarray      # uint64 hash of each word
    first: np.ndarray    # first byte of each word within its own text
    last: np.ndarray     # byte after each word within its own text
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text begins (nulls count as empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def _hash_spans(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix((sums[last] - sums[first]) * _power(_INVERSE, len(sums))[first])


def hash_runs(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[first:last]``, the same wherever the run stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return _hash_spans(sums, first, last)


def split_words(texts: pa.Array, stem_bytes: int = 0, bare: bool = False) -> tuple[Words, np.ndarray | None]:
    """Words of each text, and with ``stem_bytes`` also a hash of each word's first bytes.

    ``bare`` also splits at ASCII punctuation, so that ``word,`` equals ``word``.
    """
    raw, at = _bytes_of(texts)
    n = len(raw)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(at), np.int64)), none.astype(np.uint64)
    inside = ~(_PUNCTUATION if bare else _SPACE)[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < n)]  # a word never runs from one text into the next
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER[raw] * _power(_BASE, n), out=sums[1:])
    bounds = np.searchsorted(first, at)
    own = np.repeat(at[:-1], np.diff(bounds))
    stems = _hash_spans(sums, first, np.minimum(first + stem_bytes, last)) if stem_bytes else None
    return Words(_hash_spans(sums, first, last), first - own, last - own, bounds), stems


def chunks(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``CHUNK_BYTES`` of text each (one row at least)."""
    column = batch.column(text)
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64)
    part = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def ngrams(words: Words, n: int) -> np.ndarray:
    """Hash of the ``n`` words starting at each word (meaningful where they all lie in one text)."""
    total = len(words.key)
    out = words.key.copy()
    for j in range(1, n):
        out[:max(total - j, 0)] = mix(out[:max(total - j, 0)] * np.uint64(_BASE) + words.key[j:])
    return out


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Sorted distinct ``n``-word shingles of each text.

    A text with fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    grams, sets = ngrams(words, n), []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= n:
            sets.append(np.unique(grams[a:b - n + 1]))
        elif b > a:
            whole = words.key[a:a + 1] + np.uint64(b - a)
            for k in words.key[a + 1:b]:
                whole = mix(whole * np.uint64(_BASE) + k)
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
