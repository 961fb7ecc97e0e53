"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts come as Arrow arrays and are handled in runs of whole texts of a few
megabytes, so memory follows the run (or one longer text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RUN_BYTES = 2 << 20

#: What each byte counts as: 0 separates words, other values are hashed.
SPACED = np.arange(1, 257, dtype=np.uint16)
SPACED[[9, 10, 11, 12, 13, 32]] = 0
#: As SPACED, with A-Z read as a-z.
SPACED_LOWER = SPACED.copy()
SPACED_LOWER[65:91] = SPACED[97:123]
#: Words of ASCII letters, digits and all non-ASCII characters; A-Z read as a-z.
LETTERS_DIGITS = SPACED_LOWER.copy()
LETTERS_DIGITS[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0


class Words(NamedTuple):
    hashes: np.ndarray  #: uint64 per word
    starts: np.ndarray  #: first byte of each word within the run
    lengths: np.ndarray  #: bytes of each word
    first: np.ndarray  #: index of each text's first word, and the number of words


def text_runs(texts: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop
    # Workers outlive their tasks and share a machine; Arrow would keep the memory of earlier batches.
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_weights = mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


def weights(n: int) -> np.ndarray:
    """The first n of a fixed sequence of odd 64-bit multipliers."""
    global _weights
    if n > len(_weights):
        if n > 1 << 20:  # one huge word: do not keep its table
            return mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
        _weights = mix(np.arange(1, 2 * n + 1, dtype=np.uint64)) | np.uint64(1)
    return _weights


def hash_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> Words:
    """Cut a run of texts into words and hash each word's bytes."""
    seen = values[data]
    inside = seen != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, starts, np.zeros(len(offsets), np.int64))
    stretch = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, stretch)
    terms = weights(int(stretch.max()))[place]
    terms *= seen[starts[0] :]
    hashes = mix(np.add.reduceat(terms, starts - starts[0]))
    lengths = np.add.reduceat(inside[starts[0] :], starts - starts[0], dtype=np.int64)
    return Words(hashes, starts, lengths, np.searchsorted(starts, offsets))


def hash_in_pieces(data: np.ndarray, offsets: np.ndarray, values: np.ndarray, piece: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """``hashes`` and ``first`` of ``hash_words``; texts are hashed about ``piece`` bytes at a time, which takes less memory."""
    found, edges, a = [], [np.zeros(1, np.int64)], 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + piece, "right")) - 1)
        words = hash_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], values)
        found.append(words.hashes)
        edges.append(edges[-1][-1] + words.first[1:])
        a = b
    return np.concatenate(found), np.concatenate(edges)


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive words (text borders are the caller's concern)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    last = len(hashes) - n + 1
    total = np.zeros(last, np.uint64)
    for i, weight in enumerate(weights(n)[:n]):
        total += hashes[i : i + last] * weight
    return mix(total)
