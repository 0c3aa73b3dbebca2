"""Word and byte statistics of whole texts, computed with numpy on Arrow's text buffers.

A word is a run of bytes other than space and the control characters 9 to 13. UTF-8 never
uses these bytes inside a longer character, so words can be cut without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_draw = np.random.default_rng(20_260_301)
EXACT_CODE = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_CODE = EXACT_CODE[LOWER]
PLACE = _draw.integers(1, 1 << 63, 1024, dtype=np.uint64) | np.uint64(1)
FIRST, SECOND = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers whose output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(33))) * FIRST
    x = (x ^ (x >> np.uint64(33))) * SECOND
    return x ^ (x >> np.uint64(33))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow text column and the offsets of its texts. Null counts as empty."""
    column = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``BLOCK_BYTES`` bytes each; a longer text has its own range."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = BYTE_CODE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin.

    Words are lower-cased (A-Z only), or taken as they are with ``EXACT_CODE`` for ``codes``.

    ``data`` holds the texts one after the other, ``offsets`` their bounds in it. A text
    above the block size is hashed piece by piece, cut between words.
    """
    if len(offsets) == 2 and len(data) > 2 * BLOCK_BYTES:
        cuts = [0]
        while cuts[-1] < len(data):
            cut = min(cuts[-1] + BLOCK_BYTES, len(data))
            while cut < len(data) and not SPACE[data[cut]]:
                cut += 1
            cuts.append(cut)
        parts = [_hashes(data[a:b], np.array([0, b - a]), codes)[0] for a, b in zip(cuts, cuts[1:])]
        words = np.concatenate(parts)
        return words, np.array([0, len(words)])
    return _hashes(data, offsets, codes)


def _hashes(data: np.ndarray, offsets: np.ndarray, byte_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[offsets < len(data)]
    begins[inner] = solid[inner]
    at = np.flatnonzero(solid)
    starts = np.flatnonzero(begins[at])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(starts, append=len(at))
    place = np.arange(len(at)) - np.repeat(starts, lengths)
    codes = byte_codes[data[at]] * PLACE[place & 1023]
    if lengths.max() > 1024:
        codes *= (place >> 10).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    return mixed(np.add.reduceat(codes, starts)), np.searchsorted(at[starts], offsets)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct shingles of one text: hashes of ``width`` neighbouring words.

    A shorter text gives its whole word sequence as one shingle; a text without words none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for step in range(width):
        total = mixed(total + words[step : step + len(total)] * PLACE[step])
    return np.unique(total)
