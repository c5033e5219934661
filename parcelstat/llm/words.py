"""Word hashes of Arrow text columns, without a Python object per word.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. Hashes are
64-bit values of a polynomial over random byte codes, the same in every process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 20  # bytes hashed at once: bounds the working memory for any length of text
_MASK = (1 << 64) - 1
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.RandomState(20240601).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_CODES[65:91] = _CODES[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values (a finaliser of two multiply-shift steps)."""
    x = (x ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SEGMENT + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text in them; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = offsets[0] if len(offsets) else 0
    return raw[first:offsets[-1]] if len(offsets) else raw[:0], offsets - first


def _cuts(data: np.ndarray, offsets: np.ndarray):
    """Ranges of about SEGMENT bytes that end at white space or at the end of a text."""
    start, n = 0, len(data)
    while start < n:
        end = min(n, start + SEGMENT)
        if end < n:
            last = np.flatnonzero(_SPACE[data[start:end]])
            text_end = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            best = max(start + int(last[-1]) + 1 if len(last) else start, text_end)
            while best <= start:  # one word longer than a segment
                ahead = np.flatnonzero(_SPACE[data[end:end + SEGMENT]])
                next_text = int(offsets[np.searchsorted(offsets, end, side="left")])
                reach = min(end + (int(ahead[0]) if len(ahead) else SEGMENT), next_text, n)
                best = reach if len(ahead) or reach in (next_text, n) else start
                end = reach
            end = best
        yield start, end
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, their first bytes' positions, and where each text's words begin."""
    hashes, places = [], []
    for start, end in _cuts(data, offsets):
        piece = data[start:end]
        inside = ~_SPACE[piece]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        inner = offsets[np.searchsorted(offsets, start, "right"):np.searchsorted(offsets, end, "left")] - start
        begins[inner] = inside[inner]  # a text begins a new word
        ends = inside
        ends[:-1] &= ~inside[1:] | begins[1:]
        at, to = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_CODES[piece] * _power_table(_BASE, len(piece)), out=total[1:])
        hashes.append(mix((total[to] - total[at]) * _power_table(_INVERSE, len(piece))[at]))
        places.append(at + start)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    place = np.concatenate(places)
    return np.concatenate(hashes), place, np.searchsorted(place, offsets)


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` consecutive words of each text, and where each text's begin.

    A text with fewer words has one: its whole sequence. A text without words has none.
    """
    counts = np.diff(firsts)
    sizes = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    begins = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    out = np.zeros(begins[-1], dtype=np.uint64)
    factors = [np.uint64(pow(_BASE, 3 * k + 7, 1 << 64)) for k in range(size)]
    if len(words) >= size:
        whole = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for k, factor in enumerate(factors):
            whole += words[k:len(words) - size + 1 + k] * factor
        valid = np.ones(len(words), dtype=bool)  # a window must not reach into the next text
        for back in range(1, size):
            at = firsts[1:] - back
            valid[at[(at >= firsts[:-1])]] = False
        keep = np.repeat(counts >= size, sizes)
        out[keep] = mix(whole[valid[:len(whole)]])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[firsts[i]:firsts[i + 1]]
        total = np.uint64(len(own))
        with np.errstate(over="ignore"):
            for k, h in enumerate(own):
                total = total + h * factors[k]
        out[begins[i]] = mix(np.array([total]), salt=len(own))[0]
    return out, begins
