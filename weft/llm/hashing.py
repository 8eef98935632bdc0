"""Vectorised 64-bit hashes of the words, word runs and lines of many texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_STEP_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: a fixed random number for each byte value
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all 64 (one to one)."""
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, _U)
    out[:1] = 1
    return np.cumprod(out, dtype=_U)


class Spans:
    """Hashes of any stretches of a series of 64-bit codes, after one pass."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, _U)
        np.cumsum(codes * powers(_STEP, len(codes)), dtype=_U, out=self.sums[1:])
        self.back = powers(_STEP_INVERSE, len(self.sums))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the ends of the texts in
    them, with a leading 0. A NULL text has no bytes."""
    data = pc.fill_null(texts, "").cast(pa.large_binary())
    ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    held = data.buffers()[2]
    raw = np.frombuffer(held, np.uint8) if held and held.size else np.empty(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, ends: np.ndarray, gaps: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts in ``data`` start and end. Words lie
    between ``gaps`` (marked for each byte value; by default spaces and the
    controls 9 to 13) and the ends of texts."""
    inside = ~gaps[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, stops = ends[:-1][ends[:-1] < len(data)], ends[1:][ends[1:] > 0] - 1
    first[begins], last[stops] = inside[begins], inside[stops]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, A-Z read as a-z, and the ends
    of the texts among them."""
    data, ends = text_bytes(texts)
    starts, stops = word_spans(data, ends)
    return Spans(LOWER_CODES[data]).hashes(starts, stops), np.searchsorted(starts, ends)


def run_hashes(items: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` items inside each group, and the ends of
    the groups among them. A group with fewer items, but some, has one run."""
    counts = np.diff(ends)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    run_ends = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(run_ends[-1]) + np.repeat(ends[:-1] - run_ends[:-1], runs)
    lengths = np.repeat(np.minimum(counts, size), runs)
    total = lengths.astype(_U)
    weights = mix(np.arange(1, size + 1, dtype=_U)) | _U(1)
    for k in range(size):
        there = lengths > k
        total[there] += items[starts[there] + k] * weights[k]
    return mix(total), run_ends


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Each text's distinct word shingles as ascending 64-bit hashes."""
    hashes, ends = run_hashes(*word_hashes(texts), size)
    signed = hashes.view(np.int64)
    return [np.unique(signed[a:b]) for a, b in zip(ends[:-1], ends[1:])]
