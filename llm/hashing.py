"""Vectorised words, rolling hashes and minimizers over Arrow string batches.

All functions work on the concatenated UTF-8 bytes of a batch of texts, so the
cost per word is a few numpy operations and no Python object is made for it.
Hashes are 64-bit with wrap-around arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F | 1)
WORD_BASE_INVERSE = np.uint64(pow(int(WORD_BASE), -1, 1 << 64))
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Everything in ASCII but letters and digits.
MARKS = np.zeros(256, bool)
MARKS[[i for i in range(128) if not chr(i).isalnum()]] = True
#: Bytes of text that are worked on at a time; the arrays behind one byte take about 60 more.
PIECE_BYTES = 1 << 20
#: The same where whole texts are kept together; small arrays stay in the processor's cache.
BATCH_BYTES = 1 << 18
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The batch's bytes and the n + 1 offsets of its texts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a batch of about BATCH_BYTES each, with the index of their first text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = text_bytes(texts)[1][1:] if len(texts) else np.zeros(0, np.int64)
    start = 0
    while start < len(texts):
        least = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, least + BATCH_BYTES, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def segments(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Like ``pieces``, but texts longer than a piece are cut at white space.

    Yields the text number of each segment and the segments, in order. Only a
    single word longer than a piece makes a piece longer.
    """
    raw, offsets = text_bytes(texts)
    cuts, owners = [offsets], [np.arange(len(texts))]
    for i in np.flatnonzero(np.diff(offsets) > PIECE_BYTES).tolist():
        at, end = int(offsets[i]) + PIECE_BYTES, int(offsets[i + 1])
        while at < end:
            space = np.flatnonzero(SPACES[raw[at : min(end, at + PIECE_BYTES)]])
            if len(space):
                at += int(space[0])
                cuts.append([at])
                owners.append([i])
            at += PIECE_BYTES
    ends = np.sort(np.concatenate(cuts).astype(np.int64), kind="stable")
    owner = np.sort(np.concatenate(owners))
    start = 0
    while start < len(owner):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PIECE_BYTES, side="right")) - 1)
        part = raw[ends[start] : ends[stop]]
        places = np.ascontiguousarray(ends[start : stop + 1] - ends[start])
        yield owner[start:stop], pa.LargeStringArray.from_buffers(stop - start, pa.py_buffer(places), pa.py_buffer(part))
        start = stop


def prefix_hashes(values: np.ndarray, base: np.uint64) -> np.ndarray:
    """Running sums of value * base**position, with a leading zero."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=out[1:])
    return out


class Words:
    """The words of a batch of texts: byte starts and ends, hashes, and word offsets per text.

    A word is a longest run of bytes that are no separators, by default ASCII
    white space; words never cross texts. ``lower`` hashes A-Z as a-z.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, separators: np.ndarray = SPACES):
        self.raw, self.offsets = text_bytes(texts)
        inside = np.zeros(len(self.raw) + 2, bool)
        inside[1:-1] = ~separators[self.raw]
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.raw))]
        joined = cuts[inside[cuts] & inside[cuts + 1]]  # a word on either side of a text's end
        starts[joined] = ends[joined] = True
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends)
        self.first = np.searchsorted(self.starts, self.offsets)
        data = LOWER[self.raw] if lower else self.raw
        sums = prefix_hashes(data.astype(np.uint64) + np.uint64(1), BASE)
        inverse = powers(BASE_INVERSE, len(self.raw) + 1)
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def windows(self, k: int) -> np.ndarray:
        """The hash of the k words from each word on, over the whole batch.

        Windows that cross a text's end are included; see ``inside``.
        """
        return window_hashes(self.hashes, k, WORD_BASE, WORD_BASE_INVERSE)


def window_hashes(values: np.ndarray, k: int, base: np.uint64, inverse: np.uint64) -> np.ndarray:
    """Hashes of all windows of k consecutive values."""
    if len(values) < k:
        return np.zeros(0, np.uint64)
    sums = prefix_hashes(values, base)
    return mix((sums[k:] - sums[:-k]) * powers(inverse, len(values) - k + 1))


def sliding_min(values: np.ndarray, w: int) -> np.ndarray:
    """The smallest of each w consecutive values, by doubling the span."""
    out, span = values, 1
    while span * 2 <= w:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[: len(out) - (w - span)], out[w - span :]) if w > span else out


def minimizers(hashes: np.ndarray, w: int) -> np.ndarray:
    """Positions that hold the smallest hash of some w consecutive positions.

    Equal content always yields the same relative positions: a position is
    chosen by value alone, so ties choose every tied position.
    """
    if len(hashes) < w:
        return np.zeros(0, np.int64)
    least = sliding_min(hashes, w)
    # a position is chosen if it equals the smallest value of a window that holds it
    most = np.zeros(len(hashes) + w - 1, np.uint64)
    most[w - 1 : w - 1 + len(least)] = least
    return np.flatnonzero(hashes == ~sliding_min(~most, w))
