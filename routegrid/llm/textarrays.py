"""Whole texts as flat numpy arrays, for operators that run inside Arrow tasks.

A batch of documents arrives as one UTF-8 buffer with offsets. The helpers
here find words and hash words, word n-grams and byte windows for the whole
buffer at once, so Python never loops over words or characters.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z are lower-cased. A null text is an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken together up to this many bytes; a longer text comes alone.
CHUNK_BYTES = 2_000_000
_CHUNK_ROWS = 1 << 16

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_LOWER_CODES = _CODES[LOWER]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


class _Powers:
    """Powers of a constant modulo 2**64, extended as longer buffers come."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.values = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            factors = np.full(max(n, CHUNK_BYTES + 1), self.base, dtype=np.uint64)
            factors[0] = 1
            self.values = np.multiply.accumulate(factors)
        return self.values[:n]


_UP, _DOWN = _Powers(_MULTIPLIER), _Powers(_INVERSE)


def text_chunks(
    batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yields (rows, bytes, offsets): text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = pc.fill_null(batch.column(text), "").cast(pa.large_string())
        sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            before = ends[at] - sizes[at]
            stop = max(at + 1, min(at + _CHUNK_ROWS, int(np.searchsorted(ends, before + limit, side="right"))))
            part = column.slice(at, stop - at)
            offsets = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset : part.offset + len(part) + 1]
            data = part.buffers()[2]
            data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
            yield batch.slice(at, stop - at), data[offsets[0] : offsets[-1]], offsets - offsets[0]
            at = stop


def prefix_sums(data: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Polynomial prefix sums; ``range_hash`` reads the hash of any range from them."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * _UP.upto(len(data)), out=out[1:])
    return out


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end), equal for equal bytes."""
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(sums))[starts])


def words(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, row) of every word; words never cross texts.

    ``between`` marks the byte values that stand between words."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~between[data]
    edge = inside[1:] != inside[:-1]
    starts, ends = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a text border inside a run of word bytes
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every lower-cased word, in text order."""
    starts, ends, row = words(data, offsets)
    return range_hash(prefix_sums(data, _LOWER_CODES), starts, ends), row


def ngram_hashes(hashes: np.ndarray, row: np.ndarray, rows: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every ``n``-word shingle; a text with fewer words gives
    its whole word sequence as one shingle, and a text without words none."""
    count = np.bincount(row, minlength=rows)
    first = np.concatenate([[0], np.cumsum(count)])[:-1]
    short = np.flatnonzero((count > 0) & (count < n))
    out = np.zeros(0, dtype=np.uint64)
    at = np.zeros(0, dtype=np.int64)
    if len(hashes) >= n:
        at = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :])
        out = hashes[at]
        for i in range(1, n):
            out = mix(out * np.uint64(_MULTIPLIER) + hashes[at + i])
    if not len(short):
        return out, row[at]
    alone = np.empty(len(short), dtype=np.uint64)
    for k, r in enumerate(short):
        value = np.uint64(count[r])
        with np.errstate(over="ignore"):
            for h in hashes[first[r] : first[r] + count[r]]:
                value = mix(np.array([value * np.uint64(_MULTIPLIER) + h]))[0]
        alone[k] = value
    return np.concatenate([out, alone]), np.concatenate([row[at], short])


def distinct_per_row(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of every row, ordered by row, then hash.

    Row number and hash share one sortable word, so hashes are cut to the bits
    that the row number leaves, at least 48; one row alone keeps all 64."""
    bits = max(0, int(rows - 1).bit_length())
    if not bits:
        return np.unique(hashes), np.zeros(len(np.unique(hashes)), dtype=np.int64)
    packed = (row.astype(np.uint64) << np.uint64(64 - bits)) | (hashes >> np.uint64(bits))
    packed = np.unique(packed)
    return packed << np.uint64(bits), (packed >> np.uint64(64 - bits)).astype(np.int64)
