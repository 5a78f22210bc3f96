"""Benchmark decontamination: finds benchmark texts inside documents, with edits.

Texts are compared without case and with white space runs as one space. A
benchmark text of n characters counts as leaked where a stretch of a document
lies within ``max_error * n`` edits of it (insertions, deletions, changes).

Such a stretch shares at least ``n - q + 1 - q * edits`` character q-grams with
the text (the q-gram lemma), on diagonals no further apart than the edits.
Shared q-grams are therefore counted in overlapping bands of diagonals, only
bands that reach the bound are kept, and a banded alignment decides. A text so short
that its edits could break all its q-grams is looked up by shorter ones.

Documents are scanned where they lie. The benchmark goes to them in blocks of
bounded size, one pass for each block, so it may be of any size.

Benchmark texts shorter than ``q`` characters, empty or null match nothing. A
null or empty document holds nothing. Repeated benchmark rows report each of
their item_ids. Columns other than the ids and texts are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegrid.llm.textarrays import IS_SPACE, LOWER, prefix_sums, range_hash, text_chunks
from routegrid.session import free_name, numbered

Q = 8
MAX_ERROR = 0.08
#: Characters of benchmark text that one pass over the documents carries.
BLOCK_CHARS = 4_000_000
_FILTER_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
LEAK_SCHEMA = "doc_id long, item_id long, first_byte long, end_byte long, edits int"


def _plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower case, one space for each run of white space: bytes, offsets, and
    the original position of each byte."""
    space = IS_SPACE[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    starts = offsets[:-1][offsets[:-1] < len(data)]
    keep[starts] = True
    at = np.flatnonzero(keep)
    return np.where(space, 32, LOWER[data])[at].astype(np.uint8), np.concatenate([[0], np.cumsum(keep)])[offsets], at


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    """Hashes of the q-grams starting at each byte."""
    if q == 8 and len(data) >= q:  # eight bytes are one number
        numbers = np.ndarray(len(data) - q + 1, dtype=np.uint64, buffer=np.ascontiguousarray(data), strides=(1,))
        return numbers * _SPREAD
    at = np.arange(max(0, len(data) - q + 1))
    return range_hash(prefix_sums(data), at, at + q)


def fewest_edits(pattern: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the stretch of ``text`` nearest to ``pattern``, or None
    beyond ``most`` edits. ``text`` is the band's stretch, little longer than the
    pattern, so each row of the alignment spans the whole band."""
    n = len(text)
    steps = np.arange(n + 1)
    cost, start = np.zeros(n + 1, dtype=np.int64), steps.copy()
    for i, c in enumerate(pattern, 1):
        change = np.concatenate([[i], cost[:-1] + (text != c)])
        best = np.minimum(change, cost + 1)
        came = np.where(change <= cost + 1, np.concatenate([[0], start[:-1]]), start)
        # Insertions carry a cost rightwards, one edit a step.
        run = np.minimum.accumulate((best - steps) * (n + 1) + steps)
        source = run % (n + 1)
        cost, start = run // (n + 1) + steps, came[source]
        if cost.min() > most:
            return None
    end = int(np.argmin(cost))
    return (int(cost[end]), int(start[end]), end) if cost[end] <= most else None


def _texts_by_gram(items: pd.DataFrame, q: int, max_error: float) -> dict[int, list[tuple[int, np.ndarray]]]:
    """Ids and plain texts of the items by the length of the q-grams that find them: ``q``,
    or fewer where n edits could break all of them, as n + 1 stretches never break at once."""
    batch = pa.RecordBatch.from_arrays([pa.array(items["text"], pa.large_string())], names=["text"])
    ids, done, found = items["item_id"].to_numpy(), 0, {}
    for rows, data, offsets in text_chunks(iter([batch])):
        data, offsets, _ = _plain(data, offsets)
        for i in range(rows.num_rows):
            text = data[offsets[i] : offsets[i + 1]]
            if len(text) >= q:
                length = max(1, min(q, len(text) // (int(len(text) * max_error) + 1)))
                found.setdefault(length, []).append((int(ids[done + i]), text))
        done += rows.num_rows
    return found


class _Patterns:
    """Benchmark texts with the index of their q-grams."""

    def __init__(self, texts: list[tuple[int, np.ndarray]], q: int, max_error: float):
        self.q, self.ids, self.texts = q, [i for i, _ in texts], [t for _, t in texts]
        grams = [_grams(t, q) for t in self.texts]
        item = [np.full(len(g), i) for i, g in enumerate(grams)]
        place = [np.arange(len(g)) for g in grams]
        none = [np.zeros(0, dtype=np.int64)]
        grams = np.concatenate(grams or none).astype(np.uint64)
        item, place = np.concatenate(item or none), np.concatenate(place or none)
        order = np.argsort(grams, kind="stable")
        self.grams, self.item, self.place = grams[order], item[order], place[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.grams >> np.uint64(64 - _FILTER_BITS)] = True
        sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.edits = np.floor(sizes * max_error).astype(np.int64)
        self.shared = np.maximum(1, sizes - q + 1 - q * self.edits)

    def leaks(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(row, item_id, first byte, end byte, edits) of every leak in a chunk."""
        plain, bounds, origin = _plain(data, offsets)
        grams = _grams(plain, self.q)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.grams, grams[at])
        high = np.searchsorted(self.grams, grams[at], side="right")
        many = high - low
        index = np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        at = np.repeat(at, many)
        item, diagonal = self.item[index], at - self.place[index]
        row = np.searchsorted(bounds, at, side="right") - 1
        # Bands start at every multiple of the edits and are twice as wide, so
        # the diagonals of any stretch within the edits share a band.
        width = self.edits[item] + 1
        band = (diagonal + len(plain)) // width
        many_bands = 2 * len(plain) + 2
        pair = (row * len(self.ids) + item) * many_bands
        keys, shared = np.unique(np.concatenate([pair + band, pair + np.maximum(0, band - 1)]), return_counts=True)
        pair, band = keys // many_bands, keys % many_bands
        reached = np.flatnonzero(shared >= self.shared[pair % len(self.ids)]) if len(keys) else []
        found = set()
        for k in reached:
            r, i = divmod(int(pair[k]), len(self.ids))
            edits, pattern = int(self.edits[i]), self.texts[i]
            first = int(band[k]) * (edits + 1) - len(plain)
            a = max(int(bounds[r]), first - edits)
            b = min(int(bounds[r + 1]), first + 2 * (edits + 1) + len(pattern) + edits)
            best = fewest_edits(pattern, plain[a:b], edits)
            if best:
                before = int(offsets[r])
                ends = int(origin[a + best[1]]) - before, int(origin[a + best[2] - 1]) + 1 - before
                found.add((r, self.ids[i], *ends, best[0]))
        return sorted(found)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, q: int = Q, max_error: float = MAX_ERROR, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """A row for every benchmark text found in a document: doc_id, item_id, the
    stretch's first byte and the byte after it, and its edits."""
    items = benchmark.select("item_id", "text").where(F.col("item_id").isNotNull() & (F.length("text") >= q))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    found = None
    for n in range(max(1, blocks)):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(max(1, blocks))) == n).toPandas()

        def leaks(batches: Iterator[pa.RecordBatch], block: pd.DataFrame = block) -> Iterator[pa.RecordBatch]:
            patterns = [_Patterns(texts, length, max_error) for length, texts in _texts_by_gram(block, q, max_error).items()]
            for rows, data, offsets in text_chunks(batches):
                ids = rows.column("doc_id").to_pylist()
                out = [(ids[r], *rest) for p in patterns for r, *rest in p.leaks(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 5, [pa.int64()] * 4 + [pa.int32()])],
                    names=["doc_id", "item_id", "first_byte", "end_byte", "edits"],
                )

        part = docs.select("doc_id", "text").mapInArrow(leaks, LEAK_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their columns, that hold no benchmark text. Rows may share
    a doc_id or have none."""
    row = free_name(docs, "_row")
    rows = numbered(docs, row)
    leaks = find_leaks(rows.select(F.col(row).alias("doc_id"), "text"), benchmark)
    return rows.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*docs.columns)
