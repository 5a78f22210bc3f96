"""Suffix arrays by the difference-cover method, with numpy sorts.

Positions 1 and 2 modulo 3 are the sample. Their triples of symbols are sorted
and named; while names repeat, the order of the sample is that of the suffixes
of the string of names, found by recursion. The remaining suffixes sort by
their first symbol and the sampled suffix after it, and are merged in.
"""

from __future__ import annotations

import numpy as np


def _names(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and each key's dense rank from 1."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    names = np.empty(len(keys), dtype=np.int64)
    names[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return order, names


def _pairs(first: np.ndarray, second: np.ndarray, width: int) -> np.ndarray:
    """One number for each pair, in the order of the pairs; ``second < width``."""
    if len(first) and int(first.max()) >= (1 << 62) // width:
        first = _names(first)[1]
    return first * width + second


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Symbols are integers from 1 up."""
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    s = np.concatenate([symbols, np.zeros(3, dtype=np.int64)]).astype(np.int64)
    width = int(s.max()) + 1
    # One position past the end joins the sample if it is needed to keep the
    # two halves of the string of names apart.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = _pairs(_pairs(s[sample], s[sample + 1], width), s[sample + 2], width)
    order, names = _names(triples)
    if names[order[-1]] < len(sample):
        order = suffix_array(names)
    sampled = sample[order]
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)
    sampled = sampled[sampled < n]

    ranks = len(sampled) + 2
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_pairs(s[rest], rank[rest + 1], ranks), kind="stable")]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before_ones = np.searchsorted(s[ones] * ranks + rank[ones + 1], s[rest] * ranks + rank[rest + 1])
    both = np.concatenate([twos, rest])
    keys = _pairs(_pairs(s[both], s[both + 1], width), rank[both + 2], ranks)
    before_twos = np.searchsorted(keys[: len(twos)], keys[len(twos) :])
    place = np.arange(len(rest)) + before_ones + before_twos
    out = np.empty(n, dtype=np.int64)
    taken = np.zeros(n, dtype=bool)
    taken[place] = True
    out[place] = rest
    out[~taken] = sampled
    return out
