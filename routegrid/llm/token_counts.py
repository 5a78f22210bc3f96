"""Token counts of whole texts for a tokenizer file of the ``tokenizers`` library.

A text of ordinary length is counted in one piece. A huge one is encoded as
overlapping windows, each with the character offsets of its tokens. Two
neighbouring windows are spliced at a place where both end a token and where
that proves that the whole text has the same tokens:

* Between two words as the tokenizer splits them: it reads from left to right, so what
  follows such a place depends on nothing before it.
* Inside a word, for byte pair encodings, if the next token is the same in both windows.
  Tokens are the encoding of a word exactly if every two neighbours are that of their
  own text, and here each two neighbours stand together in one of the windows.

Where an overlap holds no such place, it is widened; if that does not help, the windows
are joined into one of twice the size and encoded again. So a text without any such
place costs about three times its length, and other texts little more than once.

Tokenizers that drop white space treat every word alone. For those, texts of
ordinary length are counted word by word: each distinct word is encoded once
per worker and its count is added up by array lookups.

A null or empty text has no tokens. Strings of special tokens inside a text
are treated as the library does by default. An empty table gives no rows, and rows
given twice or without doc_id are counted like any other.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from routegrid.llm.textarrays import prefix_sums, range_hash, text_chunks, words

#: Texts of more characters than this are encoded window by window.
HUGE_TEXT = 1 << 16
WINDOW = 1 << 14
OVERLAP = 1 << 9
#: Distinct words a worker remembers before it starts afresh.
_MEMORY = 2_000_000

#: So many characters before a window's end, what follows cannot change how words are split.
_MARGIN = 16


@dataclass
class Tokens:
    """The tokens of a window: places in the whole text, ids and the words they belong to."""

    start: np.ndarray
    end: np.ndarray
    number: np.ndarray
    word: np.ndarray

    def borders(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where tokens meet: the place, whether words do too, and where the next word ends."""
        between = self.word[1:] != self.word[:-1]
        last = np.append(between, True)  # the last token of each word
        word_end = self.end[np.flatnonzero(last)][np.cumsum(last) - last]
        clean = self.end[:-1] <= self.start[1:]  # a character's bytes may be several tokens
        return np.where(clean, self.end[:-1], -1), between, word_end[1:]


def _splice(text: str, left: Tokens, right: Tokens, low: int, high: int, inside_words: bool) -> int | None:
    """The last place in (low, high) from which the tokens of ``right`` follow those of ``left``."""
    if len(left.end) < 2 or len(right.end) < 2:
        return None
    (here, words_here, ends_here), (there, words_there, ends_there) = left.borders(), right.borders()
    places, i, j = np.intersect1d(here, there, return_indices=True)
    # A word that reaches the end of the left window may go on in the right one.
    same_word = (ends_here[i] == ends_there[j]) | ((ends_here[i] >= high) & (ends_there[j] >= high))
    same_next = (left.number[i + 1] == right.number[j + 1]) & (left.end[i + 1] == right.end[j + 1])
    inside = ~words_here[i] & ~words_there[j] & same_word & same_next & inside_words
    between = words_here[i] & words_there[j] & (places < high - _MARGIN)
    for k in np.flatnonzero((inside | between) & (places > low) & (places < high))[::-1]:
        before, after = text[places[k] - 1], text[places[k]]
        # White space and digits may be split by what comes much later.
        if inside[k] or not (before.isspace() or (before.isnumeric() and after.isnumeric())):
            return int(places[k])
    return None


def spliced_count(
    text: str, encode: Callable[[str, int], Tokens], window: int = WINDOW, overlap: int = OVERLAP, inside_words: bool = False
) -> int:
    """Number of tokens of ``text``, encoded in overlapping windows.

    ``encode`` takes a window's text and place. ``inside_words`` says that the tokenizer
    is a byte pair encoding."""
    count, done = 0, -1  # tokens that end at or before ``done`` are counted
    lo, hi, wide = 0, min(len(text), window), overlap
    here = encode(text[:hi], 0)
    while hi < len(text):
        if wide > 8 * overlap or wide >= hi - lo:
            hi, wide = min(len(text), lo + 2 * (hi - lo)), overlap
            here = encode(text[lo:hi], lo)
            continue
        next_lo, next_hi = hi - wide, min(len(text), hi - wide + max(window, 2 * wide))
        there = encode(text[next_lo:next_hi], next_lo)
        place = _splice(text, here, there, max(next_lo, done), hi, inside_words)
        if place is None:
            wide *= 8
            continue
        count += int(np.count_nonzero((here.end > done) & (here.end <= place)))
        done, lo, hi, here, wide = place, next_lo, next_hi, there, overlap
    return count + int(np.count_nonzero(here.end > done))


class TokenCounter:
    """Counts tokens with one tokenizer; remembers the counts of distinct words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(definition)["model"]
        self.merges_pairs = model.get("type") == "BPE" or "merges" in model
        self.known = np.zeros(0, dtype=np.uint64)
        self.counts = np.zeros(0, dtype=np.int64)

    def tokens(self, text: str, at: int) -> Tokens:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        places = np.array(found.offsets, dtype=np.int64).reshape(-1, 2) + at
        words = [-1 if w is None else w for w in found.word_ids]
        return Tokens(places[:, 0], places[:, 1], np.array(found.ids, dtype=np.int64), np.array(words, dtype=np.int64))

    def spliced(self, text: str) -> int:
        return spliced_count(text, self.tokens, inside_words=self.merges_pairs)

    def sizes(self, texts: list[str]) -> np.ndarray:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter((len(e) for e in encoded), dtype=np.int64, count=len(texts))

    def by_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Token counts of all texts of a chunk, word by word."""
        starts, ends, row = words(data, offsets)
        unique, first, inverse = np.unique(
            range_hash(prefix_sums(data), starts, ends), return_index=True, return_inverse=True
        )
        at = np.searchsorted(self.known, unique)
        new = np.ones(len(unique), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != unique[inside]
        if new.any():
            raw = data.tobytes()
            fresh = self.sizes([raw[starts[i] : ends[i]].decode() for i in first[new]])
            if len(self.known) > _MEMORY:
                self.known, self.counts = unique[~new], self.counts[at[~new]]
            known = np.concatenate([self.known, unique[new]])
            order = np.argsort(known, kind="stable")
            self.known, self.counts = known[order], np.concatenate([self.counts, fresh])[order]
            at = np.searchsorted(self.known, unique)
        return np.bincount(row, weights=self.counts[at][inverse], minlength=len(offsets) - 1).astype(np.int64)


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, drops_white_space: bool = False, limit: int = 2048) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and whether they exceed ``limit``.

    ``drops_white_space`` says that the tokenizer splits texts at white space and
    gives no token for it; leave it out when in doubt.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for rows, data, offsets in text_chunks(batches):
            sizes = np.diff(offsets)
            huge = np.flatnonzero(sizes > HUGE_TEXT)
            if len(huge) == len(sizes):
                tokens = np.zeros(len(sizes), dtype=np.int64)
            elif drops_white_space:
                tokens = counter.by_word(data, offsets)
            else:
                tokens = counter.sizes([data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:])])
            for i in huge:
                tokens[i] = counter.spliced(data[offsets[i] : offsets[i + 1]].tobytes().decode())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes), pa.array(tokens)], names=["doc_id", "n_bytes", "n_tokens"]
            )

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
