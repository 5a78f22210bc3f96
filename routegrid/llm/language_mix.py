"""Languages of documents, which may mix several.

Every language has a distribution over letter trigrams, counted over all documents
that the model learns from. A text is seen as a mixture of these distributions, and
expectation-maximisation finds the share of each language. Languages join the mixture
one by one, the most promising first, as long as the likelihood grows by more than a
penalty for one more share (the Bayesian information criterion). Each letter stands in
three trigrams, so a text counts as a third of its trigrams in that comparison.

Trigrams are those of lower-case words with a blank on both sides; letters are Unicode
letters with their marks, and all else parts words. Trigrams fall into ``BUCKETS``
classes by a hash, so the model has that many numbers for each language whatever the
corpus holds. A small part of each distribution is that of all languages together.

Whole texts are read, in one pass to learn and one to predict. A text that is null or
has no letter is ``und`` with score 0, and so is every text when nothing can be learned.
Where languages are equally likely, as for a script that no learned text has, the one
with more learned trigrams wins, then the smaller name. Repeated rows are learned from
and answered each time; a null doc_id is passed on. Documents without a language
are not learned from. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routegrid.llm.textarrays import CHUNK_BYTES, mix, text_chunks

UNKNOWN = "und"
BUCKETS = 1 << 16
#: The part of every language's distribution that all languages share.
SHARED = 0.02
#: Expectation-maximisation ends when no share moves by more than this.
STEADY = 1e-3
MOST_STEPS = 50
_BLANK = np.uint64(32)


def _words(text: Column) -> Column:
    """Lower-case words with a blank before, between and after them."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "), F.lit(" "))


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Text number times BUCKETS plus bucket of every trigram of UTF-8 texts."""
    letters = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    # A word's trigrams have a letter in the middle, so none spans two words or texts.
    within = b != _BLANK
    code = (a[within] << np.uint64(42)) | (b[within] << np.uint64(21)) | c[within]
    return row[1:-1][within] * BUCKETS + (mix(code) >> np.uint64(48)).astype(np.int64)


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and count of the trigrams of texts made by ``_words``.
    A long text, which comes alone, is counted piece by piece."""
    if len(offsets) > 2 or len(data) <= CHUNK_BYTES:
        key, count = np.unique(_trigrams(data, offsets), return_counts=True)
        return key // BUCKETS, key % BUCKETS, count
    total = np.zeros(BUCKETS, dtype=np.int64)
    letters = np.flatnonzero((data & 0xC0) != 0x80)  # where each letter begins
    for at in range(0, len(letters), CHUNK_BYTES):
        # Two letters more, so that each trigram is in one piece.
        end = letters[at + CHUNK_BYTES + 2] if at + CHUNK_BYTES + 2 < len(letters) else len(data)
        piece = data[letters[at] : end]
        total += np.bincount(_trigrams(piece, np.array([0, len(piece)])), minlength=BUCKETS)
    seen = np.flatnonzero(total)
    return np.zeros(len(seen), dtype=np.int64), seen, total[seen]


class LanguageModel:
    """Trigram distributions of the learned languages, the most frequent language first."""

    def __init__(self, names: list[str], counts: np.ndarray):
        order = sorted(range(len(names)), key=lambda i: (-counts[i].sum(), names[i]))
        self.names = [names[i] for i in order]
        counts = counts[order].astype(np.float64)
        every = (counts.sum(axis=0) + 1) / (counts.sum() + BUCKETS)
        own = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
        # One row for each bucket, since texts look up buckets.
        self.chances = ((1 - SHARED) * own + SHARED * every).T.astype(np.float32)

    def shares(self, row: np.ndarray, bucket: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
        """The share of every language in each of ``rows`` texts; 0 without trigrams."""
        return _Mixtures(row, self.chances[bucket], count.astype(np.float64), rows).selected()


class _Mixtures:
    """Mixtures of languages for many texts at once, one line per text and trigram."""

    def __init__(self, row: np.ndarray, chances: np.ndarray, count: np.ndarray, rows: int):
        self.rows, self.size = rows, np.bincount(row, weights=count, minlength=rows)
        self.row, self.chances, self.count = row, chances, count

    def _lines_of(self, active: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = active[self.row]
        return self.row[at], self.chances[at], self.count[at]

    def _per_text(self, row: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights=values, minlength=self.rows)

    def _fit(self, shares: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Shares that make the active texts most likely, among languages with a share."""
        shares, active = shares.copy(), active.copy()
        used = np.flatnonzero(shares[active].any(axis=0))
        for _ in range(MOST_STEPS):
            if not active.any():
                break
            row, chances, count = self._lines_of(active)
            part = shares[row][:, used] * chances[:, used]
            part *= (count / part.sum(axis=1))[:, None]
            now = np.column_stack([self._per_text(row, part[:, i]) for i in range(len(used))])[active] / self.size[active, None]
            moved = np.abs(now - shares[np.ix_(active, used)]).max(axis=1)
            shares[np.ix_(active, used)] = now
            active[np.flatnonzero(active)[moved <= STEADY]] = False
        return shares

    def _likelihood(self, shares: np.ndarray, active: np.ndarray) -> np.ndarray:
        row, chances, count = self._lines_of(active)
        return self._per_text(row, count * np.log((shares[row] * chances).sum(axis=1)))

    def selected(self) -> np.ndarray:
        languages = self.chances.shape[1]
        alone = np.column_stack([self._per_text(self.row, self.count * np.log(self.chances[:, i])) for i in range(languages)])
        shares = np.zeros((self.rows, languages))
        active = self.size > 0
        shares[active, alone.argmax(axis=1)[active]] = 1
        likelihood = alone.max(axis=1)
        penalty = 1.5 * np.log(np.maximum(2, self.size / 3))
        for _ in range(languages - 1):
            row, chances, count = self._lines_of(active)
            weight = count / (shares[row] * chances).sum(axis=1)
            slope = np.column_stack([self._per_text(row, weight * chances[:, i]) for i in range(languages)])
            slope[shares > 0] = 0
            # The likelihood is concave, so a further language gains no more than this.
            active &= slope.max(axis=1) - self.size > penalty
            if not active.any():
                break
            more = shares.copy()
            more[active] *= 0.8
            more[active, slope.argmax(axis=1)[active]] = 0.2
            more = self._fit(more, active)
            gained = self._likelihood(more, active)
            active &= gained - likelihood > penalty
            shares[active], likelihood[active] = more[active], gained[active]
        return shares


def learn_languages(docs: DataFrame, learn_from: Column) -> LanguageModel | None:
    """Trigram distributions of all languages that ``learn_from`` leaves."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for rows, data, offsets in text_chunks(batches, "words"):
            row, bucket, n = trigram_counts(data, offsets)
            names, language = np.unique(rows.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            counts = np.bincount(language[row] * BUCKETS + bucket, weights=n, minlength=len(names) * BUCKETS)
            for name, more in zip(names.tolist(), counts.astype(np.int64).reshape(-1, BUCKETS), strict=True):
                totals[name] = totals.get(name, 0) + more
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(seen), "bucket": seen, "n": total[seen]})

    learned = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = (
        learned.select("lang", _words(F.col("text")).alias("words"))
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # as many rows as buckets for each language, at most
    )
    if found.empty:
        return None
    names = sorted(found["lang"].unique())
    counts = np.zeros((len(names), BUCKETS), dtype=np.int64)
    counts[np.searchsorted(names, found["lang"]), found["bucket"]] = found["n"]
    return LanguageModel(names, counts)


def detect_languages(docs: DataFrame, model: LanguageModel | None, keep: dict[str, str]) -> DataFrame:
    """The columns in ``keep`` (name and type) with lang_pred, score, which is the share
    of that language in the text, and languages, all those found with their shares."""
    found_type = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
    schema = ", ".join(f"{c} {t}" for c, t in keep.items())
    schema += ", lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast.value
        for rows, data, offsets in text_chunks(batches, "words"):
            shares = model.shares(*trigram_counts(data, offsets), rows.num_rows) if model else np.zeros((rows.num_rows, 1))
            best, score = shares.argmax(axis=1), shares.max(axis=1)
            mixed = [
                [{"lang": model.names[i], "share": text[i]} for i in np.argsort(-text, kind="stable") if text[i] > 0] for text in shares
            ]
            names = [model.names[i] if s > 0 else UNKNOWN for i, s in zip(best, score, strict=True)]
            columns = [rows.column(c) for c in keep] + [pa.array(names, pa.string()), pa.array(np.minimum(score, 1)), pa.array(mixed, found_type)]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "lang_pred", "score", "languages"])

    return docs.select(*keep, _words(F.col("text")).alias("words")).mapInArrow(detect, schema)


def languages_by_document(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and languages of every document.

    Held out from learning are documents whose crc32 of doc_id, written as text, leaves
    1 when divided by 3.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text", "lang")
    model = learn_languages(rows, ~F.col("held_out"))
    return detect_languages(rows, model, {"doc_id": "long", "held_out": "boolean"})
