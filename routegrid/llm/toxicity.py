"""Toxicity scores: boosted trees over dense text features, then calibration.

Features of a text, all rates so that its length does not matter: weight and
density of words from a lexicon, lexicon words close to a second-person
pronoun, lexicon words that only show once digits and symbols are read as the
letters they stand for, words mixing letters with digits or symbols, capitals,
shouted words, exclamation and question marks, other punctuation, and the
logarithm of the number of words.

The lexicon holds common insults and what the labels teach: words clearly more
frequent in texts labelled toxic.
Gradient-boosted trees are fitted on one part of the labelled texts, and an
isotonic regression on another part turns their output into a probability.

Models are fitted on at most ``MAX_LABELLED`` labelled texts, chosen by a hash
of doc_id; every text is scored, whole. A null or empty text has no words and
gets the score that the model gives to such texts. Without labelled texts of
both kinds, every score is the share of toxic labels, or 0 without labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routegrid.llm.textarrays import LOWER, distinct_per_row, prefix_sums, range_hash, text_chunks, words
from routegrid.session import ensure_checkpoint_dir, free_name, numbered

MAX_LABELLED = 20_000
LEXICON_SIZE = 2_000
#: A lexicon word stands in this share of the toxic texts at least, and in so
#: many times larger a share of them than of the others.
MIN_SHARE, MIN_RATIO = 0.01, 8.0
NEAR_WORDS = 5
REJECT_FROM = 0.7

#: Common insults in English, German, French and Spanish; they help where labels are few.
INSULTS = """
abschaum arschloch bastard blödmann bête clown coward crap creep cretin débile degenerate dimwit disgusting dreck dumb
dummkopf enculé estúpido filth filthy fool freak garbage gilipollas hideous idiot idiota idiote imbecile imbécil jerk
liar loser lunatic moron obnoxious ordure parasite pathetic pig puta repulsive salaud scum scumbag stupid trash trottel
ugly useless vermin vile weirdo widerlich worthless wretch
""".split()
#: Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "u", "ur", "du", "dich", "dir", "dein", "deine", "tu", "te", "toi", "vous", "ti", "usted"]
#: Letters that digits and symbols stand for in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
FEATURES = ["weight", "density", "near", "disguised", "mixed", "capitals", "shouted", "marks", "punctuation", "length"]

_bytes = np.arange(256)
_LETTER = ((LOWER >= 97) & (LOWER <= 122)) | (_bytes >= 128)
_UPPER = (_bytes >= 65) & (_bytes <= 90)
_MARK = np.isin(_bytes, list(b"!?"))
_PUNCTUATION = (_bytes > 32) & (_bytes < 127) & ~_LETTER & ~((_bytes >= 48) & (_bytes <= 57)) & ~_MARK
# Words here hold letters, digits and the symbols of disguises.
_BETWEEN = ~(_LETTER | np.isin(_bytes, list(b"0123456789@$")))
_PLAIN = LOWER.copy()
for _from, _to in DISGUISES.items():
    _PLAIN[ord(_from)] = ord(_to)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """48-bit word hashes, the precision that ``distinct_per_row`` keeps."""
    return range_hash(prefix_sums(data), starts, ends) & ~np.uint64(0xFFFF)


def _hashes_of(terms: list[str]) -> np.ndarray:
    encoded = [np.frombuffer(t.encode(), dtype=np.uint8) for t in terms]
    return np.sort(np.concatenate([_hash(e, np.array([0]), np.array([len(e)])) for e in encoded]))


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key stands in the sorted table, and where."""
    if not len(table):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


def _text_features(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray, weights: np.ndarray, you: np.ndarray) -> np.ndarray:
    rows = len(offsets) - 1
    starts, ends, row = words(data, offsets, _BETWEEN)
    n = np.maximum(1, np.bincount(row, minlength=rows))
    size = np.maximum(1, np.diff(offsets))

    def per_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights=values, minlength=rows)

    def per_byte(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

    hashes = _hash(LOWER[data], starts, ends)
    hit, at = _lookup(lexicon, hashes)
    plain, plain_at = _lookup(lexicon, _hash(_PLAIN[data], starts, ends))
    disguised = plain & ~hit
    weight = np.where(hit, weights[at] if len(weights) else 0, np.where(plain, weights[plain_at] if len(weights) else 0, 0))
    addressed = np.concatenate([[0], np.cumsum(_lookup(you, hashes)[0])])
    first = np.searchsorted(row, np.arange(rows))
    last = np.searchsorted(row, np.arange(rows), side="right")
    index = np.arange(len(row))
    near = addressed[np.minimum(index + NEAR_WORDS + 1, last[row])] > addressed[np.maximum(index - NEAR_WORDS, first[row])]
    letters, upper = np.concatenate([[0], np.cumsum(_LETTER[data])]), np.concatenate([[0], np.cumsum(_UPPER[data])])
    n_letters = letters[ends] - letters[starts]
    mixed = (n_letters > 0) & (n_letters < ends - starts)
    shouted = (upper[ends] - upper[starts] == ends - starts) & (ends - starts > 1)
    return np.column_stack(
        [
            per_row(weight) / np.sqrt(n),
            per_row(hit | plain) / n,
            per_row((hit | plain) & near) / n,
            per_row(disguised) / n,
            per_row(mixed) / n,
            per_byte(_UPPER),
            per_row(shouted) / n,
            per_byte(_MARK),
            per_byte(_PUNCTUATION),
            np.log1p(np.bincount(row, minlength=rows)),
        ]
    )


def text_features(docs: DataFrame, lexicon: np.ndarray, weights: np.ndarray, keep: dict[str, str]) -> DataFrame:
    """The feature columns of every text, beside the columns named in ``keep``."""
    you = _hashes_of(SECOND_PERSON)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            values = _text_features(data, offsets, lexicon, weights, you)
            yield pa.RecordBatch.from_arrays(
                [rows.column(c) for c in keep] + [pa.array(v) for v in values.T], names=[*keep, *FEATURES]
            )

    schema = ", ".join([f"{c} {t}" for c, t in keep.items()] + [f"{c} double" for c in FEATURES])
    return docs.select(*keep, "text").mapInArrow(features, schema)


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and weights (log ratios) of the words that mark toxic texts."""

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            starts, ends, row = words(data, offsets, _BETWEEN)
            hashes, row = distinct_per_row(_hash(LOWER[data], starts, ends), row, rows.num_rows)
            toxic = rows.column("toxic").to_numpy(zero_copy_only=False)[row]
            word, inverse = np.unique(hashes & ~np.uint64(0xFFFF), return_inverse=True)
            bad = np.bincount(inverse, weights=toxic, minlength=len(word)).astype(np.int64)
            every = np.bincount(inverse, minlength=len(word))
            yield pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array(bad), pa.array(every)], names=["word", "bad", "every"]
            )

    bad, every = labelled.agg(F.sum("toxic"), F.count("*")).first()
    share, other = F.col("bad") / F.lit(bad), (F.col("every") - F.col("bad") + 0.5) / F.lit(every - bad)
    found = (
        labelled.select("toxic", "text")
        .mapInArrow(presence, "word long, bad long, every long")
        .groupBy("word")
        .agg(F.sum("bad").alias("bad"), F.sum("every").alias("every"))
        .where((share >= MIN_SHARE) & (share >= MIN_RATIO * other))
        .select("word", F.log(share / other).alias("weight"))
        .orderBy(F.desc("weight"), "word")
        .limit(LEXICON_SIZE)
        .toPandas()
    )
    learned = found["word"].to_numpy(dtype=np.int64).view(np.uint64)
    given = np.setdiff1d(_hashes_of(INSULTS), learned)
    lexicon = np.concatenate([learned, given])
    weights = found["weight"].to_numpy(dtype=np.float64)
    # An insult that the labels do not show counts as a typical one of those they do.
    weights = np.concatenate([weights, np.full(len(given), np.median(weights) if len(weights) else np.log(MIN_RATIO))])
    order = np.argsort(lexicon)
    return lexicon[order], weights[order]


def labelled_texts(docs: DataFrame, labels: DataFrame, learn_from: Column, limit: int = MAX_LABELLED) -> DataFrame:
    """doc_id, text and toxic of at most ``limit`` labelled documents."""
    chosen = (
        labels.where(learn_from & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    # At most ``limit`` rows of two numbers.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, limit: int = MAX_LABELLED, key: str = "doc_id"
) -> DataFrame:
    """``key`` and score, the calibrated probability that a text is toxic.

    ``learn_from`` is a condition on doc_id that limits the labels used; ``key`` names
    the column of whole numbers that stands beside the scores.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    condition = F.lit(True) if learn_from is None else learn_from
    labelled = labelled_texts(docs, labels.select("doc_id", "toxic"), condition, limit).checkpoint()
    n, bad = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if bad in (0, n):
        return docs.select(key, F.lit(bad / max(1, n)).alias("score"))
    lexicon, weights = learn_lexicon(labelled)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = assembler.transform(text_features(labelled, lexicon, weights, {"doc_id": "long", "toxic": "int"})).checkpoint()
    calibrate_on = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(4)) == 0
    known = known.select("toxic", "features", calibrate_on.alias("calibrate"))
    fit_on = known.where("not calibrate")
    if fit_on.agg(F.count_distinct("toxic")).first()[0] < 2:
        fit_on = known
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(fit_on)
    raw = vector_to_array("probability")[1]
    points = trees.transform(known).where("calibrate").select(F.col("toxic").cast("double").alias("toxic"), raw.alias("raw"))
    scored = trees.transform(
        assembler.transform(text_features(docs, lexicon, weights, {key: "long"}))
    ).select(key, raw.alias("raw"))
    if points.isEmpty():
        return scored.withColumnRenamed("raw", "score")
    steps = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(points)
    return steps.transform(scored).select(key, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def toxicity_by_document(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    Labels are learned only from documents that are not held out; held out are
    those whose crc32 of doc_id, written as text, leaves 1 when divided by 3.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    scored = score_toxicity(docs, labels, ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, reject_from: float = REJECT_FROM) -> DataFrame:
    """The documents, with their columns, whose score stays below ``reject_from``.
    Rows may share a doc_id or have none."""
    row = free_name(docs, "_row")
    rows = numbered(docs, row)
    rejected = score_toxicity(rows, labels, key=row).where(F.col("score") >= reject_from).select(row)
    return rows.join(rejected, row, "left_anti").select(*docs.columns)
