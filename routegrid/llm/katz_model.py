"""Katz backoff language model over word pairs, and its score of every text.

The probability of a word after another is its discounted share of what follows
that word in the training texts. A pair that never occurs there backs off to the
word's own probability, times a weight that makes all probabilities after one
word sum to 1. Words back off once more, to one unknown word. Counts up to
``GOOD_TURING`` are discounted by the Good-Turing estimate, and one imaginary
occurrence beside each word's followers leaves room where nothing is discounted.

Words are lower-cased; every text ends with an end token, which also stands
before a text's first word. A null or empty text is just its end token. Repeated
rows are texts of their own.

Texts are numbered into blocks of about a million tokens. A block asks for the
count of each of its distinct words and pairs once, however often they occur, so
a frequent pair costs one entry a block. The counts live in tables partitioned by
hash range. Requests and answers are packed arrays in the same order. What a
word's followers leave over is summed in the same way, and there the backoff
weights meet the held-out texts that need them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routegrid.llm.textarrays import mix, text_chunks, word_hashes
from routegrid.session import ensure_checkpoint_dir

GOOD_TURING = 5
#: Texts are taken together up to this many tokens; a longer text is a block alone.
BLOCK_TOKENS = 1_000_000
#: A range of the count tables serves about this many tokens.
RANGE_TOKENS = 2_000_000
#: Pairs are told apart by 56 bits of their hashes: among ten billion distinct pairs,
#: one in seven million shares its count with another.
PAIR_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
END = 1

_DOCUMENT = pa.struct(
    {
        "doc": pa.int32(),
        "doc_id": pa.int64(),
        "training": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)
_DOCUMENT_DDL = "doc int, doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"


def packed(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, with equal places of all items side by side."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=5).compress(raw, asbytes=True)


def unpacked(blob: bytes, dtype: type) -> np.ndarray:
    size = int.from_bytes(blob[:8], "little")
    raw = np.frombuffer(pa.decompress(blob[8:], size, codec="zstd", asbytes=True), dtype=np.uint8)
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(raw.reshape(width, size // width).T).reshape(-1).view(dtype)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, as steps from one to the next."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def _keys(blob: bytes) -> np.ndarray:
    return np.cumsum(unpacked(blob, np.uint64), dtype=np.uint64)


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal hash ranges starts in sorted keys, and the end."""
    starts = np.array([(i << 64) // ranges for i in range(ranges)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, starts), len(keys))


def _tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes of all words, with an end token after every text."""
    hashes, row = word_hashes(data, offsets)
    ends = np.cumsum(np.bincount(row, minlength=len(offsets) - 1) + 1) - 1
    tokens = np.full(len(hashes) + len(ends), END, dtype=np.uint64)
    inside = np.ones(len(tokens), dtype=bool)
    inside[ends] = False
    tokens[inside] = hashes
    return tokens


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts: their ids, distinct words with their numbers, and tokens as
    ranks among these, most frequent first, which pack well."""

    def block(ids: list[pa.Array], training: list[pa.Array], tokens: list[np.ndarray]) -> pa.RecordBatch:
        words, places, uses = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        rank = np.empty(len(words), dtype=np.int32)
        rank[np.argsort(-uses, kind="stable")] = np.arange(len(words))
        flags = pa.concat_arrays(training).to_pylist()
        lengths = np.diff(np.flatnonzero(np.concatenate(tokens) == END), prepend=-1)
        columns = [
            pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())),
            pa.array([flags], pa.list_(pa.bool_())),
            pa.array([_packed_keys(words)]),
            pa.array([packed(uses.astype(np.int32))]),
            pa.array([packed(rank[places])]),
            pa.array([len(places)]),
            pa.array([int(lengths[flags].sum())]),
        ]
        names = ["doc_ids", "training", "words", "uses", "tokens", "n_tokens", "n_learned"]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, training, tokens = [], [], []
        for rows, data, offsets in text_chunks(batches):
            ids.append(rows.column("doc_id"))
            training.append(rows.column("training"))
            tokens.append(_tokens(data, offsets))
            if sum(map(len, tokens)) >= BLOCK_TOKENS:
                yield block(ids, training, tokens)
                ids, training, tokens = [], [], []
        if tokens:
            yield block(ids, training, tokens)

    schema = "doc_ids array<long>, training array<boolean>, words binary, uses binary, tokens binary, n_tokens long, n_learned long"
    return docs.mapInArrow(blocks, schema).withColumn("block", F.monotonically_increasing_id())


def _sums(places: np.ndarray, values: np.ndarray, n: int = 0) -> np.ndarray:
    """The sum of the values at each place, as floats even where there are none."""
    return np.bincount(places, weights=values, minlength=n).astype(np.float64)


class _Block:
    """The arrays of one block: distinct words and pairs, and the tokens' places in both."""

    def __init__(self, row: dict):
        self.words = _keys(row["words"])
        self.tokens = np.argsort(-unpacked(row["uses"], np.int32), kind="stable")[unpacked(row["tokens"], np.int32)]
        end = np.searchsorted(self.words, np.uint64(END))
        self.before = np.concatenate([[end], self.tokens[:-1]])
        ends = self.tokens == end
        self.doc = np.cumsum(ends) - ends
        self.training = np.array(row["training"], dtype=bool)
        hashes = mix(mix(self.words)[self.before] + self.words[self.tokens])
        self.pairs, self.pair = np.unique(hashes & PAIR_BITS, return_inverse=True)


def _requests(blocks: DataFrame, ranges: int) -> DataFrame:
    """Each block's distinct words and pairs, with twice their counts in its training
    texts, plus 1 for words that its held-out texts hold."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = _Block(row)
                learned = b.training[b.doc]
                out = []
                for pairs, keys, places in ((False, b.words, b.tokens), (True, b.pairs, b.pair)):
                    counts = 2 * np.bincount(places[learned], minlength=len(keys)).astype(np.int32)
                    if not pairs:
                        counts[places[~learned]] |= 1
                    cuts = _cuts(keys, ranges)
                    for part in np.flatnonzero(np.diff(cuts)).tolist():
                        at = slice(cuts[part], cuts[part + 1])
                        out.append((row["block"], pairs, part, _packed_keys(keys[at]), packed(counts[at])))
                names = ["block", "pairs", "part", "keys", "counts"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

    wanted = blocks.select("block", "training", "words", "uses", "tokens")
    return wanted.mapInArrow(ask, "block long, pairs boolean, part long, keys binary, counts binary")


def _answer(asked: pa.Table) -> pa.Table:
    """Total counts for every request of one range, in the order of its keys.

    An answer is twice the count, plus 1 for words that any held-out text holds and
    for the one block that owns a pair.
    ``by_count`` has the numbers of keys by count, on one row of the range."""
    keys = [_keys(k) for k in asked.column("keys").to_pylist()]
    counts = np.concatenate([unpacked(c, np.int32) for c in asked.column("counts").to_pylist()])
    _, owner, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(place, weights=counts >> 1).astype(np.int64)
    answers = 2 * totals[place]
    if asked.column("pairs")[0].as_py():
        answers[owner] += 1
    else:
        answers += (np.bincount(place, weights=counts & 1) > 0)[place]
    ends = np.cumsum([len(k) for k in keys])
    by_count = np.bincount(np.minimum(totals, GOOD_TURING + 2), minlength=GOOD_TURING + 3).tolist()
    return pa.table(
        {
            "block": asked.column("block"),
            "pairs": asked.column("pairs"),
            "part": asked.column("part"),
            "answers": pa.array([packed(a) for a in np.split(answers, ends[:-1])]),
            "by_count": pa.array([by_count] + [None] * (len(keys) - 1), pa.list_(pa.int64())),
        }
    )


def discounts(counts: dict[int, int], most: int = GOOD_TURING) -> list[float]:
    """Factors for the counts 1 to ``most``, from the numbers of items by count."""
    n = [counts.get(r, 0) for r in range(most + 2)]
    common = (most + 1) * n[most + 1] / n[1] if n[1] else 1.0
    factors = []
    for r in range(1, most + 1):
        expected = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 1.0
        factor = (expected - common) / (1 - common) if common < 1 else 1.0
        factors.append(factor if 0 < factor < 1 else 1.0)
    return factors


def _kept(counts: np.ndarray, factors: list[float]) -> np.ndarray:
    """The discounted counts."""
    return counts * np.array([1.0, *factors, 1.0])[np.minimum(counts, len(factors) + 1)]


def _weigher(ranges: int, total: int, by_count: dict[bool, dict[int, int]]):
    """A function that scores a block as far as its counts go.

    Its rows go to the hash range of the words that others follow. They bring what
    discounts free after a word, the own probabilities of the words seen after it,
    and the documents that back off from it. Only held-out texts back off, so words
    that none of them holds are left out."""
    word_factors, pair_factors = discounts(by_count[False]), discounts(by_count[True])
    kinds = sum(n for r, n in by_count[False].items() if r)
    freed = sum((1 - f) * r * by_count[False].get(r, 0) for r, f in enumerate(word_factors, 1))
    unknown = (1 + freed) / (total + 1)

    def weigh(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        b = _Block(row)
        found = {False: [], True: []}
        for a in sorted(answers.select(["pairs", "part", "answers"]).to_pylist(), key=lambda a: a["part"]):
            found[a["pairs"]].append(unpacked(a["answers"], np.int64))
        count, held_out = np.divmod(np.concatenate(found[False]), 2)
        pair_count, owned = np.divmod(np.concatenate(found[True]), 2)
        alone = np.where(count > 0, _kept(count, word_factors) / (total + 1), unknown)

        seen = pair_count[b.pair] > 0
        kept = _kept(pair_count, pair_factors)
        score = np.log10(np.where(seen, kept[b.pair], alone[b.tokens]))
        score -= np.where(count[b.before] > 0, np.log10(count + 1.0)[b.before], 0)
        base = np.log10((count + 1) / (total + kinds + 1))[b.tokens]
        docs = len(b.training)
        documents = pa.StructArray.from_arrays(
            [
                pa.array(np.arange(docs, dtype=np.int32)),
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(b.training),
                pa.array(np.bincount(b.doc, minlength=docs)),
                pa.array(np.bincount(b.doc[count[b.tokens] > 0], minlength=docs)),
                pa.array(_sums(b.doc, base, docs)),
                pa.array(_sums(b.doc, score, docs)),
            ],
            fields=list(_DOCUMENT),
        )

        token = np.empty(len(b.pairs), dtype=np.int64)
        token[b.pair] = np.arange(len(b.pair))
        mine = np.flatnonzero((owned > 0) & (pair_count > 0))
        first, second = b.before[token[mine]], b.tokens[token[mine]]
        free = _sums(first, (pair_count - kept)[mine], len(count))
        covered = _sums(first, alone[second], len(count))
        missing = np.flatnonzero(~seen & (count[b.before] > 0))
        missing = missing[np.argsort(b.before[missing], kind="stable")]
        missed = b.before[missing]
        cuts = _cuts(b.words, ranges)
        out = []
        for part in range(ranges):
            low, high = cuts[part], cuts[part + 1]
            some = slice(*np.searchsorted(missed, [low, high]))
            used = (covered[low:high] > 0) & (held_out[low:high] > 0)
            used[missed[some] - low] = True
            if used.any():
                at = low + np.flatnonzero(used)
                place = np.searchsorted(at, missed[some]).astype(np.int32)
                doc = b.doc[missing[some]].astype(np.int32)
                out.append((part, _packed_keys(b.words[at]), packed(free[at]), packed(covered[at]), packed(place), packed(doc), None))
        out.append((row["block"] % ranges, *[None] * 5, documents.to_pylist()))
        types = [pa.int64(), *[pa.binary()] * 5, pa.list_(_DOCUMENT)]
        names = ["part", "words", "free", "covered", "missed", "doc", "documents"]
        table = pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
        return table.append_column("block", pa.array([row["block"]] * len(out)))

    return weigh


def _back_off(sent: pa.Table) -> pa.Table:
    """Documents as they came, and what backing off adds to their scores."""
    out = [pa.schema([*_DOCUMENT, pa.field("block", pa.int64())]).empty_table()]
    rows = []
    for r in sent.to_pylist():
        if r["documents"] is None:
            rows.append(r)
        else:
            documents = pa.Table.from_struct_array(pa.array(r["documents"], _DOCUMENT))
            out.append(documents.append_column("block", pa.array([r["block"]] * len(documents))))
    if rows:
        words = [_keys(r["words"]) for r in rows]
        _, place = np.unique(np.concatenate(words), return_inverse=True)
        free, covered = (_sums(place, np.concatenate([unpacked(r[c], np.float64) for r in rows])) for c in ("free", "covered"))
        weight = (np.log10(1 + free) - np.log10(1 - covered))[place]
        for r, own in zip(rows, np.split(weight, np.cumsum([len(w) for w in words])[:-1])):
            doc, at = np.unique(unpacked(r["doc"], np.int32), return_inverse=True)
            added = _sums(at, own[unpacked(r["missed"], np.int32)])
            out.append(pa.table({"doc": doc, "score": added, "block": np.full(len(doc), r["block"])}))
    return pa.concat_tables(out, promote_options="default")


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """doc_id, training, n_tokens, n_known, train_tokens, base_score and score.

    ``training`` is a condition on doc_id that selects the texts to learn from; where
    it is null, the text is held out. ``score`` is the model's log10 probability of
    the text, ``base_score`` that of words counted alone with one added to every
    count; ``n_known`` counts tokens that the training texts hold."""
    ensure_checkpoint_dir(docs.sparkSession)
    learned = F.coalesce(training, F.lit(False)).alias("training")
    blocks = _blocks(docs.select(F.col("doc_id").cast("long"), learned, "text")).checkpoint()
    tokens, total = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_learned")]).first()
    ranges = 1 + tokens // RANGE_TOKENS

    answers = (
        _requests(blocks, ranges)
        .groupBy("pairs", "part")
        .applyInArrow(_answer, "block long, pairs boolean, part long, answers binary, by_count array<long>")
        .checkpoint()
    )
    numbers = answers.select("pairs", F.posexplode("by_count").alias("count", "n")).groupBy("pairs", "count").agg(F.sum("n"))
    by_count = {False: {}, True: {}}
    for pairs, count, n in numbers.collect():
        by_count[pairs][count] = n

    sent = "part long, words binary, free binary, covered binary, missed binary, doc binary"
    return (
        blocks.groupBy("block")
        .cogroup(answers.drop("by_count").groupBy("block"))
        .applyInArrow(_weigher(ranges, total, by_count), f"{sent}, documents array<struct<{_DOCUMENT_DDL}>>, block long")
        .groupBy("part")
        .applyInArrow(_back_off, f"{_DOCUMENT_DDL}, block long")
        .groupBy("block", "doc")
        .agg(
            *[F.max(name).alias(name) for name in ("doc_id", "training", "n_tokens", "n_known", "base_score")],
            F.sum("score").alias("score"),
        )
        .select("doc_id", "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )


def scores_by_document(docs: DataFrame) -> DataFrame:
    """Scores of all texts by a model that does not learn from held-out ones: those
    whose crc32 of doc_id, written as text, leaves 2 when divided by 7."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
