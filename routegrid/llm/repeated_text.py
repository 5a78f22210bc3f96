"""Removal of repeated text: every byte in a string of 200 bytes that occurs twice.

Sorting the suffixes of a whole corpus moves every byte several times, so the
work is first cut down to where repeats can be, without losing any:

1. Every window of 200 bytes is named after the smallest hash among its 50-byte
   substrings, its anchor. Equal windows have equal anchors. Neighbouring
   windows mostly share theirs and form one piece of text.
2. A piece whose anchor occurs once in the corpus holds no repeat. Pieces with
   equal text repeat as a whole. What is left are different pieces with the same
   anchor, whose windows may agree in part, and pieces that hold their anchor
   twice, as periodic text does.
3. Those pieces meet in groups by anchor. Each group sorts the suffixes of its
   text by the difference-cover method and compares neighbours' first 200 bytes.

An anchor with so many different pieces that one task could not sort them is
spread out instead: its windows are counted by fingerprint.

Texts are UTF-8 bytes; a null text is empty. Matches never cross documents. Every row
is a document of its own, so rows that share a doc_id, have none or are given twice
repeat each other. Columns other than doc_id and text are ignored, whatever their
names. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegrid.llm.suffix_array import suffix_array
from routegrid.llm.textarrays import prefix_sums, range_hash, text_chunks
from routegrid.session import ensure_checkpoint_dir, free_name, numbered

LENGTH = 200
_ANCHOR = 50
#: Bytes of text whose suffixes are sorted together, and the most for one anchor.
GROUP_BYTES = 1_000_000
MOST_BYTES = 3_000_000

_PIECE = "start: long, windows: int, anchor: long, content: long, twice: boolean"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, start, windows, anchor, content, twice) of every piece of a chunk."""
    n = len(data)
    if n < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    size = min(_ANCHOR, length)
    sums = prefix_sums(data)
    at = np.arange(n - size + 1)
    hashes = range_hash(sums, at, at + size)
    anchor = _sliding_min(hashes, length - size + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[row + 1]
    edge = np.ones(len(anchor), dtype=bool)
    edge[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(edge)
    windows = np.diff(np.append(starts, len(anchor)))
    starts, windows = starts[inside[starts]], windows[inside[starts]]
    content = range_hash(sums, starts, starts + windows + length - 1)
    # A window that starts at its anchor leaves it behind; if the next window has
    # the same anchor, the piece holds it twice.
    left = np.concatenate([[0], np.cumsum(hashes[: len(anchor)] == anchor)])
    twice = left[starts + windows - 1] > left[starts]
    rows = row[starts]
    return rows, starts - offsets[rows], windows, anchor[starts].view(np.int64), content.view(np.int64), twice


def text_anchors(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The anchors of every text's pieces: doc_id, anchor and twice."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            row, _, _, anchor, _, twice = _pieces(data, offsets, length)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), pa.array(anchor), pa.array(twice.astype(bool))],
                names=["doc_id", "anchor", "twice"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, anchor long, twice boolean")


def shared_pieces(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, text and the pieces whose anchor is in the text's ``anchors``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            row, *columns = _pieces(data, offsets, length)
            keep = np.isin(columns[2], rows.column("anchors").flatten().to_numpy(zero_copy_only=False))
            start, windows, anchor, content, twice = (c[keep] for c in columns)
            fields = [start, windows.astype(np.int32), anchor, content, twice.astype(bool)]
            pieces = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "windows", "anchor", "content", "twice"])
            bounds = np.searchsorted(row[keep], np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text"), pa.ListArray.from_arrays(pa.array(bounds), pieces)],
                names=["doc_id", "text", "pieces"],
            )

    schema = f"doc_id long, text string, pieces array<struct<{_PIECE}>>"
    return texts.select("doc_id", "text", "anchors").mapInArrow(cut, schema)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def _repeated_windows(pieces: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For every piece, which of its windows occur elsewhere in the pieces."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    text = np.ones(int(ends[-1]), dtype=np.int64)  # a 1 ends each piece; bytes are 2 to 257
    for a, p in zip(starts, pieces):
        text[a : a + len(p)] = p.astype(np.int64) + 2
    whole = np.zeros(len(text), dtype=bool)
    for a, n in zip(starts, sizes):
        whole[a : a + n - length + 1] = True
    order = suffix_array(text)
    order = order[whole[order]]
    prefix = range_hash(prefix_sums((text - 2).astype(np.uint8)), order, order + length)
    same = prefix[1:] == prefix[:-1]
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return [repeated[a : a + n - length + 1] for a, n in zip(starts, sizes)]


def _matches(groups: DataFrame, length: int) -> DataFrame:
    """content, first, last: runs of windows of a piece that occur in other pieces of its group."""

    def match(table: pa.Table) -> pa.Table:
        flags = _repeated_windows([np.frombuffer(b, dtype=np.uint8) for b in table["piece"].to_pylist()], length)
        runs = [_runs(f) for f in flags]
        many = np.array([len(a) for a, _ in runs])
        return pa.table(
            {
                "content": table["content"].combine_chunks().take(pa.array(np.repeat(np.arange(len(many)), many))),
                "first": pa.array(np.concatenate([a for a, _ in runs]), pa.int32()),
                "last": pa.array(np.concatenate([b for _, b in runs]) - 1, pa.int32()),
            }
        )

    return groups.groupBy("part").applyInArrow(match, "content long, first int, last int")


def _counted_matches(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many pieces for one group: windows are
    counted by fingerprint, wherever they lie."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, piece in zip(batch.column("content").to_pylist(), batch.column("piece").to_pylist()):
                data = np.frombuffer(piece, dtype=np.uint8)
                at = np.arange(len(data) - length + 1)
                prints = range_hash(prefix_sums(data), at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints), pa.array(np.full(len(at), content)), pa.array(at.astype(np.int32))],
                    names=["print", "content", "first"],
                )

    each = pieces.select("content", "piece").mapInArrow(windows, "print long, content long, first int")
    often = each.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
    return each.join(often, "print").select("content", "first", F.col("first").alias("last"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, text and spans (from, to) of the documents with repeated strings. Here
    every row needs a doc_id of its own.

    Spans are byte ranges; they may touch or overlap."""
    ensure_checkpoint_dir(docs.sparkSession)
    held = text_anchors(docs, length)
    anchors = held.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("any_twice"))
    anchors = anchors.where("n > 1 or any_twice").select("anchor")
    listed = held.select("doc_id", "anchor").join(anchors, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    busy = shared_pieces(docs.select("doc_id", "text").join(listed, "doc_id"), length).checkpoint()

    one = F.struct("doc_id", "start")
    found = busy.select("doc_id", F.inline("pieces"))
    kinds = found.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(one).alias("at"), F.first("windows").alias("windows"), F.max("twice").alias("twice")
    ).checkpoint()
    anchors = (
        kinds.groupBy("anchor")
        .agg(F.count("*").alias("kinds"), F.sum(F.col("windows") + length).alias("bytes"), F.max("twice").alias("any_twice"))
        .where("kinds > 1 or any_twice")
    )
    total = anchors.agg(F.sum("bytes")).first()[0] or 0
    parts = 1 + total // GROUP_BYTES
    unlike = kinds.join(anchors, "anchor").select(
        F.col("at.doc_id").alias("doc_id"),
        F.struct(
            (F.col("at.start") + 1).cast("int").alias("start"),
            (F.col("windows") + length - 1).alias("size"),
            "content",
            (F.col("bytes") > MOST_BYTES).alias("spread"),
            F.pmod(F.xxhash64("anchor"), F.lit(parts)).alias("part"),
        ).alias("piece"),
    )
    wanted = unlike.groupBy("doc_id").agg(F.collect_list("piece").alias("wanted"))
    bytes_of = F.encode("text", "utf-8")
    texts = (
        busy.select("doc_id", bytes_of.alias("bytes"))
        .join(wanted, "doc_id")
        .select("bytes", F.explode("wanted").alias("w"))
        .select("w.*", F.substring(F.col("bytes"), F.col("w.start"), F.col("w.size")).alias("piece"))
        .select("content", "spread", "part", "piece")
        .checkpoint()
    )
    matches = _matches(texts.where("not spread"), length).unionByName(_counted_matches(texts.where("spread"), length))
    whole = kinds.where("n > 1").select("content", F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"))
    runs = matches.unionByName(whole).distinct()
    spans = found.join(runs, "content").select(
        "doc_id",
        F.struct(
            (F.col("start") + F.col("first")).alias("from"), (F.col("start") + F.col("last") + length).alias("to")
        ).alias("span"),
    )
    return busy.select("doc_id", "text").join(spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "doc_id")


def _removed(spans: pa.Array, i: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal removed runs of document ``i``."""
    part = spans[i].values.flatten()
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, part[0].to_numpy(), 1)
    np.add.at(change, part[1].to_numpy(), -1)
    return _runs(np.cumsum(change[:-1]) > 0)


def _whole_characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shrinks removed runs to whole characters, so that the rest stays readable."""
    first = np.append((data & 0xC0) != 0x80, True)
    places = np.flatnonzero(first)
    starts = places[np.searchsorted(places, starts)]
    ends = places[np.searchsorted(places, ends, side="right") - 1]
    keep = ends > starts
    return starts[keep], ends[keep]


def _cut(repeated: DataFrame, characters: bool) -> DataFrame:
    """doc_id, n_removed, n_spans, and the rest as a hash or, in whole characters, as text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            spans = batch.column("spans")
            for i, text in enumerate(batch.column("text").to_pylist()):
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                starts, ends = _removed(spans, i, len(data))
                if characters:
                    starts, ends = _whole_characters(data, starts, ends)
                keep = np.ones(len(data), dtype=bool)
                for a, b in zip(starts, ends):
                    keep[a:b] = False
                rest = data[keep].tobytes()
                out.append((int((ends - starts).sum()), len(starts), rest.decode() if characters else hashlib.sha256(rest).hexdigest()))
            removed, n, rest = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(n, pa.int64()), pa.array(rest, pa.string())],
                names=["doc_id", "n_removed", "n_spans", "rest"],
            )

    return repeated.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_removed long, n_spans long, rest string")


def repeats_by_document(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256, the hash of the remaining bytes."""
    row = free_name(docs, "_row")
    rows = numbered(docs, row)
    cut = _cut(repeated_spans(rows.select(F.col(row).alias("doc_id"), "text"), length), characters=False)
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return (
        rows.select(row, "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
        .join(cut.withColumnRenamed("doc_id", row), row, "left")
        .select(
            "doc_id",
            "n_bytes",
            F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
            F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
            F.coalesce("rest", "whole").alias("kept_sha256"),
        )
    )


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents, with their columns, without their repeated strings.

    Characters that are only partly inside a repeated string stay. A document
    that is repeated as a whole stays with an empty text. Rows may share a doc_id
    or have none."""
    row, rest = free_name(docs, "_row"), free_name(docs, "rest")
    rows = numbered(docs, row)
    spans = repeated_spans(rows.select(F.col(row).alias("doc_id"), "text"), length)
    cut = _cut(spans, characters=True).select(F.col("doc_id").alias(row), F.col("rest").alias(rest))
    cleaned = rows.join(cut, row, "left").withColumn("text", F.coalesce(rest, "text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(rest).isNull(), F.col("n_chars")).otherwise(F.length(rest))
        cleaned = cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)
