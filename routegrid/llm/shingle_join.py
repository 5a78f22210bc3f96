"""Jaccard join of documents on their word shingles, exact at any size.

The overlaps of all documents are the product of the document-by-shingle
incidence matrix with its transpose. Sizes bound which entries can matter:
two sets of sizes x >= y reach the similarity only if y >= t * x, and only if
they share a shingle among the first ``size - ceil(t * size) + 1`` of each, in
an order common to all. The steps are:

1. Documents with equal sets become one node, with a parity sketch of the set:
   the bits in which two sketches differ never exceed the shingles in which
   the sets differ.
2. Nodes that share a shingle in those first parts become candidates; frequent
   shingles come last in the order, so passages that many texts quote rarely
   matter. Pairs whose sizes or sketches rule the similarity out are discarded.
   Shingles with many nodes tie these into one group without listing pairs.
3. The nodes of each connected group of candidates meet, and the product is
   computed in blocks of documents and of shingles. After each block of shingles,
   documents go whose overlaps can no longer reach the bound. Of the links
   found, a spanning forest leaves the task, with each node's number of links.

A group larger than a block is compared block against block in separate tasks.

Words are runs of characters other than white space, A-Z lower-cased. A text
with fewer words than a shingle is one shingle; null, empty and wordless texts
have no shingles and link with nothing. An empty table gives an empty result.
Every row is a document of its own: rows that share a doc_id, have none or are given
twice link by their texts. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routegrid.llm.components import components
from routegrid.llm.textarrays import distinct_per_row, ngram_hashes, text_chunks, word_hashes
from routegrid.session import ensure_checkpoint_dir, free_name, numbered

WORDS = 5
PERCENT = 80
#: Shingles are ordered by how many fall into their cell of this table; the
#: order affects speed only, so the table need not grow with the corpus.
CELLS = 1 << 20
_STRIPE = 1 << 14
#: A shingle shared by more nodes than this ties them together unchecked.
PAIRED = 128
BLOCK = 1024
_COLUMNS = 4096
_SKETCH_BITS = 4096
_SALT = np.uint64(0x9E3779B97F4A7C15)


def _sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingle, row, set sizes) of the distinct shingles of every text, as 48-bit hashes."""
    rows = len(offsets) - 1
    hashes, row = word_hashes(data, offsets)
    shingles, row = distinct_per_row(*ngram_hashes(hashes, row, rows, n), rows)
    return shingles >> np.uint64(16), row, np.bincount(row, minlength=rows)


def _cell(shingles: np.ndarray) -> np.ndarray:
    return ((shingles * _SALT) >> np.uint64(64 - int(CELLS).bit_length() + 1)).astype(np.int64)


def _shingle_counts(summary: DataFrame) -> np.ndarray:
    """Shingles of the whole corpus by cell."""

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(b, dtype=np.int32) for b in table["sketch"].to_pylist()], axis=0, dtype=np.int64)
        return pa.table({"n": table["n"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    stripes = summary.where("node is null").groupBy("n").applyInArrow(add, "n long, counts binary").orderBy("n").collect()
    return np.frombuffer(b"".join(bytes(r["counts"]) for r in stripes), dtype=np.int64) if stripes else np.zeros(CELLS, dtype=np.int64)


def _nodes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every set."""
    mixed = (shingles * _SALT) ^ (shingles >> np.uint64(17))
    sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(mixed * (mixed | np.uint64(1)), out=sums[1:])
    ends = np.cumsum(sizes)
    return (sums[ends] - sums[ends - sizes]).view(np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    """One parity bit for each cell that the shingles fall into."""
    bits = min(_SKETCH_BITS, max(64, 1 << int(len(shingles)).bit_length()))
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def shingle_sets(docs: DataFrame, n: int = WORDS) -> DataFrame:
    """Per document its set's size, node (a hash of the set) and sketch; beside
    them rows without node that hold shingle counts by cell, a stripe ``n`` each."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, dtype=np.int32)
        for rows, data, offsets in text_chunks(batches):
            shingles, _, sizes = _sets(data, offsets, n)
            cells += np.bincount(_cell(shingles), minlength=CELLS).astype(np.int32)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            node = _nodes(shingles, sizes)
            sketches = [_sketch(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes), pa.array(node), pa.array(sketches, pa.binary())],
                names=["doc_id", "n", "node", "sketch"],
            )
        if cells.any():
            stripes = [c.tobytes() for c in cells.reshape(-1, _STRIPE)]
            nothing = pa.nulls(len(stripes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [nothing, pa.array(np.arange(len(stripes))), nothing, pa.array(stripes, pa.binary())],
                names=["doc_id", "n", "node", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(summarise, "doc_id long, n long, node long, sketch binary")


def _first_shingles(docs: DataFrame, counts: np.ndarray, n: int, percent: int) -> DataFrame:
    """(shingle, node, n) for the part of each set that similar sets must share."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            shingles, row, sizes = _sets(data, offsets, n)
            order = np.argsort((row << 44) + np.minimum(counts[_cell(shingles)], (1 << 44) - 1), kind="stable")
            starts = np.concatenate([[0], np.cumsum(sizes)])
            place = np.arange(len(order)) - starts[row]
            keep = order[place < (sizes + (-sizes * percent) // 100 + 1)[row]]
            owner = row[keep]
            node = _nodes(shingles, sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[keep].view(np.int64)), pa.array(node[owner]), pa.array(sizes[owner].astype(np.int32))],
                names=["shingle", "node", "n"],
            )

    return docs.select("text").mapInArrow(first, "shingle long, node long, n int")


def _candidate_edges(first: DataFrame, percent: int) -> DataFrame:
    """(a, b, tied): pairs of nodes under one shingle, or ties where these are many."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("nodes")
            size, node = (c.to_numpy() for c in lists.flatten().flatten())
            many = lists.value_lengths().to_numpy()
            group = np.repeat(np.arange(len(lists)), many)
            tied = batch.column("tied").to_numpy(zero_copy_only=False)
            low = batch.column("low").to_numpy()[tied]
            found = [np.stack([low, node[tied[group]], np.ones(len(low), dtype=np.int64)])]
            for step in range(1, int(many.max(initial=0))):  # each node with the next ones under its shingle
                a = np.flatnonzero((group[:-step] == group[step:]) & (size[step:] * percent <= size[:-step] * 100))
                a, b = node[a], node[a + step]
                found.append(np.stack([np.minimum(a, b), np.maximum(a, b), np.zeros(len(a), dtype=np.int64)]))
            found = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(found[2] > 0)], names=["a", "b", "tied"])

    # One shuffle by shingle serves the grouping, the windows and the lists.
    shingle = Window.partitionBy("shingle")
    held = first.repartition("shingle").groupBy("shingle", "node").agg(F.first("n").alias("n"))
    held = held.select("shingle", "node", "n", F.count("*").over(shingle).alias("many"), F.min("node").over(shingle).alias("low"))
    tied = F.col("many") > PAIRED
    alone = F.when(tied, F.col("node"))  # a tied node is a list of its own
    lists = (
        held.where("many > 1")
        .groupBy("shingle", "low", tied.alias("tied"), alone.alias("alone"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("n").cast("long").alias("n"), "node"))).alias("nodes"))
    )
    return lists.select("low", "tied", "nodes").mapInArrow(pairs, "a long, b long, tied boolean").distinct()


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches leave room for the similarity."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {n: batch.column(n) for n in batch.schema.names}
            total = columns["n_a"].to_numpy() + columns["n_b"].to_numpy()
            differ = np.zeros(len(total), dtype=np.int64)
            for i, (x, y) in enumerate(zip(columns["sketch_a"].to_pylist(), columns["sketch_b"].to_pylist())):
                size = min(len(x), len(y))
                x, y = (np.bitwise_xor.reduce(np.frombuffer(v, dtype=np.uint8).reshape(-1, size), axis=0) for v in (x, y))
                differ[i] = int.from_bytes((x ^ y).tobytes()).bit_count()
            # |both| = (total - differ) / 2 and |either| = (total + differ) / 2.
            ok = pa.array(100 * (total - differ) >= percent * (total + differ))
            yield batch.select(["a", "b"]).filter(ok)

    sides = [nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(keep, "a long, b long")


def _overlaps(shingles: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets reach the similarity, as a symmetric matrix."""
    sizes = np.array([len(s) for s in shingles], dtype=np.int64)
    linked = np.zeros((len(sizes), len(sizes)), dtype=bool)
    row = np.repeat(np.arange(len(sizes)), sizes)
    value, column, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    alive = np.arange(len(sizes))
    overlap = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    rest = np.bincount(row, minlength=len(sizes))
    needed = -(-percent * (sizes[:, None] + sizes[None, :]) // (100 + percent))
    for low in range(0, int(shared.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
        place = np.full(len(sizes), -1)
        place[alive] = np.arange(len(alive))
        here = place[row[part]] >= 0
        block = np.zeros((len(alive), _COLUMNS), dtype=np.float32)
        block[place[row[part][here]], column[part][here] - low] = 1
        overlap += block @ block.T
        rest -= np.bincount(row[part], minlength=len(sizes))
        reach = overlap + np.minimum(rest[alive][:, None], rest[alive][None, :]) >= needed[np.ix_(alive, alive)]
        np.fill_diagonal(reach, False)
        keep = reach.any(axis=0)
        if not keep.all():
            alive, overlap = alive[keep], overlap[np.ix_(keep, keep)]
        if not len(alive):
            return linked
    linked[np.ix_(alive, alive)] = overlap >= needed[np.ix_(alive, alive)]
    np.fill_diagonal(linked, False)
    return linked


def _forest(linked: np.ndarray) -> np.ndarray:
    """For every node the one it was first reached from, or itself."""
    parent = np.arange(len(linked))
    fresh = np.ones(len(linked), dtype=bool)
    for root in range(len(linked)):
        stack = [root] if fresh[root] else []
        fresh[root] = False
        while stack:
            at = stack.pop()
            found = np.flatnonzero(linked[at] & fresh)
            fresh[found] = False
            parent[found] = at
            stack.extend(found.tolist())
    return parent


def _links(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """(node, parent, links) of every node in every block it was compared in."""

    def compare(table: pa.Table) -> pa.Table:
        node, group, side = (table[c].to_numpy() for c in ("node", "grp", "side"))
        sets: list[np.ndarray] = [np.zeros(0, dtype=np.uint64)] * len(node)
        done = 0
        for rows, data, offsets in text_chunks(iter(table.select(["text"]).to_batches())):
            shingles, _, sizes = _sets(data, offsets, n)
            sets[done : done + rows.num_rows] = np.split(shingles, np.cumsum(sizes)[:-1])
            done += rows.num_rows
        out = []
        order = np.argsort(group, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            linked = _overlaps([sets[i] for i in members], percent)
            across = side[members][:, None] != side[members][None, :]
            if across.any():  # two blocks of a large group; each is compared with itself elsewhere
                linked &= across
            out.append(np.stack([node[members], node[members][_forest(linked)], linked.sum(axis=0)]))
        found = np.concatenate(out, axis=1)
        return pa.table({"node": found[0], "parent": found[1], "links": found[2]})

    return texts.groupBy("part", "i", "j").applyInArrow(compare, "node long, parent long, links long")


def _meetings(members: DataFrame) -> DataFrame:
    """Where every node of a group is compared: part, blocks i and j, and its side."""
    sizes = members.groupBy("root").agg(F.count("*").alias("size"))
    total = members.count()
    blocks = F.ceil(F.col("size") / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64(F.lit("block"), "node"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "root").withColumn("blocks", blocks).withColumn("own", own)
    small = F.pmod(F.xxhash64("root"), F.lit(1 + total // BLOCK))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node",
        F.col("root").alias("grp"),
        F.when(F.col("blocks") > 1, F.col("root")).otherwise(small).alias("part"),
        F.least("own", "other").alias("i"),
        F.greatest("own", "other").alias("j"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )


def _linked(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The columns of :func:`similar_documents` for rows that each have a doc_id of their own."""
    ensure_checkpoint_dir(docs.sparkSession)
    summary = shingle_sets(docs, n).checkpoint()
    sets = summary.where("node is not null")
    nodes = (
        sets.where("n > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
        .checkpoint()
    )
    edges = _candidate_edges(_first_shingles(docs, _shingle_counts(summary), n, percent), percent).checkpoint()
    possible = _possible(edges.where("not tied").select("a", "b"), nodes, percent)
    groups = components(possible.unionByName(edges.where("tied").select("a", "b"))).checkpoint()
    meetings = _meetings(groups).join(nodes.select("node", "doc_id"), "node")
    placed = meetings.groupBy("doc_id").agg(F.collect_list(F.struct("node", "grp", "part", "i", "j", "side")).alias("at"))
    texts = docs.select("doc_id", "text").join(placed, "doc_id").select("text", F.inline("at"))
    links = _links(texts, n, percent).checkpoint()
    joined = components(links.select("node", "parent"))
    ids = nodes.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = ids.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    degree = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    found = ids.select("node", "root").join(lowest, "root").join(degree, "node", "left").drop("root")
    return (
        sets.select("doc_id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node"))
        .join(found, "node", "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        )
    )


def _linked_rows(rows: DataFrame, row: str, n: int, percent: int) -> DataFrame:
    """``row``, doc_id, n_shingles, n_links and group, the smallest ``row`` that links lead to."""
    found = _linked(rows.select(F.col(row).alias("doc_id"), "text"), n, percent)
    found = found.select(F.col("doc_id").alias(row), "n_shingles", "n_links", F.col("component_id").alias("group"))
    return found.join(rows.select(row, "doc_id"), row)


def similar_documents(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to, its own included) and n_links, the different sets it links with.

    Two documents link when their sets' intersection is at least ``percent``
    per cent of their union. A component whose rows all lack a doc_id has no id either."""
    row = free_name(docs, "_row")
    linked = _linked_rows(numbered(docs, row), row, n, percent).checkpoint()
    lowest = linked.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return linked.join(lowest, "group").select("doc_id", "n_shingles", "component_id", "n_links")


def drop_similar(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents, with their columns, of which one of each linked group stays:
    the one with the smallest doc_id. Rows may share a doc_id or have none."""
    row = free_name(docs, "_row")
    rows = numbered(docs, row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))).alias("first")
    stays = _linked_rows(rows, row, n, percent).groupBy("group").agg(first).select(F.col("first.row").alias(row))
    return rows.join(stays, row, "left_semi").select(*docs.columns)
