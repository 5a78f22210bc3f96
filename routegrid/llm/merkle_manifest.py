"""A Merkle manifest of documents: one hash for all of them, and proofs for each.

Every document is a leaf, the hash of its fields. The leaves of a language, in order
of doc_id, form a tree: eight consecutive nodes have the hash of their digests as
parent. The roots of the languages' trees form the tree of the whole table.

Trees are built in aligned blocks of 512 consecutive nodes: one call computes three
levels of a block, whose top is a leaf of the next table of blocks, until one node is
left. Only digests are moved, never texts. On the way back down each block learns the
path from its top to the root.

The tree is persistent. A changed leaf makes a new version that shares every untouched
node with the original and holds copies of the leaf's ancestors only: those within its
block first, then those of the upper trees. So each version costs a few hashes, and
any number of versions stand side by side.

Digests are lowercase hex SHA-256 over concatenated inputs. A field counts as ``-`` if
null, else as its UTF-8 length, a colon and its value. Documents without doc_id come
first, and equal doc_ids are ordered by leaf; repeated rows are leaves of their own.
Without a language, documents form a tree that comes before the others. An empty table
gives no rows. Columns other than the five hashed ones are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routegrid.session import stored

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Children of a node, and levels that are computed together.
ARITY, LEVELS = 8, 3
BLOCK = ARITY**LEVELS

_PATH = "array<struct<before: string, after: string>>"
_PATH_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(values: dict[str, Column] | None = None) -> Column:
    """The hash of a document's fields; ``values`` replaces some of them."""
    fields = [(values or {}).get(name, F.col(name)).cast("string") for name in FIELDS]
    told = [F.when(f.isNull(), "-").otherwise(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f)) for f in fields]
    return F.sha2(F.concat(*told), 256)


def in_lower_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of a block from ``nodes`` up to its top. ``size``: how many nodes
    the whole tree has on the lowest level."""
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
        size = -(-size // ARITY)
    return levels


def _path(levels: list[list[str]], at: int) -> Iterator[dict[str, str]]:
    """The siblings before and after a node and each of its ancestors in the block."""
    for level in levels[:-1]:
        first = at - at % ARITY
        yield {"before": "".join(level[first:at]), "after": "".join(level[at + 1 : first + ARITY])}
        at //= ARITY


def _new_version(leaf: str, path: list[dict[str, str]]) -> list[str]:
    """The copied nodes of the version in which ``leaf`` stands at the path's start."""
    copies = [leaf]
    for siblings in path:
        copies.append(_digest(siblings["before"] + copies[-1] + siblings["after"]))
    return copies


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``at``, the place of a node in its tree from 0, and ``size``, the number of
    the tree's nodes. No task gets more of a large tree than of a small one."""
    spark = nodes.sparkSession
    ranged = stored(
        nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", F.monotonically_increasing_id()),
        "ordered-nodes",
    )
    # Numbers run on within a partition, so a tree's first number there gives all places.
    part = F.shiftright("row", 33).alias("part")
    spans = stored(ranged.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("here")), "node-spans")
    tree = Window.partitionBy("tree")
    before = F.sum("here").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("here").over(tree).alias("size")
    )
    starts = stored(starts, "node-starts")
    return ranged.select("*", part).join(starts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.shiftright("at", BLOCK.bit_length() - 1).alias("block"))


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of every block, as a node of the next table."""

    def top(key: tuple, block: pa.Table) -> pa.Table:
        block, size = block.sort_by("at"), block["size"][0].as_py()
        node = _levels(block["node"].to_pylist(), size)[-1][0]
        return pa.table({"tree": [key[0]], "at": [key[1]], "node": [node], "size": [-(-size // BLOCK)]})

    return _blocks(nodes.select("tree", "at", "node", "size")).applyInArrow(top, "tree string, at long, node string, size long")


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """Tables of nodes from ``nodes`` up to one with a single node for each tree."""
    tables = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        tables.append(stored(_tops(tables[-1]), "block-tops"))
        size = -(-size // BLOCK)
    return tables


def _descended(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """The path of every node, from the paths of the blocks' tops."""

    def descend(key: tuple, block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        levels, above = _levels(block["node"].to_pylist(), block["size"][0].as_py()), top["path"][0].as_py()
        paths = [[*_path(levels, i), *above] for i in range(block.num_rows)]
        return pa.table({"tree": block["tree"], "at": block["at"], "path": pa.array(paths, _PATH_TYPE)})

    return (
        _blocks(nodes.select("tree", "at", "node", "size"))
        .cogroup(tops.groupBy("tree", "at"))
        .applyInArrow(descend, f"tree string, at long, path {_PATH}")
    )


def _paths_of(tables: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the nodes of the lowest table; ``paths`` are those of the highest one."""
    for nodes in reversed(tables[:-1]):
        paths = stored(_descended(nodes, paths), "node-paths")
    return paths


def build_manifest(docs: DataFrame, changed: Column, change: dict[str, Column]) -> DataFrame:
    """doc_id, leaf, subroot, root, proof and version of every document.

    ``proof`` lists the siblings from the leaf up to the root. ``version`` lists the
    nodes, from the leaf to the root, of the tree in which this document has the fields
    ``change`` if ``changed`` holds, and its own ones otherwise.
    """
    spark = docs.sparkSession
    schema = f"doc_id long, leaf string, subroot string, root string, proof {_PATH}, version array<string>"
    tree = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), "lang"))
    leaves = docs.select(
        tree.alias("tree"), "doc_id", leaf_digest().alias("node"), F.when(changed, leaf_digest(change)).alias("changed")
    )
    tables = _grown(_placed(stored(leaves, "leaves"), ["doc_id", "node"]))
    subroots = tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    upper = _placed(subroots, ["name"])
    upper_tables = _grown(upper.select("tree", "at", "node", "size"))
    top = upper_tables[-1].first()
    if top is None:
        return spark.createDataFrame([], schema)
    root = top["node"]
    paths = _paths_of(upper_tables, upper_tables[-1].select("tree", "at", F.array().cast(_PATH).alias("path")))
    subroot = upper.select("at", F.col("name").alias("tree"), F.col("node").alias("subroot"))
    tops = subroot.join(paths.select("at", "path"), "at").select("tree", F.lit(0).cast("long").alias("at"), "path", "subroot")
    if len(tables) > 1:
        above = _paths_of(tables[1:], tops.select("tree", "at", "path"))
        tops = above.join(tops.select("tree", "subroot"), "tree")

    def prove(key: tuple, block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        leaves, above = block["node"].to_pylist(), top["path"][0].as_py()
        levels = _levels(leaves, block["size"][0].as_py())
        proofs = [[*_path(levels, i), *above] for i in range(len(leaves))]
        versions = [_new_version(c or o, p) for o, c, p in zip(leaves, block["changed"].to_pylist(), proofs, strict=True)]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "leaf": block["node"],
                "subroot": pa.array([top["subroot"][0].as_py()] * len(leaves), pa.string()),
                "root": pa.array([root] * len(leaves), pa.string()),
                "proof": pa.array(proofs, _PATH_TYPE),
                "version": pa.array(versions, pa.list_(pa.string())),
            }
        )

    return _blocks(tables[0]).cogroup(tops.groupBy("tree", "at")).applyInArrow(prove, schema)


def verify_documents(docs: DataFrame) -> DataFrame:
    """Proofs of all documents, each tried on a copy that may have been tampered with.

    Where the crc32 of doc_id, written as text, is a multiple of 3, the text of the copy
    is in lower case. Returns doc_id, leaf, subroot, root, the hash of the proof's
    siblings, the root that follows from the copy, and whether that is the right one.
    """
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.element_at("version", -1)
    return build_manifest(docs, tampered, {"text": in_lower_case(F.col("text"))}).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
    )
