"""A manifest of a dataset as a hash tree: one digest for all documents, and a short proof for each.

Documents are leaves, ordered by id within their source. Every few consecutive nodes hash to their
parent until one node per source is left; these form a tree of their own, whose top is the root.

The tree is cut into aligned subtrees of equal height, each the work of one task and one stored row. A
subtree's digests lie in the van Emde Boas layout: it is split at half its height, the upper part comes
first, then the lower parts one after another, each laid out in the same way. A path from leaf
to top therefore touches few distinct stretches of memory, whatever their size. The tops of the subtrees are
the leaves of the next tier; a few tiers reach the root of any table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.dimensional import sequence_within_keys
from tierflow.sources.intermediate import discard, store

ARITY = 3
HEIGHT = 6  # levels of parents in a subtree: up to 729 leaves
_DIGEST = 32


def digest(*parts: str) -> str:
    """SHA-256 of texts joined together, in lower-case hexadecimal."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """The leaf of a row: each field's length in UTF-8 bytes, a colon and its value; ``-`` for a NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of a subtree with ``levels`` levels lie: for each level from the top, their places
    from left to right."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    n_upper, n_lower = sum(map(len, upper)), sum(map(len, lower))
    starts = n_upper + n_lower * np.arange(ARITY * len(upper[-1]))
    return (*upper, *[(starts[:, None] + level).ravel() for level in lower])


class Subtree:
    """An aligned subtree over up to ``ARITY ** HEIGHT`` leaves, as one buffer of digests.

    ``whole`` says that no other subtree of the tier belongs to the same tree. Parents are then
    made until one node is left; otherwise up to the full height, so that all tops are on one level.
    """

    def __init__(self, n_leaves: int, whole: bool, buffer: bytes | None = None):
        self.sizes = [n_leaves]
        while self.sizes[-1] > 1 if whole else len(self.sizes) <= HEIGHT:
            self.sizes.append(-(-self.sizes[-1] // ARITY))
        self.places = addresses(len(self.sizes))[::-1]  # by level from the leaves
        self.buffer = bytearray(buffer or _DIGEST * sum(map(len, self.places)))

    def node(self, level: int, index: int) -> str:
        at = int(self.places[level][index]) * _DIGEST
        return self.buffer[at:at + _DIGEST].hex()

    def put(self, level: int, index: int, value: str) -> None:
        at = int(self.places[level][index]) * _DIGEST
        self.buffer[at:at + _DIGEST] = bytes.fromhex(value)

    def build(self, leaves: Sequence[str]) -> str:
        """Fill the subtree from its leaves; returns its top."""
        for k, leaf in enumerate(leaves):
            self.put(0, k, leaf)
        for level, size in enumerate(self.sizes[1:], 1):
            for k in range(size):
                first = k * ARITY
                self.put(level, k, digest(*[self.node(level - 1, c)
                                            for c in range(first, min(first + ARITY, self.sizes[level - 1]))]))
        return self.node(len(self.sizes) - 1, 0)

    def siblings(self, leaf: int) -> list[list[str]]:
        """For each level on the way up from a leaf: the nodes before and after, joined."""
        path = []
        for level, size in enumerate(self.sizes[:-1]):
            first = leaf - leaf % ARITY
            path.append(["".join(self.node(level, k) for k in range(first, leaf)),
                         "".join(self.node(level, k) for k in range(leaf + 1, min(first + ARITY, size)))])
            leaf //= ARITY
        return path


def fold(leaf: str, path: Sequence[Sequence[str]]) -> str:
    """The top that a leaf leads to with the siblings of its path."""
    for before, after in path:
        leaf = digest(before, leaf, after)
    return leaf


NODE = "tree string, position long, node string, is_last boolean"
BLOCK = "tree string, block long, n long, top string, is_last boolean, digests binary"
PATH = "array<array<string>>"


def _blocks(nodes: DataFrame) -> DataFrame:
    """The subtrees of one tier, from its nodes (``tree``, ``position`` from 0, ``node``, ``is_last``)."""
    def build(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.sort_by("position")
        last = any(rows["is_last"].to_pylist())
        subtree = Subtree(len(rows), last and key[1].as_py() == 0)
        top = subtree.build(rows["node"].to_pylist())
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "n": [len(rows)], "top": [top],
                         "is_last": [last], "digests": pa.array([bytes(subtree.buffer)], pa.binary())})

    block = F.floor(F.col("position") / ARITY ** HEIGHT).cast("long").alias("block")
    return nodes.select("tree", block, "position", "node", "is_last").groupBy("tree", "block").applyInArrow(build, BLOCK)


def _tiers(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All tiers of subtrees over the nodes of several trees, and the top of each tree (``tree``, ``node``)."""
    tiers, tops = [], None
    while tops is None or nodes.limit(1).count():
        blocks = store(_blocks(nodes), "manifest-blocks")
        tiers.append(blocks)
        whole = F.col("is_last") & (F.col("block") == 0)
        done = blocks.where(whole).select("tree", F.col("top").alias("node"))
        tops = done if tops is None else tops.unionByName(done)
        nodes = blocks.where(~whole).select("tree", F.col("block").alias("position"), F.col("top").alias("node"), "is_last")
    return tiers, tops


def _below(children: DataFrame, blocks: DataFrame, schema: str, finish) -> DataFrame:
    """Give each child (with ``tree`` and ``position``) its siblings' path up to the root.

    ``blocks`` are the subtrees that hold them, with the paths of their tops. ``finish`` turns the
    children, their positions in the subtree, and a function from position to path into result columns.
    """
    def join(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        block = right.to_pylist()[0]
        subtree = Subtree(block["n"], block["is_last"] and block["block"] == 0, block["digests"])
        places = [p % ARITY ** HEIGHT for p in left["position"].to_pylist()]
        return finish(left, places, lambda k: subtree.siblings(k) + block["path"])

    block = F.floor(F.col("position") / ARITY ** HEIGHT).cast("long").alias("in_block")
    return children.select("*", block).groupBy("tree", "in_block").cogroup(
        blocks.groupBy("tree", "block")).applyInArrow(join, schema)


def _path_of_tops(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest tier with the path of each subtree's top to the root; ``above`` has each tree's own path."""
    def finish(left, places, path):
        kept = left.drop(["position", "in_block"])
        return kept.append_column("path", pa.array([path(k) for k in places], pa.list_(pa.list_(pa.string()))))

    known = None
    for blocks in reversed(tiers):
        whole = F.col("is_last") & (F.col("block") == 0)
        ready = blocks.where(whole).join(above, "tree")
        if known is not None:
            inner = blocks.where(~whole).withColumn("position", F.col("block"))
            ready = ready.unionByName(_below(inner, known, f"{BLOCK}, path {PATH}", finish))
        known = store(ready, "manifest-paths")
    return known


def verify_documents(docs: DataFrame, leaf: Column, found: Column | None = None, id_col: str = "doc_id",
                     source_col: str = "source") -> DataFrame:
    """Build the manifest of a table and check each row against it.

    ``leaf`` is a row's digest (see :func:`row_digest`) when the manifest is made, ``found`` its digest when it is
    checked, by default the same. Returns one row per input row: the id, ``leaf``, ``subroot`` (of its source),
    ``root``, ``proof_sha256`` (digest of all siblings on the way up, left to right), ``folded_root`` (where ``found``
    leads with these siblings) and ``verified`` (whether that is the root).

    A NULL source is a source of its own, the first one. Rows without an id come first in their source;
    equal ids are ordered by leaf, and repeated rows are leaves like others. Other columns are ignored.
    An empty table gives no rows.
    """
    named = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"), leaf.alias("node"), (leaf if found is None else found).alias("found"))
    placed = sequence_within_keys(store(named, "manifest-leaves"), ["tree"], [F.col("id").asc_nulls_first(), F.col("node")])
    leaves = store(placed.withColumn("position", F.col("position") - 1), "manifest-order")
    tiers, tops = _tiers(leaves.select("tree", "position", "node", "is_last"))

    # The sources' tops are the leaves of one more tree.
    subroots = store(tops, "manifest-subroots")
    ordered = sequence_within_keys(subroots.select(F.lit("").alias("all"), "tree", "node"), ["all"], [F.col("tree").asc()])
    crowns = store(ordered.select(F.col("all").alias("tree"), (F.col("position") - 1).alias("position"), "node", "is_last",
                                  F.col("tree").alias("source")), "manifest-crowns")
    upper, top = _tiers(crowns.select("tree", "position", "node", "is_last"))
    root = (top.first() or {"node": None})["node"]
    held = _path_of_tops(upper, upper[0].select("tree").distinct().withColumn("path", F.lit([]).cast(PATH)))

    def source_paths(left, places, path):
        return pa.table({"tree": left["source"], "path": pa.array([path(k) for k in places], pa.list_(pa.list_(pa.string())))})

    above = store(_below(crowns, held, f"tree string, path {PATH}", source_paths), "manifest-sources")
    blocks = _path_of_tops(tiers, above)

    def check(left, places, path):
        paths = [path(k) for k in places]
        folded = [fold(f, p) for f, p in zip(left["found"].to_pylist(), paths)]
        return pa.table({"tree": left["tree"], "id": left["id"], "leaf": left["node"],
                         "proof_sha256": [digest(*[s for level in p for s in level]) for p in paths], "folded_root": folded})

    id_type = leaves.schema["id"].dataType.simpleString()
    checked = _below(leaves, blocks, f"tree string, id {id_type}, leaf string, proof_sha256 string, folded_root string", check)
    out = store(checked.join(subroots.select("tree", F.col("node").alias("subroot")), "tree").select(
        F.col("id").alias(id_col), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256",
        "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified")), "manifest-proofs")
    discard(leaves, blocks, held, above, crowns)
    return out
