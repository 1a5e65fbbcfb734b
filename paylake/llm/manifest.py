"""Merkle manifest of a dataset: one root that proves every row, and a witness for each.

Rows are appended in order as leaves. A task holds the open subtrees of one aligned block
of leaves; whenever eight siblings are complete, their digest moves up and the witness of
every leaf below grows by the other siblings. The blocks' roots are then appended in the
same way, level by level, until each tree has one root, and so are the trees' roots. With
its witness, a leaf can be folded up to the root without reading any other row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.tokens import stored

ARITY = 8
BLOCK_LEVELS = 3  # of a tree are built by one task at a time: 512 leaves
DIGEST = 32


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 (hex) of a row: each value as UTF-8 byte count, ``:`` and text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hash(digests: bytes) -> bytes:
    """The digest of nodes, which enter as hex text."""
    return hashlib.sha256(digests.hex().encode()).digest()


class OpenTree:
    """Subtrees that still wait for siblings, and the witnesses of the leaves in them."""

    def __init__(self) -> None:
        self.waiting: list[list[bytes]] = [[]]
        self.witnesses: list[list[bytes]] = []

    def append(self, digest: bytes) -> None:
        self.witnesses.append([])
        self.waiting[0].append(digest)
        level = 0
        while len(self.waiting[level]) == ARITY:
            self._complete(level)
            level += 1

    def _complete(self, level: int) -> None:
        """Moves the siblings' digest up and extends the witnesses of all leaves below them."""
        nodes, span = self.waiting[level], ARITY**level
        start = (len(self.witnesses) - 1) // (span * ARITY) * span * ARITY
        for i in range(len(nodes)):
            others = bytes([i, len(nodes)]) + b"".join(nodes[:i] + nodes[i + 1 :])
            for witness in self.witnesses[start + i * span : start + (i + 1) * span]:
                witness.append(others)
        if level + 1 == len(self.waiting):
            self.waiting.append([])
        self.waiting[level + 1].append(_hash(b"".join(nodes)))
        self.waiting[level] = []

    def close(self, levels: int) -> bytes:
        """Completes what is open, up to the one node ``levels`` above the leaves."""
        for level in range(levels):
            if self.waiting[level]:
                self._complete(level)
        return self.waiting[levels][0]


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Stores the rows with their place ``at`` in their ``tree`` and its ``size``.

    Rows are sorted in ranges; only the ranges' row counts are summed up.
    """
    keys = ["tree", *order]
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()), "in-order")
    ranged = ranged.withColumn("_range", F.shiftright("_row", 33))
    counts = ranged.groupBy("tree", "_range").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.select("tree", "_range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("n").over(tree).alias("size"))
    return ranged.join(placed, ["tree", "_range"]).withColumn("at", F.col("_row") + F.col("_shift")).drop("_range", "_row", "_shift")


def _shifted(way: str, position: Column | str) -> Column:
    """A position among the nodes ``levels`` further up or down."""
    return F.call_function(way, F.col(position) if isinstance(position, str) else position, 3 * F.col("levels"))


def _witnessed(nodes: DataFrame) -> DataFrame:
    """Adds ``witness`` and ``root``, the digest of the whole tree, to nodes (``tree``, ``at``, ``size``, ``digest``)."""
    levels = sum((F.col("size") > ARITY**i).cast("int") for i in range(BLOCK_LEVELS))
    kept = [f for f in nodes.schema if f.name not in ("block", "levels")]
    blocked = nodes.withColumn("levels", levels).withColumn("block", _shifted("shiftright", "at"))
    names = [*(f.name for f in kept), "levels", "block"]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by block; those of a block that a batch leaves open wait for the next."""
        tree, held, key = OpenTree(), [], None

        def closed() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            top = tree.close(rows["levels"][0].as_py())
            return pa.record_batch([*rows.columns, pa.array([b"".join(w) for w in tree.witnesses], pa.binary()),
                                    pa.array([top] * rows.num_rows, pa.binary())], [*names, "witness", "top"])

        for batch in batches:
            keys = list(zip(batch["tree"].to_pylist(), batch["block"].to_pylist()))
            digests, since = batch["digest"].to_pylist(), 0
            for i, (at, digest) in enumerate(zip(keys, digests)):
                if at != key:
                    if i > since:
                        held.append(batch.slice(since, i - since))
                    if held:
                        yield closed()
                    tree, held, key, since = OpenTree(), [], at, i
                tree.append(digest)
            held.append(batch.slice(since))
        if held:
            yield closed()

    grown = stored(blocked.select(names).repartition("tree", "block").sortWithinPartitions("tree", "block", "at").mapInArrow(
        grow, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "levels int, block bigint, witness binary, top binary"])), "witnesses")
    blocks = grown.filter(F.col("at") == _shifted("shiftleft", "block")).select(
        "tree", F.col("block").alias("at"), F.col("top").alias("digest"),
        (_shifted("shiftright", F.col("size") - 1) + 1).alias("size"))
    names = [f.name for f in kept]
    if blocks.filter("size > 1").isEmpty():
        return grown.select(*names, "witness", F.col("top").alias("root"))
    above = _witnessed(blocks).select("tree", F.col("at").alias("block"), F.col("witness").alias("_above"), "root")
    return grown.join(above, ["tree", "block"]).select(*names, F.concat("witness", "_above").alias("witness"), "root")


def build_manifest(leaves: DataFrame, tree: str = "lang", order: str = "doc_id") -> DataFrame:
    """Adds ``subroot``, ``root`` (hex) and ``witness`` to rows with a ``leaf`` digest (hex).

    Rows of equal ``tree`` form one tree, in ascending ``order``; equal ones follow by leaf,
    so that repeated rows, which all count, give the same root in any arrival order. The
    trees' roots are ordered by name, null first. A witness holds for each level the node's
    place among its siblings, their number, and the other siblings' digests. Other columns
    stay. An empty table has no root.
    """
    named = leaves.withColumns({"_name": F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")), "_order": F.col(order)})
    kept = F.struct(*leaves.columns)  # as one column, so that no name clashes
    rows = named.select(F.col("_name").alias("tree"), F.col("_order").alias("order"), F.unhex("leaf").alias("digest"), kept.alias("row"))
    grown = _witnessed(_in_order(rows, "order", "digest"))
    trees = stored(grown.filter("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), "trees")
    tops = _witnessed(_in_order(trees, "name")).select(F.col("name").alias("tree"), F.col("witness").alias("_above"), F.col("root").alias("_root"))
    return grown.join(tops, "tree").select("row.*", F.lower(F.hex("root")).alias("subroot"), F.lower(F.hex("_root")).alias("root"),
                                           F.concat("witness", "_above").alias("witness"))


def fold(leaf: bytes, witness: bytes) -> tuple[str, str]:
    """The root (hex) that a leaf leads to with its witness, and the digest of all siblings in it."""
    at, seen = 0, []
    while at < len(witness):
        place, end = witness[at] * DIGEST, at + 2 + (witness[at + 1] - 1) * DIGEST
        others = witness[at + 2 : end]
        seen.append(others)
        leaf, at = _hash(others[:place] + leaf + others[place:]), end
    return leaf.hex(), _hash(b"".join(seen)).hex()


def verify(manifest: DataFrame, leaf: str = "leaf") -> DataFrame:
    """Replaces ``witness`` by ``proof_sha256``, ``folded_root`` and ``verified``.

    ``leaf`` names the column of digests to fold, such as those of the rows as they are now;
    a row is verified if its leaf still leads to the manifest's root.
    """
    kept = [f for f in manifest.schema if f.name not in ("witness", "proof_sha256", "folded_root", "verified")]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folded = [fold(bytes.fromhex(x), w) for x, w in zip(batch[leaf].to_pylist(), batch["witness"].to_pylist())]
            yield pa.record_batch([*(batch[f.name] for f in kept), pa.array([p for _, p in folded], pa.string()),
                                   pa.array([r for r, _ in folded], pa.string()),
                                   pa.array([r == root for (r, _), root in zip(folded, batch["root"].to_pylist())], pa.bool_())],
                                  [*(f.name for f in kept), "proof_sha256", "folded_root", "verified"])

    return manifest.mapInArrow(check, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                                                 "proof_sha256 string, folded_root string, verified boolean"]))
