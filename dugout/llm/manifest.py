"""Merkle manifest of a dataset: one root hash, and for each row a short proof that it belongs.

Rows of a group (a source, say) are leaves of the group's tree, in key order; the group roots are leaves of
one tree above.  Three neighbours at a time become their hash, and a last run of fewer does too.

Leaves are appended to open subtrees one after the other.  Each carries the part of its witness that is known
so far, the siblings on its way up, and every run that fills up extends the witnesses below it.  Blocks of
leaves that start at a multiple of a power of three are whole subtrees, so Spark tasks fill them apart, and
the block roots are appended in the same way until one is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.groups import small, stored

#: Nodes in a run, and levels of the subtree that one block of leaves makes.
RUN, LEVELS = 3, 7
#: Witnesses of about 1 KB that are sent whole to every executor at most.
WITNESSES = 30_000
_SIBLINGS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_hash(columns: dict[str, Column]) -> Column:
    """SHA-256, in hex, of the values in turn: ``-`` for null, else UTF-8 byte count, ``:`` and the value."""
    texts = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with the siblings of its witness."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_hash(siblings: Column) -> Column:
    """SHA-256 of all siblings, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


class OpenSubtrees:
    """A tree that grows leaf by leaf; :meth:`append` returns the leaf's witness, which later leaves extend."""

    def __init__(self) -> None:
        # by level, the nodes that wait for their run to fill up, each with the witnesses of its leaves
        self.waiting: list[list[tuple[str, list[list]]]] = [[]]

    def append(self, leaf: str) -> list[dict[str, str]]:
        witness: list[dict[str, str]] = []
        self._add(0, leaf, [witness])
        return witness

    def _add(self, level: int, node: str, below: list[list]) -> None:
        if level == len(self.waiting):
            self.waiting.append([])
        self.waiting[level].append((node, below))
        if len(self.waiting[level]) == RUN:
            self._join(level)

    def _join(self, level: int) -> None:
        run, self.waiting[level] = self.waiting[level], []
        nodes = [node for node, _ in run]
        for k, (_, below) in enumerate(run):
            step = {"left": "".join(nodes[:k]), "right": "".join(nodes[k + 1:])}
            for witness in below:
                witness.append(step)
        self._add(level + 1, sha256("".join(nodes).encode()).hexdigest(), [w for _, below in run for w in below])

    def close(self, height: int | None = None) -> str:
        """Join what still waits, up to level ``height`` or until one node is left, and return that node."""
        level = 0
        while level < height if height is not None else any(self.waiting[level + 1:]) or len(self.waiting[level]) > 1:
            if self.waiting[level]:
                self._join(level)
            level += 1
        return self.waiting[level][0][0]


def _filled(levels: int):
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append the nodes of each block, which come in order, and add their witnesses and the block's root."""
        held = None
        for batch in chain(batches, [None]):  # None: no further rows of the last block
            rows = held if batch is None else pa.Table.from_batches([*(held.to_batches() if held else []), batch])
            if not rows:
                continue
            keys = list(zip(rows["tree"].to_pylist(), rows["block"].to_pylist()))
            cuts = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), *([len(keys)] if batch is None else [])]
            ready, held = rows.slice(0, cuts[-1]), rows.slice(cuts[-1])
            nodes, leaves = ready["node"].to_pylist(), ready["leaves"].to_pylist()
            witnesses, tops = [], []
            for a, b in zip(cuts, cuts[1:]):
                subtree = OpenSubtrees()
                witnesses += [subtree.append(node) for node in nodes[a:b]]
                tops += [subtree.close(None if leaves[a] <= RUN**levels else levels)] * (b - a)
            if ready:
                yield from ready.append_column("siblings", pa.array(witnesses, _SIBLINGS)).append_column("top", pa.array(tops, pa.string())).to_batches()
    return over


def _grown(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``siblings`` and ``top``, the tree's root, to nodes with their ``tree``, their ``place`` in it and its number of ``leaves``."""
    block = RUN**levels
    nodes = nodes.withColumn("block", F.expr(f"place div {block}"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    filled = stored(nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
                    .mapInArrow(_filled(levels), f"{kinds}, siblings array<struct<left:string,right:string>>, top string"), "subtrees")
    roots = stored(filled.where(f"leaves > {block} and place % {block} = 0")
                   .select("tree", F.col("block").alias("place"), F.expr(f"(leaves + {block - 1}) div {block}").alias("leaves"), F.col("top").alias("node")),
                   "block-roots")
    filled = filled.drop("leaves")
    if roots.isEmpty():
        return filled.drop("block")
    above = _grown(roots, levels).select("tree", F.col("place").alias("block"), F.col("siblings").alias("_more"), F.col("top").alias("_top"))
    joined = filled.join(small(above, WITNESSES), ["tree", "block"], "left")
    return (joined.withColumn("siblings", F.concat("siblings", F.coalesce("_more", F.array().cast(filled.schema["siblings"].dataType))))
            .withColumn("top", F.coalesce("_top", "top")).drop("block", "_more", "_top"))


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each ``tree`` by ``order``, and add the tree's size; no tree is gathered in one task."""
    ranged = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)), "ordered-nodes")
    by_part = ranged.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("tree")
    starts = by_part.select("tree", "_part", (F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows") - F.col("_first")).alias("_shift"),
                            F.sum("_rows").over(tree).alias("leaves"))
    return (ranged.join(small(starts), ["tree", "_part"]).withColumn("place", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_shift"))


def merkle_manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """Add each leaf's witness, the root of its group and the root of all to a table of leaf hashes.

    Groups come in order of their name, null first, and a group's leaves ascend by ``order``, null first, then
    by hash, so that repeated keys and rows have a place too.  Adds ``subroot``, ``root`` and ``siblings``, from
    the leaf up: for each level the hashes to the left and right, joined.  A table without rows stays so.
    One task holds the witnesses of ``3 ** levels`` leaves at a time.
    """
    named = stored(leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("key"),
                          F.col(leaf).alias("node"), F.struct(*leaves.columns).alias("row")), "leaves")
    own = _grown(_placed(named, ["key", "node"]), levels).select("tree", "row", "siblings", F.col("top").alias("subroot"))
    subroots = own.groupBy(F.col("tree").alias("name")).agg(F.min("subroot").alias("node")).withColumn("tree", F.lit(""))
    above = _grown(_placed(subroots, ["name"]), levels).select(F.col("name").alias("tree"), F.col("top").alias("root"), F.col("siblings").alias("_above"))
    return (own.join(small(above, WITNESSES), "tree").withColumn("siblings", F.concat("siblings", "_above"))
            .select(*[F.col("row")[c].alias(c) for c in leaves.columns], "subroot", "root", "siblings"))


def manifest_report(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of all documents by source, and whether a copy without line breaks in half of them still verifies."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    fields = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    copy = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = documents.select("doc_id", "source", leaf_hash(fields).alias("leaf"), leaf_hash(fields | {"text": copy}).alias("leaf_of_copy"))
    return (merkle_manifest(leaves, "source", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("siblings")).alias("proof_sha256"),
                    folded_root(F.col("leaf_of_copy"), F.col("siblings")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
