"""Merkle manifest of a dataset: one digest that vouches for every row.

Each document is a leaf.  The leaves of a source, in order of doc_id, are hashed
in runs of ``FANOUT`` into nodes, these again, and so on up to the source's root;
the sources' roots, in order of their names, are hashed likewise into the root of
the dataset.  A document is proven by the siblings of the nodes on its way up.

Storage: a tree is cut into *blocks* of up to ``levels`` levels below a root (3, or 4,096 leaves), and
the block roots are the leaves of the next floor of blocks, until one is left.  A
block is one binary value in van Emde Boas layout: its upper half of levels comes
first, then each subtree below it, all laid out the same way.  So a node and its
siblings are found by arithmetic alone (:func:`address`), near each other at any
size of memory page, both when a block is hashed and when siblings are looked up.

Scale: only digests are shuffled, never texts.  A block is the most that a task
holds at once, so a source of any size is spread over many tasks.  Places in the
order come from a range-sorted table and one sum per source and partition.

Odd rows: nulls are leaves like others; documents without a source form a source
of their own, which comes first, and so do documents without an id within theirs.
Rows that repeat an id are ordered by their digests.  An empty table has no rows.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sketchgrid import paths

FANOUT = 16
DIGEST = 32  # bytes

# The siblings of one node: digests in hex before and after it in its run.
WAY = "array<struct<before: string, after: string>>"


def digest(data: str) -> bytes:
    return sha256(data.encode()).digest()


@lru_cache(maxsize=None)
def _places(levels: int) -> tuple[np.ndarray, ...]:
    """For each depth of a tree of ``levels`` levels, where its nodes lie, in van Emde Boas order."""
    if levels == 1:
        return (np.zeros(1, dtype=np.int64),)
    upper = levels // 2
    above, below = _places(upper), _places(levels - upper)
    first = sum(map(len, above))
    size = sum(map(len, below))
    starts = first + size * np.arange(FANOUT**upper)
    return above + tuple((starts[:, None] + b).ravel() for b in below)


def address(height: int, level: int, index) -> np.ndarray:
    """Where node ``index`` of ``level`` (0: the leaves) lies in a block of ``height`` levels below its root."""
    return _places(height + 1)[height - level][index]


def block_height(leaves: int, levels: int) -> int:
    """Levels below the root that a tree of so many leaves needs, as far as they lie in one block."""
    height = 0
    while height < levels and FANOUT**height < leaves:
        height += 1
    return height


def hash_block(leaves: list[bytes], height: int) -> bytes:
    """The block over ``leaves``, every node at its address; places without a node are zero."""
    nodes = np.zeros((sum(map(len, _places(height + 1))), DIGEST), dtype=np.uint8)
    level = leaves
    for up in range(height + 1):
        if up:
            level = [digest("".join(d.hex() for d in level[i:i + FANOUT])) for i in range(0, len(level), FANOUT)]
        nodes[address(height, up, np.arange(len(level)))] = np.frombuffer(b"".join(level), dtype=np.uint8).reshape(-1, DIGEST)
    return nodes.tobytes()


class Block:
    """A stored block of ``leaves`` leaves."""

    def __init__(self, nodes: bytes, leaves: int, height: int):
        self.nodes, self.leaves, self.height = nodes, leaves, height
        self.runs: dict[tuple[int, int], list[str]] = {}

    def run(self, level: int, number: int) -> list[str]:
        """The nodes of one run of ``level``, in hex."""
        if (level, number) not in self.runs:
            there = range(number * FANOUT, min(number * FANOUT + FANOUT, -(-self.leaves // FANOUT**level)))
            at = (address(self.height, level, np.array(there)) * DIGEST).tolist()
            self.runs[level, number] = [self.nodes[a:a + DIGEST].hex() for a in at]
        return self.runs[level, number]

    def siblings(self, leaf: int) -> list[tuple[str, str]]:
        """Level by level, the digests before and after the node on the way up from ``leaf``."""
        way = []
        for level in range(self.height):
            number, place = divmod(leaf // FANOUT**level, FANOUT)
            run = self.run(level, number)
            way.append(("".join(run[:place]), "".join(run[place + 1:])))
        return way


def fold(leaf: bytes, way: list[tuple[str, str]]) -> str:
    """The root that ``leaf`` leads to along its siblings."""
    node = leaf.hex()
    for before, after in way:
        node = digest(before + node + after).hex()
    return node


def leaf_text(columns: list[Column]) -> Column:
    """What a leaf is the SHA-256 of: each value as its length in bytes, a colon and itself, or - for null."""
    texts = [c.cast("string") for c in columns]
    return F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts])


def leaf_digest(columns: list[Column]) -> Column:
    return F.unhex(F.sha2(leaf_text(columns), 256))


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``place`` (from 0, in ``order`` within their tree) and ``total``, the tree's leaves."""
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # Ids that grow within each partition, whose number stands in their upper bits.
    rows = paths.save_table(ordered.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "merkle-leaves")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("tree").alias("of"), F.col("part").alias("in"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    joined = rows.join(parts, rows["tree"].eqNullSafe(parts["of"]) & (rows["part"] == parts["in"]))
    return joined.withColumn("place", F.col("row") + F.col("shift")).drop("of", "in", "shift", "row", "part")


BLOCKS = "tree string, block long, first long, leaves long, height int, total long, whole boolean, root binary, nodes binary, ids array<long>, claims array<binary>"


def _hashed(numbered: DataFrame, levels: int) -> DataFrame:
    """Blocks of one floor, ``whole`` if a block is all of its tree; ``ids`` and ``claims`` keep the doc_id and claimed of the leaves, if they have any."""
    carried = [c for c in ("doc_id", "claimed") if c in numbered.columns]

    def run(batches):
        rows = (r for b in batches for r in zip(*[b.column(c).to_pylist() for c in b.schema.names]))
        for (tree, block, total), members in groupby(rows, key=lambda r: r[:3]):
            _, _, _, digests, *kept = zip(*members)
            ids, claims = kept or (None, None)
            height = block_height(total, levels)
            nodes = hash_block(list(digests), height)
            values = [tree, block, block * FANOUT**levels, len(digests), height, total, total <= FANOUT**levels, nodes[:DIGEST], nodes, ids, claims]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, SCHEMA.types)], schema=SCHEMA)

    placed = numbered.withColumn("block", F.floor(F.col("place") / FANOUT**levels)).repartition("tree", "block")
    return placed.sortWithinPartitions("tree", "block", "place").select("tree", "block", "total", "digest", *carried).mapInArrow(run, BLOCKS)


SCHEMA = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("first", pa.int64()), ("leaves", pa.int64()), ("height", pa.int32()), ("total", pa.int64()), ("whole", pa.bool_()),
                    ("root", pa.binary()), ("nodes", pa.binary()), ("ids", pa.list_(pa.int64())), ("claims", pa.list_(pa.binary()))])


def build_floors(numbered: DataFrame, name: str, levels: int) -> list[DataFrame]:
    """The stored floors of blocks over numbered leaves (tree, place, total, digest), lowest first."""
    floors = [paths.save_table(_hashed(numbered, levels), f"merkle-{name}")]
    while not (lower := floors[-1].where(~F.col("whole"))).isEmpty():
        roots = lower.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / FANOUT**levels).alias("total"), F.col("root").alias("digest"))
        floors.append(paths.save_table(_hashed(roots, levels), f"merkle-{name}"))
    return floors


def tree_roots(floors: list[DataFrame]) -> DataFrame:
    """tree and root of every tree."""
    tops = [f.where("whole").select("tree", "root") for f in floors]
    return reduce(DataFrame.unionByName, tops)


def _ways_below(blocks: DataFrame) -> DataFrame:
    """tree, place and way of every leaf of ``blocks``, which have the way of their own roots."""

    def run(batches):
        for r in (r for b in batches for r in b.to_pylist()):
            block = Block(r["nodes"], r["leaves"], r["height"])
            ways = [[{"before": b, "after": a} for b, a in block.siblings(i)] + r["way"] for i in range(r["leaves"])]
            places = range(r["first"], r["first"] + len(ways))
            for i in range(0, len(ways), 256):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["tree"]] * len(ways[i:i + 256]), pa.string()), pa.array(places[i:i + 256], pa.int64()),
                     pa.array(ways[i:i + 256], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))],
                    ["tree", "place", "way"])

    return blocks.select("tree", "first", "leaves", "height", "nodes", "way").mapInArrow(run, f"tree string, place long, way {WAY}")


def with_ways(floors: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest floor with ``way``: the siblings from each block's root up.

    ``above`` holds tree and way of each tree's own root.
    """
    tops, known = above.select(F.col("tree").alias("of"), "way"), None
    for floor in reversed(floors):
        blocks = floor.where("whole").join(tops, F.col("tree").eqNullSafe(F.col("of"))).drop("of")
        if known is not None:
            lower = floor.where(~F.col("whole")).join(known, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("place")))
            blocks = blocks.unionByName(lower.drop("of", "place"))
        known = _ways_below(blocks).withColumnRenamed("tree", "of")
    return blocks


def _fold_claims(blocks: DataFrame) -> DataFrame:
    """source, doc_id, leaf, proof_sha256 and folded_root of every document in ``blocks``."""

    def run(batches):
        for r in (r for b in batches for r in b.to_pylist()):
            block, out = Block(r["nodes"], r["leaves"], r["height"]), []
            above = [(w["before"], w["after"]) for w in r["way"]]
            end = "".join(map("".join, above)).encode()
            leaves = [x for run in range(-(-r["leaves"] // FANOUT)) for x in block.run(0, run)]
            for i, (doc, leaf, claim) in enumerate(zip(r["ids"], leaves, r["claims"])):
                way = block.siblings(i)
                proof = sha256("".join(map("".join, way)).encode())
                proof.update(end)
                out.append((r["tree"], doc, leaf, proof.hexdigest(), fold(claim, way + above)))
            kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["of", "doc_id", "leaf", "proof_sha256", "folded_root"])

    return blocks.select("tree", "leaves", "height", "nodes", "way", "ids", "claims").mapInArrow(
        run, "of string, doc_id long, leaf string, proof_sha256 string, folded_root string")


def prove_documents(docs: DataFrame, fields: list[str], claimed_text: str | None = None, levels: int = 3) -> DataFrame:
    """Hash ``docs`` into one tree, and fold each document back to a root along its siblings.

    A leaf covers the document's ``fields``.  ``claimed_text`` names a column with
    the texts as someone else has them; they are then what is folded back.

    Returns doc_id, leaf, subroot (of its source), root, proof_sha256 (of all
    siblings on its way up, as hex text, in order), folded_root, and verified:
    whether folded_root is the root, as only the right text leads there.
    """
    leaf = leaf_digest([docs[c] for c in fields])
    claimed = leaf
    if claimed_text:
        same = docs["text"].eqNullSafe(docs[claimed_text])
        claimed = F.when(~same, leaf_digest([docs[claimed_text if c == "text" else c] for c in fields]))
    documents = docs.select(docs["source"].alias("tree"), docs["doc_id"].cast("long").alias("doc_id"), leaf.alias("digest"), claimed.alias("claimed"))
    documents = documents.withColumn("claimed", F.coalesce("claimed", "digest"))
    floors = build_floors(_numbered(documents, ["doc_id", "digest", "claimed"]), "documents", levels)
    none = F.lit(None).cast("string")
    roots = tree_roots(floors).select(none.alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    sources = _numbered(roots, ["source"])
    upper = build_floors(sources, "sources", levels)
    root = tree_roots(upper).first()  # one row, or none for an empty table

    # The way of each source's root among the sources, then of each block in its source.
    alone = docs.sparkSession.range(1).select(none.alias("tree"), F.array().cast(WAY).alias("way"))
    ways = _ways_below(with_ways(upper, alone)).select("place", "way")
    above = paths.save_table(sources.join(ways, "place").select(F.col("source").alias("tree"), "way", F.lower(F.hex("digest")).alias("subroot")), "merkle-ways")
    proven = _fold_claims(with_ways(floors, above))
    named = proven.join(above.select("tree", "subroot"), F.col("of").eqNullSafe(F.col("tree")))
    root = F.lit(root["root"].hex() if root else None).cast("string")
    return named.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
