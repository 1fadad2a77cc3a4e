"""Candidate pairs within one index, without probing every single cell.

A pair is a candidate when it shares a cell in more than ``cutoff`` of the
G grids, so the two series differ in at most G - cutoff - 1 grids.  Cut the
grids into B = G - cutoff disjoint blocks: at least one block then holds no
difference at all, so every candidate pair shares the *whole block key*
(the cells of all grids in that block) for some block.  Joining on block
keys finds every candidate, while a key made of two or three cells is far
more selective than one cell, so crowded single cells no longer multiply.

A pair found in several blocks is kept only from the first block in which it
agrees, and its exact votes are then counted from both series' full cell
lists, so the result is exact for any threshold.

Where very many series share a block key, all pairs of them would be too many
to write down.  Such crowds are set apart: their members meet in parts, and each
task returns only the nearest few of every series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchgrid.functions.series import materialize


def grid_blocks(num_grids: int, cutoff: int) -> list[list[int]]:
    """Split grids 0..G-1 into G - cutoff consecutive, near-equal blocks."""
    b = max(1, num_grids - cutoff)
    size, extra = divmod(num_grids, b)
    out, start = [], 0
    for i in range(b):
        n = size + (1 if i < extra else 0)
        out.append(list(range(start, start + n)))
        start += n
    return [blk for blk in out if blk]


def cell_lists(cells: DataFrame, dims: list[str], num_grids: int) -> DataFrame:
    """series_id, cells array<bigint>: the coordinates of grid 0, 1, ... in order.

    A series contributes exactly one row per grid, so each list is
    G x d long - bounded by the parameters, not the data.
    """
    entries = F.sort_array(F.collect_list(F.struct("grid_id", *dims)))
    flat = F.flatten(F.transform(entries, lambda e: F.array(*[e[d] for d in dims])))
    return cells.groupBy("series_id").agg(flat.alias("cells"))


def block_keys(cell_list: DataFrame, blocks: list[list[int]], grid_dim: int) -> DataFrame:
    """``cell_list`` (series_id, cells) once per block of grids, with the block's number and key."""

    def block_key(blk):
        return F.array(*[F.col("cells")[g * grid_dim + t] for g in blk for t in range(grid_dim)])

    each = F.array(*[F.struct(F.lit(i).alias("block"), block_key(blk).alias("key")) for i, blk in enumerate(blocks)])
    return cell_list.select("series_id", "cells", F.explode(each).alias("k")).select("series_id", "cells", "k.block", "k.key")


def crowds(keyed: DataFrame, most: int, part_rows: int) -> DataFrame:
    """block, key, group and parts of the block keys that more than ``most`` series share."""
    large = keyed.groupBy("block", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
    return large.select("block", "key", F.monotonically_increasing_id().alias("group"), F.ceil(F.col("n") / part_rows).cast("int").alias("parts"))


def self_candidates(
    keyed: DataFrame, num_grids: int, grid_dim: int, cutoff: int, engine: str = "arrow"
) -> DataFrame:
    """series_id, neighbor_id, votes for every ordered pair of distinct series
    with votes > cutoff.  ``keyed``: see :func:`block_keys`."""
    blocks = grid_blocks(num_grids, cutoff)
    d = grid_dim
    left = keyed.select("series_id", "block", "key", F.col("cells").alias("a_cells"))
    right = keyed.select(F.col("series_id").alias("neighbor_id"), "block", "key", F.col("cells").alias("b_cells"))
    pairs = left.join(right, ["block", "key"]).where(F.col("series_id") != F.col("neighbor_id"))
    if engine == "arrow":
        from sketchgrid.operators.vectorized import owned_pair_votes

        return owned_pair_votes(pairs, blocks, grid_dim, num_grids, cutoff)

    def agrees(blk):
        cond = None
        for g in blk:
            for t in range(d):
                c = F.col("a_cells")[g * d + t] == F.col("b_cells")[g * d + t]
                cond = c if cond is None else (cond & c)
        return cond

    # The first block in which the pair agrees owns it.
    first = None
    for i, blk in reversed(list(enumerate(blocks))):
        first = F.when(agrees(blk), F.lit(i)) if first is None else F.when(agrees(blk), F.lit(i)).otherwise(first)
    votes = sum(
        (F.when(agrees([g]), F.lit(1)).otherwise(F.lit(0)) for g in range(num_grids)), F.lit(0)
    ).cast("long")
    # Both figures are computed once per pair, behind a generator, so the
    # filters below are not folded back into the join condition.
    scored = materialize(pairs, "_s", F.struct(first.alias("owner"), votes.alias("votes")))
    return scored.where((F.col("_s.owner") == F.col("block")) & (F.col("_s.votes") > F.lit(cutoff))).select(
        "series_id", "neighbor_id", F.col("_s.votes").alias("votes")
    )
