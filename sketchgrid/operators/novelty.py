"""Which series resemble something that was delivered earlier.

Two series are alike if they share a cell in more than ``cutoff`` grids.  Only
whether there is an earlier match counts, not how many: so the search is a semi
join on block keys (see :mod:`sketchgrid.operators.selfjoin`), which leaves a series
at the first match, and nothing is written or moved per pair.  Series of equal cells
count as one on the earlier side, by the first of them, so a shape that very many
series share costs about as much as it has series.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchgrid.operators.selfjoin import grid_blocks


def shared_grids(a: Column, b: Column, num_grids: int, grid_dim: int) -> Column:
    """In how many grids two cell lists agree."""
    def agree(g: int) -> Column:
        return reduce(Column.__and__, [a[g * grid_dim + t] == b[g * grid_dim + t] for t in range(grid_dim)])
    return reduce(Column.__add__, [agree(g).cast("int") for g in range(num_grids)])


def seen_before(cell_list: DataFrame, num_grids: int, grid_dim: int, cutoff: int) -> DataFrame:
    """series_id of every series that is like one of an earlier place.

    ``cell_list``: series_id, place (its input's position) and cells (the G x d
    coordinates in order of grid).  Series of the same place do not count.
    """
    cells = F.col("cells")
    keys = [F.struct(F.lit(i).alias("block"), F.array(*[cells[g * grid_dim + t] for g in block for t in range(grid_dim)]).alias("key"))
            for i, block in enumerate(grid_blocks(num_grids, cutoff))]
    keyed = cell_list.select("series_id", "place", "cells", F.inline(F.array(*keys)))
    first = keyed.groupBy("block", "key", "cells").agg(F.min("place").alias("earlier"))
    first = first.withColumnsRenamed({"block": "in_block", "key": "has_key", "cells": "like"})
    match = ((F.col("block") == F.col("in_block")) & (F.col("key") == F.col("has_key")) & (F.col("earlier") < F.col("place"))
             & (shared_grids(cells, F.col("like"), num_grids, grid_dim) > cutoff))
    return keyed.join(first, match, "left_semi").select("series_id").distinct()
