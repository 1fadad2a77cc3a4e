"""The series least like any other, without comparing all pairs.

A series' distance to its nearest neighbour is at most its distance to any other
series.  So once a neighbour is found that is nearer than the nearest neighbour of
``k`` other series is to them, the series cannot be among the k least alike.

1. *Pivots*: a fixed number of series.  Every series is placed in the cell of its
   nearest pivot, and large cells are cut into blocks.
2. *Bounds*: each series is compared with the others of its own block, where its
   near neighbours tend to be.  That gives an upper bound for nearly all.
3. *Rounds*: the series of largest bound get their exact nearest neighbour.  The
   k-th largest of these distances is a limit; series with a lower bound drop out.
   The limit only rises, and rounds grow, until no series is left.

By the triangle inequality, a series farther from a pivot than a cell's radius plus
its own bound has no nearer neighbour in that cell, so such blocks are not visited.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.operators.vectorized import _distances, _seq_sum, _unit

PIVOTS = 128
BLOCK_ROWS = 4096
FIRST_ROUND = 1024
LARGEST_ROUND = 65_536  # series that may meet in one task
SAME = 1e-6  # shorter distances are rounding of readings and count as 0
SLACK = 1e-5  # room for rounding in bounds


def _placed(series: DataFrame, length: int, pivots: int) -> DataFrame:
    """``series`` with their distances to all pivots and the nearest one."""
    chosen = series.orderBy(F.xxhash64("series_id"), "series_id").limit(pivots).select("points", "mean", "std").toArrow()
    table = chosen.combine_chunks().to_batches()
    centres = _unit(table[0], length) if table else np.zeros((1, length))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                far = _distances(_unit(batch, length), centres)
                ends = pa.array(np.arange(0, far.size + 1, far.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in ("series_id", "points", "mean", "std")], pa.ListArray.from_arrays(ends, pa.array(far.ravel())),
                     pa.array(far.argmin(axis=1).astype(np.int32))], ["series_id", "points", "mean", "std", "far", "pivot"])

    kind = series.schema["points"].dataType.simpleString()
    return series.select("series_id", "points", "mean", "std").mapInArrow(
        run, f"series_id bigint, points {kind}, mean double, std double, far array<double>, pivot int")


def _bounds(blocked: DataFrame, length: int) -> DataFrame:
    """series_id and bound: the distance to the nearest other series of its block, or null."""

    def run(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        z, out = _unit(batch, length), []
        for i in range(0, len(z), 512):
            far = _distances(z[i:i + 512], z)
            far[np.arange(len(far)), np.arange(i, i + len(far))] = np.inf
            out.append(far.min(axis=1))
        bound = np.concatenate(out)
        return pa.table({"series_id": batch.column("series_id"), "bound": pa.array(bound, mask=np.isinf(bound))})

    return blocked.select("series_id", "points", "mean", "std", "pivot", "part").groupBy("pivot", "part").applyInArrow(run, "series_id bigint, bound double")


def _nearest(blocked: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """series_id, neighbor_id and distance: the nearest in each visited block, for every asked series."""
    schema = pa.schema([("series_id", pa.int64()), ("neighbor_id", pa.int64()), ("distance", pa.float64())])

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        (s, q) = (t.combine_chunks().to_batches()[0] for t in (left, right))
        (ids, own), (z, qz) = (b.column("series_id").to_numpy() for b in (s, q)), (_unit(b, length) for b in (s, q))
        near, least = np.full(len(own), -1), np.full(len(own), np.inf)
        for i in range(0, len(own), 512):
            far = _distances(qz[i:i + 512], z)
            far[own[i:i + 512][:, None] == ids] = np.inf
            # The nearest few by rounded distances, then exactly, reading by reading.
            row, col = np.nonzero((far <= far.min(axis=1)[:, None] + SAME + SLACK) & np.isfinite(far))
            exact = np.sqrt(_seq_sum((z[col] - qz[i + row]) ** 2))
            exact[exact < SAME] = 0.0
            order = np.lexsort((ids[col], exact, row))
            first = order[np.unique(row[order], return_index=True)[1]]
            near[i + row[first]], least[i + row[first]] = ids[col[first]], exact[first]
        there = np.isfinite(least)
        return pa.table([own[there], near[there], least[there]], schema=schema)

    columns = ["series_id", "points", "mean", "std", "pivot", "part"]
    data, questions = blocked.select(columns), asked.select([F.col(c).alias(c) for c in columns])  # aliased, as both come from one table
    return data.groupBy("pivot", "part").cogroup(questions.groupBy("pivot", "part")).applyInArrow(
        run, "series_id bigint, neighbor_id bigint, distance double")


def least_alike(series: DataFrame, length: int, k: int = 100, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS,
                first_round: int = FIRST_ROUND) -> DataFrame:
    """rank, series_id, neighbor_id and distance of the ``k`` series farthest from their nearest neighbour.

    ``series``: series_id, points, mean, std, one row per id.  Ties go to the
    smaller series_id, also among equally near neighbours.
    """
    placed = paths.save_table(_placed(series, length, pivots), "outliers-placed")
    cells = placed.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.max(F.expr("far[pivot]")).alias("radius"), F.min(F.expr("far[pivot]")).alias("inner"))
    cells = cells.withColumn("parts", F.ceil(F.col("n") / block_rows).cast("int"))
    sizes = {r["pivot"]: r for r in cells.collect()}  # one row per pivot
    if not sizes:
        return placed.select(F.lit(0).alias("rank"), "series_id", F.col("series_id").alias("neighbor_id"), "mean").withColumnRenamed("mean", "distance")
    parts = F.element_at(F.create_map(*[F.lit(x) for p, r in sizes.items() for x in (p, r["parts"])]), F.col("pivot"))
    blocked = placed.withColumn("part", F.pmod(F.xxhash64("series_id"), parts).cast("int"))
    bounds = paths.save_table(_bounds(blocked, length), "outliers-bounds")
    left = placed.join(bounds, "series_id").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))

    # The blocks that can hold a nearer neighbour than the bound.
    def visits(r) -> Column:
        far, bound = F.col("far")[r["pivot"]], F.col("bound")
        blocks = F.transform(F.sequence(F.lit(0), F.lit(r["parts"] - 1)), lambda i: F.struct(F.lit(r["pivot"]).alias("pivot"), i.alias("part")))
        return F.when((far - bound <= r["radius"] + SLACK) & (far + bound >= r["inner"] - SLACK), blocks)

    visited = F.flatten(F.array_compact(F.array(*map(visits, sizes.values()))))
    limit, below, size, found = 0.0, None, first_round, None
    order = Window.orderBy(F.col("distance").desc(), "series_id")
    while True:
        open_ones = left.where(F.col("bound") >= limit - SLACK)
        if below is not None:
            open_ones = open_ones.where(F.col("bound") < below)
        # Down to which bound this round goes: about ``size`` series, with all ties.
        top = open_ones.select("bound").orderBy(F.col("bound").desc()).limit(size).agg(F.min("bound")).first()[0]
        if top is None:
            break
        asked = open_ones.where(F.col("bound") >= top).drop("pivot").withColumn("to", F.explode(visited))
        near = _nearest(blocked, asked.select("series_id", "points", "mean", "std", "to.pivot", "to.part"), length)
        near = near.groupBy("series_id").agg(F.min(F.struct("distance", "neighbor_id")).alias("near")).select("series_id", "near.*")
        found = near if found is None else found.unionByName(near)
        found = paths.save_table(found.orderBy(F.col("distance").desc(), "series_id").limit(k), "outliers-found")
        if found.count() == k:
            limit = found.agg(F.min("distance")).first()[0]
        below, size = top, min(size * 4, LARGEST_ROUND)
    return found.select(F.row_number().over(order).alias("rank"), "series_id", "neighbor_id", "distance")
