"""Blocks of series that all queries pass by.

A pair of a query and a series belongs to one task only: the series are dealt over
blocks by a hash of their ids, and every query visits every block.  So a task sees
all that two series share.  It counts their votes and takes their distance in place
and returns what is asked for: all pairs, how many pairs have each vote count, or
the nearest few of each query.  Neither collisions nor pairs with readings are
ever shuffled, so the rows that move grow with the tables, not with their product.

A task holds one block of series; the queries stream past in Arrow batches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sketchgrid.operators.vectorized import _integers, _matrix_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 65_536  # series that a task holds
QUERY_CHUNK = 128  # queries that meet the block at once
PAIR_CHUNK = 256  # pairs whose distance is summed at once
CELL, SERIES, QUERY = 0, 1, 2  # kinds of rows, in the order in which a task reads them


def _pieces(batches) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Runs of rows of one block and kind."""
    for b in batches:
        if b.num_rows:
            block, kind = b.column("block").to_numpy(), b.column("kind").to_numpy()
            cuts = [0, *(np.flatnonzero((np.diff(block) != 0) | (np.diff(kind) != 0)) + 1).tolist(), b.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield int(block[start]), int(kind[start]), b.slice(start, end - start)


class CellNumbers:
    """Numbers the distinct rows of an integer matrix from 0."""

    def __init__(self, rows: np.ndarray):
        self.steps = []
        self.own = np.zeros(len(rows), dtype=np.int64)
        for column in rows.T:
            values, at = np.unique(column, return_inverse=True)
            both, self.own = np.unique(self.own * len(values) + at, return_inverse=True)
            self.steps.append((values, both))
        self.size = len(self.steps[-1][1])

    def of(self, rows: np.ndarray) -> np.ndarray:
        """The numbers of ``rows``, or ``size`` for rows that were not there."""
        number, known = np.zeros(len(rows), dtype=np.int64), np.ones(len(rows), dtype=bool)

        def find(values, wanted):
            at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
            return at, values[at] == wanted

        for column, (values, both) in zip(rows.T, self.steps):
            at, there = find(values, column)
            number, followed = find(both, number * len(values) + at)
            known &= there & followed
        return np.where(known, number, self.size)


class CellBlock:
    """The cells of a block's series, grid by grid.  ``cells`` holds a grid and its coordinates in each row.

    Rows that share an id and a cell count as often as they stand there, as in a join.
    """

    def __init__(self, ids: np.ndarray, cells: np.ndarray):
        self.ids, place = np.unique(ids, return_inverse=True)
        self.numbers = CellNumbers(cells)
        order = np.argsort(self.numbers.own, kind="stable")
        self.members = place[order]
        self.starts = np.searchsorted(self.numbers.own[order], np.arange(self.numbers.size + 2))
        self.repeated = len(np.unique(self.numbers.own * len(self.ids) + place)) < len(place)

    def votes(self, cells: np.ndarray, ends: np.ndarray, cutoff: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the series above the cutoff, and their votes; query i has the cells ends[i] to ends[i + 1]."""
        at = self.numbers.of(cells)
        starts, stops = self.starts[at].tolist(), self.starts[at + 1].tolist()
        votes = np.zeros(len(self.ids), dtype=np.int32)
        for first, last in zip(ends[:-1].tolist(), ends[1:].tolist()):
            votes[:] = 0
            for start, stop in zip(starts[first:last], stops[first:last]):
                if self.repeated:
                    np.add.at(votes, self.members[start:stop], 1)
                elif start < stop:
                    votes[self.members[start:stop]] += 1
            above = np.flatnonzero(votes > cutoff)
            yield above, votes[above]


def distances(a: np.ndarray, b: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Distances of a[rows] and b[cols], each summed left to right over the positions."""
    out = np.empty(len(rows))
    for i in range(0, len(rows), PAIR_CHUNK):
        part = slice(i, i + PAIR_CHUNK)
        diff = b[cols[part]]
        diff -= a[rows[part]]
        diff = np.ascontiguousarray(diff.T)
        diff *= diff
        out[part] = np.add.reduce(diff, axis=0)  # adds whole rows, one position after the other
    return np.sqrt(out)


def first_of_each(rows: np.ndarray, dist: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Which entries are the k nearest of their row, ties by smaller id."""
    order = np.lexsort((ids, dist, rows))
    ranked = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def once_among_first(rows: np.ndarray, dist: np.ndarray, ids: np.ndarray, times: np.ndarray, k: int) -> np.ndarray:
    """Which entries were among the k nearest of their row when only those up to their own time were there."""
    order = np.lexsort((ids, dist, rows))
    kept, row, latest = [], None, []
    for at, own, time in zip(order.tolist(), rows[order].tolist(), times[order].tolist()):
        if own != row:
            row, latest = own, []  # the k earliest times of nearer entries, negated: the latest of them comes first
        if len(latest) < k:
            heappush(latest, -time)
        elif time < -latest[0]:
            heapreplace(latest, -time)
        else:
            continue
        kept.append(at)
    return np.array(kept, dtype=np.int64)


def _block_of(id_col: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("block")


def _met(parts: list[DataFrame], queries: DataFrame, blocks: int) -> DataFrame:
    """All rows of each block in one partition: cells, then series, then every query."""
    everywhere = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(QUERY).alias("kind"), "*")
    rows = everywhere
    for part in parts:
        rows = rows.unionByName(part, allowMissingColumns=True)
    # Long runs of null lists are slow to turn into Arrow batches, empty lists are not.
    filled = [F.coalesce(F.col(f.name), F.array().cast(f.dataType)).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
              for f in rows.schema.fields]
    return rows.select(filled).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "kind")


def _block_count(series: DataFrame, block_rows: int) -> int:
    return max(2 * series.sparkSession.sparkContext.defaultParallelism, -(-series.count() // block_rows))


def _readings(batch: pa.RecordBatch, name: str, length: int, normalize: bool = True) -> np.ndarray:
    x = _matrix_rows(batch, name, length)
    if normalize:
        mean, std = (batch.column(c).to_numpy(zero_copy_only=False)[:, None] for c in ("mean", "std"))
        x = (x - mean) / std
    return x


def _series_rows(series: DataFrame, blocks: int, *statistics: str) -> DataFrame:
    """Stored readings keep a column of their own, so that they move in the type in which they are stored."""
    return series.select(_block_of("series_id", blocks), F.lit(SERIES).alias("kind"), F.col("series_id").alias("id"),
                         F.col("points").alias("stored"), *statistics)


def shared_cells_in_blocks(
    cells: DataFrame,
    query_cells: DataFrame,
    dims: list[str],
    cutoff: int = 0,
    series: DataFrame | None = None,
    queries: DataFrame | None = None,
    length: int = 0,
    out: str = "distance",
    k: int | None = None,
    since: str | None = None,
    counts: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """query_id, series_id, votes of all pairs that share a cell in more than ``cutoff`` grids.

    ``cells``: series_id, grid_id, dims; ``query_cells``: query_id, grid_id, dims,
    both with any number of rows per id.  With ``series`` and ``queries`` (id, points, mean,
    std) the pairs have their distance too: of the z-normalised readings, or of the
    readings themselves if ``out`` is "raw_distance".  With ``k`` only the k nearest
    of each query and block are returned, so the k nearest of all are among them.
    If ``since`` names a bigint column of ``series`` that tells when each came, all are
    returned that were among those k when they came.
    With ``counts`` the result is query_id, votes and pairs: how many pairs of the
    query and a block have that many votes.
    """
    blocks = _block_count(cells.where(F.col("grid_id") == 0) if series is None else series, block_rows)
    width, normalize, measured = len(dims) + 1, out == "distance", series is not None
    cell = F.array(F.col("grid_id").cast("long"), *dims)
    asked = query_cells.groupBy(F.col("query_id").alias("id")).agg(F.flatten(F.collect_list(cell)).alias("cells"))
    parts = [cells.select(_block_of("series_id", blocks), F.lit(CELL).alias("kind"), F.col("series_id").alias("id"),
                          cell.alias("cells"))]
    if measured:
        statistics = ["mean", "std"] if normalize else []
        asked = asked.join(queries.select(F.col("query_id").alias("id"), "points", *statistics), "id")
        parts.append(_series_rows(series, blocks, *statistics, *([since] if since else [])))
    fields = [("query_id", pa.int64()), *([] if counts else [("series_id", pa.int64())]), ("votes", pa.int64())]
    fields += [("pairs", pa.int64())] * counts + [(out, pa.float64())] * measured
    schema = pa.schema(fields)

    def answer(block: CellBlock, z: np.ndarray | None, at: np.ndarray | None, times: np.ndarray | None, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, lists = batch.column("id").to_numpy(), batch.column("cells")
        ends = np.cumsum([0, *lists.value_lengths().to_numpy()]) // width
        met = list(block.votes(lists.flatten().to_numpy().reshape(-1, width), ends, cutoff))
        if counts:
            most = max(v.max(initial=0) for _, v in met)
            each = np.array([np.bincount(v, minlength=most + 1) for _, v in met])
            row, votes = np.nonzero(each)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[row], votes, each[row, votes])], schema=schema)
        row = np.repeat(np.arange(len(ids)), [len(v) for _, v in met])
        col, votes = (np.concatenate(x) for x in zip(*met))
        if measured:  # each pair with all readings of the series' id, usually one row
            first, end = at[:, col]
            rows = end - first
            stored = np.repeat(first - np.cumsum(rows) + rows, rows) + np.arange(rows.sum())
            row, col, votes = (np.repeat(x, rows) for x in (row, col, votes))
        columns = [ids[row], block.ids[col], votes.astype(np.int64)]
        if measured:
            columns.append(distances(_readings(batch, "points", length, normalize), z, row, stored))
        if k is not None:
            nearest = (row, columns[3], columns[1])
            near = once_among_first(*nearest, times[stored], k) if since else first_of_each(*nearest, k)
            columns = [c[near] for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    def run(batches):
        number, held, block, z, places, times = None, {}, None, None, None, None
        for at, kind, piece in _pieces(batches):
            if at != number:
                number, held, block, z, places, times = at, {CELL: [], SERIES: []}, None, None, None, None
            if kind != QUERY:
                ids = piece.column("id").to_numpy()
                if kind == CELL:
                    held[CELL].append((ids, _integers(piece, "cells", width)))
                else:
                    came = piece.column(since).to_numpy(zero_copy_only=False) if since else ids
                    held[SERIES].append((ids, _readings(piece, "stored", length, normalize), came))
                continue
            if not held[CELL]:
                continue
            if block is None:
                block = CellBlock(*(np.concatenate(x) for x in zip(*held[CELL])))
                held[CELL] = [None]
                if measured:
                    none = (np.zeros(0, dtype=np.int64), np.zeros((0, length)), np.zeros(0, dtype=np.int64))
                    ids, z, times = (np.concatenate(x) for x in zip(none, *held.pop(SERIES)))
                    order = np.argsort(ids, kind="stable")
                    z, times, places = z[order], times[order], np.searchsorted(ids[order], block.ids)
                    places = np.stack([places, np.searchsorted(ids[order], block.ids, side="right")])
            for i in range(0, piece.num_rows, QUERY_CHUNK):
                yield answer(block, z, places, times, piece.slice(i, QUERY_CHUNK))

    kinds = {pa.int64(): "bigint", pa.float64(): "double"}
    return _met(parts, asked, blocks).mapInArrow(run, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema))


def nearest_in_blocks(series: DataFrame, queries: DataFrame, k: int, length: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Partial exact k nearest neighbours: query_id, series_id, distance.

    ``series``: series_id, points, mean, std; ``queries``: query_id, points, mean,
    std.  Each block returns the k nearest of its series for every query, so the k
    nearest of all are among these rows.  A matrix product in single precision tells
    which series can be among them; their distances are then summed exactly.
    """
    blocks = _block_count(series, block_rows)
    schema = pa.schema([("query_id", pa.int64()), ("series_id", pa.int64()), ("distance", pa.float64())])
    # How far a squared distance by such a product may be off: both sides' squares sum up to ``length``.
    slack = 4 * (length + 4) * length * 2.0**-24

    def single(z, last):
        """``z`` in single precision with one more column; rows that cannot be compared come last."""
        usable = np.isfinite(z).all(axis=1)
        return np.column_stack([np.where(usable[:, None], z, 0), np.where(usable, last, -1e30)]).astype(np.float32)

    def answer(ids, z, short, batch):
        qz, asked = _readings(batch, "points", length), batch.column("id").to_numpy()
        # The product less half the series' own squares: the larger, the nearer.
        like = single(qz, 1.0) @ short.T
        few = min(k, len(ids))
        least = np.partition(like, len(ids) - few, axis=1)[:, len(ids) - few]
        row, col = np.nonzero(like >= (least - np.float32(slack))[:, None])
        dist = distances(qz, z, row, col)
        near = first_of_each(row, dist, ids[col], k)
        return pa.RecordBatch.from_arrays([pa.array(c[near]) for c in (asked[row], ids[col], dist)], schema=schema)

    def run(batches):
        number, held, block = None, [], None
        for at, kind, piece in _pieces(batches):
            if at != number:
                number, held, block = at, [], None
            if kind == SERIES:
                held.append((piece.column("id").to_numpy(), _readings(piece, "stored", length)))
            elif held:
                if block is None:
                    ids, z = (np.concatenate(x) for x in zip(*held))
                    block, held = (ids, z, single(z, (z * z).sum(axis=1) / -2)), [None]
                for i in range(0, piece.num_rows, QUERY_CHUNK):
                    yield answer(*block, piece.slice(i, QUERY_CHUNK))

    asked = queries.select(F.col("query_id").alias("id"), "points", "mean", "std")
    return _met([_series_rows(series, blocks, "mean", "std")], asked, blocks).mapInArrow(
        run, "query_id bigint, series_id bigint, distance double")
