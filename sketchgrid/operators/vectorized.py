"""Arrow-batched sketching and distances for the heavy per-series arithmetic.

Spark's array lambdas (``transform``, ``aggregate``, ``zip_with``) are
interpreted element by element, outside whole-stage code generation; a
sketch costs sketch_size x length of them per series.  These operators run
the same arithmetic on Arrow record batches with NumPy, vectorised across
the rows of a batch, inside Spark tasks (``mapInArrow``): Spark still reads,
partitions, shuffles and writes everything.

Every sum runs left to right over the positions, exactly as the expression
path does (a column-by-column loop, vectorised across rows), so both paths
give bit-identical sketches, cells and distances.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchgrid.functions.sketch import dim_names
from sketchgrid.params import SketchParams


# Ship this module's helpers with the task closures, so executors need only
# NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


SLICE_ROWS = 1024  # series that are sketched at once
ROUNDING = 1e-5  # how far a distance by matrix product may be off


def _matrix_rows(batch: pa.RecordBatch, name: str, length: int) -> np.ndarray:
    """A list<float|double> column of equal-length rows as an (rows, length) float64 array."""
    col = batch.column(batch.schema.get_field_index(name))
    flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if flat.size != len(col) * length:
        raise ValueError(f"column {name} holds a row whose length is not {length}")
    return flat.reshape(len(col), length)


def _integers(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """A list<bigint> column of rows of ``width`` as an array."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)


def _slices(batches) -> Iterator[pa.RecordBatch]:
    """The batches in pieces whose arrays stay small, however many rows Spark sends at once."""
    for b in batches:
        for i in range(0, b.num_rows, SLICE_ROWS):
            yield b.slice(i, SLICE_ROWS)


def _seq_sum(x: np.ndarray) -> np.ndarray:
    """Row sums of a 2-D array, added left to right from 0.0."""
    acc = np.zeros(x.shape[0], dtype=np.float64)
    for i in range(x.shape[1]):
        acc += x[:, i]
    return acc


def _stats(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = x.shape[1]
    mean = _seq_sum(x) / n
    d = x - mean[:, None]
    return mean, np.sqrt(_seq_sum(d * d) / n)


def with_stats_arrow(df: DataFrame, length: int, where: str) -> DataFrame:
    """``df`` (with points) and the mean and std of the rows whose boolean column ``where`` holds, null for others.

    Those rows must have ``length`` readings, all of them usable.
    """
    kept = [f.name for f in df.schema.fields if f.name != where]

    def run(batches):
        for b in _slices(batches):
            asked = b.column(where).to_numpy(zero_copy_only=False)
            stats = np.zeros((2, b.num_rows))
            stats[:, asked] = _stats(_matrix_rows(b.filter(b.column(where)), "points", length))
            yield pa.RecordBatch.from_arrays([*[b.column(c) for c in kept], *[pa.array(x, mask=~asked) for x in stats]], [*kept, "mean", "std"])

    return df.mapInArrow(run, df.drop(where).schema.add("mean", "double").add("std", "double"))


def _unit(batch: pa.RecordBatch, length: int) -> np.ndarray:
    mean, std = (batch.column(c).to_numpy(zero_copy_only=False)[:, None] for c in ("mean", "std"))
    return (_matrix_rows(batch, "points", length) - mean) / std


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All distances by one matrix product; right up to rounding."""
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def _sketch(z: np.ndarray, r: np.ndarray) -> np.ndarray:
    """(rows, m): sum_i z[:, i] * r[:, i], left to right."""
    acc = np.zeros((z.shape[0], r.shape[0]), dtype=np.float64)
    for i in range(z.shape[1]):
        acc += z[:, i : i + 1] * r[None, :, i]
    return acc


def _quantize(v: np.ndarray, cell_size: float) -> np.ndarray:
    return np.trunc(v / float(cell_size)).astype(np.int64) - (v < 0).astype(np.int64)


def cells_arrow(
    df: DataFrame,
    matrix: list[list[float]],
    params: SketchParams,
    id_col: str = "series_id",
    stats: bool = False,
) -> DataFrame:
    """id_col, grid_id, dim_1 .. dim_d for usable series.

    ``df`` holds id_col and points (array of ``params.length`` numbers) and,
    unless ``stats``, the series' mean and std as computed at indexing time.
    With ``stats`` the mean and std are computed here, with the same
    two-pass, left-to-right arithmetic.
    """
    r = np.asarray(matrix, dtype=np.float64)
    n, d, g, grids = params.length, params.grid_dim, float(params.cell_size), params.num_grids
    dims = dim_names(d)
    out_schema = f"{id_col} bigint, grid_id int, " + ", ".join(f"{x} bigint" for x in dims)
    arrow_schema = pa.schema(
        [pa.field(id_col, pa.int64()), pa.field("grid_id", pa.int32())] + [pa.field(x, pa.int64()) for x in dims]
    )
    cols = [id_col, "points"] + ([] if stats else ["mean", "std"])

    def run(batches):
        for b in _slices(batches):
            ids = b.column(b.schema.get_field_index(id_col)).to_numpy(zero_copy_only=False)
            x = _matrix_rows(b, "points", n)
            if stats:
                mean, std = _stats(x)
            else:
                mean = b.column(b.schema.get_field_index("mean")).to_numpy(zero_copy_only=False)
                std = b.column(b.schema.get_field_index("std")).to_numpy(zero_copy_only=False)
            z = (x - mean[:, None]) / std[:, None]
            q = _quantize(_sketch(z, r), g)  # (rows, m)
            rows = len(ids)
            arrays = [
                pa.array(np.repeat(ids, grids), pa.int64()),
                pa.array(np.tile(np.arange(grids, dtype=np.int32), rows), pa.int32()),
            ]
            for t in range(d):
                arrays.append(pa.array(q[:, t::d][:, :grids].reshape(-1), pa.int64()))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.select(*cols).mapInArrow(run, out_schema)


def cells_of_any_length(df: DataFrame, weights: np.ndarray, params: SketchParams, id_col: str = "series_id") -> DataFrame:
    """id_col, length, grid_id, dim_1 .. dim_d for usable series of any length.

    ``df``: id_col, points, mean, std.  ``weights`` has a row per sketch value and a
    column per position of the longest series; a shorter one uses the first columns.
    """
    dims, grids = dim_names(params.grid_dim), params.num_grids
    schema = pa.schema([pa.field(id_col, pa.int64()), pa.field("length", pa.int32()), pa.field("grid_id", pa.int32())]
                       + [pa.field(x, pa.int64()) for x in dims])
    ddl = f"{id_col} bigint, length int, grid_id int, " + ", ".join(f"{x} bigint" for x in dims)

    def run(batches):
        for b in batches:
            lengths = b.column("points").value_lengths().to_numpy(zero_copy_only=False)
            for n in np.unique(lengths).tolist():
                same = b.take(pa.array(np.flatnonzero(lengths == n)))
                ids, mean, std = (same.column(c).to_numpy(zero_copy_only=False) for c in (id_col, "mean", "std"))
                z = (_matrix_rows(same, "points", n) - mean[:, None]) / std[:, None]
                q = _quantize(_sketch(z, weights[:, :n]), float(params.cell_size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, grids)), pa.array(np.full(len(ids) * grids, n, dtype=np.int32)),
                     pa.array(np.tile(np.arange(grids, dtype=np.int32), len(ids))),
                     *[pa.array(q[:, t::len(dims)].reshape(-1)) for t in range(len(dims))]], schema=schema)

    return df.select(id_col, "points", "mean", "std").mapInArrow(run, ddl)


def sketch_arrow(df: DataFrame, matrix: list[list[float]], params: SketchParams, id_col: str = "series_id") -> DataFrame:
    """id_col, sketch array<double> for usable series with stored mean and std."""
    r = np.asarray(matrix, dtype=np.float64)
    n = params.length
    arrow_schema = pa.schema([pa.field(id_col, pa.int64()), pa.field("sketch", pa.list_(pa.float64()))])

    def run(batches):
        for b in _slices(batches):
            ids = b.column(b.schema.get_field_index(id_col)).to_numpy(zero_copy_only=False)
            x = _matrix_rows(b, "points", n)
            mean = b.column(b.schema.get_field_index("mean")).to_numpy(zero_copy_only=False)
            std = b.column(b.schema.get_field_index("std")).to_numpy(zero_copy_only=False)
            s = _sketch((x - mean[:, None]) / std[:, None], r)
            m = s.shape[1]
            offsets = pa.array(np.arange(0, (len(ids) + 1) * m, m, dtype=np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(s.reshape(-1), pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists], schema=arrow_schema)

    return df.select(id_col, "points", "mean", "std").mapInArrow(run, f"{id_col} bigint, sketch array<double>")


def pair_distances_arrow(
    pairs: DataFrame, length: int, left: str = "q", right: str = "s", out: str = "distance", normalize: bool = True
) -> DataFrame:
    """Add ``out``: distance between two series held in each row.

    ``pairs`` holds ``{left}_points``, ``{right}_points`` and, when
    ``normalize``, ``{left}_mean``, ``{left}_std``, ``{right}_mean``,
    ``{right}_std``; the distance is then taken between the z-normalised
    readings, otherwise between the readings themselves.  Other columns
    pass through unchanged.
    """
    from pyspark.sql import types as T

    drop = [f"{left}_points", f"{right}_points"]
    if normalize:
        drop += [f"{left}_mean", f"{left}_std", f"{right}_mean", f"{right}_std"]
    keep = [f for f in pairs.schema.fields if f.name not in drop]
    out_type = T.StructType(keep + [T.StructField(out, T.DoubleType())])
    keep_names = [f.name for f in keep]

    def col(b, name):
        return b.column(b.schema.get_field_index(name))

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            a = _matrix_rows(b, f"{left}_points", length)
            c = _matrix_rows(b, f"{right}_points", length)
            if normalize:
                a = (a - col(b, f"{left}_mean").to_numpy(zero_copy_only=False)[:, None]) / col(
                    b, f"{left}_std"
                ).to_numpy(zero_copy_only=False)[:, None]
                c = (c - col(b, f"{right}_mean").to_numpy(zero_copy_only=False)[:, None]) / col(
                    b, f"{right}_std"
                ).to_numpy(zero_copy_only=False)[:, None]
            diff = c - a
            dist = np.sqrt(_seq_sum(diff * diff))
            arrays = [col(b, k) for k in keep_names] + [pa.array(dist, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, names=keep_names + [out])

    return pairs.mapInArrow(run, out_type)


def _topk_block(dist: np.ndarray, sids: np.ndarray, k: int):
    """Per column of ``dist`` (rows = series, cols = queries), the k smallest
    distances with ties broken by the smaller series id: (row idx, col idx).

    A partial partition finds each column's k-th distance; only rows at or
    below it (ties included) are sorted exactly.
    """
    rows, cols = dist.shape
    kk = min(k, rows)
    kth = np.partition(dist, kk - 1, axis=0)[kk - 1]
    out_r, out_c = [], []
    for c in range(cols):
        idx = np.nonzero(dist[:, c] <= kth[c])[0]
        order = idx[np.lexsort((sids[idx], dist[idx, c]))[:kk]]
        out_r.append(order)
        out_c.append(np.full(len(order), c, dtype=np.int64))
    return np.concatenate(out_r), np.concatenate(out_c)


# Queries compared at once inside a task: bounds the distance matrix to
# (series in the block) x QUERY_CHUNK doubles.
QUERY_CHUNK = 256


def owned_pair_votes(
    pairs: DataFrame, blocks: list[list[int]], grid_dim: int, num_grids: int, cutoff: int
) -> DataFrame:
    """Votes of pairs found by block key, kept once and only above the cutoff.

    ``pairs``: series_id, neighbor_id, block, a_cells, b_cells (each the G x d
    cell coordinates of one series).  A pair is kept from the first block in
    which all its cells agree; votes count the grids whose cells agree.
    """
    length = num_grids * grid_dim
    schema = pa.schema(
        [pa.field("series_id", pa.int64()), pa.field("neighbor_id", pa.int64()), pa.field("votes", pa.int64())]
    )

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            a = _matrix_rows(b, "a_cells", length)
            c = _matrix_rows(b, "b_cells", length)
            eq = (a == c).reshape(len(a), num_grids, grid_dim).all(axis=2)
            votes = eq.sum(axis=1)
            owner = np.full(len(a), -1, dtype=np.int64)
            for i in range(len(blocks) - 1, -1, -1):
                owner = np.where(eq[:, blocks[i]].all(axis=1), i, owner)
            block = b.column(b.schema.get_field_index("block")).to_numpy(zero_copy_only=False)
            keep = (owner == block) & (votes > cutoff)
            sid = b.column(b.schema.get_field_index("series_id")).to_numpy(zero_copy_only=False)
            nid = b.column(b.schema.get_field_index("neighbor_id")).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sid[keep], pa.int64()), pa.array(nid[keep], pa.int64()), pa.array(votes[keep], pa.int64())],
                schema=schema,
            )

    return pairs.select("series_id", "neighbor_id", "block", "a_cells", "b_cells").mapInArrow(
        run, "series_id bigint, neighbor_id bigint, votes bigint"
    )


# Series of one group that meet the others of it in one task.
GROUP_ROWS = 4096

# Pairs whose distance is summed at once inside a task.
PAIR_CHUNK = 16_384


def nearest_in_groups(members: DataFrame, blocks: list[list[int]], grid_dim: int, cutoff: int, k: int, length: int) -> DataFrame:
    """Partial k nearest candidates inside large groups: series_id, neighbor_id, votes, distance.

    ``members``: series_id, cells, points, mean, std, the group, the block of
    grids whose cells its members share, and part and parts: where in the group
    the series stands.  Each part meets each part in a task of its own, which
    returns at most ``k`` rows for each series.  Pairs that share an earlier
    block too are left to that block's group.
    """
    schema = pa.schema([("series_id", pa.int64()), ("neighbor_id", pa.int64()), ("votes", pa.int64()), ("distance", pa.float64())])
    width = sum(map(len, blocks)) * grid_dim

    def run(left, right):
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        (a, b), out = (t.combine_chunks().to_batches()[0] for t in (left, right)), []
        (ids, other), (cells, met), (z, near) = ([f(x) for x in (a, b)] for f in (
            lambda x: x.column("series_id").to_numpy(), lambda x: _integers(x, "cells", width), lambda x: _unit(x, length)))
        earlier, few = blocks[:a.column("block")[0].as_py()], min(k, len(other))
        for i in range(0, len(ids), QUERY_CHUNK):
            rows = slice(i, i + QUERY_CHUNK)
            same = [np.logical_and.reduce([cells[rows, c][:, None] == met[:, c] for c in range(g, g + grid_dim)]) for g in range(0, width, grid_dim)]
            votes = np.sum(same, axis=0)
            apart = (votes <= cutoff) | (ids[rows][:, None] == other)
            for block in earlier:
                apart |= np.logical_and.reduce([same[g] for g in block])
            far = _distances(z[rows], near)
            far[apart] = np.inf
            # The matrix product is right up to rounding, so all near the k-th are summed exactly.
            kth = np.partition(far, few - 1, axis=1)[:, few - 1:few]
            row, col = np.nonzero((far <= kth + ROUNDING) & ~apart)
            exact = np.concatenate([np.zeros(0), *(np.sqrt(_seq_sum((near[col[j:j + PAIR_CHUNK]] - z[i + row[j:j + PAIR_CHUNK]]) ** 2))
                                                   for j in range(0, len(row), PAIR_CHUNK))])
            order = np.lexsort((other[col], exact, row))
            row, col, exact = row[order], col[order], exact[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, col = row[first], col[first]
            out.append(pa.table([ids[i + row], other[col], votes[row, col], exact[first]], schema=schema))
        return pa.concat_tables(out)

    def placed(own, met):
        columns = ("series_id", "cells", "points", "mean", "std", "block", "group")
        return members.select(
            *[F.col(c).alias(c) for c in columns], F.col("part").alias(own),  # aliased, as both sides come from one table
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(met)).groupBy("group", "a", "b")

    return placed("a", "b").cogroup(placed("b", "a")).applyInArrow(run, "series_id bigint, neighbor_id bigint, votes bigint, distance double")
