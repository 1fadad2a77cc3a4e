"""Projection matrix, sketches and grid cells.

The projection matrix is ``sketch_size`` rows of ``length`` values, each
+1 or -1.  Entry (j, i) is +1 when the first hex digit of
md5('<seed>:<j>:<i>') is below 8 and -1 otherwise (j and i from 0), so the
same seed gives the same matrix on any cluster, partitioning or engine.

A sketch is the product of a z-normalised series with every matrix row,
summed left to right and not scaled by the length.  Grid k owns sketch
values k*d .. k*d+d-1; a value v becomes the cell coordinate
trunc(v / g) - (1 if v < 0 else 0).  That quantiser is deliberately not
floor: an exact negative multiple of g falls one cell lower.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchgrid.params import SketchParams


def projection_matrix(spark: SparkSession, sketch_size: int, length: int, seed: int = 42) -> DataFrame:
    """The seeded matrix as a table ``row_idx int, weights array<double>``.

    Computed by Spark from the md5 rule; it has ``sketch_size`` rows, a
    number fixed by the parameters and independent of the data.
    """
    j = F.col("id")
    weights = F.transform(
        F.sequence(F.lit(0), F.lit(length - 1)),
        lambda i: F.when(
            F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), j.cast("string"), i.cast("string"))), 1, 1)
            < F.lit("8"),
            F.lit(1.0),
        ).otherwise(F.lit(-1.0)),
    )
    return spark.range(0, sketch_size, 1, 1).select(
        j.cast("int").alias("row_idx"), weights.alias("weights")
    )


def seeded_matrix(sketch_size: int, length: int, seed: int = 42) -> list[list[float]]:
    """The same matrix as :func:`projection_matrix`, made on the driver.

    It is ``sketch_size * length`` small numbers, bounded by the parameters,
    and is embedded into sketch expressions as one literal.
    """
    out = []
    for j in range(sketch_size):
        row = []
        for i in range(length):
            h = hashlib.md5(f"{seed}:{j}:{i}".encode()).hexdigest()
            row.append(1.0 if h[0] < "8" else -1.0)
        out.append(row)
    return out


def matrix_from_table(matrix_df: DataFrame) -> list[list[float]]:
    """Collect a stored matrix table (bounded: one row per sketch value)."""
    rows = matrix_df.select("row_idx", "weights").orderBy("row_idx").collect()
    return [list(map(float, r["weights"])) for r in rows]


def check_matrix(matrix: list[list[float]], sketch_size: int, length: int) -> None:
    """Refuse a matrix that is not sketch_size rows of length values of +/-1."""
    if len(matrix) != sketch_size:
        raise ValueError(f"projection matrix has {len(matrix)} rows, expected {sketch_size}")
    for j, row in enumerate(matrix):
        if row is None or len(row) != length:
            raise ValueError(f"projection matrix row {j} has {0 if row is None else len(row)} values, expected {length}")
        if any(v not in (1.0, -1.0) for v in row):
            raise ValueError(f"projection matrix row {j} holds a value other than +1 or -1")


def matrix_literal(matrix: list[list[float]]) -> Column:
    """One constant column of type array<array<double>> (folded by Catalyst)."""
    return F.from_json(F.lit(json.dumps(matrix)), "array<array<double>>")


def sketch_expr(z: Column, matrix: list[list[float]]) -> Column:
    """sketch_j = sum_i z_i * R[j][i], summed in increasing i, for every row j."""
    return F.transform(
        matrix_literal(matrix),
        lambda r: F.aggregate(
            F.zip_with(z, r, lambda a, b: a * b), F.lit(0.0).cast("double"), lambda acc, v: acc + v
        ),
    )


def quantize(v: Column, cell_size: float) -> Column:
    """trunc(v / g) - (1 if v < 0 else 0); not floor (-2 at g=2 gives -2)."""
    return (v / F.lit(float(cell_size))).cast("long") - F.when(v < 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def dim_names(grid_dim: int) -> list[str]:
    return [f"dim_{t + 1}" for t in range(grid_dim)]


def cells_expr(sketch: Column, params: SketchParams) -> Column:
    """array<struct<grid_id, dim_1 .. dim_d>>, one struct per grid.

    Unrolled over the (parameter-sized) grid count so that it stays in
    whole-stage code generation; ``inline`` turns it into rows.
    """
    d = params.grid_dim
    structs = []
    for k in range(params.num_grids):
        fields = [F.lit(k).alias("grid_id")]
        for t in range(d):
            fields.append(quantize(sketch[k * d + t], params.cell_size).alias(f"dim_{t + 1}"))
        structs.append(F.struct(*fields))
    return F.array(*structs)
