"""Column expressions on whole series: validity, statistics, z-normalisation
and distances.

All sums run left to right over the array (``aggregate`` from 0.0), so a
result does not depend on partitioning and can be reproduced exactly by
any engine that sums in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a series cannot be indexed or searched, in the order they are tested.
REASONS = ("null_points", "wrong_length", "too_short", "bad_value", "constant")

_INF = float("inf")


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def unusable_reason(points: Column, length: int | None, least: int = 2) -> Column:
    """The first rule a series breaks, or null when it can be indexed.

    null_points   the array is null
    wrong_length  not exactly ``length`` readings (empty included)
    too_short     where any length will do (``length`` is None): fewer than ``least``
    bad_value     a reading is null, NaN or infinite
    constant      all readings are equal (the standard deviation is 0)

    Constants are detected on the readings, not on a computed standard
    deviation, which rounding need not bring to exactly 0.
    """
    null = F.when(points.isNull(), F.lit("null_points"))
    size = F.size(points)
    sized = null.when(size < least, F.lit("too_short")) if length is None else null.when(size != F.lit(length), F.lit("wrong_length"))
    return (
        sized
        .when(~F.forall(points, finite), F.lit("bad_value"))
        .when(F.array_min(points) == F.array_max(points), F.lit("constant"))
    )


def array_sum(xs: Column) -> Column:
    return F.aggregate(xs, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def mean_expr(xs: Column) -> Column:
    """Mean of a double array: left-to-right sum divided by the length."""
    return array_sum(xs) / F.size(xs)


def std_expr(xs: Column, mean: Column) -> Column:
    """Population standard deviation, two-pass: sqrt(mean((x - mean)^2)).

    The two-pass form keeps full relative accuracy for series far from 0
    with tiny variation, where E[x^2] - mean^2 cancels catastrophically.
    ``mean`` must be a materialised column (see :func:`materialize`).
    """
    sq = F.aggregate(xs, F.lit(0.0).cast("double"), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.sqrt(sq / F.size(xs))


def z_expr(xs: Column, mean: Column, std: Column) -> Column:
    """z_i = (x_i - mean) / std."""
    return F.transform(xs, lambda x: (x - mean) / std)


def sq_distance_expr(a: Column, b: Column) -> Column:
    """Left-to-right sum of squared differences of two equal-length arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (y - x) * (y - x)),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def distance_expr(a: Column, b: Column) -> Column:
    """Euclidean distance of two equal-length double arrays."""
    return F.sqrt(sq_distance_expr(a, b))


def materialize(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name`` behind an optimisation barrier.

    Catalyst collapses adjacent projections and inlines a column that is
    referenced once, even when that reference sits inside an array lambda,
    where it is then recomputed for every element: a z-normalisation would
    recompute the mean for each reading, and a sketch would recompute the
    whole z array for each matrix entry.  A one-element generator is not
    collapsed through, so the value is computed once per row.
    """
    others = [c for c in df.columns if c != name]
    return df.select(*others, F.explode(F.array(expr)).alias(name))


def with_z(df: DataFrame, points_col: str = "points", prefix: str = "") -> DataFrame:
    """Add ``mean``, ``std`` and ``z`` (prefixed) for rows of usable series.

    The points column must already be array<double>; rows must be usable
    (no nulls, non-finite values or constants), which callers guarantee by
    filtering on :func:`unusable_reason` first.
    """
    m, s, z = f"{prefix}mean", f"{prefix}std", f"{prefix}z"
    pts = F.col(points_col)
    df = materialize(df, m, mean_expr(pts))
    df = materialize(df, s, std_expr(pts, F.col(m)))
    return materialize(df, z, z_expr(pts, F.col(m), F.col(s)))
