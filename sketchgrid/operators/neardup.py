"""Exact near-duplicate pairs without comparing every pair.

If two z-normalised series are within distance eps, every sketch value
differs by at most eps * sqrt(n) (Cauchy-Schwarz with a +/-1 row of length
n).  So bucket series on a few sketch values with a width w of at least
twice that bound: a pair within eps has, in every bucketed coordinate, either the
same bucket or the adjacent one.  Each series is filed under its home
bucket and probes the (at most 2^k) buckets its box of half-width
eps * sqrt(n) touches; joining probes to homes finds every pair within eps,
and the exact distance then decides.  No pair of series farther apart than
the box is ever formed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_keys(sketch: DataFrame, eps: float, length: int, coords: int = 4, width: float = 0.5) -> DataFrame:
    """series_id, home array<bigint>, probes array<array<bigint>>."""
    delta = eps * math.sqrt(length) * (1 + 1e-9) + 1e-9
    if 2 * delta > width:  # else a box may touch more than two buckets a side
        raise ValueError(f"bucket width {width} must be at least twice the distance bound {delta}")
    s = F.col("sketch")
    w = F.lit(float(width))
    home = F.array(*[F.floor(s[j] / w) for j in range(coords)])
    opts = [F.array_distinct(F.array(F.floor((s[j] - delta) / w), F.floor((s[j] + delta) / w))) for j in range(coords)]
    combos = F.transform(opts[0], lambda v: F.array(v))
    for o in opts[1:]:
        combos = _extend(combos, o)
    return sketch.select("series_id", home.alias("home"), combos.alias("probes"))


def _extend(combos, options):
    """Every combination in ``combos`` extended by every value in ``options``."""
    return F.flatten(F.transform(combos, lambda c: F.transform(options, lambda v: F.concat(c, F.array(v)))))


def near_pairs(sketch: DataFrame, eps: float, length: int, coords: int = 4, width: float = 0.5) -> DataFrame:
    """Unordered pairs (a < b) whose sketches are close enough to be within eps."""
    keys = bucket_keys(sketch, eps, length, coords, width)
    probes = keys.select(F.col("series_id").alias("a"), F.explode("probes").alias("key"))
    homes = keys.select(F.col("series_id").alias("b"), F.col("home").alias("key"))
    return probes.join(homes, "key").where(F.col("a") < F.col("b")).select("a", "b")
