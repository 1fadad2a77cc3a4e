"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

1. Equal vectors of a label are merged first; what follows works on distinct ones.
2. *Codes*: iterative quantisation (Gong and Lazebnik, 2011) learns, on a
   bounded sample (``max_sample``, default 10,000 vectors), a rotation after
   which the signs of the coordinates keep the most of a vector's direction.
   Several such rotations give as many bits as the tables need.
3. *Tables*: each code is cut into segments.  A vector is filed in one table
   per segment and looked up under its own segment and all that differ in one
   bit.  Segments grow with the logarithm of the number of vectors, so buckets
   stay small, and there are as many tables as finding a pair at the limit with
   a chance of 99% takes.  Codes tell on which side of the mean a vector lies, so
   what counts is the angle of a pair as seen from the mean.  It is wide where
   vectors share a strong mean; if that takes too many tables, segments are shorter.
4. *Reranking*: pairs whose whole codes are near are compared by the exact
   cosine of the original vectors in double precision.  No pair below the limit
   links.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.operators.graph import connected_components


def quantising_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and matrix such that the signs of ``(x - mean) @ matrix`` are a balanced binary code."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal(axes.shape))[0]
    projected = centred @ axes
    for _ in range(rounds):
        u, _, vt = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (u @ vt).T
    return mean, axes @ rotation


def flips_at(cosine: float, sample: np.ndarray) -> np.ndarray:
    """For each unit vector, the chance that a bit differs from that of a vector at ``cosine`` and as far from the mean."""
    far = ((sample - sample.mean(axis=0)) ** 2).sum(axis=1)
    return np.arccos(np.clip(1 - (1 - cosine) / np.maximum(far, 1e-12), -1, 1)) / math.pi


def table_shape(vectors: int, flips: list[np.ndarray], miss: float = 0.01, most_tables: int = 32) -> tuple[int, int]:
    """Bits per segment and number of tables for so many vectors, such that each group of ``flips`` misses few pairs."""
    for bits in range(min(30, max(8, math.ceil(math.log2(max(vectors, 1) / 8 + 1)))), 1, -1):
        apart = [1 - (1 - f) ** bits - bits * f * (1 - f) ** (bits - 1) for f in flips]
        for tables in range(1, most_tables + 1):
            if all((a ** tables).mean() <= miss for a in apart):
                return bits, tables
    return 1, 1  # every vector meets every other


def unit_rows(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learning_rows(size: int, rows: np.ndarray | None = None) -> np.ndarray:
    """Unit vectors to learn from: ``rows``, or the axes both ways if these are too few."""
    if rows is None or len(rows) <= 2 * size:
        return np.vstack([np.eye(size), -np.eye(size)])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sample_by_size(vectors: DataFrame, max_sample: int) -> dict[int, np.ndarray]:
    """Unit vectors to learn from, for each number of dimensions in a sample."""
    sample = vectors.orderBy(F.xxhash64("id")).limit(max_sample).select("size", "embedding").toPandas()
    return {int(n): learning_rows(int(n), np.array(g["embedding"].tolist(), dtype=np.float64)) for n, g in sample.groupby("size")}


def encode(vectors: DataFrame, bits: int, tables: int, by_size: dict[int, np.ndarray]) -> DataFrame:
    """id, label, size (dimensions) and code: one integer of ``bits`` bits per table."""
    learnt: dict[int, list] = {}

    def rotations(size: int) -> list:
        """Enough rotations for all bits; sizes that the sample lacks get random ones."""
        if size not in learnt:
            rows = by_size[size] if size in by_size else learning_rows(size)
            learnt[size] = [quantising_rotation(rows, seed) for seed in range(-(-bits * tables // size))]
        return learnt[size]

    for n in by_size:
        rotations(n)
    by_size.clear()

    def run(batches):
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                unit = unit_rows(part.column("embedding"))
                signs = np.hstack([(unit - mean) @ matrix >= 0 for mean, matrix in rotations(size)])[:, :bits * tables]
                codes = signs.reshape(len(unit), tables, bits) @ weights
                code = pa.ListArray.from_arrays(np.arange(len(unit) + 1, dtype=np.int32) * tables, pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), part.column("size"), code],
                                                 ["id", "label", "size", "code"])

    return vectors.select("id", "label", "size", "embedding").mapInArrow(run, "id long, label string, size int, code array<long>")


def near_codes(codes: DataFrame, bits: int, tables: int, flip: float) -> DataFrame:
    """Pairs (a, b) of one label that meet in a table and whose codes are as near as bits that differ by ``flip`` allow, each once."""
    most = math.ceil(bits * tables * flip + 5 * math.sqrt(bits * tables * flip * (1 - flip)))
    filed = codes.select(F.col("id").alias("b"), F.col("code").alias("code_b"), "label", "size", F.posexplode("code").alias("table", "value"))
    each = F.array(*[F.lit(1 << i).cast("long") for i in range(bits)])
    own = F.col("value")
    values = F.concat(F.array(own), F.transform(F.filter(each, lambda bit: own.bitwiseAND(bit) != 0), lambda bit: own.bitwiseXOR(bit)))
    asked = (
        codes.select(F.col("id").alias("a"), F.col("code").alias("code_a"), "label", "size", F.posexplode("code").alias("table", "value"))
        .select("a", "code_a", "label", "size", "table", F.posexplode(values).alias("neighbour", "value"))
    )
    apart = [F.bit_count(F.get("code_a", F.lit(i)).bitwiseXOR(F.get("code_b", F.lit(i)))) for i in range(tables)]
    first = F.lit(True)
    for i in range(tables - 1):  # a pair counts in the first table where it meets
        first = first & ((F.col("table") <= i) | (apart[i] > 1))
    once = (F.col("neighbour") > 0) | (F.col("a") < F.col("b"))
    return asked.join(filed, ["label", "size", "table", "value"]).where(once & (sum(apart) <= most) & first).select("a", "b")


def _cosines(cosine: float):
    def run(batches):
        for batch in batches:
            # Pairs of one batch may differ in their numbers of dimensions.
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                found = np.einsum("ij,ij->i", unit_rows(part.column("x")), unit_rows(part.column("y"))) >= cosine - 1e-12
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(found))
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, max_sample: int = 10_000) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector.

    ``vectors`` needs vec_id, embedding and label.  Vectors of different labels
    or lengths never link, nor do vectors that are null, empty, all zero, hold
    null or non-finite values, or have no label or id: these are alone in their
    component.  Repeated rows count as vectors of their own, so each links to
    the others.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    rows = rows.withColumn("usable", usable).withColumn("key", F.when(F.col("usable"), F.xxhash64("label", "embedding")))
    distinct = paths.save_table(
        rows.where("usable").groupBy("key", "label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("size", F.size("embedding")), "vectors-distinct")

    by_size = sample_by_size(distinct, max_sample)
    flips = [flips_at(cosine, rows) for rows in by_size.values()]
    bits, tables = table_shape(distinct.count(), flips)
    codes = paths.save_table(encode(distinct, bits, tables, by_size), "vectors-codes")
    widest = max((float(f.max()) for f in flips), default=0.0)
    pairs = paths.save_table(near_codes(codes, bits, tables, widest), "vectors-candidates")
    side = lambda name, value: distinct.select(F.col("id").alias(name), F.col("embedding").alias(value))
    compared = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", F.size("x").alias("size"), "x", "y")
    links = paths.save_table(compared.mapInArrow(_cosines(cosine), "a long, b long"), "vectors-links")

    copies = distinct.select(F.col("id").alias("b"), "copies")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(copies, "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    grouped = connected_components(links, "a", "b").select(F.col("node").alias("id"), "component")
    merged = (
        distinct.join(linked, "id", "left").join(grouped, "id", "left")
        .select("key", F.col("label").alias("own_label"), F.col("embedding").alias("own"),
                (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    merged = paths.save_table(merged, "vectors-groups")
    same = (rows["key"] == merged["key"]) & (rows["label"] == merged["own_label"]) & (rows["embedding"] == merged["own"])
    component = F.coalesce("component", "vec_id")
    return rows.join(merged, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
