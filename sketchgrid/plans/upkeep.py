"""Upkeep of a stored index: newer readings for its series, fewer folders for its batches.

Both write a new batch beside the old ones and make it count with one row of the
log.  A search that runs meanwhile keeps reading the batches it opened, and one
that starts later sees all of the change; after a stop in between there is no change.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.operators.versions import input_versions
from sketchgrid.plans import index as ix


def refresh_index(spark: SparkSession, path: str, rows: DataFrame, inputs: DataFrame, hook: ix.BatchHook | None = None) -> ix.SeriesIndex:
    """Index the newest usable version of every series that was delivered again.

    ``rows``: series_id, input_name, points; ``inputs``: input_name, first_line_no.
    A series' newest version comes from the last listed input that offers one (all
    its rows agree and can be indexed).  If that input is later than that of the
    indexed version, it takes its place; series that the index lacks are left to
    :func:`sketchgrid.plans.index.append_index`.  A second refresh changes nothing.

    Which series came again is found from ids alone, so only the readings of those
    few are compared and moved.
    """
    index = ix.open_index(spark, path)
    held = index.series(widen=False).select("series_id", F.col("first_line_no").alias("held"))
    again = rows.select("series_id", "input_name").join(inputs.select("input_name", "first_line_no"), "input_name").join(held, "series_id")
    again = paths.save_table(again.where("first_line_no > held").select("series_id", "input_name").distinct(), "delivered-again")
    later = rows.select("series_id", "input_name", "points").join(again, ["series_id", "input_name"], "left_semi")
    usable = input_versions(later, inputs, index.params.length).where(F.col("reason").isNull())
    newest = Window.partitionBy("series_id").orderBy(F.col("first_line_no").desc())
    versions = usable.withColumn("place", F.row_number().over(newest)).where("place = 1").drop("place")
    versions = paths.save_table(versions.withColumn("status", F.lit("indexed")), "newest-versions")
    if versions.isEmpty():
        return index
    *_, seq = ix._committed(spark, path)
    token = ix.new_token(seq)
    ix.write_batch(spark, path, token, versions, index.params, index.matrix)
    _write(versions.select("series_id", F.lit(seq).alias("since")), path, "replaced", token)
    _write(spark.createDataFrame([], ix.INPUTS_DDL), path, "inputs", token)
    if hook:
        hook("written", token)
    ix._commit(spark, path, seq, token, replaces=True)
    return ix.open_index(spark, path)


def _write(df: DataFrame, path: str, table: str, token: str) -> None:
    df.write.mode("error").parquet(paths.join(path, table, f"batch={token}"))


def merge_batches(spark: SparkSession, path: str, fan_in: int = 8, hook: ix.BatchHook | None = None) -> ix.SeriesIndex:
    """Merge batches of like size until no size class holds ``fan_in`` of them.

    Sizes are classed by powers of ``fan_in``, so a row is rewritten once per class,
    and the batches that a reader opens grow with the logarithm of those ever added.
    Folders of merged batches stay for searches that still read them; see
    :func:`retired_batches`.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, got {fan_in!r}")
    while True:
        index = ix.open_index(spark, path)
        classes = defaultdict(list)
        for batch in index.batches:
            size, level = paths.size_of(spark, paths.join(path, "versions", f"batch={batch}")) >> 20, 0
            while size:
                size, level = size // fan_in, level + 1
            classes[level].append(batch)
        full = next((b for _, b in sorted(classes.items()) if len(b) >= fan_in), None)
        if full is None:
            return index
        _merge(index, full, hook)


def _merge(index: ix.SeriesIndex, batches: list[str], hook: ix.BatchHook | None) -> None:
    spark, path = index.spark, index.path
    *_, seq = ix._committed(spark, path)
    token = ix.new_token(seq)
    ours = F.col("batch").isin(batches)
    replacing = [b for b in batches if b in index.replacing]
    # Every batch is asked which rows count, but only the merged ones are read.
    part = ix.SeriesIndex(spark, path, index.params, index.matrix, batches, index.matrix_source, index.replacing)
    part.versions().where(ours).drop("batch").hint("rebalance", "status").write.mode("error").partitionBy("status").parquet(
        paths.join(path, "versions", f"batch={token}"))
    ix.write_cells(part.cells(), path, token)
    _write(part.inputs().coalesce(1), path, "inputs", token)
    if replacing:
        # Each mark keeps its own number: it says nothing of batches after it.
        marks = ix.SeriesIndex(spark, path, index.params, index.matrix, batches, index.matrix_source, replacing).replaced()
        _write(marks, path, "replaced", token)
    if hook:
        hook("written", token)
    ix._commit(spark, path, seq, token, replaces=bool(replacing), merged=batches)


def retired_batches(spark: SparkSession, path: str) -> list[str]:
    """Folders that no search opened from now on reads; safe to delete once running searches end."""
    log = ix._log(spark, path)
    gone = {r["batch"] for r in log} - {r["batch"] for r in ix._live(log)}
    folders = [paths.join(path, table, f"batch={b}") for b in sorted(gone) for table in ("versions", "cells", "inputs", "replaced")]
    return [f for f in folders if paths.exists(spark, f)]
