"""Index lifecycle on small tables built here: version choice, build,
append, resume, compaction, merge, and the refusals that protect an index.

The rows are made up for these tests; series are short (length 8) so that
each case stays readable.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.jobs import common
from sketchgrid.operators.versions import chosen_versions
from sketchgrid.params import SketchParams
from sketchgrid.plans import index as ix
from sketchgrid.plans.search import similarity_search
from sketchgrid.sources.series import listed_inputs

PARAMS = SketchParams(sketch_size=6, grid_dim=2, cell_size=1.0, length=8, seed=3)
DDL = "series_id bigint, input_name string, points array<float>"


def walk(seed: int) -> list[float]:
    rng = random.Random(seed)
    x, out = 0.0, []
    for _ in range(8):
        x += rng.gauss(0, 1)
        out.append(round(x, 3))
    return out


def tables(spark):
    rows = []
    for i in range(1, 41):
        rows.append((i, "in/a" if i <= 20 else "in/b", walk(i)))
    rows += [
        (1, "in/a", walk(1)),  # exact repeat inside one input
        (2, "in/b", walk(102)),  # re-delivery with other readings: skipped
        (21, "in/a", [1.0] * 8),  # constant in the earlier input ...
        (22, "in/a", walk(22)),  # ... and a conflicting pair in one input
        (22, "in/a", walk(222)),
        (50, "in/c", None),  # null readings
        (51, "in/c", [1.0, 2.0]),  # wrong length
        (52, "in/c", [1.0, float("nan")] * 4),  # NaN
        (53, "in/c", walk(53)),
        (54, "in/unlisted", walk(54)),  # never listed: never read
    ]
    stored = spark.createDataFrame(rows, DDL)
    manifest = spark.createDataFrame(
        [(0, " in/a\t"), (1, ""), (2, "in/b\r"), (3, "in/a"), (4, "in/c")], "line_no bigint, line string"
    )
    return stored, listed_inputs(manifest)


def cells_of(index):
    return sorted(tuple(r) for r in index.cells().collect())


def test_versions_and_indexed_set(spark, scratch):
    stored, inputs = tables(spark)
    index = ix.build_index(spark, stored, inputs, paths.join(scratch, "i"), PARAMS)
    series = {r["series_id"]: (r["input_name"], list(r["points"])) for r in index.series().collect()}
    assert set(series) == set(range(1, 41)) | {53}
    assert series[2][1] == pytest.approx(walk(2))
    assert series[21][0] == "in/b" and series[22][0] == "in/b"
    reasons = {(r["series_id"], r["input_name"]): r["reason"] for r in index.quarantine().collect()}
    assert reasons[(2, "in/b")] == "superseded"
    assert reasons[(21, "in/a")] == "constant"
    assert reasons[(22, "in/a")] == "conflicting"
    assert reasons[(50, "in/c")] == "null_points"
    assert reasons[(51, "in/c")] == "wrong_length"
    assert reasons[(52, "in/c")] == "bad_value"
    assert not any(k[0] == 54 for k in reasons)
    per_series = index.cells().groupBy("series_id").count().select("count").distinct().collect()
    assert [r[0] for r in per_series] == [PARAMS.num_grids]


def test_append_equals_build_and_repeats_change_nothing(spark, scratch):
    stored, inputs = tables(spark)
    whole = ix.build_index(spark, stored, inputs, paths.join(scratch, "whole"), PARAMS)
    path = paths.join(scratch, "parts")
    ix.build_index(spark, stored, inputs.where(F.col("first_line_no") < 2), path, PARAMS)
    ix.append_index(spark, path, stored, inputs.where(F.col("first_line_no") >= 2), PARAMS)
    again = ix.append_index(spark, path, stored, inputs, PARAMS)
    assert cells_of(again) == cells_of(whole)
    keys = again.cells().groupBy("series_id", "grid_id").count().where(F.col("count") > 1).count()
    assert keys == 0


def test_append_refuses_other_parameters(spark, scratch):
    stored, inputs = tables(spark)
    path = paths.join(scratch, "i")
    ix.build_index(spark, stored, inputs, path, PARAMS)
    with pytest.raises(ix.IndexStateError):
        ix.append_index(spark, path, stored, inputs, PARAMS.with_(cell_size=2.0))
    other = [[-v for v in row] for row in ix.open_index(spark, path).matrix]
    with pytest.raises(ix.IndexStateError):
        ix.append_index(spark, path, stored, inputs, PARAMS, matrix=other)


def test_existing_index_is_refused(spark, scratch):
    stored, inputs = tables(spark)
    path = paths.join(scratch, "i")
    ix.build_index(spark, stored, inputs, path, PARAMS)
    with pytest.raises(ix.IndexStateError):
        ix.build_index(spark, stored, inputs, path, PARAMS)


def test_missing_index_cannot_be_opened(spark, scratch):
    with pytest.raises(ix.IndexStateError):
        ix.open_index(spark, paths.join(scratch, "nothing"))


class Stop(RuntimeError):
    pass


def test_interrupted_build_resumes_without_loss_or_doubles(spark, scratch):
    stored, inputs = tables(spark)
    whole = ix.build_index(spark, stored, inputs, paths.join(scratch, "whole"), PARAMS)
    path = paths.join(scratch, "resumed")

    def stop_in_second(stage, token):
        if stage == "written" and token.startswith("b00001"):
            raise Stop(token)

    with pytest.raises(Stop):
        ix.build_index(spark, stored, inputs, path, PARAMS, batches=3, hook=stop_in_second)
    with pytest.raises(ix.IndexStateError):
        ix.open_index(spark, path)
    with pytest.raises(ix.IndexStateError):
        ix.build_index(spark, stored, inputs, path, PARAMS, batches=3)
    done = ix.build_index(spark, stored, inputs, path, PARAMS, batches=3, resume=True)
    assert cells_of(done) == cells_of(whole)


def test_compaction_keeps_contents_and_results(spark, scratch):
    stored, inputs = tables(spark)
    index = ix.build_index(spark, stored, inputs, paths.join(scratch, "i"), PARAMS)
    before = cells_of(index)
    compact = ix.compact_index(index, paths.join(scratch, "c"), partitions=3)
    assert cells_of(compact) == before
    assert cells_of(ix.open_index(spark, index.path)) == before
    queries = stored.where(F.col("series_id") <= 5).select(F.col("series_id").alias("query_id"), "points")
    a = sorted(map(tuple, similarity_search(index, queries, 0.3, 3).collect()))
    b = sorted(map(tuple, similarity_search(compact, queries, 0.3, 3).collect()))
    assert a == b and len(a) > 0


def test_merge_equals_build(spark, scratch):
    stored, inputs = tables(spark)
    whole = ix.build_index(spark, stored, inputs, paths.join(scratch, "whole"), PARAMS)
    a = ix.build_index(spark, stored, inputs.where(F.col("first_line_no") < 2), paths.join(scratch, "a"), PARAMS)
    b = ix.build_index(spark, stored, inputs.where(F.col("first_line_no") >= 2), paths.join(scratch, "b"), PARAMS)
    merged = ix.merge_indexes(a, b, paths.join(scratch, "m"))
    assert cells_of(merged) == cells_of(whole)
    other = ix.build_index(spark, stored, inputs, paths.join(scratch, "o"), PARAMS.with_(seed=4))
    with pytest.raises(ix.IndexStateError):
        ix.merge_indexes(a, other, paths.join(scratch, "m2"))


def test_given_matrix_is_checked_and_stored(spark, scratch):
    stored, inputs = tables(spark)
    bad = [[1.0] * 8 for _ in range(5)]
    with pytest.raises(ValueError):
        ix.build_index(spark, stored, inputs, paths.join(scratch, "bad"), PARAMS, matrix=bad)
    given = [[1.0 if (i + j) % 3 else -1.0 for i in range(8)] for j in range(6)]
    index = ix.build_index(spark, stored, inputs, paths.join(scratch, "g"), PARAMS, matrix=given)
    assert ix.open_index(spark, index.path).matrix == given


def test_plain_text_manifest_keeps_file_order(spark, scratch):
    from sketchgrid.sources.series import read_manifest_text

    path = os.path.join(scratch, "manifest.txt")
    with open(path, "w") as f:
        f.write("in/b\n  in/a\t\n\nin/b\r\nin/c\n")
    inputs = listed_inputs(read_manifest_text(spark, path)).orderBy("first_line_no").collect()
    assert [(r["input_name"], r["times_listed"]) for r in inputs] == [("in/b", 2), ("in/a", 1), ("in/c", 1)]


def test_readers_refuse_missing_or_mistyped_columns(spark, scratch):
    from sketchgrid.sources.series import read_series

    no_points = os.path.join(scratch, "no_points")
    spark.createDataFrame([(1, "in/a")], "series_id bigint, input_name string").write.parquet(no_points)
    with pytest.raises(ValueError):
        read_series(spark, no_points)
    text_points = os.path.join(scratch, "text_points")
    spark.createDataFrame([(1, "in/a", "1,2,3")], "series_id bigint, input_name string, points string").write.parquet(
        text_points
    )
    with pytest.raises(ValueError):
        read_series(spark, text_points)


def test_listed_input_must_exist(spark):
    from sketchgrid.sources.series import read_manifest_series

    stored, _ = tables(spark)
    manifest = spark.createDataFrame([(0, "in/a"), (1, "in/missing")], "line_no bigint, line string")
    with pytest.raises(FileNotFoundError):
        read_manifest_series(manifest, stored)
    ok = spark.createDataFrame([(0, "in/c"), (1, " in/c ")], "line_no bigint, line string")
    assert read_manifest_series(ok, stored).count() == 2 * stored.where(F.col("input_name") == "in/c").count()


def test_search_opens_only_files_with_a_queried_cell(spark, data_dir, scratch):
    index = common.shared_index(spark, os.path.join(data_dir, "sf0.01"))
    compact = ix.compact_index(index, paths.join(scratch, "c"), partitions=150)
    dims = compact.dims
    every = compact.cells()
    # The cells of two far apart series, so that one range over both would hold most cells.
    ends = every.where("grid_id = 0").orderBy(*dims, "series_id").select("series_id").collect()
    asked = every.where(F.col("series_id").isin(ends[0][0], ends[-1][0])).select("grid_id", *dims)
    read = compact.cells(asked)
    assert len(read.inputFiles()) < len(every.inputFiles()) / 3
    of = lambda df: sorted(map(tuple, df.join(asked.distinct(), ["grid_id", *dims], "left_semi").collect()))
    assert of(read) == of(every) and of(read)
    nowhere = asked.limit(1).withColumn("dim_1", F.lit(10**6))
    assert compact.cells(nowhere).isEmpty() and compact.cells(nowhere).columns == every.columns
    assert index.cells(nowhere).count() == every.count()  # no directory: all files are read


def test_only_series_that_come_again_are_moved(spark, scratch):
    """Readings of ids that come once cross no exchange, and null ids count as one id."""
    rows = [(i, "in/a", walk(i)) for i in range(1, 30)] + [(3, "in/b", walk(3)), (None, "in/a", walk(60)), (None, "in/b", walk(60))]
    path = os.path.join(scratch, "rows")
    spark.createDataFrame(rows, DDL).write.parquet(path)
    inputs = spark.createDataFrame([("in/a", 0), ("in/b", 1)], "input_name string, first_line_no bigint")
    known = spark.createDataFrame([(5,), (77,)], "series_id bigint")
    versions = chosen_versions(spark.read.parquet(path), inputs, 8, known=known)
    plan = versions._jdf.queryExecution().executedPlan().toString().splitlines()
    branches = plan[next(i for i, line in enumerate(plan) if line.endswith("Union")) + 1:]
    column = branches[0].index(":-")
    once = branches[:next(i for i, line in enumerate(branches) if line[column:column + 2] == "+-")]
    assert any("LeftAnti" in line for line in once) and not any("Exchange hashpartitioning" in line for line in once)
    got = {(r["series_id"], r["input_name"]): (r["status"], r["reason"]) for r in versions.collect()}
    left_out = {(3, "in/b"): "superseded", (None, "in/b"): "superseded", (5, "in/a"): "already_indexed"}
    assert got == {r[:2]: ("quarantined", left_out[r[:2]]) if r[:2] in left_out else ("indexed", None) for r in rows}
