"""Refreshing re-delivered series and merging batches, with stops in between.

The series are made-up random walks for these tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.plans import index as ix
from sketchgrid.plans.search import similarity_search
from sketchgrid.plans.upkeep import merge_batches, refresh_index, retired_batches
from sketchgrid.sources.series import listed_inputs
from test_index import DDL, PARAMS, Stop, cells_of, walk


def deliveries(spark):
    """Four inputs of overlapping series; ids 5 and 9 come again in a bad state last."""
    rows = [(i, f"in/{k}", walk(100 * k + i)) for k in range(4) for i in range(k, 20, k + 1)]
    rows += [(5, "in/4", None), (9, "in/4", walk(1)), (9, "in/4", walk(2)), (77, "in/4", walk(77))]
    lines = spark.createDataFrame([(k, f"in/{k}") for k in range(5)], "line_no bigint, line string")
    return rows, spark.createDataFrame(rows, DDL), listed_inputs(lines)


def newest(rows) -> dict:
    """series_id: readings of its last usable delivery."""
    return {i: points for i, name, points in rows if name != "in/4" or i == 77}


def stop(*_):
    raise Stop


def test_refresh_takes_the_newest_usable_version(spark, scratch):
    rows, stored, inputs = deliveries(spark)
    path = paths.join(scratch, "i")
    built = ix.build_index(spark, stored, inputs, path, PARAMS, batches=2)
    before = cells_of(built)
    with pytest.raises(Stop):
        refresh_index(spark, path, stored, inputs, hook=stop)
    assert cells_of(ix.open_index(spark, path)) == before

    index = refresh_index(spark, path, stored, inputs)
    want = newest(rows)
    series = index.series().collect()
    assert {r["series_id"]: pytest.approx(list(r["points"])) for r in series} == want and len(series) == len(want)
    table = spark.createDataFrame([(i, "in/0", p) for i, p in want.items()], DDL)
    fresh = ix.build_index(spark, table, inputs, paths.join(scratch, "fresh"), PARAMS)
    assert cells_of(index) == cells_of(fresh) != before
    assert cells_of(built) == before  # an index opened earlier stays as it was
    replaced = index.quarantine().where("reason = 'replaced'").select("series_id").collect()
    assert {r[0] for r in replaced} == {i for i in want if any(i == j and n != "in/0" for j, n, p in rows if n != "in/4")} - {77} - {
        i for i in want if not any(i == j and n == "in/0" for j, n, _ in rows)}

    queries = spark.createDataFrame([(1, want[3])], "query_id bigint, points array<float>")
    nearest = similarity_search(index, queries, 0.0, 1).collect()[0]
    assert (nearest["series_id"], nearest["distance"]) == (3, pytest.approx(0))
    again = refresh_index(spark, path, stored, inputs)
    assert again.batches == index.batches


def test_merged_batches_read_alike_and_stay_few(spark, scratch):
    rows, stored, inputs = deliveries(spark)
    path = paths.join(scratch, "i")
    ix.build_index(spark, stored, inputs.where("first_line_no = 0"), path, PARAMS)
    refresh_index(spark, path, stored, inputs.where("first_line_no <= 1"))
    for k in (1, 2, 3, 4):
        index = ix.append_index(spark, path, stored, inputs.where(F.col("first_line_no") == k), PARAMS)
    before, quarantine = cells_of(index), index.quarantine().count()
    with pytest.raises(Stop):
        merge_batches(spark, path, 3, hook=stop)
    assert cells_of(ix.open_index(spark, path)) == before
    merged = merge_batches(spark, path, 3)
    assert len(merged.batches) < 3 < len(index.batches)
    assert cells_of(merged) == before == cells_of(index) and merged.quarantine().count() == quarantine
    assert len(retired_batches(spark, path)) >= 3 * len(index.batches)

    # Marks of merged batches neither come back to life nor hide later versions.
    index = refresh_index(spark, path, stored, inputs)
    series = {r["series_id"]: pytest.approx(list(r["points"])) for r in index.series().collect()}
    assert series == newest(rows)
    assert ix.append_index(spark, path, stored, inputs, PARAMS).batches == index.batches
