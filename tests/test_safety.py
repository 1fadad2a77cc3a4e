"""Cases in which an index, a reader or a grouping could lose or mix up rows.

All series are made up for these tests.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.jobs import common
from sketchgrid.operators.graph import connected_components
from sketchgrid.operators.neardup import near_pairs
from sketchgrid.params import SketchParams
from sketchgrid.plans import index as ix
from sketchgrid.sources import derived, series
from sketchgrid.streaming import index_append

PARAMS = SketchParams(sketch_size=6, grid_dim=2, cell_size=1.0, length=8, seed=5)
INPUTS = "input_name string, first_line_no bigint, times_listed bigint"


def stored(spark, ids, name="in/0"):
    walk = lambda i: [round(random.Random(i * 9 + k).gauss(0, 1), 3) for k in range(8)]
    return spark.createDataFrame([(i, name, None, walk(i)) for i in ids], series.STORED_SCHEMA)


def cells(index):
    return sorted(map(tuple, index.cells().collect()))


def test_long_paths_stay_whole(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(5000, 5001), (7, 7)], "src bigint, dst bigint").repartition(60)
    got = connected_components(edges).collect()
    assert sorted((r["node"], r["component"], r["size"]) for r in got) == [(i, 0, 1000) for i in range(1000)] + [(5000, 5000, 2), (5001, 5000, 2)]


def test_near_pairs_refuse_buckets_that_are_too_narrow(spark):
    sketch = spark.createDataFrame([(1, [0.1] * 4), (2, [0.1] * 4)], "series_id bigint, sketch array<double>")
    with pytest.raises(ValueError):
        near_pairs(sketch, 0.025, 256)
    assert near_pairs(sketch, 0.0156, 256).collect() == [(1, 2)]


def test_an_input_may_arrive_in_pieces(spark, scratch):
    rows = stored(spark, range(20))
    inputs = spark.createDataFrame([("in/0", 1, 1)], INPUTS)
    whole = ix.build_index(spark, rows, inputs, os.path.join(scratch, "whole"), PARAMS)
    for part in (0, 1):
        rows.where(F.col("series_id") % 2 == part).coalesce(1).write.parquet(os.path.join(scratch, "in", str(part)))
    stream = index_append.stored_series_stream(spark, os.path.join(scratch, "in", "*"), max_files=1)
    index_append.start_index_stream(stream, inputs, os.path.join(scratch, "index"), os.path.join(scratch, "log"), PARAMS).awaitTermination()
    assert cells(ix.open_index(spark, os.path.join(scratch, "index"))) == cells(whole)


@pytest.mark.parametrize("left", [(), ("matrix",), ("matrix", "settings")])
def test_a_build_stopped_during_its_setup_resumes(spark, scratch, left):
    rows, inputs = stored(spark, range(9)), spark.createDataFrame([("in/0", 1, 1)], INPUTS)
    whole = ix.build_index(spark, rows, inputs, os.path.join(scratch, "whole"), PARAMS)
    path = os.path.join(scratch, "stopped")
    for name in left:
        spark.read.parquet(os.path.join(scratch, "whole", name)).coalesce(1).write.parquet(os.path.join(path, name))
    for name in {"matrix", "settings", "params"} - set(left):  # a write that had only begun
        os.makedirs(os.path.join(path, name, "_temporary", "0"))
    assert cells(ix.build_index(spark, rows, inputs, path, PARAMS, resume=True)) == cells(whole)


def test_appending_with_another_seed_is_refused(spark, scratch):
    inputs = spark.createDataFrame([("in/0", 1, 1)], INPUTS)
    ix.build_index(spark, stored(spark, range(3)), inputs, scratch + "/i", PARAMS)
    with pytest.raises(ix.IndexStateError):
        ix.append_index(spark, scratch + "/i", stored(spark, [9], "in/1"), inputs, PARAMS.with_(seed=6))


def test_an_index_without_usable_series_can_be_read(spark, scratch):
    rows = stored(spark, [1]).withColumn("points", F.lit(None).cast("array<float>"))
    index = ix.build_index(spark, rows, spark.createDataFrame([("in/0", 1, 1)], INPUTS), scratch + "/i", PARAMS)
    assert index.cells().columns[:2] == ["series_id", "grid_id"] and index.cells().collect() == [] == index.series().collect()


def test_readings_may_be_doubles(spark, scratch):
    stored(spark, [1]).withColumn("points", F.array(F.lit(0.1), F.lit(2.0))).write.parquet(scratch + "/d")
    assert series.read_series(spark, scratch + "/d").first()["points"] == [0.1, 2.0]
    assert series.read_raw_series(spark, scratch + "/d").first()["points"] == [0.1, 2.0]


def test_lines_of_several_manifest_files_keep_their_order(spark, scratch):
    os.makedirs(scratch + "/m")
    for name, lines in (("1.txt", ["a", "b"]), ("2.txt", [f"c{i}" for i in range(500)]), ("3.txt", ["d"])):
        with open(f"{scratch}/m/{name}", "w") as f:
            f.write("\n".join(lines))
    got = [r["line"] for r in series.read_manifest_text(spark, scratch + "/m").orderBy("line_no").collect()]
    assert got == ["a", "b", *[f"c{i}" for i in range(500)], "d"]


def test_january_does_not_depend_on_the_time_zone(spark):
    events = spark.sql("SELECT 1L AS user_id, timestamp_ntz'2024-01-01 01:00:00' AS ts, 2.0D AS value")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert derived.activity_curves(events).first()["points"] == [2.0] * 30
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_changed_table_gets_a_new_index(spark, scratch, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{source}/series_inputs.parquet").write.parquet(f"{scratch}/series_inputs.parquet")
    rows = spark.read.parquet(f"{source}/stored_series.parquet")
    rows.limit(40).write.parquet(f"{scratch}/stored_series.parquet")
    before = common.shared_index(spark, scratch).path
    assert common.shared_index(spark, scratch).path == before
    rows.limit(10).write.mode("append").parquet(f"{scratch}/stored_series.parquet")
    assert common.shared_index(spark, scratch).path != before
