"""Streaming jobs on small files written here, with a restart in between.

The series are made-up random walks for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.params import SketchParams
from sketchgrid.plans import index as ix
from sketchgrid.plans.search import prepare_queries, similarity_search
from sketchgrid.sources.series import QUERY_SCHEMA, STORED_SCHEMA, listed_inputs
from sketchgrid.streaming import alerts, index_append, search as stream_search

PARAMS = SketchParams(sketch_size=6, grid_dim=2, cell_size=1.0, length=8, seed=5)
T0 = dt.datetime(2025, 1, 1)


def walk(seed):
    rng = random.Random(seed)
    x, out = 0.0, []
    for _ in range(8):
        x += rng.gauss(0, 1)
        out.append(round(x, 3))
    return out


def stored_rows():
    rows = []
    for k, name in enumerate(["in/0", "in/1", "in/2", "in/3"]):
        for i in range(10):
            sid = k * 7 + i  # ids overlap between inputs on purpose
            rows.append((sid, name, T0, walk(sid * 10 + k)))
    rows.append((3, "in/0", T0, [1.0] * 8))  # conflicts with the other row of id 3
    return rows


def test_stream_append_equals_build_across_restarts(spark, scratch):
    rows = stored_rows()
    stored = spark.createDataFrame(rows, STORED_SCHEMA)
    manifest = spark.createDataFrame([(i, f"in/{i}") for i in range(4)], "line_no bigint, line string")
    inputs = listed_inputs(manifest)
    whole = ix.build_index(spark, stored, inputs, os.path.join(scratch, "whole"), PARAMS)

    staging, path, ck = (os.path.join(scratch, x) for x in ("staging", "index", "ck"))
    for phase, names in enumerate([["in/0", "in/1"], ["in/2", "in/3"]]):
        for i, name in enumerate(names):
            stored.where(F.col("input_name") == name).coalesce(1).write.parquet(os.path.join(staging, f"f{phase}{i}"))
        q = index_append.start_index_stream(
            index_append.stored_series_stream(spark, paths.join(staging, "*"), max_files=1), inputs, path, ck, PARAMS
        )
        q.awaitTermination()
    streamed = ix.open_index(spark, path)
    assert sorted(map(tuple, streamed.cells().collect())) == sorted(map(tuple, whole.cells().collect()))


def test_stream_search_decides_each_query_once(spark, scratch):
    stored = spark.createDataFrame(stored_rows(), STORED_SCHEMA)
    manifest = spark.createDataFrame([(i, f"in/{i}") for i in range(4)], "line_no bigint, line string")
    index = ix.build_index(spark, stored, listed_inputs(manifest), os.path.join(scratch, "index"), PARAMS)
    t = [T0 + dt.timedelta(hours=h) for h in range(4)]
    rows = [
        (100, t[0], walk(10)),
        (101, t[0], walk(20)),
        (101, t[0], walk(20)),  # a repeat at the same time
        (102, t[1], walk(31)),
        (100, t[2], walk(99)),  # later rows of a decided id are ignored
        (103, t[2], [2.0] * 8),  # constant: rejected
        (104, t[3], walk(50)),
        (104, t[3], walk(51)),  # conflicting at its first time: rejected
    ]
    queries = spark.createDataFrame(rows, QUERY_SCHEMA)
    staging, out, ck = (os.path.join(scratch, x) for x in ("staging", "out", "ck"))
    for phase, hours in enumerate([[0, 1], [2, 3]]):
        for h in hours:
            queries.where(F.col("submitted_at") == t[h]).coalesce(1).write.parquet(os.path.join(staging, f"h{h}"))
        q = stream_search.start_search_stream(
            stream_search.query_stream(spark, paths.join(staging, "*"), max_files=1), index, out, ck, 0.3, 3
        )
        q.awaitTermination()
    got = sorted(map(tuple, stream_search.answers(spark, out).collect()))
    first_rows = queries.where(F.col("query_id").isin(100, 101, 102) & (F.col("submitted_at") < t[2]))
    want = sorted(map(tuple, similarity_search(index, first_rows.select("query_id", "points"), 0.3, 3).collect()))
    assert got == want and len(got) > 0
    rejected = {r["query_id"]: r["reason"] for r in stream_search.rejections(spark, out).collect()}
    assert rejected == {103: "constant", 104: "conflicting"}


def test_alerts_do_not_depend_on_batches_or_repeated_runs(spark, scratch):
    stored = spark.createDataFrame(stored_rows(), STORED_SCHEMA)
    inputs = listed_inputs(spark.createDataFrame([(i, f"in/{i}") for i in range(4)], "line_no bigint, line string"))
    asked = [(i, walk(i * 10 + i % 4)) for i in range(12)]
    queries = spark.createDataFrame(asked, "query_id bigint, points array<double>")
    results = []
    for name, parts in (("each", [[0], [1], [2], [3]]), ("all", [[0, 1, 2, 3]])):
        path, out = os.path.join(scratch, name), os.path.join(scratch, f"{name}-alerts")
        watched = None
        for lines in parts:
            some = inputs.where(F.col("first_line_no").isin(lines))
            add = ix.append_index if watched else ix.build_index
            index = add(spark, path, stored, some) if watched else add(spark, stored, some, path, PARAMS)
            watched = watched or prepare_queries(queries, index.params, index.matrix)
            alerts.watch_new_series(index, watched, out, 0.0, 1)
            alerts.watch_new_series(index, watched, out, 0.0, 1)  # nothing new: no alert comes twice
        results.append(sorted(map(tuple, alerts.alerts(spark, out).collect())))
    assert results[0] == results[1]
    keys = [r[:2] for r in results[0]]
    last = {tuple(r)[:2] for r in similarity_search(index, queries, 0.0, 1).collect()}
    assert len(set(keys)) == len(keys) > len(last) and last <= set(keys)
