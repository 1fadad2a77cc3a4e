"""Raise an alert whenever a newly indexed series enters a query's nearest.

A fixed set of queries is watched while inputs arrive and are indexed.  After each
input, every query has its ``k`` nearest candidates among all series indexed so far;
a series of that input which is among them gives an alert, with its rank then.

Between batches only each query's k nearest are kept: a later input can only push
them out.  Of a query's new candidates only those move that were among the k nearest
of their block of series when their input came, so a query that very many series
resemble holds up nothing.

Alerts follow the index's log, not the stream: each run takes up the index batches
that no earlier run committed, and commits their names together with its alerts and
its new state.  So a batch indexed just before a stop is watched after the restart,
and a replayed one, which adds nothing to the index, alerts nobody twice.  The
result does not depend on how inputs are dealt over batches, as long as they arrive
whole and in order.
"""

from __future__ import annotations

import uuid
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sketchgrid import paths
from sketchgrid.params import SketchParams, cutoff_for, validate_search
from sketchgrid.plans import index as ix
from sketchgrid.plans.search import QuerySide, SearchSide, prepare_queries, rejected, scored
from sketchgrid.streaming.index_append import index_batch_appender

ROWS_DDL = "query_id bigint, series_id bigint, input_name string, votes bigint, distance double, rank int, alert boolean"
COMMIT_DDL = "number int, attempt string, batches array<string>"


def _commits(spark: SparkSession, out: str) -> list:
    folder = paths.join(out, "commits")
    rows = spark.read.schema(COMMIT_DDL).parquet(folder).collect() if paths.has_data(spark, folder) else []
    return sorted(rows, key=lambda r: r["number"])


def _rows(spark: SparkSession, out: str, attempts: list[str]) -> DataFrame:
    if not attempts:
        return spark.createDataFrame([], ROWS_DDL)
    return spark.read.schema(ROWS_DDL).parquet(*[paths.join(out, "nearest", f"attempt={a}") for a in attempts])


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """All committed alerts: query_id, series_id, input_name, votes, distance, rank."""
    return _rows(spark, out, [c["attempt"] for c in _commits(spark, out)]).where("alert").drop("alert")


def _unwatched(index: ix.SeriesIndex, watched: set[str]) -> list[str]:
    """The index's batches that no run has taken up yet."""
    if index.replacing:
        raise ix.IndexStateError("an index whose series were replaced cannot be watched")
    merged = {r["batch"]: set(r["merged"] or ()) for r in ix._log(index.spark, index.path)}

    def parts(batch: str) -> set[str]:
        return set().union(*map(parts, merged[batch])) if merged[batch] else {batch}

    new = [b for b in index.batches if not parts(b) <= watched]
    if any(parts(b) & watched for b in new):
        raise ix.IndexStateError("batches were merged before all of them were watched")
    return new


def watch_new_series(index: ix.SeriesIndex, queries: QuerySide, out: str, threshold: float = 0.6, k: int = 10) -> None:
    """Raise the alerts of all series indexed since the last run into ``out``."""
    validate_search(threshold, k)
    spark, done = index.spark, _commits(index.spark, out)
    new = _unwatched(index, {b for c in done for b in c["batches"]})
    if not new:
        return
    part = ix.SeriesIndex(spark, index.path, index.params, index.matrix, new, index.matrix_source)
    side = SearchSide.from_index(part)
    origin = part.series(widen=False).select("series_id", "input_name", "first_line_no")
    found = scored(side, queries, cutoff_for(threshold, side.params.num_grids), k, "first_line_no").join(origin, "series_id")
    before = _rows(spark, out, [c["attempt"] for c in done[-1:]]).where("not alert").withColumn("first_line_no", F.lit(None).cast("long"))
    columns = ["query_id", "first_line_no", "distance", "series_id", "votes", "input_name"]

    def watch(batches):
        """Row by row in order of query and input, holding one query's k nearest."""
        rows = (r for b in batches for r in zip(*[b.column(c).to_pylist() for c in columns]))
        for query, its in groupby(rows, key=itemgetter(0)):
            best, out_rows = [], []
            for line, group in groupby(its, key=itemgetter(1)):
                fresh = [r[2:] for r in group]
                best = sorted([(*b[:4], False) for b in best] + [(*f, line is not None) for f in fresh])[:k]
                out_rows += [(query, s, name, v, d, i + 1, True) for i, (d, s, v, name, is_new) in enumerate(best) if is_new]
            out_rows += [(query, s, name, v, d, i + 1, False) for i, (d, s, v, name, _) in enumerate(best)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out_rows), schema.types)], schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("series_id", pa.int64()), ("input_name", pa.string()), ("votes", pa.int64()),
                        ("distance", pa.float64()), ("rank", pa.int32()), ("alert", pa.bool_())])
    ordered = found.select(columns).unionByName(before.select(columns)).repartition("query_id").sortWithinPartitions(
        "query_id", F.col("first_line_no").asc_nulls_first(), "distance", "series_id")
    attempt = uuid.uuid4().hex
    ordered.mapInArrow(watch, ROWS_DDL).write.parquet(paths.join(out, "nearest", f"attempt={attempt}"))
    number = done[-1]["number"] + 1 if done else 0
    spark.createDataFrame([(number, attempt, new)], COMMIT_DDL).coalesce(1).write.mode("append").parquet(paths.join(out, "commits"))


def start_alert_stream(
    stream: DataFrame,
    inputs: DataFrame,
    queries: DataFrame,
    index_path: str,
    out: str,
    checkpoint: str,
    params: SketchParams = SketchParams(),
    threshold: float = 0.6,
    k: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Index a stream of series (series_id, input_name, points) and alert on ``queries`` (query_id, points).

    Queries that cannot be searched go to ``<out>/rejected``, series that cannot be
    indexed to the index's quarantine.  A restart must bring the same queries.
    """
    spark = stream.sparkSession
    if not paths.has_data(spark, paths.join(out, "rejected")):
        rejected(queries, params).write.mode("append").parquet(paths.join(out, "rejected"))
    matrix, _ = ix._resolve_matrix(params, None)
    asked = prepare_queries(queries, params, matrix)
    asked = QuerySide(paths.save_table(asked.series, "watched-queries"), paths.save_table(asked.cells, "watched-cells"))
    append = index_batch_appender(spark, index_path, inputs, params)

    def run(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        if ix.is_finished(spark, index_path):
            watch_new_series(ix.open_index(spark, index_path), asked, out, threshold, k)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
