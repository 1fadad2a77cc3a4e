"""Answer query series as they arrive in a stream, against a fixed index.

Each query id is decided once, at its earliest submission time: if its rows
at that time hold one usable version it is searched (see
:func:`sketchgrid.plans.search.search`), otherwise it is rejected; later
rows with a decided id are ignored.  Rows sharing a submission time arrive
in the same micro-batch.

Every batch writes its answers, rejections and decided ids under a fresh
attempt folder, then a commit row naming the batch id and the attempt.
Readers take committed attempts only, and a replayed batch (after a
restart) whose commit exists is skipped, so answers are neither lost nor
repeated; an attempt cut short is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sketchgrid import paths
from sketchgrid.operators.versions import query_versions
from sketchgrid.plans.index import SeriesIndex
from sketchgrid.plans.search import SearchSide, narrowed, prepare_queries, search

RESULT_DDL = "query_id bigint, series_id bigint, votes bigint, distance double, rank int"
COMMIT_DDL = "batch_id bigint, attempt string"


def _committed(spark: SparkSession, out: str) -> dict[int, str]:
    """batch id -> committed attempt (one small row per batch)."""
    c = paths.join(out, "commits")
    if not paths.has_data(spark, c):
        return {}
    return {r["batch_id"]: r["attempt"] for r in spark.read.schema(COMMIT_DDL).parquet(c).collect()}


def _read_committed(spark: SparkSession, out: str, table: str, ddl: str) -> DataFrame:
    done = _committed(spark, out)
    base = paths.join(out, table)
    dirs = [paths.join(base, f"attempt={a}") for a in done.values()]
    dirs = [d for d in dirs if paths.exists(spark, d)]
    if not dirs:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).option("basePath", base).parquet(*dirs).select(*[c.split()[0] for c in ddl.split(", ")])


def answers(spark: SparkSession, out: str) -> DataFrame:
    """All committed answers: query_id, series_id, votes, distance, rank."""
    return _read_committed(spark, out, "answers", RESULT_DDL)


def rejections(spark: SparkSession, out: str) -> DataFrame:
    """All committed rejections: query_id, rows, reason."""
    return _read_committed(spark, out, "rejected", "query_id bigint, rows bigint, reason string")


def search_batch_answerer(spark: SparkSession, index: SeriesIndex, out: str, threshold: float, k: int):
    side = SearchSide.from_index(index)

    def answer(batch: DataFrame, batch_id: int) -> None:
        if batch_id in _committed(spark, out):
            return
        decided = _read_committed(spark, out, "decided", "query_id bigint")
        rows = batch.select("query_id", "submitted_at", "points").join(decided, "query_id", "left_anti")
        first = rows.withColumn("_t", F.min("submitted_at").over(Window.partitionBy("query_id"))).where(
            F.col("submitted_at") == F.col("_t")
        )
        versions = query_versions(first.select("query_id", "points"), side.params.length)
        attempt = f"{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        versions.select("query_id").write.mode("error").parquet(paths.join(out, "decided", f"attempt={attempt}"))
        versions.where(F.col("reason").isNotNull()).select("query_id", "rows", "reason").write.mode(
            "error"
        ).parquet(paths.join(out, "rejected", f"attempt={attempt}"))
        ok = versions.where(F.col("reason").isNull()).select("query_id", "points")
        qs = prepare_queries(ok, side.params, side.matrix, validate=False)
        search(narrowed(side, qs, threshold), qs, threshold, k).write.mode("error").parquet(paths.join(out, "answers", f"attempt={attempt}"))
        spark.createDataFrame([(batch_id, attempt)], COMMIT_DDL).coalesce(1).write.mode("append").parquet(
            paths.join(out, "commits")
        )

    return answer


def start_search_stream(
    stream: DataFrame,
    index: SeriesIndex,
    out: str,
    checkpoint: str,
    threshold: float = 0.6,
    k: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Start answering a stream of query rows (query_id, submitted_at, points)."""
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(search_batch_answerer(spark, index, out, threshold, k)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def query_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """A file stream of query rows (query_id, submitted_at, points)."""
    from sketchgrid.sources.series import QUERY_SCHEMA

    reader = spark.readStream.schema(QUERY_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
