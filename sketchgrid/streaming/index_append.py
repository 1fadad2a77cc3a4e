"""Keep an index current while inputs of stored series arrive as a stream.

Each micro-batch holds rows (series_id, input_name, points) of some inputs.  An
input may arrive in several batches; what each brings is appended.  The
batch's inputs are ordered by their first manifest line and appended with
the rules of :func:`sketchgrid.plans.index.append_index`: ids already
indexed are skipped; the first batch creates the matrix and parameters.

The ids already indexed make each batch idempotent: they are skipped, so when Structured Streaming replays a batch after a
restart nothing is indexed twice, and a batch cut short leaves only
uncommitted files that no reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sketchgrid import paths
from sketchgrid.params import SketchParams
from sketchgrid.plans import index as ix


def index_batch_appender(spark: SparkSession, index_path: str, inputs: DataFrame, params: SketchParams):
    """A foreachBatch function appending each batch's listed inputs to the index.

    ``inputs``: input_name, first_line_no of the manifest (a static table).
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("series_id", "input_name", "points")
        present = rows.select("input_name").distinct()
        batch_inputs = inputs.join(present, "input_name", "left_semi")
        if ix.is_finished(spark, index_path):
            ix.append_index(spark, index_path, rows, batch_inputs, params, reopen=True)
        elif paths.has_data(spark, index_path):
            ix.build_index(spark, rows, batch_inputs, index_path, params, resume=True, reopen=True)
        else:
            if batch_inputs.limit(1).count() == 0:
                return
            ix.build_index(spark, rows, batch_inputs, index_path, params)

    return append


def start_index_stream(
    stream: DataFrame,
    inputs: DataFrame,
    index_path: str,
    checkpoint: str,
    params: SketchParams = SketchParams(),
    available_now: bool = True,
) -> StreamingQuery:
    """Start the appending stream; with ``available_now`` it stops when caught up."""
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(index_batch_appender(spark, index_path, inputs, params)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_series_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """A file stream of stored-series rows (series_id, input_name, start_ts, points)."""
    from sketchgrid.sources.series import STORED_SCHEMA

    reader = spark.readStream.schema(STORED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder).select("series_id", "input_name", "start_ts", F.col("points"))
