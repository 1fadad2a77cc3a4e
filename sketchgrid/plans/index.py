"""An appendable grid index of time series, stored as Parquet tables.

Layout under the index path::

    matrix/     row_idx int, weights array<double>   the projection matrix
    settings/   the parameters, written when a build starts
    versions/   batch=<b>/status=indexed|quarantined/  one row per
                (series_id, input) version seen: the indexed version of each
                series with its mean and std, and every other version with
                the reason it was not indexed
    cells/      batch=<b>/grid_id=<k>/   series_id, dim_1 .. dim_d
    directory/  batch=<b>/   grid_id, file, first and last cell of each file of
                cells; only compaction writes it, as its files are ranges of cells
    inputs/     batch=<b>/   input_name, first_line_no of the batch's inputs
    replaced/   batch=<b>/   series_id, since: rows of that series in batches
                before number ``since`` no longer count
    log/        one row per committed batch: seq, batch, whether it replaces
                series, and the batches it was merged from
    params/     the parameters again, written last: its presence marks a
                finished index

Inputs are processed in batches, in order of their first manifest line.  A
batch writes its inputs, versions and cells under a fresh batch token and becomes
part of the index only when its row lands in ``log/``.  A batch cut short by
a failure leaves files no reader looks at; a restart skips the inputs of
committed batches and redoes the rest under new tokens.  Readers list the
committed batch folders explicitly, so they never touch unfinished output.
Writers are assumed to be one at a time.

:mod:`sketchgrid.plans.upkeep` refreshes series and merges small batches.  A
refreshed series' old rows stay where they are and are left out on reading, so
old and new cells appear and vanish together, with the log row.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.functions.series import materialize, z_expr
from sketchgrid.functions.sketch import check_matrix, dim_names, matrix_from_table, seeded_matrix
from sketchgrid.operators.sketching import cells_from_sketch, with_sketch
from sketchgrid.operators.vectorized import cells_arrow, with_stats_arrow
from sketchgrid.operators.versions import chosen_versions
from sketchgrid.params import SketchParams

PARAMS_DDL = (
    "sketch_size int, grid_dim int, num_grids int, cell_size double, length int, seed bigint, matrix_source string"
)
LOG_DDL = "seq int, batch string, replaces boolean, merged array<string>"
REPLACED_DDL = "series_id bigint, since int"
INPUTS_DDL = "input_name string, first_line_no bigint"

BatchHook = Callable[[str, str], None]

# Stored bytes per partition of a compaction.
COMPACT_BYTES = 256 << 20

# How per-series arithmetic runs: "arrow" (vectorised NumPy in tasks) or "sql".
DEFAULT_ENGINE = "arrow"


class IndexStateError(RuntimeError):
    """The index is missing, unfinished, or does not match the request."""


@dataclass
class SeriesIndex:
    """A handle on a stored index: its parameters, matrix and committed batches."""

    spark: SparkSession
    path: str
    params: SketchParams
    matrix: list[list[float]]
    batches: list[str]
    matrix_source: str = "seeded"
    replacing: list[str] = field(default_factory=list)  # the batches that replace series of earlier ones

    @property
    def dims(self) -> list[str]:
        return dim_names(self.params.grid_dim)

    def _batch_paths(self, table: str) -> list[str]:
        return [paths.join(self.path, table, f"batch={b}") for b in self.batches]

    def _read(self, table: str, files: list[str] | None = None) -> DataFrame | None:
        """``table`` in all batches, or in ``files`` of it."""
        files = self._batch_paths(table) if files is None else files
        if not files:
            return None
        base = paths.join(self.path, table)
        try:
            return self.spark.read.option("basePath", base).parquet(*files)
        except AnalysisException as e:
            if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # no batch has any row
                return None
            raise

    def replaced(self) -> DataFrame:
        """series_id, since: the number of the batch before which a series' rows no longer count."""
        if not self.replacing:
            return self.spark.createDataFrame([], REPLACED_DDL)
        folders = [paths.join(self.path, "replaced", f"batch={b}") for b in self.replacing]
        return self.spark.read.schema(REPLACED_DDL).parquet(*folders).groupBy("series_id").agg(F.max("since").alias("since"))

    def _with_counts(self, df: DataFrame) -> DataFrame:
        """``df`` (with series_id and batch) with ``counts``: false for rows that a later batch replaced."""
        if not self.replacing:
            return df.withColumn("counts", F.lit(True))
        number = F.substring_index(F.substring(F.col("batch"), 2, 100), "-", 1).cast("int")
        return df.join(self.replaced(), "series_id", "left").withColumn(
            "counts", F.col("since").isNull() | (number >= F.col("since"))).drop("since")

    def _files_with(self, asked: DataFrame) -> list[str]:
        """The files and folders of cells that may hold a cell of ``asked``.

        Names of files are collected, no more than Spark lists to read them.
        """
        listed = {b: paths.join(self.path, "directory", f"batch={b}") for b in self.batches}
        listed = {b: d for b, d in listed.items() if paths.exists(self.spark, d)}
        found = [paths.join(self.path, "cells", f"batch={b}") for b in self.batches if b not in listed]
        if listed:
            files = self.spark.read.option("basePath", paths.join(self.path, "directory")).parquet(*listed.values())
            cells = asked.select(F.col("grid_id").alias("grid"), F.struct(*self.dims).alias("cell")).distinct()
            met = files.join(cells, (F.col("grid_id") == F.col("grid")) & F.col("cell").between(F.col("first"), F.col("last")), "left_semi")
            found += [paths.join(self.path, "cells", f"batch={r['batch']}", f"grid_id={r['grid_id']}", r["file"])
                      for r in met.select("batch", "grid_id", "file").collect()]
        return found

    def cells(self, asked: DataFrame | None = None) -> DataFrame:
        """series_id, grid_id, dim_1 .. dim_d of every indexed series.

        With ``asked`` (grid_id, dim_1 .. dim_d), files that hold none of those
        cells are not opened; the others come whole.
        """
        df = self._read("cells", None if asked is None else self._files_with(asked))
        cols = ["series_id", "grid_id", *self.dims]
        if df is None:
            ddl = "series_id bigint, grid_id int, " + ", ".join(f"{d} bigint" for d in self.dims)
            return self.spark.createDataFrame([], ddl)
        return self._with_counts(df).where("counts").select("series_id", F.col("grid_id").cast("int"), *self.dims)[cols]

    def versions(self) -> DataFrame:
        df = self._read("versions")
        if df is None:
            return self.spark.createDataFrame(
                [],
                "series_id bigint, input_name string, first_line_no bigint, rows bigint, n_points int, "
                "points array<double>, mean double, std double, reason string, batch string, status string",
            )
        if not self.replacing:
            return df
        old = (F.col("status") == "indexed") & ~F.col("counts")
        return self._with_counts(df).withColumns({
            "mean": F.when(~old, F.col("mean")), "std": F.when(~old, F.col("std")),
            "reason": F.when(old, "replaced").otherwise(F.col("reason")),
            "status": F.when(old, "quarantined").otherwise(F.col("status"))}).select(*df.columns)

    def _indexed(self) -> DataFrame:
        """The indexed versions that count; reads no quarantined ones."""
        df = self._read("versions")
        return self.versions() if df is None else self._with_counts(df.where(F.col("status") == "indexed")).where("counts")

    def series(self, widen: bool = True) -> DataFrame:
        """The indexed version of every series: series_id, input_name,
        first_line_no, points, mean, std.

        Readings are widened to double, or left as stored for a plan that
        moves them before it computes with them.
        """
        return self._indexed().select(
            "series_id",
            "input_name",
            "first_line_no",
            F.col("points").cast("array<double>").alias("points") if widen else F.col("points"),
            "mean",
            "std",
        )

    def quarantine(self) -> DataFrame:
        """Versions that were not indexed: series_id, input_name, first_line_no,
        rows, n_points, reason."""
        v = self.versions().where(F.col("status") == "quarantined")
        return v.select("series_id", "input_name", "first_line_no", "rows", "n_points", "reason")

    def series_ids(self) -> DataFrame:
        return self._indexed().select("series_id")

    def inputs(self) -> DataFrame:
        """input_name, first_line_no of the inputs that the index covers."""
        if not self.batches:
            return self.spark.createDataFrame([], INPUTS_DDL)
        return self.spark.read.schema(INPUTS_DDL).parquet(*self._batch_paths("inputs"))

    def params_row(self) -> DataFrame:
        return self.spark.read.parquet(paths.join(self.path, "params"))


# ---------------------------------------------------------------------------
# metadata helpers


def _params_df(spark: SparkSession, params: SketchParams, source: str) -> DataFrame:
    seed = params.seed if source == "seeded" else None
    row = (
        params.sketch_size,
        params.grid_dim,
        params.num_grids,
        float(params.cell_size),
        params.length,
        seed,
        source,
    )
    return spark.createDataFrame([row], PARAMS_DDL).coalesce(1)


def _read_params(spark: SparkSession, path: str) -> tuple[SketchParams, str]:
    r = spark.read.parquet(path).collect()[0]
    p = SketchParams(
        sketch_size=int(r["sketch_size"]),
        grid_dim=int(r["grid_dim"]),
        cell_size=float(r["cell_size"]),
        length=int(r["length"]),
        seed=int(r["seed"]) if r["seed"] is not None else -1,
    )
    return p, r["matrix_source"]


def _log(spark: SparkSession, path: str) -> list:
    """The log's rows in order."""
    log = paths.join(path, "log")
    rows = spark.read.schema(LOG_DDL).parquet(log).collect() if paths.has_data(spark, log) else []
    return sorted(rows, key=lambda r: r["seq"])


def _live(log: list) -> list:
    """The log rows of the batches that readers see: those not merged into another."""
    merged = {b for r in log for b in r["merged"] or ()}
    return [r for r in log if r["batch"] not in merged]


def _committed(spark: SparkSession, path: str) -> tuple[list[str], list[str], int]:
    """Committed batch tokens, those of them that replace series, and the next seq."""
    log = _log(spark, path)
    live = _live(log)
    return [r["batch"] for r in live], [r["batch"] for r in live if r["replaces"]], log[-1]["seq"] + 1 if log else 0


def new_token(seq: int) -> str:
    return f"b{seq:05d}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, path: str, seq: int, batch: str, replaces: bool = False, merged: list[str] | None = None) -> None:
    spark.createDataFrame([(seq, batch, replaces, merged)], LOG_DDL).coalesce(1).write.mode("append").parquet(
        paths.join(path, "log")
    )


def is_finished(spark: SparkSession, path: str) -> bool:
    return paths.has_data(spark, paths.join(path, "params"))


def open_index(spark: SparkSession, path: str) -> SeriesIndex:
    """Reopen a finished index; a missing or unfinished one is an error."""
    if not paths.exists(spark, path):
        raise IndexStateError(f"no index at {path}")
    if not is_finished(spark, path):
        raise IndexStateError(f"index at {path} is unfinished (no params): finish or resume its build first")
    params, source = _read_params(spark, paths.join(path, "params"))
    matrix = matrix_from_table(spark.read.parquet(paths.join(path, "matrix")))
    batches, replacing, _ = _committed(spark, path)
    return SeriesIndex(spark, path, params, matrix, batches, source, replacing)


# ---------------------------------------------------------------------------
# building


def _resolve_matrix(params: SketchParams, matrix: list[list[float]] | None) -> tuple[list[list[float]], str]:
    if matrix is None:
        return seeded_matrix(params.sketch_size, params.length, params.seed), "seeded"
    check_matrix(matrix, params.sketch_size, params.length)
    return [list(map(float, r)) for r in matrix], "given"


def _write_once(df: DataFrame, path: str) -> None:
    """Write a table of one file unless it is there.  A write that was stopped leaves no such file."""
    if not paths.has_data(df.sparkSession, path):
        df.coalesce(1).write.mode("append").parquet(path)


def _write_matrix(spark: SparkSession, path: str, matrix: list[list[float]]) -> None:
    rows = [(j, row) for j, row in enumerate(matrix)]
    _write_once(spark.createDataFrame(rows, "row_idx int, weights array<double>"), paths.join(path, "matrix"))


def index_batch(
    spark: SparkSession,
    path: str,
    token: str,
    rows: DataFrame,
    inputs: DataFrame,
    existing: DataFrame | None,
    params: SketchParams,
    matrix: list[list[float]],
) -> None:
    """Index the listed inputs of one batch (data written, not yet committed).

    ``rows``: series_id, input_name, points; rows of other inputs are ignored.
    ``inputs``: input_name, first_line_no of the batch's inputs.
    ``existing``: series_id of series already in the index, or None.

    Per id, the usable version of the earliest input is indexed unless the
    id is already indexed; every other version is quarantined with its
    reason.
    """
    write_batch(spark, path, token, chosen_versions(rows, inputs, params.length, known=existing), params, matrix)


def write_batch(spark: SparkSession, path: str, token: str, versions: DataFrame, params: SketchParams, matrix: list[list[float]]) -> None:
    """Write a batch's versions (with status and reason) and the cells of those that are indexed."""
    v = with_stats_arrow(versions.withColumn("indexed", F.col("status") == "indexed"), params.length, "indexed")
    written = paths.join(path, "versions", f"batch={token}")
    v.write.mode("error").partitionBy("status").parquet(written)
    indexed = paths.join(written, "status=indexed")
    if paths.exists(spark, indexed):
        cells = cells_for(spark.read.parquet(indexed), params, matrix)
    else:
        cells = spark.createDataFrame([], "series_id bigint, grid_id int, " + ", ".join(f"{d} bigint" for d in dim_names(params.grid_dim)))
    write_cells(cells, path, token)


def write_cells(cells: DataFrame, path: str, token: str) -> None:
    """Write cells in files of Spark's advisory partition size, one grid and few of its cells in each row group."""
    keys = [c for c in cells.columns if c != "series_id"]
    cells.hint("rebalance", "grid_id").sortWithinPartitions(*keys, "series_id").write.mode("error").partitionBy("grid_id").parquet(
        paths.join(path, "cells", f"batch={token}"))


def cells_for(series: DataFrame, params: SketchParams, matrix: list[list[float]], engine: str | None = None) -> DataFrame:
    """Cells of indexed series that carry their stored mean and std.

    ``engine`` is "arrow" (NumPy on Arrow batches, the default) or "sql"
    (Spark array expressions); both give identical cells.
    """
    engine = engine or DEFAULT_ENGINE
    s = series.select("series_id", F.col("points"), "mean", "std")
    if engine == "arrow":
        return cells_arrow(s, matrix, params)
    z = materialize(
        s.select("series_id", F.col("points").cast("array<double>").alias("points"), "mean", "std"),
        "z",
        z_expr(F.col("points"), F.col("mean"), F.col("std")),
    ).select("series_id", "z")
    return cells_from_sketch(with_sketch(z, matrix), params)


def _line_ranges(inputs: DataFrame, parts: int) -> list[Column]:
    """Conditions on first_line_no that cut ``inputs`` into at most ``parts`` ranges, in manifest order."""
    line = F.col("first_line_no")
    if parts < 2:
        return [F.lit(True)]
    ends = sorted(set(inputs.approxQuantile("first_line_no", [i / parts for i in range(1, parts)], 0.001)))
    above = [F.lit(True), *[line > e for e in ends]]
    upto = [*[line <= e for e in ends], F.lit(True)]
    return [a & b for a, b in zip(above, upto)]


def _run_batches(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    inputs: DataFrame,
    params: SketchParams,
    matrix: list[list[float]],
    parts: int,
    hook: BatchHook | None,
    reopen: bool,
) -> None:
    batches, replacing, seq = _committed(spark, path)
    todo = inputs.select("input_name", F.col("first_line_no").cast("bigint").alias("first_line_no"))
    if batches and not reopen:
        done = SeriesIndex(spark, path, params, matrix, batches).inputs()
        todo = todo.join(done.select("input_name"), "input_name", "left_anti")
    for chosen in _line_ranges(todo, parts):
        token = new_token(seq)
        stored = paths.join(path, "inputs", f"batch={token}")
        todo.where(chosen).write.parquet(stored)
        batch = spark.read.schema(INPUTS_DDL).parquet(stored)
        if batch.isEmpty():
            continue
        existing = None
        if batches:
            existing = SeriesIndex(spark, path, params, matrix, batches, replacing=replacing).series_ids()
        index_batch(spark, path, token, rows, batch, existing, params, matrix)
        if hook:
            hook("written", token)
        _commit(spark, path, seq, token)
        if hook:
            hook("committed", token)
        batches.append(token)
        seq += 1


def build_index(
    spark: SparkSession,
    rows: DataFrame,
    inputs: DataFrame,
    path: str,
    params: SketchParams = SketchParams(),
    matrix: list[list[float]] | None = None,
    batches: int = 1,
    resume: bool = False,
    hook: BatchHook | None = None,
    reopen: bool = False,
) -> SeriesIndex:
    """Build an index of the listed inputs at a new path.

    ``rows``: series_id, input_name, points (the stored series).
    ``inputs``: input_name, first_line_no (see
    :func:`sketchgrid.sources.series.listed_inputs`).
    ``matrix``: a caller's projection matrix; the seeded one by default.
    ``batches``: how many committed batches of about equally many inputs to
    build in; each reads ``rows`` once, and a stopped build loses at most one.
    ``resume``: continue an unfinished build at ``path`` instead of refusing it.
    ``reopen``: see :func:`append_index`.

    An existing finished index is always refused (use :func:`append_index`);
    an unfinished one is refused unless ``resume``.
    """
    matrix, source = _resolve_matrix(params, matrix)
    if is_finished(spark, path):
        raise IndexStateError(f"an index already exists at {path}; append to it instead")
    started = paths.has_data(spark, path)
    if started and not resume:
        raise IndexStateError(f"{path} holds an unfinished index build; pass resume=True to finish it")
    _write_matrix(spark, path, matrix)
    _write_once(_params_df(spark, params, source), paths.join(path, "settings"))
    if started:
        stored = matrix_from_table(spark.read.parquet(paths.join(path, "matrix")))
        sparams, ssource = _read_params(spark, paths.join(path, "settings"))
        if stored != matrix or not sparams.compatible(params):
            raise IndexStateError(f"the unfinished build at {path} used other parameters or another matrix")
    _run_batches(spark, path, rows, inputs, params, matrix, batches, hook, reopen)
    _write_once(_params_df(spark, params, source), paths.join(path, "params"))
    return open_index(spark, path)


def append_index(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    inputs: DataFrame,
    params: SketchParams | None = None,
    matrix: list[list[float]] | None = None,
    batches: int = 1,
    hook: BatchHook | None = None,
    reopen: bool = False,
) -> SeriesIndex:
    """Append further inputs to a finished index, reusing its matrix.

    Ids already indexed are skipped whatever their readings; inputs already
    recorded in the index are not read again unless ``reopen``, for inputs
    that arrive in pieces.  Parameters (the seed of a seeded matrix included)
    or a matrix that differ from the index's are refused.  Existing cells are
    never rewritten.
    """
    index = open_index(spark, path)
    if params is not None and not index.params.compatible(params):
        raise IndexStateError(f"append parameters {params} differ from the index's {index.params}")
    if params is not None and matrix is None and index.matrix_source == "seeded" and params.seed != index.params.seed:
        raise IndexStateError(f"append seed {params.seed} differs from the index's {index.params.seed}")
    if matrix is not None and [list(map(float, r)) for r in matrix] != index.matrix:
        raise IndexStateError("append matrix differs from the index's matrix")
    _run_batches(spark, path, rows, inputs, index.params, index.matrix, batches, hook, reopen)
    return open_index(spark, path)


def _copy_meta(spark: SparkSession, index: SeriesIndex, out_path: str) -> None:
    _write_matrix(spark, out_path, index.matrix)
    _params_df(spark, index.params, index.matrix_source).write.mode("error").parquet(paths.join(out_path, "settings"))


def _write_directory(spark: SparkSession, path: str, token: str, dims: list[str]) -> None:
    """Note which range of cells each file of a compacted batch holds."""
    cells = paths.join(path, "cells", f"batch={token}")
    if not paths.has_data(spark, cells):
        return
    cell = F.struct(*dims)
    ranges = spark.read.parquet(cells).groupBy("grid_id", F.col("_metadata.file_name").alias("file")).agg(
        F.min(cell).alias("first"), F.max(cell).alias("last"))
    ranges.coalesce(1).write.parquet(paths.join(path, "directory", f"batch={token}"))


def compact_index(index: SeriesIndex, out_path: str, partitions: int | None = None) -> SeriesIndex:
    """Rewrite an index at a new path with cells ordered by grid and cell.

    Cells are range-partitioned on (grid_id, dims) and sorted within files
    by grid_id, dims and series_id, so Parquet min/max statistics let a
    probe for a few cells skip most row groups; versions are range-ordered
    by series_id for the same reason on candidate fetches.  A directory of the
    files' ranges lets a search open only those with a queried cell.  Contents, and
    so every search result, are unchanged.  The source index is untouched.
    """
    spark = index.spark
    if paths.has_data(spark, out_path):
        raise IndexStateError(f"{out_path} is not empty; compaction writes to a new path")
    _copy_meta(spark, index, out_path)
    token = new_token(0)
    keys = ["grid_id", *index.dims]
    cells = index.cells()
    stored = paths.size_of(spark, paths.join(index.path, "cells")) + paths.size_of(spark, paths.join(index.path, "versions"))
    n = partitions or max(spark.sparkContext.defaultParallelism, stored // COMPACT_BYTES)
    (
        cells.repartitionByRange(n, *keys, "series_id")
        .sortWithinPartitions(*keys, "series_id")
        .write.mode("error")
        .partitionBy("grid_id")
        .parquet(paths.join(out_path, "cells", f"batch={token}"))
    )
    _write_directory(spark, out_path, token, index.dims)
    versions = index.versions().drop("batch")
    (
        versions.repartitionByRange(n, "series_id")
        .sortWithinPartitions("series_id", "first_line_no")
        .write.mode("error")
        .partitionBy("status")
        .parquet(paths.join(out_path, "versions", f"batch={token}"))
    )
    index.inputs().write.parquet(paths.join(out_path, "inputs", f"batch={token}"))
    _commit(spark, out_path, 0, token)
    _params_df(spark, index.params, index.matrix_source).write.mode("error").parquet(paths.join(out_path, "params"))
    return open_index(spark, out_path)


def merge_indexes(a: SeriesIndex, b: SeriesIndex, out_path: str) -> SeriesIndex:
    """Merge two indexes built with equal parameters and matrix.

    Every series of ``a`` is kept; a series of ``b`` is added only when its
    id is not in ``a``.  The result is written to a new path.
    """
    spark = a.spark
    if not a.params.compatible(b.params) or a.matrix != b.matrix:
        raise IndexStateError("indexes differ in parameters or matrix and cannot be merged")
    if paths.has_data(spark, out_path):
        raise IndexStateError(f"{out_path} is not empty; merging writes to a new path")
    _copy_meta(spark, a, out_path)
    token = new_token(0)
    a_ids = a.series_ids()
    b_new_ids = b.series_ids().join(a_ids, "series_id", "left_anti")
    av = a.versions().drop("batch")
    bv = b.versions().drop("batch")
    b_add = bv.where(F.col("status") == "indexed").join(b_new_ids, "series_id", "left_semi")
    b_rest = bv.where(F.col("status") == "quarantined").unionByName(
        bv.where(F.col("status") == "indexed")
        .join(b_new_ids, "series_id", "left_anti")
        .withColumn("status", F.lit("quarantined"))
        .withColumn("reason", F.lit("already_indexed"))
        .withColumn("mean", F.lit(None).cast("double"))
        .withColumn("std", F.lit(None).cast("double"))
    )
    cols = av.columns
    merged = av.unionByName(b_add.select(*cols)).unionByName(b_rest.select(*cols))
    merged.write.mode("error").partitionBy("status").parquet(paths.join(out_path, "versions", f"batch={token}"))
    cells = a.cells().unionByName(b.cells().join(b_new_ids, "series_id", "left_semi"))
    cells.write.mode("error").partitionBy("grid_id").parquet(paths.join(out_path, "cells", f"batch={token}"))
    inputs = a.inputs().unionByName(b.inputs()).groupBy("input_name").agg(F.min("first_line_no").alias("first_line_no"))
    inputs.write.parquet(paths.join(out_path, "inputs", f"batch={token}"))
    _commit(spark, out_path, 0, token)
    _params_df(spark, a.params, a.matrix_source).write.mode("error").parquet(paths.join(out_path, "params"))
    return open_index(spark, out_path)
