"""Readers for series tables and input manifests.

Series tables hold one series per row: an id and an array of readings.
Readers declare the schema they need, check the columns they depend on
against the file's own schema (a footer read, no job), and widen readings
from float to double exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORED_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("input_name", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("points", T.ArrayType(T.FloatType())),
    ]
)

QUERY_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("points", T.ArrayType(T.FloatType())),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

_NUMERIC_ELEMENTS = (T.FloatType, T.DoubleType, T.IntegerType, T.LongType, T.ShortType, T.DecimalType)

# Characters trimmed from both ends of a manifest line.
_TRIM_PATTERN = r"^[ \t\r]+|[ \t\r]+$"


def _check_columns(actual: T.StructType, required: dict[str, type], path: str) -> None:
    fields = {f.name: f.dataType for f in actual.fields}
    for name, kind in required.items():
        if name not in fields:
            raise ValueError(f"{path}: required column {name!r} is missing")
        dt = fields[name]
        if kind is T.ArrayType:
            if not isinstance(dt, T.ArrayType) or not isinstance(dt.elementType, _NUMERIC_ELEMENTS):
                raise ValueError(f"{path}: column {name!r} must be an array of numbers, found {dt.simpleString()}")
        elif kind is T.LongType:
            if not isinstance(dt, (T.LongType, T.IntegerType, T.ShortType)):
                raise ValueError(f"{path}: column {name!r} must be an integer id, found {dt.simpleString()}")
        elif not isinstance(dt, kind):
            raise ValueError(f"{path}: column {name!r} has type {dt.simpleString()}, expected {kind.__name__}")


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: dict[str, type],
    format: str = "parquet",
    num_partitions: int | None = None,
) -> DataFrame:
    """Read ``path`` with a declared schema after checking required columns."""
    actual = spark.read.format(format).load(path).schema
    _check_columns(actual, required, path)
    found = {f.name: f.dataType for f in actual.fields}
    # Readings keep the number type that they are stored in.
    schema = T.StructType([T.StructField(f.name, found[f.name] if isinstance(f.dataType, T.ArrayType) else f.dataType) for f in schema.fields])
    df = spark.read.format(format).schema(schema).load(path)
    if num_partitions:
        df = df.repartition(num_partitions)
    return df


def read_series(
    spark: SparkSession,
    path: str,
    id_col: str = "series_id",
    points_col: str = "points",
    format: str = "parquet",
    num_partitions: int | None = None,
) -> DataFrame:
    """Stored series with readings widened to double.

    Columns: series_id bigint, input_name string, start_ts timestamp_ntz,
    points array<double>.  Every row is kept as it is: repeated rows, null
    arrays, null elements, NaN and infinities.
    """
    fields = {id_col: T.LongType, points_col: T.ArrayType}
    schema = T.StructType(
        [
            T.StructField(id_col, T.LongType()),
            T.StructField("input_name", T.StringType()),
            T.StructField("start_ts", T.TimestampNTZType()),
            T.StructField(points_col, T.ArrayType(T.FloatType())),
        ]
    )
    df = read_table(spark, path, schema, fields, format, num_partitions)
    return df.select(
        F.col(id_col).alias("series_id"),
        "input_name",
        "start_ts",
        F.col(points_col).cast("array<double>").alias("points"),
    )


def read_raw_series(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Stored series as stored (float readings), schema declared and checked."""
    return read_table(
        spark, path, STORED_SCHEMA, {"series_id": T.LongType, "points": T.ArrayType, "input_name": T.StringType}, format
    )


def read_queries(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Query series as stored: query_id, submitted_at, points array<float>."""
    return read_table(spark, path, QUERY_SCHEMA, {"query_id": T.LongType, "points": T.ArrayType}, format)


def read_manifest_lines(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The raw manifest: line_no, line."""
    return read_table(spark, path, MANIFEST_SCHEMA, {"line_no": T.LongType, "line": T.StringType}, format)


def read_manifest_text(spark: SparkSession, path: str) -> DataFrame:
    """A plain-text manifest, one input per line: line_no, line.

    line_no grows with the position in the file and, when ``path`` holds
    several files, with the file's name; numbers need not be consecutive.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"))
    within = F.row_number().over(Window.partitionBy("file").orderBy("block", "id"))
    files = lines.select("file").distinct().withColumn("place", F.row_number().over(Window.orderBy("file")).cast("long"))
    return lines.withColumn("within", within).join(files, "file").select(
        (F.shiftleft("place", 40) + F.col("within")).alias("line_no"), F.col("value").alias("line"))


def _folder(path) -> "F.Column":
    """A folder's path in one spelling: no trailing slash, local paths without their scheme."""
    return F.regexp_replace(F.regexp_replace(path, "/+$", ""), "^file:/+", "/")


def read_listed_folders(spark: SparkSession, lines: DataFrame, format: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """The series in the folders that a manifest lists, and those folders in order.

    ``lines``: line_no, line, where a line is a folder's path.  Returns rows of
    (series_id, input_name, points) and inputs as of :func:`listed_inputs`, with
    the folder's path as input_name.  Folders that are not listed are never
    read, and one that does not exist is an error.  Spark needs the paths to
    open on its driver, so their list is collected; their rows are not.
    """
    inputs = listed_inputs(lines.select("line_no", _folder(trim_line(F.col("line"))).alias("line")))
    folders = [r["input_name"] for r in inputs.select("input_name").collect()]
    if not folders:
        return spark.createDataFrame([], "series_id bigint, input_name string, points array<float>"), inputs
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rows = spark.read.format(format).load(folders)
    _check_columns(rows.schema, {"series_id": T.LongType, "points": T.ArrayType}, "listed folders")
    return rows.select("series_id", _folder(F.regexp_replace(file, "[^/]*$", "")).alias("input_name"), "points"), inputs


def trim_line(line) -> "F.Column":
    """Drop surrounding spaces, tabs and carriage returns (case is kept)."""
    return F.regexp_replace(line, _TRIM_PATTERN, "")


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """Non-empty trimmed manifest lines: line_no, input_name (one row per line)."""
    return (
        manifest.select("line_no", trim_line(F.col("line")).alias("input_name"))
        .where(F.col("input_name").isNotNull() & (F.col("input_name") != ""))
    )


def listed_inputs(manifest: DataFrame) -> DataFrame:
    """Distinct listed inputs: input_name, first_line_no, times_listed.

    An input's place in build order is its first line; later listings of the
    same input do not move it.
    """
    return manifest_entries(manifest).groupBy("input_name").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("times_listed")
    )


def parse_manifest(manifest: DataFrame, stored: DataFrame) -> DataFrame:
    """Ordered distinct inputs with how often each is listed and its size.

    Columns: input_name, first_line_no, times_listed, position (1 for the
    earliest input), stored_rows (0 for an input with no stored rows).
    The position window runs over the manifest's distinct inputs, a control
    table with one row per input folder.
    """
    sizes = stored.groupBy("input_name").agg(F.count(F.lit(1)).alias("stored_rows"))
    inputs = listed_inputs(manifest)
    order = Window.orderBy("first_line_no")
    return (
        inputs.join(sizes, "input_name", "left")
        .select(
            "input_name",
            "first_line_no",
            "times_listed",
            F.row_number().over(order).cast("long").alias("position"),
            F.coalesce(F.col("stored_rows"), F.lit(0).cast("long")).alias("stored_rows"),
        )
    )


def read_manifest_series(manifest: DataFrame, stored: DataFrame, check_exists: bool = True) -> DataFrame:
    """Every listed input's rows as one collection, once per listing line.

    Columns: series_id, input_name, line_no, points array<double>.  An input
    listed on two lines contributes its rows twice.  With ``check_exists``
    a listed input that has no stored rows raises an error.
    """
    entries = manifest_entries(manifest)
    rows = stored.select("series_id", "input_name", F.col("points").cast("array<double>").alias("points"))
    out = rows.join(entries, "input_name", "inner").select("series_id", "input_name", "line_no", "points")
    if check_exists:
        missing = entries.join(stored.select("input_name").distinct(), "input_name", "left_anti").limit(1).collect()
        if missing:
            raise FileNotFoundError(f"listed input {missing[0]['input_name']!r} does not exist")
    return out
