"""Which version of a series gets indexed or searched.

Inputs are delivered more than once: an input can be loaded twice (exact
repeats) and an id can be re-delivered in a later input with different
readings.  The rules:

* Within one input, an id's rows must all hold the same readings (a null
  array counts as a value) and that version must be usable; otherwise the
  input offers no version of the id.
* An id is indexed from the earliest input (by first manifest line) that
  offers a version; later inputs' rows of it are skipped.
* A query id is searchable when all its rows hold one usable version.

Equality of readings is decided on the arrays themselves (min = max per
group), never on a hash.  Aggregations run partially before their shuffle,
so an id repeated in many rows is combined map-side first.  Most ids come once and
need no choice: ids alone tell which, and the readings of those stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.functions.series import unusable_reason


def input_versions(rows: DataFrame, inputs: DataFrame, length: int | None, least: int = 2) -> DataFrame:
    """One row per (series_id, input_name) of the listed inputs.

    A version has exactly ``length`` readings or, if that is None, at least ``least``.

    ``rows``: series_id, input_name, points (any numeric array).
    ``inputs``: input_name, first_line_no (unlisted inputs drop out here).
    Columns: series_id, input_name, first_line_no, rows, n_points, points
    (the version, null when the rows disagree), reason (null when the
    version can be indexed; 'conflicting' when the rows disagree).
    """
    listed = rows.join(inputs.select("input_name", "first_line_no"), "input_name", "inner")
    grouped = listed.groupBy("series_id", "input_name", "first_line_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("points").alias("_nonnull"),
        F.min("points").alias("_pmin"),
        F.max("points").alias("_pmax"),
    )
    all_null = F.col("_nonnull") == 0
    agree = all_null | ((F.col("_nonnull") == F.col("rows")) & (F.col("_pmin") == F.col("_pmax")))
    return grouped.select(
        "series_id",
        "input_name",
        "first_line_no",
        "rows",
        F.when(agree, F.size("_pmin").cast("int")).alias("n_points"),
        F.when(agree, F.col("_pmin")).alias("points"),
        F.when(~agree, F.lit("conflicting")).otherwise(unusable_reason(F.col("_pmin"), length, least)).alias("reason"),
    )


def chosen_versions(rows: DataFrame, inputs: DataFrame, length: int | None, least: int = 2, known: DataFrame | None = None) -> DataFrame:
    """The versions of :func:`input_versions` with status 'indexed' or 'quarantined', and the reason of the latter.

    Per id the usable version of the earliest input is indexed, unless the id is
    among ``known`` (series_id).  Only the readings of ids that come more than once or
    are known are grouped and moved; those ids are found first, by a job of their own.
    """
    places = inputs.select("input_name", "first_line_no")
    again = rows.select("series_id", "input_name").join(places, "input_name").groupBy("series_id").agg((F.count(F.lit(1)) > 1).alias("several"))
    is_known = F.lit(False)
    if known is not None:
        again = again.join(known.select("series_id").distinct().withColumn("_known", F.lit(True)), "series_id", "left")
        is_known = F.coalesce("_known", F.lit(False))
    again = again.select(F.col("series_id").alias("_id"), "several", is_known.alias("known")).where("several or known")
    again = paths.save_table(again, "series-met-again")
    same = F.col("series_id").eqNullSafe(F.col("_id"))

    once = rows.join(again, same, "left_anti").join(places, "input_name").select(
        "series_id", "input_name", "first_line_no", F.lit(1).cast("long").alias("rows"), F.size("points").cast("int").alias("n_points"),
        "points", unusable_reason(F.col("points"), length, least).alias("reason"), F.lit(True).alias("first"), F.lit(False).alias("known"))
    order = Window.partitionBy("series_id").orderBy(F.col("reason").isNotNull(), "first_line_no")
    more = input_versions(rows.join(again, same, "left_semi"), inputs, length, least).withColumn("first", F.row_number().over(order) == 1)
    more = more.join(again, same).select(*once.columns)
    indexed = F.col("first") & F.col("reason").isNull() & ~F.col("known")
    left_out = F.coalesce("reason", F.when(F.col("known"), "already_indexed").otherwise("superseded"))
    return once.unionByName(more).withColumns({
        "status": F.when(indexed, "indexed").otherwise("quarantined"), "reason": F.when(~indexed, left_out)}).drop("first", "known")


def query_versions(queries: DataFrame, length: int | None, id_col: str = "query_id", least: int = 2) -> DataFrame:
    """One row per query id: rows, points (null unless all rows agree) and
    reason (null for a searchable query; else 'conflicting' or the first
    broken validity rule)."""
    grouped = queries.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("points").alias("_nonnull"),
        F.min("points").alias("_pmin"),
        F.max("points").alias("_pmax"),
    )
    all_null = F.col("_nonnull") == 0
    agree = all_null | ((F.col("_nonnull") == F.col("rows")) & (F.col("_pmin") == F.col("_pmax")))
    return grouped.select(
        id_col,
        "rows",
        F.when(agree, F.col("_pmin")).alias("points"),
        F.when(~agree, F.lit("conflicting")).otherwise(unusable_reason(F.col("_pmin"), length, least)).alias("reason"),
    )


def searchable(queries: DataFrame, length: int, id_col: str = "query_id") -> DataFrame:
    """Searchable queries with their single version: id_col, points array<double>."""
    v = query_versions(queries, length, id_col)
    return v.where(F.col("reason").isNull()).select(id_col, F.col("points").cast("array<double>").alias("points"))


def rejected_queries(queries: DataFrame, length: int, id_col: str = "query_id") -> DataFrame:
    """Rejected query ids: id_col, rows, reason."""
    v = query_versions(queries, length, id_col)
    return v.where(F.col("reason").isNotNull()).select(id_col, "rows", "reason")


def invalid_versions(stored: DataFrame, length: int) -> DataFrame:
    """Every distinct (series_id, input_name, points) that cannot be indexed.

    Repeated rows count once.  Columns: series_id, input_name, n_points
    (null when points is null), reason.
    """
    distinct = stored.select("series_id", "input_name", "points").distinct()
    return (
        distinct.select(
            "series_id",
            "input_name",
            F.when(F.col("points").isNotNull(), F.size("points")).cast("int").alias("n_points"),
            unusable_reason(F.col("points"), length).alias("reason"),
        ).where(F.col("reason").isNotNull())
    )


def duplicate_ids(stored: DataFrame) -> DataFrame:
    """Ids held by two or more rows: rows, versions, inputs, status.

    versions counts distinct readings with a null array counting as one
    value; arrays are equal when their elements are equal in order (null
    matches null, NaN matches NaN).  status is 'repeated' for one version
    and 'conflicting' otherwise.  The ids alone tell which are
    repeated, so only the readings of those few are compared.
    """
    repeated = stored.groupBy("series_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("series_id")
    combined = stored.join(repeated, "series_id", "left_semi").groupBy("series_id", "input_name", "points").agg(F.count(F.lit(1)).alias("_rows"))
    per_id = combined.groupBy("series_id").agg(
        F.sum("_rows").alias("rows"),
        (
            F.countDistinct("points")
            + F.max(F.when(F.col("points").isNull(), F.lit(1)).otherwise(F.lit(0)))
        ).cast("long").alias("versions"),
        F.countDistinct("input_name").alias("inputs"),
    )
    return per_id.select(
        "series_id",
        "rows",
        "versions",
        "inputs",
        F.when(F.col("versions") == 1, F.lit("repeated")).otherwise(F.lit("conflicting")).alias("status"),
    )
