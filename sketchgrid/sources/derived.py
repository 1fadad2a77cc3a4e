"""Series derived from other tables, so the same search applies to them.

* Activity curves: one series per user, the running total of the user's
  event values day by day over a month.
* Embeddings: each vector taken as a series of its components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def activity_curves(events: DataFrame, year: int = 2024, month: int = 1, days: int = 30) -> DataFrame:
    """series_id (the user id), points array<double> of ``days`` values.

    Point p (1..days) is the user's total of round(value * 100), rounded
    half away from zero and summed as integers, over rows of that month on
    day p or earlier, divided by 100.  Summing integers makes the total
    independent of row order.  Every row counts, repeats included; rows
    with a null user, time or value are ignored.  Each user's daily totals
    are combined before the shuffle; a user's list holds at most one entry
    per day of the month.
    """
    # Made from text, so that the session's time zone does not shift them.
    start = F.lit(f"{year}-{month:02d}-01").cast("timestamp_ntz")
    end = F.lit(f"{year + month // 12}-{month % 12 + 1:02d}-01").cast("timestamp_ntz")
    rows = events.where(
        F.col("user_id").isNotNull()
        & F.col("value").isNotNull()
        & F.col("ts").isNotNull()
        & (F.col("ts") >= start)
        & (F.col("ts") < end)
    )
    cents = F.round(F.col("value") * F.lit(100.0)).cast("long")
    daily = rows.groupBy("user_id", F.dayofmonth("ts").alias("day")).agg(F.sum(cents).alias("cents"))
    per_user = daily.groupBy("user_id").agg(F.collect_list(F.struct("day", "cents")).alias("days"))
    points = F.transform(
        F.sequence(F.lit(1), F.lit(days)),
        lambda p: F.aggregate(
            F.filter(F.col("days"), lambda e: e["day"] <= p),
            F.lit(0).cast("long"),
            lambda acc, e: acc + e["cents"],
        ).cast("double")
        / F.lit(100.0),
    )
    return per_user.select(F.col("user_id").alias("series_id"), points.alias("points"))


def embedding_series(embeddings: DataFrame) -> DataFrame:
    """series_id (the vector id), points: the components widened to double."""
    return embeddings.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("series_id"), F.col("embedding").cast("array<double>").alias("points")
    )
