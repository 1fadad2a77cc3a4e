"""A SparkSession configured for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(master: str | None = None, app: str = "sketchgrid", shuffle_partitions: int | None = None,
                extra: dict | None = None) -> SparkSession:
    """Build or reuse a session with adaptive execution and skew handling on.

    * adaptive execution re-plans joins from real sizes (broadcasting a side
      only once its materialised size is known to be small), coalesces
      small shuffle partitions and splits skewed ones (hot grid cells);
    * timestamps are naive, so the session time zone is pinned to UTC;
    * the Spark UI is off: batch jobs need no web server.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()
