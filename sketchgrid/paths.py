"""Path helpers that go through Hadoop's FileSystem, so they work on any
file system Spark can write to (local, HDFS, object stores)."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory holding at least one visible entry."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def state_of(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of a table's files: changes when the table does."""
    fs, p = _fs(spark, path)
    files = fs.listStatus(p) if fs.exists(p) else []
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``, 0 if there is nothing."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [x.strip("/") for x in parts[1:]])


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    On a cluster this setting must name a folder that every executor can
    reach.  Only a local session may leave it unset: a fresh folder under the
    system's temporary directory then becomes its checkpoint folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    registered = context._jsc.sc().getCheckpointDir()
    if not folder and registered.isDefined():
        return registered.get()
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        folder = tempfile.mkdtemp(prefix="sketchgrid-")
    if not registered.isDefined():
        context.setCheckpointDir(folder)
    return folder


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the work folder."""
    return join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the work folder and read it back.

    This cuts the lineage, survives lost executors, and gives the planner the
    table's real size.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
