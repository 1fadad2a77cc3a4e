"""Prepare a training corpus from raw documents, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays,
documents that hold benchmark items go, sources are mixed to their target
weights, and the mix is encoded into token shards.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
kept and ``folder`` holds the other tables, and returns a DataFrame.  All but
the last return the columns of ``docs``.  Every row is judged by its own text,
also where rows share a doc_id or have none.  Rows that repeat both doc_id and
text are near-duplicates too, so one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.llm import decontamination, jobs, mixing, simhash, toxicity


def _row(docs: DataFrame) -> Column:
    """A key of each row's own; only rows that repeat both doc_id and text share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts with their rows' keys in place of doc_id."""
    return docs.select(_row(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose keys are the doc_id of ``rows``."""
    gone = paths.save_table(rows.select(F.col("doc_id").alias("gone")).distinct(), name)
    return docs.join(gone, _row(docs) == gone["gone"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = jobs.learnable_labels(spark, folder).select("doc_id", "toxic")
    labels = docs.select("doc_id", _row(docs).alias("row")).join(labels, "doc_id").select(F.col("row").alias("doc_id"), "toxic")
    scored = toxicity.score_toxicity(_by_row(docs), labels)
    return _without(docs, scored.where(F.col("score") >= 0.5), "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    groups = simhash.simhash_groups(_by_row(docs)).groupBy("doc_id", "component_id").agg(F.count(F.lit(1)).alias("rows"))
    groups = paths.save_table(groups.withColumnRenamed("doc_id", "row"), "groups")
    # The row of smallest doc_id stays, one without an id only if no other has one.
    named = docs.select(_row(docs).alias("row"), "doc_id").distinct().join(groups, "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    first = paths.save_table(first.select(F.col("first.row").alias("row")), "first")
    copies = groups.join(first, "row", "left_anti").select(F.col("row").alias("doc_id"))
    kept = _without(docs, copies, "near-duplicates")
    repeated = groups.where("rows > 1").join(first, "row", "left_semi").select(F.col("row").alias("doc_id"))
    repeated = paths.save_table(repeated, "repeated")
    again = repeated.select(F.col("doc_id").alias("again"))
    once = kept.join(again, _row(kept) == again["again"], "left_semi")
    return _without(kept, repeated, "repeated-rows").unionByName(once.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, decontamination.contaminated(_by_row(docs), benchmark), "leaks")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jobs.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token shards", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``folder``'s documents, each stage's result written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = paths.save_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
