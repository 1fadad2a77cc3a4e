"""The corpus operators applied to a folder of Parquet tables.

One function of (spark, folder) per job.  Files that a job writes go under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.llm import decontamination, licenses, main_text, mixing, pieces, simhash, tokens, toxicity, urls, vectors, warc

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(doc_id) -> F.Column:
    """A fifth of all documents, by id, from which nothing is learnt."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learnable_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels outside the held-out fifth."""
    return _table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages in web archives and report each record as read back."""
    out = paths.new_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), out)
    return warc.read_archives(spark, out).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into indexed token shards and report each document as read back."""
    return encode_documents(_table(spark, folder, "documents"))


def encode_documents(docs: DataFrame) -> DataFrame:
    out = paths.new_path(docs.sparkSession, "tokens")
    tokens.write_tokens(docs, tokenizer_file(), out)
    return tokens.read_documents(docs.sparkSession, out)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or carries."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "shards")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicates of each embedding among those of its label."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.93)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt outside the held-out fifth."""
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), learnable_labels(spark, folder))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to fetch each page's URL again."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a SentencePiece vocabulary, decode them again and report digests of both."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = pieces.decode_ids(pieces.encode_texts(_table(spark, folder, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
