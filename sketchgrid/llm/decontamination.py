"""Find benchmark items that were copied into documents.

An item is a handful of sentences and a document may be a book, so their
similarity is tiny even if the whole item stands in the document.  What counts
is *containment*: the share of the item's shingles (five words in a row,
letters and digits only, lower-cased) that the document has.  An item of fewer
words is one shingle of just these words in a row.

1. Items are partitioned by size, in powers of two of their shingle count, and
   each gets a MinHash sketch: its shingles of smallest hash.  A partition's
   sketch is just so long that an item contained to ``threshold`` must have a
   sketch shingle in the document, so no match is lost.
2. One pass over the documents' shingle hashes looks up the sketches; a
   document that has a sketch shingle is a candidate for the item.
3. Candidates are verified by the exact containment of their shingles.

Only DataFrame functions are used.  Texts never move for the lookup; for the
verification only candidate documents do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchgrid import paths

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_A_WORD), lambda w: w != "")


def _shingles(words: Column, width: int, combine) -> Column:
    """``combine`` of every ``width`` words in a row; null if there are fewer."""
    at = lambda i: combine(*[F.get(words, i + k) for k in range(width)])
    return F.when(F.size(words) >= width, F.transform(F.sequence(F.lit(0), F.size(words) - width), at))


def _item_shingles(words: Column, width: int, combine) -> Column:
    """The same, but ``combine`` of all words if there are fewer; null without words."""
    whole = combine(*[F.get(words, F.lit(k)) for k in range(width)])  # words past the end are null and do not count
    return F.coalesce(_shingles(words, width, combine), F.when(F.size(words) > 0, F.array(whole)))


def _all_shingles(words: Column, widths: list[int], combine) -> Column:
    """The shingles of every one of ``widths``."""
    each = [_shingles(words, w, combine) for w in widths]
    return F.concat(*[F.coalesce(e, F.slice(F.array(combine(F.lit(""))), 1, 0)) for e in each]) if len(each) > 1 else each[0]


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """doc_id, item_id, n_shingles (the item's), n_shared and containment of every match.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Null texts and texts without words match nothing.
    An item of fewer than ``width`` words matches where they stand in a row.
    Repeated rows give one match; rows without an id give none.
    """
    text = lambda *parts: F.concat_ws(" ", *parts)
    items = (
        benchmark.where(F.col("item_id").isNotNull()).select("item_id", _words(F.col("text")).alias("words"))
        .select("item_id", F.least(F.size("words"), F.lit(width)).alias("width"),
                F.array_distinct(_item_shingles(F.col("words"), width, text)).alias("item"),
                F.array_sort(F.array_distinct(_item_shingles(F.col("words"), width, F.xxhash64))).alias("hashes"))
        .where(F.col("item").isNotNull())
    )
    items = paths.save_table(items.distinct(), "benchmark-shingles")
    widths = sorted(r["width"] for r in items.select("width").distinct().collect()) or [width]
    partition = F.ceil(F.log2(F.size("item").cast("double")))
    length = F.floor((1 - threshold) * F.pow(F.lit(2.0), partition) + 1e-9).cast("int") + 1
    lowest = F.explode(F.slice("hashes", 1, length))
    sketches = paths.save_table(items.select("item_id", lowest.alias("hash")).distinct(), "benchmark-sketches")

    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    hashed = _all_shingles(F.col("words"), widths, F.xxhash64)
    found = (
        rows.select("doc_id", _words(F.col("text")).alias("words"))
        .select("doc_id", F.explode_outer(hashed).alias("hash"))
        .join(sketches, "hash").select("doc_id", "item_id").distinct()
    )
    candidates = paths.save_table(found.groupBy("doc_id").agg(F.collect_list("item_id").alias("items")), "benchmark-candidates")

    there = (
        rows.join(candidates, "doc_id")
        .select("doc_id", "items", _words(F.col("text")).alias("words"))
        .select("doc_id", "items", F.array_distinct(_all_shingles(F.col("words"), widths, text)).alias("there"))
        .select("doc_id", "there", F.explode("items").alias("item_id"))
    )
    shared = F.size(F.array_intersect("there", "item"))
    return (
        there.join(items, "item_id")
        .select("doc_id", "item_id", F.size("item").alias("n_shingles"), shared.alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= threshold).distinct()
    )
