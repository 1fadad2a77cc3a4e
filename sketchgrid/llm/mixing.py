"""Mix documents of many sources to target weights.

*Targets*: sources in code point order (null last) weigh ``weights``, repeated
as needed.  They share the words of all sources by weight; a target stops at
``most_repeats`` times its source's size, and what it cannot take is shared
again by weight among the others.

*Quotas*: the mix is cut into blocks of equally many words.  The Sainte-Laguë
method gives them out: block j of a source has the quotient target / (2j - 1),
and the highest quotients win.  Taken in that order, the blocks fill the
shards of the mix one after another, so every shard has an integer quota per
source and all shards are mixed alike.

*Selection*: a seed puts each source's documents in random order, and the
order, repeated, is cut into blocks.  The source's first blocks fill its
quota, and its last block is partial: it ends at the target.  A document is taken
once for each of its repeats whose middle lies before that end.  So each source,
however small, comes within half a document of its target, and a rerun takes the
same documents.

Only DataFrame functions are used.  Texts are read once, for their sizes; all
else works on narrow rows.  Positions in a source's order are sums over slices
of it, so that no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sketchgrid import paths

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 12


def source_targets(sizes: DataFrame, weights=(5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """source, source_id, source_size and target for rows of (source, size)."""
    n = len(weights)
    order = Window.orderBy(F.asc_nulls_last("source"))
    given = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_id") % n + 1).cast("int"))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_id", F.row_number().over(order) - 1).withColumn("weight", given)
        .withColumn("most", F.col("source_size") * float(most_repeats))
    )
    # Sources that reach their limit first come first; level is the words per weight left for the others.
    every = Window.partitionBy()
    reached = Window.orderBy(F.col("most") / F.col("weight"), "source_id").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(reached), F.lit(0.0))
    level = (F.sum("source_size").over(every) - before("most")) / (F.sum("weight").over(every) - before("weight"))
    sources = sources.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))
    return sources.withColumn("level", F.coalesce(F.max(fits).over(every), F.lit(0.0))).select(
        "source", "source_id", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def block_quotas(sources: DataFrame, blocks_per_source: int = 1000, shards: int = 16) -> DataFrame:
    """source_id, block_words and ends: the source's blocks in the first 1, 2, ... ``shards`` shards."""
    every = Window.partitionBy()
    total = F.count(F.lit(1)).over(every) * blocks_per_source
    share = F.sum("target").over(every) / total
    sized = sources.select("source_id", "target", total.alias("total"), share.alias("block_words")).where(F.col("target") > 0)
    # Winning divisors lie so close to block_words that no source wins more blocks than this.
    most = F.ceil(F.col("target") / F.col("block_words") * (1 + 0.5 / blocks_per_source) + 0.5)
    claims = sized.select("*", F.explode(F.sequence(F.lit(1), most.cast("int"))).alias("block"))
    place = F.row_number().over(Window.orderBy(F.desc(F.col("target") / (2 * F.col("block") - 1)), "source_id", "block")) - 1
    won = claims.withColumn("place", place).where(F.col("place") < F.col("total"))
    per_shard = (
        won.withColumn("shard", F.floor(F.col("place") * shards / F.col("total")))
        .groupBy("source_id", "block_words", "shard").agg(F.count(F.lit(1)).alias("blocks"))
    )
    upto = lambda s: F.sum(F.when(F.col("shard") <= s, F.col("blocks")).otherwise(0))
    return per_shard.groupBy("source_id", "block_words").agg(F.array(*[upto(s) for s in range(shards)]).alias("ends"))


def _draw(seed: int) -> Column:
    """A document's random place in the order of its source, never negative."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)


def mix_sources(docs: DataFrame, weights=(5, 2, 1), most_repeats: int = 3, blocks_per_source: int = 1000,
                shards: int = 16, seed: int = 42) -> DataFrame:
    """doc_id, source, size, source_size, target, draw, copies, taken and shards for every document.

    ``draw`` orders the documents of a source, ``copies`` says how often the mix takes the document, ``taken`` how many
    words that makes, and ``shards`` into which shards the copies go.
    ``docs`` needs doc_id, text and source.  Null and empty texts have size 0.
    Repeated rows are separate documents, and null is a source of its own.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = paths.save_table(sized, "mix-sizes")
    targets = paths.save_table(source_targets(sized, weights, most_repeats), "mix-targets")
    quotas = block_quotas(targets, blocks_per_source, shards)
    plan = paths.save_table(targets.join(quotas, "source_id", "left"), "mix-quotas")

    rows = sized.withColumn("draw", _draw(seed)).withColumn("slice", F.shiftright("draw", 63 - SLICE_BITS))
    rows = rows.join(plan.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("source_id", "slice").agg(F.sum("size").alias("words"))
    slices = slices.select("source_id", "slice", F.coalesce(
        F.sum("words").over(earlier(Window.partitionBy("source_id").orderBy("slice"))), F.lit(0)).alias("offset"))
    own = earlier(Window.partitionBy("source_id", "slice").orderBy("draw", "doc_id", "size"))
    middle = F.col("offset") + F.coalesce(F.sum("size").over(own), F.lit(0)) + F.col("size") / 2
    placed = rows.join(slices, ["source_id", "slice"]).withColumn("middle", middle)
    places = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda r: F.col("middle") + r * F.col("source_size"))
    # What lies beyond a source's whole blocks, all of a source too small for a block included, goes to the last shard.
    shard = lambda p: F.least(F.size(F.filter("ends", lambda e: e <= F.floor(p / F.col("block_words")))), F.lit(shards - 1))
    into = F.transform(F.filter(places, lambda p: p < F.col("target")), lambda p: F.when(F.col("ends").isNull(), shards - 1).otherwise(shard(p)))
    return placed.withColumn("shards", into).withColumn("copies", F.size("shards")).select(
        "doc_id", "source", "size", "source_size", "target", "draw", "copies", (F.col("copies") * F.col("size")).alias("taken"), "shards")


def take_mix(docs: DataFrame, seed: int = 42, **options) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it.

    In a source's order the documents up to some place are taken once more than
    those after it.  So that place and the number of copies are all that the
    texts need to meet, and they are not shuffled.
    """
    last = mix_sources(docs, seed=seed, **options).groupBy("source", "copies").agg(F.max("draw").alias("last"))
    cuts = last.groupBy(F.col("source").alias("of")).agg(
        F.min("copies").alias("least"), F.max("copies").alias("most"), F.max_by("last", "copies").alias("last"))
    cuts = paths.save_table(cuts, "mix-cuts")
    # The document is one column here, so that none of its own can clash.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["source"], _draw(seed).alias("draw"))
    copies = F.when(F.col("draw") <= F.col("last"), F.col("most")).otherwise(F.col("least"))
    taken = rows.join(cuts, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
