"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

*Fingerprint*: A-Z are lower-cased, words are runs of anything but ASCII white
space, and every shingle of ``shingle_words`` words in a row (repeats included,
joined by one space) is hashed with XXH64, seed 42.  Bit i of the fingerprint
is 1 if bit i is 1 in more than half of the hashes.  A text with fewer words is
one shingle; a text without words (or null) has fingerprint 0.

*Links*: two fingerprints link if they differ in at most ``max_bits`` bits.
The 64 bits are cut into segments, just so many that two linked fingerprints
agree in some segment up to one bit.  Each fingerprint is filed under every
segment's value and looked up under that value and its neighbours at one bit,
and the whole distance of what is found is then checked.  A pair that differs
in one bit of a segment is met once, since only the side with that bit set
looks the other up.

Equal fingerprints are merged before any lookup, so copies cost nothing there;
and a fingerprint has a bounded number of neighbours, however many documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.operators.graph import connected_components

SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of one text, as an unsigned integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest, total, ones = xxhash.xxh64_intdigest, len(words) - width + 1, np.zeros(64, dtype=np.int64)
    while block := [digest(joined[s:e], 42) for _, (s, e) in zip(range(SHINGLES_AT_ONCE), spans)]:
        bits = np.unpackbits(np.array(block, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long) of every document."""

    def run(batches):
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def _segments(fingerprint: Column, count: int) -> list[tuple[Column, int]]:
    """The value and the width of each of ``count`` segments of the 64 bits."""
    cuts = [64 * i // count for i in range(count + 1)]
    return [(F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1) if b - a < 64 else F.lit(-1)), b - a)
            for a, b in zip(cuts, cuts[1:])]


def _lookups(segment: int, values: Column) -> Column:
    """Look up the first value as the fingerprint's own, the others as its neighbours."""
    return F.transform(values, lambda v, k: F.struct(F.lit(segment).alias("segment"), v.alias("value"), (k == 0).alias("same")))


def near_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of different fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one column, fingerprint, without repeats.  A pair may come
    once for each segment that it agrees in.
    """
    count = max(1, (max_bits + 2) // 2)
    own = F.col("fingerprint")
    filed, asked = [], []
    for i, (value, width) in enumerate(_segments(own, count)):
        bit = lambda b: F.expr(f"shiftleft(1L, {b})")
        cleared = F.array(*[F.when(value.bitwiseAND(bit(b)) != 0, value.bitwiseXOR(bit(b))) for b in range(width)])
        filed.append(F.struct(F.lit(i).alias("segment"), value.alias("value")))
        asked.append(_lookups(i, F.concat(F.array(value), F.array_compact(cleared))))
    homes = prints.select(own.alias("b"), F.explode(F.array(*filed)).alias("at")).select("b", "at.segment", "at.value")
    looks = prints.select(own.alias("a"), F.explode(F.concat(*asked)).alias("at")).select("a", "at.segment", "at.value", "at.same")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = ~F.col("same") | (F.col("a") < F.col("b"))
    return looks.join(homes, ["segment", "value"]).where(near & once).select("a", "b")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every document.

    component_id is the smallest doc_id that links of at most ``max_bits``
    bits lead to, the document's own included.  Repeated rows come back as
    often as they occur; documents without an id belong to the group of their
    fingerprint but never name it.  ``docs`` needs doc_id and text.
    """
    every = paths.save_table(fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = paths.save_table(every.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    grouped = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits), "a", "b")
    named = distinct.join(grouped.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left")
    named = named.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    # Written out, so that the last join can split a fingerprint that very many documents share.
    names = paths.save_table(named.join(smallest, "component").select("fingerprint", "component_id"), "simhash-groups")
    return every.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
