"""Token-id shards with a minimal perfect hash index.

``write_tokens`` encodes documents, appends an end id to each and writes the
ids in ascending doc_id order as raw little-endian integers, in shards of a
bounded size.  Beside each shard lies its index: a minimal perfect hash maps
the shard's document keys to slots, and each slot holds a fingerprint of its
key and the document's place in the payload.  A key is found in constant time,
and one that was never stored is refused by its fingerprint (one in 4 billion
slips through).

    <folder>/shards/<name>.bin    the ids
    <folder>/shards/<name>.idx    the index (NumPy arrays)
    <folder>/manifest/            one row per shard

A shard is written under a passing name and then renamed, so a task that runs
again after a lost executor replaces its shards by the same ones.
"""

from __future__ import annotations

import io
import os
import unicodedata
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sketchgrid.llm.files import open_input, output_file

MARKS = '.,;:!?%*$&"()'
MANIFEST = "part int, number int, name string, id_bytes int, documents long, tokens long, first_id long, last_id long"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never looks across it.

    So a text's ids are those of its pieces between spaces, and each piece is
    encoded only once while it is remembered.  Trailing punctuation is a token
    of its own after a letter or digit, so it is encoded apart.
    """

    def __init__(self, tokenizer_file: str, most_pieces: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # How the tokenizer spells each letter of Latin-1 in its bytes.
        letters = [c for c in map(chr, range(256)) if c.isalpha()]
        self.spelled = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        self.most_pieces, self.known = most_pieces, {"": b""}

    def encode(self, text: str) -> bytes:
        pieces = text.replace("\n", " ").split(" ")
        new = {p for p in set(pieces) if p not in self.known}
        if new:
            if len(self.known) > self.most_pieces:
                self.known = {"": b""}
                new = set(pieces) - {""}
            self._learn(new)
        return b"".join(map(self.known.__getitem__, pieces))

    @staticmethod
    def _ends_a_word(text: str) -> bool:
        """Whether ``text`` ends in a letter or digit as the tokenizer sees it, composed and in lower case."""
        return text[-1:].isalnum() and (text.isascii() or unicodedata.normalize("NFC", text).lower()[-1].isalnum())

    def _learn(self, pieces: set[str]) -> None:
        parts = {}
        for p in pieces:
            head = p.rstrip(MARKS)
            parts[p] = (head, p[len(head):]) if self._ends_a_word(head) else (p,)
        units = {u for ps in parts.values() for u in ps if u not in self.known}
        # A word of Latin-1 letters is one unit for the model once it is lower-cased and spelled in bytes.
        words = {u for u in units if u.isalpha() and max(u) < "\u0100"}
        model, spelled, known = self.tokenizer.model, self.spelled, self.known
        for w in words:
            known[w] = array(self.code, [t.id for t in model.tokenize(w.lower().translate(spelled))]).tobytes()
        rest = list(units - words)
        for u, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[u] = array(self.code, e.ids).tobytes()
        self.known.update({p: b"".join(self.known[u] for u in ps) for p, ps in parts.items()})


def _hashed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit mix of integer keys (the finaliser of SplitMix64 after adding a multiple of its constant)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash over distinct integer keys.

    Level by level, keys that have a cell of the level to themselves are done;
    the others go on to the next level.  A key's slot is the number of taken
    cells before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(x) - x for x in levels]
        self.bases = np.cumsum([0, *[int(x.sum()) for x in levels]])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            cell = _hashed(left, len(levels)) % np.uint64(2 * len(left))
            alone = np.bincount(cell.astype(np.int64), minlength=2 * len(left)) == 1
            levels.append(alone)
            left = left[~alone[cell]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 or any slot for keys that are not among those built from."""
        out = np.full(len(keys), -1, dtype=np.int64)
        for i, taken in enumerate(self.levels):
            cell = _hashed(keys, i) % np.uint64(len(taken))
            here = (out < 0) & taken[cell]
            out[here] = self.bases[i] + self.ranks[i][cell[here]]
        return out


class ShardIndex:
    """Where each document of a shard lies; documents of equal keys follow one another."""

    FINGERPRINT_SEED = 1 << 20

    def __init__(self, keys: np.ndarray, keyed: np.ndarray, starts: np.ndarray, mph: PerfectHash, slots: dict[str, np.ndarray]):
        self.keys, self.keyed, self.starts, self.mph, self.slots = keys, keyed, starts, mph, slots

    @classmethod
    def build(cls, ids: list[int | None], lengths: list[int]) -> ShardIndex:
        keyed = np.array([i is not None for i in ids], dtype=bool)
        keys = np.array([i or 0 for i in ids], dtype=np.int64)
        rows = np.flatnonzero(keyed)
        distinct, first, times = np.unique(keys[rows], return_index=True, return_counts=True)
        mph = PerfectHash.build(distinct)
        at = mph.slots(distinct)
        slots = {k: np.zeros(len(distinct), dtype=t) for k, t in (("fingerprint", "<u4"), ("row", "<u4"), ("times", "<u4"))}
        slots["fingerprint"][at] = cls.fingerprint(distinct)
        slots["row"][at], slots["times"][at] = rows[first], times
        return cls(keys, keyed, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))), mph, slots)

    @classmethod
    def fingerprint(cls, keys: np.ndarray) -> np.ndarray:
        return (_hashed(keys, cls.FINGERPRINT_SEED) >> np.uint64(32)).astype("<u4")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The first row of each key, -1 for keys that the shard does not hold."""
        if not len(self.slots["row"]):
            return np.full(len(keys), -1, dtype=np.int64)
        slot = self.mph.slots(keys)
        right = (slot >= 0) & (self.slots["fingerprint"][slot] == self.fingerprint(keys))
        return np.where(right, self.slots["row"][slot].astype(np.int64), -1)

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, keys=self.keys, keyed=self.keyed, starts=self.starts, sizes=np.array([len(x) for x in self.mph.levels], dtype=np.int64),
                 levels=np.packbits(np.concatenate([np.zeros(0, bool), *self.mph.levels])), **self.slots)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> ShardIndex:
        x = np.load(io.BytesIO(data))
        bits = np.unpackbits(x["levels"], count=int(x["sizes"].sum())).astype(bool)
        levels = np.split(bits, np.cumsum(x["sizes"])[:-1]) if len(x["sizes"]) else []
        return cls(x["keys"], x["keyed"], x["starts"], PerfectHash(levels), {k: x[k] for k in ("fingerprint", "row", "times")})


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, shard_tokens: int = 16_000_000) -> None:
    """Encode every document of ``docs`` (doc_id, text) into shards under ``folder``.

    Null texts count as empty and have just the end id.  Documents without an
    id come first and cannot be looked up by key.  Repeated rows are all
    written, one after another.
    """

    def write(batches):
        encoder, part = WordEncoder(tokenizer_file), TaskContext.get().partitionId()
        end, width = np.array([end_id], dtype=encoder.dtype).tobytes(), encoder.dtype.itemsize
        rows = ((i, t) for b in batches for i, t in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()))
        row, number = next(rows, None), 0
        while row:
            name, ids, lengths, tokens = f"{part:06d}-{number:06d}", [], [], 0
            with output_file(f"{folder}/shards/{name}.bin") as payload:
                while row and tokens < shard_tokens:
                    data = encoder.encode(row[1] or "") + end
                    payload.write(data)
                    ids.append(row[0])
                    lengths.append(len(data) // width)
                    tokens += lengths[-1]
                    row = next(rows, None)
            with output_file(f"{folder}/shards/{name}.idx") as index:
                index.write(ShardIndex.build(ids, lengths).dump())
            known = [i for i in ids if i is not None]
            values = [part, number, name, width, len(ids), tokens, min(known, default=None), max(known, default=None)]
            yield pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, values))], schema=SCHEMA)
            number += 1

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


SCHEMA = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("name", pa.string()), ("id_bytes", pa.int32()),
                    ("documents", pa.int64()), ("tokens", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64())])


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shards in order, with ``start``: the ids in all shards before."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def token_ids(folder: str, shard: dict, keys: list[int]) -> list[np.ndarray | None]:
    """The ids of the documents of ``keys`` in one shard (a row of the manifest), None for keys it lacks."""
    with open_input(f"{folder}/shards/{shard['name']}.idx") as f:
        index = ShardIndex.load(f.read())
    out: list[np.ndarray | None] = []
    with open_input(f"{folder}/shards/{shard['name']}.bin") as payload:
        for row in index.find(np.array(keys, dtype=np.int64)).tolist():
            if row >= 0:
                a, b = (int(x) * shard["id_bytes"] for x in index.starts[row:row + 2])
                payload.seek(a)
            out.append(np.frombuffer(payload.read(b - a), dtype=f"<u{shard['id_bytes']}") if row >= 0 else None)
    return out


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every stored document, read back from the shards.

    Each document is found through the index by its key; ids_crc32 is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    shards = read_manifest(spark, folder).select("name", "id_bytes", "start").orderBy("start")

    def read(batches):
        for shard in (s for b in batches for s in b.to_pylist()):
            with open_input(f"{folder}/shards/{shard['name']}.idx") as f:
                index = ShardIndex.load(f.read())
            rows = np.arange(len(index.keys))
            found = np.where(index.keyed, index.find(index.keys), rows)
            # Documents of one key follow one another, and the index names the first.
            new = np.concatenate(([True], (index.keys[1:] != index.keys[:-1]) | ~index.keyed[1:] | ~index.keyed[:-1]))[:len(rows)]
            if not np.array_equal(found, np.maximum.accumulate(np.where(new, rows, 0))):
                raise ValueError(f"shard {shard['name']}: the index does not lead to its documents")
            with open_input(f"{folder}/shards/{shard['name']}.bin") as payload:
                sums = []
                for n in np.diff(index.starts).tolist():
                    data = payload.read(n * shard["id_bytes"])
                    if len(data) != n * shard["id_bytes"]:
                        raise ValueError(f"shard {shard['name']} is too short")
                    sums.append(zlib.crc32(np.frombuffer(data, dtype=f"<u{shard['id_bytes']}").astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(index.keys, mask=~index.keyed), pa.array(index.starts[:-1] + shard["start"]),
                 pa.array(np.diff(index.starts)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = shards.repartition(max(1, spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
