"""SentencePiece encoding and decoding of merge-type (BPE) vocabularies.

A text is cut into symbols of one character each.  An agenda holds every pair of
neighbouring symbols that together are a piece, best score first and leftmost
first among equals.  The pair on top is merged and its new neighbours join the
agenda, until none is left.  Characters without a piece become byte pieces.

No piece reaches across certain places, such as from a letter to a full stop or
to the next word, so a text is cut there first and each distinct chunk is merged
once per task.  Which places these are follows from the vocabulary.  In every
Arrow batch the chunks met for the first time are also encoded by the
sentencepiece library, and a difference stops the job.

The model file is read where the job is started and travels with its tasks.
Models of another type, without byte pieces, with pieces defined by a user or
with a table that rewrites characters are refused.

Null texts count as empty, and an empty text has no ids.  Null ids decode to an
empty text.  Repeated rows come back as often as they occur.
"""

from __future__ import annotations

import codecs
import heapq
import operator
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for a space inside pieces
BREAK = "\n"  # parts chunks when the library checks them
MOST_CHUNKS = 500_000  # remembered by a worker, in about 120 MB
LONGEST_KEPT = 64  # characters of a chunk that is worth remembering

codecs.register_error("one-mark-a-byte", lambda e: ("�" * (e.end - e.start), e.end))


def _chunk_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Matches the longest stretches that a piece may lie in, leading spaces included."""
    parent: dict[str, str] = {}

    def top(c: str) -> str:
        parent.setdefault(c, c)
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for piece in pieces:
        word = piece.lstrip(SPACE)
        if SPACE in word:  # spaces join whatever stands around them
            return re.compile(".+", re.DOTALL)
        for a, b in zip(word, word[1:]):
            parent[top(a)] = top(b)
    together: dict[str, list[str]] = {}
    for c in parent:
        together.setdefault(top(c), []).append(c)
    runs = ["[" + "".join(map(re.escape, sorted(cs))) + "]+" for cs in sorted(together.values(), key=len, reverse=True)]
    return re.compile(f"{SPACE}*(?:{'|'.join([*runs, f'[^{SPACE}]'])})|{SPACE}+")


class PieceCodec:
    """Encodes texts to piece ids and decodes ids to texts, for one model (the bytes of its file)."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        usable = {kind.NORMAL, kind.BYTE, kind.CONTROL, kind.UNKNOWN}
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
                or spec.trainer_spec.treat_whitespace_as_suffix or spec.normalizer_spec.precompiled_charsmap
                or any(p.type not in usable for p in spec.pieces)):
            raise ValueError("only plain BPE models with byte pieces can be used")
        self.library = SentencePieceProcessor(model_proto=model)
        normal = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kind.NORMAL}
        order = {s: r for r, s in enumerate(sorted({spec.pieces[i].score for i in normal.values()}, reverse=True))}
        self.ids, self.rank = normal, {p: order[spec.pieces[i].score] for p, i in normal.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.chunks = _chunk_pattern(normal)
        self.known: dict[str, bytes] = {}
        self.prefixed = spec.normalizer_spec.add_dummy_prefix
        self.surfaces: list[bytes | None] = [p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        for i, p in enumerate(spec.pieces):
            if p.type == kind.UNKNOWN:
                self.surfaces[i] = spec.trainer_spec.unk_surface.encode()
            elif p.type == kind.CONTROL:
                self.surfaces[i] = None
        for b, i in enumerate(self.bytes):
            self.surfaces[i] = bytes([b])
        self.spaced = {i for p, i in normal.items() if p.startswith(SPACE)}
        self.controls = np.array([i for i, s in enumerate(self.surfaces) if s is None])

    def merge(self, chunk: str) -> list[int]:
        """The ids of one chunk, by merging its symbols pair by pair in order of score."""
        parts: list[str] = list(chunk)
        rank, end = self.rank, len(parts)
        agenda = [(rank[p], i, p) for i, p in enumerate(map(operator.add, parts, parts[1:])) if p in rank]
        heapq.heapify(agenda)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not parts[i] or j == end or parts[i] + parts[j] != pair:
                continue  # one of the two has been merged since
            parts[i], parts[j] = pair, ""
            k, h = after[j], before[i]
            after[i] = k
            if k < end:
                before[k] = i
                if (new := pair + parts[k]) in rank:
                    heapq.heappush(agenda, (rank[new], i, new))
            if h >= 0 and (new := parts[h] + pair) in rank:
                heapq.heappush(agenda, (rank[new], h, new))
        ids, out = self.ids, []
        for p in parts:
            if p in ids:
                out.append(ids[p])
            else:
                out += [self.bytes[b] for b in p.encode()]
        return out

    def _check(self, chunks: list[str], found: list[list[int]]) -> None:
        """Compare with the library, which gets all chunks in one text with breaks between them."""
        ids = self.library.encode("".join(BREAK + c for c in chunks), num_threads=1)
        own = self.merge(SPACE) if self.prefixed else []
        gap = self.merge(BREAK)
        for f in found:
            own += gap + f
        if ids != own:
            raise ValueError("the merged pieces differ from those of the sentencepiece library")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        cut = [self.chunks.findall(n) for n in self.library.normalize([t or "" for t in texts])]
        if len(self.known) > MOST_CHUNKS:
            self.known = {}
        new = list({c for cs in cut for c in cs if c not in self.known})
        found = [self.merge(c) for c in new]
        if new:
            self._check(new, found)
        fresh = {c: array("i", f).tobytes() for c, f in zip(new, found)}
        self.known |= fresh
        out = [b"".join(map(self.known.__getitem__, cs)) for cs in cut]
        for c in fresh:
            if len(c) > LONGEST_KEPT:
                del self.known[c]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become one U+FFFD each."""
        parts = np.split(ids, np.flatnonzero(np.isin(ids, self.controls))) if len(self.controls) else [ids]
        # Control pieces have no text, but part the bytes around them.
        text = "".join(b"".join([self.surfaces[i] or b"" for i in p.tolist()]).decode("utf-8", "one-mark-a-byte") for p in parts)
        first = next((i for i in ids.tolist() if self.surfaces[i] is not None), None)
        return text[1:] if self.prefixed and first in self.spaced else text


_codecs: dict[bytes, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """The codec of ``model``, kept with its chunks while a worker lives."""
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = PieceCodec(model)
    return _codecs[model]


ROWS_AT_ONCE = 1000


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ids (array of int) of every document of ``docs`` (doc_id, text)."""
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches):
        codec = _codec(model)
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            ids = codec.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *[len(i) // 4 for i in ids]], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids stand for."""
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches):
        codec = _codec(model)
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            none = np.zeros(0, dtype=np.int32)
            texts = [codec.decode(s.values.to_numpy() if s.is_valid else none) for s in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
