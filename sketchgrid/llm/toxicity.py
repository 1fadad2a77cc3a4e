"""Toxicity scores from the nearest labelled examples.

A document's score comes from the labelled examples most like it: votes of
the nearest examples by exact TF-IDF cosine, weighted by nearness, with the
examples themselves as evidence.

1. *Examples*: a bounded sample of the labelled documents
   (``max_examples``, default 10,000).  Near copies of one label, whose word
   shingles are similar to 0.8 or more, count once.
2. *Terms*: every word of every example, clean ones too.
3. *Statistics*: one pass over every document counts in how many each term
   stands, so inverse document frequencies cover the whole corpus.  A term
   weighs the more, the more surely it tells toxic from clean examples (by the
   log-likelihood ratio of its presence); no term weighs less than its inverse
   document frequency.
4. *Search*: an inverted index with block maxima holds every example under each
   of its terms (:class:`ExampleIndex`).  The result is the exact top k.

The index is bounded by ``max_examples``, whatever the size of the corpus, and
so may travel to every task.  Words that no example has cannot tell examples
apart and are not part of the vectors.

Edge cases: null and empty texts score the toxic share of the examples that
have no words either, or 0 if there are none.  Texts that share no word with
any example score the toxic share of all examples.  Without labelled examples
every score is 0.  Repeated rows are scored alike.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchgrid import paths

WORD = re.compile(r"[^\W\d_]+")
RESULT = "doc_id long, score double, evidence array<long>"


def count_words(text: str | None) -> Counter[str]:
    return Counter(WORD.findall((text or "").lower()))


COMMON_TERMS = 512
BLOCK_EXAMPLES = 256
DOCUMENTS_AT_ONCE = 128
ROUNDING = 1e-5  # how far sums of 32-bit products may be off


class ExampleIndex:
    """Exact top-k cosine over example vectors, by an inverted index with block maxima.

    Example i has ``terms[ends[i]:ends[i + 1]]``, each as often as ``counts`` says;
    ``weights`` gives each term's weight.  Examples with equal vectors share one
    entry that holds how many they are and how many are toxic.

    Entries of like length stand together in blocks.  The few terms that most
    examples have are kept as one matrix per block, with each term's largest value in
    it; all others as postings.  The postings are summed first.  A block is visited
    only if its best sum and its maxima could reach the k nearest; what remains near
    the k-th is then compared exactly.
    """

    def __init__(self, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray, toxic: np.ndarray, ids: np.ndarray, weights: np.ndarray):
        entries: dict[bytes, list] = {}
        for i, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            order = np.argsort(terms[start:end])
            vector = np.stack([terms[start:end][order], counts[start:end][order]]).astype(np.int32)
            e = entries.setdefault(vector.tobytes(), [0, 0, ids[i]])
            e[:] = e[0] + 1, e[1] + toxic[i], min(e[2], ids[i])
        n, bad, _ = entries.pop(b"", (0, 0, None))
        self.base = float(np.mean(toxic)) if len(toxic) else 0.0
        self.score_without_terms = bad / n if n else 0.0
        vectors = sorted(entries, key=len)
        self.sizes, self.toxic, self.ids = (np.array([entries[v][i] for v in vectors], dtype=kind) for i, kind in enumerate((float, float, np.int64)))
        pairs = [np.frombuffer(v, dtype=np.int32).reshape(2, -1) for v in vectors]
        self.ends = np.cumsum([0, *[p.shape[1] for p in pairs]])
        self.terms, self.counts = np.concatenate([np.zeros((2, 0), dtype=np.int32), *pairs], axis=1)
        self.weights = weights

    def _open(self) -> None:
        """Lay out matrices and postings, once in each process that searches."""
        size, n = len(self.weights), len(self.ids)
        self.values = (1 + np.log(self.counts)) * self.weights[self.terms]
        where = np.repeat(np.arange(n), np.diff(self.ends))
        self.values /= np.sqrt(np.bincount(where, self.values**2, n))[where]
        having = np.bincount(self.terms, minlength=size)
        common = np.argsort(-having, kind="stable")[:COMMON_TERMS]
        self.column = np.full(size, -1)
        self.column[common] = np.arange(len(common))
        column = self.column[self.terms]
        self.matrix = np.zeros((n, len(common)), dtype=np.float32)
        self.matrix[where[column >= 0], column[column >= 0]] = self.values[column >= 0]
        self.firsts = np.arange(0, n, BLOCK_EXAMPLES)
        self.most = np.maximum.reduceat(self.matrix, self.firsts, axis=0).T if n else self.matrix.T
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(self.terms[rare], kind="stable")]
        self.at, self.of = where[rare], self.values[rare]
        self.starts = np.searchsorted(self.terms[rare], np.arange(size + 1))

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(sorted(counts), dtype=np.int64)
        v = (1 + np.log([counts[t] for t in terms.tolist()])) * self.weights[terms]
        return terms, v / (np.linalg.norm(v) or 1.0)

    def nearest(self, queries: list[dict[int, int]], k: int) -> list[list[tuple[float, int]]]:
        """For each query the k entries of largest cosine as (cosine, entry), ties by entry."""
        if not hasattr(self, "values"):
            self._open()
        n = len(self.ids)
        if not n:
            return [[] for _ in queries]
        vectors = [self.vector(q) for q in queries]
        scores = np.zeros((len(queries), n), dtype=np.float32)
        common = np.zeros((len(queries), self.matrix.shape[1]), dtype=np.float32)
        for i, (terms, v) in enumerate(vectors):
            column = self.column[terms]
            common[i, column[column >= 0]] = v[column >= 0]
            terms, v = terms[column < 0], v[column < 0]
            starts, ends = self.starts[terms], self.starts[terms + 1]
            parts = [slice(a, b) for a, b in zip(starts.tolist(), ends.tolist())]
            if parts:
                scores[i] = np.bincount(np.concatenate([self.at[p] for p in parts]),
                                        np.concatenate([self.of[p] for p in parts]) * np.repeat(v, ends - starts), n)
        least = np.partition(scores, -k, axis=1)[:, -k] if n > k else np.zeros(len(queries), dtype=np.float32)
        reach = np.maximum.reduceat(scores, self.firsts, axis=1) + common @ self.most
        for b, first in enumerate(self.firsts.tolist()):
            visit = np.flatnonzero(reach[:, b] >= least - ROUNDING)
            block = slice(first, first + BLOCK_EXAMPLES)
            scores[visit, block] += common[visit] @ self.matrix[block].T
        if n > k:
            least = np.partition(scores, -k, axis=1)[:, -k]
        query, out = np.zeros(len(self.weights)), []
        for row, floor, (terms, v) in zip(scores, least, vectors):
            query[terms] = v
            found = []
            for e in np.flatnonzero((row >= floor - ROUNDING) & (row > 0)).tolist():
                own = slice(self.ends[e], self.ends[e + 1])
                found.append((round(float(self.values[own] @ query[self.terms[own]]), 12), e))
            query[terms] = 0.0
            out.append(sorted(found, key=lambda f: (-f[0], f[1]))[:k])
        return out

    def score(self, queries: list[dict[int, int]], k: int = 15) -> list[tuple[float, list[int]]]:
        """Toxic share of the nearest examples' votes, and the nearest examples' ids, for each query.

        A vote weighs cosine / (distance + 0.1); one vote of weight 1 for the
        share among all examples keeps thin evidence near that share.
        """
        out = []
        for near in self.nearest(queries, k):
            vote = np.array([s / (1.1 - s) for s, _ in near])
            at = [e for _, e in near]
            share = (vote @ self.toxic[at] + self.base) / (vote @ self.sizes[at] + 1) if near else self.base
            out.append((float(min(max(share, 0.0), 1.0)), self.ids[at[:5]].tolist()))
        return out


def likelihood_ratios(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How surely each term tells toxic from clean examples; 0 if it does not.

    ``toxic`` and ``clean`` hold how many examples of each class have the term.
    """
    a, b = toxic.astype(float), clean.astype(float)
    n = max(n_toxic + n_clean, 1)
    part = lambda x, e: np.where(x > 0, x * np.log(np.maximum(x, 1e-12) / np.maximum(e, 1e-12)), 0.0)
    return np.maximum(0.0, 2 * (part(a, (a + b) * n_toxic / n) + part(b, (a + b) * n_clean / n)
                                + part(n_toxic - a, (n - a - b) * n_toxic / n) + part(n_clean - b, (n - a - b) * n_clean / n)))


def shingles(text: str | None) -> list[int]:
    """32-bit hashes of every three words in a row, each once; of all words if there are fewer."""
    words = WORD.findall((text or "").lower())
    return list({zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))})


def without_near_copies(texts: list[np.ndarray], labels: list[int], similarity: float = 0.8) -> list[int]:
    """Positions of the texts that are no near copy of an earlier one that stays.

    ``texts`` holds the distinct shingles of each.  Near copies have equal
    labels and a Jaccard similarity of at least ``similarity``.  Two such texts
    share one of their rarest shingles, so only texts that do are compared.
    """
    values, times = np.unique(np.concatenate([*texts, np.zeros(0, dtype=np.int32)]), return_counts=True)
    times = times.astype(np.int32)
    kept: dict[int, np.ndarray] = {}
    having: dict[int, list[int]] = {}  # texts by one of their rarest shingles and their label
    for i, (text, label) in enumerate(zip(texts, labels)):
        own = np.searchsorted(values, text)
        own = own[np.lexsort((own, times[own]))].astype(np.int32)
        rarest = own[:len(own) - math.ceil(similarity * len(own) - 1e-9) + 1]
        rarest = [2 * x + label for x in rarest[times[rarest] > 1].tolist()]  # the others stand in no other text
        near = {j for x in rarest for j in having.get(x, ())}
        sizes = ((len(np.intersect1d(kept[j], own, assume_unique=True)), len(kept[j])) for j in near)
        if not any(both >= similarity * (len(own) + other - both) - 1e-9 for both, other in sizes):
            kept[i] = own
            for x in rarest:
                having.setdefault(x, []).append(i)
    return list(kept)


class WordNumbers:
    """Words by number; the dictionary is made in the tasks that look words up."""

    def __init__(self, words: pa.Array):
        self.words = words

    def known(self) -> dict[str, int]:
        if not hasattr(self, "numbers"):
            self.numbers = {w: i for i, w in enumerate(self.words.to_pylist())}
        return self.numbers


def _example_words(batches):
    """The words and shingles (as signed integers) of each example, in small batches."""
    for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
        texts = batch.column("text").to_pylist()
        found = [count_words(t) for t in texts]
        signed = [np.array(shingles(t), dtype=np.uint32).view(np.int32) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), pa.array([list(f) for f in found], pa.list_(pa.string())),
             pa.array([list(f.values()) for f in found], pa.list_(pa.int32())), pa.array(signed, pa.list_(pa.int32()))],
            ["doc_id", "toxic", "words", "counts", "shingles"])


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """At most ``max_examples`` labelled texts in hash order of their ids, as doc_id, toxic and text.

    ``labels`` holds doc_id and toxic (0 or 1).  A document labelled more than
    once counts as toxic if any label says so, and rows that share a doc_id are
    one example.
    """
    sample = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return docs.join(F.broadcast(sample), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, neighbours: int = 15) -> DataFrame:
    """doc_id, score (0 to 1) and evidence (ids of the nearest examples) for every document.

    ``docs`` needs doc_id and text; other columns are ignored.  ``labels``
    needs doc_id and toxic, and holds only what may be learnt from.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", "text")
    examples = sample_examples(docs, labels.select("doc_id", "toxic"), max_examples)
    examples = examples.mapInArrow(_example_words, "doc_id long, toxic int, words array<string>, counts array<int>, shingles array<int>")
    examples = paths.save_table(examples, "toxicity-examples")
    # The driver holds the shingles of all examples first, then the words of those that stay.
    table = examples.select("doc_id", "toxic", "shingles").orderBy("doc_id").toArrow()
    toxic, ids = (table[c].to_numpy() for c in ("toxic", "doc_id"))
    stays = np.zeros(len(ids), dtype=bool)
    stays[without_near_copies([s.values.to_numpy() for s in table["shingles"]], toxic.tolist())] = True
    del table
    table = examples.select("doc_id", "words", "counts").orderBy("doc_id").toArrow()
    lengths = pc.list_value_length(table["words"]).to_numpy()
    own = np.repeat(stays, lengths)
    counts = pc.list_flatten(table["counts"]).to_numpy()[own]
    encoded = pc.list_flatten(table["words"]).dictionary_encode().unify_dictionaries().combine_chunks()
    del table
    toxic, ids, ends = toxic[stays], ids[stays], np.concatenate(([0], np.cumsum(lengths[stays])))
    terms, of = encoded.indices.to_numpy()[own], np.repeat(toxic, np.diff(ends))
    number = context.broadcast(WordNumbers(encoded.dictionary))
    size = len(encoded.dictionary)
    del encoded

    def count_documents(batches):
        known, found, n = number.value.known(), np.zeros(size, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found[[known[w] for w in set(WORD.findall((text or "").lower())) if w in known]] += 1
            n += batch.num_rows
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *there], pa.int32()), pa.array([n, *found[there]], pa.int64())], ["term", "n"])

    # The number of all documents stands under term -1.
    seen = docs.select("text").mapInArrow(count_documents, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(size + 1)
    frequency[seen["term"].to_numpy()] = seen["n"].to_numpy()
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    having = [np.bincount(terms[of == t], minlength=size) for t in (1, 0)]
    weights = idf * (1 + likelihood_ratios(*having, int(toxic.sum()), int(len(toxic) - toxic.sum())))
    del of, having
    pa.default_memory_pool().release_unused()
    index = context.broadcast(ExampleIndex(ends, terms, counts, toxic, ids, weights))

    def score(batches):
        known = number.value.known()
        for batch in (b.slice(i, DOCUMENTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, DOCUMENTS_AT_ONCE)):
            found = [count_words(t) for t in batch.column("text").to_pylist()]
            scored = index.value.score([{known[w]: n for w, n in f.items() if w in known} for f in found], neighbours)
            scored = [s if f else (index.value.score_without_terms, []) for s, f in zip(scored, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([s for s, _ in scored], pa.float64()),
                 pa.array([e for _, e in scored], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return docs.mapInArrow(score, RESULT)
