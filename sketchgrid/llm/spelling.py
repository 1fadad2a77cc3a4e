"""Groups spelling variants of the words of a corpus.

Two words are *near* if they differ by exactly one inserted, deleted or replaced
character.  A word's *form* is its most frequent near word, if that is clearly
more frequent than the word itself; following forms to the last gives its *root*.

Near words are found by search schemes for one error on a bidirectional FM-index.
The vocabulary, its words delimited, is indexed in both directions.  A word is cut
in two.  Each search matches one half exactly and extends across the other, which
may hold the one error: the first half to the right in one index, the second half
to the left in the other.  A state of a search is an interval of suffix ranks, so
words with a common beginning are followed together, and the interval at the final
delimiter is the rank of the word found.

Scale: words are counted in each task before any shuffle.  The vocabulary is then
cut into blocks so that a word meets, in the block of its half, every word that has
the same half.  A half that very many words share is cut further, and every part of
its words meets every part.  A block answers with one row per word, not with pairs.

Odd rows: null and empty texts have no words.  Repeated rows count as often as they
occur.  An empty table has no words.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchgrid import paths

WORD = re.compile("[a-zA-Z\u00C0-\u00FF]+")
BLOCK_WORDS = 20_000
QUERIES_AT_ONCE = 5_000
MOST_WORDS_COUNTED = 500_000


def count_words(docs: DataFrame) -> DataFrame:
    """word and n: how often each run of Latin letters occurs in the texts, A-Z in lower case.

    Tasks add up the words of their documents, and pass the counts on when memory fills.
    """

    def run(batches):
        counts: Counter[str] = Counter()
        for texts in (b.column(0).slice(i, 100) for b in batches for i in range(0, b.num_rows, 100)):
            for text in texts.to_pylist():
                counts.update(WORD.findall((text or b"").lower().decode()))
            if len(counts) > MOST_WORDS_COUNTED:
                yield _counted(counts)
                counts.clear()
        yield _counted(counts)

    # Bytes have no case but that of A-Z.
    return docs.select(F.col("text").cast("binary")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


class WordIndex:
    """FM-index of a set of words, each closed by a delimiter.

    Its rows are the rotations of the delimited words in order.  Those that begin
    with a delimiter come first, one for each word, in the order of the words.
    Extending a match by one character is a binary search among the rows sorted by
    the character before them.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        lengths = np.fromiter(map(len, self.words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths)
        starts = ends - lengths
        text = np.frombuffer("".join("\0" + w for w in self.words).encode("utf-32-le"), dtype=np.uint32)
        self.signs, codes = np.unique(text, return_inverse=True)
        self.size = len(text)
        word_of = np.repeat(np.arange(len(words)), lengths)
        offset = np.arange(self.size) - starts[word_of]
        rank, step = codes.astype(np.int64), 1
        while True:  # rotations in order of their first 1, 2, 4 ... characters
            ahead = rank[starts[word_of] + (offset + step) % lengths[word_of]]
            _, rank = np.unique(rank * (self.size + 1) + ahead, return_inverse=True)
            if rank.max(initial=0) == self.size - 1 or step > lengths.max(initial=0) * 2:
                break
            step *= 2
        rows = np.argsort(rank)
        before = starts[word_of] + (offset - 1) % lengths[word_of]
        self.last = codes[before[rows]].astype(np.int64)  # the character before each rotation
        self.keys = np.sort(self.last * self.size + np.arange(self.size))

    def codes(self, text: str) -> np.ndarray:
        """Each character's number in the index, -1 for characters that no word has."""
        chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        at = np.searchsorted(self.signs, chars)
        return np.where(self.signs[np.minimum(at, len(self.signs) - 1)] == chars, at, -1)

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of rotations that have ``code`` before what those of [low, high) match."""
        return np.searchsorted(self.keys, code * self.size + low), np.searchsorted(self.keys, code * self.size + high)

    def spread(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every character that stands before some row of each interval, as (interval, code), each once."""
        signs, width = len(self.signs), high - low
        narrow = np.flatnonzero(width <= signs)
        of = np.repeat(narrow, width[narrow])
        row = np.arange(len(of)) - np.repeat(np.cumsum(width[narrow]) - width[narrow], width[narrow]) + low[of]
        found = np.unique(of * signs + self.last[row])
        wide = np.flatnonzero(width > signs)
        every = (wide[:, None] * signs + np.arange(signs)).ravel()
        a, b = self.extend(low[every // signs], high[every // signs], every % signs)
        every = every[a < b]
        found = np.concatenate([found, every])
        return found // signs, found % signs

    def near(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) numbers of all words one error away that end in the last ``exact`` characters of the query.

        The search runs from the end of each word to its start, so the error lies
        before the exact part.
        """
        lengths = np.fromiter(map(len, queries), np.int64, len(queries))
        text = self.codes("".join("\0" + q for q in queries))
        first = np.cumsum(lengths + 1) - lengths - 1  # of each query's delimiter
        # A state: its query, how many characters are still to match (the delimiter before the word included), its interval.
        clean = (np.arange(len(queries)), lengths + 1, np.zeros(len(queries), np.int64), np.full(len(queries), len(self.words)))
        wrong = tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
        found = []
        while len(clean[0]) or len(wrong[0]):
            free = lengths[clean[0]] + 1 - clean[1] >= exact[clean[0]]  # the exact part is matched
            query, left, low, high = (x[free] for x in clean)
            of, code = self.spread(low, high)
            letter, inside = code > 0, left[of] > 1
            of, code, inside = of[letter], code[letter], inside[letter]
            a, b = self.extend(low[of], high[of], code)
            other = inside & (code != text[first[query[of]] + left[of] - 1])
            lacks = left > 1
            new = [(query[of], left[of], a, b),  # the word has one more character here
                   (query[of][other], left[of][other] - 1, a[other], b[other]),  # or another
                   (query[lacks], left[lacks] - 1, low[lacks], high[lacks])]  # or lacks it
            clean, _ = self._step(clean, text, first)  # a whole word without an error is the query itself
            wrong, ended = self._step(wrong, text, first)
            found.append(ended[0] * len(self.words) + ended[2])
            wrong = tuple(np.concatenate(parts) for parts in zip(wrong, *new))
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
        return pairs // max(len(self.words), 1), pairs % max(len(self.words), 1)

    def _step(self, states: tuple, text: np.ndarray, first: np.ndarray) -> tuple[tuple, tuple]:
        """Match each state's next character; returns the states that go on and those that are whole words."""
        query, left, low, high = states
        code = text[first[query] + left - 1]
        a, b = self.extend(low, high, code)
        there = (code >= 0) & (a < b)
        whole = there & (left == 1)
        on = there & (left > 1)
        return (query[on], left[on] - 1, a[on], b[on]), (query[whole], left[whole], a[whole], b[whole])


def _halves(word: Column) -> list[Column]:
    """Under which halves a word is filed, as side, half, text, exact (characters of the half) and asks.

    A word is one character shorter or longer than some near words, so it is filed
    under the halves of these lengths too; ``asks`` marks the halves of its own.
    Beginnings are matched from the end of the reversed word.
    """
    size, out = F.length(word), []
    for side, text, own in ((0, F.reverse(word), F.floor(size / 2)), (1, word, F.ceil(size / 2))):
        for exact in (own - 1, own, own + 1):
            half = F.right(text, exact.cast("int"))
            out.append(F.struct(F.lit(side).alias("side"), half.alias("half"), text.alias("text"), exact.alias("exact"), (exact == own).alias("asks")))
    return out


def _answers(table: pa.Table) -> pa.Table:
    """For each asking word of a block: how many near words this search finds, and the most frequent one."""
    rows = table.to_pydict()
    side = rows["side"][0]
    turned = (lambda w: w) if side else (lambda w: w[::-1])
    counts = {t: n for t, n, asks in zip(rows["text"], rows["n"], rows["asks"]) if not asks}
    asking = [(t, e) for t, e, asks in zip(rows["text"], rows["exact"], rows["asks"]) if asks]
    out = []
    if counts and asking:
        index = WordIndex(list(counts))
        n = np.array([counts[w] for w in index.words])
        place = np.empty(len(n), dtype=np.int64)
        place[sorted(range(len(n)), key=lambda i: turned(index.words[i]))] = np.arange(len(n))
        for some in (asking[i:i + QUERIES_AT_ONCE] for i in range(0, len(asking), QUERIES_AT_ONCE)):
            texts, exact = [t for t, _ in some], np.array([e for _, e in some])
            query, word = index.near(texts, exact)
            if side:  # words that share the first half too were found by the other search
                begins = [texts[q][:len(texts[q]) - exact[q]] for q in query.tolist()]
                new = np.array([not index.words[w].startswith(b) for w, b in zip(word.tolist(), begins)], dtype=bool)
                query, word = query[new], word[new]
            order = np.lexsort((place[word], -n[word], query))
            asked, start, times = np.unique(query[order], return_index=True, return_counts=True)
            best = word[order][start]
            out += [(turned(texts[q]), k, turned(index.words[w]), int(n[w])) for q, k, w in zip(asked.tolist(), times.tolist(), best.tolist())]
    names = ["word", "n_near", "form", "form_n"]
    return pa.Table.from_pylist([dict(zip(names, r)) for r in out], pa.schema(zip(names, [pa.string(), pa.int64(), pa.string(), pa.int64()])))


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """word, n_near, form and form_n (the near word of largest n, the first of equals) for words that have near words.

    ``words``: word and n, each word once, none empty.
    """
    blocks = max(1, -(-2 * words.count() // block_words))
    filed = words.select("n", F.inline(F.array(*_halves(F.col("word")))))
    # Halves that more words share than a block should hold; hardly any, as words are counted once.
    crowded = filed.groupBy("side", "half").agg(F.ceil(F.count(F.lit(1)) / block_words).alias("cuts")).where(F.col("cuts") > 1)
    cut = filed.join(crowded, ["side", "half"], "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    own, every = F.pmod(F.xxhash64("text"), F.col("cuts")), F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)
    # A crowded half has blocks of its own.
    block = F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("half"), F.lit(blocks))).alias("block")
    alone = F.when(F.col("cuts") > 1, F.col("half")).alias("alone")
    held = cut.select("side", block, alone, own.alias("held"), F.explode(every).alias("asked"), "text", "n", "exact", F.lit(False).alias("asks"))
    asked = cut.where("asks").select("side", block, alone, F.explode(every).alias("held"), own.alias("asked"), "text", "n", "exact", "asks")
    found = held.unionByName(asked).groupBy("side", "block", "alone", "held", "asked").applyInArrow(_answers, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min_by("form", F.struct(-F.col("form_n"), "form")).alias("form"), F.max("form_n").alias("form_n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """word and root for every word with a form (word, form): where following forms ends.

    Each round doubles the steps that a word looks ahead, so there are few rounds.
    """
    links = paths.save_table(forms.select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            return links
        links = paths.save_table(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-links")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of the texts of ``docs``.

    Words have at least ``min_length`` characters and occur at least ``min_count``
    times.  A word's form is its near word of largest n (the first of equals in
    code-point order) if that is at least ``ratio`` times the word's n, else null.
    """
    counted = count_words(docs).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    words = paths.save_table(counted, "spelling-words")
    near = words.join(near_words(words), "word", "left")
    clear = F.col("form_n") >= ratio * F.col("n")
    near = paths.save_table(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("form")).alias("form"),
                                        F.when(clear, F.col("form_n")).alias("form_n")), "spelling-near")
    roots = _last_forms(near.where(F.col("form").isNotNull()))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
