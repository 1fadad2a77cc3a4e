from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sketchgrid.llm.spelling import WordIndex, near_words, spelling_variants

DOCS = "doc_id long, text string, word int, n int"


def near(a: str, b: str) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced character."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    around = {w: [x for x in counts if near(w, x)] for w in counts}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_texts() -> list[str | None]:
    """Texts of words over few letters, most of them near others, some in chains of growing frequency."""
    draw = random.Random(11)
    words = ["".join(draw.choice("abÀß") for _ in range(draw.randint(5, 9))) for _ in range(250)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "bbbbbb", "x" * 3000, "x" * 3001, "Straße", "Übung×÷"]
    texts: list[str | None] = [None, "", "... 123"]
    for w in words:
        texts.append(", ".join(draw.choice([w, w.upper() if w.isascii() else w]) for _ in range(draw.choice([1, 5, 6, 30, 160, 900]))))
    texts += [" ".join([w] * n) for w, n in (("chained", 5), ("chainez", 30), ("chainzez", 160), ("chaizzez", 900))]
    return texts


def test_variants_match_all_pairs(rows):
    texts = made_up_texts()
    got = spelling_variants(rows(DOCS, *[(i, t, 0, 0) for i, t in enumerate(texts)])).collect()
    want = plain_variants(texts)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(root not in (form, word) for word, form, root, *_ in want)


@pytest.mark.parametrize("block_words", [10, 100])
def test_crowded_halves_are_cut_without_losing_words(rows, block_words):
    draw = random.Random(2)
    words = list({"common" + "".join(draw.choice("ab") for _ in range(draw.randint(1, 7))) for _ in range(300)})
    table = rows("word string, n long", *[(w, i % 7) for i, w in enumerate(words)])
    got = {r["word"]: r["n_near"] for r in near_words(table, block_words).collect()}
    assert got == {w: n for w in words if (n := sum(near(w, x) for x in words))}


def test_a_match_is_an_interval_of_the_index():
    index = WordIndex(["banana", "bandana", "cabana", "ana"])
    low, high = 0, 4
    for sign in reversed("ana"):
        low, high = (int(x) for x in index.extend(low, high, index.codes(sign)[0]))
    assert high - low == 4  # all four end in "ana"


def test_no_words(rows):
    assert spelling_variants(rows(DOCS)).collect() == []
    assert spelling_variants(rows(DOCS, (1, None, 0, 0), (1, "short words", 0, 0))).collect() == []
