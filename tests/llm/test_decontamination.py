from __future__ import annotations

import random
import re

from sketchgrid.llm.decontamination import contaminated

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id int"


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def shingles(words: list[str], width: int) -> set:
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()


def test_matches_are_those_of_all_pairs(rows):
    draw = random.Random(3)
    words = lambda n: [draw.choice("red blue green one two three four ñ über".split()) + str(draw.randrange(40)) for _ in range(n)]
    items = [words(n) for n in (1, 3, 4, 5, 6, 9, 12, 20, 33, 60)]
    docs = [words(draw.randrange(0, 400)) for _ in range(40)]
    for k, item in enumerate(items * 5):  # whole, cut short or changed in places
        copy = list(item[:max(1, len(item) - k % 4 * len(item) // 12)])
        if k % 3 == 0:
            copy[len(copy) // 2] = "other"
        docs.append(docs[k % 40][:50] + copy + words(30) if k % 5 else copy)
    texts = [None, "", "... !"] + [", ".join(d).upper() if i % 2 else " ".join(d) for i, d in enumerate(docs)]
    benchmark = [None, "", "?"] + [" ".join(i) for i in items]
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(benchmark):
            width = min(5, len(split(item)))
            there, asked = shingles(split(text), width), shingles(split(item), width)
            if asked and len(there & asked) / len(asked) >= 0.8:
                want[d, i] = len(there & asked)
    assert len(want) >= 15
    got = contaminated(rows(DOCS, *[(i, t, "x") for i, t in enumerate(texts)]), rows(ITEMS, *[(i, t, 0) for i, t in enumerate(benchmark)]))
    assert {(r["doc_id"], r["item_id"]): r["n_shared"] for r in got.collect()} == want


def test_repeated_rows_match_once_and_missing_ids_never(rows):
    text = "one two three four five six"
    docs = rows(DOCS, (1, text, None), (1, text, None), (None, text, None))
    items = rows(ITEMS, (5, text, None), (5, text, None), (None, text, None))
    assert [(r["doc_id"], r["item_id"], r["containment"]) for r in contaminated(docs, items).collect()] == [(1, 5, 1.0)]
    assert contaminated(rows(DOCS), items).collect() == [] == contaminated(docs, rows(ITEMS)).collect()


def test_short_items_are_found_inside_longer_documents(rows):
    docs = rows(DOCS, (1, "before it, who wrote Hamlet? and after it", None), (2, "who once wrote hamlet", None), (3, "Who wrote Hamlet", None))
    got = contaminated(docs, rows(ITEMS, (7, "Who wrote Hamlet?", None))).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_shingles"], r["containment"]) for r in got) == [(1, 7, 1, 1.0), (3, 7, 1, 1.0)]
