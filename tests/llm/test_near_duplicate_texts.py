from __future__ import annotations

import random

import xxhash

from sketchgrid.llm.simhash import simhash_groups

DOCS = "doc_id long, text string, fingerprint string, component_id int"


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints: dict[int, int], most: int) -> dict[int, int]:
    """Smallest reachable id of each, by comparing all pairs until nothing changes."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= most and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_match_all_pairs(rows):
    draw = random.Random(5)
    word = lambda: draw.choice("ab cd ef gh ij kl mn op qr st uv wx yz Äö ñandú".split())
    texts = [None, "", " \n\t", "one", "One", "two words", "É É É"] + [" ".join(word() for _ in range(40)) for _ in range(15)]
    for base in texts[7:]:  # copies with one word changed
        words = base.split()
        texts += [" ".join([*words[:k], "changed", *words[k + 1:]]) for k in (0, 20, 39)]
    texts.append(" ".join(word() for _ in range(60_000)))
    docs = rows(DOCS, *[(i + 1, t, "x", 0) for i, t in enumerate(texts)])
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash_groups(docs).collect()}
    prints = {i + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: p for i, (p, _) in got.items()} == prints
    assert {i: g for i, (_, g) in got.items()} == groups(prints, 3)


def test_wider_distances_use_more_segments(rows):
    draw = random.Random(8)
    docs = rows(DOCS, *[(i, " ".join(draw.choice("abcdefg") for _ in range(12)), None, None) for i in range(300)])
    got = simhash_groups(docs, shingle_words=1, max_bits=6).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in got}
    assert {r["doc_id"]: r["component_id"] for r in got} == groups(prints, 6)


def test_repeated_rows_missing_ids_and_no_rows(rows):
    docs = rows(DOCS, (7, "a b c d", None, None), (7, "a b c d", None, None), (None, "a b c d", None, None))
    assert sorted(((r["doc_id"] or 0), r["component_id"]) for r in simhash_groups(docs).collect()) == [(0, 7), (7, 7), (7, 7)]
    assert simhash_groups(rows(DOCS)).collect() == []
