from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from sketchgrid.llm import merkle

DOCS = "doc_id long, source string, text string, place long, tree string, claimed int"


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``leaves`` and the siblings of each leaf, by hashing whole levels."""
    ways = [[] for _ in leaves]
    level, at = leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, a in enumerate(at):
            start = a // 16 * 16
            ways[i] += [d for k, d in enumerate(level[start:start + 16], start) if k != a]
            at[i] = a // 16
        level = [hashed("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
    return level[0], ways


def expected(docs: list[tuple]) -> list[tuple]:
    """doc_id, leaf, subroot, root and proof_sha256 of (doc_id, source, text) rows."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources: dict = {}
    for doc, source, text in docs:
        sources.setdefault(source, []).append((doc is not None, doc or 0, hashed(field(doc) + field(source) + field(text))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: (sorted(sources[s]), *plain_tree([leaf for *_, leaf in sorted(sources[s])])) for s in names}
    root, above = plain_tree([trees[s][1] for s in names])
    return [(doc if known else None, leaf, trees[s][1], root, hashed("".join(way + top)))
            for s, top in zip(names, above) for (known, doc, leaf), way in zip(trees[s][0], trees[s][2])]


def proven(rows, docs: list[tuple], changed: int, levels: int = 3):
    frame = rows(DOCS, *[(*d, 0, "x", 1) for d in docs])
    frame = frame.withColumn("theirs", F.when(F.col("doc_id") == changed, "other").otherwise(F.col("text")))
    return merkle.prove_documents(frame, ["doc_id", "source", "text"], "theirs", levels).collect()


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "a": 16, "b": 17, "": 1, "Ä": 257}])
def test_every_digest_matches_whole_levels(rows, sizes):
    docs, doc = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            docs.append((doc := doc + 7, source, None if doc % 5 == 0 else f"text {doc}"))
    got = proven(rows, docs, changed=7)
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected(docs))
    assert all(r["verified"] == (r["folded_root"] == r["root"]) == (r["doc_id"] != 7) for r in got)


def test_trees_of_several_floors(rows):
    """Blocks of 16 leaves, so that small trees have several floors."""
    docs = [(i, "big" if i % 10 else f"s{i}", f"{i}") for i in range(700)]
    got = proven(rows, docs, changed=300, levels=1)
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected(docs))
    assert [r["doc_id"] for r in got if not r["verified"]] == [300]


def test_repeated_rows_missing_ids_and_no_rows(rows):
    docs = [(5, "a", "x"), (5, "a", "x"), (5, "a", "y"), (None, "a", "x"), (None, None, None)]
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted((tuple(r)[:5] for r in proven(rows, docs, changed=-1)), key=key) == sorted(expected(docs), key=key)
    assert proven(rows, [], changed=0) == []


@pytest.mark.parametrize("height", range(5))
def test_layout_holds_each_node_once_with_subtrees_together(height):
    places = [merkle.address(height, level, np.arange(16 ** (height - level))) for level in range(height + 1)]
    assert sorted(np.concatenate(places).tolist()) == list(range(sum(16**i for i in range(height + 1))))
    if height == 3:  # two levels above, then 256 subtrees of a node and its 16 leaves
        assert places[3].tolist() == [0] and places[2].tolist() == list(range(1, 17))
        assert places[1][5] == 17 + 5 * 17 and places[0][80:96].tolist() == list(range(places[1][5] + 1, places[1][5] + 17))
