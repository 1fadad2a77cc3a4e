from __future__ import annotations

import random
from collections import defaultdict

import pytest

from sketchgrid.llm.mixing import block_quotas, mix_sources, source_targets, take_mix

DOCS = "doc_id long, text string, source string, size int, target string"


def shared_out(sizes: dict, weights=(5, 2, 1)) -> dict:
    """Share all words by weight; cap at three times the size and share the rest again until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    capped: dict = {}
    while True:
        free = [s for s in order if s not in capped]
        rest = sum(sizes.values()) - sum(capped.values())
        target = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if target[s] > 3 * sizes[s]]
        if not above:
            return target | capped
        capped |= {s: 3 * sizes[s] for s in above}


def test_targets_and_quotas(rows):
    sizes = {"a": 10, "B": 500, None: 70, "z": 9000, "é": 40, "c": 3, "": 0}
    sources = source_targets(rows("source string, size long", *sizes.items()))
    got = {r["source"]: r["target"] for r in sources.collect()}
    assert got == pytest.approx(shared_out(sizes))
    names = {r["source_id"]: r["source"] for r in sources.collect()}
    quotas = {names[r["source_id"]]: r["ends"] for r in block_quotas(sources, 20, 4).collect()}
    seats, order = dict.fromkeys(got, 0), []
    for _ in range(20 * len(sizes)):  # the highest quotient takes the next block
        best = max((s for s in got), key=lambda s: (got[s] / (2 * seats[s] + 1), -[*sorted(names)][[*names.values()].index(s)]))
        seats[best] += 1
        order.append(best)
    quarter = len(order) // 4
    assert quotas == {s: [order[:quarter * k].count(s) for k in (1, 2, 3, 4)] for s in got if seats[s]}


def test_sources_come_near_their_targets(rows):
    draw = random.Random(2)
    data = [(i, " ".join(["w"] * draw.randrange(1, 60)), draw.choice(["x", "x", "x", "x", "y", "z", None]), 0, "t") for i in range(3000)]
    data += [(9001, None, "y", 0, None), (9002, " \n", "x", 0, None), (None, "lone", "z", 0, None), (5, data[5][1], data[5][2], 0, None)]
    mixed = mix_sources(rows(DOCS, *data)).collect()
    assert len(mixed) == len(data)
    taken, target = defaultdict(int), {}
    for r in mixed:
        assert r["taken"] == r["size"] * r["copies"] and 0 <= r["copies"] <= 3 and len(r["shards"]) == r["copies"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    for s in target:
        assert abs(taken[s] - target[s]) <= 30, s  # half of the longest document
    again = mix_sources(rows(DOCS, *reversed(data)).repartition(7)).collect()
    key = lambda r: (r["doc_id"] or 0, r["taken"])
    assert sorted(map(key, again)) == sorted(map(key, mixed))


def test_small_sources_are_not_lost(rows):
    docs = [(k * 1000 + i, "w " * n, s, 0, "t") for k, (s, rows_, n) in enumerate([("a", 300, 3000), ("b", 300, 3000), ("c", 5, 2), ("d", 40, 20)]) for i in range(rows_)]
    taken, target = defaultdict(int), {}
    for r in mix_sources(rows(DOCS, *docs)).collect():
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert all(0 <= x < 16 for x in r["shards"])
    assert target["c"] == taken["c"] == 30
    assert all(abs(taken[s] - target[s]) <= (10 if s == "d" else 1500) for s in "abd")


def test_documents_are_repeated_as_planned(rows):
    draw = random.Random(3)
    docs = rows(DOCS, *[(i, "w " * draw.randrange(60), draw.choice(["x", "x", "x", "y", None]), 0, "t") for i in range(800)])
    plan = {r["doc_id"]: r["copies"] for r in mix_sources(docs).collect() if r["copies"]}
    assert {r["doc_id"]: r["count"] for r in take_mix(docs).groupBy("doc_id").count().collect()} == plan
    clashing = docs.withColumnsRenamed({"size": "copies", "target": "most"})
    assert take_mix(clashing).columns == clashing.columns and take_mix(clashing).count() == sum(plan.values())


def test_no_words_and_no_rows(rows):
    assert [r["taken"] for r in mix_sources(rows(DOCS, (1, "", "a", 0, None), (2, None, None, 0, None))).collect()] == [0, 0]
    assert mix_sources(rows(DOCS)).collect() == []
