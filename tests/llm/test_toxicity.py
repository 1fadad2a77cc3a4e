from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sketchgrid.llm import jobs, toxicity
from sketchgrid.llm.toxicity import ExampleIndex, score_toxicity, shingles, without_near_copies


@pytest.mark.parametrize("common,block", [(512, 256), (5, 16), (0, 7)])
def test_search_finds_the_exact_nearest(monkeypatch, common, block):
    monkeypatch.setattr(toxicity, "COMMON_TERMS", common)
    monkeypatch.setattr(toxicity, "BLOCK_EXAMPLES", block)
    draw = random.Random(4)
    vector = lambda: {t: draw.randrange(1, 5) for t in draw.sample(range(30), draw.randrange(1, 6))}
    examples = [vector() for _ in range(700)]
    ends = np.cumsum([0, *map(len, examples)])
    terms, counts = (np.array([x for e in examples for x in part(e)]) for part in (dict.keys, dict.values))
    index = ExampleIndex(ends, terms, counts, np.zeros(700, dtype=int), np.arange(700), np.linspace(1, 4, 30))
    plain = lambda c: dict(zip(*[x.tolist() for x in index.vector(c)]))
    entries = {tuple(sorted(e.items())): plain(e) for e in examples}.values()
    queries = [vector() for _ in range(50)]
    for query, near in zip(queries, index.nearest(queries, 9)):
        q = plain(query)
        cosines = sorted((sum(w * q.get(t, 0) for t, w in e.items()) for e in entries), reverse=True)
        assert np.allclose([s for s, _ in near], [c for c in cosines[:9] if c > 0])


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    got = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r["toxic"], r["predicted"]): r["count"] for r in got}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.75
    assert n[0, 0] / (n[0, 0] + n.get((0, 1), 0)) > 0.98


def test_rare_toxic_words_count_and_clean_examples_are_evidence(rows):
    # Made-up documents; each word like "vilea" stands for one that only two toxic documents have.
    draw = random.Random(2)
    text = lambda: " ".join(draw.choice("one two three four five six seven eight nine ten".split()) for _ in range(12))
    letters = "abcdefghij"
    docs = [(i, f"vile{letters[i // 2]} mean{letters[i // 2]} {text()}" if i < 20 else f"kind{letters[i % 10]} {text()}") for i in range(120)]
    docs += [(1000 + i, f"vile{c} mean{c}") for i, c in enumerate(letters)] + [(2000 + i, f"kind{c} {text()}") for i, c in enumerate(letters)]
    got = score_toxicity(rows("doc_id long, text string", *docs), rows("doc_id long, toxic int", *[(i, int(i < 20)) for i in range(120)])).collect()
    found = {r["doc_id"]: r for r in got}
    assert all(found[1000 + i]["score"] > 0.5 > found[2000 + i]["score"] for i in range(10))
    assert all(set(found[1000 + i]["evidence"]) <= {2 * i, 2 * i + 1} and max(found[2000 + i]["evidence"]) >= 20 for i in range(10))


def test_only_verified_near_copies_of_one_label_merge():
    draw = random.Random(5)
    words = lambda n: [draw.choice("abcdefgh") + draw.choice("aeiou") + draw.choice("klmnprst") for _ in range(n)]
    passage = words(40)
    texts = [passage + words(60) for _ in range(30)]  # a shared passage makes no copy
    texts += [t[:draw.randrange(75, 101)] + words(draw.randrange(9)) for t in texts] + [[], [], ["one"], ["one"]]
    labels = [k % 2 for k in range(30)] + [k % 2 if k % 3 else 1 - k % 2 for k in range(30)] + [0, 0, 0, 1]
    found = [set(shingles(" ".join(t))) for t in texts]
    want: list[int] = []
    for i, s in enumerate(found):
        if not any(labels[i] == labels[j] and len(s & found[j]) >= 0.8 * len(s | found[j]) for j in want):
            want.append(i)
    assert set(range(30)) < set(want) and len(want) < 60
    assert without_near_copies([np.array(list(s)) for s in found], labels) == want
    assert without_near_copies([], []) == []


def test_odd_rows(rows):
    # Made-up documents; "vile" stands for any word that only toxic ones have.
    draw = random.Random(1)
    text = lambda: " ".join(draw.choice("one two three four five six seven".split()) for _ in range(20))
    docs = [(i, f"{text()} vile {text()}" if i % 5 == 0 else text(), "x") for i in range(200)]
    docs += [(1000, None, None), (1001, "", None), (1002, "Vile!", None), (1002, "Vile!", None), (None, "vile", None), (1003, "vile " * 50_000, None)]
    labels = [(i, int(i % 5 == 0), 0.5) for i in range(200)] + [(3, None, None), (None, 1, None), (7, 0, 0.1), (9999, 1, 0.1)]
    table = rows("doc_id long, text string, score string", *docs)
    got = score_toxicity(table, rows("doc_id long, toxic int, score double", *labels)).collect()
    assert len(got) == len(docs)
    score = {r["doc_id"]: r["score"] for r in got}
    assert all(0 <= s <= 1 for s in score.values())
    assert min(score[1002], score[None], score[1003], score[5]) > 0.8 and max(score[1000], score[1001], score[1]) < 0.2
    none = rows("doc_id long, toxic int")
    assert {r["score"] for r in score_toxicity(table, none).collect()} == {0.0}
    assert score_toxicity(table.where(F.lit(False)), none).collect() == []
