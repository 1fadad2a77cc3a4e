from __future__ import annotations

import random
import re

from sketchgrid.llm.licenses import NOTICES, PHRASES, scan_licenses

DOCS = "doc_id long, text string, label string, word int"


def places(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    return len(words), sorted(found)


def test_phrases_match_a_plain_scan(rows):
    draw = random.Random(9)
    pool = "MIT mit license License apache general public ñandú the of a-b x_y 4.0 É\x00e ,.".split(" ")
    texts = [None, "", "?!", "mit license", "MIT\nLicense" * 3, "apache license " * 20_000] + [" ".join(draw.choice(pool) for _ in range(draw.randrange(300))) for _ in range(60)]
    got = {r["doc_id"]: r for r in scan_licenses(rows(DOCS, *[(i, t, "x", 0) for i, t in enumerate(texts)])).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, found = places(text)
        r = got[i]
        starts = [s for s, _ in found]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (n, len(found), min(starts, default=None), max(starts, default=None)), text
        labels = sorted({label for _, label in found})
        assert r["base_labels"] == ",".join(labels) and set(labels) <= set(filter(None, r["labels"].split(",")))
        assert r["score"] == 1 if found else r["score"] < 1 or r["labels"]


def test_notices_are_found_and_need_their_key_phrases(rows):
    filler = "Some words before it all. "
    docs = [(i, filler * i + text + " " + filler, None, None) for i, (_, text, _) in enumerate(NOTICES)]
    docs += [(100, "Redistribution and use in binary and source forms, with or without modification, are permitted provided that the following conditions are met", None, None),
             (101, "permission redistribution attribution mozilla commons creative granted herein", None, None), (None, "mit license", None, None), (3, docs[3][1], None, None)]
    got = {r["doc_id"]: r for r in scan_licenses(rows(DOCS, *docs)).collect()}
    for i, (label, _, _) in enumerate(NOTICES):
        assert label in got[i]["labels"].split(","), label
        assert 0.8 <= got[i]["score"] <= 1
    assert got[100]["labels"] == got[101]["labels"] == "" and got[101]["score"] == 0
    assert scan_licenses(rows(DOCS)).collect() == []


def test_rows_that_share_an_id_keep_their_own_findings(rows):
    docs = [(1, "mit license", None, None), (1, "an apache license", None, None), (1, "an apache license", None, None), (1, "none", None, None),
            (None, "mit license", None, None), (None, None, None, None)]
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_base"], r["base_labels"]) for r in scan_licenses(rows(DOCS, *docs)).collect())
    assert got == [(0, 0, 0, ""), (0, 2, 1, "mit"), (1, 1, 0, ""), (1, 2, 1, "mit"), (1, 3, 1, "apache"), (1, 3, 1, "apache")]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""


def test_the_mit_grant_is_found_without_its_title(rows):
    # The other files make the words of the grant's first half common.
    common = "free of charge to any person obtaining a copy of this software and associated documentation files"
    got = scan_licenses(rows(DOCS, (1, f"Copyright (c) 2020 A. Person\n\n{MIT}", None, None), *[(i, common, None, None) for i in range(2, 9)])).collect()
    assert {r["doc_id"]: (r["labels"], r["score"]) for r in got} == {1: ("mit", 1.0)} | {i: ("", 0.0) for i in range(2, 9)}
