from __future__ import annotations

import random

from sketchgrid.llm.urls import judge_urls

PAGES = "page_id long, url string, host string, rule int"
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_rules_and_parts(rows):
    cases = {
        "http://A.Example.COM/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://m.www.example.com/en/É?": ("m.www.example.com", "/en/É", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, None),
        "http://x.net/es/1#a/b": ("x.net", "/es/1", "net/es/", "block"),
        "http://x.net?u=http://y.com/": ("x.net", "", None, None),
        "x.com/a": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "://com/": ("com", "/", "com/", "allow"),
        "http://example.com/" + "a" * 100_000: ("example.com", "/" + "a" * 100_000, "com/", "allow"),
    }
    got = judge_urls(rows(PAGES, *[(i, u, "x", 0) for i, u in enumerate(cases)]), RULES).collect()
    assert len(got) == len(cases)
    for r in got:
        host, path, rule, verdict = list(cases.values())[r["page_id"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict or verdict is None and r["verdict"] in ("allow", "block")


def test_the_model_judges_urls_without_a_rule(rows):
    draw = random.Random(6)
    good, bad = ["garden", "recipe", "history"], ["casino", "jackpot", "freewin"]
    url = lambda words, host: f"http://{host}/{draw.choice(words)}-{draw.choice(words)}/{draw.randrange(999)}"
    data = [url(good, "a.example") for _ in range(300)] + [url(bad, "b.example") for _ in range(300)]
    asked = [url(good, "c.example") for _ in range(50)] + [url(bad, "c.example") for _ in range(50)]
    table = rows(PAGES, *[(i, u, None, None) for i, u in enumerate(data + asked + asked[:1])])
    got = {r["page_id"]: r["verdict"] for r in judge_urls(table, {"a.example/": "allow", "b.example/": "block"}).collect()}
    right = sum(got[600 + i] == ("allow" if i < 50 else "block") for i in range(100))
    assert right >= 97 and got[700] == got[600]


def test_nothing_to_learn_from(rows):
    assert [r["verdict"] for r in judge_urls(rows(PAGES, (1, "http://a.example/x", None, None)), RULES).collect()] == ["allow"]
    assert judge_urls(rows(PAGES), RULES).collect() == []
