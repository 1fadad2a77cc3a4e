from __future__ import annotations

from sketchgrid.llm.main_text import extract_main_text, main_text, trained_tree

PAGES = "page_id long, url string, html string, text int"
# Made-up pages.
SEMANTIC = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies to keep this long site running for everyone who reads it.</div><!-- ad <p>no</p> -->
<div class="ad">Buy more of our very fine things today.</div>
<article><h1>The  title&nbsp;&amp; more</h1><p>First <b>bo</b>ld
 line<br>next &copy; <p>Short.</p><aside>Also on this site</aside><form>Name <input> <button>Send</button></form>
<ul><li>One <a href="x">link</a></li></ul><section class="comments"><p>I liked this a lot, thank you for writing it.</p></section>
<p title="a > b">Last &lt;tag&gt;</p></article><aside><p>Read next</p></aside><footer>&copy; Somebody</footer></body></html>"""
PLAIN = "<body><div><a href=a>Home</a> <a href=b>News</a></div><div id=content><p>" + "Plain words of a text. " * 9 + "</p><p>" + "More of them here. " * 9 + "</p></div><div><a href=c>About us</a></div>"


def test_article_text_only(rows):
    pages = rows(PAGES, (1, "u", SEMANTIC, 0), (2, "v", PLAIN, 0), (3, None, None, 0), (4, "w", "", 0), (5, "x", "<nav>Home</nav>", 0),
                 (6, "y", "<article><p>Cut in the mid", 0), (7, "z", "<article><p>Cut &am</p><p", 0), (7, "z", "<article>" + "<p>long " * 50_000, None),
                 (8, "q", "<article><p>a < b and 'c</p><p class='x>open quote</p>", 0))
    got = [(r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()]
    assert all(len(t) == n for _, t, n in got)
    texts = [t for _, t, _ in got]
    assert texts[0] == "The title & more\nFirst bold line next ©\nShort.\nOne link\nLast <tag>"
    assert texts[1] == ("Plain words of a text. " * 9).strip() + "\n" + ("More of them here. " * 9).strip()
    assert texts[2:7] == ["", "", "", "Cut in the mid", "Cut &am"]
    assert texts[7].count("\n") == 49_999
    assert texts[8].startswith("a < b and 'c")
    assert extract_main_text(rows(PAGES)).collect() == []


LONG = "Many plain words that make up the text of this page. " * 6


def test_marks_on_wrappers_do_not_discard_the_article():
    article, tree = f"<article><p>{LONG}</p></article>", trained_tree()
    for page in (f"<form id=f><nav><a href=a>Home</a></nav>{article}</form>", f"<form><div><p>{LONG}</p></div></form>",
                 f'<div class="layout-with-sidebar">{article}</div>', f'<div class="widget">{article}</div>',
                 f'<article class="post share-enabled"><p>{LONG}</p></article>', f'<svg width="1" />{article}', f"<math/>{article}"):
        assert main_text(page, tree) == LONG.strip(), page


def test_words_and_links_decide_inside_and_beside_articles():
    tree, link = trained_tree(), "<li><a href=x>Some other page</a></li>"
    assert main_text(f"<div><p>{LONG}</p></div><article><h2>A teaser</h2></article>", tree).startswith(LONG.strip())
    assert main_text(f"<article><p>{LONG}</p><ul>{link * 5}</ul><p>{LONG}</p></article>", tree) == f"{LONG.strip()}\n{LONG.strip()}"
    assert main_text(f"<div>{link * 3}</div><article><p>{LONG}</p></article><div>{link * 3}</div>", tree) == LONG.strip()
    assert main_text(f"<article><p>{LONG}</p></article><aside><article><p>{LONG}</p></article></aside><form>{LONG[:60]}</form><div>{LONG}</div>", tree).count("\n") == 1


def test_links_without_end_or_target_and_linked_headings():
    tree, nav, text = trained_tree(), "<nav><a href=a>Home</a></nav>", LONG.strip()
    page = lambda inner: main_text(f"{nav}<article>{inner}</article><footer><a href=b>About</a></footer>", tree)
    assert page(f"<h2><a name=s1>A title</a></h2><p>{LONG}</p>") == f"A title\n{text}"
    assert page(f"<h2><a href=x>A linked title</a></h2><p>{LONG}</p>") == f"A linked title\n{text}"
    assert page(f"<p>{LONG}</p><p><a href=x>One paragraph that is a link</a></p><p>{LONG}</p>") == f"{text}\nOne paragraph that is a link\n{text}"
    assert page(f"<p>See <a href=x>this page</p><p>{LONG}</p><p>{LONG}</p>") == f"See this page\n{text}\n{text}"
    assert main_text(f"<ul><li><a href=x>Home</ul><article><p>{LONG}</p></article>", tree) == text


def test_containers_of_comments_and_adverts():
    tree, text = trained_tree(), LONG.strip()
    for mark in ('class="reader-comments"', 'id="comments-section"', 'class="advert-box"', "class=comment_list"):
        assert main_text(f"<article><p>{LONG}</p><div {mark}><p>{LONG}</p></div></article>", tree) == text, mark
    assert main_text(f'<article><p>{LONG} <span class="ad">Buy <b>this</b> now!</span> The end.</p></article>', tree) == f"{text} The end."
