"""Extract the main text of web pages.

A page is cut into flat text blocks at its block-level tags.  Each block is
described by its number of words and its link density (the share of its words
inside links), by the same of the blocks before and after it, and by the kind of
element it stands in.  A decision tree, trained on a small table of labelled
blocks, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags that end a text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table "
    "tbody td tfoot th thead title tr ul".split())
# Elements whose content is never text of the page.
SILENT_TAGS = "script|style|noscript|template|title|textarea|select|button|svg|math|iframe|object|canvas|audio|video|xmp"
# Elements and whole names in class, id or role that mark what surrounds the main text.
SIDE_TAGS = frozenset("nav header footer aside dialog menu fieldset search".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup privacy promo "
    "promoted promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "ad-container ad-slot comment-list comments-area cookie-banner cookie-consent cookie-notice nav-menu newsletter-signup page-footer "
    "page-header related-articles related-posts share-buttons site-footer site-header site-nav social-links social-share".split())
# Parts of names that only say what a marked element is like, as in advert-box or reader-comments.
CONTAINER_WORDS = frozenset("area block box container form inner list panel reader section slot unit user wrap wrapper".split())
# Names that mark an advert within a line of text.
ADVERT_WORDS = frozenset("ad ads advert advertisement adverts advertising promo promoted sponsor sponsored".split())
# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)(?=[\s/>])[^>]*+(?<=/)>"
    rf"|<(?P<silent>{SILENT_TAGS})(?=[\s/>])[^>]*+(?:>.*?(?:</(?P=silent)\s*+>|\Z)|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[a-z/!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
LINK = re.compile(r"\bhref\s*=", re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

OUTSIDE, PLAIN, INSIDE = -1, 0, 1
# Places that the whole page decides: an article in a marked element, and a form outside articles.
WRAPPED, FORM = 2, 3

# Labelled blocks: place (-1 in an element that marks the surroundings, 1 in an article, 0 elsewhere), words and link density of the block, of the one before and of the one after,
# and whether the block is main text.
LABELLED = """
-1 3 1.0 0 0.0 4 1.0 0
-1 1 1.0 3 1.0 2 1.0 0
-1 12 0.0 2 1.0 9 0.0 0
-1 45 0.0 1 1.0 60 0.0 0
-1 9 0.0 80 0.0 0 0.0 0
-1 120 0.0 60 0.0 30 0.1 0
-1 25 0.4 10 0.9 40 0.0 0
-1 6 0.0 45 0.0 70 0.0 0
-1 70 0.1 20 0.0 15 0.0 0
1 8 0.0 9 0.0 60 0.0 1
1 60 0.0 8 0.0 75 0.0 1
1 1 0.0 60 0.0 40 0.0 1
1 2 0.0 1 0.0 1 0.0 1
1 300 0.0 1 0.0 12 0.0 1
1 40 0.2 90 0.0 2 1.0 1
1 15 0.5 30 0.0 20 0.1 1
1 2 0.5 1 0.0 4 0.0 1
1 4 0.0 2 1.0 9 0.0 1
1 60 0.7 80 0.0 40 0.1 1
1 45 0.8 30 0.0 3 1.0 1
1 3 1.0 50 0.0 45 0.0 1
1 8 1.0 60 0.0 70 0.0 1
1 6 1.0 0 0.0 60 0.0 1
1 3 1.0 0 0.0 9 0.0 1
1 5 1.0 40 0.0 0 0.0 1
1 4 0.0 30 0.0 0 0.0 1
1 9 0.0 0 0.0 0 0.0 1
1 2 0.0 12 0.0 0 0.0 1
1 6 0.0 40 0.0 3 1.0 1
1 9 0.0 0 0.0 5 1.0 1
1 5 1.0 3 1.0 60 0.0 0
1 3 1.0 2 1.0 4 1.0 0
1 4 1.0 60 0.0 3 1.0 0
1 12 0.9 8 1.0 9 0.9 0
1 9 0.8 70 0.0 60 0.0 1
1 2 1.0 5 0.8 0 0.0 0
0 2 1.0 0 0.0 60 0.0 0
0 8 0.9 0 0.0 40 0.0 0
0 3 1.0 80 0.0 0 0.0 0
0 5 1.0 45 0.0 70 0.0 0
0 2 1.0 1 1.0 3 1.0 0
0 3 1.0 2 1.0 40 0.0 0
0 6 0.9 3 1.0 5 1.0 0
0 12 0.7 4 1.0 8 0.8 0
0 2 0.0 3 1.0 2 1.0 0
0 4 0.0 2 1.0 0 0.0 0
0 5 0.0 0 0.0 3 1.0 0
0 25 0.6 9 1.0 12 0.8 0
0 7 0.5 60 0.0 4 1.0 0
0 9 0.0 4 1.0 55 0.0 1
0 7 0.0 3 1.0 80 0.0 1
0 60 0.0 9 0.0 70 0.0 1
0 35 0.1 60 0.0 20 0.0 1
0 18 0.0 35 0.0 3 1.0 1
0 5 0.0 40 0.0 50 0.0 1
0 3 0.0 25 0.0 30 0.1 1
0 90 0.0 4 1.0 6 1.0 1
0 45 0.2 30 0.0 25 0.0 1
0 22 0.0 0 0.0 0 0.0 1
0 16 0.0 20 0.0 0 0.0 1
"""


@dataclass
class Node:
    """A decision: rows whose ``feature`` is at most ``limit`` go to ``low``, the others to ``high``."""

    value: bool
    feature: int = 0
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def decide(self, row: tuple) -> bool:
        node = self
        while node.low:
            node = node.low if row[node.feature] <= node.limit else node.high
        return node.value


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """A classification tree that splits by the lowest Gini impurity."""
    leaf = Node(bool(labels.mean() >= 0.5))
    if depth == 0 or labels.min() == labels.max():
        return leaf
    impurity = lambda part: 2 * len(part) * part.mean() * (1 - part.mean())
    splits = []
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= limit
            splits.append((impurity(labels[low]) + impurity(labels[~low]), f, limit))
    if not splits:
        return leaf
    _, f, limit = min(splits)
    low = rows[:, f] <= limit
    return Node(leaf.value, f, limit, train_tree(rows[low], labels[low], depth - 1), train_tree(rows[~low], labels[~low], depth - 1))


def trained_tree(table: str = LABELLED) -> Node:
    data = np.array([line.split() for line in table.strip().splitlines()], dtype=float)
    return train_tree(data[:, :-1], data[:, -1])


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    place: int


def _names(attributes: str) -> set[str]:
    return {name.replace("_", "-") for found in NAMES.findall(attributes) for name in "".join(found).lower().split()}


def _marks(names: set[str], words: frozenset[str]) -> bool:
    """Whether a name is one of ``words``, or such a word with parts that only name a container."""
    return bool(names & words) or any((parts := set(n.split("-"))) & words and parts <= words | CONTAINER_WORDS for n in names)


@dataclass
class _Page:
    """The open elements that matter, and the blocks so far."""

    blocks: list[Block] = field(default_factory=list)
    open: list[tuple[str, int]] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    in_link: bool = False
    link_depth: int = 0  # how many elements were open where the link began
    link_wraps: bool = False  # whether the link holds whole blocks
    advert: list[str] = field(default_factory=list)  # open elements of an advert within a line

    def place(self) -> int:
        return self.open[-1][1] if self.open else PLAIN

    def text(self, piece: str) -> None:
        if piece and not self.advert:
            piece = html.unescape(piece)
            self.pieces.append(piece)
            if self.in_link:
                self.linked.append(piece)

    def inline(self, tag: str, attributes: str, ends: bool) -> None:
        """A tag within a line: a link, or an advert, whose text is left out."""
        if tag == "a":
            self.in_link = not ends and bool(LINK.search(attributes))
            self.link_depth, self.link_wraps = len(self.open), not "".join(self.pieces).strip()
        if ends:
            if tag in self.advert:
                while self.advert.pop() != tag:
                    pass
        elif tag not in VOID_TAGS and (self.advert or attributes and _marks(_names(attributes), ADVERT_WORDS)):
            self.advert.append(tag)

    def leave_line(self) -> None:
        """At a block's tag, a link without an end tag ends, unless it began before any text and so holds the block."""
        self.advert = []
        if self.linked and "".join(self.linked).strip() and not (self.link_wraps and len(self.open) > self.link_depth):
            self.in_link = False
        self.close_block()

    def close_block(self) -> None:
        words = "".join(self.pieces).split()
        if words:
            links = len(" ".join(self.linked).split())
            self.blocks.append(Block(" ".join(words), len(words), min(1.0, links / len(words)), self.place()))
        self.pieces, self.linked = [], []

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            return
        place = self.place()
        if tag in ("html", "body"):
            pass
        elif tag in SIDE_TAGS or tag != "main" and _marks(_names(attributes), SIDE_WORDS):
            place = OUTSIDE
        elif tag in ("article", "main"):
            place = WRAPPED if place in (OUTSIDE, WRAPPED) else INSIDE
        elif tag == "form":
            place = FORM if place in (PLAIN, FORM) else OUTSIDE
        self.open.append((tag, place))

    def end(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                self.in_link = self.in_link and i >= self.link_depth
                return


def settle_places(blocks: list[Block]) -> None:
    """Decide the places that depend on the whole page.

    A form that holds most of the text outside articles wraps the page and marks
    nothing.  An article in a marked element is the page's article if there is no
    other and it is longer than the text around it.
    """
    words = Counter()
    for b in blocks:
        words[b.place] += b.words
    form = PLAIN if words[FORM] > words[PLAIN] else OUTSIDE
    wrapped = INSIDE if not words[INSIDE] and words[WRAPPED] > words[PLAIN] + words[FORM] else OUTSIDE
    for b in blocks:
        b.place = {FORM: form, WRAPPED: wrapped}.get(b.place, b.place)


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, each with white space made single."""
    state, at = _Page(), 0
    for m in TOKEN.finditer(page):
        state.text(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or m["silent"] or "").lower()
        if tag in BLOCK_TAGS:
            state.leave_line()
        elif tag == "br":
            state.text(" ")
        elif m["tag"]:
            state.inline(tag, m["attributes"], bool(m["end"]))
        if m["tag"] and tag in BLOCK_TAGS:
            (state.end(tag) if m["end"] else state.start(tag, m["attributes"]))
    state.text(page[at:])
    state.close_block()
    settle_places(state.blocks)
    return state.blocks


def main_text(page: str | None, tree: Node) -> str:
    """The blocks that the tree takes for main text, one per line."""
    blocks = text_blocks(page or "")
    none = Block("", 0, 0.0, PLAIN)
    around = [none, *blocks, none]
    kept = []
    for before, block, after in zip(around, blocks, around[2:]):
        if block.place == INSIDE:  # what stands around an article says nothing of its first and last block
            before, after = (b if b.place == INSIDE else none for b in (before, after))
        if tree.decide((block.place, block.words, block.link_density, before.words, before.link_density, after.words, after.link_density)):
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every page.

    ``pages`` needs page_id, url and html.  Null and empty pages, and pages
    without main text, have an empty text.  Repeated rows each come back.
    """
    tree = trained_tree()

    def run(batches):
        for batch in batches:
            texts = [main_text(page, tree) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return pages.mapInArrow(run, "page_id long, url string, text string, n_chars long")
