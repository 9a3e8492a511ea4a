"""Extract the main text of web pages.

The standard library's parser streams a page's tags and text into lines,
one per block of text. A line's ratio of text to tags is high in an
article and low in menus and link lists; smoothed with a Gaussian, so that
short paragraphs share their neighbours' level, the ratios fall into two
clusters around a threshold. The high lines show which element holds the
article, and all of that element's text is taken, whatever its length.
Beside it, further articles, paragraphs that lead up to it or are high
lines, and the headings before any of these are taken too.

Elements that say what they are (navigation, page header and footer, side
notes, forms, scripts, styles, hidden parts) are left out from the start.
Class names that speak of adverts, notices, side bars, reader comments or
the page's header and footer are hints: such an element is left out unless it holds the page's article.
Broken and cut-off markup is read the
way browsers do: unclosed elements end with their parents.

Character references are decoded, white space in a block becomes one
space, and blocks are joined by line breaks. A null or empty page, or one
without text of its own, gives an empty text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gridpanel.llm.texts import map_texts, read

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements nested deeper than this count as neighbours, as in browsers.
DEEPEST = 512
# Elements within a line of text; every other element starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold article text.
LEFT_OUT = frozenset(
    "head title script style noscript template iframe object svg canvas nav aside form button select textarea input "
    "menu dialog audio video map".split()
)
# Names of elements that hold the page's header or footer.
PAGE_PARTS = frozenset(
    "header site-header page-header masthead footer site-footer page-footer colophon".split()
)
ARTICLE = frozenset(("article", "main"))
# Words in a class, id or role that mark parts which are not the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent "
    "gdpr notice notices popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager "
    "comment comments disqus respond replies related recommended share sharing social newsletter subscribe signup login "
    "search toolbar widget complementary contentinfo dialog alert alertdialog".split()
)
# Marks of parts with much text of their own.
READERS = frozenset("comment comments disqus respond replies".split())
# What an opening tag closes implicitly, and where the search for it ends.
CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",),
}
SCOPE = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",)}
TABLE_SCOPE = ("table",)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Lines(HTMLParser):
    """Text blocks of a page with their tag counts and elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["html"], [0]  # all elements seen
        self.open = [(0, False)]  # (element, left out) from the root inwards
        self.lines: list[tuple[str, int, int]] = []  # text, tags before and in it, element
        self.marked: dict[int, tuple[str, bool, bool]] = {}  # names, whether readers write it, within one of the same names
        self.parts: list[str] = []
        self.count = self.holder = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.count, self.holder))
            self.count = 0
        self.parts = []

    def close_to(self, depth: int) -> None:
        if any(self.tags[e] not in INLINE for e, _ in self.open[depth:]):
            self.end_line()
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        self.count += 1
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE:
            self.end_line()
            closes, scope = CLOSES.get(tag, ()), SCOPE.get(tag, TABLE_SCOPE)
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[depth][0]]
                if name == "p" or name in closes:
                    self.close_to(depth)
                elif name not in INLINE and (not closes or name in scope):
                    break
        if tag in VOID:
            return
        attributes = dict(attrs)
        left_out = self.open[-1][1] or self.is_left_out(tag, attributes)
        if not left_out and tag not in ("html", "body", "main"):
            names = " ".join(attributes.get(a) or "" for a in ("class", "id", "role"))
            marks = MARKS.intersection(w.lower() for w in WORD.findall(names)) | PAGE_PARTS.intersection(names.lower().split())
            left_out = bool(marks) and tag in INLINE
            if marks and not left_out:
                # An id is an element's own; its like share the class.
                like = attributes.get("class") or names
                nested = any(e in self.marked and self.marked[e][0] == like for e, _ in self.open)
                self.marked[len(self.tags)] = like, bool(marks & READERS), nested
        self.close_to(DEEPEST)
        self.tags.append(tag)
        self.parents.append(self.open[-1][0])
        self.open.append((len(self.tags) - 1, left_out))

    def is_left_out(self, tag: str, attrs: dict) -> bool:
        if tag in LEFT_OUT or "hidden" in attrs or attrs.get("aria-hidden") == "true" or HIDDEN.search(attrs.get("style") or ""):
            return True
        # A header in an article holds its title, and a footer in a quotation its source.
        around = {"header": ARTICLE, "footer": ("blockquote",)}.get(tag)
        return around is not None and not any(self.tags[e] in around for e, _ in self.open)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.count += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth][0]] == tag:
                self.close_to(depth)
                return

    def handle_data(self, data):
        element, left_out = self.open[-1]
        if not left_out:
            if not self.parts:
                self.holder = element
            self.parts.append(data)


def high_lines(page: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Per line: its length, and whether its smoothed ratio of text to tags is high."""
    sizes = np.array([len(text) for text, _, _ in page.lines], float)
    ratios = sizes / np.maximum([count for _, count, _ in page.lines], 1)
    kernel = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    smooth = np.convolve(np.pad(ratios, 2, mode="edge"), kernel / kernel.sum(), mode="valid")
    return sizes, smooth >= min(smooth.std(), smooth.max())


def weights(page: Lines, sizes: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Per element: the length of the high lines in it."""
    weight = np.zeros(len(page.tags))
    for (_, _, element), size, chosen in zip(page.lines, sizes, high, strict=True):
        weight[element] += size * chosen
    for element in range(len(page.tags) - 1, 0, -1):  # parents come before their children
        weight[page.parents[element]] += weight[element]
    return weight


def within(page: Lines, roots: set[int]) -> list[bool]:
    """Per element: whether it is, or stands in, one of ``roots``."""
    inside = [False] * len(page.tags)
    for element, parent in enumerate(page.parents):
        inside[element] = element in roots or inside[parent]
    return inside


def drop_marked(page: Lines) -> None:
    """Leave out the lines of marked elements, except those that hold the article."""
    if not page.marked or not page.lines:
        return
    sizes, high = high_lines(page)
    weight = weights(page, sizes, high)
    read_by = within(page, {e for e, (_, readers, _) in page.marked.items() if readers})
    # Articles, rather those that no reader wrote; without any, the main element.
    articles = [e for e, tag in enumerate(page.tags) if tag == "article" and e not in page.marked and weight[e] > 0]
    articles = [e for e in articles if not read_by[e]] or articles
    mains = [e for e, tag in enumerate(page.tags) if tag == "main" and weight[e] > 0]
    core = max(articles or mains, key=lambda e: weight[e], default=0)
    around: set[int] = set()
    for at in (*mains, *(e for e in articles if weight[e] >= 0.5 * weight[core])):
        while at and page.parents[at] not in around:
            at = page.parents[at]
            around.add(at)
    alike: dict[str, float] = {}
    for element, (names, _, nested) in page.marked.items():
        alike[names] = alike.get(names, 0) + weight[element] * (not nested)
    in_core = within(page, {core})
    dropped = within(page, {
        e for e, (names, readers, _) in page.marked.items()
        if e not in around and not (in_core[e] and alike[names] > (0.9 if readers else 0.5) * weight[core])
    })
    lines, carried = [], 0
    for text, count, element in page.lines:
        carried += count
        if not dropped[element]:
            lines.append((text, carried, element))
            carried = 0
    page.lines = lines


def article_element(page: Lines, sizes: np.ndarray, high: np.ndarray) -> int:
    """The element that holds the lines with a high ratio of text to tags."""
    weight = weights(page, sizes, high)
    # Inwards as long as one child holds nearly everything.
    total, at = sizes[high].sum(), 0
    for element in range(1, len(page.tags)):
        if page.parents[element] == at and weight[element] >= 0.9 * total:
            at = element
    outer = at
    while outer and page.tags[outer] not in ARTICLE:
        outer = page.parents[outer]
    if outer:
        return outer
    while at and (page.tags[at] in INLINE or re.fullmatch(r"p|h[1-6]|li|ul|ol|dl|dt|dd|pre|blockquote|table|tbody|tr|td|th", page.tags[at])):
        at = page.parents[at]
    return at


def block_of(page: Lines, element: int) -> int:
    """The block that a line's element belongs to."""
    while element and page.tags[element] in INLINE:
        element = page.parents[element]
    return element


def article_lines(page: Lines) -> list[str]:
    """The text of the article's element, and what belongs to it beside that element."""
    sizes, high = high_lines(page)
    article = article_element(page, sizes, high)
    inside = within(page, {article})
    more = within(page, {e for e, tag in enumerate(page.tags) if tag == "article"})
    taken: list[str] = []
    before = False  # whether the line after this one, headings aside, is taken
    for (text, _, element), chosen in zip(reversed(page.lines), reversed(high), strict=True):
        block = block_of(page, element)
        leads = block < article and page.parents[block] == page.parents[article]
        if inside[element] or more[element]:
            take = before = True
        elif re.fullmatch("h[1-6]", page.tags[block]):
            take = before
        else:
            take = before = (leads or bool(chosen)) and page.tags[block] in ("p", "blockquote", "pre")
        if take:
            taken.append(text)
    return taken[::-1]


def main_text(html: str) -> str:
    page = Lines()
    page.feed(CUT_TAG.sub("", html))
    page.close()
    page.end_line()
    drop_marked(page)
    if not page.lines:
        return ""
    return "\n".join(article_lines(page))


def extract_articles(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """``keep`` columns of every page, its main ``text``, and ``n_chars``, the text's code points."""

    def run(batch: list[str]):
        texts = [main_text(h) for h in batch]
        return [texts, [len(t) for t in texts]]

    return map_texts(pages, keep, html, "text string, n_chars long", run)


def articles_of_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(read(spark, base_dir, "pages"))
