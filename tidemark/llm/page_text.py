"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.words import text_slices

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEAD = frozenset("base link meta noscript script style template title".split())
#: Open elements that the start of another one ends.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
}
ITEMS = frozenset(ENDED_BY)
ITEM_HOLDERS = frozenset("dl ol select table ul menu".split())

#: Elements, roles and words in class names and ids that mark what stands beside an article.
BESIDE = frozenset(
    "applet aside audio button canvas datalist dialog footer form head iframe input label math menu nav noscript object script select "
    "style svg template textarea title video".split()
)
BESIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo "
    "promos promotion recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe subscription "
    "teaser toolbar widget widgets".split()
)
#: A name that begins so tells what an element has or is, not what it holds.
STATES = frozenset("has is no not with without".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_beside(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element is a menu, advert, form, comment or the like by its own marks."""
    if tag in ("html", "body"):
        return False
    if tag in BESIDE or (tag == "header" and not in_article) or "hidden" in attributes:
        return True
    if not attributes:
        return False
    if (attributes.get("role") or "").lower() in BESIDE_ROLES:
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [w.lower() for w in WORD.findall(name)]
        if words and words[0] not in STATES:
            found = BESIDE_WORDS.intersection(words)
            if found and not (in_article and found == {"header"}):
                return True
    return False


class Page(HTMLParser):
    """The elements of a page in reading order, and its text.

    Elements are numbered from 0, an outermost one that holds all. Unclosed and wrongly nested
    tags are mended as browsers do it, in time that grows with the page only.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.blocks = ["html"], [-1], [0]  # blocks: the element itself or the block around it
        self.beside, self.in_article = [False], [False]
        self.n_tags, self.links = defaultdict(int), set()
        self.pieces: list[tuple[int, str | None, bool]] = []  # element, text or None between blocks, whether in a link
        # Of each open element: its number, and the places of the innermost open block, paragraph and list or table item.
        self.open = [(0, 0, -1, -1)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.link = -1
        self.feed(html)
        self.close()

    def pop(self, place: int) -> None:
        """End the element at a place of the stack and all in it."""
        while len(self.open) > place:
            number = self.open.pop()[0]
            self.places[self.tags[number]].pop()
            if self.tags[number] in BLOCKS:
                self.pieces.append((number, None, False))
        if self.link >= len(self.open):
            self.link = -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCKS
        if self.places["head"] and tag not in HEAD and tag != "head":
            self.pop(self.places["head"][-1])
        if block and self.open[-1][2] >= 0:
            self.pop(self.open[-1][2])
        while tag in ITEMS and self.open[-1][3] >= 0 and self.tags[self.open[self.open[-1][3]][0]] in ENDED_BY[tag]:
            self.pop(self.open[-1][3])
        if tag == "a" and self.link >= 0:
            self.pop_inline("a")
        parent, outer, paragraph, item = self.open[-1]
        if block or tag == "br":
            self.pieces.append((parent, None, False))
        self.n_tags[self.blocks[parent]] += not block
        if tag in VOID:
            return
        number, place = len(self.tags), len(self.open)
        self.tags.append(tag)
        self.parents.append(parent)
        self.blocks.append(number if block else self.blocks[parent])
        self.beside.append(is_beside(tag, dict(attrs), self.in_article[parent]))
        self.in_article.append(self.in_article[parent] or tag in ("article", "main"))
        if tag == "a":
            self.link = place
        self.places[tag].append(place)
        self.open.append((
            number,
            place if block else outer,
            place if tag == "p" else -1 if block else paragraph,
            place if tag in ITEMS else -1 if tag in ITEM_HOLDERS else item,
        ))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers overlook the slash
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def pop_inline(self, tag: str) -> None:
        """End the innermost such element, unless a block in it is still open."""
        if self.places[tag][-1] > self.open[-1][1]:
            self.pop(self.places[tag][-1])
        elif tag == "a":
            self.link = -1

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag]:
            if tag in BLOCKS:
                self.pop(self.places[tag][-1])
            else:
                self.pop_inline(tag)

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1][0], data, self.link >= 0))


def left_out(page: Page) -> list[bool]:
    """For each element whether it stands beside the article, by its own marks or by those around it.

    Marks on what holds the page's first article or main element do not count, nor does a form around the
    first heading: such an element wraps the page.
    """
    beside = list(page.beside)
    for wanted, wrappers in ((("article", "main"), BLOCKS), (("h1",), ("form",))):
        at = next((i for i, tag in enumerate(page.tags) if tag in wanted and not beside[i]), 0)
        while at > 0:
            if page.tags[at] in wrappers:
                beside[at] = False
            at = page.parents[at]
    for i in range(1, len(beside)):
        beside[i] |= beside[page.parents[i]]
    return beside


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by spaces, with all white space turned into one space.

    The density of a block element is its characters for each tag in it, times the share of these
    characters outside links. The element whose children (its own text among them) have the largest
    sum of densities is the article, or lies in it: then the article or main element around it is taken.
    Where there is none, so are elements beside its path to the body which are at least as dense as the
    thinnest element on that path, and main headings there.
    """
    page = Page(html or "")
    beside = left_out(page)
    size = len(page.tags)
    chars, linked, n_tags = [0] * size, [0] * size, [0] * size
    for element, text, in_link in page.pieces:
        if not beside[element]:
            n = len(text) if text and text.strip() else 0
            chars[page.blocks[element]] += n
            linked[page.blocks[element]] += n * in_link

    def density(n: int, in_links: int, tags: int) -> float:
        return (n - in_links) * (n - in_links) / (n * (tags + 1)) if n else 0.0

    for block, n in page.n_tags.items():
        n_tags[block] = n
    sums = [density(*own) for own in zip(chars, linked, n_tags, strict=True)]
    dense = [0.0] * size
    for i in range(size - 1, -1, -1):  # what an element holds has higher numbers
        if page.blocks[i] == i and not beside[i]:
            dense[i] = density(chars[i], linked[i], n_tags[i])
            if i:
                around = page.blocks[page.parents[i]]
                chars[around] += chars[i]
                linked[around] += linked[i]
                n_tags[around] += n_tags[i] + 1
                sums[around] += dense[i]
    best = max(range(size), key=lambda i: (0.0 if beside[i] else sums[i], -i))

    path = [best]
    while path[-1] > 0:
        path.append(page.parents[path[-1]])
    home = next((i for tag in ("article", "main") for i in path if page.tags[i] == tag), None)
    chosen = [False] * size
    chosen[best if home is None else home] = True
    thinnest = min(dense[i] for i in path if page.blocks[i] == i)
    above = set(path[1:]) if home is None else set()
    for i in range(1, size):
        near = page.parents[i] in above and i not in above and page.blocks[i] == i and (dense[i] >= thinnest or page.tags[i] == "h1")
        chosen[i] |= chosen[page.parents[i]] or near
    kept = (" " if text is None else text for element, text, _ in page.pieces if text is None or (chosen[element] and not beside[element]))
    return " ".join("".join(kept).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text.

    ``pages`` has page_id, url and html; other columns are ignored. Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and reader comments are left out, character
    references are decoded. A null or empty page, and one without an article, has the text ''.
    Repeated rows and null ids are handled each for itself.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "html"):
                texts = pa.array([main_text(html) for html in rows["html"].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], texts], ["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
