"""Reading a web page as blocks of text and the elements that span them."""

from __future__ import annotations

import re
from collections.abc import Iterable
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import xxhash

#: Elements that begin and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody "
    "td tfoot th thead tr ul".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag, and never part of an article.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Other elements whose text a reader doesn't read as text.
SILENT = frozenset("audio button canvas datalist head noscript object select svg template video".split())
#: Parts of a page, or of an article, that are not what the article says.
FURNITURE = frozenset("aside dialog footer menu nav search".split())
#: Running text of an article: what it says stays, even if other articles say the same.
PROSE = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tbody td tfoot th thead tr".split())

#: Names in class, id or role that mark what stands around an article.
_FURNITURE_NAME = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)[\s_-])(?:ads?|adverts?|advertisements?|advertising|alert|banner|breadcrumbs?|"
    r"complementary|consent|contentinfo|cookies?|footer|gdpr|menu|modal|nav|navbar|navigation|newsletter|notice|pager|"
    r"pagination|popup|promo|promoted|recommended|related|search|share|sharing|sidebar|signup|social|sponsor|sponsored|"
    r"subscribe|toolbar)(?=$|[\s_-])"
)
_COMMENTS_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|replies|respond)(?=$|[\s_-])")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"  # comment
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",  # document type, processing instruction, stray end
    re.S,
)
_LIST_ITEMS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}


class Element(NamedTuple):
    """An element's place among the blocks (end exclusive), and a hash of its whole subtree."""

    first: int
    end: int
    digest: int


class Page(NamedTuple):
    """Blocks of text in page order, whether each belongs to the article by its markup, and the
    elements that could be part of a site's template."""

    blocks: list[str]
    article: list[bool]
    elements: list[Element]


class _Open:
    __slots__ = ("tag", "block", "first", "parts", "silent", "kind", "held")

    def __init__(self, tag: str, block: bool, first: int, silent: bool, kind: str) -> None:
        self.tag, self.block, self.first, self.silent, self.kind = tag, block, first, silent, kind
        self.parts: list[int] = []
        self.held = False  # has an article or the page's main heading inside


def _kind(tag: str, rest: str, in_article: bool) -> tuple[str, bool]:
    """What an element is by its name and attributes, and whether it is hidden."""
    names, hidden, main = "", False, tag == "main"
    for found in _ATTRIBUTE.finditer(rest) if rest.strip(" /") else ():
        name, value = found[1].lower(), (found[2] or found[3] or found[4] or "").lower()
        if name == "hidden":
            hidden = True
        elif name == "itemprop":
            main |= value == "articlebody"
        else:
            main |= name == "role" and value == "main"
            names += " " + value
    if tag not in ("html", "body", "main") and names and _COMMENTS_NAME.search(names):
        return "comments", hidden
    if tag == "article":
        return "article", hidden
    if main:
        return "main", hidden
    if tag in FURNITURE or (tag == "header" and not in_article):
        return "furniture", hidden
    if tag == "form" or (tag not in ("html", "body") and names and _FURNITURE_NAME.search(names)):
        return "around", hidden
    return "", hidden


def read_page(html: str) -> Page:
    """Split a page into blocks and elements, in one pass and without nesting limits.

    End tags may be missing, as HTML allows. If a page marks its article (or else its main part),
    only text inside counts as article. Menus, sidebars, footers, adverts, forms and comments never
    do, be they named by their element or by class, id or role; but what holds an article or the
    main heading is a wrapper of the page, whatever its name.
    """
    blocks: list[str] = []
    elements: list[Element] = []
    spans: dict[str, list[tuple[int, int]]] = {"article": [], "main": [], "left out": []}
    stack = [_Open("", True, 0, False, "")]
    opened: dict[str, int] = {}
    text: list[str] = []

    def flush() -> None:
        if text:
            words = " ".join("".join(text).split())
            text.clear()
            if words:
                blocks.append(words)
                stack[-1].parts.append(xxhash.xxh64_intdigest(words.encode("utf-8", "replace")))

    def close(depth: int) -> None:
        while len(stack) > depth:
            if stack[-1].block:
                flush()
            done = stack.pop()
            opened[done.tag] -= 1
            if done.held or done.kind in ("article", "main") or done.tag == "h1":
                stack[-1].held = True
            if not done.block:
                stack[-1].parts += done.parts
                continue
            digest = xxhash.xxh64_intdigest(f"{done.tag}:{done.parts}".encode())
            stack[-1].parts.append(digest)
            if done.first == len(blocks):
                continue
            if done.kind in ("comments", "furniture") or (done.kind == "around" and not done.held):
                spans["left out"].append((done.first, len(blocks)))
            elif done.kind in ("article", "main") and not (opened.get("#comments") or opened.get("#furniture")):
                spans[done.kind].append((done.first, len(blocks)))
            prose = done.tag in PROSE and (opened.get("article") or opened.get("main"))
            if not (done.held or prose or done.kind in ("article", "main") or done.tag in ("html", "body")):
                elements.append(Element(done.first, len(blocks), digest))
            if done.kind in ("comments", "furniture"):
                opened["#" + done.kind] -= 1

    def closed_by(names: set[str], within: set[str], inline: bool = False) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in names:
                return close(depth)
            if stack[depth].tag in within or (inline and stack[depth].block):
                return

    at = 0
    while at < len(html):
        token = _TOKEN.search(html, at)
        piece = html[at : token.start() if token else len(html)]
        if piece and not stack[-1].silent:
            text.append(unescape(piece) if "&" in piece else piece)
        if token is None:
            break
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if token["end"]:
            if opened.get(tag):
                closed_by({tag}, set(), inline=tag not in BLOCK)
            continue
        if tag == "svg" and token["rest"].endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag == "br":
            text.append("\n")
        if tag in BLOCK:
            if opened.get("head") and tag != "html":
                closed_by({"head"}, set())
            if opened.get("p"):
                closed_by({"p"}, set())
            if tag in _LIST_ITEMS:
                closed_by(*_LIST_ITEMS[tag])
            flush()
        if tag in VOID:
            continue
        kind, hidden = _kind(tag, token["rest"], bool(opened.get("article")))
        silent = stack[-1].silent or (hidden and tag != "body") or tag in SILENT or (kind != "" and tag not in BLOCK)
        stack.append(_Open(tag, tag in BLOCK, len(blocks), silent, kind if tag in BLOCK else ""))
        opened[tag] = opened.get(tag, 0) + 1
        if tag in BLOCK and kind in ("comments", "furniture"):
            opened["#" + kind] = opened.get("#" + kind, 0) + 1
    close(1)
    flush()
    inside = _covered(spans["article"] or spans["main"] or [(0, len(blocks))], len(blocks))
    outside = _covered(spans["left out"], len(blocks))
    return Page(blocks, [a and not b for a, b in zip(inside, outside, strict=True)], elements)


def _covered(spans: list[tuple[int, int]], length: int) -> list[bool]:
    steps = [0] * (length + 1)
    for first, end in spans:
        steps[first] += 1
        steps[end] -= 1
    return [depth > 0 for depth in accumulate(steps[:length])]


def without_elements(page: Page, unwanted: Iterable[bool]) -> list[str]:
    """The article's blocks outside all unwanted elements; there is a mark for each element."""
    spans = [(e.first, e.end) for e, cut in zip(page.elements, unwanted, strict=True) if cut]
    gone = _covered(spans, len(page.blocks))
    return [b for b, own, cut in zip(page.blocks, page.article, gone, strict=True) if own and not cut]
