"""The main text of web pages, chosen by how much text and punctuation lies on each tag path.

A page is read as blocks (paragraphs, headings, list items, ...), each on a path of elements from the root.
For every path, text length and punctuation per block are taken, smoothed over neighbouring paths in page
order and multiplied. The path with the most of it is the core of the page; lying in an article counts
in its favour. Elements whose tag, role or name speaks of menus, adverts, forms, comments and the like
are steps of their own kind in a path and lower its score a hundredfold, but rule nothing out: if a whole page lies in
a form, all its paths are lowered alike. Besides the core, paths about as dense stay, and so do the short
parts of the core's article or container, unless they are mostly links or lie in more such elements than the core.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|$)",
    re.S,
)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
RAW = {"script", "style", "textarea", "noscript", "template", "title", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: Elements that an opening tag ends if they are still open, up to the nearest of the second set.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "option": ({"option"}, {"select"})}
NO_TEXT = {"head", "button", "select", "svg", "object", "canvas", "audio", "video"}
SUSPECT = {"nav", "footer", "aside", "form", "header", "dialog", "menu"}
SUSPECT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu", "menubar", "form"}
SUSPECT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner", "cookie",
    "cookies", "consent", "gdpr", "notice", "notices", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer",
    "header", "masthead", "comment", "comments", "disqus", "related", "share", "sharing", "social", "newsletter", "subscribe", "popup",
    "modal", "login", "signup", "widget", "pagination", "pager", "toolbar", "skip",
}
#: Words that make a name say something else: a page that has a sidebar, the header of a post.
MODIFIERS = {"has", "no", "with", "without", "is"}
OF_CONTENT = {"entry", "post", "article", "story", "content"}
HEADINGS = {f"h{i}" for i in range(1, 7)}
PUNCTUATION = ".,;:!?…。、"
SUSPICION = 0.01


@dataclass
class Block:
    path: int
    text: str
    linked: int  # characters inside links


@dataclass
class Paths:
    """The tree of tag paths of a page. Each path has its parent's number (smaller than its own; -1 for the root),
    its last tag, the number of suspect elements on it and the outermost article on it (-1: none)."""

    parent: list[int]
    tag: list[str]
    suspects: list[int]
    article: list[int]
    numbers: dict[tuple[int, str, bool], int]

    def below(self, parent: int, tag: str, suspect: bool) -> int:
        """The path one element further, the same number for every element of a kind."""
        number = self.numbers.setdefault((parent, tag, suspect), len(self.parent))
        if number == len(self.parent):
            self.parent.append(parent)
            self.tag.append(tag)
            self.suspects.append((self.suspects[parent] if parent >= 0 else 0) + suspect)
            around = self.article[parent] if parent >= 0 else -1
            self.article.append(number if around < 0 and tag in ("article", "main") else around)
        return number


def _suspect_name(value: str, in_article: bool) -> bool:
    for name in value.split():
        words = set(re.findall("[a-z]+", name))
        found = words & SUSPECT_NAMES
        if found == {"header"} and (in_article or words & OF_CONTENT):
            continue
        if found and not words & MODIFIERS:
            return True
    return False


def _judged(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element shows no text, and whether it is suspect."""
    hidden, suspect = tag in NO_TEXT, tag in SUSPECT and not (tag == "header" and in_article)
    if not attributes or attributes.isspace():
        return hidden, suspect
    for found in ATTRIBUTE.finditer(attributes):
        name, value = found[1].lower(), (found[2] or found[3] or found[4] or "").lower()
        hidden |= name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and bool(re.search(r"display\s*:\s*none", value))
        suspect |= name == "role" and value in SUSPECT_ROLES
        if name in ("class", "id") and tag not in ("html", "body", "article", "main"):
            suspect |= _suspect_name(value, in_article)
    return hidden, suspect


@dataclass(slots=True)
class Open:
    """An open element. ``paragraph``: a new block would end a paragraph that is open here."""

    tag: str
    hidden: bool
    path: int
    paragraph: bool


def blocks_of(page: str) -> tuple[list[Block], Paths]:
    """The blocks of a page that show text, in page order, and their paths."""
    blocks: list[Block] = []
    paths = Paths([], [], [], [], {})
    bottom = Open("", False, paths.below(-1, "", False), False)
    stack: list[Open] = [bottom]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                blocks.append(Block(stack[-1].path, text, linked))
            parts.clear()
        linked = 0

    def close(tags: set[str], within: set[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                flush()
                opened.subtract(element.tag for element in stack[depth:])
                del stack[depth:]
                return
            if stack[depth].tag in within:
                return

    while at < len(page):
        found = TAG.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text and not stack[-1].hidden:
            parts.append(text)
            linked += len(text) if opened["a"] else 0
        if not found:
            break
        at = max(found.end(), at + 1)
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if found[1] or found[4]:  # a closing tag
            if tag not in INLINE:
                flush()
                close({tag}, set())
            elif opened[tag]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag == tag:
                        opened[tag] -= 1
                        del stack[depth]
                        break
                    if stack[depth].tag not in INLINE:
                        break
            continue
        attributes = found[3] or found[6] or ""
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag not in INLINE and tag not in VOID:
            flush()
            if stack[-1].paragraph:
                close({"p"}, set())
            if tag in ENDS:
                close(*ENDS[tag])
        if tag in VOID or attributes.endswith("/") and tag in INLINE:
            parts.append(" " if tag in ("br", "hr", "img") and not stack[-1].hidden else "")
            continue
        top = stack[-1]
        hidden, suspect = _judged(tag, attributes, paths.article[top.path] >= 0)
        path = top.path if tag in INLINE and not suspect else paths.below(top.path, tag, suspect)
        stack.append(Open(tag, top.hidden or hidden, path, tag == "p" or top.paragraph and tag not in ("table", "button", "object")))
        opened[tag] += 1
    flush()
    return blocks, paths


def content_blocks(blocks: list[Block], paths: Paths, least_share: float = 0.05, article_bonus: float = 4.0) -> list[Block]:
    """The blocks of all paths with at least ``least_share`` of the core's ratio, and the rest of the articles or containers around them.

    In an article, the core's ratio counts ``article_bonus`` times.
    """
    totals: dict[int, list[float]] = {}  # by path: blocks, unlinked characters, punctuation
    for block in blocks:
        total = totals.setdefault(block.path, [0, 0, 0])
        total[0] += 1
        total[1] += max(0, len(block.text) - 2 * block.linked)
        total[2] += sum(map(block.text.count, PUNCTUATION))
    if not totals:
        return []
    ratios = [(text / n) * (1 + marks / n) for n, text, marks in totals.values()]
    smooth = [(2 * r + sum(ratios[max(0, i - 1) : i]) + sum(ratios[i + 1 : i + 2])) / 4 if r else 0.0 for i, r in enumerate(ratios)]
    ratio_of = dict(zip(totals, ratios, strict=True))
    least_suspect = min(paths.suspects[path] for path in totals)
    bonus = {path: article_bonus if paths.article[path] >= 0 else 1.0 for path in totals}
    trust = {path: SUSPICION ** min(9, paths.suspects[path] - least_suspect) for path in totals}
    core = max(totals, key=lambda path, ratio=dict(zip(totals, smooth, strict=True)): ratio[path] * totals[path][0] * bonus[path] * trust[path])
    suspects = paths.suspects[core]
    least = least_share * ratio_of[core] * bonus[core]
    dense = {path for path, ratio in ratio_of.items() if paths.suspects[path] <= suspects and ratio >= least}

    def region(path: int) -> int:
        return paths.article[path] if paths.article[path] >= 0 else max(paths.parent[path], 0)

    around = up = region(core)
    above = set()
    while up >= 0:
        above.add(up)
        up = paths.parent[up]
    # A container around the core, such as the body, holds more than the text that lies in it directly.
    regions = {around} | {r for r in map(region, dense) if r not in above}
    inside: list[bool] = []
    for path, parent in enumerate(paths.parent):
        inside.append(path in regions or parent >= 0 and inside[parent])
    fits = [paths.suspects[b.path] <= suspects for b in blocks]
    kept = [fit and (b.path in dense or inside[b.path] and ratio_of[b.path] > 0) for b, fit in zip(blocks, fits, strict=True)]
    for i in range(len(blocks) - 2, -1, -1):
        kept[i] |= kept[i + 1] and fits[i] and paths.tag[blocks[i].path] in HEADINGS
    return [b for b, keep in zip(blocks, kept, strict=True) if keep]


def main_text(page: str | None) -> str:
    """The text of a page's main blocks, one per line; empty for a NULL, empty or textless page.

    Broken markup is read as browsers do, as far as blocks go. Time and memory grow with the page's length, however deep it is nested.
    """
    return "\n".join(b.text for b in content_blocks(*blocks_of(page or "")))


def main_text_of(page: Column) -> Column:
    def batch(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return F.arrow_udf(batch, "string").asNondeterministic()(page)
