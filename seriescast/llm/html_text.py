"""The main text of web pages by the distribution of text over lines.

Markup is stripped so that each block element is a line, and a line's weight
is the length of its text outside links. Sums over a sliding window of lines
are zero along menus and other page furniture and surge where running text
begins. The text between such a surge and the next dive to zero is kept,
whole, if it anywhere reaches the density of running text, and so is shorter
text between two such stretches.

Elements that say what they are help: navigation, forms, adverts, comments
and the like weigh nothing. A class, id or role is only a hint of that: an
element with most of the page's text is looked into if no running text is left
without it. If most of the running text found lies in an ``article`` or ``main``
element, that element's lines are the text.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is no text, tags, declarations, and a tag cut off at the end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("aside button dialog footer form menu nav select".split())

#: Words of class, id or role that mark page furniture.
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|disqus|footer|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|"
    r"search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Openings of names that tell of the layout or of what an element lacks or contains, not what it is.
LAYOUT = re.compile(r"(?<!\S)(?:(?:no|not|non|has|with|without)[_-]\S*|elementor-widget(?!\S)|elementor-widget-)", re.I)

WINDOW = 3
DENSE = 80


def _is_furniture(tag: str, in_article: bool) -> bool:
    return tag in FURNITURE or tag == "header" and not in_article


def _is_named_furniture(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    return any(NAMES.search(LAYOUT.sub("", a or b or c)) for a, b, c in NAMING.findall(attributes))


def _lines(html: str, opened: frozenset[int] = frozenset()) -> tuple[list[tuple[str, int, str]], dict[int, int]]:
    """(text, weight, enclosing element: article, main or none) of each line; a line of furniture is empty.

    Also the weight of each element skipped for its name, by its place in
    ``html``; those at the places ``opened`` are not skipped.
    """
    lines: list[tuple[str, int, str]] = []
    held: list[str] = []
    linked, in_link, skipped, skip_depth, inside = 0, False, "", 0, {"article": 0, "main": 0}

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(held)).split())
        if text:
            lines.append((text, max(0, len(text) - linked), next((k for k, n in inside.items() if n), "")))
        held.clear()
        linked = 0

    at, named, skipped_link, weights = 0, None, False, {}
    for found in MARKUP.finditer(html):
        text, at = html[at : found.start()], found.end()
        if not skipped and text:
            held.append(text)
            linked += len(text) if in_link else 0
        elif named is not None and not skipped_link:
            weights[named] += len(text.strip())
        tag = (found[3] or "").lower()
        if not tag:
            continue
        closing = bool(found[2])
        if skipped and not (tag in inside and not closing):
            skip_depth += (tag == skipped) * (-1 if closing else 1)
            if tag == "a" or tag in BLOCKS:
                skipped_link = tag == "a" and not closing
            if skip_depth == 0:
                skipped, named = "", None
            elif tag in BLOCKS and not closing and not any(inside.values()):
                lines.append(("", 0, ""))
            continue
        skipped, named = "", None
        if tag in BLOCKS:
            end_line()
            in_link = False
        elif tag in ("br", "td", "th"):
            held.append(" ")
        elif tag == "a":
            in_link = not closing
        if tag in inside:
            inside[tag] = max(0, inside[tag] + (-1 if closing else 1))
        elif not closing and tag not in VOID:
            if _is_furniture(tag, any(inside.values())):
                end_line()
                skipped, skip_depth = tag, 1
            elif at not in opened and _is_named_furniture(tag, found[4]):
                end_line()
                skipped, skip_depth, named, skipped_link = tag, 1, at, in_link
                weights[at] = 0
    if not skipped:
        held.append(html[at:])
    end_line()
    return lines, weights


def _has_running_text(lines: list[tuple[str, int, str]]) -> bool:
    return any(sum(weight for _, weight, _ in lines[i : i + WINDOW]) >= DENSE for i in range(len(lines)))


def _page_lines(html: str) -> list[tuple[str, int, str]]:
    """The page's lines, with those of elements that hold its main text in spite of their names."""
    opened: frozenset[int] = frozenset()
    while True:
        lines, weights = _lines(html, opened)
        place = max(weights, key=weights.__getitem__, default=None)
        others = sum(weight for _, weight, _ in lines) + sum(weights.values())
        if place is None or weights[place] < DENSE or 2 * weights[place] <= others or _has_running_text(lines):
            return lines
        opened |= {place}


def main_text(html: str | None) -> str:
    """The page's main text, its blocks joined by an empty line; empty for null and for pages without text."""
    lines = _page_lines(html or "")
    spans: list[tuple[int, int, int]] = []  # (densest window, start, end) from each surge to its dive
    start, densest = None, 0
    for i in range(len(lines) + 1):
        window = sum(weight for _, weight, _ in lines[i : i + WINDOW])
        if window and start is None:
            start, densest = i, 0
        if start is not None and not window:
            spans.append((densest, start, i))
            start = None
        densest = max(densest, window)
    dense = [s for s in spans if s[0] >= DENSE] or [max(spans)] if spans else []
    weight_of = {element: 0 for element in ("article", "main", "")}
    for _, a, b in dense:
        for _, weight, element in lines[a:b]:
            weight_of[element] += weight
    for element in ("article", "main"):
        if dense and 2 * weight_of[element] >= sum(weight_of.values()):  # its short lines belong to it, too
            return "\n\n".join(text for text, _, inside in lines if inside == element)
    if not dense:
        return ""
    start, end = dense[0][1], dense[-1][2]
    while not lines[start][1]:  # the window sees the surge before it comes
        start += 1
    return "\n\n".join(text for text, _, _ in lines[start:end] if text)  # short lines between running text are part of it


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the column ``text``, the main text of ``html``; a column ``text`` that was there is replaced."""

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", extracted("html"))
