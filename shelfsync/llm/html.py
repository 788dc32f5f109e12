"""Main-text extraction from web pages by line-block distribution.

A page is stripped to lines, one for each block of markup. Menus, notices, forms and the like leave
a gap of empty lines. The text lengths of every few neighbouring lines are summed; the main text
begins where these sums first surge and ends where they last dive to nothing. Link text has no length,
so menus of links don't surge; between those two points, links are text like any other. ``<article>`` and ``<main>`` are one more signal: unless more text surges
outside them than the fullest of them holds, every line inside surges, however short it is, and the
lines outside count as empty. A teaser card beside the text thus doesn't hide it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.text import use_short_batches

# Lines whose lengths are added up, and the sum from which they surge.
BLOCK_LINES = 3
SURGE = 80

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
MAIN = frozenset(("article", "main"))
# Elements whose content is never markup, and those that are never main text.
RAW = frozenset("script style textarea title xmp noembed noframes iframe".split())
BOILERPLATE = frozenset("head nav header footer aside form menu dialog button select option template noscript svg canvas object audio video".split()) | RAW
# A class, id or role marks boilerplate if it is made of these words only, or of them and words of place
# and shape: "site-footer" does, "has-sidebar" doesn't. The first never lie around a page's main text;
# the others may name a wrapper after one of its parts.
REMARKS = frozenset(
    "ad ads advert adverts advertisement advertorial sponsor sponsored promo cookie cookies consent gdpr newsletter subscribe"
    " comment comments disqus replies respond related recommended".split()
)
PARTS = frozenset(
    "banner notice alert popup modal nav navigation navbar menu breadcrumb breadcrumbs sidebar side header footer masthead share sharing social"
    " complementary contentinfo search toolbar widget pagination pager skip".split()
)
PLACES = frozenset("site page post entry article main top bottom left right global primary secondary area bar box block button buttons icons link links list section slot unit form".split())
# Elements that some pages put around everything.
WRAPPING = frozenset(("form", "header"))
# An attribute: its name and its value.
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.IGNORECASE)
# A comment, or a tag: its slash, its name and its attributes, whose quoted values may hold ">".
_MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|$)""", re.DOTALL)


def _boilerplate(name: str, attributes: str) -> int:
    """0 for an element that may be text, 1 for boilerplate unless it wraps the text, 2 for boilerplate."""
    if name in BOILERPLATE:
        return 1 if name in WRAPPING else 2
    if not attributes or name in MAIN or name in ("html", "body"):
        return 0
    own = {key.lower(): "".join(value) for key, *value in reversed(_ATTRIBUTE.findall(attributes))}
    hidden = "hidden" in own or own.get("aria-hidden", "").lower() == "true" or _NO_DISPLAY.search(own.get("style", ""))
    found = 1 if hidden else 0
    for named in ("class", "id", "role"):
        for whole in own.get(named, "").lower().split():
            words = {w for w in re.split(r"[-_\d]+", whole) if w}
            if words <= REMARKS | PARTS | PLACES and not words <= PLACES:
                found = max(found, 2 if words & REMARKS else 1)
    return found


def lines_of(page: str) -> list[tuple[str, int, int]]:
    """The page's lines as (text, characters outside links, number of the outermost ``<article>`` or
    ``<main>`` around it or 0). Boilerplate leaves ``BLOCK_LINES`` empty lines.

    An element around the only marked text, or around most of an unmarked page's text, is a wrapper
    and no boilerplate, whatever its name.
    """
    lines, wrappers = _read(page, frozenset())
    if wrappers and not any(mark and text for text, _, mark in lines):
        lines, _ = _read(page, wrappers)
    return lines


def _read(page: str, wrappers: frozenset[int]) -> tuple[list[tuple[str, int, int]], frozenset[int]]:
    """The lines, and the places of boilerplate elements that look like wrappers; those at the places
    ``wrappers`` are read like any other element."""
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    # The open elements: name, kind of boilerplate, place, and the text and marks read before it.
    opened: list[tuple[str, int, int, int, int]] = []
    skipped = remarks = mains = marks = links = linked = read = held = 0
    doubtful: list[tuple[int, int, int]] = []  # place, text and marks of boilerplate that may be a wrapper

    def close_line() -> None:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            lines.append((text, max(0, len(text) - linked), marks if mains else 0))
        parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal skipped, remarks, mains, links
        while len(opened) > depth:
            name, boilerplate, place, read_before, held_before = opened.pop()
            if boilerplate == 1 and not remarks:
                doubtful.append((place, read - read_before, held - held_before))
            skipped -= boilerplate > 0
            remarks -= boilerplate == 2
            mains -= name in MAIN
            links -= name == "a"

    at, size = 0, len(page)
    while at < size:
        found = _MARKUP.search(page, at)
        text = page[at : found.start() if found else size]
        if text and not skipped:
            parts.append(text)
            linked += len(text) if links else 0
        if not remarks and not links:
            read += len(text.strip())
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name not in INLINE and not skipped:
            close_line()
        if found[1]:
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), None)
            # The end of an inline element never closes a block around it.
            if depth is not None and not (name in INLINE and any(x[0] not in INLINE for x in opened[depth + 1 :])):
                leave(depth)
            continue
        if name in VOID:
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else size
            continue
        if name not in INLINE:
            # A new block ends an open paragraph.
            paragraph = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] not in INLINE), None)
            if paragraph is not None and opened[paragraph][0] == "p":
                leave(paragraph)
        boilerplate = 0 if at in wrappers else _boilerplate(name, found[3] or "")
        if boilerplate and not skipped and name not in INLINE:
            lines += [("", 0, 0)] * BLOCK_LINES
        opened.append((name, boilerplate, at, read, held))
        skipped += boilerplate > 0
        remarks += boilerplate == 2
        held += name in MAIN and not remarks
        marks += name in MAIN and not mains
        mains += name in MAIN
        links += name == "a"
    if not skipped:
        close_line()
    leave(0)
    return lines, frozenset(place for place, text, mark in doubtful if mark or 2 * text > read)


def _stretches(lengths: list[int]) -> list[tuple[int, int, int]]:
    """The stretches of lines between two dives, as (largest sum, first line, line after the last)."""
    sums = [sum(lengths[i : i + BLOCK_LINES]) for i in range(len(lengths))]
    stretches: list[tuple[int, int, int]] = []
    start = None
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start = i
        elif not total and start is not None:
            stretches.append((max(sums[start:i]), start, i))
            start = None
    return stretches


def _follow_marks(lines: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The lines with the lengths that the page's marks give them, if its main text is in the marks."""
    inside: Counter[int] = Counter()
    for _, length, mark in lines:
        if mark:
            inside[mark] += length
    outside = [0 if mark else length for _, length, mark in lines]
    surging = sum(sum(outside[a:b]) for top, a, b in _stretches(outside) if top >= SURGE)
    if not inside or surging > max(inside.values()):
        return lines
    return [(text, len(text) + SURGE, mark) if mark else ("", 0, 0) for text, _, mark in lines]


def main_text(page: str) -> str:
    """The main text of a page: its blocks in order, each with single spaces, joined by a space.

    A page without text gives an empty one. If no lines surge, the first line of text is the beginning.
    """
    lines = _follow_marks(lines_of(page))
    stretches = _stretches([length for _, length, _ in lines])
    if not stretches:
        return ""
    begin = next((a for top, a, _ in stretches if top >= SURGE), stretches[0][1])
    # A sum looks ahead, so the first lines may have no length of their own.
    while not lines[begin][1]:
        begin += 1
    return " ".join(text for text, _, _ in lines[begin : stretches[-1][2]] if text)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with a column ``text``, the main text of each whole page; a null page counts as
    empty. Pages are read where they lie, without a shuffle."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(p or "") for p in batch], index=batch.index, dtype=object)

    use_short_batches(pages.sparkSession)
    return pages.withColumn(text, extract(F.col(html)))


def main_text_report(pages: DataFrame) -> DataFrame:
    """Per page: its address, its main text and the text's length in characters."""
    found = extract_main_text(pages.select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
