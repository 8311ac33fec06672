"""Main text of web pages by tag-path ratios.

Every block of text lies at the end of a path of tags, with their classes, from the root. For each
path, and for the element that holds it, the length and the punctuation of
their text outside links are divided by the number of blocks. Along the page
these ratios are smoothed, then fused to one score a path. The paths that reach
``MIN_SHARE`` of the best score show which element holds the main text, and
all blocks within it are kept, however short or long: lists, tables, code and
quotations too. Elements that declare what they are (``nav``,
``class="comments"``) are left out from the start, unless they wrap the page's text.

Where only a wide element holds all of the text, parts of it that consist of links
and stand before or after the text are menus. An ``h1`` before an element
without a heading is its title.

Defined cases: a null or empty page, or one without text, gives an empty text.
Open and wrongly nested tags are closed as browsers do. Rows repeated in full
give the same text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text isn't shown as part of a page.
_UNSEEN_TAGS = frozenset("button datalist dialog head iframe label noscript object option script select style svg template textarea title".split())
#: Elements that hold no main text, unless they wrap all of it.
LEFT_OUT_TAGS = frozenset("aside fieldset footer form menu nav".split())
#: Names in a class, id or role that say the same of any element: a whole name or its last word.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies discussion disqus footer gdpr menu modal nav navbar navigation newsletter "
    "notice notices notification pager pagination popup promo promoted promotion recommended related replies respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Of these, names of texts beside the main one, which may be longer than it or articles themselves.
_OTHER_TEXTS = frozenset(
    "aside comment comments discussion disqus footer menu nav promo promoted promotion recommended related replies respond sponsor "
    "sponsored".split())
#: Words after such a name that only say what it looks like or where it stands.
_SHAPES = frozenset(
    "area articles bar block body bottom box buttons column container content group icons inner items left link links list outer panel "
    "posts primary right secondary section slot stories top unit widgets wrap wrapper".split())
#: Words before a name that tell of the layout around it.
_STATES = frozenset("has hide is no show with without".split())
#: These are left out unless they stand inside the article.
_SITE_HEADER = frozenset({"header", "masthead"})
_MAIN = frozenset({"article", "main"})
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
_HELD = _BLOCKS | LEFT_OUT_TAGS | _UNSEEN_TAGS
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new one of these ends an open one that no element of the second set separates from it.
_ENDS_OPEN = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select", "datalist"}),
}
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？¿¡]")
_INSIDE = re.compile(r"/(article|main)\b")
#: A heading counts as the element that it heads.
_HEADING = re.compile(r"/h[1-6]( [^/]*)?$")
#: Parts of a text, never all of it: their scores aren't the measure for paragraphs.
_PARTS = frozenset("blockquote dd details dl dt figcaption figure li ol pre table tbody tfoot thead tr ul".split())
_PARAGRAPHS = frozenset("h1 h2 h3 h4 h5 h6 hr p summary".split())
_PAGE = frozenset({"", "html", "body"})
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Share of the best path's score from which a path shows where the main text is.
MIN_SHARE = 0.12
#: Characters and punctuation marks of one block that count for its score.
MOST_TEXT, MOST_MARKS = 600, 10
#: Share of linked text from which a part of the page is a menu.
MENU_SHARE = 0.8
#: Share of the page's text that only an element around the main text holds.
WRAPPED_SHARE = 0.75
#: How much more a path inside an ``article`` or ``main`` element counts.
INSIDE_MAIN = 4.0


def _names(given: str) -> set[str]:
    """What the names of a class, id or role call their element."""
    found = set()
    for name in given.split():
        words = [word.lower() for word in _NAME.findall(name) if len(word) > 1]
        if _STATES.isdisjoint(words[:-1]):
            found.add("".join(words))
            while len(words) > 1 and words[-1] in _SHAPES:
                words.pop()
            found.update(words[-1:])
    return found


class _Element(NamedTuple):
    tag: str
    unseen: bool
    path: str
    number: int


class _Block(NamedTuple):
    path: str
    holder: str  # path of the element that holds the block
    text: str
    linked: int  # characters in links
    element: int


class _Blocks(HTMLParser):
    """Collects each block that is seen, and by its number each element's tag, parent and the names that declare it no main text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.tags, self.parents = [""], [0]
        self.declared: dict[int, set[str]] = {}
        self._open = [_Element("", False, "", 0)]
        self._text: list[str] = []
        self._linked = 0
        self._in_link = False

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            own = self._open[-1]
            self.blocks.append(_Block(own.path, self._open[-2].path if len(self._open) > 1 else own.path, text, self._linked, own.number))
        self._text, self._linked = [], 0

    def _close(self, place: int) -> None:
        self._end_block()
        del self._open[place:]
        self._in_link = False

    @staticmethod
    def _unseen(tag: str, given: dict[str, str | None]) -> bool:
        hidden = "hidden" in given or given.get("aria-hidden") == "true"
        return tag in _UNSEEN_TAGS or hidden or "display:none" in (given.get("style") or "").replace(" ", "").lower()

    def _declared(self, tag: str, given: dict[str, str | None]) -> set[str]:
        if tag in ("html", "body") or tag in _MAIN:
            return set()
        names = {tag}.union(*(_names(given.get(key) or "") for key in ("class", "id", "role")))
        inside = any(element.tag in _MAIN for element in self._open)
        return names & (LEFT_OUT_NAMES | (LEFT_OUT_TAGS & {tag}) | (frozenset() if inside else _SITE_HEADER))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        elif tag in ("td", "th"):
            self._text.append(" ")
        elif tag == "a":
            self._in_link = True
        if tag in _EMPTY:
            return
        given = dict(attrs)
        declared = self._declared(tag, given) if attrs or tag in _HELD else set()
        unseen = self._unseen(tag, given) or (bool(declared) and tag not in _BLOCKS)
        if tag not in _HELD and not unseen:
            return
        if tag in _BLOCKS and self._open[-1].tag == "p":
            self._close(len(self._open) - 1)
        if tag in _ENDS_OPEN:
            ended, limits = _ENDS_OPEN[tag]
            for place in range(len(self._open) - 1, 0, -1):
                if self._open[place].tag in limits:
                    break
                if self._open[place].tag in ended:
                    self._close(place)
                    break
        if tag in _BLOCKS:
            self._end_block()
        held_by = self._open[-1]
        kind = (given.get("class") or "").strip()
        path = f"{held_by.path}/{tag} {kind}" if kind else f"{held_by.path}/{tag}"
        self._open.append(_Element(tag, held_by.unseen or unseen, path, len(self.tags)))
        if declared:
            self.declared[len(self.tags)] = declared
        self.tags.append(tag)
        self.parents.append(held_by.number)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        for place in range(len(self._open) - 1, 0, -1):
            if self._open[place].tag == tag:
                if tag in _BLOCKS:
                    self._close(place)
                else:
                    del self._open[place:]
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1].unseen:
            return
        self._text.append(data)
        if self._in_link:
            self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def _left_out(page: _Blocks) -> list[bool]:
    """For each element whether it, or one around it, is declared to be no main text and doesn't wrap the page's text."""
    size, inner = [0] * len(page.tags), {tag: [int(t == tag) for t in page.tags] for tag in ("article", "main", "h1")}
    for block in page.blocks:
        size[block.element] += max(0, len(block.text) - block.linked)
    for element in range(len(page.tags) - 1, 0, -1):
        for sums in (size, *inner.values()):
            sums[page.parents[element]] += sums[element]
    out = [False] * len(page.tags)
    for element in range(1, len(page.tags)):
        names = page.declared.get(element)
        if names:
            articles = inner["article"][element]
            whole = articles == inner["article"][0] and inner["main"][element] == inner["main"][0]
            most = whole and size[element] >= WRAPPED_SHARE * size[0]
            wraps = inner["main"][element] or (most and inner["h1"][element]) or (not names & _OTHER_TEXTS and whole and (articles or most))
            out[element] = not wraps
        out[element] = out[element] or out[page.parents[element]]
    return out


def _ratios(blocks: list[_Block], paths: list[str]) -> np.ndarray:
    """For each block the text and punctuation a block of the same path."""
    sums: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for block, path in zip(blocks, paths, strict=True):
        held = sums[path]
        held[0] += min(MOST_TEXT, max(0, len(block.text) - block.linked))
        held[1] += min(MOST_MARKS, len(_PUNCTUATION.findall(block.text))) if block.linked < len(block.text) else 0
        held[2] += 1
    return np.array([sums[path][0] / sums[path][2] * (1 + sums[path][1] / sums[path][2]) for path in paths])


def _path_scores(blocks: list[_Block]) -> np.ndarray:
    """For each block the score of its path."""
    own, held = _ratios(blocks, [b.path for b in blocks]), _ratios(blocks, [b.holder for b in blocks])
    own = np.where([bool(_HEADING.search(b.path)) for b in blocks], held, own)
    smooth = np.convolve(np.pad(held, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    inside = np.array([INSIDE_MAIN if _INSIDE.search(b.path) else 1.0 for b in blocks])
    scores: dict[str, list[float]] = defaultdict(list)
    for block, score in zip(blocks, np.sqrt((own + 1) * np.minimum(smooth, held * 2)) * inside, strict=True):
        scores[block.path].append(float(score))
    return np.array([sum(scores[b.path]) / len(scores[b.path]) for b in blocks])


def _main_element(page: _Blocks, lines: list[list[int]], telling: np.ndarray) -> int:
    """The element that holds the main text; ``lines`` has the elements around each block, from the root on."""
    around = [lines[i] for i in np.flatnonzero(telling)]
    common = [level[0] for level in zip(*around, strict=False) if len(set(level)) == 1]
    while len(common) > 1 and page.tags[common[-1]] in _PARTS | _PARAGRAPHS:
        common.pop()
    with_text = {
        page.parents[b.element] if page.tags[b.element] in _PARAGRAPHS else b.element for b in page.blocks if b.linked < len(b.text)}
    chosen = common[-1]
    for element in reversed(common):
        if page.tags[element] in _PAGE:
            break
        if element in with_text or page.tags[element] in _MAIN:
            chosen = element
        if page.tags[element] in _MAIN:
            break
    return chosen


def _menus(page: _Blocks, lines: list[list[int]], main: int, telling: np.ndarray) -> set[int]:
    """Blocks in parts of a wide element that consist of links and stand before or after the text."""
    parts: dict[int, list[int]] = defaultdict(list)
    for i, line in enumerate(lines):
        if main in line[:-1]:
            parts[line[line.index(main) + 1]].append(i)
    first, last = np.flatnonzero(telling)[[0, -1]]
    found: set[int] = set()
    for part, held in parts.items():
        linked, size = sum(page.blocks[i].linked for i in held), sum(len(page.blocks[i].text) for i in held)
        if page.tags[part] not in _PARAGRAPHS and linked >= MENU_SHARE * size and (held[-1] < first or held[0] > last):
            found.update(held)
    return found


def main_text(html: str | None) -> str:
    """The main text's blocks in page order, with an empty line between them."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    left_out = _left_out(page)
    blocks = page.blocks = [b for b in page.blocks if not left_out[b.element]]
    if not blocks:
        return ""
    scores = _path_scores(blocks)
    lines = []
    for block in blocks:
        line = [block.element]
        while line[-1]:
            line.append(page.parents[line[-1]])
        lines.append(line[::-1])
    plain = np.array([not any(page.tags[element] in _PARTS for element in line) for line in lines])
    telling = (scores >= MIN_SHARE * scores.max()) | (plain & (scores > 0) & (scores >= MIN_SHARE * scores[plain].max(initial=0.0)))
    main = _main_element(page, lines, telling)
    kept = {i for i, line in enumerate(lines) if main in line}
    headed = any(_HEADING.search(blocks[i].path) for i in kept)
    titles = [i for i in range(min(kept)) if page.tags[blocks[i].element] == "h1"]
    wide = page.tags[main] in _PAGE or not any(line[-1] == main or (line[-2:-1] == [main] and page.tags[line[-1]] in _PARAGRAPHS) for line in lines)
    if wide and page.tags[main] not in _MAIN:
        kept -= _menus(page, lines, main, telling)
    if not headed:
        kept.update(titles[-1:])
    return "\n\n".join(blocks[i].text for i in sorted(kept))


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "main_text") -> DataFrame:
    """Add the main text of each page, never null."""

    @F.pandas_udf("string")
    def extract(pages_html: pd.Series) -> pd.Series:
        return pages_html.map(main_text, na_action=None)

    return pages.withColumn(out_col, extract(F.coalesce(F.col(html_col), F.lit(""))))
