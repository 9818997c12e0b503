"""The main text of web pages.

A page's events are gathered into blocks, the lines of the method: each has its text, the tags seen
in it and the elements around it. The ratio of text to tags of each block is smoothed along the page
and split into two clusters; dense blocks mark where the content is. The smallest element that holds
them all is the article's, and everything in it stays except parts that name themselves as
something else, such as menus, notices, forms and comments. A name doesn't hide an element that the
article is in: layout wrappers are often named after the sidebar or menu beside it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hornero.llm.tables import read_table

#: Elements that aren't part of an article's text, with all they hold.
ASIDE = frozenset(
    "head script style noscript template svg math iframe object canvas audio video select button "
    "textarea form nav aside footer dialog menu".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that an opening tag of the same kind ends, if their own end tag is missing.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Elements that keep such a tag from reaching beyond them.
GROUPS = frozenset("ul ol dl table select article main section div".split())
#: Words in a class, id or role that mark what surrounds an article.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|"
    r"footer|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|"
    r"search|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Weights of the neighbours in the smoothed ratio: a Gaussian of width 1 over two blocks each way.
SMOOTH = np.exp(-np.arange(-2, 3) ** 2 / 2)


class _Blocks(HTMLParser):
    """Blocks of a page as (text parts, number of tags, innermost element around it)."""

    def __init__(self, shown: Container[int] = ()) -> None:
        """``shown``: ids of elements that stay whatever their names are."""
        super().__init__(convert_charrefs=True)
        self.shown = shown
        #: Ids of elements with names that mark what surrounds an article.
        self.named: set[int] = set()
        #: Whether an article is in such an element, and the length of the text in them.
        self.wrapped, self.unseen = False, 0
        self.blocks: list[tuple[list[str], int, int]] = []
        #: Name and parent of every element; the page itself is element 0. Parents come before children.
        self.names, self.parents = ["page"], [0]
        self._open: list[tuple[str, int, bool, bool]] = []
        self._kinds: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = 0
        self._hidden = 0
        self._aside = 0

    def _inner(self) -> int:
        return self._open[-1][1] if self._open else 0

    def end_block(self) -> None:
        if self._parts:
            self.blocks.append((self._parts, self._tags, self._inner()))
            self._parts, self._tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in SELF_ENDING:
            self._close(tag, within=GROUPS)
        hidden = tag in ASIDE or tag == "header" and not (self._kinds["article"] or self._kinds["main"])
        number, named = len(self.names), False
        if attrs and not hidden and tag not in ("html", "body", "article", "main"):
            # The attribute hidden holds for all elements.
            hidden = any(name == "hidden" for name, _ in attrs)
            named = not hidden and any(
                name in ("class", "id", "role") and BOILERPLATE.search(value or "") for name, value in attrs
            )
        if named:
            self.named.add(number)
            named = number not in self.shown
        self.wrapped |= tag in ("article", "main") and self._aside > 0
        self.names.append(tag)
        self.parents.append(self._inner())
        self._open.append((tag, number, hidden, named))
        self._kinds[tag] += 1
        self._hidden += hidden
        self._aside += named

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE:
            self.end_block()
        self._close(tag)

    def _close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of this kind, and what was left open in it."""
        if not self._kinds[tag]:
            return
        place = len(self._open) - 1
        while self._open[place][0] != tag:
            if self._open[place][0] in within:
                return
            place -= 1
        for name, _, hidden, named in self._open[place:]:
            self._kinds[name] -= 1
            self._hidden -= hidden
            self._aside -= named
        del self._open[place:]

    def handle_data(self, data: str) -> None:
        if self._aside and not self._hidden:
            self.unseen += len(data.strip())
        elif not self._hidden:
            self._parts.append(data)


def dense_blocks(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which blocks have much text for their tags: smoothed ratios in the upper of two clusters."""
    ratios = lengths / np.maximum(tags, 1)
    # Divided by the weights within the page, so that blocks near its ends aren't lowered.
    smooth = (np.convolve(ratios, SMOOTH) / np.convolve(np.ones(len(ratios)), SMOOTH))[2:-2]
    threshold = smooth.mean()
    for _ in range(20):
        upper = smooth >= threshold
        if upper.all() or not upper.any():
            break
        middle = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if abs(middle - threshold) < 1e-9:
            break
        threshold = middle
    upper = smooth >= threshold
    # Clusters this close together are one: the whole page is content.
    if upper.all() or not upper.any() or smooth[~upper].mean() > smooth[upper].mean() / 2:
        return np.ones(len(smooth), bool)
    return upper


def _read(page: str, shown: Container[int] = ()) -> tuple[_Blocks, list[tuple[str, int, int]]]:
    """The parser after the whole page, and the blocks that have text."""
    parser = _Blocks(shown)
    parser.feed(page)
    parser.close()
    parser.end_block()
    blocks = [(" ".join("".join(parts).split()), tags, inner) for parts, tags, inner in parser.blocks]
    return parser, [block for block in blocks if block[0]]


def _weigh(parser: _Blocks, blocks: list[tuple[str, int, int]]) -> list[int]:
    """Length of the dense text in each element, added up from the innermost."""
    lengths = np.array([len(text) for text, _, _ in blocks])
    dense = dense_blocks(lengths, np.array([tags for _, tags, _ in blocks]))
    weight = [0] * len(parser.names)
    for (_, _, inner), length, chosen in zip(blocks, lengths.tolist(), dense):
        weight[inner] += length * bool(chosen)
    for number in range(len(weight) - 1, 0, -1):
        weight[parser.parents[number]] += weight[number]
    return weight


def _wrappers(page: str) -> set[int]:
    """Elements that hold the article, though their names mark what surrounds one.

    These hold a main element or the longest article. Comments are often articles too, but shorter.
    On pages without articles, they hold most of the dense text.
    """
    parser, blocks = _read(page, range(len(page) + 1))  # all elements
    if not blocks:
        return set()
    weight = _weigh(parser, blocks)
    longest = max(
        (n for n, name in enumerate(parser.names) if name == "article" and weight[n]),
        key=lambda n: (weight[n], -n), default=None,
    )
    held: set[int] = set()
    for number, name in enumerate(parser.names):
        if number == longest or name == "main" and weight[number]:
            while number and parser.parents[number] not in held:
                number = parser.parents[number]
                held.add(number)
    if longest is None:
        held |= {number for number, length in enumerate(weight) if length > 0.5 * weight[0]}
    return held & parser.named


def extract_text(page: str | None) -> str:
    """Main text of a whole page: blocks joined by one space; empty if there is none."""
    page = page or ""
    cut = page.rfind("<")
    if page[cut + 1 : cut + 2].isalpha() and ">" not in page[cut:]:
        page = page[:cut]  # a tag that the page's end cuts off
    parser, blocks = _read(page)
    if parser.wrapped or parser.unseen > sum(len(text) for text, _, _ in blocks):
        if shown := _wrappers(page):
            parser, blocks = _read(page, shown)
    if not blocks:
        return ""
    weight = _weigh(parser, blocks)
    # The innermost element with all of the dense text; children come after their parents.
    region = max(number for number, length in enumerate(weight) if length == weight[0])
    while parser.names[region] in SELF_ENDING or parser.names[region] in INLINE:
        region = parser.parents[region]
    inside = [region == 0]
    for number in range(1, len(parser.names)):
        inside.append(number == region or inside[parser.parents[number]])
    return " ".join(text for text, _, inner in blocks if inside[inner])


def main_text(html: Column) -> Column:
    """Main text of the pages in a column; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([extract_text(page) for page in pages], dtype=object)

    return run(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
