"""The main text of web pages, from flat blocks judged by a decision tree.

A page is cut into blocks of text where block-level markup begins or ends.  Each
block is described by its number of words and its share of linked words, by those of
the blocks before and after it, and by the kind of container it stands in.  A small
decision tree, learned from the labelled table below, tells article text from the
rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.tables import text_table
from millwright.llm.words import slices

#: Elements whose content is never text for readers.
_SILENT = frozenset("script style noscript template svg iframe object canvas audio video head math".split())
#: Elements that stand inside a line and do not end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind begins.
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
#: Elements, roles and names that hold what surrounds an article.
_AROUND = frozenset("nav footer aside form header button select textarea dialog menu fieldset".split())
_AROUND_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo(?:tion)?|navi?|navigation|navbar|menu|sidebar|"
    r"breadcrumbs?|footer|header|masthead|comments?|commentlist|respond|replies|disqus|cookies?|consent|notice|gdpr|popup|"
    r"modal|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widget|toolbar|pagination|pager|"
    r"skip|search|complementary|contentinfo|alert)(?:$|[\s_-])",
    re.I,
)
#: Class names that tell what a page has or lacks, or what a post is about, not what the element is.
_OTHER_NAME = re.compile(r"(?:has|no|with|without|tag|category)[_-]", re.I)
#: Readers' comments are often marked up as articles; nothing else that surrounds an article is.
_COMMENT_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|respond|repl(?:y|ies)|disqus)(?:$|[\s_-])", re.I)
_ARTICLE = frozenset(("article", "main"))
_ARTICLE_NAME = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|main|content|body)(?:$|[\s_-])", re.I)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S
)
_NAMES = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)


#: Places while a page is read: in surroundings that an article can still begin in, and in a form.
_NAMED, _FORM = -2, -3
#: A form that holds a block of so many words, few of them linked, stands around the page's text.
_FORM_TEXT_WORDS = 30


@dataclass
class Block:
    """A run of text between block-level markup; ``place``: 1 in an article, -1 in what surrounds it, else 0."""

    text: str
    words: int
    linked: int
    place: int


def _names_surroundings(value: str, tag: str, in_article: bool) -> bool:
    around = _COMMENT_NAME if tag in _ARTICLE else _AROUND_NAME
    for name in value.split():
        # An article's own header holds its title.
        name = re.sub("header", "", name, flags=re.I) if in_article else name
        if not _OTHER_NAME.match(name) and around.search(name):
            return True
    return False


def _place(tag: str, attributes: str, outer: int) -> int:
    if outer == -1:
        return -1
    # What surrounds an article can hold it, but what stands inside one, such as comments, holds no other.
    around = -1 if outer > 0 else _NAMED
    place = outer
    if tag == "form" and outer == 0:
        place = _FORM
    elif tag in _AROUND and not (tag == "header" and outer > 0):
        place = around if tag in ("form", "header", "fieldset") else -1
    elif tag in _ARTICLE:
        place = 1
    for name, *values in _NAMES.findall(attributes or ""):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return -1
        if name == "aria-hidden" or tag in ("html", "body"):
            continue
        if _names_surroundings(value, tag, place > 0):
            return around
        if place == 0 and _ARTICLE_NAME.search(value):
            place = 1
    return place


def _settle_forms(blocks: list[Block], forms: list[int]) -> None:
    """Give the blocks of each form their place: that of plain text if the form stands around text."""
    around_text = {
        f for b, f in zip(blocks, forms) if b.place in (_FORM, 1) and b.words >= _FORM_TEXT_WORDS and 3 * b.linked < b.words
    }
    for b, f in zip(blocks, forms):
        if b.place < 0:
            b.place = 0 if b.place == _FORM and f in around_text else -1


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order; markup may be unclosed, cut off or wrongly nested."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, int]] = []
    depth: dict[str, int] = {}
    text: list[str] = []
    linked: list[str] = []
    forms: list[int] = []
    place, at, size, form = 0, 0, len(page), 0

    def end_block() -> None:
        if text:
            words = html.unescape("".join(text)).split()
            if words:
                in_links = len(html.unescape(" ".join(linked)).split())
                blocks.append(Block(" ".join(words), len(words), in_links, place))
                forms.append(form)
            text.clear()
            linked.clear()

    def add(piece: str) -> None:
        if piece:
            text.append(piece)
            if depth.get("a"):
                linked.append(piece)

    def leave(tag: str) -> None:
        nonlocal place, form
        name = None
        while name != tag:
            name, before = open_tags.pop()
            depth[name] -= 1
            if name not in _INLINE or before != place:
                end_block()
            place = before
            form += name == "form"

    while at < size:
        token = _TOKEN.search(page, at)
        if not token:
            add(page[at:])
            break
        add(page[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag not in _INLINE:
            end_block()
        if token[1]:
            if depth.get(tag):
                leave(tag)
        elif tag in _SILENT:
            close = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else at if tag == "head" else size
        elif tag not in _EMPTY and not token[3].endswith("/"):
            if tag in _CLOSED_BY_NEXT and depth.get(tag):
                above = next((name for name, _ in reversed(open_tags) if name not in _INLINE), None)
                if above == tag:
                    leave(tag)
            inner = _place(tag, token[3], place)
            if inner != place:
                end_block()
            open_tags.append((tag, place))
            depth[tag] = depth.get(tag, 0) + 1
            place = inner
            form += tag == "form"
    end_block()
    _settle_forms(blocks, forms)
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """The place of each block, its words and link density, and those of its neighbours."""
    words = np.array([b.words for b in blocks], float)
    density = np.array([b.linked / b.words for b in blocks], float)
    out = np.zeros((len(blocks), 7))
    out[:, 0], out[:, 1], out[:, 2] = [b.place for b in blocks], words, density
    out[1:, 3], out[1:, 4] = words[:-1], density[:-1]
    out[:-1, 5], out[:-1, 6] = words[1:], density[1:]
    return out


#: Labelled blocks that read alike whatever stands around them: place, words, link density, and 1 for article text.
LABELLED = (
    (-1, 1, 1.0, 0),
    (-1, 2, 0.0, 0),
    (-1, 9, 0.0, 0),
    (-1, 40, 0.1, 0),
    (-1, 200, 0.0, 0),
    (1, 1, 0.0, 1),
    (1, 3, 0.3, 1),
    (1, 9, 0.0, 1),
    (1, 40, 0.1, 1),
    (1, 200, 0.0, 1),
    (0, 30, 0.0, 1),
    (0, 60, 0.1, 1),
    (0, 200, 0.0, 1),
    (0, 2, 1.0, 0),
    (0, 12, 1.0, 0),
    (0, 40, 0.8, 0),
)
#: Neighbours they were seen with: words and link density of the block before and of the block after.
NEIGHBOURS = ((0, 0.0, 0, 0.0), (1, 1.0, 2, 1.0), (50, 0.0, 2, 1.0), (2, 1.0, 50, 0.0), (8, 0.0, 90, 0.1), (60, 0.1, 3, 0.0))
#: Blocks that only their neighbours tell apart: place, words, link density, the neighbours, and 1 for article text.
LABELLED_IN_CONTEXT = (
    (0, 4, 0.0, 50, 0.0, 60, 0.0, 1),
    (0, 9, 0.0, 2, 1.0, 45, 0.0, 1),
    (0, 6, 0.0, 40, 0.1, 30, 0.0, 1),
    (0, 12, 0.0, 7, 0.0, 80, 0.0, 1),
    (0, 4, 0.0, 2, 1.0, 3, 1.0, 0),
    (0, 9, 0.0, 3, 1.0, 0, 0.0, 0),
    (0, 6, 0.0, 0, 0.0, 2, 1.0, 0),
    (0, 12, 0.0, 5, 0.0, 6, 0.5, 0),
    (1, 4, 1.0, 5, 1.0, 4, 1.0, 0),
    (1, 3, 1.0, 4, 1.0, 6, 1.0, 0),
    (1, 4, 1.0, 40, 0.0, 50, 0.0, 1),
    (1, 7, 1.0, 60, 0.1, 3, 0.0, 1),
)


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 8):
    """A decision tree: a label, or (feature, threshold, tree below it, tree from it on)."""
    majority = int(labels.mean() * 2 >= 1)
    if depth == 0 or labels.min() == labels.max():
        return majority
    best = None
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] < cut
            impurity = sum(m.sum() * (p := labels[m].mean()) * (1 - p) for m in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, f, float(cut), low
    if best is None:
        return majority
    _, f, cut, low = best
    return f, cut, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


@lru_cache(1)
def default_tree():
    """The tree learned from the labelled blocks."""
    alike = [(*block, *near, label) for *block, label in LABELLED for near in NEIGHBOURS]
    table = np.array([*alike, *LABELLED_IN_CONTEXT], float)
    return grow_tree(table[:, :-1], table[:, -1])


def judge(tree, rows: np.ndarray) -> np.ndarray:
    """The tree's label, as a boolean, for each row of features."""
    if isinstance(tree, int):
        return np.full(len(rows), bool(tree))
    f, cut, low, high = tree
    below = rows[:, f] < cut
    return np.where(below, judge(low, rows), judge(high, rows))


def main_text(page: str, tree=None) -> str:
    """The article of a page: its blocks in order, one space between them."""
    blocks = blocks_of(page)
    if not blocks:
        return ""
    kept = judge(tree or default_tree(), block_features(blocks))
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row per page: its id and url, ``text`` and ``n_chars``, the text's code points.

    The text is empty for a null or empty page and for one without an article.
    Every row is answered, repeated ones too; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(h or "") for h in part["html"].to_pylist()]
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.record_batch(
                    {"id": part["id"], "url": part["url"], "text": pa.array(texts, pa.string()), "n_chars": sizes}
                )

    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")
    )
    out = rows.mapInArrow(extract, "id long, url string, text string, n_chars long")
    return out.withColumnsRenamed({"id": id_column, "url": url_column})


def main_text_report(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(text_table(spark, base, "pages"))
