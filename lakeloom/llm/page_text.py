"""Main text of HTML pages by tag-path ratios.

Every text block belongs to a path of tags from the root. Text length and punctuation, less the
text of links, are averaged over the blocks of a path. These ratios are smoothed in page order
and fused with the unsmoothed ones, and every container with a block above the threshold is
content. All its blocks are kept, short ones too, with the headings and short blocks beside it,
except parts that tags or class names mark as navigation, advertising, comments and the like.
"""

from __future__ import annotations

import heapq
import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import ship_package

#: Elements whose content is never text of the page.
RAW = "script|style|noscript|template|svg|iframe|textarea|select|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[a-z/!?][^>]*(?:>|\Z)",
    re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Block elements that hold text themselves; the container of a block is what encloses them.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead table ul ol dl pre blockquote figcaption figure address caption".split())
MARKED_TAGS = frozenset("head nav footer aside form button menu dialog".split())
#: Words of class, id and role values that mark a part which is not the article.
MARKED_NAMES = frozenset("""ad ads advert adverts advertisement advertisements sponsor sponsored promo promotion banner
    nav navigation navbar menu breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent notice gdpr popup modal overlay
    comment comments disqus respond reply replies share sharing social related recommended newsletter subscribe signup login widget
    pagination pager skip toolbar complementary contentinfo""".split())
#: Words that may stand beside them in one name, as in "site-footer" or "comment-list".
FRAME_NAMES = frozenset("""area articles bar block bottom box buttons col column container content footer form global group header
    inner item items left link links list local main media outer page post posts primary right row secondary section site slot
    stories text thread top unit wrap wrapper""".split())
#: Parts that stay out even where little other text is left.
FIRM_TAGS, FIRM_NAMES = MARKED_TAGS - {"form"}, frozenset("comment comments disqus respond reply replies".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Content scores at least this share of the best score, or one standard deviation if that is less.
SHARE = 0.2
#: Weight of a punctuation mark in characters, and of text inside article or main elements.
MARK_WEIGHT, ARTICLE_WEIGHT = 10, 3
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


#: A marked part is looked into when less than this share of the page's text is outside of such parts.
LEAST_OUTSIDE = 0.05


class Paths:
    """Tag paths from the root, each with a number; what is known of a path comes from its parent in one step."""

    def __init__(self) -> None:
        self.numbers: dict[tuple[int, str], int] = {}
        self.parent, self.tag = [0], [""]
        self.article, self.main = [0], [0]  # the outermost article and main element on the path, or 0
        self.heading, self.holds_text = [False], [False]
        self.container = [0]  # the path without the elements that hold text themselves

    def below(self, parent: int, tag: str) -> int:
        number = self.numbers.get((parent, tag))
        if number is None:
            number = self.numbers[parent, tag] = len(self.parent)
            self.parent.append(parent)
            self.tag.append(tag)
            self.article.append(self.article[parent] or (number if tag == "article" else 0))
            self.main.append(self.main[parent] or (number if tag == "main" else 0))
            self.heading.append(self.heading[parent] or tag in HEADINGS)
            self.holds_text.append(self.holds_text[parent] or tag in TEXT)
            self.container.append(self.container[parent] if self.holds_text[parent] else parent if tag in TEXT else number)
        return number

    def surroundings(self, container: int) -> int:
        """The article or main element around a container, or else its parent below the page's body."""
        parent = self.parent[container]
        return self.article[container] or self.main[container] or (parent if parent and self.tag[parent] not in ("html", "body") else container)


@dataclass
class Block:
    path: int
    mark: int
    parts: list[str]
    linked: int = 0


def _mark(tag: str, attributes: str, inside_article: bool) -> str:
    """'firm' or 'soft' for an element that tag or names mark as no part of the article, else ''."""
    if tag in FIRM_TAGS or (tag == "header" and not inside_article):
        return "firm"
    found = "soft" if tag in MARKED_TAGS else ""
    if tag in ("body", "html", "article", "main") or "=" not in attributes:
        return found
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            marking = words & MARKED_NAMES
            if marking and words <= MARKED_NAMES | FRAME_NAMES:
                if marking & FIRM_NAMES:
                    return "firm"
                found = "soft"
    return found


def blocks_of(page: str) -> tuple[list[Block], Paths, list[tuple[int, str]]]:
    """Text blocks in page order, their tag paths, and the marked parts as (part around it, kind); part 0 is the page."""
    blocks: list[Block] = []
    paths, marks = Paths(), [(0, "")]
    stack: list[tuple[str, int, int]] = [("", 0, 0)]  # open block elements with path and mark
    opened: Counter[str] = Counter()
    links, open_block, at = 0, False, 0

    def add(text: str) -> None:
        nonlocal open_block
        if not text:
            return
        if not open_block:
            if text.isspace():
                return
            blocks.append(Block(*stack[-1][1:], []))
            open_block = True
        blocks[-1].parts.append(text)
        blocks[-1].linked += len(text) if links else 0

    def close(tag: str) -> None:
        while opened[tag]:
            last = stack.pop()[0]
            opened[last] -= 1
            if last == tag:
                break

    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at, closing, tag = m.end(), m[2], (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                add(" ")
            continue
        open_block = False
        if closing:
            close(tag)
        elif tag not in VOID:
            # A paragraph ends at the next block element, an item at the next item, a forgotten menu at the article.
            if stack[-1][0] == "p" or stack[-1][0] == tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                close(stack[-1][0])
            if tag in ("article", "main"):
                close("nav")
            _, path, mark = stack[-1]
            kind = _mark(tag, m[4] or "", bool(paths.article[path] or paths.main[path]))
            if kind:
                marks.append((mark, kind))
                mark = len(marks) - 1
            stack.append((tag, paths.below(path, tag), mark))
            opened[tag] += 1
    add(page[at:])
    return blocks, paths, marks


def _unmarked(blocks: list[tuple[Block, str]], marks: list[tuple[int, str]]) -> list[tuple[Block, str]]:
    """Blocks outside of marked parts. A soft mark around nearly the whole page is ignored, and the parts in it count."""
    own = [0] * len(marks)
    for block, text in blocks:
        own[block.mark] += max(0, len(text) - block.linked)
    whole, inner = own.copy(), defaultdict(list)
    for mark in range(len(marks) - 1, 0, -1):  # a part comes after the one around it
        whole[marks[mark][0]] += whole[mark]
        inner[marks[mark][0]].append(mark)
    taken, outside = {0}, own[0]
    heap = [(-whole[m], m) for m in inner[0] if marks[m][1] == "soft"]
    heapq.heapify(heap)
    while heap and outside < LEAST_OUTSIDE * whole[0]:
        _, mark = heapq.heappop(heap)
        taken.add(mark)
        outside += own[mark]
        for m in inner[mark]:
            if marks[m][1] == "soft":
                heapq.heappush(heap, (-whole[m], m))
    return [(block, text) for block, text in blocks if block.mark in taken]


def _scores(blocks: list[tuple[Block, str]], paths: Paths) -> list[float]:
    """Score of each block: its path's weight per block, fused with the same smoothed in page order."""
    weights: dict[int, list[float]] = defaultdict(list)
    for block, text in blocks:
        weight = max(0, len(text) - block.linked) + MARK_WEIGHT * len(_PUNCTUATION.findall(text)) + 1
        weights[block.path].append(weight * ARTICLE_WEIGHT if paths.article[block.path] or paths.main[block.path] else weight)
    means = {path: sum(found) / len(found) for path, found in weights.items()}
    ratios = [means[block.path] for block, _ in blocks]
    padded = [ratios[0], *ratios, ratios[-1]]
    return [math.sqrt(x * (before + 2 * x + after) / 4) for before, x, after in zip(padded, ratios, padded[2:])]


def main_text(page: str | None) -> str:
    """The text blocks of a page's content, white space folded, joined by empty lines."""
    blocks, paths, marks = blocks_of(page or "")
    named = [(b, " ".join(html.unescape("".join(b.parts)).split())) for b in blocks]
    kept = _unmarked([(b, text) for b, text in named if text], marks)
    if not kept:
        return ""
    scores = _scores(kept, paths)
    mean = sum(scores) / len(scores)
    cut = min(SHARE * max(scores), math.sqrt(sum((x - mean) ** 2 for x in scores) / len(scores)))
    content = {paths.container[block.path] for (block, _), score in zip(kept, scores) if score >= cut}
    around = {paths.surroundings(c) for c in content}
    articles = {a for a in around if paths.tag[a] in ("article", "main")}
    parents, enclosing = around - articles, set()
    for c in content:
        while c and (c := paths.parent[c]) not in enclosing:
            enclosing.add(c)
    in_article = [False] * len(paths.parent)
    for path in range(1, len(in_article)):
        in_article[path] = path in articles or in_article[paths.parent[path]]

    def is_kept(block: Block, text: str) -> bool:
        own = paths.container[block.path]
        if own in content or in_article[own]:
            return True
        return 2 * block.linked <= len(text) and (own in parents or (own in enclosing and paths.heading[block.path]))

    return "\n\n".join(text for block, text in kept if is_kept(block, text))


def extract_text(pages: DataFrame, source: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``source`` in ``output`` (replaced if present).

    Null, empty and unreadable pages, and pages without text, give an empty text. Every page is
    parsed whole, and unclosed or cut-off markup is closed where the next block begins.
    """
    ship_package(pages.sparkSession)
    kept = pages.drop(output)
    column = kept.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                texts = [main_text(page.as_py()) for page in part.column(column)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, output])

    return kept.mapInArrow(run, kept.select("*", F.lit("").alias(output)).schema)
