"""Main text of web pages, from the container that a host's pages agree on.

Each page's containers are scored by the running text in them. Pages vote for
the path of tags and classes to their best container, and the path that most
pages of a host chose is then used for all of them.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from trendlake.llm.arrow import add_columns, map_batches

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.DOTALL
)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_RAW = frozenset("script style noscript template textarea title iframe object svg annotation annotation-xml".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("img wbr".split())
_CONTAINERS = frozenset(
    "html body main article section div nav header footer aside form fieldset ul ol dl table tbody tr td th figure"
    " details dialog menu select button head".split()
)
#: Table tags that an opening tag ends if they were left open in the same table.
_CELLS = frozenset(("td", "th"))
_ENDED_BY = {"td": _CELLS, "th": _CELLS, "tr": _CELLS | {"tr"}} | dict.fromkeys(("tbody", "thead", "tfoot"), _CELLS | {"tr", "tbody"})
_FURNITURE = frozenset("nav footer aside form fieldset dialog menu select button head".split())
#: Names of furniture, and those that may also tell how a whole page is laid out (``has-sidebar``).
_ALWAYS = (
    r"ad|ads|advert\w*|alert|breadcrumbs?|comment(?:s|ers?|list|form|box|section|thread|area|wrap)?|consent|cookies?"
    r"|discussion[_-](?:board|list|thread)|disqus|gdpr|modal|newsletter|notices?|notification|popup|promo\w*"
    r"|related(?=$|\s|[_-](?:articles?|content|items|links|news|pages|posts?|products?|reading|stories|topics|videos?))"
    r"|repl(?:y|ies)|responses?|share|sharing|signup|social|sponsor\w*|subscribe"
)
_LAYOUT = r"banner|footer|masthead|menu|nav\w*|sidebar|toolbar|widget"
_FURNITURE_NAMES = re.compile(
    rf"(?:^|[\s_-])(?:{_ALWAYS}|{_LAYOUT})(?:$|[\s_-])|(?:^|\s)(?:(?:site|page|main|top)[_-])?header(?:$|\s)", re.IGNORECASE
)
_SURE_NAMES = re.compile(rf"(?:^|[\s_-])(?:{_ALWAYS})(?:$|[\s_-])", re.IGNORECASE)
#: Names of adverts and buttons within a paragraph.
_INLINE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|promo\w*|shar(?:e|ing)|sponsor\w*|subscribe)(?:$|[\s_-])", re.IGNORECASE)
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
_STORIES = ("article", "main")
_HEADINGS = frozenset("h1 h2 h3".split())
_DIGITS = re.compile(r"\d+")


@dataclass
class Block:
    """A run of text between block tags."""

    path: int
    text: str
    linked: int
    furniture: bool  # whether it is, or lies in, a menu, an advert or the like
    heading: bool


def _running(block: Block) -> int:
    """Characters of running text; links count against it."""
    return max(0, len(block.text) - 2 * block.linked)


class Page:
    """A page's text blocks in order, and the paths of the containers around them.

    A path is the tags and classes from the page down to a container; like
    containers side by side share it. Paths are numbered, each after the one
    around it, so a page's depth doesn't multiply the work; 0 is the page.
    """

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.around, self.labels, self.depths = [0], [""], [0]
        self._numbers: dict[tuple[int, str], int] = {}

    def below(self, path: int, label: str) -> int:
        """Number of the path one container further down."""
        number = self._numbers.setdefault((path, label), len(self.around))
        if number == len(self.around):
            self.around.append(path)
            self.labels.append(label)
            self.depths.append(self.depths[path] + 1)
        return number

    def up(self, path: int) -> Iterator[int]:
        """The path and those around it, up to but without the page."""
        while path:
            yield path
            path = self.around[path]

    def name(self, path: int) -> str:
        return " ".join(reversed([self.labels[p] for p in self.up(path)]))

    def find(self, name: str) -> int | None:
        path: int | None = 0
        for label in name.split(" ") if name else ():
            path = None if path is None else self._numbers.get((path, label))
        return path

    def text(self, path: int) -> list[str]:
        """The blocks at or below a path that are no furniture."""
        inside = [number == path for number in range(len(self.around))]
        for number in range(path + 1, len(inside)):
            inside[number] = inside[self.around[number]]
        return [b.text for b in self.blocks if inside[b.path] and not b.furniture]


def read_page(page: str) -> Page:
    """A page's blocks, furniture told by tags and class names.

    If names take most of the running text, those that may tell a page's layout
    do not count; if all is named as furniture, no name does.
    """
    found = _read(page, _FURNITURE_NAMES)
    left = sum(_running(b) for b in found.blocks if not b.furniture)
    if 2 * left < sum(map(_running, found.blocks)):
        wider = _read(page, _SURE_NAMES)
        if 2 * left < sum(_running(b) for b in wider.blocks if not b.furniture):
            found = wider
    return _read(page, None) if all(b.furniture for b in found.blocks) else found


def _names(attributes: str) -> str:
    return " ".join(next(filter(None, m), "") for m in _CLASS.findall(attributes))


@dataclass
class _Open:
    """An open container, and whether it is or lies in furniture, and in a story."""

    tag: str
    path: int
    furniture: bool = False
    story: bool = False


def _read(page: str, furniture_names: re.Pattern | None) -> Page:
    """The text blocks of a page in order, with the containers around them.

    Character references are decoded and white space becomes one space.
    Missing end tags and cut-off pages are fine. With names, adverts and
    buttons within a paragraph are left out of it.
    """
    found = Page()
    opened, depths = [_Open("", 0)], Counter()
    parts: list[str] = []
    linked, link_depth, at = 0, 0, 0
    skipped, skipped_depth = "", 0
    own_furniture = heading = formula = False

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.blocks.append(Block(opened[-1].path, text, linked, own_furniture or opened[-1].furniture, heading))
        parts, linked = [], 0

    def close_container() -> str:
        depths[opened[-1].tag] -= 1
        return opened.pop().tag

    while at < len(page):
        markup = _MARKUP.search(page, at)
        text = page[at : markup.start() if markup else len(page)]
        if not skipped:
            parts.append(text)
            linked += len(text) if link_depth else 0
        if not markup:
            break
        at = markup.end()
        if not markup[2]:
            continue
        tag, closing = markup[2].lower(), bool(markup[1])
        if tag == "a":
            link_depth = 0 if closing else 1
        if tag == "br":
            parts.append(" ")
        if tag == "math":
            formula = not closing
            continue
        if tag in _INLINE:
            if skipped == tag:
                skipped_depth += -1 if closing else 1
                skipped = skipped if skipped_depth else ""
            elif not (skipped or closing) and furniture_names and tag not in _EMPTY and _INLINE_NAMES.search(_HUMP.sub("-", _names(markup[3]))):
                skipped, skipped_depth = tag, 1
            continue
        if tag in _RAW:
            if not closing and not markup[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if formula and tag not in _CONTAINERS and tag != "p":
            continue
        close_block()
        link_depth, skipped, formula = 0, "", False
        names = _names(markup[3])
        named = furniture_names is not None and bool(furniture_names.search(_HUMP.sub("-", names)))
        own_furniture, heading = named and tag not in _CONTAINERS, tag in _HEADINGS and not closing
        if not closing:
            while opened[-1].tag in _ENDED_BY.get(tag, ()):
                close_container()
        if tag in _CONTAINERS:
            if not closing:
                above = opened[-1]
                furniture = tag in _FURNITURE or tag == "header" and not above.story or named
                # A story inside another one may be a reader's comment; an outer one is never furniture.
                furniture = furniture and tag not in ("html", "body", "main") and (above.story or tag != "article")
                label = ".".join([tag, *sorted(_DIGITS.sub("0", names).lower().split())])
                path = found.below(above.path, label)
                opened.append(_Open(tag, path, above.furniture or furniture, above.story or tag in _STORIES))
                depths[tag] += 1
            elif depths[tag]:
                while close_container() != tag:
                    pass
    close_block()
    return found


def best_container(page: Page) -> int | None:
    """Path of the container with most running text; text below it in others counts half as much.

    It widens to the ``article`` (or else ``main``) around it, and to
    containers that add headings or running text and not just links.
    """
    own = [b for b in page.blocks if not b.furniture]
    if not own:
        return None
    scores: dict[int, float] = defaultdict(float)
    # Blocks at or below each path, and those of them that are more than links.
    every, telling = [0] * len(page.around), [0] * len(page.around)
    for block in own:
        for up, path in enumerate(islice(chain(page.up(block.path), [0] * (block.path == 0)), 3)):
            scores[path] += _running(block) / 2**up
        every[block.path] += 1
        telling[block.path] += block.heading or _running(block) > 0
    for path in range(len(page.around) - 1, 0, -1):
        every[page.around[path]] += every[path]
        telling[page.around[path]] += telling[path]
    most = max((score, page.depths[path]) for path, score in scores.items())
    best = max((p for p, score in scores.items() if (score, page.depths[p]) == most), key=page.name)
    for story in _STORIES:
        around = [p for p in page.up(best) if page.labels[p].partition(".")[0] == story]
        if around:
            return around[-1]
    for path in page.up(page.around[best]):
        if every[path] > every[best]:
            if telling[path] == telling[best]:
                break
            best = path
    return best


def main_text(page: str, agreed: str | None) -> str:
    """Blocks of a page below the agreed container, or its own best one if it lacks that."""
    found = read_page(page)
    path = found.find(agreed) if agreed else None
    text = found.text(path) if path is not None else []
    if not text:
        path = best_container(found)
        text = found.text(path) if path is not None else []
    return "\n".join(text)


def extract_text(
    pages: DataFrame, host: Column, page: str = "html", store=lambda df: df, keep: list[str] | None = None
) -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page, and ``n_chars``, its length.

    A null or empty page has an empty text. ``host`` tells which pages may
    share a layout; pages without one vote together. Equal votes go to the
    path that sorts last. Repeated rows stay and vote each. Columns called text
    or n_chars are replaced. ``store`` writes the winning paths, one row a
    host, and reads them back, so that Spark knows their size and sends them
    to the pages while they are few.
    """

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read_page(p.as_py() or "") for p in batch.column(1)]
            paths = [(page, best_container(page)) for page in found]
            chosen = pa.array([None if path is None else page.name(path) for page, path in paths], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), chosen], ["_host", "_path"])

    hosts = F.coalesce(host, F.lit(""))
    chosen = map_batches(pages.select(hosts.alias("_host"), F.col(page)), votes, "_host string, _path string")
    counts = chosen.dropna().groupBy("_host", "_path").count()
    winners = store(counts.groupBy("_host").agg(F.max_by("_path", F.struct("count", "_path")).alias("_path")))

    def compute(html_pages: pa.Array, paths: pa.Array) -> list[pa.Array]:
        pairs = zip(html_pages, paths, strict=True)
        texts = [main_text(p.as_py() or "", path.as_py()) for p, path in pairs]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    outputs = [StructField("text", StringType()), StructField("n_chars", LongType())]
    joined = pages.withColumn("_host", hosts).join(winners, "_host", "left")
    return add_columns(joined, [page, "_path"], outputs, compute, keep or pages.columns)
