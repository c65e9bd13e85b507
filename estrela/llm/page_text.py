"""Main text of web pages, found through wrappers inferred per host.

Pages of one host come from the same templates.  The pages of a host are aligned into a
wrapper, an expression of nested elements with optional and repeated parts and text slots.
It shows whether the host marks its articles, which elements surround them, and which
text is the same on every page.  Tasks align their own pages first, so only short
expressions travel, however many pages a host has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.memory import releasing
from estrela.llm.streams import sorted_groups
from estrela.llm.wrappers import TEXT, Part, align, close, elements, from_json, to_json
from estrela.session import materialize_counted

State = TypeVar("State")

#: Elements whose content is not text of the page.
_HIDDEN = frozenset("script style noscript template textarea title svg iframe object select".split())
_HIDDEN_ENDS = {tag: re.compile(rf"</{tag}\s*+>", re.IGNORECASE) for tag in _HIDDEN}
_CUT_HIDDEN = re.compile(rf"<(?:{'|'.join(sorted(_HIDDEN))})\b[^>]*+\Z", re.IGNORECASE)
#: A tag, whose quoted values may hold any character, and one that ends at the first ``>``.
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>]*+)>")
_DECLARATION = re.compile(r"<[!?/][^>]*+>")
#: Elements that stand within a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp "
    "small span strike strong sub sup time tt u var wbr nobr".split()
)
_EMPTY = frozenset("area base col embed hr img input link meta param source track".split())
#: An opening tag ends open elements of these kinds.
_ENDS = {
    **dict.fromkeys("li dt dd".split(), frozenset(("li", "dt", "dd", "p"))),
    **dict.fromkeys("td th".split(), frozenset(("td", "th", "p"))),
    "tr": frozenset(("tr", "td", "th", "p")),
    "option": frozenset(("option",)),
}
_ARTICLE_TAGS = frozenset(("article", "main"))
#: Elements, and words in their class, id and role, that mark what is not the article.
_ASIDE_TAGS = frozenset("nav footer aside form button menu dialog".split())
_ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:promo\w*|menu\w*|nav\w*|breadcrumbs?|masthead|footer|side-?bar|subscribe|social|share|sharing|"
    r"complementary|contentinfo)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Words for notices and adverts, which may be all the text that a page has.
_NOTICE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|notices?|cookies?|consent|popup|modal|newsletter)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Words that layout elements around an article do not carry.
_SURE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:related|comments?|commentlist|disqus|repl(?:y|ies)|respond)(?=$|[\s_-])", re.IGNORECASE
)
#: Names that say what an element has or lacks, not what it is.
_HAS_WORDS = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S*", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Where these stand, the text of an article has begun.
_BLOCKS = _HEADINGS | {"p", TEXT}
#: How labels of surroundings begin: surely, by a notice word, by another word, or a header outside an article.
SURE, NOTICE, LIKELY, HEADER = "!", "~", "?", "^"
#: A wrapper tells elements apart down to this depth; text further inside counts for the last of them.
DEPTH = 60
#: Lists of rules up to this length are broadcast; each is short.
BROADCAST_HOSTS = 200_000
#: Wrappers that a task keeps before it passes them on.
HELD_WRAPPERS = 1_000


@lru_cache(maxsize=10_000)
def _label(tag: str, attributes: str) -> str:
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if attributes else ""
    mark = SURE if tag in _ASIDE_TAGS else ""
    if names and not mark and tag not in ("html", "body"):
        own = _HAS_WORDS.sub("", names)
        if _SURE_WORDS.search(own):
            mark = SURE
        elif tag not in _ARTICLE_TAGS:
            mark = NOTICE if _NOTICE_WORDS.search(own) else LIKELY if _ASIDE_WORDS.search(own) else ""
    # What follows a digit differs from page to page where the element is the same.
    first = re.split(r"\d", names.split()[0])[0] if names.split() else ""
    return f"{mark}{tag}{'.' + first if first else ''}"


def _is_aside(label: str) -> bool:
    return label[0] in (SURE, NOTICE, LIKELY, HEADER)


def _tags(html: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """Where markup starts and ends, with the match of a tag; takes time in proportion to the page."""
    tag_at = _TAG
    last_end = html.rfind(">")
    start = html.find("<")
    while 0 <= start < last_end:
        found = tag_at.match(html, start)
        if not found and tag_at is _TAG and _PLAIN_TAG.match(html, start):
            # A quotation mark stays open; from here on, quotes do not protect a ">".
            tag_at = _PLAIN_TAG
            found = tag_at.match(html, start)
        end = start
        if found:
            end = found.end()
            name = found[2].lower()
            if name in _HIDDEN:
                closing = None if found[1] else _HIDDEN_ENDS[name].search(html, end)
                end = end if found[1] else closing.end() if closing else len(html)
                found = None
        elif html.startswith("<!--", start):
            end = html.find("-->", start + 4) + 3
            end = end if end > 2 else len(html)
        elif other := _DECLARATION.match(html, start):
            end = other.end()
        if end > start:
            yield start, end, found
        start = html.find("<", max(end, start + 1))
    if start >= 0 and (cut := _CUT_HIDDEN.search(html, start)):
        yield cut.start(), len(html), None


def read_blocks(html: str, state: State, enter: Callable[[State, str, str], State]) -> Iterator[tuple[State, str]]:
    """The text blocks of a page in order, each with the state of the element around it.

    ``enter(state, tag, label)`` gives the state of an element from that of the one around it.
    """
    stack: list[tuple[str, State]] = [("", state)]
    opened: Counter[str] = Counter()
    text: list[str] = []
    at = 0

    def block() -> Iterator[tuple[State, str]]:
        joined = _SPACE.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if joined:
            yield stack[-1][1], joined

    for start, end, token in _tags(html):
        text.append(html[at:start])
        at = end
        tag = token[2].lower() if token else ""
        if not tag or tag in _INLINE:
            continue
        if tag == "br":
            text.append(" ")
            continue
        yield from block()
        if tag in _EMPTY:
            continue
        if token[1]:
            while opened[tag]:
                closed, _ = stack.pop()
                opened[closed] -= 1
                if closed == tag:
                    break
            continue
        # A paragraph ends where another block begins, a list item where the next one does.
        ends = _ENDS.get(tag, frozenset(("p",)))
        while stack[-1][0] in ends:
            opened[stack.pop()[0]] -= 1
        stack.append((tag, enter(stack[-1][1], tag, _label(tag, token[3]))))
        opened[tag] += 1
    text.append(html[at:])
    yield from block()


class _Place(NamedTuple):
    """Where an element stands: in an article, and outside of everything but the page itself."""

    in_article: bool = False
    outermost: bool = True

    def inside(self, tag: str, label: str) -> tuple[_Place, str]:
        """The place within an element that stands here, and the element's label here."""
        if tag == "header" and not self.in_article and not _is_aside(label):
            label = (SURE if self.outermost else HEADER) + label
        place = _Place(self.in_article or tag in _ARTICLE_TAGS, self.outermost and tag in ("html", "body"))
        return (self if place == self else place), label


def page_wrapper(html: str) -> Part:
    """The expression of a single page."""
    page = Part("page")

    def enter(state: tuple[Part, _Place, int], tag: str, label: str) -> tuple[Part, _Place, int]:
        part, place, depth = state
        place, label = place.inside(tag, label)
        if depth == DEPTH or part.label[0] == SURE:
            return part, place, depth
        part.parts.append(Part(label))
        return part.parts[-1], place, depth + 1

    for (part, _, _), text in read_blocks(html, (page, _Place(), 0), enter):
        part.add_text(text)
    return close(page)


class Rules(NamedTuple):
    """What a host's wrapper says about its pages.

    ``marked``: articles lie in ``article`` or ``main`` elements.  ``kept``: labels of elements that
    belong to the article although a word in their class, id or role speaks against it.
    ``fixed``: paths of elements beside the article whose text is the same on every page.
    """

    marked: bool
    kept: list[str]
    fixed: list[str]


def _tag(part: Part) -> str:
    return part.label.lstrip(SURE + NOTICE + LIKELY + HEADER).partition(".")[0]


def _holds(part: Part, tags: frozenset[str]) -> bool:
    """Whether one of ``tags`` stands in ``part``, outside of what surely surrounds an article."""
    return any(
        _tag(inner) in tags or _holds(inner, tags) for inner in elements(part) if inner.label[0] != SURE
    )


def _likely_chars(part: Part) -> int:
    """Characters in ``part`` outside of what surely surrounds an article."""
    if part.label == TEXT:
        return part.chars
    return sum(_likely_chars(inner) for inner in elements(part) if inner.label[0] != SURE)


def _article_pages(part: Part, kept: set[str]) -> int:
    """On how many pages an article element stands outside of surroundings."""
    total = 0
    for inner in elements(part):
        if not _is_aside(inner.label) or inner.label in kept:
            total += inner.pages if _tag(inner) in _ARTICLE_TAGS else _article_pages(inner, kept)
    return total


def _paragraph_pages(part: Part, kept: set[str]) -> int:
    """On how many pages at least a paragraph stands outside of both articles and surroundings."""
    most = 0
    for inner in elements(part):
        if (not _is_aside(inner.label) or inner.label in kept) and _tag(inner) not in _ARTICLE_TAGS:
            most = max(most, inner.pages if _tag(inner) == "p" else _paragraph_pages(inner, kept))
    return most


def host_rules_of(wrapper: Part) -> Rules:
    """Read the rules of a host from its wrapper."""
    total = _likely_chars(wrapper)
    chars: Counter[str] = Counter()
    titles, around_articles, main = set(), set(), set()

    def visit(part: Part) -> None:
        for inner in elements(part):
            label = inner.label
            if label == TEXT or label[0] == SURE:
                continue
            if label[0] == HEADER:
                # A header with a heading is the article's, unless all pages have the same.
                if _holds(inner, _HEADINGS) and (inner.pages == 1 or inner.text is None):
                    titles.add(label)
            elif _is_aside(label):
                chars[label] += _likely_chars(inner)
                if _holds(inner, _ARTICLE_TAGS):
                    around_articles.add(label)
                if label[0] == LIKELY or _holds(inner, frozenset(("h1",))):
                    main.add(label)
            visit(inner)

    visit(wrapper)
    kept = titles | {label for label in main if 2 * chars[label] > total}
    if not _article_pages(wrapper, kept):
        kept |= around_articles
    marked = _article_pages(wrapper, kept) >= max(1, _paragraph_pages(wrapper, kept))
    return Rules(marked, sorted(kept), [] if marked else sorted(_fixed_paths(wrapper, kept)))


def _fixed_paths(wrapper: Part, kept: set[str]) -> set[str]:
    """Elements that hold the same text on every page, beside the one that holds all text that differs."""
    fixed: set[str] = set()
    path: list[str] = []
    around = wrapper
    while True:
        inside = [p for p in elements(around) if not _is_aside(p.label) or p.label in kept]
        differing = [p for p in inside if p.text is None]
        if len(differing) != 1 or differing[0].repeated or any(_tag(p) in _BLOCKS for p in inside):
            return fixed
        same = {p.label for p in inside if p.text is not None and p.pages == wrapper.pages and p.label != TEXT}
        fixed.update(" ".join([*path, label]) for label in same - {differing[0].label})
        around = differing[0]
        path.append(around.label)


def main_text(html: str | None, rules: Rules) -> str:
    """The article of a page; blocks are joined by newlines.

    That is all text outside menus, adverts and the like, and within ``article`` and
    ``main`` elements if the host marks its articles so.  Where a page has its only such
    element within something that merely looks like surroundings, that is its article.
    """
    kept, fixed = set(rules.kept), {tuple(path.split(" ")) for path in rules.fixed}
    depth = max(map(len, fixed), default=0)

    def enter(state: tuple[int, _Place, tuple[str, ...]], tag: str, label: str) -> tuple[int, _Place, tuple[str, ...]]:
        aside, place, path = state
        place, label = place.inside(tag, label)
        if len(path) < depth:
            path = (*path, label)
            if path in fixed:
                aside = 2
        if _is_aside(label) and label not in kept:
            aside = max(aside, 1 if label[0] in (LIKELY, NOTICE) else 2)
        return aside, place, path

    blocks = list(read_blocks(html or "", (0, _Place(), ()), enter))
    inner = [text for (aside, place, _), text in blocks if not aside and place.in_article]
    if not inner and not rules.marked:
        inner = [text for (aside, _, _), text in blocks if not aside]
    return "\n".join(inner or [text for (aside, place, _), text in blocks if aside < 2 and place.in_article])


@releasing
def _page_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the pages of one partition, by host."""
    held: dict[str, Part] = {}

    def rows() -> pa.RecordBatch:
        columns = [pa.array(list(held), pa.string()), pa.array(list(map(to_json, held.values())), pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["host", "wrapper"])

    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = page_wrapper(html or "")
            if page.parts:
                held[host] = align(held[host], page) if host in held else page
            if len(held) > HELD_WRAPPERS:
                yield rows()
                held.clear()
    yield rows()


def _host_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the wrappers that tasks found, by host; one is in memory at a time beside the result."""
    for group in sorted_groups(batches, ["host"]):
        whole = None
        for text in group["wrapper"]:
            part = from_json(text.as_py())
            whole = align(whole, part) if whole else part
        yield pa.RecordBatch.from_arrays(
            [group["host"].chunk(0)[:1], pa.array([to_json(whole)])], names=["host", "wrapper"]
        )


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper``: the wrapper of every host of ``pages (host, html)`` that has text, as JSON."""
    return (
        pages.select("host", "html")
        .mapInArrow(_page_wrappers, "host string, wrapper string")
        .repartition("host")
        .sortWithinPartitions("host", "wrapper")
        .mapInArrow(_host_wrappers, "host string, wrapper string")
    )


def host_rules(pages: DataFrame) -> DataFrame:
    """``at_host, rules``: how each host of ``pages (host, html)`` shows its articles."""

    @F.arrow_udf("marked boolean, kept array<string>, fixed array<string>")
    def rules(wrappers: pa.Array) -> pa.Array:
        found = [host_rules_of(from_json(text))._asdict() for text in wrappers.to_pylist()]
        strings = pa.list_(pa.string())
        return pa.array(found, pa.struct([("marked", pa.bool_()), ("kept", strings), ("fixed", strings)]))

    return host_wrappers(pages).select(F.col("host").alias("at_host"), rules("wrapper").alias("rules"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, to ``pages (url, html, ...)``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out.  Character references are decoded, white space in
    a block becomes one space, and blocks are joined by newlines.  A null or empty
    page has an empty text, and so has a page without an article on a host that marks
    its articles.  Pages without a readable url form one host.  Repeated rows are
    read alike, and other columns stay as they are, except one named ``text``, which is replaced.
    """
    names = ["`" + name.replace("`", "``") + "`" for name in pages.columns if name.lower() != "text"]
    host = F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))
    found, count = materialize_counted(host_rules(pages.select(host.alias("host"), "html")))

    @F.arrow_udf("string")
    def text(html: pa.Array, rules: pa.Array) -> pa.Array:
        known = ((Rules(**r) if r else Rules(False, [], [])) for r in rules.to_pylist())
        return pa.array(map(main_text, html.to_pylist(), known), pa.string())

    # Whole rows travel in one column, so their names meet no others.
    packed = pages.select(host.alias("host"), "html", F.struct(*names).alias("page"))
    rules = F.broadcast(found) if count <= BROADCAST_HOSTS else found
    return packed.join(rules, F.col("host") == F.col("at_host"), "left").select(
        "page.*", text("html", "rules").alias("text")
    )
