"""Parse HTML pages into text blocks in a single linear-time pass, even when the markup is malformed."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reeltrace.llm.batches import decode_texts, pieces

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "n_words": pa.int32(),
            "link_chars": pa.int32(),
            "tag": pa.string(),
            "in_article": pa.bool_(),
            "box_start": pa.int32(),
            "box_end": pa.int32(),
        }
    )
)

# HTML elements that start a new block, and void elements, which have no content.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Boilerplate is identified by tag, by attribute, or by a keyword in a class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_ATTRIBUTE = re.compile(
    r"\srole\W+(?:alert|banner|complementary|contentinfo|dialog|navigation|search)"
    r"""|\saria-hidden\W+true|display\s*:\s*none|^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])"""
)
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?:ad|advert\w*|banner|breadcrumb|comment|consent|cookie|footer|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe|widget)s?(?![a-z])"
)
_HEADER_NAME = re.compile(r"(?<![a-z])(?:header|masthead)(?![a-z])")
_ARTICLE_NAME = re.compile(
    r"(?<!\S)(?:content|(?:article|entry|main|post|story)(?:[-_]?(?:body|content|text))?)(?!\S)"
)

_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|itemprop|role)\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))"""
)
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)

# Forms and class names give false positives when they wrap a whole page, so they only mark suspected boilerplate.
_CONTENT, _SUSPECTED, _FURNITURE = range(3)


def html_blocks(html: Column) -> Column:
    """Extract a page's text blocks in order, skipping scripts, styles, comments and elements marked as boilerplate.

    Each block has its decoded ``text``, ``n_words``, ``link_chars`` (characters inside links), enclosing ``tag`` and an
    ``in_article`` flag. Its *box* is the smallest element that also contains another block, and spans the zero-based
    block indices ``box_start`` to ``box_end``. An empty block marks each article boundary.
    """

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            parsed_pages = (
                _BlockParser().cut(page)
                for chunk_slice in pieces(pages)
                for page in decode_texts(pages[chunk_slice])
            )
            yield pa.array(parsed_pages, _BLOCKS_TYPE)

    return F.arrow_udf(parse_batches, from_arrow_type(_BLOCKS_TYPE))(html)


@dataclass
class _Element:
    tag: str
    block_tag: str
    first_block: int
    role: int = _CONTENT
    in_article: bool = False
    in_link: bool = False


def _names(attributes: str) -> str:
    """Extract class, id, itemprop and role values, dropping modifiers such as ``has-sidebar`` or ``tag-social``."""
    return _MODIFIER.sub(
        "", " ".join(map("".join, _NAME_ATTRIBUTES.findall(attributes)))
    )


def _classify_element(tag: str, attributes: str, names: str, parent: _Element) -> int:
    if (
        parent.role == _FURNITURE
        or tag in _BOILERPLATE_TAGS
        or (attributes and _BOILERPLATE_ATTRIBUTE.search(attributes))
    ):
        return _FURNITURE
    # A header inside an article contains its title, so it is not boilerplate.
    if not parent.in_article and (tag == "header" or _HEADER_NAME.search(names)):
        return _FURNITURE
    return (
        _SUSPECTED
        if tag == "form" or (names and _BOILERPLATE_NAME.search(names))
        else parent.role
    )


class _BlockParser:
    def __init__(self):
        self._blocks: list[dict] = []
        self._unboxed: list[int] = []
        self._open = [_Element("", "body", 0)]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def cut(self, html: str) -> list[dict]:
        offset = int(html.startswith("\N{BYTE ORDER MARK}"))
        for markup in _MARKUP.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            if markup["closing"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"].lower())
        self._add_text(html[offset:])
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        self._box_from(0)
        return self._blocks

    def _add_text(self, raw_text: str) -> None:
        if raw_text and self._open[-1].role == _CONTENT:
            self._texts.append(text := unescape(raw_text))
            self._after_break &= text.isspace()
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(text.split()))

    def _start(self, tag: str, attributes: str) -> None:
        # A single <br> counts as whitespace; two in a row start a new paragraph.
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        while tag in _BLOCK_TAGS and self._open[-1].block_tag in (
            "p",
            *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        ):
            self._pop()
        if tag == "a":
            self._close(tag)
        if tag == "br":
            self._texts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._push(tag, attributes)

    def _push(self, tag: str, attributes: str) -> None:
        if tag in ("h1", "main"):
            self._clear_suspicion()
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS
        names = _names(attributes) if is_block and attributes and tag != "body" else ""
        element = _Element(
            tag,
            tag if is_block else parent.block_tag,
            len(self._blocks),
            _classify_element(tag, attributes, names, parent),
            parent.in_article
            or tag in ("article", "main")
            or bool(names and _ARTICLE_NAME.search(names)),
            parent.in_link or (tag == "a" and "href" in attributes),
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        self._mark_edge()

    def _clear_suspicion(self) -> None:
        for element in reversed(self._open):
            if element.role != _SUSPECTED:
                return
            element.role = _CONTENT

    def _close(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            self._pop()

    def _pop(self) -> None:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self._mark_edge()
            if len(self._blocks) > element.first_block + 1:
                self._box_from(element.first_block)
        self._open_tags[self._open.pop().tag] -= 1

    def _mark_edge(self) -> None:
        parent, element = self._open[-2:]
        if element.in_article and not parent.in_article and element.role == _CONTENT:
            self._add_block([])

    def _end_block(self) -> None:
        if words := "".join(self._texts).split():
            self._add_block(words)
        self._texts, self._link_chars = [], 0

    def _add_block(self, words: list[str]) -> None:
        element = self._open[-1]
        text_features = {
            "text": " ".join(words),
            "n_words": len(words),
            "link_chars": self._link_chars,
        }
        self._unboxed.append(len(self._blocks))
        self._blocks.append(
            text_features | {"tag": element.block_tag, "in_article": element.in_article}
        )

    def _box_from(self, start: int) -> None:
        while self._unboxed and self._unboxed[-1] >= start:
            self._blocks[self._unboxed.pop()] |= {
                "box_start": start,
                "box_end": len(self._blocks) - 1,
            }
