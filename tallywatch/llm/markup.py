"""Parses an HTML page into an outline of text blocks and the subtrees that contain them."""

import json
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import xxhash

ARTICLE = "article"
HEADER = "header"
FURNITURE = "furniture"

# HTML elements grouped by parsing behaviour.
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol section summary table td th tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style textarea title".split()
}
_IGNORED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_CLOSED_BY = {
    "p": _BLOCK_TAGS | {"hr"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, and keywords in class, id or role attributes, used to classify an element's page region.
_TAG_ROLES = {"article": ARTICLE, "main": ARTICLE, "header": HEADER} | dict.fromkeys(
    "aside dialog footer form menu nav".split(), FURNITURE
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    disclaimer foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply respond search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate long entities: int() rejects thousands of digits, and eight already exceed Unicode.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Subtree:
    """A block-level element spanning the text blocks from ``first`` to ``end`` (exclusive).

    ``digest`` hashes its tag, its text and its children's digests. Attributes are excluded because
    they often vary between pages that share a template.
    """

    tag: str
    part: str | None
    style_class: str
    parent: "Subtree | None"
    first: int
    end: int = 0
    digest: int = 0
    has_headline: bool = False
    contents: list[str] = field(default_factory=list)


class Outline:
    """A single-pass HTML parser that automatically closes unclosed tags.

    ``blocks`` holds the visible text blocks in document order, and ``linked`` the number of link
    text characters in each. ``subtrees`` lists the subtrees that contain text in post-order, ending
    with the root. ``language`` is the language declared on the root element.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.subtrees: list[Subtree] = []
        self.language: str | None = None
        self._current = Subtree("html", None, "", None, 0)
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_length = self._muted = 0

        pos = 0
        while match := _MARKUP.search(html, pos):
            if match.start() > pos:
                self._read(html[pos : match.start()])
            pos = match.end()
            slash, tag, attributes = match.groups("")
            tag = tag.lower()
            if slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END:
                if not attributes.endswith("/"):
                    pos = _RAW_TEXT_END[tag].search(html, pos).end()
            elif tag:
                self._start(tag, attributes)
        self._read(html[pos:])
        while self._open:
            self._close()
        self._close_subtree()

    def pack(self) -> bytes:
        """Serialize and compress the outline, storing parents by index to support any depth."""
        subtree_indices = {
            subtree: index for index, subtree in enumerate(self.subtrees)
        }
        rows = [
            (
                s.tag,
                s.part,
                s.style_class,
                None,
                s.first,
                s.end,
                s.digest,
                s.has_headline,
            )
            for s in self.subtrees
        ]
        parents = [subtree_indices.get(subtree.parent) for subtree in self.subtrees]
        state = self.blocks, self.linked, self.language, rows, parents
        return zlib.compress(
            json.dumps(state, ensure_ascii=False, separators=(",", ":")).encode()
        )

    @classmethod
    def unpack(cls, packed: bytes) -> "Outline":
        """Deserialize an outline produced by :meth:`pack`."""
        page = cls("")
        page.blocks, page.linked, page.language, rows, parents = json.loads(
            zlib.decompress(packed)
        )
        page.subtrees = [Subtree(*row) for row in rows]
        for subtree, parent_index in zip(page.subtrees, parents):
            subtree.parent = (
                None if parent_index is None else page.subtrees[parent_index]
            )
        return page

    def _read(self, text: str) -> None:
        if not self._muted:
            if "&" in text:
                text = unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
            self._text.append(text)
            if self._open_tags["a"]:
                self._link_length += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            attrs = _parse_attributes(attributes)
            self.language = self.language or attrs.get("lang") or attrs.get("xml:lang")
            return
        while tag in _CLOSED_BY.get(self._current.tag, ()):
            self._end(self._current.tag)
        if tag == "a":
            self._end(tag)
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag in _IGNORED_TAGS):
            return
        region, style_class = _classify_element(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._current = Subtree(
                tag, region, style_class, self._current, len(self.blocks)
            )
        skip_text = tag in _IGNORED_TAGS or (
            region == FURNITURE and tag not in _BLOCK_TAGS
        )
        self._open.append((tag, skip_text))
        self._open_tags[tag] += 1
        self._muted += skip_text

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _close(self) -> str:
        tag, skip_text = self._open.pop()
        self._open_tags[tag] -= 1
        self._muted -= skip_text
        if tag in _BLOCK_TAGS:
            self._close_subtree()
        return tag

    def _close_subtree(self) -> None:
        self._end_block()
        subtree, self._current = self._current, self._current.parent
        subtree.end = len(self.blocks)
        if subtree.contents:
            subtree.digest = digest([subtree.tag, *subtree.contents])
            subtree.has_headline |= subtree.tag == "h1"
            self.subtrees.append(subtree)
            if subtree.parent:
                subtree.parent.contents.append(f"\t{subtree.digest}")
                subtree.parent.has_headline |= subtree.has_headline

    def _end_block(self) -> None:
        if self._text:
            if block := " ".join("".join(self._text).split()):
                self.blocks.append(block)
                self.linked.append(min(self._link_length, len(block)))
                self._current.contents.append(block)
            self._text, self._link_length = [], 0


def digest(texts: list[str]) -> int:
    """Return a 63-bit hash of the text blocks, which fits in a bigint."""
    return xxhash.xxh3_64_intdigest("\n".join(texts).encode()) >> 1


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str | None, str]:
    """Return the page region indicated by an element's markup, if any, and its CSS class."""
    attrs = _parse_attributes(attributes)
    style_class = attrs.get("class", "")
    role = attrs.get("role", "")
    # Heading and section ids are anchors derived from the title, so they don't indicate a region.
    element_id = "" if tag in PROSE_TAGS - {"p"} else attrs.get("id", "")
    words = {
        word.lower()
        for word in _NAME_WORD.findall(f"{style_class} {element_id} {role}")
    }
    is_hidden = "hidden" in attrs or _INVISIBLE.search(attrs.get("style", ""))
    if is_hidden or words & _BOILERPLATE_WORDS:
        return FURNITURE, style_class
    if role in ("article", "main") or attrs.get("itemprop") == "articleBody":
        return ARTICLE, style_class
    if "header" in words:
        return (None if words & _ARTICLE_WORDS else HEADER), style_class
    return _TAG_ROLES.get(tag), style_class
