"""Single-pass HTML parser that extracts text blocks and hashes the subtrees containing them."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh64

# Tags grouped by how browsers render or parse them.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre search section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = ("h1", "h2")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav search select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog foot"
    " footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager"
    " pagination popup promo recommended related replies reply respond share sidebar sidenav signup"
    " social sponsor sponsored subscribe toolbar topbar topnav".split()
)
# Words indicating that a class describes the page, as in "has-sidebar" or "tag-social".
_STATE_WORDS = frozenset("category closed has no open tag with without".split())

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REF = re.compile(r"&#(?=\d{9})0*+(\d{0,8})\d*")

# Regions, ordered by how strongly the markup identifies a block as main content.
UNMARKED, MAIN, ARTICLE = range(3)


class Block(NamedTuple):
    text: str
    region: int
    is_furniture: bool
    is_heading: bool


class Subtree(NamedTuple):
    """An element spanning ``blocks``, hashed on their text and its descendant and ancestor tags."""

    hash: int
    blocks: range
    region: int


@dataclass(slots=True)
class _Element:
    tag: str
    path: int
    region: int
    furniture: str | None
    first_block: int
    content: xxh64


class Page:
    """HTML parsed into ``blocks`` and ``subtrees``. Tolerates malformed or deeply nested markup."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", 0, UNMARKED, None, 0, xxh64())]
        self._open_count: dict[str, int] = defaultdict(int)
        self._runs: list[str] = []
        self._in_link = self._has_plain_text = False
        self._read(html)
        self._close_through("")

    def _read(self, html: str) -> None:
        position = 0
        while token := _TOKEN.search(html, position):
            if token.start() > position:
                self._add_text(html[position : token.start()])
            position = token.end()
            closing, tag, attributes = token.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag == "a":
                self._in_link = not closing and "href" in attributes.lower()
            if tag in _BLOCK_TAGS or tag in ("br", "hr"):
                self._end_block()
            if closing:
                self._close_through(tag)
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
            elif tag in _BLOCK_TAGS or not (
                tag in _VOID_TAGS or attributes.endswith("/")
            ):
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._close_through("p")
            while self._open[-1].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close()
        parent = self._open[-1]
        region, boilerplate = _classify_element(tag, attributes)
        if boilerplate == "header" and parent.region == ARTICLE:
            boilerplate = None
        # Track non-boilerplate inline elements only to match end tags when the same tag is open.
        if not (is_block or boilerplate or self._open_count[tag]):
            return
        # Some sites wrap the whole page, including its content, in a form or a layout class.
        overrides_parent = region == MAIN or (
            region == ARTICLE and parent.furniture == "form"
        )
        boilerplate = boilerplate or (None if overrides_parent else parent.furniture)
        region = max(region, parent.region)
        path_hash = xxh64(tag.encode(), seed=parent.path).intdigest()
        hasher = xxh64(seed=path_hash) if is_block else parent.content
        self._open.append(
            _Element(tag, path_hash, region, boilerplate, len(self.blocks), hasher)
        )
        self._open_count[tag] += 1

    def _close_through(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. An empty tag closes everything."""
        if not tag or self._open_count[tag]:
            while len(self._open) > 1 and self._close() != tag:
                pass

    def _close(self) -> str:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
            if blocks := range(element.first_block, len(self.blocks)):
                digest = element.content.digest()
                self._open[-2].content.update(digest)
                subtree_hash = int.from_bytes(digest, signed=True)
                self.subtrees.append(Subtree(subtree_hash, blocks, element.region))
        self._open_count[element.tag] -= 1
        return self._open.pop().tag

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.furniture and element.tag not in _BLOCK_TAGS:
            return
        if "&" in text:
            # Truncate oversized character references: int() rejects thousands of digits.
            text = unescape(_OVERSIZED_CHAR_REF.sub(r"&#0\1", text))
        self._runs.append(text)
        self._has_plain_text |= not self._in_link and bool(text.strip(" \t\r\n|·"))

    def _end_block(self) -> None:
        if self._runs and (text := " ".join("".join(self._runs).split())):
            element = next(
                e for e in reversed(self._open) if not e.tag or e.tag in _BLOCK_TAGS
            )
            is_menu = element.region == UNMARKED and not self._has_plain_text
            is_boilerplate = bool(element.furniture) or is_menu
            self.blocks.append(
                Block(text, element.region, is_boilerplate, element.tag in _HEADINGS)
            )
            element.content.update(text.encode() + b"\n")
        self._runs.clear()
        self._has_plain_text = False


def _classify_element(tag: str, attributes: str) -> tuple[int, str | None]:
    """Return the region an element opens and the tag or word marking it as boilerplate, if any."""
    region = {"main": MAIN, "article": ARTICLE}.get(tag, UNMARKED)
    boilerplate = tag if tag in _BOILERPLATE_TAGS or tag == "header" else None
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "role" and value in ("main", "article"):
            region = MAIN if value == "main" else ARTICLE
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            boilerplate = "hidden"
        elif name in ("class", "id", "role"):
            for label in value.split():
                words = {word.lower() for word in _NAME_PART.findall(label)}
                if not words & _STATE_WORDS:
                    header = "header" if "header" in words else None
                    boilerplate = min(
                        words & _BOILERPLATE_WORDS, default=boilerplate or header
                    )
    return region, None if region == MAIN or tag in ("html", "body") else boilerplate
