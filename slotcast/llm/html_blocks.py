"""Parse HTML into a sequence of leaves: visible text blocks with their ancestor tag paths."""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML elements that delimit a text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li "
    "main menu nav ol option p pre section select summary table tbody td tfoot th thead tr "
    "ul".split()
)
# HTML elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Tags and class/id/role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright disclaimer discussion disqus foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Class/id/role keywords that indicate main content.
CONTENT_WORDS = frozenset("article content entry main post story".split())

_TAG_BITS = {
    tag: 1 << bit
    for bit, tag in enumerate([*sorted(BLOCK_TAGS), "a", "label", "small"])
}
FURNITURE = 1 << len(_TAG_BITS)
CONTENT = 2 << len(_TAG_BITS)
ARTICLE_BIT = _TAG_BITS["article"]
_NAME_BITS = 16
PATH_BITS = len(_TAG_BITS) + 2 + _NAME_BITS

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "body": ("head",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_ATTRIBUTES = r"""(?:[^>=]+|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(iframe|noscript|script|style|svg|template|textarea|title)(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|.*?(?:</\1\b[^<>]*+>|\Z))
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_MODIFIER_CLASSES = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with the bitmask of its full path and the range of leaves it contains."""

    tag: str
    path: int
    depth: int
    first_leaf: int
    end_leaf: int | None = None


class Leaf(NamedTuple):
    """A text block with the path bits shared by all its text and the block's parent element."""

    text: str
    path: int
    link_share: float
    container: Element


def parse_leaves(page: str) -> list[Leaf]:
    """Parse possibly malformed HTML into text blocks, decoding entities and collapsing whitespace."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        start, end = match.span()
        if start > position:
            parser.add_text(page[position:start])
        position = end
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.leaves


class _BlockParser:
    """Single-pass parser that tracks the stack of open elements and the current text block."""

    def __init__(self) -> None:
        self.leaves: list[Leaf] = []
        root = Element("", 0, 0, 0)
        self._open, self._blocks = [root], [root, root]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._path, self._linked = -1, 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        self._texts.append(text)
        if text and not text.isspace():
            self._path &= self._open[-1].path
            self._linked += len(text) if self._open_tags["a"] else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS:
            while self._blocks[-1].tag == "p" or self._blocks[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(self._blocks[-1].tag)
        path = self._open[-1].path
        # Clear the inherited boilerplate flag at <main>: some sites wrap the whole page in a form
        # or name a wrapper after its sidebar.
        path &= ~FURNITURE if tag == "main" else path
        element = Element(
            tag,
            path | _encode_element_bits(tag, attributes),
            len(self._blocks),
            len(self.leaves),
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append(element)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            element = self._open.pop()
            element.end_leaf = len(self.leaves)
            self._open_tags[element.tag] -= 1
            if element is self._blocks[-1]:
                self._blocks.pop()

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            link_density = min(self._linked / len(text), 1)
            self.leaves.append(Leaf(text, self._path, link_density, self._blocks[-2]))
        self._texts, self._path, self._linked = [], -1, 0


@lru_cache(maxsize=4096)
def _encode_element_bits(tag: str, attributes: str) -> int:
    """Encode an element's tag, boilerplate/content flags and hashed class/id/role words as bits."""
    bits = (
        _TAG_BITS.get(tag, 0)
        | FURNITURE * (tag in BOILERPLATE_TAGS)
        | CONTENT * (tag == "main")
    )
    if tag in ("html", "body"):
        return bits
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            bits |= FURNITURE
        elif name in ("class", "id", "role"):
            for word in map(
                str.lower, _NAME_WORDS.findall(_MODIFIER_CLASSES.sub("", value))
            ):
                bits |= FURNITURE * (word in BOILERPLATE_WORDS) | CONTENT * (
                    word in CONTENT_WORDS
                )
                bits |= CONTENT << 1 + zlib.crc32(word.encode()) % _NAME_BITS
    return bits
