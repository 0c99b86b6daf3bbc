"""Split an HTML page into text blocks, each with a hash of its containing element's subtree."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())

# Maps a start tag to the open elements it implicitly closes, since HTML makes their end tags optional.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe toolbar".split()
)
# Words ignored when matching boilerplate names, because they only describe position or presentation.
_LAYOUT_WORDS = set(
    "area article articles bar block body bottom box button buttons container content global header icons inner item "
    "items left link links list main mobile outer page panel post posts primary reader right secondary section site "
    "slot stories thread tools top unit user widget wrap wrapper".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_MENU_LINK_DENSITY = 0.7


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    block_depth: int = 0
    in_article: bool = False
    unseen: bool = False
    furniture: "_Element | None" = None
    chars: int = 0
    has_headline: bool = False
    digest: xxhash.xxh64 = field(default_factory=xxhash.xxh64)


class Block(NamedTuple):
    """A span of text delimited by block-level elements.

    Attributes:
        subtree: Subtree hash of the innermost enclosing block element.
        in_article: Whether the block is inside an element marked as main content or as an article.
        is_furniture: Whether the page's own markup identifies the block as boilerplate.
    """

    subtree: int
    in_article: bool
    is_furniture: bool
    text: str


def extract_blocks(html: str) -> list[Block]:
    """Return the visible text blocks of a page in document order.

    A block is boilerplate if its tag, class, id or role marks it as such. A block outside the marked article is also
    boilerplate if it has a high link density, or if the article contains the headline or at least half of the text.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    page_chars = parser.finish()

    def is_page_wrapper(node: _Element) -> bool:
        """Check whether a form or boilerplate-named element contains the headline and most of the page's text."""
        return (
            node.tag not in _BOILERPLATE_TAGS - {"form"}
            and node.has_headline
            and 2 * node.chars > page_chars
        )

    def is_boilerplate(element: _Element, link_density: float) -> bool:
        if element.furniture and not is_page_wrapper(element.furniture):
            return True
        return (
            not element.in_article
            and element.tag != "h1"
            and link_density > _MENU_LINK_DENSITY
        )

    classified = [
        (element, text, is_boilerplate(element, density))
        for element, text, density in parser.blocks
    ]
    content = [
        (element, len(text))
        for element, text, boilerplate in classified
        if not boilerplate
    ]
    article_has_headline = any(
        element.in_article and element.tag == "h1" for element, _ in content
    )
    article_has_most_text = (
        sum(chars if element.in_article else -chars for element, chars in content) >= 0
    )

    def is_peripheral(element: _Element) -> bool:
        return not element.in_article and (
            article_has_headline or article_has_most_text and element.tag != "h1"
        )

    return [
        Block(
            element.digest.intdigest() >> 1,
            element.in_article,
            boilerplate or is_peripheral(element),
            text,
        )
        for element, text, boilerplate in classified
    ]


class _BlockParser(HTMLParser):
    """Streaming parser that tracks a stack of open elements instead of building a DOM.

    A subtree's hash covers its tag, parent tag, text and children. Attributes are excluded because templates vary them
    from page to page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[_Element, str, float]] = []
        self._open = [_Element("")]
        self._depths = defaultdict(list)
        self._text = []
        self._chars = 0
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                block := self._block()
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_to(block.block_depth)
        if tag == "br":
            self._text.append(" ")
        if tag in _VOID_TAGS:
            return
        parent, depth = self._open[-1], len(self._open)
        block_depth = depth if tag in _BLOCK_TAGS else parent.block_depth
        element = _Element(
            tag,
            block_depth,
            parent.in_article,
            parent.unseen or tag in _SKIPPED_TAGS,
            parent.furniture,
        )
        element.digest.update(f"<{parent.tag}><{tag}>".encode())
        _classify(element, {name: value or "" for name, value in attrs})
        self._open.append(element)
        self._depths[tag].append(depth)

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or self._open[depths[-1]].unseen
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_to(depths[-1])
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen:
            return
        visible = "".join(data.split())
        element.digest.update(visible.encode(errors="replace"))
        element.chars += len(visible)
        if element.furniture is self._block().furniture:
            self._text.append(data)
            self._chars += len(visible)
            self._link_chars += len(visible) if self._depths["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> int:
        """Close any remaining open elements and return the number of visible characters on the page."""
        self._close_to(1)
        self._end_block()
        return self._open[0].chars

    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _end_block(self) -> None:
        if self._chars:
            self.blocks.append(
                (
                    self._block(),
                    " ".join("".join(self._text).split()),
                    self._link_chars / self._chars,
                )
            )
        self._text, self._chars, self._link_chars = [], 0, 0

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            self._depths[element.tag].pop()
            parent = self._open[-1]
            parent.digest.update(element.digest.digest())
            parent.chars += element.chars
            parent.has_headline |= element.has_headline or element.tag == "h1"


def _classify(element: _Element, attributes: dict[str, str]) -> None:
    """Update an element's inherited visibility, article and boilerplate state from its own tag and attributes."""
    tag = element.tag
    is_boilerplate = element.tag in _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        is_boilerplate |= any(map(_is_boilerplate_name, names.split()))
        element.unseen |= "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
    if tag == "main" or attributes.get("role") == "main":
        element.in_article, element.furniture = True, None
    elif is_boilerplate:
        element.furniture = element
    elif element.furniture is None and (
        tag == "article" or attributes.get("itemprop") == "articleBody"
    ):
        element.in_article = True
    elif (
        tag == "h1"
        and element.in_article
        and element.furniture
        and element.furniture.tag == "header"
    ):
        element.furniture = None


def _is_boilerplate_name(name: str) -> bool:
    """Check whether a class, id or role consists of boilerplate words, ignoring layout words.

    Matches `cookieNotice` and `share-buttons`, but not `has-comments` or `share-price`, which contain other words.
    """
    words = set(map(str.lower, _NAME_WORD.findall(name))) - _LAYOUT_WORDS
    return bool(words) and words <= _BOILERPLATE_WORDS
