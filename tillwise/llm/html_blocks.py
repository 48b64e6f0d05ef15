"""Split an HTML page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = HEADINGS.union(
    BOILERPLATE_TAGS,
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure"
    " hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split(),
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class names, ids and ARIA roles that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog footer"
    " header login masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo related replies reply search share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
# Class names like "has-sidebar" describe the page, not the element that carries them.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|no|with|tag|category)-\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Article marker levels, in increasing order of confidence.
NAMED, MAIN, ARTICLE = range(1, 4)
# Minimum share of the page's non-link text for an article that does not contain the headline.
MIN_ARTICLE_SHARE = 0.25


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    mark: int = 0
    is_chrome: bool = False
    is_unread: bool = False
    is_link: bool = False
    has_headline: bool = False
    mark_inside: int = 0
    chars: int = 0


class _Block(NamedTuple):
    element: _Element
    text: str
    link_share: float


def extract_text_blocks(html: str | None) -> list[dict]:
    """Return the page's text blocks in order, excluding those marked up as outside the article.

    Each block has ``text``, ``link_share`` (the fraction of its characters in links), ``tag`` and
    ``is_in_article``. If the markup identifies the article, the flag is true for every block.
    Otherwise, blocks outside the headline's container are also returned, and the flag is true only
    for the contiguous blocks inside that container.
    """
    parser = _BlockParser()
    # HTMLParser fails on unknown "<![" sections, which browsers treat as comments, and on character
    # references with thousands of digits. Eight digits already exceed the largest code point.
    parser.feed(_NUMERIC_CHAR_REF.sub(r"&#\1", html or "").replace("<![", "<!-["))
    parser.close()
    _propagate_flags(parser.elements)
    blocks = [block for block in parser.blocks if not block.element.is_chrome]
    if article := _find_article_by_markup(blocks):
        # The headline is often just outside the element that contains the article body.
        if not any(element.tag == "h1" for element in article):
            article.update(
                block.element for block in blocks if block.element.tag == "h1"
            )
        blocks = [block for block in blocks if block.element in article]
    else:
        article = _find_article_by_headline(parser.elements, blocks)
    return [
        {
            "text": text,
            "link_share": share,
            "tag": element.tag,
            "is_in_article": element in article,
        }
        for element, text, share in blocks
    ]


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks and handles common unclosed tags as browsers do."""

    def __init__(self):
        super().__init__()
        self._current = _Element("")
        self._current.block = self._current
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._is_after_break = False
        self.elements = [self._current]
        self.blocks: list[_Block] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._end_block() if self._is_after_break else self.handle_data(" ")
            self._is_after_break = True
        elif tag == "a":
            self.handle_endtag("a")
        elif tag in BLOCK_TAGS and not self._current.is_unread:
            self._end_block()
            self.handle_endtag("p")
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                enclosing := self._current.block.tag
            ) in HEADINGS or enclosing in tags_to_close:
                self.handle_endtag(enclosing)
        if tag not in VOID_TAGS:
            self._current = _build_element(tag, dict(attrs), self._current)
            self._open[tag] += 1
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed = self._current
            if closed.block is closed and not closed.is_unread:
                self._end_block()
            self._current = closed.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.is_unread:
            self._parts.append(data)
            self._is_after_break &= data.isspace()
            if self._current.is_link:
                self._link_chars += len("".join(data.split()))

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, flushing would emit that markup as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            n_chars = len(text) - text.count(" ")
            self._current.block.chars += n_chars - self._link_chars
            self.blocks.append(
                _Block(self._current.block, text, self._link_chars / n_chars)
            )
        self._parts, self._link_chars = [], 0


def _build_element(tag: str, attributes: dict, parent: _Element) -> _Element:
    tokens, is_hidden = set(), False
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        tokens = {
            part.lower()
            for part in _NAME_PART.findall(_DESCRIPTIVE_NAME.sub("", names))
        }
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
    is_boilerplate = tag in BOILERPLATE_TAGS or not tokens.isdisjoint(
        BOILERPLATE_KEYWORDS
    )
    element = _Element(tag, parent, parent.block, has_headline=tag == "h1")
    element.is_unread = parent.is_unread or is_hidden or tag in SKIPPED_TAGS
    element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
    if tag not in BLOCK_TAGS:
        # Removing inline boilerplate could break a sentence, so count it as link text instead.
        element.is_link |= is_boilerplate
        return element
    element.block, element.is_chrome = element, is_boilerplate
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        element.mark = ARTICLE
    elif tag == "main" or attributes.get("role") == "main":
        element.mark = MAIN
    elif not is_boilerplate and not tokens.isdisjoint(ARTICLE_KEYWORDS):
        element.mark = NAMED
    return element


def _propagate_flags(elements: list[_Element]) -> None:
    """Propagate article markers and boilerplate flags through the element tree.

    An element that wraps the whole article is not boilerplate, regardless of its name.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        parent = element.parent
        element.mark_inside = max(element.mark_inside, element.mark)
        parent.mark_inside = max(parent.mark_inside, element.mark_inside)
        parent.has_headline |= element.has_headline
        parent.chars += element.chars
    article_elements = set()
    for element in descendants:
        parent = element.parent
        has_most_text = element.has_headline and 2 * element.chars > root.chars
        has_article = element.mark_inside >= MAIN and element.has_headline
        if (
            has_article
            or element.mark_inside == MAIN
            or (has_most_text and element.tag != "header")
        ):
            element.is_chrome = False
        element.is_chrome |= parent.is_chrome
        if parent in article_elements or (
            element.mark >= MAIN and not element.is_chrome
        ):
            article_elements.add(element)
            element.is_chrome &= element.tag != "h1"
        element.mark = max(element.mark, parent.mark)


def _find_article_by_markup(blocks: list[_Block]) -> set[_Element]:
    """Return the block elements under the highest-confidence article marker that qualifies.

    A marker qualifies if it covers the headline and another block, or enough of the page's text.
    """
    for level in (ARTICLE, MAIN, NAMED):
        candidates = [block for block in blocks if block.element.mark >= level]
        is_titled = len(candidates) > 1 and any(
            block.element.tag == "h1" for block in candidates
        )
        if is_titled or _prose_length(candidates) > MIN_ARTICLE_SHARE * _prose_length(
            blocks
        ):
            return {block.element for block in candidates}
    return set()


def _find_article_by_headline(
    elements: list[_Element], blocks: list[_Block]
) -> set[_Element]:
    """Return the smallest subtree below ``body`` that contains the headline and enough text."""
    container = next(
        (block.element for block in reversed(blocks) if block.element.tag == "h1"), None
    )
    min_chars = MIN_ARTICLE_SHARE * _prose_length(blocks) + (
        container.chars if container else 0
    )
    while container is not None and container.chars <= min_chars:
        container = container.parent
    if container is None or container.tag in ("", "html", "body"):
        return set()
    subtree = {container}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _prose_length(blocks: list[_Block]) -> float:
    return sum(
        len(text) * (1 - share)
        for element, text, share in blocks
        if element.tag != "h1"
    )
