"""Parse an HTML page into a tree of containers and text blocks, scored for main content extraction.

The parser tolerates malformed HTML as browsers do and runs in linear time at any nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories.
_RAW_TEXT_TAGS = _word_set(
    "script style title textarea noscript iframe noembed noframes xmp"
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_CONTAINER_TAGS = _word_set("article center div main section td")
_BLOCK_TAGS = _CONTAINER_TAGS | _word_set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot"
    " th thead tr ul"
)
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_NON_CONTENT_TAGS = _word_set(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template"
    " video"
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": _word_set("li"),
    "dt": _word_set("dt dd"),
    "dd": _word_set("dt dd"),
    "td": _word_set("td th"),
    "th": _word_set("td th"),
    "tr": _word_set("td th tr"),
}

# Keywords in class names, ids and ARIA roles that indicate boilerplate or article content.
_BOILERPLATE_WORDS = _word_set(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner"
    " breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " copyright crumbs dialog disclaimer disqus foot footer gdpr login masthead menu menubar modal"
    " nav navbar navigation newsletter notice notification overlay pager pagination paywall popup"
    " promo rail recommended related replies reply respond search share sharing side sidebar"
    " sidenav signup social sponsor sponsored subscribe subscription teasers toolbar topbar topnav"
    " trending widget widgets"
)
_ARTICLE_WORDS = _word_set("article content entry post story")
_CONTENT_WORDS = _ARTICLE_WORDS | _word_set("body main text")
# A class with one of these prefixes describes the layout or a topic, not the element itself.
_MODIFIER_WORDS = _word_set("category has no tag with without")

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMBER = re.compile(r"\d{2,}")
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{0,8})\d*")

# A container outscores its best child only if the child has less than this fraction of its text.
_DECAY = 0.7
_ARTICLE_BONUS = 3.0
_TITLE_BONUS = 1.8
_NAME_BONUS = 1.25
# A list or container with a link density above this threshold is treated as a menu.
_MENU_RATIO_THRESHOLD = 0.8
# Maximum expected length of a site's name and tagline, in characters.
_MAX_MASTHEAD_LENGTH = 60


class _TagTraits(NamedTuple):
    """Features of a start tag: its path segment and how its text is filtered and scored."""

    step: str
    dropped: bool
    suspect: bool
    header: bool
    story: bool
    bonus: float


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attribute_text: str) -> _TagTraits:
    matches = _ATTRIBUTE.findall(attribute_text)
    attributes = {name.lower(): "".join(values) for name, *values in reversed(matches)}
    classes = attributes.get("class", "").split()
    element_id = attributes.get("id", "")
    words = set()
    for name in (
        *classes,
        element_id,
        attributes.get("role", ""),
        attributes.get("itemprop", ""),
    ):
        parts = [part.lower() for part in _NAME_WORD.findall(name)]
        if (
            parts
            and parts[0] not in _MODIFIER_WORDS
            and not (tag in _HEADING_TAGS and name is element_id)
        ):
            words.update(parts)
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _INVISIBLE.search(attributes.get("style", "")) is not None
    )
    has_content_hint = tag == "main" or not words.isdisjoint(_CONTENT_WORDS)
    # Strip page-specific numbers (post-123) from paths, but keep single digits (col-8).
    normalized_names = sorted(
        {_NUMBER.sub("", name) for name in classes or [element_id]} - {""}
    )
    return _TagTraits(
        step=".".join([tag, *normalized_names]),
        dropped=is_hidden or tag in _NON_CONTENT_TAGS,
        suspect=tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS),
        header=tag == "header" or "header" in words,
        story=tag == "main" or not words.isdisjoint(_ARTICLE_WORDS),
        bonus=(
            _ARTICLE_BONUS
            if tag == "article"
            else _NAME_BONUS if has_content_hint else 1.0
        ),
    )


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element that spans the text fragments in `Page.pieces[first:end]`."""

    tag: str
    traits: _TagTraits
    parent: Element | None
    # Hash of the normalized tags and classes on the path from the root to this element.
    path: int
    first: int
    end: int = 0
    in_link: bool = False
    in_heading: bool = False
    in_article: bool = False
    in_header: bool = False
    has_title: bool = False
    shows_title: bool = False
    dropped: bool = False
    characters: int = 0
    linked: int = 0
    links: int = 0
    content: float = 0.0

    @property
    def score(self) -> float:
        return (
            self.content
            * self.traits.bonus
            * (_TITLE_BONUS if self.shows_title else 1.0)
        )


@dataclass
class Page:
    """A parsed page: its elements (root first) and text fragments (None marks a block boundary)."""

    elements: list[Element] = field(default_factory=list)
    pieces: list[tuple[Element, str] | None] = field(default_factory=list)

    @classmethod
    def read(cls, html: str) -> Page:
        page = _PageParser().read(html)
        page._mark_clutter()
        page._score()
        return page

    def containers(self) -> list[Element]:
        """Return the containers that have text, sorted by descending content score."""
        candidates = [
            element
            for element in self.elements
            if element.content > 0
            and (element.tag in _CONTAINER_TAGS or element.parent is None)
        ]
        return sorted(candidates, key=lambda element: -element.score)

    def text_of(self, container: Element) -> str:
        """Return a container's text blocks, separated by blank lines and excluding boilerplate."""
        blocks, parts = [], []
        for fragment in (*self.pieces[container.first : container.end], None):
            if fragment is None:
                blocks.append(" ".join("".join(parts).split()))
                parts.clear()
            elif _is_included(fragment[0]):
                parts.append(_decode_references(fragment[1]))
        return "\n\n".join(filter(None, blocks))

    def _mark_clutter(self) -> None:
        for element in reversed(self.elements[1:]):
            parent, traits = element.parent, element.traits
            if traits.dropped or (traits.suspect and not element.has_title):
                continue
            parent.characters += element.characters
            parent.linked += element.linked
            parent.links += element.links
            parent.has_title |= element.has_title
        root = self.elements[0]
        for element in self.elements[1:]:
            traits, parent = element.traits, element.parent
            # An element with the title and most of the text is a wrapper, whatever its class or id.
            has_most_text = element.characters > max(
                root.characters / 2, _MAX_MASTHEAD_LENGTH
            )
            is_wrapper = element.has_title and has_most_text and element.tag != "header"
            is_menu = (
                element.tag in ("div", "ol", "section", "table", "td", "ul")
                and element.links > 1
                and element.linked > _MENU_RATIO_THRESHOLD * element.characters
                and not element.has_title
            )
            is_header = traits.header and not is_wrapper
            belongs_to_article = (
                element.in_article or traits.story or parent.traits.story
            )
            element.in_header = parent.in_header or is_header
            element.dropped = (
                parent.dropped
                or traits.dropped
                or is_menu
                or (traits.suspect and not is_wrapper)
                or (is_header and not belongs_to_article)
            )

    def _score(self) -> None:
        """Score each element by its descendant text length, decayed per nested container."""
        for element, text in filter(None, self.pieces):
            if _is_included(element):
                element.content += len(text.strip()) * (0.1 if element.in_link else 1.0)
        for element in reversed(self.elements[1:]):
            should_decay = element.tag in _CONTAINER_TAGS and element.tag != "section"
            element.parent.content += element.content * (
                _DECAY if should_decay else 1.0
            )
            is_title = element.tag == "h1" and element.content > 0
            element.parent.shows_title |= element.shows_title or is_title


def _is_included(element: Element) -> bool:
    """Return whether to extract the element's text. In an article header, only headings qualify."""
    return not element.dropped and (element.in_heading or not element.in_header)


def _decode_references(text: str) -> str:
    """Decode character references, first shortening overlong numeric ones to an equivalent form."""
    if "&#" in text:
        text = _OVERLONG_REFERENCE.sub(_truncate_reference, text)
    return unescape(text)


def _truncate_reference(reference: re.Match) -> str:
    return reference[0] if len(reference[0]) < 12 else f"&#0{reference[1]}"


class _PageParser:
    def __init__(self) -> None:
        root = Element("body", _classify_tag("body", ""), None, path=0, first=0)
        self._page = Page([root])
        self._open = [root]
        self._open_tags: Counter[str] = Counter()
        self._after_break = False

    def read(self, html: str) -> Page:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            closing = markup[1]
            tag = (markup[2] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                pos = _RAW_END[tag].search(html, pos).start()
            else:
                self._start(tag, markup[3])
        self._text(html[pos:])
        for element in self._open:
            element.end = len(self._page.pieces)
        return self._page

    def _text(self, text: str) -> None:
        if text:
            element = self._open[-1]
            char_count = len(text.strip())
            self._page.pieces.append((element, text))
            element.characters += char_count
            element.linked += char_count * element.in_link
            self._after_break &= not char_count

    def _start(self, tag: str, attribute_text: str) -> None:
        fragments = self._page.pieces
        if tag == "br":
            # A single <br> is whitespace; a second consecutive one ends the block.
            fragments.append(None if self._after_break else (self._open[-1], " "))
            self._after_break = True
        elif tag == "a":
            self._end("a")
        elif tag in _BLOCK_TAGS:
            self._end("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1].tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attribute_text.endswith("/")
        ):
            return
        # Syntax highlighting classes such as `comment` do not indicate boilerplate.
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        parent = self._open[-1]
        traits = _classify_tag(tag, "" if in_code else attribute_text)
        element = Element(
            tag,
            traits,
            parent,
            path=xxh3_64_intdigest(traits.step, parent.path) >> 1,
            first=len(fragments),
            in_link=parent.in_link or tag == "a",
            in_heading=parent.in_heading or tag in _HEADING_TAGS,
            in_article=parent.in_article or tag == "article",
            has_title=tag in ("h1", "main"),
            links=tag == "a",
        )
        self._page.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        if tag in _BLOCK_TAGS:
            self._page.pieces.append(None)
        while self._open_tags[tag]:
            # An unmatched inline end tag cannot close elements outside its enclosing block.
            if (
                tag not in _BLOCK_TAGS
                and tag not in _NON_CONTENT_TAGS
                and self._open[-1].tag in _BLOCK_TAGS
            ):
                return
            element = self._open.pop()
            element.end = len(self._page.pieces)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return
