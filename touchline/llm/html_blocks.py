"""Split an HTML page into leaf text blocks, with features from each block's text and ancestors."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements that start a block, those whose content is not rendered as text, and those that are
# implicitly closed by another element's start tag.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
IMPLICITLY_CLOSED_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and words in classes, ids and roles, that suggest each category of boilerplate. Hints are
# model features rather than hard rules: "border-bottom", for example, is not a footer.
BOILERPLATE_HINTS = {
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "header": "banner header masthead topbar",
    "footer": "bottom contentinfo copyright foot footer",
    "sidebar": "aside complementary rail side sidebar widget",
    "notice": "alert consent cookie cookies dialog gdpr hidden modal notice popup",
    "advert": "ad ads advert advertisement advertising adverts promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply responses",
    "related": "recommended related share sharing social tags",
}
# Hints that are also common words. They share features, so the model generalises across them.
AMBIGUOUS_HINTS = frozenset(
    "advertising alert banner bottom cookies copyright discussion foot form header hidden menu "
    "navigation rail related responses search share sharing side social tags".split()
)

# Words that only describe layout, and words that suggest main content.
LAYOUT_HINTS = frozenset(
    "area bar block box container inline inner item left links list page panel posts right section "
    "site slot top unit wrap wrapper".split()
)
CONTENT_HINTS = frozenset("article content entry main post story".split())

# Phrases that are common in short boilerplate text.
BOILERPLATE_PHRASES = (
    *(
        "©",
        "advertisement",
        "all rights reserved",
        "cookies",
        "copyright",
        "log in",
        "newsletter",
    ),
    *("privacy policy", "reply", "share this", "sign up", "sponsored", "subscribe"),
)
_BOILERPLATE_PHRASE_RE = re.compile("|".join(BOILERPLATE_PHRASES))
_SHORT_TEXT_CHARS = 200

_ZONES = ("plain", "content", "article")
_HINT_CATEGORY_BY_WORD = {
    word: category
    for category, words in BOILERPLATE_HINTS.items()
    for word in words.split()
}
_ALL_HINT_WORDS = LAYOUT_HINTS.union(_HINT_CATEGORY_BY_WORD, CONTENT_HINTS)

# Inline elements with one of these classes are split out of the surrounding sentence.
_INLINE_BOILERPLATE_HINTS = frozenset(
    "ad ads advert advertisement adverts hidden sponsored".split()
)


class Block(NamedTuple):
    text: str
    features: list[str]

    def is_hinted(self) -> bool:
        """Return whether an ancestor's tag or name has a boilerplate hint, accurate or not."""
        return any(feature.startswith("hint ") for feature in self.features)


class _ElementName(NamedTuple):
    """The words in a single class, id or tag. Roles and hidden markers are treated as tags."""

    source: str
    words: list[str]

    def manner(self) -> str:
        if self.source == "tag":
            return "tag"
        return "plain" if _ALL_HINT_WORDS.issuperset(self.words) else "mixed"


@dataclass(eq=False, slots=True)
class _TextRun:
    """Buffered text not yet emitted as a leaf, and the innermost element that encloses all of it."""

    pieces: list[str] = field(default_factory=list)
    n_linked: int = 0
    holder: "_Element | None" = None


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    words: list[str] = field(default_factory=list)
    hinting: list[_ElementName] = field(default_factory=list)
    is_shown: bool = True
    # For an inline element, the nearest block-level ancestor.
    host: "_Element | None" = None
    interrupted: _TextRun | None = None
    # Aggregated over the element's subtree.
    n_chars: int = 0
    n_linked: int = 0
    n_direct: int = 0
    n_leaves: int = 0
    has_text: bool = False
    # The words of the element's leading heading, if any.
    title: frozenset[str] | None = None
    has_headline: bool = False
    has_article: bool = False
    # Inherited from ancestors.
    zone: str = "plain"
    in_story: bool = False
    hints: frozenset[str] = frozenset()
    context: frozenset[str] = frozenset()
    names: tuple[str, ...] = ()
    # Depth below the element with the most prose, capped at 3; None outside that subtree.
    depth: int | None = None

    @property
    def block(self) -> "_Element":
        return self.host or self

    @property
    def container(self) -> "_Element":
        """The element that contains this element's text as one of its paragraphs."""
        block = self.block
        return block.parent if block.tag == "p" or block.tag in HEADING_TAGS else block


class _Leaf(NamedTuple):
    text: str
    element: _Element
    n_linked: int


class _BlockParser(HTMLParser):
    """Collects block and hinted elements in document order, and the text runs between blocks."""

    def __init__(self):
        super().__init__()
        self.current = _Element("body", None)
        self.elements, self.leaves = [self.current], []
        self.open_tags = Counter()
        self.run = _TextRun()
        self.in_link = False
        self.title = ""

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        elif (
            tag in NON_RENDERED_TAGS or tag in BLOCK_TAGS and not self.current.is_shown
        ):
            self._open(tag, [])
        elif tag in BLOCK_TAGS:
            self._end_run()
            while self.current.block.tag in (
                "p",
                *IMPLICITLY_CLOSED_TAGS.get(tag, "").split(),
            ):
                self._close()
            if tag not in ("hr", "body"):
                self._open(tag, _parse_element_names(tag, attrs))
        elif (
            self.current.is_shown
            and tag not in VOID_TAGS
            and tag not in ("html", "head")
        ):
            if attrs or "-" in tag or self.open_tags[tag]:
                self._open_inline(tag, _parse_element_names(tag, attrs))
            if tag == "a":
                self.in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if self.open_tags[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data):
        if self.current.is_shown:
            self.run.pieces.append(data)
            if stripped := data.strip():
                self.run.n_linked += len(stripped) if self.in_link else 0
                if not (self.run.holder and self.current.host):
                    self.run.holder = self.current
        elif self.current.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def close(self):
        super().close()
        while self.current.parent:
            self._close()
        self._end_run()

    def _open(self, tag: str, names: list[_ElementName]) -> None:
        is_visible = self.current.is_shown and tag not in NON_RENDERED_TAGS
        words = [word for name in names for word in name.words if word != tag]
        self.current = _Element(
            tag, self.current, words, _filter_hint_names(names), is_visible
        )
        self.elements.append(self.current)
        self.open_tags[tag] += 1

    def _open_inline(self, tag: str, names: list[_ElementName]) -> None:
        """Open an inline element only if it has hints or its end tag would close an ancestor."""
        hint_names = _filter_hint_names(names)
        host = self.current.block
        if not hint_names and not self.open_tags[tag]:
            return
        self._open(tag, names)
        strong_hints = [
            name
            for name in hint_names
            if name.manner() != "mixed" and name.source != "id"
        ]
        is_widget = bool(strong_hints) and "-" in tag
        self.current.host = None if is_widget else host
        if is_widget or any(
            _INLINE_BOILERPLATE_HINTS.intersection(name.words) for name in strong_hints
        ):
            self.current.interrupted, self.run = self.run, _TextRun()

    def _close(self) -> str:
        closed = self.current
        if closed.interrupted or closed.is_shown and not closed.host:
            self._end_run()
            self.run, self.in_link = closed.interrupted or self.run, False
        self.current = closed.parent
        self.open_tags[closed.tag] -= 1
        return closed.tag

    def _end_run(self) -> None:
        if self.run.holder:
            text = " ".join("".join(self.run.pieces).split())
            self.leaves.append(
                _Leaf(text, self.run.holder, min(self.run.n_linked, len(text)))
            )
        if self.run.pieces:
            self.run = _TextRun()


def extract_blocks(html: str | None) -> list[Block]:
    """Return the page's blocks in order, with HTML entities decoded and whitespace collapsed.

    An advert or widget inside a paragraph is emitted as a separate block before that paragraph.
    """
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, but HTMLParser raises on some variants of it.
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    elements, leaves = parser.elements, parser.leaves
    _measure(elements, leaves)
    headline_idx = _find_headline_index(elements, leaves, parser.title)
    article = (
        _find_article_container(leaves[headline_idx]) if headline_idx >= 0 else None
    )
    _assign_zones(elements, article)
    _propagate_context(elements, leaves, article)
    zones = {leaf.element.zone for leaf in leaves}
    best_zone = next((zone for zone in reversed(_ZONES) if zone in zones), "none")
    return [
        Block(
            leaf.text,
            _extract_features(
                leaf, best_zone, parser.title, is_early=idx < headline_idx
            ),
        )
        for idx, leaf in enumerate(leaves)
    ]


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", text)]


def _parse_element_names(
    tag: str, attrs: list[tuple[str, str | None]]
) -> list[_ElementName]:
    names = [
        (
            _ElementName("class", _split_words(tag))
            if "-" in tag
            else _ElementName("tag", [tag])
        )
    ]
    for attr, value in attrs:
        if attr in ("class", "id", "itemprop"):
            names += (
                _ElementName(attr, _split_words(name)) for name in (value or "").split()
            )
        elif attr == "role":
            names.append(_ElementName("tag", _split_words(value or "")))
        elif (
            attr == "hidden"
            or attr == "style"
            and re.search(r"display:\s*none", value or "")
        ):
            names.append(_ElementName("tag", ["hidden"]))
    return names


def _filter_hint_names(names: list[_ElementName]) -> list[_ElementName]:
    return [
        name
        for name in names
        if not _HINT_CATEGORY_BY_WORD.keys().isdisjoint(name.words)
    ]


def _measure(elements: list[_Element], leaves: list[_Leaf]) -> None:
    for text, element, n_linked in leaves:
        element.n_chars += len(text)
        element.n_linked += n_linked
        element.n_leaves += 1
        element.container.n_direct += len(text)
        title = (
            frozenset(_split_words(text)) if element.block.tag in HEADING_TAGS else None
        )
        node = element
        while node and not node.has_text:
            node.has_text, node.title = True, title
            node = node.parent
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.n_chars += element.n_chars
        parent.n_linked += element.n_linked
        parent.n_leaves += element.n_leaves
        # Paragraphs in a titled section count as the parent's direct text; those in a comment don't.
        parent.n_direct += 0 if element.title is None else element.n_direct
        parent.has_headline |= element.has_headline or element.tag == "h1"
        is_article = (
            element.tag == "main" or element.tag == "article" and element.has_headline
        )
        parent.has_article |= element.has_article or is_article

    root = elements[0]
    for element in elements:
        # Article wrappers, such as a page-wide form or a "has-sidebar" class, are not boilerplate.
        has_most_text = (
            2 * (element.n_chars - element.n_linked) > root.n_chars - root.n_linked
        )
        is_main_content = element.has_headline and (
            has_most_text or element.tag == "article"
        )
        if (
            is_main_content
            or element.has_article
            or element.tag == "main"
            or not element.n_chars
        ):
            element.hinting = []


def _find_headline_index(
    elements: list[_Element], leaves: list[_Leaf], title: str
) -> int:
    """Return the index of the non-boilerplate h1 or h2 that best matches the title, or -1."""
    _assign_zones(elements, None)
    candidates = [
        (len(text) * (text in title), element.zone != "doubtful", -idx)
        for idx, (text, element, n_linked) in enumerate(leaves)
        if element.block.tag == "h1" or element.block.tag == "h2" and text in title
        if element.zone != "furniture" and not n_linked
    ]
    return -max(candidates)[-1] if candidates else -1


def _find_article_container(headline: _Leaf) -> _Element:
    """Return the innermost element that contains the headline and text beyond its header."""
    article = headline.element.container
    while article.parent and (article.n_leaves == 1 or article.zone == "heading"):
        article = article.parent
    return article


def _assign_zones(elements: list[_Element], article: _Element | None) -> None:
    """Assign each element a zone from its ancestors. Descendants of boilerplate are boilerplate."""
    for element in elements[1:]:
        zone = element.parent.zone
        in_article = element.parent.in_story
        if zone == "furniture":
            element.zone = zone
        elif element.hinting:
            words, match_types, _ = map(set, zip(*_classify_hints(element)))
            is_heading = words == {"header"} and (zone != "plain" or in_article)
            has_strong_hint = bool(match_types & {"tag", "plain"})
            element.zone = (
                "heading"
                if is_heading
                else "furniture" if has_strong_hint else "doubtful"
            )
        elif element.tag == "article" and zone != "doubtful":
            element.zone = "article"
        elif zone == "plain" and CONTENT_HINTS.intersection(
            [element.tag, *element.words]
        ):
            element.zone = "content"
        else:
            element.zone = zone
        element.in_story = in_article or element is article or element.zone == "article"


def _classify_hints(element: _Element) -> list[tuple[str, str, str]]:
    """Return a (word, match type, source) tuple for each of the element's hint words.

    Inside the article, a name that only repeats the element's heading is marked as a title.
    """
    title_words = element.parent.in_story and element.title or frozenset()
    return [
        (word, name.manner() + " title" * is_title, name.source)
        for name in element.hinting
        for is_title in [name.source != "tag" and title_words.issuperset(name.words)]
        for word in name.words
        if word in _HINT_CATEGORY_BY_WORD
    ]


def _hint_features(element: _Element) -> Iterator[str]:
    """Yield feature crosses of the element's hints with its location and content."""
    parent, block = element.parent, element.block
    location = "story" if parent.in_story else "page"
    role = "heading" if block.tag in HEADING_TAGS else element.tag
    role = role if role in ("heading", "p", "section") else "box"
    link_density_bin = min(4 * element.n_linked // element.n_chars, 2)
    has_most_text = 3 * element.n_chars > 2 * parent.n_chars
    text_type = (
        "note" if element.n_leaves == 1 else "prose" if has_most_text else "passage"
    )
    if element.n_leaves > 1 and 2 * element.n_direct < element.n_chars:
        text_type = f"nested {text_type}"
    for word, match_type, source in _classify_hints(element):
        for hint_key in (
            word,
            f"any {_HINT_CATEGORY_BY_WORD[word]}",
            f"everyday {word in AMBIGUOUS_HINTS}",
        ):
            yield f"hint {hint_key} {match_type} in {location}"
            yield f"hint {hint_key} in {location} on {text_type}"
            yield f"hint {hint_key} {match_type} in {location} on {text_type} {role}, most {has_most_text}"
            yield f"hint {hint_key} in {location} as {source} of {role}"
        yield f"hint {match_type} in {location} as {source} of {role}"
        yield f"hint {match_type} in {location} on {text_type}, most {has_most_text}"
        yield f"hint {match_type} in {location} with links {link_density_bin}"


def _propagate_context(
    elements: list[_Element], leaves: list[_Leaf], article: _Element | None
) -> None:
    """Propagate tags, hints and the "most prose" and "headline" markers to descendants."""
    prose_scores = Counter()
    for text, element, n_linked in leaves:
        if element.zone != "furniture":
            prose_scores[element.container] += len(text) - n_linked
            prose_scores[element.container.parent] += (len(text) - n_linked) / 2
    markers = {
        "most prose": max(prose_scores, key=prose_scores.get, default=None),
        "headline": article,
    }
    for element in elements:
        parent = element.parent or element
        own_markers = (
            marker for marker, target in markers.items() if target is element
        )
        element.context = parent.context.union(
            BLOCK_TAGS.intersection([element.tag]), own_markers
        )
        own_hints = element.hinting and _hint_features(element)
        element.hints = parent.hints.union(own_hints) if own_hints else parent.hints
        if element is markers["most prose"]:
            element.depth = 0
        elif parent.depth is not None:
            element.depth = min(parent.depth + 1, 3)
        element.names = (
            *(w for w in element.words if w not in _HINT_CATEGORY_BY_WORD),
            *parent.names,
        )[:6]


def _extract_features(
    leaf: _Leaf, best_zone: str, title: str, is_early: bool
) -> list[str]:
    text, element, n_linked = leaf
    zone, block = element.zone, element.block
    parent = block.parent or block
    if element.in_story and zone in ("furniture", "doubtful"):
        zone = f"{zone} in story"
    phrase_match = len(text) < _SHORT_TEXT_CHARS and _BOILERPLATE_PHRASE_RE.search(
        text.lower()
    )
    base_features = [
        f"tag {block.tag}",
        f"best zone {best_zone}",
        f"links {3 * n_linked // len(text)}",
        f"links around {3 * parent.n_linked // parent.n_chars}",
        f"length {min(len(text).bit_length(), 10)}",
        f"stock phrase {bool(phrase_match)}",
        f"before headline {is_early}",
        f"sentence {text[-1] in '.!?。'}",
        f"depth {block.depth} with headline {'headline' in element.context}",
    ]
    return [
        f"zone {zone}",
        f"in title {len(text) > 3 and text in title}",
        *base_features,
        *(f"{zone}: {feature}" for feature in base_features),
        *(f"in {tag}" for tag in element.context),
        *(f"named {word}" for word in set(element.names)),
        *element.hints,
    ]
