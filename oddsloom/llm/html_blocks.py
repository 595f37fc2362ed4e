"""Split a web page into a flat list of text blocks and compute shallow features for each.

Markup is parsed leniently, in a single pass and without building a DOM tree, so malformed and deeply nested
pages cost no more than others.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from oddsloom.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

FEATURES = (
    "words",
    "link_density",
    "words_before",
    "link_density_before",
    "words_after",
    "link_density_after",
    "is_title",
    "is_heading",
    "in_furniture",
    "in_suspect",
    "suspect_share",
    "suspect_link_density",
    "suspect_has_heading",
    "in_article",
    "article_share",
    "container_share",
    "in_title_container",
    "title_container_share",
)

# HTML elements grouped by how they affect the surrounding text. All other elements are inline.
_CONTAINER_TAGS = frozenset(
    "article aside body dialog div footer form header html main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head
    hgroup hr legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = (
    "button iframe noscript script select style svg template textarea title".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that usually indicate boilerplate ("furniture") around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Words that only describe position or layout. A boilerplate word combined with them still indicates boilerplate.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    """area bar block body bottom box container content form inner item left links list main page panel right
    section site slot text thread top wrap wrapper""".split()
)
_KNOWN_NAME_WORDS = _BOILERPLATE_WORDS | _LAYOUT_WORDS
# Element categories inferred from markup. A suspect element may be boilerplate, or may contain article content.
_UNMARKED, _SUSPECT, _FURNITURE, _ARTICLE_HEADER = range(4)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_TAG_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
    | <(/?)([A-Za-z][^\s/>]*)((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_NON_CONTENT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _NON_CONTENT_TAGS
}


@dataclass(eq=False)
class _Element:
    """An HTML element, with the context derived from it and its ancestors and the range of blocks it spans."""

    name: str
    first: int
    end: int | None = None
    container: _Element | None = None
    mark: int = _UNMARKED
    furniture: _Element | None = None
    suspect: _Element | None = None
    in_article: bool = False
    in_title: bool = False
    in_heading: bool = False
    in_link: bool = False

    def span(self, num_blocks: int) -> range:
        return range(self.first, num_blocks if self.end is None else self.end)


class TextBlock(NamedTuple):
    """A run of text without a block-level break, and the innermost element enclosing its first words."""

    text: str
    words: int
    link_density: float
    element: _Element


class _BlockParser:
    """Tracks the stack of open elements for one page and collects its text blocks."""

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self._open = [_Element("html", 0)]
        self._open_names = Counter()
        self._open_blocks = ["html"]
        self._pieces: list[tuple[str, _Element]] = []
        self._after_line_break = False

    def text(self, raw: str) -> None:
        if raw:
            self._pieces.append((_decode_references(raw), self._open[-1]))
            self._after_line_break &= raw.isspace()

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS or name == "br" and self._after_line_break:
            self.flush()
        if name == "br":
            self.text(" ")
            self._after_line_break = True
        if name in _BLOCK_TAGS and self._open_blocks[-1] == "p":
            self.end("p")
        if name in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1], ()):
            self.end(self._open_blocks[-1])
        if (
            name in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        parent = self._open[-1]
        element = _Element(
            name,
            len(self.blocks),
            container=parent if parent.name in _CONTAINER_TAGS else parent.container,
            mark=_classify_element(name, attributes, parent.in_article),
            in_article=parent.in_article or name == "article",
            in_title=parent.in_title or name == "h1",
            in_heading=parent.in_heading or name in _HEADING_TAGS,
            in_link=parent.in_link or name == "a" and "href" in attributes.lower(),
        )
        element.furniture = element if element.mark >= _FURNITURE else parent.furniture
        element.suspect = element if element.mark == _SUSPECT else parent.suspect
        if (
            name in ("h1", "h2")
            and element.furniture
            and element.furniture.mark == _ARTICLE_HEADER
        ):
            element.container = element.furniture.container
            element.furniture = element.container.furniture
        self._open.append(element)
        self._open_names[name] += 1
        if name in _BLOCK_TAGS:
            self._open_blocks.append(name)

    def end(self, name: str) -> None:
        """Close the innermost open element with this name, along with any unclosed descendants."""
        if name in _BLOCK_TAGS:
            self.flush()
        while self._open_names[name]:
            element = self._open.pop()
            if element.name in _BLOCK_TAGS:
                self.flush()
                self._open_blocks.pop()
            element.end = len(self.blocks)
            self._open_names[element.name] -= 1
            if element.name == name:
                break

    def flush(self) -> None:
        """End the current block, dropping inline boilerplate if the block also contains other text."""
        pieces, self._pieces = self._pieces, []
        content_pieces = [
            piece
            for piece in pieces
            if not piece[1].furniture or piece[1].furniture.name in _BLOCK_TAGS
        ]
        pieces = (
            content_pieces
            if any(text.strip() for text, _ in content_pieces)
            else pieces
        )
        if words := "".join(text for text, _ in pieces).split():
            num_link_words = sum(
                len(text.split()) for text, element in pieces if element.in_link
            )
            first_element = next(element for text, element in pieces if text.strip())
            self.blocks.append(
                TextBlock(
                    " ".join(words),
                    len(words),
                    min(num_link_words / len(words), 1.0),
                    first_element,
                )
            )


def _decode_references(raw: str) -> str:
    try:
        return unescape(raw)
    except ValueError:
        return unescape(re.sub(r"&#\d{20,};?", "\ufffd", raw))


def _classify_element(name: str, attributes: str, in_article: bool) -> int:
    """Classify an element by its tag and attributes.

    A boilerplate word combined with unknown words, as in ``has-sidebar`` or ``side-effects``, is only ``_SUSPECT``.
    """
    if name in ("html", "body"):
        return _UNMARKED
    categories = [
        (
            _FURNITURE
            if name in _BOILERPLATE_TAGS
            else _SUSPECT if name == "form" else _UNMARKED
        )
    ]
    word_sets = [{"header"}] if name == "header" else []
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        if (
            key == "hidden"
            or key == "style"
            and "display:none" in value.lower().replace(" ", "")
        ):
            return _FURNITURE
        if key in ("class", "id", "role") and name in _BLOCK_TAGS:
            word_sets += [
                set(map(str.lower, _NAME_TOKEN_PATTERN.findall(identifier)))
                for identifier in value.split()
            ]
    for words in word_sets:
        if (
            "header" in words
            and words <= _KNOWN_NAME_WORDS
            and (in_article or words & _ARTICLE_WORDS)
        ):
            categories.append(_ARTICLE_HEADER)
        elif words & _BOILERPLATE_WORDS:
            categories.append(_FURNITURE if words <= _KNOWN_NAME_WORDS else _SUSPECT)
    return max(categories)


def split_blocks(html: str) -> list[TextBlock]:
    """Split a page's visible text into blocks. A block ends at a block-level tag or two consecutive ``<br>`` tags."""
    parser, pos = _BlockParser(), 0
    while tag := _TAG_PATTERN.search(html, pos):
        parser.text(html[pos : tag.start()])
        pos, name = tag.end(), (tag[2] or "").lower()
        if tag[1]:
            parser.end(name)
        elif name in _NON_CONTENT_END_PATTERNS:
            pos = (
                pos
                if tag[3].endswith("/")
                else _NON_CONTENT_END_PATTERNS[name].search(html, pos).end()
            )
        elif name:
            parser.start(name, tag[3])
    parser.text(html[pos:])
    parser.flush()
    return parser.blocks


def compute_block_features(blocks: list[TextBlock]) -> list[tuple[float, ...]]:
    """Compute the ``FEATURES`` of each block of one page.

    Share features measure *prose*: non-link words outside boilerplate. A block's container is the innermost one
    that also contains other blocks, and ``container_share`` is relative to the container with the most prose.
    ``article_share`` and ``title_container_share`` are the fractions of the page's prose in article elements and
    in the title's container. Words in a suspect element count as prose; its share, link density and heading
    features let the decision tree determine whether it is boilerplate.
    """
    boilerplate_flags = _flag_boilerplate(blocks)
    prose = [
        0 if flagged else block.words * (1 - block.link_density)
        for block, flagged in zip(blocks, boilerplate_flags, strict=True)
    ]
    cumulative_prose = [0, *accumulate(prose)]
    total_prose = max(cumulative_prose[-1], 1)
    article_prose = sum(
        words
        for block, words in zip(blocks, prose, strict=True)
        if block.element.in_article
    )

    containers = [_container_span(block.element, len(blocks)) for block in blocks]
    prose_by_container = Counter()
    for container, words in zip(containers, prose, strict=True):
        prose_by_container[container] += words
    max_container_prose = max([1, *prose_by_container.values()])

    def sum_prose(span: range) -> float:
        return cumulative_prose[span.stop] - cumulative_prose[span.start]

    title_containers = (
        containers[i]
        for i, block in enumerate(blocks)
        if block.element.in_title and not boilerplate_flags[i]
    )
    # The site name may also be marked up as a title, but its container then has little prose or spans the whole page.
    candidate_spans = [
        span
        for span in title_containers
        if sum_prose(span) > 10 or sum_prose(span) > total_prose / 2
    ]
    title_span = max(
        candidate_spans,
        key=lambda span: (len(span) < len(blocks), sum_prose(span)),
        default=range(0),
    )

    cumulative_words = [
        0,
        *accumulate(
            0 if flagged else block.words
            for block, flagged in zip(blocks, boilerplate_flags, strict=True)
        ),
    ]

    def compute_suspect_features(suspect: _Element | None) -> tuple[float, ...]:
        if not suspect:
            return False, 0.0, 0.0, False
        span = suspect.span(len(blocks))
        link_density = 1 - sum_prose(span) / max(
            cumulative_words[span.stop] - cumulative_words[span.start], 1
        )
        return (
            True,
            sum_prose(span) / total_prose,
            link_density,
            blocks[span.start].element.in_heading,
        )

    padded_features = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    return [
        (
            *padded_features[i + 1],
            *padded_features[i],
            *padded_features[i + 2],
            block.element.in_title,
            block.element.in_heading,
            boilerplate_flags[i],
            *compute_suspect_features(block.element.suspect),
            block.element.in_article,
            article_prose / total_prose,
            prose_by_container[containers[i]] / max_container_prose,
            i in title_span,
            sum_prose(title_span) / total_prose,
        )
        for i, block in enumerate(blocks)
    ]


def _flag_boilerplate(blocks: list[TextBlock]) -> list[bool]:
    """Flag the blocks that are inside boilerplate elements.

    An element other than ``<header>`` that contains a title and most of the page's words is treated as a page
    wrapper rather than boilerplate.
    """
    cumulative_words = [0, *accumulate(block.words for block in blocks)]
    cumulative_titles = [0, *accumulate(block.element.in_title for block in blocks)]

    def is_boilerplate(element: _Element) -> bool:
        span = element.span(len(blocks))
        has_most_words = (
            2 * (cumulative_words[span.stop] - cumulative_words[span.start])
            > cumulative_words[-1]
        )
        has_title = cumulative_titles[span.stop] > cumulative_titles[span.start]
        return element.name == "header" or not (has_title and has_most_words)

    return [
        bool(block.element.furniture) and is_boilerplate(block.element.furniture)
        for block in blocks
    ]


def _container_span(element: _Element, num_blocks: int) -> range:
    while element.container and (
        element.name not in _CONTAINER_TAGS or len(element.span(num_blocks)) < 2
    ):
        element = element.container
    return element.span(num_blocks)
