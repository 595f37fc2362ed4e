"""Generate synthetic labelled pages for training the block classifier when no labelled real pages exist.

Each page combines common site components in one of five markup styles: semantic HTML elements, descriptive
class names, neither, a mix of these, or misleading class names. The misleading style puts the same ambiguous
class on boilerplate, wrappers and article sections, forcing the tree to rely on word counts and link density.
The tree does not use the words themselves, so they are placeholders.
"""

from __future__ import annotations

from itertools import count
from random import Random

from pyspark.sql import DataFrame, SparkSession

from oddsloom.sources.tables import create_small_df

_MARKUP_STYLES = ("elements", "classes", "bare", "mixed", "misleading")
_AMBIGUOUS_CLASS_NAME = "has-sidebar"


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 1600, seed: int = 0
) -> DataFrame:
    """Return synthetic pages with their ``html``, expected ``main_text`` and markup ``style``."""
    rng = Random(seed)
    pages = (
        _PageGenerator(rng, _MARKUP_STYLES[i % len(_MARKUP_STYLES)]).row()
        for i in range(num_pages)
    )
    return create_small_df(
        spark, pages, "html string, main_text string, style string"
    ).coalesce(1)


class _PageGenerator:
    def __init__(self, rng: Random, style: str) -> None:
        self._random = rng
        self._style = style
        self._numbers = count()
        self._main_lines: list[str] = []
        self._paragraph = rng.choice(("p", "p", "p", "div"))

    def row(self) -> tuple[str, str, str]:
        site_name = self._random.choice(
            (f"<h1>{self._links(1)}</h1>", self._line(1, 4, "h1"), self._links(1))
        )
        header_parts = [
            self._part(
                "header",
                "masthead",
                site_name + self._maybe(0.5, self._line(2, 9)),
                0.7,
            ),
            self._part("nav", "menu", self._link_list(1, 2)),
            self._part(
                "div",
                "cookie-notice",
                f"<p>{self._words(8, 40)} {self._links(1)}</p>",
                0.5,
            ),
            self._part("div", "breadcrumbs", self._links(3), 0.4),
            self._part("div", "ad", self._words(2, 25), 0.6),
        ]
        teasers = (
            self._part("article", "teaser", self._links(3) + self._line(5, 30), 0.15)
            for _ in range(3)
        )
        sidebar = (
            self._line(1, 3, "h3")
            + self._link_list(3, 9)
            + self._maybe(0.5, self._line(8, 50))
        )
        sidebar += "".join(teasers)
        content = self._suspected(0.2, self._article()) + self._comments()
        columns = [content, self._part("aside", "sidebar", sidebar, 0.7)]
        self._random.shuffle(columns)
        footer_parts = [
            self._maybe(
                0.4,
                f"<form><label>{self._words(3, 20)}</label><input><button>Send</button></form>",
            ),
            self._part(
                "footer",
                "footer",
                self._maybe(0.6, f"<p>{self._links(4)}</p>") + self._line(3, 30),
            ),
        ]
        body = self._suspected(
            0.15,
            "".join(
                [*header_parts, self._suspected(0.15, "".join(columns)), *footer_parts]
            ),
        )
        return (
            f"<html><body>{body}</body></html>",
            "\n".join(self._main_lines),
            self._style,
        )

    def _article(self) -> str:
        title_tag = (
            self._random.choice(("h1", "h2")) if self._style == "misleading" else "h1"
        )
        title = self._main(title_tag, 1, 14) if self._random.random() < 0.9 else ""
        if self._style == "elements" and self._random.random() < 0.4:
            title = f"<header>{title}{self._line(2, 8)}</header>"
        fragments = [
            self._article_piece()
            for _ in range(self._random.choice((1, 2, 3, 5, 8, 14)))
        ]
        nesting_draw = self._random.random()
        if nesting_draw < 0.15:
            fragments = [
                f"<section>{''.join(fragments[i : i + 3])}</section>"
                for i in range(0, len(fragments), 3)
            ]
        elif nesting_draw < 0.3:
            fragments = ["<div>", *fragments, "</div>"]
        share_links = self._part("div", "share", self._links(3), 0.3) or self._maybe(
            0.2, f"<div>{self._links(3)}</div>"
        )
        if self._style == "misleading":
            return self._misleading_article(title, fragments, share_links)
        return self._part("article", "story", title + "".join(fragments) + share_links)

    def _misleading_article(
        self, title: str, fragments: list[str], share_links: str
    ) -> str:
        """Build an article that may have its title outside the article element and unmarked comments inside it."""
        for _ in range(self._random.randint(0, 2)):
            section = self._main("h2", 1, 8) if self._random.random() < 0.8 else ""
            section += "".join(
                self._main("p", 8, 70) for _ in range(self._random.randint(1, 3))
            )
            fragments.append(
                self._suspected(1, section)
                + self._part("div", "", self._words(2, 12), 0.3)
            )
        comments = "".join(
            f"<p>{self._links(1)}</p>{self._line(2, 60)}"
            for _ in range(self._random.randint(1, 4))
        )
        body = (
            self._suspected(0.3, "".join(fragments))
            + share_links
            + self._maybe(0.3, f"<div>{comments}</div>")
        )
        layouts = (
            "<article>{}{}</article>",
            "{}<article>{}</article>",
            "<div>{}{}</div>",
        )
        return self._random.choices(layouts, (2, 1, 1))[0].format(title, body)

    def _suspected(self, probability: float, html: str) -> str:
        is_wrapped = self._style == "misleading" and self._random.random() < probability
        return (
            f'<div class="{_AMBIGUOUS_CLASS_NAME}">{html}</div>' if is_wrapped else html
        )

    def _article_piece(self) -> str:
        type_draw = self._random.random()
        if type_draw < 0.1:
            return self._main("h2", 1, 8) + self._main("p", 15, 120)
        if type_draw < 0.17:
            return f"<ul>{''.join(self._main('li', 1, 15) for _ in range(3))}</ul>"
        if type_draw < 0.22:
            return self._main("blockquote", 5, 40)
        advert = (
            self._part("aside", "promo", self._words(2, 30), 0.1)
            if self._style in _MARKUP_STYLES[:2]
            else ""
        )
        return (
            self._main(
                self._paragraph,
                *self._random.choice(((1, 12), (10, 60), (30, 120), (60, 300))),
            )
            + advert
        )

    def _comments(self) -> str:
        has_byline, is_wrapped = (self._random.random() < 0.7 for _ in range(2))
        comments = []
        for _ in range(self._random.randint(1, 6)):
            comment = (
                has_byline * f"<p>{self._links(1)} {self._words(1, 4)}</p>"
                + self._line(2, 70)
            )
            comments.append(
                self._part("article", "comment", comment) if is_wrapped else comment
            )
        return self._part(
            "div",
            "comments",
            self._maybe(0.7, self._line(1, 3, "h3")) + "".join(comments),
            0.5,
        )

    def _part(
        self, tag: str, class_name: str, inner_html: str, probability: float = 1.0
    ) -> str:
        style = (
            self._random.choice(_MARKUP_STYLES[:3])
            if self._style == "mixed"
            else self._style
        )
        if style == "misleading":
            class_name = self._random.choice((class_name, _AMBIGUOUS_CLASS_NAME))
        if style == "elements" and tag != "div":
            return self._maybe(probability, f"<{tag}>{inner_html}</{tag}>")
        return self._maybe(
            probability,
            f'<div class="{"box" if style == "bare" else class_name}">{inner_html}</div>',
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate a block and record it as main text. Its first few words may be a link."""
        words = self._words(min_words, max_words).split()
        self._main_lines.append(" ".join(words))
        num_linked = min(len(words) // 2, self._random.choice((0, 0, 0, 2, 6)))
        return f'<{tag}><a href="/">{" ".join(words[:num_linked])}</a> {" ".join(words[num_linked:])}</{tag}>'

    def _line(self, min_words: int, max_words: int, tag: str = "p") -> str:
        return f"<{tag}>{self._words(min_words, max_words)}</{tag}>"

    def _link_list(self, min_words: int, max_words: int) -> str:
        items = (
            f'<li><a href="/">{self._words(min_words, max_words)}</a></li>'
            for _ in range(self._random.randint(3, 7))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _links(self, num_links: int) -> str:
        separator = self._random.choice((" ", " | "))
        return separator.join(
            f'<a href="/">{self._words(1, 2)}</a>' for _ in range(num_links)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._numbers)}"
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._random.random() < probability else ""
