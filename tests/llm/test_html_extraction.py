from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsloom.llm import jobs
from oddsloom.llm.decision_tree import classify, fit_tree
from oddsloom.llm.html_blocks import FEATURES, compute_block_features, split_blocks
from oddsloom.llm.html_examples import generate_synthetic_pages
from oddsloom.llm.html_extraction import extract_main_text, fit_block_tree, label_blocks
from oddsloom.sources.tables import create_small_df
from tests.llm import plain
from tests.support import assert_rows

_PAGES_SCHEMA = "page_id bigint, url string, html string"
_FIRST_PARAGRAPH = "The river rose overnight and the ferry stayed at its landing, so the town walked round by the old bridge."
_SECOND_PARAGRAPH = "By noon the water had fallen again, and the crew spent the afternoon clearing branches from the ramp."
_ARTICLE_HTML = f"<h1>Ferry &amp; flood</h1><p>{_FIRST_PARAGRAPH}</p><h2>Later</h2><p>{_SECOND_PARAGRAPH}<p>All <b>was</b>\n well."
_ARTICLE_TEXT = (
    f"Ferry & flood\n{_FIRST_PARAGRAPH}\nLater\n{_SECOND_PARAGRAPH}\nAll was well."
)
_NAV_LINKS_HTML = '<ul><li><a href="/a">Home</a><li><a href="/b">World news</a><li><a href="/c">Sport</a></ul>'
_HTML_FUZZ_TOKENS = '< > </ <p> </p> <div> </div> <a href=x> </a> <nav> <li> <td> <article> <header> <h1> </html> = " x &'
_READER_COMMENT = "I have taken that ferry every day for twenty years and have never once seen the water so high before."


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(label_blocks(generate_synthetic_pages(spark)))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<P>a<B>b</B> c<br>d<br> <br>e", ["ab c d", "e"]),
        ('<script>x="</p><p>no"</script ><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        (
            '<p title="a>b">1 < 2 &lt;i&gt; &#233;&#x1F600;&nbsp;&amp;amp;',
            ["1 < 2 <i> é😀 &amp;"],
        ),
        (
            "<title>no</title><svg/><td>a<td>b<tr><li>c</ul></div>d<!-- open",
            ["a", "b", "c", "d"],
        ),
        ("a <span hidden>no</span> b<script>never closed", ["a b"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(6),
)
def test_splits_html_into_text_blocks(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(_HTML_FUZZ_TOKENS.split())))
def test_malformed_html_yields_one_feature_row_per_block(tokens):
    blocks = split_blocks(" ".join(tokens))
    assert [len(row) for row in compute_block_features(blocks)] == [
        len(FEATURES)
    ] * len(blocks)


def test_decision_tree_learns_known_rule():
    features = np.random.default_rng(0).integers(0, 10, (4000, 3)).astype(float)
    labels = (features[:, 0] > 6) | ((features[:, 1] <= 2) & (features[:, 2] > 4))
    assert (
        classify(fit_tree(features[:2000], labels[:2000], 4, 1), features[2000:])
        == labels[2000:]
    ).all()


def test_accuracy_on_unseen_pages(spark, tree):
    pages_df = generate_synthetic_pages(spark, 300, seed=1).selectExpr(
        "0 AS page_id", "style || ':' || main_text AS url", "html"
    )
    word_counts = Counter()
    for row in extract_main_text(pages_df, tree).collect():
        style, _, expected = row.url.partition(":")
        actual = set(row.text.split())
        expected = set(expected.split())
        word_counts.update(
            {
                (style, "both"): len(actual & expected),
                (style, "either"): len(actual | expected),
            }
        )
    for style, min_jaccard in {
        "elements": 0.995,
        "classes": 0.98,
        "bare": 0.92,
        "mixed": 0.95,
        "misleading": 0.92,
    }.items():
        assert word_counts[style, "both"] / word_counts[style, "either"] >= min_jaccard


def test_extracts_handwritten_and_edge_case_pages(spark, tree):
    # Synthetic pages with layouts that are not in the training data.
    semantic_page = f"""<body class="with-sidebar"><header><h1>Gazette</h1></header><div id="cookieBar">{_READER_COMMENT}</div>
        <nav>{_NAV_LINKS_HTML}</nav><main><article>{_ARTICLE_HTML}<div class="ad-slot">Buy boots now</div></article>
        <section id="comments"><article><p>{_READER_COMMENT}</article></section></main><aside><p>{_READER_COMMENT}</aside>
        <form><p>Sign up for our letter</form><footer>{_READER_COMMENT}"""
    table_page = f"""<form><table><tr><td>{_NAV_LINKS_HTML}<td>{_ARTICLE_HTML}<td>{_NAV_LINKS_HTML}</table><div>Made in 1999</div></form>"""
    long_page = "<div>" * 5000 + "<article>" + f"<p>{_FIRST_PARAGRAPH}" * 20_000
    pages = [
        (1, "u", semantic_page),
        (1, "u", semantic_page),
        (None, None, table_page),
        (2, "u", None),
        (3, "u", ""),
        (4, "u", long_page),
    ]
    pages += [(5, "u", f"<nav>{_NAV_LINKS_HTML}</nav>")]
    expected_texts = [_ARTICLE_TEXT] * 3 + [
        "",
        "",
        "\n".join([_FIRST_PARAGRAPH] * 20_000),
        "",
    ]
    result_df = extract_main_text(
        create_small_df(spark, pages, _PAGES_SCHEMA).selectExpr(
            "*", "1 AS text", "2 AS n_chars"
        ),
        tree,
    )
    expected = [
        (*page[:2], text, len(text))
        for page, text in zip(pages, expected_texts, strict=True)
    ]
    assert_rows(result_df.drop("n_blocks", "n_kept"), expected)


def _make_misleading_pages() -> list[tuple[str, str]]:
    """Return synthetic (HTML, article text) pairs whose markup is misleading or uninformative."""
    paragraphs = f"<p>{_FIRST_PARAGRAPH} {_SECOND_PARAGRAPH}</p>" * 3
    article_text = "Flood" + f"\n{_FIRST_PARAGRAPH} {_SECOND_PARAGRAPH}" * 3
    user_comments = f'<p><a href="/u">ferryfan</a></p><p>{_READER_COMMENT}</p>' * 2
    bodies = [
        f'<article class="post tag-social-media"><h2>Flood</h2>{paragraphs}</article>',
        f"<form><nav>{_NAV_LINKS_HTML}</nav><div><h2>Flood</h2>{paragraphs}</div></form>",
        f'<h1>Flood</h1><div class="content has-sidebar"><article>{paragraphs}</article></div>',
        f'<article><h1>Flood</h1><div class="article-body no-ads">{paragraphs}</div></article>',
        f'<article><div class="entry-header"><h1>Flood</h1><p>3 May</p></div>{paragraphs}</article>',
        f'<div><div class="post-header"><div><h1>Flood</h1></div></div>{paragraphs}</div>',
        f'<article><h1>Flood</h1>{paragraphs}<div id="disqus_thread"><p>{_READER_COMMENT}</p></div></article>',
        f'<article><h1>Flood</h1>{paragraphs}<div id="voices">{user_comments}</div></article>',
        f'<article><h1>Flood</h1>{paragraphs}<div class="social-icons">{_NAV_LINKS_HTML}</div></article>',
        f'<div class="cookie-law-info">We use cookies.</div><article><h1>Flood</h1>{paragraphs}</article>',
    ]
    section = f'<section id="side-effects"><h2>Harm</h2><p>{_SECOND_PARAGRAPH} {_FIRST_PARAGRAPH}</p></section>'
    pages = [(body, article_text) for body in bodies]
    pages.append(
        (
            f"<article><h1>Flood</h1>{paragraphs}{section}</article>",
            f"{article_text}\nHarm\n{_SECOND_PARAGRAPH} {_FIRST_PARAGRAPH}",
        )
    )
    return [
        (f"<nav>{_NAV_LINKS_HTML}</nav>{body}<footer>Made in 1999</footer>", text)
        for body, text in pages
    ]


def test_keeps_article_and_drops_comments_despite_misleading_markup(spark, tree):
    pages = _make_misleading_pages()
    result_df = extract_main_text(
        create_small_df(
            spark, [(i, "u", page) for i, (page, _) in enumerate(pages)], _PAGES_SCHEMA
        ),
        tree,
    )
    assert_rows(
        result_df.select("page_id", "text"),
        [(i, text) for i, (_, text) in enumerate(pages)],
    )


def test_neighbouring_blocks_affect_classification(tree):
    features = np.array(
        [
            row
            for page, _ in _make_misleading_pages()
            for row in compute_block_features(split_blocks(page))
        ],
        float,
    )
    neighbour_columns = [
        i for i, name in enumerate(FEATURES) if name.endswith(("_before", "_after"))
    ]
    with_prose_neighbours = features.copy()
    with_prose_neighbours[:, neighbour_columns] = [60, 0, 60, 0]
    assert (classify(tree, with_prose_neighbours) != classify(tree, features)).any()


def test_handles_empty_inputs(spark):
    assert fit_block_tree(label_blocks(generate_synthetic_pages(spark, 0))) is False
    assert extract_main_text(create_small_df(spark, [], _PAGES_SCHEMA), True).isEmpty()


def test_job_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in plain.read_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.page_texts(spark, sample_dir).drop("n_blocks", "n_kept"), expected)
