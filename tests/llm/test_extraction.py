"""Test main-text extraction on handwritten, synthetic and stored pages, and its CRF by brute force."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql.functions import lit

from tests.llm.made_up import (
    BLANK_TEXTS,
    create_corpus_df,
    sort_rows,
    preserves_colliding_columns,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import records, values
from touchline.llm.crf import LinearChainCRF, CRFLogLikelihood
from touchline.llm.extraction import weakly_label_pages, train_extractor, with_main_text
from touchline.llm.html_blocks import extract_blocks
from touchline.llm.jobs import extract_main_texts
from touchline.llm.page_examples import generate_synthetic_pages

ARTICLE_LINES = [
    "River tops its banks",
    "The river rose by two metres overnight & flooded the lower town, where shops stayed shut.",
    "Nobody was hurt.",
    "What comes next",
    "The council will meet on Monday to decide whether the old dam is to be raised or replaced.",
]
ARTICLE_TEMPLATE = f"""<h1>{ARTICLE_LINES[0]}</h1>
    <p>The river rose by <b>two</b>
       metres over<i>night</i> &amp; flooded the <a href="/map">lower town</a>,
       where shops&#32;stayed shut.
    <p>Nobody was<script>document.write("</p><p>x")</script> hurt.</p>{{inset}}
    <h2>{ARTICLE_LINES[3]}</h2><p>{ARTICLE_LINES[4]}</p>"""
PLAIN_ARTICLE_HTML = ARTICLE_TEMPLATE.format(inset="")
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{n}</a>" for n in ("Home", "World", "Sport"))
    + "</ul>"
)
COMMENT_HTML = (
    "<p>I have said for years that this would happen, and nobody ever listened.</p>"
)

PAGES = {
    "semantic": f"""<header><h1>The Daily</h1></header><nav>{MENU_HTML}</nav><main><article>{PLAIN_ARTICLE_HTML}
        </article><section id="comments"><h3>Comments</h3><article>{COMMENT_HTML * 9}</article></section>
        </main><aside>{COMMENT_HTML}</aside><footer>All rights reserved.</footer>""",
    "named": f"""<div class="cookieNotice">We use cookies to improve this site for you.</div>
        <div id="nav">{MENU_HTML}</div>
        <div class="layout has-sidebar"><div class="post">{PLAIN_ARTICLE_HTML}</div>
        <div class="sidebar">{COMMENT_HTML}</div></div>
        <div class="comments"><div class="content">{COMMENT_HTML}
        </div></div><div class="footer">Contact us at the office.</div>""",
    "furniture inside": "<article>"
    + ARTICLE_TEMPLATE.format(
        inset="<div class='ad'>Buy dry boots today, two for one.</div>"
    )
    + f"<form><p>Sign up for news.<input></form><div class='comment'>{COMMENT_HTML}</div></article>",
    "meaningless names": f"""<div class="q1">{MENU_HTML}</div><div class="zz">{PLAIN_ARTICLE_HTML}</div>
        <div class="k9">{MENU_HTML}</div><div class="u">&copy; 2024 The Daily</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{PLAIN_ARTICLE_HTML}<tr><td>&copy; 2024 The Daily</table>",
    "all in a form": f"<form><nav>{MENU_HTML}</nav><main>{PLAIN_ARTICLE_HTML}</main><footer>Imprint",
    "blog": f"""<div id="page" class="site"><a class="skip-link" href="#c">Skip to content</a>
        <header id="masthead" class="site-header"><p class="site-title"><a href="/">The Daily</a>
        </p></header><div id="content" class="site-content"><main id="main" class="site-main">
        <article id="post-7" class="post-7 post hentry category-social tag-search">
        <div class="entry-content clearfix">{PLAIN_ARTICLE_HTML}<div class="sharedaddy sd-sharing-enabled">
        <h3>Share this:</h3>{MENU_HTML}</div></div><footer class="entry-footer">Posted in news</footer>
        </article><div id="comments" class="comments-area"><h2 class="comments-title">2 notes</h2>
        <ol class="comment-list"><li class="comment even">{COMMENT_HTML}<li>{COMMENT_HTML}</ol></div></main>
        <div id="secondary" class="widget-area" role="complementary">{COMMENT_HTML}</div></div></div>""",
    "utility classes": f"""<nav class="navbar border-bottom">{MENU_HTML}</nav><div class="container">
        <div class="row g-5"><div class="col-md-8 pb-4 border-bottom">{PLAIN_ARTICLE_HTML}</div>
        <div class="col-md-4 sidebar">{COMMENT_HTML}</div></div></div><footer>Imprint</footer>""",
    "custom elements": f"""<app-root><site-header>The Daily</site-header><nav-bar>{MENU_HTML}</nav-bar>
        <app-story>{PLAIN_ARTICLE_HTML}</app-story><comment-list>{COMMENT_HTML * 2}</comment-list>
        <site-footer>Imprint and contact</site-footer></app-root>""",
    "bare": f"<title>x</title><style>p {{}}</style><!-- <p>old</p> --><![weird]>{PLAIN_ARTICLE_HTML}",
}

HEADLINE, FIRST, SECOND, SUBHEADING, LAST = (
    html.escape(line) for line in ARTICLE_LINES
)
OPENING = f"<p>{FIRST}</p><p>{SECOND}</p>"
CLOSING = f"<h2>{SUBHEADING}</h2><p>{LAST}</p>"

# Article bodies (after the headline) whose class names or ids falsely suggest boilerplate.
MISLEADING_MARKUP = {
    "styled wrapper": f'<div class="border-bottom">{OPENING}{CLOSING}</div>',
    "styled part": f'<div class="side-by-side">{OPENING}</div>{CLOSING}',
    "styled paragraph": f'<p class="margin-bottom">{FIRST}</p><p>{SECOND}</p>{CLOSING}',
    "state of the page": f'<div class="body has-ads">{OPENING}{CLOSING}</div>',
    "chapter": f'{OPENING}<section id="discussion"><h2>Discussion</h2><p>{LAST}</p></section>',
    "chapter by another name": f'{OPENING}<section id="discussion">{CLOSING}</section>',
    "untitled chapter": f'<section id="discussion">{OPENING}</section>{CLOSING}',
    "chapter of one paragraph": f'{OPENING}<section id="discussion"><p>{LAST}</p></section>',
    "chapter in parts": f"""{OPENING}<section id="discussion"><h2>Discussion</h2>
        <section>{CLOSING}</section><section>{CLOSING}</section></section>""",
    "anchors": f"""<h2 id="binary-search">Binary search</h2>{OPENING}
        <h2 id="related-work">Related work</h2><p>{LAST}</p>""",
    "anchor by another name": f'{OPENING}<h2 id="related-work">{SUBHEADING}</h2><p>{LAST}</p>',
    "inline anchor": f'{OPENING}<h2><span id="Social_life">Social life</span></h2><p>{LAST}</p>',
    "recipe": f'{OPENING}<section id="oat-cookies"><h2>Oat cookies</h2><p>{LAST}</p></section>',
    "highlighted code": f'{OPENING}<pre>x = 1 <span class="comment"># one</span></pre>{CLOSING}',
}

# Boilerplate inserted between two paragraphs of an article.
INLINE_BOILERPLATE = [
    '<span class="advert">Buy dry boots today, two for one.</span>',
    "<cookie-banner>We store small files on your device.</cookie-banner>",
    "<cookie-banner><p>We store small files on your device.</p><p>Accept</p></cookie-banner>",
    '<span class="ad"><span>Buy</span> boots.</span><ad-slot>Buy coats.</ad-slot>',
    '<a class="promo" href="/boots">Buy dry boots today</a>',
    '<p class="sponsored">This story is brought to you by a maker of boots.</p>',
    '<div class="google-ad">Buy dry boots today, two for one.</div>',
    '<div class="newsletter-cta"><p>Get our stories by mail every morning.</p></div>',
    f'<section id="comments"><h2>Comments</h2>{COMMENT_HTML * 3}</section>',
    f'<section id="discussion"><div class="comment"><b>Ann</b>{COMMENT_HTML}</div></section>',
    f'<div class="related-stories"><h3>Related stories</h3>{MENU_HTML}</div>',
    "<div hidden>Your session has run out.</div>",
]


@pytest.fixture(scope="module")
def model(spark) -> LinearChainCRF:
    return train_extractor(with_clashing_columns(generate_synthetic_pages(spark)))


def extract_main_lines(model: LinearChainCRF, page: str) -> list[str]:
    blocks = extract_blocks(page)
    labels = model.decode([block.features for block in blocks])
    return [block.text for block, label in zip(blocks, labels) if label]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_same_article_from_every_layout(model, layout):
    assert extract_main_lines(model, PAGES[layout]) == ARTICLE_LINES


@pytest.mark.parametrize(
    "frame", ["<article>{}</article>", '<div class="post">{}</div>']
)
@pytest.mark.parametrize("layout", MISLEADING_MARKUP)
def test_model_overrides_misleading_boilerplate_hints(model, layout, frame):
    article = frame.format(f"<h1>{HEADLINE}</h1>{MISLEADING_MARKUP[layout]}")
    blocks = extract_blocks(article)
    for page in (
        article,
        f"<nav>{MENU_HTML}</nav>{article}<footer>All rights reserved.</footer>",
    ):
        assert extract_main_lines(model, page) == [block.text for block in blocks]
    # Dropping every block with a boilerplate hint would lose article text.
    assert any(block.is_hinted() for block in blocks) or layout == "highlighted code"


@pytest.mark.parametrize("inset", INLINE_BOILERPLATE)
def test_removes_boilerplate_between_paragraphs(model, inset):
    assert (
        extract_main_lines(
            model, f"<article>{ARTICLE_TEMPLATE.format(inset=inset)}</article>"
        )
        == ARTICLE_LINES
    )


@pytest.mark.parametrize("inset", INLINE_BOILERPLATE[:4])
def test_removes_inline_boilerplate_without_splitting_paragraph(model, inset):
    article = PLAIN_ARTICLE_HTML.replace("Nobody was", f"Nobody {inset} was")
    assert extract_main_lines(model, f"<article>{article}</article>") == ARTICLE_LINES


def test_precision_and_recall_on_held_out_synthetic_pages(spark, model):
    n_correct = n_predicted = n_expected = 0
    for page, main_text in generate_synthetic_pages(spark, count=300, seed=1).collect():
        predicted = set(extract_main_lines(model, page))
        expected = set(main_text.split("\n"))
        n_correct += len(predicted & expected)
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
    assert min(n_correct / n_predicted, n_correct / n_expected) > 0.95


def test_handles_edge_case_pages(spark, model):
    cases = [
        (page, "")
        for page in [*BLANK_TEXTS, f"<nav>{MENU_HTML}</nav>", "<script>never closed"]
    ]
    cases += [(PAGES["semantic"], "\n".join(ARTICLE_LINES))] * 2
    cases.append(
        (
            "<article>" + f"<p>{ARTICLE_LINES[4]}" * 20_000,
            "\n".join(ARTICLE_LINES[4:] * 20_000),
        )
    )
    cases.append(
        (
            "<div>" * 20_000 + f"</span></p><article>{PLAIN_ARTICLE_HTML}",
            "\n".join(ARTICLE_LINES),
        )
    )
    pages_df = with_clashing_columns(
        create_corpus_df(spark, "pages", [(None, None, page) for page, _ in cases])
    )

    actual = records(with_main_text(pages_df.withColumn("text", lit(0)), model))
    assert sort_rows((row["html"], row["text"]) for row in actual) == sort_rows(cases)
    assert preserves_colliding_columns(actual)
    assert with_main_text(pages_df.limit(0), model).collect() == []


def test_weakly_labels_only_pages_with_unambiguous_markup(spark):
    simple_page = f"<nav>{MENU_HTML}</nav><article>{PLAIN_ARTICLE_HTML}</article>"
    pages_df = create_corpus_df(
        spark,
        "pages",
        [(1, None, page) for page in [simple_page, None, *PAGES.values()]],
    )
    labelled_df = weakly_label_pages(pages_df)
    assert values(labelled_df.dropna()) == [(simple_page, "\n".join(ARTICLE_LINES))]
    assert (
        extract_main_lines(train_extractor(labelled_df), simple_page) == ARTICLE_LINES
    )
    with pytest.raises(ValueError, match="no labelled"):
        train_extractor(labelled_df, max_page_blocks=len(ARTICLE_LINES))


def test_extracts_article_text_from_stored_pages(spark, data):
    def extract_article(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n".join(filter(None, lines))

    expected = [
        (*row, extract_article(page), len(extract_article(page)))
        for *row, page in read_stored_rows(data, "pages")
    ]
    assert values(extract_main_texts(spark, data)) == sorted(expected)


def test_long_heading_in_deeply_nested_hinted_elements_is_parsed_once():
    _, heading = extract_blocks(
        "<article><h1>T</h1><h2>" + "<i id=side>" * 9000 + "word " * 90_000
    )
    assert heading.text.count("word") == 90_000


MARKUP_FRAGMENTS = [
    " ",
    *'< > </ <! [ -- p div li td h1 a body svg title &# & ; = " x 9'.split(),
]
MARKUP_FRAGMENTS += [
    '<b class="ad">',
    "</b>",
    "<ad-slot>",
    "</ad-slot>",
    "<i id=side>",
    "<p>",
    "<h1>",
]


@hypothesis_settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_parser_handles_arbitrary_markup(fragments):
    assert all(block.text for block in extract_blocks("".join(fragments)))


def test_viterbi_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    feature_names = list("abcd")
    sequences = [
        [[f for f in feature_names if rng.random() < 0.5] for _ in range(n)]
        for n in (1, 2, 5, 8, 8)
    ]
    labels = [tuple(rng.integers(2, size=len(sequence))) for sequence in sequences]
    parameters = rng.normal(size=8)
    crf = LinearChainCRF(
        dict(zip(feature_names, parameters)), parameters[4:].reshape(2, 2).tolist()
    )

    expected = 0
    for sequence, true_path in zip(sequences, labels):
        scores = {
            path: sum(
                crf.weights[f] * label
                for item, label in zip(sequence, path)
                for f in item
            )
            + sum(crf.transitions[a][b] for a, b in pairwise(path))
            for path in product((0, 1), repeat=len(sequence))
        }
        assert tuple(crf.decode(sequence)) == max(scores, key=scores.get)
        expected += scores[true_path] - np.logaddexp.reduce(list(scores.values()))

    objective = CRFLogLikelihood(sequences, labels, feature_names).with_gradient
    numerical_gradient = [
        (objective(parameters + d)[0] - objective(parameters - d)[0]) / 2e-6
        for d in 1e-6 * np.eye(8)
    ]
    assert objective(parameters)[0] == pytest.approx(expected)
    assert_allclose(objective(parameters)[1], numerical_gradient, atol=1e-5)
