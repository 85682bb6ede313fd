"""Test main-text extraction on synthetic pages and on held-out pages stripped of semantic markup."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm.main_text import (
    ExtractionModel,
    find_max_score_span,
    extract_main_text,
    train_extractor,
)
from rollcall.llm.queries import page_texts, read_table
from tests.llm.corpora import (
    LONG_TEXT,
    generate_text,
    sorted_rows,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, html string, url string"
ONE = generate_text(1)
TWO = generate_text(2)
NOISE = generate_text(3, 40)
MENU_HTML = "<ul>" + "<li><a href='/'>home page</a></li>" * 6 + "</ul>"
ARTICLE_TEXT = f"Title\n{ONE}\n{TWO}"

CASES = {
    "semantic furniture": (
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article><h1>Title</h1><p>{ONE}"
        f"<aside>{MENU_HTML}{NOISE}</aside><p>{TWO}</p><form>{NOISE}</form></article>"
        f"<section id=comments><article><p>{NOISE * 9}</article></section></main><footer>{NOISE}</footer>",
        ARTICLE_TEXT,
    ),
    "class names": (
        f"<body class='has-sidebar'><div class=cookie-notice>{NOISE}</div><div class='post tag-social'><h1>Title</h1>"
        f"<p>{ONE}</p><div class='adSlot'><p>{NOISE}</div><p>{TWO}</p></div><div id=sidebar><p>{NOISE}</p></div>",
        ARTICLE_TEXT,
    ),
    "no hints": (
        f"<div>{MENU_HTML}</div><div><h1>Title</h1><p>{ONE}</p><p>{TWO}</p></div><div>{MENU_HTML} © us</div>",
        ARTICLE_TEXT,
    ),
    "unnamed notices and comments": (
        f"<div><p>{NOISE}</div><div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div></div>"
        f"<div>{f'<div><b>reader</b><p>{NOISE}</p></div>' * 12}</div>",
        ARTICLE_TEXT,
    ),
    "a table layout": (
        f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{ONE}<br><br>{TWO}<td>{MENU_HTML}</table><div>all rights are ours</div>",
        ARTICLE_TEXT,
    ),
    "a form around the page": (
        f"<form><nav>{MENU_HTML}</nav><div><h1>Title</h1><p>{ONE}<p>{TWO}</div></form>",
        ARTICLE_TEXT,
    ),
    "a wrapper named like furniture": (
        f"<header><h1>Site</h1></header><div class=content-sidebar-wrap><div><h1>Title</h1><p>{ONE}<p>{TWO}</div>"
        f"<div class=sidebar><p>{NOISE}</div></div>",
        ARTICLE_TEXT,
    ),
    "a teaser": (
        f"<div><h1>Title</h1><p>{ONE}<p>{TWO}</div><div>{MENU_HTML}<article>read on</article></div>",
        ARTICLE_TEXT,
    ),
    "an article's header": (
        f"<article><header><h1>Title</h1>by us</header><p>{ONE}<p>{TWO}</article>",
        ARTICLE_TEXT,
    ),
    "a long box in the middle": (
        f"<main><h1>Title</h1><nav>{MENU_HTML * 200}</nav><p>{ONE}<p>{TWO}</main>",
        ARTICLE_TEXT,
    ),
    "blocks and inline markup": (
        "<article><h2 id=comments>A</h2>b<ul><li>c<li><a href='>'>d</a></ul><p>un<b>brok</b>en <i>\n\t word</i><br>e",
        "A\nb\nc\nd\nunbroken word\ne",
    ),
    "references": (
        f"<article>&lt;p&gt; &amp;amp; &#233;&#x1F331;&eacute; 1 < 2&nbsp;&#{'0' * 5000}65; &#{'9' * 5000};",
        "<p> &amp; é🌱é 1 < 2 A �",
    ),
    "hidden parts": (
        "<title>t</title><ARTICLE>a<SCRIPT>x='</p></article>'</SCRIPT >b<!-- <p>c --><style>p{}</style>"
        "<span hidden>d</span><span style='display: none'>e</span></ARTICLE><script>never closed",
        "ab",
    ),
    "plain text": ("just words", "just words"),
    "only furniture": (f"<nav>{MENU_HTML}</nav><footer>{NOISE}</footer>", ""),
    "null": (None, ""),
    "empty": ("", ""),
    "deep and stray tags": (
        "<div>" * 20_000 + "</span>" * 20_000 + "<p>deep<a b='",
        "deep",
    ),
    "very long": (f"<article><p>{LONG_TEXT}<p>end", f"{LONG_TEXT}\nend"),
}


def extract_marked_text(page):
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                for block in blocks
            ),
        )
    )


@pytest.fixture(scope="module")
def model(spark, small):
    return train_extractor(read_table(spark, small, "pages"))


@pytest.fixture(
    scope="module", params=["trained elsewhere", "trained on the cases", "untrained"]
)
def extracted(request, spark, model):
    pages = with_conflicting_columns(
        table(
            spark,
            [(None, page, name) for name, (page, _) in CASES.items()] * 2,
            PAGE_SCHEMA,
        )
    )
    if request.param != "trained elsewhere":
        model = (
            ExtractionModel()
            if request.param == "untrained"
            else train_extractor(pages)
        )
    return extract_main_text(pages, model).collect()


@pytest.mark.parametrize("name", CASES)
def test_extracts_only_article_text(extracted, name):
    assert [row.text for row in extracted if row.url == name] == [CASES[name][1]] * 2


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_score_span_has_highest_sum(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[index] for index in find_max_score_span(scores)) == max(sums)


def test_max_score_span_returns_first_span_on_tie():
    assert find_max_score_span([-1, 2, -9, 2]) == range(1, 2)


def test_words_score_positive_and_tags_negative(model):
    assert all(
        (model.weight(context, kind) < 0) == kind.startswith("<")
        for context, kind in model.counts
    )


def strip_semantic_markup(page):
    return re.sub(r"(</?)(article|nav|footer|div)\b[^>]*", r"\1div", page)


def test_trained_model_extracts_unseen_pages_without_semantic_markup(
    spark, medium, model
):
    pages = pq.read_table(f"{medium}/pages.parquet")["html"].to_pylist()[60:]
    actual = sorted_rows(
        extract_main_text(
            table(spark, enumerate(map(strip_semantic_markup, pages)), PAGE_SCHEMA),
            model,
        )
    )
    assert [text for _, _, text in actual] == [*map(extract_marked_text, pages)]


def test_training_corrects_layout_misclassified_by_priors(spark):
    def build_page(seed):
        return f"<nav>{MENU_HTML}</nav><article><p>{generate_text(seed, 9)}</p><div><p>{ONE}</div></article><footer>{NOISE}</footer>"

    trained_model = train_extractor(
        table(spark, enumerate(map(build_page, range(100))), PAGE_SCHEMA)
    )
    unseen_pages = table(
        spark, [(0, strip_semantic_markup(build_page(500)))], PAGE_SCHEMA
    )
    assert (
        extract_main_text(unseen_pages, trained_model).first().text
        == f"{generate_text(500, 9)}\n{ONE}"
    )
    assert extract_main_text(unseen_pages, ExtractionModel()).first().text == ONE


def test_empty_input_returns_no_rows(spark):
    pages = table(spark, [], PAGE_SCHEMA)
    assert extract_main_text(pages, train_extractor(pages)).isEmpty()


def test_page_texts_query_extracts_every_page(spark, medium):
    pages = pq.read_table(f"{medium}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_marked_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert sorted_rows(page_texts(spark, medium)) == sorted(expected)
