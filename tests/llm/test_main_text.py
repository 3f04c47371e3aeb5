"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re

import pytest

from kinetrace.llm import queries
from kinetrace.llm.html_blocks import block_features, extract_text_blocks
from kinetrace.llm.labelled_pages import generate_labelled_pages
from kinetrace.llm.main_text import fit_block_tree, labelled_blocks
from kinetrace.session import create_local_dataframe
from tests.llm.corpus import LONG_TEXT, prose
from tests.support import get_executed_plan, read_pandas_table, collect_sorted_tuples

FIRST = prose(1, 70)
SECOND = prose(2, 45)
REMARK = prose(3, 60)
MENU_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "Contact us")
    )
    + "</ul>"
)


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def extract_texts(spark, tree, sources):
    rows = [(page_id, None, source, "extra") for page_id, source in enumerate(sources)]
    result = tree.extract(
        create_local_dataframe(
            spark, rows, "page_id bigint, url string, html string, text string"
        )
    )
    assert "Exchange" not in get_executed_plan(result)
    return [text for _, text in collect_sorted_tuples(result, "page_id", "text")]


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        ("<p>un<b>bro</B>ken<br>line\n\t two<p>next", ["unbroken line two", "next"]),
        (
            "a &amp;amp; &lt;b&gt; &#233;&#x41; &bogus; 1 < 2",
            ["a &amp; <b> éA &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<p title='a > b' data-x=\"<p>\" it's>text</p>", ["text"]),
        (
            "<div hidden><p>a</div><p style='display: none'>b<p>c<svg><text>d</text></svg>",
            ["c"],
        ),
        ("</div></p>a<div><div>b</div>c<!-- never closed", ["a", "b", "c"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["�A"]),
        (
            "<p>a <span hidden>b <span>c</span> <b>d</b></span>e <a href=x style='display:none'>f</a>",
            ["a e"],
        ),
        ("<p>a <img hidden>b <i hidden/>c <em hidden>never closed<p>d", ["a b c", "d"]),
    ],
    ids=range(9),
)
def test_blocks_contain_only_visible_text(source, texts):
    assert [block.text for block in extract_text_blocks(source)] == texts


def test_features_include_word_count_and_link_density_of_adjacent_blocks():
    features = block_features(
        extract_text_blocks(
            "<li><a href=x>a b</a><p>c d e <a href=y>f</a><h2><a name=z>g</a></h2>"
        )
    )
    assert features[:, :7].tolist() == [
        [2, 1, 0, 0, 4, 0.25, 0],
        [4, 0.25, 2, 1, 1, 0, 0],
        [1, 0, 4, 0.25, 0, 0, 1],
    ]


def test_extracts_article_from_semantic_class_based_and_table_layouts(spark, tree):
    article = f"<h1>A long walk</h1><p>{FIRST}</p><p>So it went.</p><p>{SECOND}</p>"
    semantic = (
        f"<body class='has-sidebar'><form><header><h1>The Daily</h1></header><nav>{MENU_HTML}</nav><p>{REMARK}</p>"
        f"<main><article>{article}<div class='ad-slot'>{REMARK}</div><section id=comments><article><p>{REMARK}"
        f"</article></section><form><label>Your name</label></form></article></main><aside>{REMARK}</aside>"
    )
    class_based = f"<div id=menu>{MENU_HTML}</div><div>{article}</div><div class=comment>{REMARK}</div><div id=footer>© Us</div>"
    table_based = f"<table><tr><td>{MENU_HTML}<td>{article}<tr><td>{MENU_HTML}<tr><td>© The Daily</table>"
    wrapped = f"{MENU_HTML}<div class=content-sidebar-wrap><main>{article}</main><div class=sidebar>{REMARK}</div></div>"
    expected = f"A long walk {FIRST} So it went. {SECOND}"
    assert (
        extract_texts(spark, tree, [semantic, class_based, table_based, wrapped])
        == [expected] * 4
    )


def test_block_classifier_is_accurate_on_unseen_pages(spark, tree):
    blocks = labelled_blocks(
        generate_labelled_pages(spark, 200, first_seed=10_000)
    ).toArrow()
    features = (
        blocks["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(blocks), -1)
    )
    assert (tree.predict(features) == blocks["label"].to_numpy()).mean() >= 0.98


def test_handles_edge_case_pages(spark, tree):
    deeply_nested = "<div>" * 20_000 + f"<article>{LONG_TEXT}"
    malformed = "<a " * 50_000
    sources = [
        None,
        "",
        "<html></html>",
        f"<nav>{MENU_HTML}</nav>",
        malformed,
        deeply_nested,
        deeply_nested,
    ]
    assert extract_texts(spark, tree, sources) == [
        "",
        "",
        "",
        "",
        "",
        LONG_TEXT,
        LONG_TEXT,
    ]
    assert extract_texts(spark, tree, []) == []


def test_main_text_query_returns_article_text(spark, data_dir):
    def extract_article(source):
        element = re.search("(?s)<article>.*</article>", source)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", element)).split())

    pages = read_pandas_table(data_dir, "pages").sort_values("page_id")
    expected = [
        (*row[:2], text, len(text))
        for row, text in zip(pages.values, pages.html.map(extract_article))
    ]
    assert (
        collect_sorted_tuples(
            queries.page_main_text(spark, data_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
