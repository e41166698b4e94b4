"""Tests for main-text extraction on synthetic and sample HTML pages."""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from hourloom.llm.queries import read_corpus_table
from hourloom.llm.web.dom import Node, parse_pages
from hourloom.llm.web.extraction import decode, fit_extractor
from hourloom.llm.web.features import Trees, extract_node_features
from hourloom.llm.web.layouts import generate_synthetic_pages
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import make_df, collect_tuples

MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in "Home News Sport About".split()
)
# {t} is the headline, {a} to {c} are the article's paragraphs, and {x} to {z} are boilerplate.
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><main><article>"
    "<header><h1>{t}</h1></header><p>{a}<aside>{x}</aside><p>{b}<p>{c}</article>"
    '<section id="comments"><h2>Comments</h2><article><p>{y}</article></section></main>'
    "<footer><p>{z}</footer>",
    "named": '<div id="cookieNotice">{x}<button>OK</button></div>'
    f'<ul class="top-menu">{MENU}</ul><div class="wrap"><div class="entry-content">'
    '<h1>{t}</h1><p>{a}</p><div class="ad-slot">{z}</div><p>{b}</p><p>{c}</p></div>'
    '<div class="sidebar"><p>{y}</div></div><form><label>Mail</label><input><p>{z}</form>',
    "anonymous": f'<div class="k1"><ul>{MENU}</ul></div><div class="k2"><div class="k3">'
    '<h1>{t}</h1><p>{a}</p><p>{b}</p><p>{c}</p></div><div class="k4"><h3>More</h3>'
    '<a href="/">{z}</a></div></div><div class="k5">&copy; Site</div>',
    "table": f"<table><tr><td><ul>{MENU}</ul><td><h1>{{t}}</h1>{{a}}<br><br>{{b}}<br>{{c}}"
    '<tr><td colspan="2" class="footer">{z}</table>',
    "lists": f"<nav>{MENU}</nav><article><h1>{{t}}</h1><ul><li>{{a}}<li>{{b}}</ul>"
    '<blockquote>{c}</blockquote><div class="comments"><p>{y}</p><p>{x}</p></div></article>',
    "bare": "<h1>{t}</h1><p>{a}<p>{b}<p>{c}",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def extract_main_texts(spark, extractor, pages: list) -> list[str]:
    df = with_clashing_columns(make_df(spark, "n long, html string", enumerate(pages)))
    return [
        text for _, text in collect_tuples(df.select("n", extractor.main_text("html")))
    ]


@pytest.mark.parametrize(
    "page, runs",
    [
        ("<p> a \n b&nbsp;&amp;&#x41;&eacute;<b>c</b> <i>d</i>", ["a b &Aéc d"]),
        (
            '<script>s="</p>"</script><STYLE>p{}</STYLE><title>t</title><!-- <p>c -->a',
            ["a"],
        ),
        ("<p><b>a<br><p>b</b>c</p>d<div>e</div>f", ["a", "bc", "d", "e", "f"]),
        ("<p>a<div>b</div>c</p>d</span>e", ["a", "b", "c", "de"]),
        ('<a title="x > y">1 < 2</a><![if x]><?php ?>', ["1 < 2"]),
        (
            '<div hidden><p>a</div><p style="display: none">b<p>c<svg/>d<svg>e</svg>',
            ["cd"],
        ),
        ("<select><option>a<option>b</select>c<p>d<script>never closed", ["c", "d"]),
        (f"</div></p>a&#{'9' * 5000};<p", ["a\ufffd"]),
    ],
)
def test_parser_extracts_text_runs(page, runs):
    assert [node.text for node in parse_pages([page]) if node.text] == runs


def test_malformed_html_parses_to_tree_in_document_order():
    rng = Random(0)
    tags = "p a b li td tr div br svg button select script h1".split()
    templates = [
        "<{}>",
        "</{}>",
        "<{}/>",
        "<{} hidden>",
        '<{} class="ad',
        "{}",
        "<!--",
        "-->",
        "&#",
    ]
    pages = [
        "".join(rng.choice(templates).format(rng.choice(tags)) for _ in range(30))
        for _ in range(3000)
    ]
    trees = Trees(nodes := parse_pages(pages))
    assert np.isfinite(extract_node_features(nodes, trees)).all()
    subtree_sizes = trees.ends - trees.own
    assert (subtree_sizes == trees.children(subtree_sizes) + 1).all()


def test_features_are_independent_of_other_pages_in_batch():
    pages = [*LAYOUTS.values(), ""]
    per_page_features = [
        extract_node_features(nodes := parse_pages([page]), Trees(nodes))
        for page in pages
    ]
    np.testing.assert_array_equal(
        extract_node_features(nodes := parse_pages(pages), Trees(nodes)),
        np.vstack(per_page_features),
    )


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_optimal_consistent_labels(seed):
    rng = Random(seed)
    parents = [-1, *(rng.randrange(index) for index in range(1, 9))]
    nodes = [
        Node(parent, "div" * (index in parents), 0)
        for index, parent in enumerate(parents)
    ]
    log_odds = np.array([rng.gauss(0.3, 1) for _ in nodes])

    def is_consistent(labels: tuple) -> bool:
        content_parents = {
            parent for parent, is_content in zip(parents, labels) if is_content
        }
        return all(
            labels[parent] == (parent in content_parents) for parent in parents[1:]
        )

    best_labels = max(
        filter(is_consistent, product([False, True], repeat=9)), key=log_odds.dot
    )
    assert decode(nodes, log_odds) == list(best_labels)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_unseen_layouts(spark, extractor, layout):
    rng, pages, articles = Random(0), [], []
    for _ in range(100):
        word_limits = {"t": 9, "a": 90, "b": 90, "c": 90, "x": 40, "y": 150, "z": 15}
        fields = {
            name: generate_text(rng.randint(3, max_words), rng.random()).replace(
                "\n", " "
            )
            for name, max_words in word_limits.items()
        }
        pages.append(LAYOUTS[layout].format(**fields))
        articles.append("{t}\n{a}\n{b}\n{c}".format(**fields))
    assert (
        sum(map(str.__eq__, extract_main_texts(spark, extractor, pages), articles))
        >= 95
    )


def test_handles_empty_duplicate_deeply_nested_and_long_pages(spark, extractor):
    line = generate_text(40, 1).replace("\n", " ")
    short_page = f"<nav>{MENU}</nav><article><h1>Title</h1><p>{line}</article>"
    long_page = f"<article><h1>Title</h1>{f'<p>{line}' * 20_000}</article>"
    pages = [
        None,
        "",
        "<p",
        f"<nav>{MENU}</nav>",
        short_page,
        short_page,
        "<div>" * 20_000 + short_page,
        long_page,
    ]
    expected = [""] * 4 + [f"Title\n{line}"] * 3 + ["Title" + f"\n{line}" * 20_000]
    assert extract_main_texts(spark, extractor, pages) == expected


def test_empty_input(spark, extractor):
    untrained_extractor = fit_extractor(make_df(spark, "html string, text string", []))
    assert extract_main_texts(spark, untrained_extractor, ["<p>Text."]) == [""]
    assert extract_main_texts(spark, extractor, []) == []


def test_extracts_article_element_blocks_from_sample_pages(
    spark, extractor, sample_dir
):
    pages = [
        page
        for (page,) in collect_tuples(
            read_corpus_table(spark, sample_dir, "pages"), "html"
        )
    ]
    articles = [
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages
    ]
    blocks = [
        [html.unescape(block).split() for block in re.split("<.*?>", a)]
        for a in articles
    ]
    expected = [
        "\n".join(" ".join(words) for words in page if words) for page in blocks
    ]
    assert extract_main_texts(spark, extractor, pages) == expected
