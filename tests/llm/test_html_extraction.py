"""Test HTML parsing, exact tree CRF inference and main text extraction on synthetic pages."""

import random
from itertools import product

import numpy as np
import pytest

from riskloom.llm.html_extraction import (
    fit_extractor,
    main_text,
    extract_article_text,
    sample_article_pages,
)
from riskloom.llm.page_tree import parse_page
from riskloom.llm.text import deterministic_uniform
from riskloom.llm.tree_crf import Forest, TreeModel
from riskloom.operators.frames import create_local_frame
from tests.llm.corpora import prose


def extract_text_nodes(html):
    return [node.text for node in parse_page(html) if node.text]


def page(seed):
    """Generate a labelled article page with a menu, ad, comments and footer, using divs or semantic HTML5 tags."""
    rng = random.Random(seed)

    def make_sentence(max_words):
        return " ".join(prose(rng.random(), rng.randint(1, max_words)).split())

    def wrap(tag, css_class, content):
        return (
            f"<{tag}>{content}</{tag}>"
            if seed % 2
            else f'<div class="{css_class}">{content}</div>'
        )

    title, *paragraphs = lines = [make_sentence(8)] + [
        make_sentence(60) for _ in range(rng.randint(1, 8))
    ]
    links = "".join(f'<li><a href="/">{make_sentence(2)}</a>' for _ in range(5))
    article = f"<h1>{title}</h1>{wrap('aside', 'ad', make_sentence(30))}" + "".join(
        f"<p>{line}" for line in paragraphs
    )
    comments = "".join(
        f'<div class="comment"><b>{make_sentence(2)}</b><p>{make_sentence(90)}</p></div>'
        for _ in range(3)
    )
    parts = [
        wrap("nav", "menu", f"<ul>{links}</ul>"),
        wrap("article", "c1", article),
        comments,
        wrap("footer", "c2", "©"),
    ]
    return {"html": f"<html><body>{''.join(parts)}", "main_text": "\n".join(lines)}


def make_pages_df(spark, pages):
    return create_local_frame(
        spark, pages, "html string, main_text string, text string"
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        make_pages_df(
            spark, [*map(page, range(80)), page(0), {"html": None}, {"html": "<p>x"}]
        )
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;&lt;&#233;&nbsp;d </p>e<br>f",
            ["a bc &<é d", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p>1 < 2',
            ["1 < 2"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            '<div hidden><div>a</div>b</div><p style="display: none">c<p>d<button>e</button>',
            ["d"],
        ),
        ("</div><div><span hidden>a</div>b<![bad]><p", ["b"]),
    ],
)
def test_parser_extracts_visible_text_nodes(html, expected):
    assert extract_text_nodes(html) == expected


def test_marginals_and_gradient_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, 4, -1, 6])
    forest = Forest(
        parents,
        np.array([0, 1, 2, 2, 1, 2, 0, 1]),
        rng.integers(0, 3, 8),
        rng.normal(size=(8, 2)),
    )
    model = TreeModel(rng.normal(size=8))
    labellings = np.array(list(product([False, True], repeat=8)))

    def compute_sufficient_stats(labels):
        edges = (2 * forest.edge_kinds + labels[parents])[labels & (parents >= 0)]
        return np.concatenate(
            [labels @ forest.features, np.bincount(edges, minlength=6)]
        )

    stats = np.array([compute_sufficient_stats(labels) for labels in labellings])
    probs = np.exp(stats @ model.weights) / np.exp(stats @ model.weights).sum()
    np.testing.assert_allclose(model.marginals(forest)[0], probs @ labellings)
    np.testing.assert_allclose(
        model.gradient(forest, labellings[173]), stats[173] - probs @ stats, atol=1e-12
    )


def test_extracts_exact_main_text_from_unseen_pages(spark, model):
    extracted = (
        make_pages_df(spark, [*map(page, range(100, 200))])
        .select("main_text", main_text("html", model))
        .collect()
    )
    assert sum(expected == actual for expected, actual in extracted) >= 98


def test_only_pages_with_single_article_tag_are_auto_labelled(spark):
    pages = [
        page(1),
        page(2),
        {"html": "<article>a</article><article>b</article>"},
        {"html": None},
    ]
    labels = [
        text
        for (text,) in make_pages_df(spark, pages)
        .select(extract_article_text("html"))
        .collect()
    ]
    assert labels == [pages[0]["main_text"], None, None, None]


def test_sample_matches_deterministic_sample_of_all_auto_labelled_pages(spark):
    unlabelled = [{"html": f"<article></article><p>Page {n}"} for n in range(1000)]
    pages_df = make_pages_df(
        spark, [*map(page, range(1, 40, 2)), *unlabelled, {"html": None}]
    )
    labelled = (
        pages_df.select("html", "main_text")
        .dropna()
        .orderBy(deterministic_uniform("html"))
        .collect()
    )
    for limit in (5, 30):
        assert sample_article_pages(pages_df.select("html"), limit) == [
            row.asDict() for row in labelled[:limit]
        ]
    assert sample_article_pages(make_pages_df(spark, []), 5) == []


def test_training_on_long_and_short_pages_gives_same_predictions(spark):
    short_pages = [*map(page, range(10))]
    long_pages = [
        row | {"html": f"{row['html']}<!--{'x' * 100_000}-->"} for row in short_pages
    ]
    expected, actual = (
        main_text("html", fit_extractor(make_pages_df(spark, pages)))
        for pages in (short_pages, long_pages)
    )
    assert make_pages_df(spark, short_pages).filter(expected != actual).isEmpty()


def test_handles_empty_deeply_nested_and_long_pages_and_empty_dataframe(spark, model):
    paragraphs = [f"Paragraph {n} is here." for n in range(30_000)]
    nested_html = "<div>" * 3000 + page(1)["html"]
    pages = [
        None,
        "",
        "<html>",
        f"<nav>x</nav><article><p>{'<p>'.join(paragraphs)}</article>",
        nested_html,
        nested_html,
    ]
    extracted = (
        make_pages_df(spark, [{"html": html} for html in pages])
        .select(main_text("html", model))
        .collect()
    )
    assert [text for (text,) in extracted] == [
        "",
        "",
        "",
        "\n".join(paragraphs),
        *[page(1)["main_text"]] * 2,
    ]
    empty_df = make_pages_df(spark, [])
    untrained_text_col = main_text("html", fit_extractor(empty_df))
    assert empty_df.select(untrained_text_col).isEmpty()
    assert make_pages_df(spark, [page(1)]).select(untrained_text_col).first()[
        0
    ] == "\n".join(extract_text_nodes(page(1)["html"]))
