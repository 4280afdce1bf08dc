"""Content extraction tests, using synthetic pages whose layouts differ from the training set."""

import html
import re
from itertools import product

import numpy as np
import pytest

from reelrank.llm import extraction
from reelrank.llm.kernels import page_features, page_layouts
from reelrank.llm.kernels.tree_field import NUM_STATES, Trees
from reelrank.llm.tables import read_corpus_table
from tests.llm.corpus import (
    add_conflicting_columns,
    keeps_clutter,
    generate_text,
    table,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 35)
OTHER = generate_text(3, 45, "bb")
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
BODY = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}</p>"
PAGES = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}
        <footer>Filed under news</footer></article><section id="comments">
        {f"<article><p>{OTHER}</p></article>" * 40}</section></main><aside>{OTHER}</aside>""",
    "classes": f"""<div class="page has-sidebar"><div id="cookieNotice"><p>{OTHER}</p></div>
        <div class="entry"><h1>Title</h1><p>{FIRST}</p><div class="ad-slot"><p>{OTHER}</p></div>
        <p>{SECOND}</p></div><div class="sidebar"><p>{OTHER}<p>{OTHER}<p>{OTHER}</div></div>""",
    "opaque": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">We use cookies.</div>
        <div class="x3"><div class="x4">{BODY}</div><div class="x5"><h3>Views</h3>
        {f"<div><b>Kim</b><p>{OTHER}</p></div>" * 5}</div></div><div>&copy; Example</div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Home</a><tr><td><ul>{LINKS}</ul>
        <td><h1>Title</h1>{FIRST}<br><br>{SECOND}<tr><td>&copy; Example</table>""",
    "in a form": f"""<form id="page"><div id="menu"><ul>{LINKS}</ul></div><div id="content">{BODY}
        <form><p>{OTHER}</p><input><button>Send</button></form></div></form>""",
    "bare": f"""<title>Tab</title><script>write("<p>no</p>")</script><nav>{LINKS}</nav>{BODY}
        <p hidden>{OTHER}</p><!-- <p>no</p> --><footer>{OTHER}</footer>""",
    "split": f"""<nav>{LINKS}</nav><article><h1>Title</h1><div><p>{FIRST}</div>
        <div class="promo">{OTHER}</div><div><p>{SECOND}</div></article><div>{OTHER}</div>""",
    "no menu": f"<article>{BODY}</article><div><p>{OTHER}<p>{OTHER}<p>{OTHER}<p>{OTHER}</div>",
}


@pytest.fixture(scope="module")
def model(spark):
    return extraction.train(extraction.generate_training_pages(spark))


def extract_texts(model, html_pages):
    return [
        text for text, _ in page_features.extract(list(html_pages), model.weights, 0.5)
    ]


def test_marginals_and_gradient_match_exhaustive_enumeration():
    parents = np.array([0, 0, 1, 1, 0, 5])
    rng = np.random.default_rng(0)
    trees = Trees(parents, np.array([0, 1, 2, 2, 1, 0]))
    features = rng.integers(0, 4, (6, 2))
    weights = rng.normal(size=(4 + NUM_STATES, NUM_STATES))

    def count_features(states):
        counts = np.zeros_like(weights)
        np.add.at(counts, (features, states[:, None]), 1)
        np.add.at(counts, (4 + states[parents[1:5]], states[1:5]), 1)
        return counts

    labelings = np.array(list(product(range(NUM_STATES), repeat=6)))
    labelings = labelings[(labelings[:, parents] <= labelings).all(axis=1)]
    potentials = np.exp(
        [np.sum(count_features(states) * weights) for states in labelings]
    )
    marginals, expected_counts = (
        np.average(values, 0, potentials)
        for values in (np.eye(NUM_STATES)[labelings], [*map(count_features, labelings)])
    )
    assert trees.marginals(features, weights)[0] == pytest.approx(marginals)
    gradient = trees.gradient(features, labelings[50], weights)
    assert gradient == pytest.approx(count_features(labelings[50]) - expected_counts)


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert extract_texts(model, [PAGES[layout]]) == [f"Title {FIRST} {SECOND}"]


def test_held_out_accuracy(model):
    html_pages, article_texts = zip(
        *page_layouts.compose([f"held out {n}" for n in range(300)])
    )
    actual, expected = (
        set(" ".join(texts).split())
        for texts in (extract_texts(model, html_pages), article_texts)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_extracts_exact_article_text_from_sample_pages(spark, model, medium_dir):
    for page in model.extract(read_corpus_table(spark, medium_dir, "pages")).collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert (
            page.text.split() == html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_handles_edge_case_pages(spark, model):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav><ul>{LINKS}</ul></nav>": "",
        f"<div class=ad>{SECOND}</div><article></article><footer>{OTHER}</footer>": "",
        FIRST: FIRST,
        "<article><p>a&amp;b &#x1F600;\n\t<i>it</i>alic <a>link</a>": "a&b 😀 italic link",
        "<article><p>1 < 2<![x]><p>cut <a href='": "1 < 2 cut",
        f"<article><p>a &#{'9' * 5000}; b": "a \N{REPLACEMENT CHARACTER} b",
        "<div>" * 3000 + FIRST: FIRST,
        f"<article>{f'<p>{SECOND}' * 5000}": " ".join([SECOND] * 5000),
    }
    pages = table(
        spark,
        [(None, page_html) for page_html in [*expected_by_html] * 2],
        "page_id bigint, html string",
    )
    actual = model.extract(add_conflicting_columns(pages, "text")).collect()
    assert [page.text for page in actual] == [*expected_by_html.values()] * 2
    assert all(map(keeps_clutter, actual)) and model.extract(pages.limit(0)).isEmpty()
