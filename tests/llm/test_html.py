"""Tests for HTML parsing and main text extraction. The inline pages are synthetic."""

import re
from html import unescape
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matledger.llm.crf import (
    LinearChainCRF,
    _iter_timestep_indices,
    _forward_backward,
    fit_crf,
)
from matledger.llm.frames import read_corpus
from matledger.llm.html_blocks import Page
from matledger.llm.html_extraction import (
    extract_main_text,
    label_by_landmarks,
    train_extractor,
)
from matledger.llm.html_hints import BOILERPLATE_HINTS
from tests.comparing import rows_of
from tests.llm.rows import table

PAGES_SCHEMA = "page_id long, url string, html string"
LABELLED_PAGES_SCHEMA = "html string, main_text string"
HTML_FRAGMENTS = (
    "< > </ <! <!-- --> <p> </p> <a <a> </a> <li> </div> <svg> <script> =\" ' x &# &amp <div> <td>"
    " <tr> <h1> <h2> <nav> <article> <section> </section> <span> </span> Comments Advertisement"
)


@pytest.fixture(scope="module")
def model(spark, usual_dir):
    return train_extractor(label_by_landmarks(read_corpus(spark, usual_dir, "pages")))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>one <b>b</b>old\n\t&amp;&nbsp;&#x41;<br>two<p>next",
            ["one bold & A two", "next"],
        ),
        (
            "<DIV>before<P>inner</P>after<hr>end</DIV>",
            ["before", "inner", "after", "end"],
        ),
        ('<script>a="</p><p>"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        ('<p title="a > b">1 < 2 <a href=x>link</a>.</p>', ["1 < 2 link."]),
        ("<title>T</title><p hidden>no<p>a<svg/><button>no</button>b</p>", ["ab"]),
        ('<div style="display: none"><p>no</p></div><ul><li>a<li>b</ul>', ["a", "b"]),
        ("</p></div>stray<![if x]> text &lt;p&gt; &amp;lt;<p", ["stray text <p> &lt;"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
        (
            "<p>a <span hidden>no <span>no</span> no</span><span class=ad>b</span> c",
            ["a b c"],
        ),
        (
            "<div> <span class=ad>Buy</span> text <span>goes</span> on",
            ["Buy", "text goes on"],
        ),
        ("<div><h2>Comments</h2>" * 20_000, ["Comments"] * 20_000),
    ],
    ids=range(12),
)
def test_splits_pages_into_leaf_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@settings(deadline=None, max_examples=300, database=None)
@given(parts=st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=20))
def test_arbitrary_markup_yields_trimmed_blocks_with_features(parts):
    page = Page("".join(parts))
    assert len(list(page.features())) == len(page.blocks)
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in page.blocks
    )


def test_blocks_inherit_ancestor_context():
    html = '<body class="sidebar"><main class="has-ads"><div id="userComments"><p>hi'
    assert Page(html).blocks[0].context == {"in:main", "named:comment"}


@pytest.mark.parametrize(
    "html",
    [
        "<div class='page nav-open'><div class=widget><h1>yes</h1><p>yes<div class=ad>no</div>",
        "<article class='tag-social category-ads'><p>yes</article><ol class=commentlist><li>no",
        "<nav><article><h1>yes</h1><p>yes</article><footer>no",
        "<title>yes</title><h1>yes</h1><aside><h1>no</h1><p>no<p>no</aside>",
        "<div class=banner><h1>no</h1></div><p>yes",
        "<article><p>yes<div><p>Advertisement<p>no</div><p>Sponsored<p>yes</article>",
        "<div><h1>yes</h1><p>2 comments<p>yes<h3>Kommentare (2)</h3><p>no</div><p>yes",
        "<div><p>Sponsored<h1>yes</h1><p>yes</div>",
        "<table><tr><td class=menu><p>no<td>yes<tr><td class=footer>no<tr><td>yes",
    ],
    ids=range(9),
)
def test_boilerplate_hints_do_not_leak_into_article_blocks(html):
    for block in Page(html).blocks:
        assert bool(block.context & BOILERPLATE_HINTS) == (block.text != "yes")


def test_story_range_covers_headline_and_body():
    sections = "<section><h1>Title</h1><p>The longest part.</section><section><p>More</section>"
    assert Page(f"<p>Before</p><div>{sections}</div><p>After").story == range(1, 4)
    teaser = "<article><p>The teaser of another article, which is longer than this one.</article>"
    assert Page(
        f"<main>{teaser}<article><h1>Head</h1><p>Text</article>{teaser}"
    ).story == range(1, 3)


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = [4, 0, 1, 5]
    scores = rng.normal(size=(10, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    best_labels = []
    marginals = np.zeros((10, 3))
    pair_marginals = np.zeros((3, 3))
    for start, end in pairwise(np.cumsum([0, *lengths])):
        weights = {
            path: np.exp(
                scores[range(start, end), path].sum()
                + transitions[path[:-1], path[1:]].sum()
            )
            for path in product(range(3), repeat=end - start)
        }
        best_labels += max(weights, key=weights.get)
        for path, weight in weights.items():
            marginals[range(start, end), path] += weight / sum(weights.values())
            np.add.at(
                pair_marginals, (path[:-1], path[1:]), weight / sum(weights.values())
            )

    names = [str(item) for item in range(10)]
    crf = LinearChainCRF({name: int(name) for name in names}, scores, transitions)
    assert (
        crf.decode([[name, "unknown"] for name in names], lengths).tolist()
        == best_labels
    )
    actual = _forward_backward(
        scores, transitions, list(_iter_timestep_indices(lengths))
    )
    np.testing.assert_allclose(
        np.vstack(actual), np.vstack([marginals, pair_marginals])
    )


def test_crf_transitions_resolve_ambiguous_features():
    features = [["good"], ["same"], ["same"], ["bad"], ["same"], ["same"]] * 20
    labels = np.array([1, 1, 1, 0, 0, 0] * 20)
    assert fit_crf(features, [3] * 40, labels).decode(
        features, [3] * 40
    ).tolist() == list(labels)


def test_extracts_exact_article_text_from_held_out_pages(spark, large_dir, model):
    def extract_article(html):
        parts = re.split(
            "</?(?:h1|p|b|br)>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )

    pages = pd.read_parquet(f"{large_dir}/pages.parquet").sort_values("page_id")
    texts = pages.html.map(extract_article)
    expected = list(zip(pages.page_id, pages.url, texts, texts.map(len)))
    assert (
        rows_of(extract_main_text(read_corpus(spark, large_dir, "pages"), model))
        == expected
    )


def test_learns_layout_without_semantic_tags_from_text(spark):
    def make_page(n):
        article = [
            f"Heading {n}",
            *(f"Sentence {k} goes on and on. " * n + "End." for k in range(n)),
        ]
        blocks = ['<a href="/">Home</a> <a href="/n">News</a>', *article, f"© {n} Site"]
        return "".join(f"<div>{block}</div>" for block in blocks), "\n".join(article)

    extractor = train_extractor(
        table(spark, LABELLED_PAGES_SCHEMA, map(make_page, range(1, 12, 2)))
    )
    held_out = {n: make_page(n) for n in range(2, 14, 2)}
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, None, html) for n, (html, _) in held_out.items()]
    )
    actual = rows_of(extract_main_text(pages_df, extractor), "page_id", "text")
    assert actual == [(n, text) for n, (_, text) in held_out.items()]


def test_handles_edge_case_rows(spark, model):
    line = "A line of a very long article, with an emoji 🥋 in it."
    long_html = "<nav><a>Home</a></nav><article>" + f"<p>{line}" * 20_000
    rows = [
        (None, None, ""),
        (1, "u", None),
        (1, "u", None),
        (2, "u", long_html[:22]),
        (3, "u", long_html),
    ]
    text = "\n".join([line] * 20_000)
    assert rows_of(extract_main_text(table(spark, PAGES_SCHEMA, rows), model)) == [
        *((page_id, url, "", 0) for page_id, url, _ in rows[:4]),
        (3, "u", text, len(text)),
    ]
    assert rows_of(extract_main_text(table(spark, PAGES_SCHEMA, []), model)) == []
    with pytest.raises(ValueError, match="No labelled page"):
        train_extractor(label_by_landmarks(table(spark, PAGES_SCHEMA, rows[:4])))
