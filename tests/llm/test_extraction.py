"""Tests for main-text extraction on synthetic pages that the model was not trained on."""

from __future__ import annotations

import functools
import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, sequence

from tableferry.llm import queries
from tableferry.llm.extraction import extract_main_text, practice_pages, train_extractor
from tableferry.llm.extraction.boosting import BoostedTrees
from tableferry.llm.extraction.dom import Forest
from tableferry.llm.extraction.extractor import decode, extract_main_texts
from tableferry.llm.extraction.features import feature_matrix
from tests.llm.samples import make_prose
from tests.support import collect_row_counts, make_row_counts, make_df

ONE = make_prose(1, 60)
TWO = make_prose(2, 25)
NOISE = make_prose(3, 70)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))

# The main text of every layout is "Title", ONE and TWO.
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><h1>Title</h1><p>{ONE}<aside>{NOISE}</aside><p>{TWO}</article>
        <section id=comments><h2>Comments</h2><article class=comment><p>{NOISE}</article></section>
        </main><footer><p>{NOISE}</footer>""",
    "class_names": f"""<div class="page has-sidebar"><div class=cookieNotice><p>{NOISE}</div>
        <div class="post"><h1>Title</h1><div class="entry-content"><p>{ONE}</p>
        <div class="ad-slot">{NOISE}</div><p>{TWO}</p></div></div>
        <div id="sidebar"><p>{NOISE}</p><ul>{LINKS}</ul></div></div>""",
    "interrupted": f"""<article><h1>Title</h1><div class="share"><a href=#>Share</a></div><p>{ONE}
        <form><p>{NOISE}<input><button>Join</button></form><p hidden>{NOISE}</p><p>{TWO}</p>
        <div class="comments"><p>{NOISE}<p>{NOISE}<p>{NOISE}</div></article>""",
    "misleading_names": f"""<div class="content-sidebar-wrap">
        <article class="post has-comments category-social"><h2 id=related>Title</h2><p>{ONE}</p>
        <pre><span class="comment">{TWO}</span></pre></article><aside>{NOISE}</aside></div>""",
    "comment_setting": f"""<article class="post comments-open"><h2>Title</h2><p>{ONE}<p>{TWO}""",
    "page_builder": f"""<nav><ul>{LINKS}</ul></nav><main><h1>Title</h1><div class="text-widget">
        <div class="widget-container"><p>{ONE}<p>{TWO}</div></div></main><aside>{NOISE}</aside>""",
    "unmarked_comments": f"""<article><h1>Title</h1><p>{ONE}<p>{TWO}</article>
        <section><h3>2 comments</h3><div><p>{NOISE}</div><div><p>{NOISE}</div></section>""",
    "no_hints": f"""<div><ul>{LINKS}</ul></div><div><h1>Title</h1><p>{ONE}</p><p>{TWO}</p></div>
        <div><a href=/a>Imprint</a> | <a href=/b>Privacy</a></div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1><p>{ONE}<p>{TWO}</table>""",
    "inside_a_form": f"""<form><div id=menu><ul>{LINKS}</ul></div>
        <div id=content><h1>Title</h1><p>{ONE}</p><ul><li>{TWO}</ul></div></form>""",
}

trained_model = functools.cache(lambda spark: train_extractor(practice_pages(spark)))


def extract_all_text(page: str) -> str:
    forest = Forest([page])
    return forest.text_of(range(len(forest.nodes)))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a<b>b</b>c<br>d<p>e</p>f", "abc d e f"),
        (
            "<P> a \n&nbsp;&lt;b&gt; &amp;amp; &#233;&#xE9; 1 < 2</P>",
            "a <b> &amp; éé 1 < 2",
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT>a<style>p{}</style><!-- <p>x --><?x?>b',
            "ab",
        ),
        (
            '<a title="a>b" href=/>x</a><span class="post">y</span>z <i class=post>w</i>',
            "xyz w",
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f",
            "a b c d e f",
        ),
        ("\ufeff</div>a<script>never closed", "a"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(7),
)
def test_parsed_text_matches_browser_rendering(page, text):
    assert extract_all_text(page) == text


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<a href=x>", "</p>", '<p x="', "<!--", "<"]
)
def test_pathological_markup_is_parsed_without_recursion_or_quadratic_time(opening):
    assert np.isfinite(feature_matrix(Forest(["a" + opening * 30_000]))).all()


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["<div>", "</div>", "<p>", "x"]), max_size=9), st.randoms()
)
def test_decode_finds_optimal_consistent_labelling(markup, rng):
    forest = Forest(["".join(markup)])
    nodes = forest.nodes
    log_odds = np.array([rng.uniform(-3, 3) for _ in forest.nodes])

    def is_consistent(mask) -> bool:
        parents_of_selected = {
            node.parent for n, node in enumerate(nodes) if n and mask[n]
        }
        return all(
            node.text or mask[n] == (n in parents_of_selected)
            for n, node in enumerate(nodes)
        )

    decoded_mask = decode(forest, log_odds)

    candidates = filter(is_consistent, product([False, True], repeat=len(nodes)))
    assert is_consistent(decoded_mask)
    assert log_odds @ decoded_mask == pytest.approx(
        max(log_odds @ mask for mask in candidates)
    )


def test_boosted_trees_learn_nonlinear_decision_boundary():
    features = np.random.default_rng(1).uniform(-1, 1, (4, 6000))
    labels = features[0] * features[1] > 0.1

    model = BoostedTrees.fit(features[:, :4000], labels[:4000])

    assert np.mean((model.log_odds(features[:, 4000:]) > 0) == labels[4000:]) > 0.97


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_handwritten_layout(spark, name):
    assert extract_main_texts(trained_model(spark), [LAYOUTS[name]]) == [
        f"Title {ONE} {TWO}"
    ]


def test_most_held_out_synthetic_pages_are_extracted_exactly(spark):
    extracted_df = extract_main_text(
        practice_pages(spark, 300, first_seed=10**6), trained_model(spark)
    )

    assert extracted_df.filter("text = main_text").count() >= 0.93 * 300


def test_duplicate_labelled_pages_do_not_skew_training_sample(spark):
    pages_df = practice_pages(spark, 20)
    duplicated_df = pages_df.withColumn("copy", explode(sequence(lit(1), lit(30))))
    features = feature_matrix(Forest(LAYOUTS.values()))

    baseline_model, model_with_duplicates = (
        train_extractor(df, max_nodes=1000) for df in (pages_df, duplicated_df)
    )

    assert (
        baseline_model.log_odds(features) == model_with_duplicates.log_odds(features)
    ).all()


def test_extracts_article_text_from_corpus_pages(spark, corpus_dir, corpus_column):
    urls, expected = corpus_column("pages", "url"), []
    for page_id, page in corpus_column("pages", "html").items():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, urls[page_id], text, len(text)))

    assert collect_row_counts(
        queries.page_main_text(spark, corpus_dir)
    ) == make_row_counts(*expected)


def test_edge_case_pages_and_empty_input(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{LINKS}</ul></nav><footer>{NOISE}</footer>", ""),
        (f"<aside><p>{NOISE}</p></aside>", ""),
        (ONE, ONE),
        *[("<article><p>Short.</p></article>", "Short.")] * 2,
        ("<article>" + f"<p>{TWO}</p>" * 5000, " ".join([TWO] * 5000)),
    ]
    pages_df = make_df(spark, "html string", *((page,) for page, _ in cases))
    pages_df = pages_df.withColumn("text", lit(1))

    assert collect_row_counts(
        extract_main_text(pages_df, trained_model(spark))
    ) == make_row_counts(*cases)
    assert extract_main_text(
        make_df(spark, "html string"), trained_model(spark)
    ).isEmpty()
    with pytest.raises(ValueError, match="no labelled pages"):
        train_extractor(practice_pages(spark, 0))
