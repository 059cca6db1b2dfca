"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import random
import re
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from hourlake.llm.html_text import BlockClassifier, learn_block_classifier, main_text
from hourlake.llm.html_text.min_cut import find_min_cut_labels
from hourlake.llm.queries import page_texts
from hourlake.llm.tables import read_corpus_table
from tests.llm.corpus import table, with_clashing_columns
from tests.support.compare import evaluate
from tests.support.session import sample_tables_dir

PROSE = "This sentence stands for a paragraph that is long enough to be taken for real prose."
MENU = "<ul>" + '<li><a href="/">Home page</a>' * 4 + "</ul>"
PAGES = {
    None: "",
    "": "",
    f"<nav>{MENU}</nav><script>var a = '<p>{PROSE}</p>'</script><!-- <p>{PROSE} -->": "",
    "<article><h1>A &amp; B</h1><p> x\n<b>y</b>z&#233;&nbsp;&lt;p&gt;<p><b>open<br><p>end": (
        "A & B\nx yzé <p>\nopen\nend"
    ),
    f"""<title>{PROSE}</title><body class="has-sidebar"><header><h1>Site</h1></header>
    <div id="cookieNotice"><p>{PROSE}</div><form><main><article class="post tag-social">
    <header><h1>Title</h1></header><p>One <span class="ad">buy</span>two<button>go</button>
    <div class="ad-slot"><p>{PROSE}</div><ul><li>a<li>b<ul><li>c</ul></ul>
    <table><tr><td>d<td>e</table><p hidden>no<p style="display: none">no<p>three
    <section id="comments"><article><p>{PROSE}</article></section></article></main>
    <label>Search</label></form><aside><p>{PROSE}</aside><footer><p>{PROSE}</footer>""": (
        "Title\nOne two\na\nb\nc\nd\ne\nthree"
    ),
    f'<article><p>{PROSE}<p><a href="/">Source</a><p>{PROSE}{MENU}</article>': (
        f"{PROSE}\nSource\n{PROSE}"
    ),
    f"{MENU}<div><p>{PROSE}<p>Short<p>{PROSE}</div>{MENU}<p>Short{MENU}": (
        f"{PROSE}\nShort\n{PROSE}"
    ),
    "</p></div><article><![if x]><![bad[ ]]>kept<svg>never closed": "kept",
    "<article>" + "<div>" * 20_000 + "<p>x" * 20_000: "\n".join("x" * 20_000),
}


def extract_article_text(page: str) -> str:
    fragments = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n".join(
        filter(
            None, (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        )
    )


@pytest.mark.parametrize("seed", range(25))
def test_min_cut_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    gains = [rng.randint(-9, 9) for _ in range(8)]
    edges = [
        (*pair, rng.randint(0, 6))
        for pair in rng.sample([*combinations(range(8), 2)], 11)
    ]

    def cost(labels) -> tuple[int, int]:
        cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return cut_weight - sum(
            gain * label for gain, label in zip(gains, labels)
        ), sum(labels)

    assert tuple(find_min_cut_labels(gains, edges)) == min(
        product([False, True], repeat=8), key=cost
    )


def test_extracts_main_text_and_drops_boilerplate(spark):
    assert (
        evaluate(spark, lambda page: main_text(page, BlockClassifier()), PAGES) == PAGES
    )


def test_extracts_exact_article_text_from_sample_pages(spark):
    data_dir = sample_tables_dir("sf0.01")
    result_df = page_texts(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "pages"), "page_id"
    )

    rows = result_df.collect()

    assert len(rows) == 250
    assert all(
        row.text == extract_article_text(row.html) and row.n_chars == len(row.text)
        for row in rows
    )


def test_classifier_generalizes_to_pages_without_semantic_markup(spark):
    pages_df = read_corpus_table(spark, sample_tables_dir("sf0.01"), "pages")
    classifier = learn_block_classifier(
        with_clashing_columns(pages_df.filter("page_id % 2 = 0"))
    )
    non_semantic_html = F.regexp_replace(
        "html", r'<(/?)(?:article|nav|footer|div class="ad")>', "<$1div>"
    )

    held_out = (
        pages_df.filter("page_id % 2 = 1")
        .select("html", main_text(non_semantic_html, classifier))
        .collect()
    )

    assert sum(
        text == extract_article_text(page) for page, text in held_out
    ) >= 0.9 * len(held_out)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), (1, "u", PROSE), (1, "u", PROSE)]]
)
def test_classifier_falls_back_to_prior_without_labeled_pages(spark, rows):
    assert learn_block_classifier(table(spark, "pages", rows)) == BlockClassifier()
