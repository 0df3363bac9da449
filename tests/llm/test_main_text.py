"""Tests for main text extraction from HTML."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from roadgrade.llm import main_text, queries
from roadgrade.llm.dom import DomForest
from roadgrade.llm.page_layouts import generate_page
from tests.llm.corpus import collect_by_id, generate_prose

A, B, C, OTHER = (generate_prose(seed, 40) for seed in range(4))
LINKS = "<ul>" + "<li><a href=/x>More news</a>" * 5 + "</ul>"
ARTICLE_HTML = (
    f"<h1>A title</h1><p>{A}<h2>Next</h2><p>{B}</p><ul><li>one<li>two</ul><p>{C}</p>"
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><div class="cookie-banner">{OTHER}</div><main>
        <article>{ARTICLE_HTML}</article><section id="comments"><h3>Replies</h3>{f"<div><p>{OTHER}</p></div>" * 9}</section>
        </main><aside><p>{OTHER}</aside><form><label>Mail</label><input></form><footer><p>{OTHER}</footer>""",
    "named": f"""<div id="topNav">{LINKS}</div><div class="page"><div class="post-body">{ARTICLE_HTML}
        <div class="ad-slot">{OTHER}</div></div><div class="sidebar"><p>{OTHER}</div></div>
        <div id="footer">Bye</div>""",
    "bare": f"<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS}</div></div><div>All rights reserved</div>",
    "bare_with_comments": f"""<div class=x1>{LINKS}</div><div class=x2>We use cookies.<button>OK</button></div>
        <div class=x3>{ARTICLE_HTML}</div><div class=x4>{f"<div><b>Ann</b><p>{generate_prose(5, 20)}</div>" * 4}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a> | <a href=/a>About</a></table>",
    "in_a_form": f"<form><input type=hidden><div class=menu>{LINKS}</div><div id=content>{ARTICLE_HTML}</div></form>",
    "alone": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extract(spark):
    model = main_text.get_default_model(spark)
    return lambda pages: main_text.main_texts(model, pa.array(pages)).to_pylist()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a\n <b>b</b>c&nbsp;&amp;&#x1F600;<p>d", ["a bc &😀", "d"]),
        ("a<br>b<br> <br>c", ["a b", "c"]),
        ('<title>t</title><script>"</p>"</script><style>p{}</style><!-- c -->a', ["a"]),
        (
            '<div hidden><p>a</div><p style="display: none">b<p>c<button>d</button>',
            ["c"],
        ),
        ("<div>a<p>b</p>c</span></div>d<![x", ["a", "b", "c", "d"]),
        ("<b><p>a</b> b</p>c", ["a b", "c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_parses_text_blocks(markup, blocks):
    assert [text for text in DomForest([markup]).texts if text] == blocks


def test_omitted_end_tags_do_not_increase_depth():
    forest = DomForest(
        ["<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g"]
    )
    assert forest.depths[forest.chars > 0].tolist() == [3, 5, 5, 3, 4, 4, 4]


def test_decode_finds_best_consistent_labelling():
    forest = DomForest(
        ["<div><p>a<p>b</p><div></div></div><div>c<ul><li>d<li>e</ul></div>", "", "f"]
    )
    leaves = np.flatnonzero(forest.chars > 0)
    leaf_masks = [
        np.isin(np.arange(len(forest.tags)), leaves[list(mask)])
        for mask in product([False, True], repeat=6)
    ]
    labellings = np.array([forest.below(leaf_mask) > 0 for leaf_mask in leaf_masks])
    for log_odds in np.random.default_rng(0).normal(size=(200, len(forest.tags))):
        assert (
            main_text.decode(forest, log_odds).tolist()
            == labellings[(labellings @ log_odds).argmax()].tolist()
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(extract, layout):
    assert extract([LAYOUTS[layout]]) == [
        "\n".join(["A title", A, "Next", B, "one", "two", C])
    ]


def test_long_article_is_not_truncated(extract):
    page = f"<nav>{LINKS}</nav><article><h1>A title</h1>{f'<p>{A}<p>No.' * 2000}</article><footer>{OTHER}</footer>"
    assert extract([page]) == ["\n".join(["A title", *[A, "No."] * 2000])]


def test_held_out_accuracy(extract):
    pages, expected_texts = zip(*(generate_page(f"held-out-{i}") for i in range(300)))
    actual, expected = (
        {line for text in texts for line in text.split("\n")}
        for texts in (extract(pages), expected_texts)
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))


def test_report_extracts_article_from_every_sample_page(spark, corpus_dir, tables):
    report = collect_by_id(queries.page_texts(spark, corpus_dir))
    assert len(report) == len(tables["pages"])
    for page in tables["pages"]:
        row = report[page["page_id"]]
        assert (row.url, row.n_chars) == (page["url"], len(row.text))
        if not page["html"]:
            assert row.text == ""
        elif article := re.search("(?s)<article>(.*)</article>", page["html"]):
            blocks = (
                " ".join(html.unescape(block).split())
                for block in re.split("<[^>]*>", article[1])
            )
            assert row.text == "\n".join(filter(None, blocks))


def test_preserves_duplicate_pages_and_extra_columns(spark):
    schema = "url string, html string, text string, label int"
    pages = spark.createDataFrame([(None, f"<article><p>{A}", "old", 1)] * 2, schema)
    assert [
        (row.text, row.label) for row in main_text.extract_main_text(pages).collect()
    ] == [(A, 1)] * 2
