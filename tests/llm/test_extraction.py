"""Tests for HTML main content extraction. All pages defined here, including the malformed ones, are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import generate_text, write_tables
from winnowry.llm import extraction, queries
from winnowry.llm.html_blocks import extract_blocks, extract_path_features
from winnowry.llm.lstm import SequenceLabeller
from winnowry.llm.page_labels import generate_pages

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def labeller(spark):
    return extraction.train(spark.createDataFrame([], PAGES_SCHEMA))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c -->x",
            ["x"],
        ),
        (
            "<p>un<b>brok</b>en &amp;amp; &#233;&nbsp;&lt;p&gt;<br>\n next<p>two",
            ["unbroken &amp; é <p> next", "two"],
        ),
        (
            "<div>a<div>b</div>c</span></p>d<ul><li>e<li>f</ul>",
            ["a", "b", "c", "d", "e", "f"],
        ),
        (
            "<p>a <span hidden>b</span><i style='display: none'>c</i><svg><title>d</title></svg>e",
            ["a e"],
        ),
        ("<![odd]>1 < 2 <![CDATA[x]]>", ["1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_extract_blocks_returns_visible_text(page, texts):
    assert [block.text for block in extract_blocks(page)] == texts


def test_path_includes_ancestor_tags_and_classes_but_not_implicitly_closed_tags():
    first, second = extract_blocks(
        '<div class="mainStory has-sidebar"><p><a>link<p>text</div>'
    )
    assert {
        "<div>",
        ".main",
        ".story",
        "<a>",
    } <= first.path and ".sidebar" not in first.path
    assert (first.link_share, second.link_share) == (1, 0)


def test_innermost_path_features_are_kept_with_many_ancestor_features(labeller):
    names = ["x" + "".join(letters) for letters in product("qwxyz", repeat=4)]
    text = f"{generate_text(1, 50)}."
    body = f'<nav><a>Home</a></nav><article><p>{text}</p></article><div class="comment"><p>{generate_text(2, 50)}.</p></div>'
    for wrappers in (
        f'<div class="{" ".join(names)}">',
        "".join(f"<{name}>" for name in names),
    ):
        link, article, comment = extract_blocks(wrappers + body)
        assert {"<nav>", "<a>"} <= link.path and link.link_share == 1
        assert (
            "<article>" in article.path
            and ".comment" in comment.path
            and len(article.path) > len(names)
        )
        assert labeller.main_texts([wrappers + body]) == [text]


def test_path_keeps_known_features_at_any_depth_and_drops_unknown_ones():
    page = "<aside>" + "".join(f"<x{i}>" for i in range(2000)) + "<nav><a>deep"
    (filtered,), (unfiltered,) = extract_blocks(
        page, known={"<aside>", "<nav>"}
    ), extract_blocks(page)
    assert {feature for feature in filtered.path if feature.startswith("<")} == {
        "<aside>",
        "<nav>",
        "<a>",
    }
    assert filtered.path < unfiltered.path == extract_path_features(page)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = SequenceLabeller(5, width=3, dtype=np.float64)
    features = rng.normal(size=(9, 5))
    lengths = np.array([3, 0, 5, 1])
    labels = rng.integers(2, size=9).astype(float)
    labels[4] = np.nan

    def compute_loss() -> float:
        probs = model.predict(model.embed(features), lengths)
        return -np.nansum(
            labels * np.log(probs) + (1 - labels) * np.log(1 - probs)
        ) / len(labels)

    for name, gradient in model.gradients(features, lengths, labels).items():
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=gradient.shape)
        model.weights[name] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-15
        ), name


def test_labeller_is_accurate_on_unseen_layouts(labeller):
    pages = generate_pages(generate_text(1, 5000).split(), 200, seed=99)
    predictions = np.concatenate(labeller.find_main([page.blocks for page in pages]))
    assert (
        np.mean(predictions == np.concatenate([page.labels for page in pages])) > 0.97
    )


def test_removes_boilerplate_around_article(labeller):
    first, second, boilerplate = (f"{generate_text(seed, 50)}." for seed in range(3))
    semantic_page = f"""<header><h1>Site</h1></header><div class="cookie-banner"><p>{boilerplate}</p><button>OK</button></div>
        <main><article><header><h1>Title</h1></header><p>{first}</p><aside><p>{boilerplate}</p></aside>
        <div class="ad-slot">{boilerplate}</div><form><label>Mail</label></form><p>{second}</p></article>
        <section id="comments"><article><p>{boilerplate}</p></article></section></main><footer>{boilerplate}</footer>"""
    div_page = f"""<div><a>Home</a> | <a>News</a></div><div><h1>Title</h1><p>{first}<p>{second}</div>
        <div><ul><li><a>Older story</a><li><a>Newer story</a></ul></div><div>© All rights reserved.</div>"""
    table_page = f"""<table><tr><td><a>Home</a><br><a>News</a></td><td><h1>Title</h1>{first}<br><br>{second}</td>
        <td><a>Older story</a></td></tr></table><div class="sitefooter">{boilerplate}</div>"""
    long_page = "<article>" + f"<p>{first}</p>" * 5000
    assert (
        labeller.main_texts([semantic_page, div_page, table_page])
        == [f"Title {first} {second}"] * 3
    )
    assert labeller.main_texts([long_page]) == [" ".join([first] * 5000)]
    assert labeller.main_texts(["bare text", "<nav><a>x</a></nav>"]) == [
        "bare text",
        "",
    ]


def test_extracts_article_text_from_sample_pages(spark, table, data, tmp_path):
    rows = collect_sorted(queries.read_table(spark, data("sf0.01"), "pages"))
    rows += [(None, None, rows[0][2]), (900, "u", None), (901, "u", ""), rows[0]]

    def extract_article(page: str) -> str:
        markup = "".join(re.findall("(?s)<article>.*</article>", page))
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    result = queries.page_texts(
        spark, write_tables(tmp_path, pages=table(rows, PAGES_SCHEMA))
    )
    expected = [
        (page_id, url, extract_article(page or "")) for page_id, url, page in rows
    ]
    assert collect_sorted(result) == sort_rows((*row, len(row[2])) for row in expected)


def test_empty_input_returns_no_rows(table, labeller):
    assert (
        table([], PAGES_SCHEMA)
        .select(extraction.main_text(labeller, F.col("html")))
        .collect()
        == []
    )
