import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import random_text
from tests.support import assert_same_rows, get_data_dir, create_df, read_table_rows
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.dom import Node, parse_pages
from tillhouse.llm.main_text import decode, extract_main_text, train_extractor
from tillhouse.llm.node_features import Forest, compute_node_features
from tillhouse.llm.page_layouts import generate_synthetic_pages
from tillhouse.llm.queries import page_main_texts

PAGES_SCHEMA = "page_id long, url string, html string, text string"

# Handwritten test pages, independent of the layouts used to train the model.
TITLE = random_text(1, 6)
FIRST = random_text(2, 45)
SECOND = random_text(3, 30)
OTHER = random_text(4, 40)
MENU_HTML = "<ul>" + "<li><a href='/'>Section</a></li>" * 6 + "</ul>"
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1><nav>{MENU_HTML}</nav></header><main>
        <article>{ARTICLE_HTML}</article><section id="comments"><h2>Comments</h2>
        {f"<article><b>Reader</b><p>{OTHER}</p></article>" * 5}</section></main>
        <aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "named": f"""<div id="cookieBar"><p>{OTHER}</p><button>OK</button></div>
        <div class="page has-sidebar"><div class="mainMenu">{MENU_HTML}</div>
        <div class="post"><h1>{TITLE}</h1><div class="entry-content"><p>{FIRST}</p>
        <div class="ad-box">{OTHER}</div><p>{SECOND}</p></div></div><div class="commentlist">
        {f'<div class="comment"><p>{OTHER}</p></div>' * 3}</div></div>
        <div id="footer">{OTHER}</div>""",
    "nameless": f"""<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU_HTML}</div></div>
        <div>All rights reserved. <a href="/">Imprint</a></div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><div class=foot>Since 1999</div>",
    "insets": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}<aside>{OTHER}</aside>
        <p>{SECOND}<form><p>{OTHER}</p><input><button>Send</button></form>
        <div class="comments"><p>{OTHER}</p><p>{OTHER}</p></div></article>""",
}


@pytest.fixture(scope="module")
def extractor():
    return train_extractor()


def blocks(page: str) -> list[str]:
    return [node.text for node in parse_pages([page]) if node.text]


def test_parses_text_blocks_from_malformed_html():
    page = """<!DOCTYPE html><title>No</title><SCRIPT>"</p><p>no"</SCRIPT><!-- <p>no -->
        <p title="a > b">A&amp;amp;B &#233;&nbsp;x <b>bo</b>ld<br>1 < 2\n\t<p>&nbsp;<li>one<li>two
        </span></div>three<hr>four<svg/>&#""" + "9" * 5000 + ";<style>open"
    assert blocks(page) == ["A&amp;B é x bold 1 < 2", "one", "two", "three", "four�"]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_maximizes_score_under_parent_constraint(node_specs):
    parents = [parent % max(i, 1) for i, (parent, _) in enumerate(node_specs)]
    log_odds = np.array([score for _, score in node_specs], float)
    selected = decode(
        Forest([Node(parent, "div", (), False) for parent in parents]), log_odds
    )
    masks = map(np.array, product([False, True], repeat=len(node_specs)))
    best_score = max(
        log_odds[mask].sum() for mask in masks if np.all(mask <= mask[parents])
    )
    assert (
        np.all(selected <= selected[parents]) and log_odds[selected].sum() == best_score
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = BoostedTrees.fit(features[:2000], labels[:2000].astype(float), trees=30)
    assert np.mean((model.log_odds(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_precision_and_recall_on_held_out_pages(extractor):
    forest = Forest(parse_pages(generate_synthetic_pages(400, seed=1)))
    predicted = decode(
        forest,
        extractor.trees.log_odds(compute_node_features(forest, extractor.token_scores)),
    )
    n_chars = np.array([len(node.text) for node in forest.nodes])
    is_main = forest.labels() > 0
    assert n_chars[predicted & is_main].sum() > 0.97 * max(
        n_chars[predicted].sum(), n_chars[is_main].sum()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(extractor, layout):
    assert extractor.main_texts([LAYOUTS[layout]]) == [f"{TITLE} {FIRST} {SECOND}"]


def test_trains_extractor_on_custom_labels(spark):
    def build_page(seed: int, label: str = "") -> str:
        parts = [
            f'<p class="kern" {label}>{random_text(seed, 9)}</p>',
            f'<p class="rand">{OTHER}</p>',
        ]
        return "".join(parts[:: 1 if seed % 2 else -1])

    train_df = create_df(
        spark, "html string", [(build_page(n, 'data-main="yes"'),) for n in range(60)]
    )
    assert train_extractor(train_df, max_pages=40).main_texts([build_page(99)]) == [
        random_text(99, 9)
    ]
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(create_df(spark, "html string", []))


def test_handles_edge_case_rows(spark, extractor):
    main_text = f"{TITLE} {FIRST} {SECOND}"
    article = f"<article>{ARTICLE_HTML}</article>"
    rows = [
        (1, "null", None, ""),
        (2, "empty", "", ""),
        (3, "menu", f"<nav>{MENU_HTML}</nav>", ""),
        *[(None, None, article, main_text)] * 2,
        (4, "deep", "<div>" * 3000 + article, main_text),
        (
            5,
            "long",
            f"<article>{ARTICLE_HTML}" + f"<p>{OTHER}" * 6000,
            main_text + f" {OTHER}" * 6000,
        ),
    ]
    pages = create_df(spark, PAGES_SCHEMA, [(*row[:3], "clashing") for row in rows])
    assert_same_rows(
        extract_main_text(pages, extractor), [(*row[:2], row[3]) for row in rows]
    )
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, []), extractor).count() == 0


def test_extracts_article_text_from_generated_pages(spark):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    data_dir = get_data_dir("sf0.1")
    pages = read_table_rows(data_dir, "pages")
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    ]
    assert_same_rows(
        page_main_texts(spark, data_dir), [(*row, len(row[2])) for row in expected]
    )
