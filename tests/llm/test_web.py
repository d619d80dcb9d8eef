"""The HTML pages defined in this module are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from carrel.llm.queries import page_texts
from carrel.llm.web.dom import Forest
from carrel.llm.web.extraction import extract_main_text, train_content_model
from carrel.llm.web.layouts import generate_labelled_layouts
from carrel.llm.web.tree_model import FRAME, compute_pair_marginals
from carrel.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan, read_records, collect_sorted_tuples

STORY_TEXT = (
    "The ferry left the harbour at dawn, and the town did not hear of it again until the ice had gone. "
    * 2
)
COMMENT_TEXT = (
    "I took that ferry as a child, and I remember the smell of the engine far better than the view. "
    * 3
)
BODY_HTML = f"<h1>Ferry  lost</h1><p>{STORY_TEXT}<p>It came <a href=/x>back</a> in <em>M</em>ay.<h2>Crew</h2><p>{STORY_TEXT}</p>"
EXPECTED_ARTICLE_TEXT = (
    f"Ferry lost {STORY_TEXT}It came back in May. Crew {STORY_TEXT.strip()}"
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
COMMENTS_HTML = f"<div><a href=/u>reader</a><p>{COMMENT_TEXT}</p></div>" * 4

PAGES = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{MENU_HTML}</nav></header><main><article>{BODY_HTML}<aside><p>{COMMENT_TEXT}</aside>
        <form><label>Your mail</label><input><button>Send</button></form><footer>Filed under boats</footer></article>
        <section id=comments><article><p>{COMMENT_TEXT}</p></article></section></main><footer><p>{COMMENT_TEXT}</p></footer>""",
    "named": f"""<div id=cookieNotice><p>{COMMENT_TEXT}</p></div><div class=menu>{MENU_HTML}</div><div class=post>{BODY_HTML}
        <div class="ad">{COMMENT_TEXT}</div></div><div class=comments>{COMMENTS_HTML}</div><div class=sidebar><p>{COMMENT_TEXT}</div>""",
    "names run together": f"""<div id=topnav>{MENU_HTML}</div><div id=cookiebanner><p>{COMMENT_TEXT}</p></div>
        <div id=maincontent>{BODY_HTML}<div class=adslot><p>{COMMENT_TEXT}</p></div></div><div id=sitefooter><p>{COMMENT_TEXT}</div>""",
    "unnamed": f"<div class=x>{MENU_HTML}</div><div><div class=y>{BODY_HTML}</div><div>{COMMENTS_HTML}</div></div><div>© 2026</div>",
    "long sidebar": f"<header>{MENU_HTML}</header><main>{BODY_HTML}</main><aside>{f'<p>{COMMENT_TEXT}' * 4}</aside>",
    "all in a form": f"<form><input type=hidden><div class=nav>{MENU_HTML}</div><div class=content>{BODY_HTML}</div></form>",
    "title apart": f"<nav>{MENU_HTML}</nav><main>{BODY_HTML.replace('</h1>', '</h1><article>')}</article></main>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<tr><td>© 2026 <a href=/>Imprint</a></table>",
    "unshown": f"""<title>T</title><script>a = "</p>"</script><style>p {{}}</style><![if x]><article>{BODY_HTML}<!-- no -->
        <p hidden>no<p style="display: none">no</p><noscript><p>no</p></noscript></article><a href="cut""",
}


@pytest.fixture(scope="module")
def model():
    return train_content_model()


def extract_texts(spark, model, pages, **options):
    pages_df = with_conflicting_columns(
        create_small_df(spark, enumerate(pages), "page_id long, html string")
    )
    result_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS text"), model, **options
    )
    assert "Exchange" not in get_physical_plan(result_df)
    return [text for _, text in collect_sorted_tuples(result_df, "page_id", "text")]


def test_message_passing_matches_brute_force_marginals():
    forest = Forest.parse(["<div><p>a</p>b</div>", "c"])
    nodes = np.arange(len(forest.parent))
    potentials = np.random.default_rng(13).uniform(0.1, 3, (len(nodes), 3, 3))
    expected = np.zeros_like(potentials)
    for states in product(range(3), repeat=len(nodes)):
        indices = nodes, np.array([*states, FRAME])[forest.parent], np.array(states)
        expected[indices] += potentials[indices].prod()
    assert compute_pair_marginals(forest, potentials) == pytest.approx(
        expected / expected[0].sum()
    )


def test_extracts_article_from_handwritten_layouts(spark, model):
    assert dict(
        zip(PAGES, extract_texts(spark, model, PAGES.values()))
    ) == dict.fromkeys(PAGES, EXPECTED_ARTICLE_TEXT)


def test_keeps_all_sections_when_h1_is_site_name(spark, model):
    chapters = [
        [f"Part {number}", *[STORY_TEXT.strip()] * num_paragraphs]
        for number, num_paragraphs in enumerate([1, 6, 1, 2, 1, 1])
    ]
    sections = "".join(
        f"<section><h3>{title}</h3><p>{'<p>'.join(paragraphs)}</section>"
        for title, *paragraphs in chapters
    )
    page = f"<header><h1>The Daily</h1>{MENU_HTML}</header><article><h2>Ferry</h2>{sections}</article><aside><p>{COMMENT_TEXT}"
    assert extract_texts(spark, model, [page]) == [
        " ".join(["Ferry", *map(" ".join, chapters)])
    ]


def test_handles_edge_case_pages(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        ("<<>", "<<>"),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (STORY_TEXT, STORY_TEXT.strip()),
    ] * 2
    cases += [
        (
            "<article><p>a&amp;b&#233; &lt;i&gt;\n\tc<br>d</div></span></p></article>",
            "a&bé <i> c d",
        )
    ]
    cases += [
        (
            f"<nav>{MENU_HTML}</nav><article>{f'<p>{STORY_TEXT}' * 10_000}</article>",
            (STORY_TEXT * 10_000).strip(),
        )
    ]
    cases += [(f"{'<div>' * 3000}<article>{BODY_HTML}", EXPECTED_ARTICLE_TEXT)]
    assert extract_texts(spark, model, [page for page, _ in cases]) == [
        text for _, text in cases
    ]
    assert extract_texts(spark, model, []) == []


def test_accuracy_on_held_out_layouts(spark, model):
    pages, labels = zip(*generate_labelled_layouts(200, seed=50))
    is_correct = [
        text.split() == label.split()
        for text, label in zip(extract_texts(spark, model, pages), labels)
    ]
    assert sum(is_correct) >= 180


def test_learns_main_content_from_labelled_pages(spark):
    rows = [
        (f"<article>skip {n}</article><aside>take {n}</aside>", f"take {n}")
        for n in range(5)
    ]
    labelled_df = create_small_df(
        spark, [*rows, (None, "x"), ("<p>x", None)], "html string, main_text string"
    )
    assert extract_texts(
        spark, train_content_model(labelled_df, layouts=0), [rows[0][0]]
    ) == ["take 0"]


def test_page_texts_query_returns_article_text(spark, medium):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_records(medium, "pages")
    expected = [
        (
            row["page_id"],
            row["url"],
            text := extract_article_text(row["html"]),
            len(text),
        )
        for row in pages
    ]
    assert collect_sorted_tuples(page_texts(spark, medium)) == sorted(expected)
