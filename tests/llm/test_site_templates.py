from __future__ import annotations

import html
import re

import pytest

from shopgauge.llm import html_tree, plans
from shopgauge.llm.page_regions import marked_regions
from shopgauge.llm.site_templates import extract_main_text
from tests.llm.corpora import generate_text, sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, data_folder, create_dataframe

# All pages in this file are synthetic, and some are intentionally malformed.
PAGE_SCHEMA = "page_id bigint, url string, html string"


def extract_text_blocks(page: str) -> list[str]:
    nodes = html_tree.parse(page)
    _, boilerplate = marked_regions(nodes)
    return [node.text for node in nodes if node.text and node not in boilerplate]


def assert_extracted(spark, cases: list[tuple]) -> None:
    """Check the extracted main text for each ``(url, html, expected_text)`` case."""
    pages = create_dataframe(
        spark, PAGE_SCHEMA, [(page_id, *case[:2]) for page_id, case in enumerate(cases)]
    )
    actual = extract_main_text(
        with_conflicting_columns(pages, "host", "site", "text", "article")
    )
    assert_same_rows(
        actual.select("page_id", "text"), enumerate(case[2] for case in cases)
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>bo</b>ld\n\t word&nbsp;<p>next", ["a bold word", "next"]),
        (
            "<P>&lt;p&gt; &amp;amp; &#233;&#xE9; &bogus; 1 < 2",
            ["<p> &amp; éé &bogus; 1 < 2"],
        ),
        ("one<br>line<br> <br>two<hr>three", ["one line", "two", "three"]),
        ("<div>before<p>in</p>after</div>", ["before", "in", "after"]),
        (
            "<title>t</title><script>x='</p>'</SCRIPT><style>p{}</style><!-- <p>c -->seen",
            ["seen"],
        ),
        ('<p title="a > b" data-x=it\'s>text<svg><text>icon</text></svg>!', ["text!"]),
        ("<ul><li class=ad>buy<li>item</ul></div></table>end", ["item", "end"]),
        ("<div><button>never closed</div>text<script>never closed", ["text"]),
        ("<p>&#" + "9" * 5000 + ";<a href='never closed", ["�"]),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000 + "<a " * 50_000, ["deep"]),
    ],
    ids=range(10),
)
def test_parses_html_leniently(page, expected):
    assert extract_text_blocks(page) == expected


@pytest.mark.parametrize(
    "page",
    [
        "<header>Site</header><article><header><h1>T</h1></header><p>Body text<aside>x</aside>",
        "<div>Stray</div><main><h1>T</h1><div class='ad-slot'>x</div><p>Body text</main>",
        "<body class=sidebar><h1>T</h1><p>Body text<div id=userComments><article>Nice</article>",
        "<form><div><h1>T</h1><p>Body text</div><ul><li><a href=/>Home</a></ul></form>",
        "<div class=has-sidebar><h2>T</h2><p>Body text<p hidden>x<p style='display: none'>y</div>",
    ],
    ids=range(5),
)
def test_detects_boilerplate_from_markup(page):
    assert extract_text_blocks(page) == ["T", "Body text"]


def test_subtree_hash_covers_tags_text_and_order_but_ignores_attributes():
    def get_root_hash(page: str) -> int:
        return html_tree.parse(page)[0].hash

    assert get_root_hash("<ul><li>a<li>b</ul>") == get_root_hash(
        "<UL> <li class=on>a</li> <li><i>b</i></li></UL>"
    )
    distinct_pages = [
        "<ul><li>a<li>b</ul>",
        "<ul><li>b<li>a</ul>",
        "<ol><li>a<li>b</ol>",
        "<li>a<li>b",
    ]
    assert len(set(map(get_root_hash, distinct_pages))) == len(distinct_pages)


def test_removes_unmarked_template_only_on_its_own_host(spark):
    def build_page(seed: int) -> str:
        return f"<div>Daily Bugle</div><div><p>{generate_text(9, seed)}</div><div>Offer {seed % 3}</div>"

    cases = [
        (f"https://u@Bugle.example:80/{n}", build_page(n), generate_text(9, n))
        for n in range(11)
    ]
    cases.append(("http://bugle.example?p=1", build_page(11), generate_text(9, 11)))
    full_text = f"Daily Bugle\n\n{generate_text(9, 0)}\n\nOffer 0"
    assert_extracted(
        spark, [*cases, ("https://other.example/", build_page(0), full_text)]
    )


def test_removes_sitewide_notice_but_keeps_duplicate_articles_and_quotations(spark):
    def build_case(*paragraphs: str) -> tuple:
        body = "".join(
            f"<p>{paragraph}" for paragraph in (*paragraphs, "Please donate.")
        )
        return (
            "https://a.example/",
            f"<article>{body}</article>",
            "\n\n".join(paragraphs),
        )

    cases = [build_case(generate_text(9, n), "A shared quotation.") for n in range(4)]
    cases += [build_case(generate_text(9, n)) for n in range(4, 9)] + [
        build_case("A much copied article.")
    ] * 30
    assert_extracted(spark, cases)


def test_keeps_article_when_host_has_only_near_duplicates(spark):
    texts = [f"{generate_text(50, seed=1)}\n\nEdition {number}" for number in range(6)]
    pages = [f"<div><article>{text.replace('Edition', '<p>Edition')}" for text in texts]
    assert_extracted(
        spark, [("https://a.example/", *case) for case in zip(pages, texts)]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(300_000, seed=1)
    cases = [(None, None, ""), ("", "", ""), ("no url", "<nav>x</nav>", "")]
    cases += [(None, f"<p>same<p>{n}", f"same\n\n{n}") for n in range(5)]
    assert_extracted(
        spark, [*cases, ("https://a.example", f"<p>{long_text}", long_text)]
    )
    assert_extracted(spark, [])


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for row in sample_rows("pages", "sf0.1"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        parts = (re.sub("<[^>]*>", "", part) for part in re.split("<p>", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(
        plans.page_texts(spark, data_folder("sf0.1")).drop("template_chars"), expected
    )
