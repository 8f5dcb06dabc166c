"""Tests for main text extraction. All pages are synthetic."""

import html
import random
import re
from operator import attrgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywatch.llm.extraction import (
    extract_main_text,
    find_templates,
    extract_page_text,
)
from tallywatch.llm.jobs import html_extraction
from tallywatch.llm.markup import Outline
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    make_df,
    query,
    collect_rows,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> <h1> <li> <nav> <!-- < > ' = x &".split()
BODY_HTML = (
    "<h1>Title</h1><p>The first paragraph of the article.</p><p>The second one.</p>"
)
EXPECTED_TEXT = "Title\nThe first paragraph of the article.\nThe second one."


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", ""),
        ("plain  text", "plain text"),
        ("<p>a <b>b</b>c\n&amp;&nbsp;&#x41;<p>d<br>e</p>f", "a bc & A\nd\ne\nf"),
        (
            "<title>t</title><script>if (a<b) x='</p>'</SCRIPT><!-- <p>no -->1 < 2",
            "1 < 2",
        ),
        ("<p title='a>b' class=x>&lt;p&gt;</p><style>p{}", "<p>"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A�"),
        (
            f"<header><h1>Site</h1></header><nav>Menu</nav>{BODY_HTML}<footer>Legal</footer>",
            EXPECTED_TEXT,
        ),
        (
            f"<div class='cookie-notice'>OK?</div><main>{BODY_HTML}<aside>More</aside></main>",
            EXPECTED_TEXT,
        ),
        (
            f"<article>{BODY_HTML}<div class=ad>Buy</div><form>Join <button>Go</button></form>",
            EXPECTED_TEXT,
        ),
        (
            f"<article>{BODY_HTML}</article><div id=comments><article>{'Reply ' * 99}</article>",
            EXPECTED_TEXT,
        ),
        (
            f"<form><div class='page has-sidebar'>{BODY_HTML}<div id=sideBar2 hidden>x</div>",
            EXPECTED_TEXT,
        ),
        (
            f"<div><a href=/>Home</a> <a href=/a>Us</a></div><div>{BODY_HTML}</div><div>Bye</div>",
            EXPECTED_TEXT,
        ),
        (
            f"<main>{BODY_HTML}<ul><li><a href=/b>Other story</a></ul><p style='display: none'>x",
            EXPECTED_TEXT,
        ),
        (
            "<article><header><h1>T</h1></header><h2 id=search>Search</h2></article>",
            "T\nSearch",
        ),
        (
            f"<div class=part>{'a ' * 50}b</div><div class=part>c</div>",
            f"{'a ' * 50}b\nc",
        ),
        (
            f"<div class=x1>{BODY_HTML}</div><div>{'<div><p>What a reader said.</div>' * 20}</div>",
            EXPECTED_TEXT,
        ),
        (
            "<div><h1>T</h1></div><div class=a>b</div><div class=a>c d</div><div>e",
            "T\nb\nc d",
        ),
    ],
)
def test_extracts_text_from_single_page(page, expected):
    assert extract_page_text(Outline(page)) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_page_text(Outline(" ".join(fragments)))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n")
    )


def test_deeply_nested_long_page_is_not_truncated():
    assert (
        extract_page_text(Outline("<div><b>" * 20_000 + "<p>word" * 20_000)).count(
            "word"
        )
        == 20_000
    )


def test_detects_unmarked_templates_by_frequency_per_host(harsh_spark):
    def make_page(page_id):
        quote = (
            "<p>A saying that several articles quote.</p>" if page_id % 3 == 0 else ""
        )
        return (
            f"<div id=n{page_id}>Welcome to our site, where we say the same thing every time.</div>"
            f"<p>Article {page_id}.</p>{quote}<p>Thanks for reading!</p>"
            f"<div>Offer number {page_id % 2} of the week.</div>"
        )

    rows = [
        (page_id, f"http://One.example/{page_id}", make_page(page_id))
        for page_id in range(30)
    ]
    rows += [
        (page_id, "http://one.example/copy", make_page(0)) for page_id in range(30, 90)
    ]
    rows += [(90, "http://two.example/", make_page(1))]
    extracted_df = extract_main_text(make_df(harsh_spark, PAGE_SCHEMA, rows))
    texts = dict(collect_rows(extracted_df.select("page_id", "text")))
    assert texts[1] == "Article 1."
    assert texts[0] == texts[89] == "Article 0.\nA saying that several articles quote."
    assert "Welcome" in texts[90]


def test_removes_frequent_boilerplate_despite_low_share_of_host_pages(harsh_spark):
    rows, expected = [], []
    for page_id in range(1000):
        text = f"Article {page_id} has a paragraph of its own, which is longer than the box."
        boilerplate = "<div>Offer of the week.</div>" * (page_id < 40)
        rows.append(
            (
                page_id,
                f"http://big.example/{page_id}",
                f"<article><p>{text}</p>{boilerplate}",
            )
        )
        expected.append((page_id, text))
    extracted_df = extract_main_text(make_df(harsh_spark, PAGE_SCHEMA, rows))
    assert_same_rows(extracted_df.select("page_id", "text"), expected)


@pytest.mark.parametrize("options", [{}, {"broadcast_rows": 0}])
def test_template_join_does_not_shuffle_raw_html(harsh_spark, options):
    rows, expected = [], []
    for page_id in range(40):
        script = f"<script>{random.Random(page_id).randbytes(25_000).hex()}</script>"
        page = (
            f"{script}<article><p>Article {page_id}.</p><div>Offer of the week.</div>"
        )
        rows.append((page_id, f"http://one.example/{page_id}", page))
        expected.append((page_id, f"Article {page_id}."))
    pages_df = make_df(harsh_spark, PAGE_SCHEMA, rows)

    def run_extraction():
        assert_same_rows(
            extract_main_text(pages_df, **options).select("page_id", "text"), expected
        )

    assert (
        0
        < measure_shuffle_bytes(harsh_spark, run_extraction)
        < sum(len(row[2]) for row in rows) / 10
    )


@pytest.mark.parametrize("options", [{}, {"broadcast_rows": 0}])
def test_precomputed_templates_apply_to_new_pages_on_same_host(harsh_spark, options):
    def make_page(page_id):
        shared_html = "<p>A saying.</p><div>Offer.</div>" * (page_id % 2)
        return (
            f"<html lang=en><article><p>Café {page_id}.</p>{shared_html}<p>Thanks!</p>"
        )

    training_rows = [
        (page_id, "http://one.example/", make_page(page_id)) for page_id in range(10)
    ]
    templates = find_templates(make_df(harsh_spark, PAGE_SCHEMA, training_rows))
    full_text = "Café 11.\nA saying.\nOffer.\nThanks!"
    expected = [
        *[(1, "http://one.example/new", make_page(11), "Café 11.\nA saying.", "en")]
        * 2,
        (2, "http://two.example/", make_page(11), full_text, "en"),
        (None, None, make_page(11), full_text, "en"),
        (4, "http://one.example/", None, "", None),
    ]
    pages_df = make_df(harsh_spark, PAGE_SCHEMA, [row[:3] for row in expected])
    assert_same_rows(extract_main_text(pages_df, templates, **options), expected)


@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, BODY_HTML, "<div class=a>", "<div>" * 2000])
    )
)
@settings(deadline=None)
def test_outline_serialization_round_trips_at_any_depth(fragments):
    def snapshot(outline):
        get_fields = attrgetter(
            "tag", "part", "style_class", "first", "end", "digest", "has_headline"
        )
        subtrees = [
            (get_fields(s), s.parent and get_fields(s.parent)) for s in outline.subtrees
        ]
        return (
            outline.blocks,
            outline.linked,
            outline.language,
            subtrees,
            extract_page_text(outline),
        )

    outline = Outline(" ".join(["<html lang=fr>", *fragments]))
    assert snapshot(Outline.unpack(outline.pack())) == snapshot(outline)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, f"<html lang='de'>{BODY_HTML}"),
        (2, "no url", None),
        *[(None, "", "<p>a")] * 2,
    ]
    pages_df = make_df(spark, PAGE_SCHEMA, rows).withColumns(
        dict.fromkeys(["text", "host", "page", "recurring"], F.lit("clash"))
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [*pages_df.columns, "declared_language"]
    assert_same_rows(
        extracted_df.select("page_id", "text", "declared_language", "host"),
        [
            (1, EXPECTED_TEXT, "de", "clash"),
            (2, "", None, "clash"),
            *[(None, "a", None, "clash")] * 2,
        ],
    )
    assert collect_rows(extract_main_text(make_df(spark, PAGE_SCHEMA, []))) == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_rows(
        query(sample_dir, "SELECT page_id, url, html FROM pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(html_extraction(spark, sample_dir), expected)
