"""Tests for main text extraction from HTML pages. The inline pages are synthetic."""

import html
import re
from collections import Counter

from reeltrace.llm.corpus import SCHEMAS
from reeltrace.llm.main_text import extract_main_text, label_blocks, main_texts
from tests.llm.corpora import create_test_df
from tests.support import assert_same_rows, get_physical_plan, read_rows

LONG_TEXT = " ".join(
    [
        "The river rose in the night, and by morning it was over the road that leads to the mill."
    ]
    * 3
)
MEDIUM_TEXT = "It was the worst flood that the people of the valley had seen in all of their lives."
KEYWORD_TEXT = " ".join(["cheap flights hotels rentals insurance cruises"] * 6)
RUSSIAN_TEXT = " ".join(
    ["Ночью река поднялась, и к утру она залила дорогу, которая ведёт к мельнице."] * 3
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News and the weather for all of the towns in the valley</a></ul>"

PAGE_CASES = {
    "short blocks go with their neighbours": (
        f"{NAV_LINKS_HTML}<div>Sign in</div>{NAV_LINKS_HTML}<div><h2>Flood</h2><p>{LONG_TEXT}<p>Why?<p>{LONG_TEXT}<p>The end.</div>"
        f"<div>Advertisement</div><div>{KEYWORD_TEXT}</div><div>© The Valley Times</div>",
        ["Flood", LONG_TEXT, "Why?", LONG_TEXT, "The end."],
    ),
    "flat page": (
        f"<div><a href=/>Home</a></div><div>Our motto</div><p>{LONG_TEXT}</p><div>{MEDIUM_TEXT}</div><h3>More</h3>{NAV_LINKS_HTML}",
        [LONG_TEXT, MEDIUM_TEXT],
    ),
    "furniture is dropped however well it reads": (
        f"<header><h1>Site</h1></header><div class='cookie-notice'>{LONG_TEXT}</div><div><p>{LONG_TEXT}<div class=ad>{LONG_TEXT}</div>"
        f"<p>Short.<form><p>{LONG_TEXT}</form><p hidden>{LONG_TEXT}<p title='a hidden gem'>{MEDIUM_TEXT}</div><aside>{LONG_TEXT}</aside>"
        f"<section id=comments><article><p>{LONG_TEXT}</article></section><footer>{LONG_TEXT}",
        [LONG_TEXT, "Short.", MEDIUM_TEXT],
    ),
    "article of short blocks": (
        f"<div>{LONG_TEXT}</div><article><header><h1><a href=/a>Hi</a></h1></header><p>One.<p>{KEYWORD_TEXT}"
        f"<div><p>See also</p>{NAV_LINKS_HTML}</div><p>Two.</article><div>{MEDIUM_TEXT}</div>",
        ["Hi", "One.", KEYWORD_TEXT, "Two."],
    ),
    "wrapper with a misleading name": (
        f"<form><div class='sidebar-left'><h1>Flood</h1><p>{LONG_TEXT}<div class=sidebar>{LONG_TEXT}</div></div></form>",
        ["Flood", LONG_TEXT],
    ),
    "names that only describe the page": (
        f"<body class=fixed-header><div class='with-header tag-social has-comments'><p>{LONG_TEXT}</div>",
        [LONG_TEXT],
    ),
    "references, white space and breaks": (
        "<main><P>a&amp;b &lt;p&gt; &#x1F600;&eacute &amp;amp;\n\t c<B>d</B><br>e 1 < 2<br> <br/>f</main>",
        ["a&b <p> 😀é &amp; cd e 1 < 2", "f"],
    ),
    "markup that hides tags": (
        '<title>T</title><main><script>a="</p><p>x"</SCRIPT><!-- <p>y --><p title="a>b">z<svg/>!</i></div><style>p{',
        ["z!"],
    ),
    "table": (
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{LONG_TEXT}<br><br>Short.<tr><td>Imprint</table>",
        [LONG_TEXT, "Short."],
    ),
    "language without listed stop words": (
        f"{NAV_LINKS_HTML}<p>{RUSSIAN_TEXT}</p>{NAV_LINKS_HTML}",
        [RUSSIAN_TEXT],
    ),
    "no main text": (
        f"{NAV_LINKS_HTML}<p>{MEDIUM_TEXT}</p><footer>{LONG_TEXT}</footer>",
        [],
    ),
    "many blocks": (
        f"<p>{LONG_TEXT}<p>Short." * 10_000,
        [LONG_TEXT, "Short."] * 10_000,
    ),
    "deep and broken": (
        "<div><b>" * 20_000 + LONG_TEXT + "</i>" * 20_000 + '<a href="x' * 20_000,
        [LONG_TEXT],
    ),
    "empty": ("", []),
    "null": (None, []),
}


def create_pages_df(spark, rows):
    return create_test_df(spark, rows, SCHEMAS["pages"])


def extract_article_blocks(page_html: str) -> list[str]:
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    )
    return [
        text for block in blocks if (text := " ".join(html.unescape(block).split()))
    ]


def test_extracts_synthetic_pages_with_null_and_duplicate_ids(spark):
    rows = [
        (page_id, name, page_html)
        for name, (page_html, _) in PAGE_CASES.items()
        for page_id in (None, 1)
    ]
    extracted = extract_main_text(create_pages_df(spark, rows)).collect()
    assert Counter(row[:2] for row in extracted) == Counter(row[:2] for row in rows)
    assert {row.url: row.text.splitlines() for row in extracted} == {
        name: expected for name, (_, expected) in PAGE_CASES.items()
    }
    assert all(row.n_chars == len(row.text) for row in extracted)


def test_first_pass_labels(spark):
    page_html = f"<p><a href=/>{MEDIUM_TEXT}</a><p>Short.<p>{MEDIUM_TEXT}<p>{LONG_TEXT}<p>{KEYWORD_TEXT}"
    blocks = label_blocks(create_pages_df(spark, [(1, None, page_html)])).first().blocks
    assert [block.label for block in blocks] == [
        "bad",
        "short",
        "near_good",
        "good",
        "bad",
    ]


def test_extracts_every_article_without_shuffle(spark, medium_data):
    texts = {
        row["page_id"]: "\n".join(extract_article_blocks(row["html"]))
        for row in read_rows(medium_data, "pages")
    }
    extracted_df = main_texts(spark, medium_data)
    assert (
        "Exchange" not in get_physical_plan(extracted_df)
        and get_physical_plan(extracted_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        extracted_df.drop("url"),
        [(page_id, text, len(text)) for page_id, text in texts.items()],
    )


def test_heuristics_have_high_precision_and_recall_without_semantic_tags(
    spark, medium_data
):
    pages = {row["page_id"]: row["html"] for row in read_rows(medium_data, "pages")}
    semantic_tag_re = re.compile(r'(?<=[</])(?:article|nav|footer|div class="ad")(?=>)')
    stripped_df = create_pages_df(
        spark,
        [
            (page_id, None, semantic_tag_re.sub("div", page_html))
            for page_id, page_html in pages.items()
        ],
    )
    actual = {
        (row.page_id, block)
        for row in extract_main_text(stripped_df).collect()
        for block in row.text.split("\n")
    }
    expected = {
        (page_id, block)
        for page_id, page_html in pages.items()
        for block in extract_article_blocks(page_html)
    }
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


def test_empty_table(spark):
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
