"""Tests for main-text extraction. All pages, including comments and notices, are synthetic."""

import pytest

from retailmart.llm.html_blocks import extract_leaf_blocks
from retailmart.llm.html_extraction import MainTextModel
from retailmart.llm.html_layouts import generate_synthetic_pages
from retailmart.operators.frames import create_local_frame
from tests.llm.support import collect_sorted, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, html string"
FIRST = prose(1, 60)
SECOND = prose(2, 45)
REMARK = prose(3, 70)
ARTICLE = f"<h1>A headline</h1><p>{FIRST}</p><h2>More</h2><p>Short.</p><p>{SECOND}</p>"
MAIN_TEXT = f"A headline\n{FIRST}\nMore\nShort.\n{SECOND}"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
REPLY = f'<div><div><a href="/reader">A reader</a> wrote</div><p>{REMARK}</p></div>'

LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article>{ARTICLE}<footer>Filed under tests</footer></article>
        <section id="comments"><article><p>{REMARK}</p></article></section></main>
        <aside><p>{REMARK}</p></aside><footer><p>&copy; The Site</p></footer>""",
    "named divs": f"""<div class="cookie-bar">{REMARK}</div><div id="menu"><ul>{LINKS}</ul></div>
        <div class="page has-sidebar"><div class="postBody">{ARTICLE}</div>
        <div class="sidebar"><p>{REMARK}</p></div></div>
        <div class="comment-list"><div class="comment"><p>{REMARK}</p></div></div>""",
    "furniture inside": f"""<article><header><h1>A headline</h1><p>By someone</p></header>
        <p>{FIRST}<div class="ad">{REMARK}</div><h2>More</h2><p>Short.
        <form><p>Sign up today.</p><button>Go</button></form><p>{SECOND}</article>""",
    "plain divs": f"<div><ul>{LINKS}</ul></div><div>{ARTICLE}</div><div>&copy; The Site</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>&copy; The Site</table>",
    "one big form": f"<form><nav><ul>{LINKS}</ul></nav><div id=content>{ARTICLE}</div></form>",
    "bare": ARTICLE,
    "unnamed comments": f"""<main><article>{ARTICLE}</article>
        <div class="c7"><h3>2 replies</h3>{REPLY}{REPLY}</div><ul>{LINKS}</ul></main>""",
    "meaningless names": f"""<div class="a1">We use cookies. <a href="/ok">Accept</a></div>
        <div class="a2">{ARTICLE}</div><div class="a3">{REPLY}{REPLY}</div>""",
    "sections": f"""<nav>{LINKS}</nav><div class="story"><h1>A headline</h1>
        <section><p>{FIRST}</section><section><h2>More</h2><p>Short.<p>{SECOND}</section></div>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return MainTextModel.fit(
        create_local_frame(spark, PAGES_SCHEMA, [(0, None), (0, ""), (None, "<p>x")])
    )


@pytest.fixture(scope="module")
def extract(spark, model):
    def extract_texts(pages):
        pages_df = with_conflicting_columns(
            create_local_frame(spark, PAGES_SCHEMA, list(enumerate(pages))), "text"
        )
        return [row.text for row in collect_sorted(model.extract(pages_df), "page_id")]

    return extract_texts


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a<b>b</b>\n\t c<br>d<p><i>e<P>f<br> <br/>g", ["ab c d", "e", "f", "g"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy", ["<p> &amp; é😀 ©"]),
        ('<title>t</title><script>x="</p><p>y"</SCRIPT ><style>p{}</style>z', ["z"]),
        ("a<!-- <p>b</p> -->c<![if x]><?php y ?>d<!-- never closed <p>e", ["acd"]),
        (
            "<p title='1 > 0' class=it's>1 < 2</div></p>after<a href=\"",
            ["1 < 2", "after"],
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d</div><svg/>e<svg><text>f</text></svg>",
            [*"abcde"],
        ),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=[
        "inline",
        "references",
        "unread",
        "comments",
        "stray signs",
        "nesting",
        "huge reference",
    ],
)
def test_extracts_blocks_from_valid_and_malformed_html(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_extracts_article_from_handwritten_layouts(extract):
    assert dict(zip(LAYOUTS, extract(LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, MAIN_TEXT
    )


def test_line_precision_and_recall_on_held_out_synthetic_pages(extract):
    pages, expected_texts = zip(*generate_synthetic_pages(1100)[900:])

    extracted_lines, expected_lines = (
        {(n, line) for n, text in enumerate(texts) for line in text.split("\n")}
        for texts in (extract(pages), expected_texts)
    )

    assert len(extracted_lines & expected_lines) > 0.95 * max(
        len(extracted_lines), len(expected_lines)
    )


def test_explicit_labels_override_markup(spark):
    rows = [
        (n, f"<article>{prose(n)}</article><aside>{prose(-n)}</aside>")
        for n in range(1, 21)
    ]
    labelled_rows = [(n, html, prose(-n)) for n, html in rows]
    pages_df = create_local_frame(
        spark, f"{PAGES_SCHEMA}, wanted string", labelled_rows
    )

    extracted_df = MainTextModel.fit(
        pages_df, label="wanted", max_pages=10, composed=0
    ).extract(pages_df)

    assert all(row.text == row.wanted for row in extracted_df.collect())


def test_handles_edge_case_pages(extract):
    paragraphs = [f"Paragraph {n}." for n in range(20_000)]
    long_page = "<article><p>" + "<p>".join(paragraphs)
    deep_page = "<article>" + "<div>" * 20_000 + FIRST + "</span></ul>" * 20_000
    pages = [
        None,
        "",
        "<",
        f"<nav>{LINKS}</nav>",
        "<a " * 50_000,
        long_page,
        deep_page,
        deep_page,
    ]

    texts = extract(pages)

    assert [texts[0], texts[1], *texts[3:]] == [
        "",
        "",
        "",
        "",
        "\n".join(paragraphs),
        FIRST,
        FIRST,
    ]
    assert extract([]) == []
