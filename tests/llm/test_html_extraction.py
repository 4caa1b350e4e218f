"""Tests for HTML main-text extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmirror.llm.pages.extraction import extract_main_text, extract_page
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows

SENTENCES = [
    f"Paragraph {index} tells the story, at some length, of a river. It rises, turns and ends."
    for index in range(4)
]
PARAGRAPHS = "".join(f"<p>{sentence}</p>" for sentence in SENTENCES)
MENU = "<ul>" + "<li><a href='/'>A section of the site</a>" * 6 + "</ul>"
COMMENT_TEXT = "I read this twice, and I disagree! Here is why, in my own words."
COMMENTS_HTML = f"<div class='x7'><b>reader</b><p>{COMMENT_TEXT}</p></div>" * 8
FRAGMENTS = "<p> </p> <li> <td> </table> <div> <h1> </h2> <a> <![ <!-- &# < a.".split()

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>All the news, daily.</p></header><nav>{MENU}</nav>
        <main><article><header><h1>Title</h1></header>{PARAGRAPHS}
        <footer>Filed under rivers.</footer></article>
        <section id=comments><article><p>{COMMENT_TEXT * 20}</p></article></section></main>
        <aside><p>{COMMENT_TEXT * 9}</p></aside><footer>All rights reserved.</footer>""",
    "named classes": f"""<div class='page has-sidebar'><div class=cookieNotice>We use cookies.</div>
        <div id=site-header>{MENU}</div><div class=post><div class=post-header><h1>Title</h1></div>
        <div class=post-body>{PARAGRAPHS}<div class='ad ad-300'>Buy this, now!</div></div></div>
        <form><p>Sign up, please.</p><input></form></div>""",
    "meaningless classes": f"""<div class=a1>{MENU}</div><div class=b2>We use cookies, sorry.</div>
        <div class=c3><div class=t><h1>Title</h1></div><div class=u>{PARAGRAPHS}</div></div>
        <div class=d4>{COMMENTS_HTML}</div><p>Printed in 2006. All rights reserved.</p>""",
    "a layout table": f"""<table><tr><td>{MENU}<td><h1>Title</h1>{PARAGRAPHS}
        <td><p>Visit our shop, today.</table>""",
    "a form around everything": f"<form><nav>{MENU}</nav><h1>Title</h1>{PARAGRAPHS}</form>",
    "divisions for paragraphs": f"""<div>{MENU}</div><div class=m><h1>Title</h1>
        {PARAGRAPHS.replace("p>", "div>")}</div><div class=z>Contact us.</div>""",
    "line breaks": f"""<div>{MENU}</div><div class=m><h1>Title</h1>
        {"<br> <br>".join(SENTENCES)}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<head><title>Site</title><style>p {}</style><script>var a = '</p>';</script></head>"
    text = extract_page(f"<html>{head}<body>{LAYOUTS[layout]}")
    assert text.split("\n\n") == ["Title", *SENTENCES]


def test_short_blocks_inherit_parent_article_ratios():
    inner_html = """<h2 id=related-facts>Facts</h2><ul><li>long<li>wet</ul>
        <blockquote><p>Said so</blockquote>
        <table><tr><th>km<td>12</table><pre>a\n  b</pre><p><a href=/>A lone link</a>"""
    blocks = extract_page(
        f"<div>{PARAGRAPHS}{inner_html}<div>{MENU}</div></div>"
    ).split("\n\n")
    assert blocks[4:] == [
        "Facts",
        "long",
        "wet",
        "Said so",
        "km",
        "12",
        "a b",
        "A lone link",
    ]


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    html = """<p>  Fish &amp;amp; <b>ch</b>ips,\n&#233;&#x1F600;&nbsp;&lt;p&gt;<br>next<!-- no -->
        <span hidden>no</span><p><i>1 < 2 & so on.<p style='display: none'>no<p>Last.</i></div>"""
    assert (
        extract_page(html)
        == "Fish &amp; chips, é😀 <p> next\n\n1 < 2 & so on.\n\nLast."
    )


@settings(max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    assert all(
        block == block.strip()
        for block in extract_page("".join(fragments)).split("\n\n")
    )


def test_handles_edge_case_pages(spark):
    sentences = [f"Sentence {index}, one of many." for index in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        ("plain 😀", "plain 😀"),
        ("plain 😀", "plain 😀"),
        ("a&#" + "9" * 5_000 + ";", "a\ufffd"),
        ("<div>" * 20_000 + "Deep.", "Deep."),
        ("<p>" + "<p>".join(sentences), "\n\n".join(sentences)),
    ]
    schema = "page_id long, url string, html string"
    rows = [(None, None, html) for html, _ in cases]
    pages = with_clashing_columns(spark.createDataFrame(rows, schema))
    assert_rows(
        extract_main_text(pages), [(None, None, text, len(text)) for _, text in cases]
    )
    assert extract_main_text(pages.limit(0)).count() == 0
