"""Tests for main text extraction without labelled input, using sample, handwritten and generated pages."""

import re
from html import unescape

import pyarrow as pa
import pyarrow.parquet as pq

from tabwright.llm.queries import page_main_texts
from tabwright.llm.training_pages import made_up_page

TITLE = "Rivers of the north"
LINES = [
    "The northern rivers freeze in November and carry no boats until the end of April, when the ice breaks up in days.",
    "Nobody minds.",
    "In summer the same waters bring timber down to the coast, as they have done for more than three hundred years.",
]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"
NAV_LINKS = (
    '<a href="/">Home</a> | <a href="/a">About us</a> | <a href="/c">Contact</a>'
)
COMMENT_HTML = (
    "<p>"
    + "I read this twice and still do not agree with a word of what the author says here. "
    * 3
    + "</p>"
)
LAYOUTS = {
    "bare": ARTICLE_HTML,
    "blog": f"""<div id="page"><header class="site-header"><h1><a>A blog</a></h1><p>Notes on places.</p></header>
        <div id="content" class="site-content"><main><article class="post hentry"><header class="entry-header">
        <h1 class="entry-title">{TITLE}</h1><div class="entry-meta">Posted on Monday</div></header>
        <div class="entry-content">{BODY}</div><footer class="entry-footer">Filed under rivers.</footer></article>
        <div id="comments"><h2>Replies</h2><ol><li><article><div class="comment-content">{COMMENT_HTML * 2}</div></article>
        </ol></div></main><aside class="widget-area">{COMMENT_HTML}</aside></div><footer>Rights reserved.</footer></div>""",
    "form around everything": f"""<form id="page"><div id="nav">{NAV_LINKS}</div><div id="main">{ARTICLE_HTML}</div>
        <div id="footer">Some rights reserved.</div></form>""",
    "table": f"<table><tr><td colspan=2>{NAV_LINKS}<tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}<tr><td>&copy; A company</table>",
    "meaningless names": f'<div class="x1">{NAV_LINKS}</div><div class="x2">{ARTICLE_HTML}</div><div class="x3">{NAV_LINKS}</div>',
    "interrupted": f"""<div class="cookie-banner"><p>We use cookies on this site.</p><button>Accept</button></div>
        <article><h1>{TITLE}</h1><p>{LINES[0]}</p><aside>{COMMENT_HTML}</aside><p>{LINES[1]}</p>
        <div class="advert">Buy a boat today and save money.</div><p>{LINES[2]}</p>
        <form><p>Get our letter every week.</p></form><section class="comments">{COMMENT_HTML * 3}</section></article>""",
    "no wrapper": f"<header><p>A site about things.</p></header><nav>{NAV_LINKS}</nav>{ARTICLE_HTML}<footer>{COMMENT_HTML}</footer>",
    "a box per paragraph": f"""<div class="menu">{NAV_LINKS}</div><div class="story"><h1>{TITLE}</h1>
        {"".join(f"<div><div><p>{line}</p></div></div>" for line in LINES)}</div>
        <div class="sidebar">{COMMENT_HTML}</div>""",
    "unmarked main beside long extras": f"""<div role="navigation">{NAV_LINKS}</div><div>{ARTICLE_HTML}</div>
        <div id="sidebar">{COMMENT_HTML * 2}</div><div id="comments">{COMMENT_HTML * 4}</div>""",
    "sections": f"""<nav>{NAV_LINKS}</nav><main><h1>{TITLE}</h1>{"".join(f"<section><p>{line}</section>" for line in LINES)}
        </main><div>Made with care in a small town.</div>""",
}
SECTION_IDS = "side-effects discussion legal-status search-strategy cookie-recipes Social_history ad-hoc-networks".split()
SECTION_TEMPLATES = [
    '<section id="{}"><h2>Further notes</h2>{}</section>',
    '<div id="{}"><h3>Further notes</h3>{}</div>',
    '<h2 id="{}">Further notes</h2>{}',
    '<h2><span id="{}">Further notes</span></h2>{}',
]
BOILERPLATE_BLOCKS = [
    "",
    f'<section id="comments"><h2>Replies</h2>{COMMENT_HTML * 2}</section>',
    f'<div id="sidebar"><h3>More</h3>{COMMENT_HTML}</div>',
    '<div id="div-gpt-ad-17">Buy a boat today and save money.</div>',
]
SECTIONED_PAGES = [
    f"<nav>{NAV_LINKS}</nav><article>{ARTICLE_HTML}{template.format(section_id, f'<p>{LINES[0]}</p>')}{boilerplate}</article>"
    f"<aside>{COMMENT_HTML}</aside>"
    for section_id in SECTION_IDS
    for template in SECTION_TEMPLATES
    for boilerplate in BOILERPLATE_BLOCKS
]


def test_extracts_main_text_from_sample_handwritten_and_held_out_pages(
    spark, medium_dir, tmp_path
):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    sample_cases = [
        (page, extract_article_text(page))
        for page in pq.read_table(f"{medium_dir}/pages.parquet")["html"].to_pylist()
    ]
    exact_cases = [
        *sample_cases,
        (None, ""),
        *((page, "\n".join([TITLE, *LINES])) for page in LAYOUTS.values()),
    ]
    exact_cases += [
        (page, "\n".join([TITLE, *LINES, "Further notes", LINES[0]]))
        for page in SECTIONED_PAGES
    ]
    pages, expected = zip(*exact_cases, *map(made_up_page, range(1_200, 1_600)))
    table = pa.table(
        {"page_id": range(len(pages)), "url": [""] * len(pages), "html": pages}
    )
    pq.write_table(table, tmp_path / "pages.parquet")

    result = page_main_texts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(row.text, row.n_chars) for row in result[: len(exact_cases)]] == [
        (text, len(text)) for _, text in exact_cases
    ]
    assert (
        sum(row.text == text for row, text in zip(result[-400:], expected[-400:]))
        >= 0.85 * 400
    )
