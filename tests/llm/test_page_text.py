"""Main text of web pages. All pages and their texts are made up for these tests."""

import time

import pytest

from tests.llm.corpus import prose
from tidemark.llm import jobs
from tidemark.llm.page_text import extract_text, main_text

TITLE = "On the making of pages"
PARTS = [prose(s, 60 + 20 * s).replace("\n", " ") for s in range(5)] + ["Short."]
ARTICLE = " ".join([TITLE, *PARTS])
BODY = f"<h1>{TITLE}</h1>" + "".join(f"<p>{p}</p>" for p in PARTS)
MENU = "<ul>" + "".join(f'<li><a href="/{w}">{w}</a></li>' for w in prose(70, 12).split()) + "</ul>"
OTHER = prose(80, 25).replace("\n", " ")
LONG = "".join(f"<div><b>reader {s}</b><p>{prose(90 + s, 120)}</p></div>" for s in range(8))

PAGES = {
    "marked elements": f"<header><h2>Site</h2></header><nav>{MENU}</nav><main><article>{BODY}</article></main><aside>{OTHER}</aside><footer>{OTHER}</footer>",
    "marked classes": f'<div id="site-header">{OTHER}</div><div class="main-nav">{MENU}</div><div class="page has-sidebar"><div class="entry">{BODY}</div>'
    f'<div class="sidebar">{OTHER}</div></div><div class="cookieNotice">{OTHER}</div><div id="comments">{LONG}</div>',
    "unmarked menus": f'<table><tr><td>{MENU}<td><div class="x1">{BODY}</div></table><div class="x2">{MENU}</div>',
    "comments in the article": f'<article><header>{BODY[: BODY.index("<p>")]}</header>{BODY[BODY.index("<p>") :]}<section class="comments">{LONG}</section></article>',
    "comments as articles": f'<article>{BODY}</article><section id="comments">{LONG.replace("div", "article")}</section>',
    "one form around all": f'<form id="page"><input name="q"><div>{BODY}</div></form><form>Your name <input> {OTHER}</form>',
    "parts apart": f'<div id="post">{BODY[: BODY.index("<p>")]}<div class="text">{BODY[BODY.index("<p>") :]}</div></div><div role="contentinfo">{OTHER}</div>',
    "unclosed tags": "<head><title>x</title><body><nav>" + MENU + "</nav><article>" + BODY.replace("</p>", "").replace("<p>", "<p><b>"),
    "inline advert": f'<article>{BODY.replace("Short.", "Sh<i>or</i>t.<span class=ad>Buy <span>now</span> this</span><script>var a = 1 < 2;</script>")}</article>',
}


@pytest.mark.parametrize("name", PAGES)
def test_article_alone_is_found(name):
    assert main_text(PAGES[name]) == " ".join(ARTICLE.split())


def test_blocks_references_and_white_space():
    assert main_text("<p>a&amp;b\n\n c&eacute;&#8364;&nbsp;d<br>e</p><ul><li>f<li>g</ul><!-- h --><p>i<b>j</b>k") == "a&b cé€ d e f g ijk"
    assert [main_text(h) for h in (None, "", " ", "<", "<nav>x</nav>", "plain text")] == ["", "", "", "<", "", "plain text"]


@pytest.mark.parametrize("part", ["<b>x", "<p><b>x", "<div>x", "</b>x", "<a href=x>y", "<li>x", "<td>x", "<table><tr>", "&amp", "<span class=ad>x"])
def test_time_grows_with_the_page(part):
    begin = time.process_time()
    main_text(part * 100_000)
    assert time.process_time() - begin < 20


def test_table_of_pages(spark, tmp_path):
    rows = [(i, f"http://x/{i}", h, "extra") for i, h in enumerate(PAGES.values())] + [(None, None, None, None), (1, "u", "", "x"), (1, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages).collect()
    assert sorted(map(str, found)) == sorted(str(type(found[0])(page_id=i, url=u, text=main_text(h))) for i, u, h, _ in rows)
    assert extract_text(pages.limit(0)).count() == 0
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.page_texts(spark, str(tmp_path)).where("n_chars = length(text)").count() == len(rows)
