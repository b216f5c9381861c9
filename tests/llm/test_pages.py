"""Main text and web archives of small pages, made up for the test."""

import gzip
import io

from basketry.llm import html_text, warc
from basketry.llm.html_text import extract_main_text, main_text
from basketry.llm.warc import archive_pages, payload_digest

PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; line</h1><p>First   <b>long</b> paragraph of the text,<br>with enough words to count as prose.
<p>Short.</p><form>Name <input></form><p>Another paragraph that closes the article for its readers.</p></article>
<div id="comments"><p>I think that this is a comment of a reader, and a long one.</p></div><footer>&copy; us</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == (
        "Head & line\n\nFirst long paragraph of the text, with enough words to count as prose."
        "\n\nShort.\n\nAnother paragraph that closes the article for its readers."
    )
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_wrappers_with_telling_names_keep_their_text():
    text = main_text(PAGE)
    for start, end in (('<div class="content has-sidebar">', "</div>"), ('<div id="no-sidebar">', "</div>"), ("<form>", "</form>")):
        whole = PAGE.replace("<body>", f"<body>{start}").replace("</body>", f"{end}</body>").replace("<form>Name <input></form>", "")
        assert main_text(whole) == text
        assert main_text(whole.replace("article>", "div>")) == text


def test_smaller_sections_stay():
    long, short = ("A sentence of the page's text that is long enough to count. " * n for n in (17, 3))
    page = f"<body><nav>Home</nav><div><section><p>{long}</p></section><section><h2>More</h2><p>{short}</p></section></div><footer>us</footer></body>"
    assert main_text(page) == f"{long.strip()}\n\nMore\n\n{short.strip()}"


def test_ratios_find_the_text_without_telling_markup(monkeypatch):
    links = "".join(f"<div><a href=/{k}>Topic {k}</a></div>" for k in range(12))
    text = [f"Paragraph {k} of a text that says what the page is about, in whole sentences." * (k + 1) for k in range(3)]
    page = f"<body><div>{links}</div><div><h2>Head</h2><p>{'<p>'.join(text)}</div><div>{links}</div></body>"
    assert main_text(page) == "\n\n".join(["Head", *text])
    monkeypatch.setattr(html_text, "_content", lambda lines: lines)
    assert "Topic 3" in main_text(page)


def test_archives_hold_each_payload_once(spark, scratch):
    rows = [(1, "http://a/", PAGE), (2, "http://b/", "x\r\n\r\ny é"), (3, None, PAGE), (4, "http://c/", None), (5, "http://d/", ""), (6, "u\r\nv", PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in archive_pages(pages, f"{scratch}/archives").collect()}
    assert {k: r["refers_to"] for k, r in got.items()} == {1: 6, 2: None, 3: 6, 4: 5, 5: None, 6: None}
    assert {k for k, r in got.items() if r["record_type"] == "response"} == {2, 5, 6}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id]["payload_bytes"], got[page_id]["payload_digest"]) == (len(payload), payload_digest(payload))
    assert extract_main_text(pages).count() == 6


def test_large_pages_have_archives_of_their_own(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "LARGE_PAGE", 50)
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 3)
    rows = [(k, f"http://a/{k}", str(k % 17) * (100 if k % 17 == 5 else 10)) for k in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r["page_id"]: (r["payload_bytes"], r["refers_to"]) for r in archive_pages(pages, f"{scratch}/large").collect()}
    last = {html: k for k, _, html in rows}
    assert got == {k: (len(html), last[html] if last[html] != k else None) for k, _, html in rows}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(f"{scratch}/large")
    for r in files.collect():
        records = list(warc.archive_records(gzip.open(io.BytesIO(r["content"]))))
        assert len(records) <= (1 if "/large/large/" in r["path"] else 3)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_pages(none, f"{scratch}/none").count() == extract_main_text(none).count() == 0
