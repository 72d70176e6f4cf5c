"""Main texts, archives and url verdicts on small pages made up for the tests."""

import hashlib

from runway.llm import main_text as extraction
from runway.llm import url_reputation, warc
from runway.llm.main_text import extract_main_text, main_text


def test_main_text():
    side = '<nav><a href="/">Home</a></nav><div class="ad">Buy now</div><header>Site name</header>'
    article = "<article><h1>Title &amp; more</h1><p><b>First <i>bo</i>ld.<br><p>Short.</p><form>Mail</form><p>Last&nbsp;one</article>"
    end = '<aside>Also</aside><div id="comments"><article class="comment"><p>I disagree strongly.</p></article></div><footer>(c)</footer>'
    wanted = "Title & more First bold. Short. Last\xa0one"
    assert main_text(f"<html><body>{side}{article}{end}") == wanted
    assert main_text(f'<body>{side}<div class="content has-sidebar"><div><p>{"Long text. " * 9}</p><p>Short.</p></div></div>{end}') == (
        "Long text. " * 9 + "Short.")
    assert [main_text(t) for t in ("", "<", "<script>var t='</p>'</script>", "</p></div>")] == ["", "<", "", ""]


LONG = "The council has agreed to rebuild the old bridge over the river before winter. " * 8
LINKS = "".join(f'<li><a href="/{i}">Story {i}</a></li>' for i in range(30))
TEASERS = "".join(f"<p>Teaser {i}</p>" for i in range(9))
PAGES = {
    # No article markup: a list of links has the most blocks, the article the most text.
    f"<body><div><ul>{LINKS}</ul></div><div><h1>Bridge</h1><div><p>{LONG}</p><p>{LONG}</p></div></div></body>": f"Bridge {LONG}{LONG}",
    # Several articles: short teasers before and after the one that the page is about.
    f"<main><article>{TEASERS}</article><article><h2>Bridge</h2><section><p>{LONG}</p><p>End.</p></section></article><article>{TEASERS}</article></main>":
        f"Bridge {LONG}End.",
    # Links within the text do not lower it below a list of links.
    f'<body><table><tr><td>{LINKS}</td></tr></table><div><p>{LONG}<a href="/a">More</a></p><p>{LONG}</p></div></body>': f"{LONG}More {LONG}",
}


def test_density_finds_the_article(monkeypatch):
    wanted = [" ".join(t.split()) for t in PAGES.values()]
    assert [extraction.main_text(h) for h in PAGES] == wanted
    monkeypatch.setattr(extraction, "_density", lambda *_: 1.0)
    assert all(extraction.main_text(h) != t for h, t in zip(PAGES, wanted))


def test_equal_blocks_give_the_first():
    first, second = ("".join(f"<p>{name} {i} {'x' * 50}</p>" for i in range(4)) for name in ("one", "two"))
    assert main_text(f"<main><article>{first}</article><article>{second}</article></main>") == " ".join(f"one {i} {'x' * 50}" for i in range(4))


def test_very_long_page():
    words = "word " * 200_000
    assert main_text(f"<body><ul>{LINKS}</ul><div><p>{words}</p><p>{words}</p></div>") == (words + words).strip()


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_main_text_column(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>new text</p>", "old")], "page_id long, html string, text string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == ["", "new text"]


def test_archives_round_trip(spark, scratch_dir):
    # A payload that holds a whole record of its own, made up to mislead a reader.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\nWARC/1.0\r\nContent-Length: 9\r\n\r\n"
    copy = "é" * 600
    rows = [(1, "http://a/\r\nx", copy), (2, None, copy), (3, "u", None), (4, "u", ""), (5, "u", inner), (6, "u", "short"), (7, "u", "short"), (None, "u", copy)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/w", records_per_file=3)
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/w").collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        kind = "revisit" if html == copy and page != 2 else "response"
        r = found[page]
        assert (r.payload_bytes, r.payload_digest, r.record_type) == (len(data), hashlib.sha1(data).hexdigest(), kind)
        assert r.refers_to == (2 if kind == "revisit" else None)
        assert r.payload == (None if kind == "revisit" else data)
    warc.write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_url_verdicts(spark):
    rules = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"))
    urls = [None, "no scheme", "http://Example.COM/en/1", "https://www.example.com/en/1?x=/es/", "http://a.net/es/", "http://a.net/en/", "http://b.com",
            "http://bad.org/1", "http://good.org/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [("http://bad.org/1", 1)] * 80 + [("http://good.org/1", 0)] * 80 + [("http://a.net/en/", None)]
    outcomes = spark.createDataFrame(seen, "url string, bad int")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, outcomes, rules).orderBy("page_id").collect()]
    assert found == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.net", "/es/", "net/es/", "block"), ("a.net", "/en/", None, "allow"),
        ("b.com", "", None, "allow"), ("bad.org", "/1", None, "block"), ("good.org", "/1", None, "allow")]
    assert url_reputation.judge_urls(pages, outcomes.limit(0), rules).count() == len(urls)


def test_a_hot_host_does_not_decide_on_others(spark):
    ordinary = [(f"http://site{k}.org/1", int(i < 7)) for k in range(40) for i in range(50)]
    wanted = {"hot.org": "allow", "bad.org": "block", "site1.org": "allow", "new.org": "allow", "new.site1.org": "allow", "new.fr": "allow"}
    pages = spark.createDataFrame([(f"http://{host}/1",) for host in wanted], "url string")
    for n_bad in (700, 5000):
        seen = [*ordinary, *[("http://bad.org/1", 1)] * 100, *[("http://hot.org/1", int(i < n_bad)) for i in range(5000)], *[(f"http://{h}/1", None) for h in wanted]]
        judged = url_reputation.judge_urls(pages, spark.createDataFrame(seen, "url string, bad int"), ())
        assert {r.host: r.verdict for r in judged.collect()} == wanted | {"hot.org": "block" if n_bad == 5000 else "allow"}
