"""Operators on web pages, over small made-up pages."""

import time

import pytest

from revel.llm import main_text
from revel.llm.main_text import extract_main_text, text_blocks
from revel.llm.url_filter import filter_urls, train_url_model

RULES = [("net/", False), ("example.net/en/", True), ("org/fr/", True)]


def test_url_parts_and_rules(spark):
    urls = {1: "https://A.Example.NET/en/x?y#z", 2: "http://example.net/de", 3: "http://b.org/fr/1", 4: "http://badnet/en/",
            5: None, 6: "no scheme/en/", 7: "http://x.org?u=http://y.net/", 8: "http://x.net", 9: ""}
    pages = spark.createDataFrame([(i, u, "h") for i, u in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in got.items()} == {
        1: ("a.example.net", "/en/x", "example.net/en/"), 2: ("example.net", "/de", "net/"), 3: ("b.org", "/fr/1", "org/fr/"),
        4: ("badnet", "/en/", None), 5: ("", "", None), 6: ("", "", None), 7: ("x.org", "", None), 8: ("x.net", "", None),
        9: ("", "", None)}
    assert [got[i].verdict for i in (1, 2, 3)] == ["allow", "block", "allow"]
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_other_urls_follow_the_likeness_to_ruled_ones(spark):
    rows = [(i, f"http://pills{i}.net/buy/pills") for i in range(60)] + [(100 + i, f"http://n{i}.org/fr/news") for i in range(60)]
    rows += [(900, "http://pills.com/buy/pills"), (901, "http://n7.com/fr/news")]
    got = {r.page_id: r.verdict for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert got[900] == "block" and got[901] == "allow"


def test_urls_in_other_scripts_are_told_apart(spark):
    rows = [(i, f"http://a.net/новости{i % 7}") for i in range(60)] + [(100 + i, f"http://a.org/fr/每日新闻报道{i % 7}") for i in range(60)]
    rows += [(900, "http://b.com/новости"), (901, "http://b.com/每日新闻报道了")]
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert got[900].verdict == "block" and got[901].verdict == "allow"


def test_longer_contexts_count_once_they_are_frequent(spark):
    # The two kinds differ only in which character follows four others.
    rows = [(f"{a}bcd{a if ok else 'xy'[a == 'x']}", ok) for ok in (True, False) for a in "xy" for _ in range(40)]
    ratios = {r.gram: r.ratio for r in train_url_model(spark.createDataFrame(rows, "text string, accepted boolean")).collect()}
    assert ratios["^xbcdx"] > 1 and ratios["^xbcdy"] < -1
    few = {r.gram: r.ratio for r in train_url_model(spark.createDataFrame(rows[::20], "text string, accepted boolean")).collect()}
    assert abs(few["^xbcdx"]) < 0.1


def test_blocks_leave_out_what_is_not_article():
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav><ul><li>Menu</li></ul></nav>"
            "<script>var a = '</p>';</script><!-- no --><div class=\"big ad\"><div>Buy</div> now</div>"
            "<article><header><h1>A&amp;B</h1></header><p>one <b>two</b>\n three<p>4 &lt; 5</article>"
            "<div id='comments'>reader</div><form>f</form><footer>&copy;</footer></body></html>")
    assert text_blocks(page) == ["A&B", "one two three", "4 < 5"]
    assert text_blocks("plain <i>text") == ["plain text"]
    assert text_blocks("") == []


def test_parts_set_aside_end_where_their_elements_do():
    assert text_blocks('<article><p class="notice">old<p>one<p>two</article>') == ["one", "two"]
    assert text_blocks('<ul><li class="share">send<li>one<li>two</ul><p>three') == ["one", "two", "three"]
    assert text_blocks('<div class="content with-sidebar"><p>one</p></div><div class="sidebar">x</div>') == ["one"]
    assert text_blocks('<article>one</article><section id="comments"><article class="comment">x</article>'
                       '<article>y</article></section><aside><article>z</article></aside>') == ["one"]
    assert text_blocks('<article>one<article class="comment">x</article> two</article>') == ["one", "two"]


def test_faulty_markup_loses_no_text():
    assert text_blocks("<p>one</p><svg class='i'/><p>two</p><svg><title>x</title><text>y</text></svg><p>three") == ["one", "two", "three"]
    assert text_blocks("<p><a title='it's'>one</a></p><p>two</p><p>it's three</p>") == ["one", "two", "it's three"]
    assert text_blocks('<p><a href="x" ">one</a> <b "c>two</b> <i x = "a>b">three</i>') == ["one two three"]
    assert text_blocks("one<br>two<br/> three<wbr>four") == ["one two threefour"]
    assert text_blocks("<p>2 < 3 > 1") == ["2 < 3 > 1"] and text_blocks("<p>one</p>two <a href=") == ["one", "two"]
    assert text_blocks("a > b") == ["a > b"] and text_blocks("one <") == ["one <"]


@pytest.mark.parametrize("part", ['<a "', "<a ='", "<div></b>", "<b></i><div>", "<!x", "<p><li><td>", "<svg>", "<a b='c' ", "</", "<title"])
def test_time_follows_the_length_of_a_page(part):
    began = time.process_time()
    text_blocks(part * 60_000)
    assert time.process_time() - began < 5


def test_text_that_a_host_repeats_is_removed(spark):
    template = "read more of our stories every day on this site and tell all your friends"
    rows = [(i, f"http://a.com/{i}", f"<p>{template}</p><p>story number {i} is told here</p>") for i in range(8)]
    rows += [(20, "http://b.com/", f"<p>{template}</p>"), (21, None, None), (22, "http://c.com/", "")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i].text == f"story number {i} is told here" for i in range(8))
    assert got[20].text == template and got[20].n_chars == len(template)
    assert got[21].text == got[22].text == "" and got[21].n_chars == 0


def test_copies_of_a_page_are_no_template(spark):
    story = "<p>this is a long story that the site shows under three different addresses of its own</p>"
    rows = [(i, f"http://a.com/{i}", story if i < 3 else f"<p>page number {i}</p>") for i in range(5)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: text_blocks(page)[0] for i, _, page in rows}


def test_template_text_is_counted_over_all_blocks_of_a_host(spark, monkeypatch):
    monkeypatch.setattr(main_text, "BLOCK_BYTES", 300)
    monkeypatch.setattr(main_text, "BLOCK_TEXTS", 2)
    often, seldom = (" ".join(f"{name}{k}" for k in range(14)) for name in ("often", "seldom"))
    rows = [(i, f"http://a.com/{i}", "".join(f"<p>{text}</p>" for text in (
        f"page number {i} of many", often if i % 2 else "", seldom if i % 5 < 2 else ""))) for i in range(60)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"page number {i} of many" + (f"\n{seldom}" if i % 5 < 2 else "") for i in range(60)}
