"""Main text of pages. The pages are made up for the test."""

import html
import re

from tidewater.llm.extraction import extract_main_text, main_text_report, template_votes, outline
from tidewater.llm.html_blocks import blocks


def test_blocks_of_untidy_markup():
    page = """<html><head><title>T</title></head><body class="no-sidebar"><header>Site</header>
      <nav><p>Menu</nav><!-- <p>no</p> --><script>var t="</p><p>x";</script>
      <article><header><h1 title="a>b">Fish &amp; chips</h1></header><p>One <b>two<br>three<p>Four&nbsp; five
      <div class="box ad">Buy</div><ul><li>a<li>b</ul><form>Mail</form><section id="comments"><p>First!</p></section>
      <table><tr><td>x<td>y<tr><td>1 < 2</table>tail</article><footer>(c)</footer>end &am"""
    assert [b.text for b in blocks(page)] == [
        "Fish & chips", "One two three", "Four five", "a", "b", "x", "y", "1 < 2", "tail", "end &am",
    ]
    assert blocks("") == [] and blocks("<p") == []
    assert [b.text for b in blocks("<div>" * 5000 + "deep" + "</div>" * 5000)] == ["deep"]


def page(title, *paragraphs):
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return f"<body><div class=top>Our site</div><div class=text><h2>{title}</h2>{body}</div><div class=end>All rights</div></body>"


def test_constant_nodes_are_template():
    a, b = outline(page("A", "one is long", "two")), outline(page("B", "three"))
    assert dict(template_votes(a, b)) == {
        "/body/div.top": False, "/body/div.text/h2": True, "/body/div.text/p": True, "/body/div.end": False,
    }
    assert template_votes(a, outline(page("A", "one is long", "two", "more"))) == []


def test_template_is_learned_per_host_and_shared(spark):
    rows = [(i, f"http://a.example/{i}", page(f"T{i}", f"text {i}", "x" * i)) for i in range(12)]
    rows += [(20, "http://b.example/", page("Alone", "only page")), (21, None, None), (22, "http://a.example/e", "")]
    rows += [(30 + i, f"http://c.example/{i}", page("Copy", "same text", "same end")) for i in range(5)]
    got = extract_main_text(spark.createDataFrame([(*r, "h") for r in rows], "page_id long, url string, html string, host string"))
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts[3] == "T3\ntext 3\nxxx" and texts[20] == "Alone\nonly page" and texts[21] == texts[22] == ""
    assert texts[31] == "Copy\nsame text\nsame end"
    assert extract_main_text(got.select("page_id", "url", "text").toDF("page_id", "url", "html").limit(0)).count() == 0


def test_report_over_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        got = main_text_report(spark, folder).collect()
        assert len(got) == len(pages)
        for r in got:
            article = re.sub(r"^.*?<article>|</article>.*$", "", pages[r.page_id], flags=re.S)
            parts = [html.unescape(re.sub("<[^>]*>", "", p)) for p in re.split("</?(?:p|h1)>", article)]
            assert r.text == "\n".join(" ".join(p.split()) for p in parts if p.strip())
            assert r.n_chars == len(r.text)


def test_empty_drawings_and_forms_around_the_page():
    assert [b.text for b in blocks('<p>a</p><svg class="x"/><p>b</p><math/><p>c</p><svg><text>no</text></svg>')] == ["a", "b", "c"]
    page = "<body><form><nav>Menu</nav><article><h1>Title</h1><p>Text</p></article></form><form>Go</form></body>"
    assert [b.text for b in blocks(page)] == ["Title", "Text"]


def test_only_whole_names_tell_furniture():
    for name in ("content with-sidebar", "no-comments", "job-search-guide", "search-results"):
        assert [b.text for b in blocks(f'<div class="{name}"><p>Text</p></div>')] == ["Text"]
    page = 'One <span class="ad">Buy <b>now</b><br></span>two <em id="share">Tell</em> <i>three</i><p>x<span class=ad>y<p>z'
    assert [b.text for b in blocks(page)] == ["One two three", "x", "z"]


def test_deep_nodes_are_told_apart():
    found = blocks("<div>" * 100 + "<p>a</p><h2>b</h2><p>c</p>")
    assert found[0].path == found[2].path != found[1].path and len(found[0].path) < 400


def test_wrapper_takes_away_what_no_name_tells(spark):
    # Furniture of these made-up pages has names that say nothing.
    def page(i):
        return f"<div class=xa><p>Weather and trains</p></div><div class=xb><h1>Title {i}</h1><p>Story {i * i}</p></div><div class=xc>We keep your data</div>"

    pages = spark.createDataFrame([(i, f"http://d.example/{i}", page(i)) for i in range(20)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {i: f"Title {i}\nStory {i * i}" for i in range(20)}
