"""Page text and URL rules."""

import html
import os
import random
import re
import time

from reelsense.llm import page_text, url_filter


def article_text(page):
    """The article of a page of the test tables, whose paragraphs and headings are flat."""
    inside = re.search("<article>(.*)</article>", page or "", re.S)
    blocks = re.split("</?(?:p|h1)>", inside[1]) if inside else []
    texts = (" ".join(html.unescape(re.sub("<[^>]*>", "", re.sub("<br ?/?>", " ", b))).split()) for b in blocks)
    return "\n".join(t for t in texts if t)


def test_article_of_every_page(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        pages = {r.page_id: r for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
        got = page_text.page_texts(spark, tables).collect()
        assert len(got) == len(pages)
        wrong = [r.page_id for r in got if r.text != article_text(pages[r.page_id].html)]
        assert len(wrong) <= 0.01 * len(got)
        assert all((r.url, r.n_chars) == (pages[r.page_id].url, len(r.text)) for r in got)


def test_furniture_in_other_layouts(spark, data_root):
    # a made-up page whose layout is in no table
    page = """<body><header><a>Home</a></header><div class="cookie-notice">We use cookies to improve this site.</div>
      <div class="content"><h1>A  title</h1><p>The story begins &amp; goes on for a while here.</p>
      <script>var x = "<p>no</p>"</script><p>It ends in a second paragraph with more words.</p></div>
      <div id="comments"><p>I liked this story a lot, thanks to the author.</p></div>
      <aside class="sidebar"><p>Popular now</p></aside><footer>Imprint</footer></body>"""
    known = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).select("page_id", "url", "html")
    more = spark.createDataFrame([(-1, "u", page), (-2, None, None), (-3, "u", ""), (-4, "u", "<p")], known.schema)
    got = {r.page_id: r.text for r in page_text.extract_text(known.unionByName(more)).filter("page_id < 0").collect()}
    assert got[-1] == ("A title\nThe story begins & goes on for a while here.\n"
                       "It ends in a second paragraph with more words.")
    assert got[-2] == got[-3] == ""


def test_pages_without_a_known_article_box(spark, data_root):
    known = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).select("page_id", "url", "html").collect()
    # made-up layouts: names on body that sound like furniture, and for most pages an unknown box
    named = [(r.page_id, r.url, re.sub("<body[^>]*>", '<body class="has-sidebar no-comments">', r.html or "")) for r in known]
    other = [(-1 - i - len(named) * k, u, h.replace("<article>", '<div class="entry">').replace("</article>", f"</div><!--{k}-->"))
             for k in range(3) for i, (_, u, h) in enumerate(named)]
    rows = spark.createDataFrame(named + other, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(rows).collect()}
    assert sum(got[i] != article_text(h) for i, _, h in named) <= 0.01 * len(named)
    alone = '<body class="has-sidebar"><nav>Home</nav><div class="entry"><p>A story.</p></div><footer>Imprint</footer>'
    rows = spark.createDataFrame([(1, "u", alone)], rows.schema)
    assert page_text.extract_text(rows).first().text == "A story."


def test_elements_end_only_inside_their_box():
    # made-up pages that leave out end tags or have one too many
    def boxes(page):
        return {text: [names[-1] for names in path if names[-1] in ("content", "aside", "article", "ul")]
                for path, text in page_text.Blocks(page).blocks}
    layout = """<table><tr><td><div class="content"><p>One<table><tr><td>Two<td>Three</div><tr><td>Four</table>
      <p>Five<ul><li>Six<ul><li>Seven</ul><li>Eight</ul><p>Nine</div></table>Ten"""
    assert boxes(layout) == {
        **dict.fromkeys(("One", "Two", "Three", "Four", "Five", "Nine"), ["content"]),
        "Six": ["content", "ul"], "Seven": ["content", "ul", "ul"], "Eight": ["content", "ul"], "Ten": []}
    assert boxes("<article><p>One<aside><p>Ad<p>More</aside><p>Two</article>") == {
        "One": ["article"], "Ad": ["aside"], "More": ["aside"], "Two": ["article"]}
    assert boxes('<span><div class="content"></span>One</div>Two') == {"One": ["content"], "Two": []}


def test_no_pages(spark):
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def judged(url):
    """Host, path, rule and verdict by trying every rule."""
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h), len(p), v, h + p) for h, p, v in url_filter.RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_url_rules(spark, data_root, tmp_path):
    odd = [None, "", "example.org/es/", "http://", "http:///es/", "HTTP://WWW.Example.ORG/es/x?y#z", "x://example.org",
           "x://example.org/en/100", "x://example.org/en/2", "x://notexample.org/es/", "x://a.com/de/", "x://a.com/fr/?/de/",
           "x://com/fr/", "x://a.net/", "x://a..org/", "x://org/a://b.com/de/", "x://É.org/\n"]
    schema = "page_id long, url string, html string"
    spark.createDataFrame(list(enumerate(odd * 2)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    for tables in (str(tmp_path), os.path.join(data_root, "sf0.01")):
        urls = {r.page_id: r.url for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
        got = url_filter.page_verdicts(spark, tables).collect()
        assert {r.page_id: tuple(r)[1:] for r in got} == {i: judged(u) for i, u in urls.items()}
        assert len(got) == len(urls)
    assert url_filter.judge_urls(spark.createDataFrame([], schema),
                                 spark.createDataFrame([], "host string, path string, verdict string")).collect() == []


def test_malformed_and_deep_pages():
    # made-up markup that no standard allows
    for page, want in {"<![foo bar]>a<p>b": ["a", "b"], "<![]]>x": ["x"], "<p>a<![CDATA[ x ]]>b": ["ab"], "<![if !IE]>q<![endif]>": ["q"]}.items():
        assert [text for _, text in page_text.Blocks(page).blocks] == want
    rng, parts = random.Random(2), ["<", "!", "[", "]", ">", "--", "<p>", "</p>", "<div", "&#x", "a", " ", "=", '"', "<script>", "</", "<!["]
    for _ in range(3000):
        page_text.Blocks("".join(rng.choices(parts, k=12)))
    start = time.process_time()
    deep = page_text.Blocks("<div>a b" * 10_000).blocks
    assert len(deep) == 10_000 and time.process_time() - start < 5


def test_articles_in_boxes_of_unfamiliar_name(spark, data_root):
    known = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).select("page_id", "url", "html")
    pages = [r for r in known.collect() if "<article>" in (r.html or "")][:60]
    boxes = [('<div class="entry">', "</div>"), ('<div itemprop="articleBody">', "</div>"), ('<div class="entry-text">', "</div>"),
             ('<form><div id="text">', "</div></form>"), ("<div>", "</div>")]
    moved = [(-1 - i - len(pages) * k, "u", r.html.replace("<article>", start).replace("</article>", end))
             for k, (start, end) in enumerate(boxes) for i, r in enumerate(pages)]
    rows = known.unionByName(spark.createDataFrame(moved, known.schema))
    got = {r.page_id: r.text for r in page_text.extract_text(rows).filter("page_id < 0").collect()}
    for k, box in enumerate(boxes):
        wrong = sum(got[-1 - i - len(pages) * k] != article_text(r.html) for i, r in enumerate(pages))
        assert wrong <= 0.01 * len(pages), box
