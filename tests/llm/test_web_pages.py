"""Article extraction from whole pages.  The pages' texts are made up for the tests."""

import html
import json
import os
import random
import re
from collections import Counter

from paddock.llm.web_pages import aligned, article_text, extract_articles


def marked(page):
    """Text of the given tables' pages, whose articles are plain headings and paragraphs."""
    inner = page.partition("<article>")[2].partition("</article>")[0]
    blocks = re.split(r"</?(?:p|h1)>", inner)
    return "\n".join(filter(None, (" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "br" in b else "", b)).split())
                                   for b in blocks)))


def test_given_pages(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))
    texts = {r.page_id: r for r in extract_articles(pages).collect()}
    for page in pages.collect():
        assert texts[page.page_id].text == marked(page.html)
        assert texts[page.page_id].n_chars == len(texts[page.page_id].text)


def test_what_surrounds_an_article_goes():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header><h2>Site</h2></header>
    <div id="cookie-notice">We use cookies</div><div class="menu"><a href="/">Home</a></div>
    <main><article class="post"><header class="article-header"><h1>Big &amp;   news</h1></header>
    <p>First <b>bold</b>,<br>next line.<p>Second&nbsp;one<div class="ad">Buy</div><ul><li>a<li>b</ul>
    <div class="article-comments"><p>First!</p></div><form>Mail: <input></form><script>if (1 < 2) "</p>"</script><!-- x --></article>
    <section id="comments"><article>I disagree</article></section></main>
    <aside>More</aside><footer>&copy;</footer></body></html>"""
    assert article_text(page, None, None) == "Big & news\nFirst bold, next line.\nSecond one\na\nb"


def test_elements_around_an_article_stay():
    story = "<h1>News</h1><p>" + "A long story. " * 9 + "</p>"
    want = "News\n" + " ".join(["A long story."] * 9)
    menu, end = "<nav><a>Home</a></nav>", "<div class=sidebar>More</div><footer>Contact</footer>"
    for page in (f"<body>{menu}<div class='content-sidebar-wrap'><main>{story}</main></div>{end}",
                 f"<body>{menu}<div class='has-sidebar'><article>{story}</article>{end}</div>",
                 f"<body>{menu}<div class='has-sidebar'><div>{story}</div>{end}</div>",
                 f"<body><form id=aspnetForm>{menu}<div>{story}</div>{end}</form>",
                 f"<html><head><title>T</title><body>{menu}{story}{end}",
                 f"<html><head><title>T</title>{menu}{story}{end}"):
        assert article_text(page, None, None) == want, page


def test_sections_named_after_their_heading_stay():
    page = """<body><article><h1>Jobs</h1><h2 id="social-impact">Social impact</h2><section id="search"><p>How to search</p></section>
    <section id="comments">First!</section></article>"""
    assert article_text(page, None, None) == "Jobs\nSocial impact\nHow to search"


def test_long_comments_and_related_stories_go():
    page = f"""<body><div><p>{"A story. " * 9}</p></div><div class="related-posts"><article>Teaser</article></div>
    <div id="comments" class="comments-area"><article>{"I disagree. " * 6}</article><article>{"Me too. " * 9}</article></div>"""
    assert article_text(page, None, None) == " ".join(["A story."] * 9)


def test_unmarked_articles_are_found_by_comparing_pages(spark):
    def page(i):
        return (f"<body><div><span>The Daily</span></div><div class=top><p>All the news</p></div><div class=x><div class=story>"
                f"<h1>Story {i}</h1><p>Text {i} of some length that differs.</p><p>{'more ' * i}end</p></div></div>"
                f"<div class=end><p>Contact us</p></div></body>")

    rows = [(i, f"http://Daily.example.com/{i}", page(i), "x") for i in range(1, 9)]
    out = extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).collect()
    assert {r.page_id: r.text for r in out} == {
        i: f"Story {i}\nText {i} of some length that differs.\n{'more ' * i}end" for i in range(1, 9)}


def test_simple_tree_matching():
    a = json.dumps([[-1, "page"], [0, "nav"], [0, "div"], [2, "p"], [2, "ul"]])
    b = json.dumps([[-1, "page"], [0, "div"], [0, "aside"], [1, "h1"], [1, "p"]])
    assert aligned(a, b) == {0: 0, 2: 1, 3: 4}


def heaviest(a, b):
    """Nodes in the largest match of two trees (label, children), by trying every order-keeping match of children."""
    if a[0] != b[0]:
        return 0

    def lists(x, y):
        if not x or not y:
            return 0
        return max(lists(x[1:], y), lists(x, y[1:]), heaviest(x[0], y[0]) + lists(x[1:], y[1:]))

    return 1 + lists(a[1], b[1])


def test_matches_are_the_largest():
    rng = random.Random(5)

    def grow(depth):
        return [(label, grow(depth - 1)) for label in rng.sample("abcde", rng.randint(0, 4))] if depth else []

    def flat(tree):
        nodes = [(-1, tree[0])]
        todo = [(0, child) for child in tree[1]]
        while todo:
            parent, (label, children) = todo.pop(0)
            nodes.append((parent, label))
            todo += [(len(nodes) - 1, c) for c in children]
        return json.dumps(nodes)

    for _ in range(200):
        a, b = ("page", grow(3)), ("page", grow(3))
        found = aligned(flat(a), flat(b))
        assert len(found) == heaviest(a, b) and len(set(found.values())) == len(found)


def test_pages_of_many_different_elements():
    page = json.dumps([[-1, "page"]] + [[0, f"div.a{k}"] for k in range(30_000)])
    assert len(aligned(page, page)) == 30_001


def test_all_articles_of_a_page_count_if_their_text_changes(spark):
    def story(i, n):
        return f"<h1>Story {i}.{n}</h1><p>{f'Text {i} and {n}. ' * 9}</p>"

    def text(i, n):
        return f"Story {i}.{n}\n" + (f"Text {i} and {n}. " * 9).strip()

    notice = "<article class=legal><p>All of this is ours.</p></article>"
    pages, want = [], {}
    for i in range(6):
        pages.append((i, f"http://two.example/{i}", f"<body>{notice}<div><article>{story(i, 1)}</article><article>{story(i, 2)}</article></div>"))
        want[i] = f"{text(i, 1)}\n{text(i, 2)}"
        pages.append((10 + i, f"http://teaser.example/{i}", f"<body><article class=teaser>Read also this</article><div class=x>{story(i, 1)}</div>"))
        want[10 + i] = text(i, 1)
        pages.append((20 + i, f"http://copies.example/{i}", f"<body><div>{i}</div><article>{story(0, 1)}</article>"))
        want[20 + i] = text(0, 1)
    out = extract_articles(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in out} == want


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "http://a.b/c", ""), (2, "no address", "plain &lt;text"),
            (3, "http://a.b/", "<p>" + "long " * 100_000), (4, "http://a.b/", "<div>" * 3000 + "deep")]
    out = extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert Counter((r.page_id, r.n_chars) for r in out) == Counter([(1, 0), (1, 0), (None, 0), (2, 11), (3, 499_999), (4, 4)])
    assert extract_articles(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
