import random
import time
from functools import cache

from tablecheck.llm import main_text as module
from tablecheck.llm.main_text import Outline, Trees, extract_main_text, main_text

# The pages are made up for the test.
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a>Menu</a></nav><!-- x > y -->
<div class="ad">Buy</div><article><header><h1>Title &amp; more</h1></header><p><b>One
 two<br>three<p>Fo<i>ur</i>&nbsp;5 &lt; 6<aside>Aside</aside><form>Name</form><div id="comments"><p>Nice!</div></article>
<section class="comments">Reader</section><footer>&copy; me</footer></body></html>"""


def plain(k):
    return f"<html><body><div>Welcome to us</div><div class='sidebar'>Link {k}</div><div><p>Story {k} begins</p><p>and ends {k}.</p></div><div>All rights kept</div></body></html>"


def test_article():
    assert main_text(ARTICLE) == "Title & more\nOne two three\nFour 5 < 6"


def test_layout_names_hide_no_text():
    body = "<h1>Title</h1><p>Body</p>"
    for name in ("has-sidebar", "no-sidebar", "comments-open", "sidebar", "widget", "header-fixed"):
        assert main_text(f"<body><div class='{name}'><article>{body}</article></div></body>") == "Title\nBody"
        assert main_text(f"<body><main><div class='wide {name}'><article>{body}</article></div></main></body>") == "Title\nBody"
    for name in ("has-sidebar", "no-sidebar", "comments-open"):
        assert main_text(f"<body><article><div class='{name}'>{body}</div></article></body>") == "Title\nBody"
    assert main_text(f"<form id='page'><article>{body}</article></form>") == "Title\nBody"
    more = "<div class='related-posts'><article>Another</article></div><div class='comments-area'><article class='comment-body'>Nice!</article></div>"
    assert main_text(f"<main><article>{body}</article>{more}</main>") == "Title\nBody"
    assert main_text(f"<div>{body}</div><div class='comments-area'><article class='comment-body'>Nice!</article></div>") == "Title\nBody"


def test_deep_pages_are_read_whole():
    deep = "<div>" * 50_000 + "<aside>Aside<div>More</div></aside><b>Deep" + "</div>" * 50_000
    assert main_text(f"<body><article><p>First</p>{deep}<p>Last</p></article></body>") == "First\nDeep\nLast"
    assert main_text("<article>" + "<b>" * 50_000 + "One" + "</i>" * 50_000 + "<p>Two</article>Three") == "One\nTwo"


def test_template_of_a_host_goes(spark):
    rows = [(k, f"https://a.example/{k}", plain(k)) for k in range(9)]
    rows += [(20, "https://b.example/", plain(20)), (21, None, None), (22, "x", ""), (23, "https://a.example/x", ARTICLE), (24, "https://a.example/y", "<p>" * 5000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.row.page_id: r.main_text for r in extract_main_text(pages).collect()}
    assert all(found[k] == f"Story {k} begins\nand ends {k}." for k in range(9))
    assert found[20].startswith("Welcome to us\nStory 20") and found[21] == found[22] == ""
    assert found[23].startswith("Title & more") and found[24] == "deep"
    assert extract_main_text(pages.limit(0)).collect() == []


def test_notices_repeated_inside_articles_go(spark):
    def page(k, notice="We work with partners."):
        own = "".join(f"<p>Part {i} of story {k} is told here.</p>" for i in range(k % 5 + 1))
        return f"<body><article><h1>Story {k}</h1>{own}<div class='box-7'>{notice}</div><p>The end of {k}.</p></article></body>"

    copies = ["<body><article><p>One long report that many pages repeat.</p></article></body>"] * 9
    edited = [f"<body><article><p>One long report that many pages repeat.</p><p>Seen {k}</p></article></body>" for k in range(9)]
    rows = [(k, "https://a.example/", page(k)) for k in range(50)]
    rows += [(100 + k, "https://b.example/", html) for k, html in enumerate(copies)]
    rows += [(200 + k, "https://c.example/", html) for k, html in enumerate(edited)]
    found = {r.row.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k].startswith(f"Story {k}\nPart 0") and found[k].endswith(f"here.\nThe end of {k}.") for k in range(50))
    assert all(found[100 + k] == "One long report that many pages repeat." for k in range(9))
    assert all(found[200 + k] == f"One long report that many pages repeat.\nSeen {k}" for k in range(9))


def test_every_layout_of_a_host_has_its_template(spark):
    def page(k):
        menu = "".join(f"<p>Choice {i} of layout {k % 4}</p>" for i in range(60))
        return f"<body><div class='look-{'abcd'[k % 4]} n{k}'>{menu}<p>Story {k} {'is long ' * (k // 39 * 40_000)}</p></div></body>"

    pages = spark.createDataFrame([(k, "https://a.example/", page(k)) for k in range(40)], "page_id long, url string, html string")
    found = {r.row.page_id: r.main_text for r in extract_main_text(pages).collect()}
    assert all(found[k] == f"Story {k}" for k in range(39))
    assert found[39].startswith("Story 39 is long") and "Choice" not in found[39]


def test_site_headers_adverts_and_comments_go():
    page = "<body><header>Site</header><header style='display:none'>Unseen</header>{}<p>Text</p></body>"
    for name in ("ad-slot", "newsletter-signup", "reader-comments"):
        assert main_text(page.format(f"<div class='{name}'>More</div>")) == "Text"
    assert main_text("<body><section><header><h1>Title</h1></header><p>Text</p></section></body>") == "Title\nText"
    assert main_text("<article><header hidden>Unseen</header><p>Text</p></article>") == "Text"


def test_malformed_tags_lose_no_text_and_take_linear_time():
    assert main_text("<p><a title=Bob's>hello</a> lost text</p><p>it's fine</p>") == "hello lost text\nit's fine"
    assert main_text("<p title='a > b' class = x>One</p><p data-x=\" class='menu' \">Two</p>") == "One\nTwo"
    begin = time.monotonic()
    for part in ("<a ", "<a b='", "<script</script", "<![CDATA[", "<!--", "<", "</p", "<div><header>"):
        assert "Text" in main_text("<p>Text</p>" + part * (1_000_000 // len(part)))
    assert time.monotonic() - begin < 60


def grown(depth):
    """A random forest of nested (label, nodes below)."""
    return tuple((random.choice("ab"), grown(depth - 1) if depth and random.random() < 0.5 else ()) for _ in range(random.randrange(1, 4)))


def outline(forest, depth=0, out=None):
    out = out or Outline([], [], [])
    for label, below in forest:
        for column, value in zip(out, (depth, ord(label), 0 if below else random.randrange(1, 4)), strict=True):
            column.append(value)
        outline(below, depth + 1, out)
    return out


@cache
def most_in_common(a, b):
    if not a or not b:
        return 0
    best = max(most_in_common(a[1:], b), most_in_common(a, b[1:]))
    return max(best, 1 + most_in_common(a[0][1], b[0][1]) + most_in_common(a[1:], b[1:])) if a[0][0] == b[0][0] else best


def test_tree_matching_equals_brute_force(monkeypatch):
    random.seed(1)
    for cells in (module.CELLS, 2):
        monkeypatch.setattr(module, "CELLS", cells)
        for _ in range(300):
            a, b = grown(3), grown(3)
            page, wrapper, trees = outline(a), outline(b), Trees()
            found = trees.aligned(page, wrapper)
            assert len(found) == len(set(found.values())) == most_in_common(a, b)
            assert all(page.label[i] == wrapper.label[j] and page.depth[i] == wrapper.depth[j] for i, j in found.items())
            both = trees.merged(wrapper, page)
            assert len(both.depth) == len(page.depth) + len(wrapper.depth) - len(found)
            assert len(trees.aligned(page, both)) == len(page.depth) and len(trees.aligned(wrapper, both)) == len(wrapper.depth)


def test_wrapper_tells_equal_elements_apart_by_their_order(spark):
    def page(k):
        own = "".join(f"<p>Part {i} of story {k}</p>" for i in range(k % 4 + 1))
        return f"<body><div>Our paper</div><div>{own}</div><div>Write to us</div><div>Printed on day {k}</div></body>"

    rows = [(k, f"https://a.example/{k}", page(k), "x", "y") for k in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main_text string, layout string")
    for row in extract_main_text(pages).collect():
        k = row.row.page_id
        assert row.main_text.split("\n") == [*(f"Part {i} of story {k}" for i in range(k % 4 + 1)), f"Printed on day {k}"]


def test_wrapper_comes_from_every_whole_page(spark):
    def page(k):
        notes = "".join(f"<{'ul' if k >> i & 1 else 'dl'}>Entry {i} of {k}</{'ul' if k >> i & 1 else 'dl'}>" for i in range(11))
        rare = "<section>Kept by our archive</section>" if k % 300 == 7 else ""
        return f"<body><h1>Story {k}</h1>{notes}{rare}</body>"

    def long(k):
        lines = "".join(f"<p>Line {i} of {k}</p>" for i in range(300))
        return f"<body>{lines}<h2>Half of it is told</h2>{lines}</body>"

    rows = [(k, "https://a.example/", page(k)) for k in range(1500)] + [(2000 + k, "https://b.example/", long(k)) for k in range(4)]
    found = {r.row.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k].split("\n") == [f"Story {k}", *(f"Entry {i} of {k}" for i in range(11))] for k in range(1500))
    assert all(found[2000 + k].split("\n") == [f"Line {i} of {k}" for i in range(300)] * 2 for k in range(4))
