from shoplens.llm.html_text import extract_text
from shoplens.llm.wrappers import Slot, fold_repeats, infer, slots_of


def run(spark, rows):
    docs = spark.createDataFrame([(i, u, h, "clash") for i, (u, h) in enumerate(rows)], "page_id bigint, url string, html string, text string")
    got = extract_text(docs.repartition(3)).collect()
    assert all(r.text == "clash" for r in got)
    return [r.main_text for r in sorted(got, key=lambda r: r.page_id)]


def test_article_without_what_stands_beside_it(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head>
    <body class="has-sidebar"><nav><ul><li><a href="/x">Menu</a></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
    <article data-x="a>b"><h1>The  title</h1><p><b>One &amp; two<br>three &lt;p&gt;<p>A <i>lea</i>ning\n word &eacute;</p><ul><li>x<li>y</ul>
    <form>Name <input></form><div class='post-comments'><p>First!</p></div><p>5 < 6</p></article><footer>&copy; me</footer>"""
    want = "The title\nOne & two three <p>\nA leaning word é\nx\ny\n5 < 6"
    assert run(spark, [("http://a.b/c", page), ("http://a.b/d", page), ("x", None), (None, ""), (None, "<p></p>")]) == [want, want, "", "", ""]


def test_page_without_article_loses_lines_that_its_host_repeats(spark):
    def page(k, extra=""):
        lines = "".join(f"<p>line {k} {i}</p>" for i in range(k))
        return f"<div><span>Welcome to us</span></div>{extra}<div><h2>Head {k}</h2>{lines}</div><div><em>All rights</em></div>"

    got = run(spark, [("http://h/1", page(1)), ("http://h/2", page(2)), ("http://h/3", page(3, "<table><tr><td>once</table>")), ("http://alone/", page(1))])
    assert got[0] == "Head 1\nline 1 0" and got[1] == "Head 2\nline 2 0\nline 2 1"
    assert got[2] == "once\nHead 3\nline 3 0\nline 3 1\nline 3 2"
    assert got[3] == "Welcome to us\nHead 1\nline 1 0\nAll rights"


def test_names_on_wrappers_and_headings_do_not_hide_the_article(spark):
    pages = {
        '<div class="layout has-sidebar"><article><p>Hello world</p></article></div>': "Hello world",
        '<div class="sidebar"><main><p>Hello</p></main><p>no</p></div>': "Hello",
        '<article><h2 id="related-work">Related work</h2><p id="search-costs">Costs</p><h2 class="section-header">Next</h2><h3 id="comments">On comments</h3></article>': "Related work\nCosts\nNext\nOn comments",
        "<header>Site</header><article><header><h1>Title</h1></header><p>Body</p><footer>no</footer></article>": "Title\nBody",
        "<article><p>A teaser</p></article><div><p>The real body is longer</p><p>and goes on.</p></div>": "The real body is longer\nand goes on.",
        "<aside><article><p>Read this too</p></article></aside><div><p>Body</p></div>": "Body",
        '<article><p>Body</p><div class="cookie-notice">no</div><div id="ads">no</div><div class="x comments">no</div></article>': "Body",
    }
    assert run(spark, [(f"http://host{i}/", page) for i, page in enumerate(pages)]) == list(pages.values())


def test_rare_templates_of_a_large_host_lose_its_fixed_lines_too(spark):
    """Eighty templates, one page or two each, with the same line of notice in front."""
    extra = ["<hr>", "<table><tr><td></td></tr></table>", "<dl><dt></dt></dl>", "<figure></figure>", "<pre></pre>", "<center></center>", "<section></section>"]

    def page(k):
        return "<div><b>Welcome to us</b></div>" + "".join(e for i, e in enumerate(extra) if k >> i & 1) + f"<div><p>Story {k}</p><p>of {k} words</p></div>"

    assert run(spark, [("http://large/", page(k)) for k in range(80)]) == [f"Story {k}\nof {k} words" for k in range(80)]


def test_long_groups_are_seen_to_repeat():
    group = [f"t{i}" for i in range(40)]
    folded = fold_repeats(["a", *group * 3, "b", *group])
    assert folded.tokens == ["a", *group, "b", *group] and folded.places[41:43] == [1, 2] and folded.places[-1] == 81


def test_repeated_and_optional_groups():
    a = fold_repeats("ul li # /li li # /li li # /li /ul p # /p".split())
    assert a.tokens == "ul li # /li /ul p # /p".split() and a.places == [0, 1, 2, 3, 1, 2, 3, 1, 2, 3, 4, 5, 6, 7]
    b = fold_repeats("ul li # /li /ul hr p # /p".split())
    wrapper = infer([a.tokens, b.tokens])
    assert wrapper[5] == Slot("hr", True) and sum(s.optional for s in wrapper) == 1
    assert slots_of(wrapper, a.tokens) == [0, 1, 2, 3, 4, 6, 7, 8]


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
