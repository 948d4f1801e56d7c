from tillroll.llm import wrappers


def page(title, paragraphs, extra="", menu="Home"):
    body = "".join(f"<p>{p}" for p in paragraphs)
    return f"""<!DOCTYPE html><html><head><title>{title}</title><script>var a = "</p><div>";</script></head><body>
    <div class="topnav"><ul><li>{menu}<li>About</ul></div><header><h1>Site</h1></header>
    <div class="wrap"><div id="post-{len(title)}"><h1>{title}</h1>{body}{extra}</div>
    <div class="comments"><p>Comment on {title} that goes on for longer than the article itself does</div></div>
    <form><label>Mail</label></form><footer>&copy; {title}</footer>"""


PAGES = [
    page("One &amp; only", ["First  text<br>of it", "Second <b>text</b> here"]),
    page("Another", ["A single paragraph"], "<blockquote>Said someone</blockquote>"),
    page("Third", ["x &lt;b&gt; y", "z", "zz"], "<div class='share'>Tweet</div>"),
]


def test_wrapper_generalises_its_pages():
    wrapper = wrappers.infer(PAGES)
    text = wrappers.expression(wrapper)
    assert "(<p>" in text and ")+" in text and "(<blockquote>#</blockquote>)?" in text.replace("Said\\ someone", "#") and "<h1>#</h1>" in text
    assert wrappers.article_path(wrapper) == "html>body>div.wrap>div.post-"


def test_extraction(spark):
    rows = [(k, "http://a.example/" + str(k), p, "u") for k, p in enumerate(PAGES)]
    rows += [(7, None, "<p>Loose text", "u"), (8, "no url", None, "u"), (9, "http://b.example", "", "u"), (10, "http://A.example/x", "<html><body><main>Other layout</main>", "u")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in wrappers.extract(pages).collect()}
    assert got == {
        0: "One & only\nFirst text of it\nSecond text here",
        1: "Another\nA single paragraph\nSaid someone",
        2: "Third\nx <b> y\nz\nzz",
        7: "Loose text",
        8: "",
        9: "",
        10: "Other layout",
    }
    assert wrappers.extract(pages.limit(0)).count() == 0


def test_marks_that_are_no_furniture():
    article = "<article><h2 id='social-impact'>Impact</h2><p>Text of it<section id='related-work'><h3 id=comments>Work</h3><p>More</section></article>"
    text = "Impact\nText of it\nWork\nMore"
    for around in ("div class='layout has-sidebar'", "div class=no-sidebar", "div class='widget'", "form id=aspnet"):
        html = f"<body><{around}>{article}</{around.split()[0]}><div class='ad-1'>Buy</div></body>"
        assert wrappers.main_text(html, None) == text
    comments = "<div class=comments><article>A comment that is longer than the text of the page</article></div>"
    assert wrappers.main_text(f"<body>{article}{comments}</body>", "body") == text
    assert wrappers.main_text("<body><div class=post><p>A text without an article element</div><div class=related><article>Teaser</article></div>", "body") == "A text without an article element"


def test_long_and_deep_pages():
    long = "<article>" + "<p>word" * 100_000 + "</article>"
    assert wrappers.main_text(long, None).count("\n") == 99_999
    assert wrappers.main_text("<div>" * 5000 + "deep", None) == "deep"
    assert wrappers.main_text("<a title='" + "x" * 100_000, None) == wrappers.main_text("<a title='" + "x" * 100_000, None)


def test_pages_inside_a_form():
    """As some site builders write them; a search form stays out."""
    search = "<form action=/find><label>Search the site</label></form>"
    html = f"<body>{search}<form id='aspnetForm'><div class=nav>Menu</div><div id=content><h1>Title</h1><p>The text of the page</div></form></body>"
    assert wrappers.main_text(html, None) == "Title\nThe text of the page"


def test_depth_changes_nothing():
    inner = "<nav><div>Menu</div><p>entry</nav><p>Some text<div class=ad><b>Buy</b></div><p>More"
    for depth in (0, 10, 148, 149, 150, 400):
        assert wrappers.main_text("<div>" * depth + inner + "</div>" * depth + "<footer>End</footer>", None) == "Some text\nMore", depth


LAYOUTS = {
    "plain": "<nav>Menu {n}</nav><article><h1>{t}</h1>{p}<p>Read this story in our app</p></article><footer>{n}</footer>",
    "boxes": "<div class=top><ul><li>Home<li>{n}</ul></div><div class=wrap><div class=post><h1>{t}</h1>{p}</div><div class=sidebar>{n} more</div></div>",
    "form": "<form id=aspnet><div class=menu>{n}</div><div id=main-content><h1>{t}</h1>{p}</div></form><div class=cookies>We use cookies</div>",
    "table": "<table><tr><td class=navigation>Home {n}<td class=text><h1>{t}</h1>{p}<p>Never miss a story: subscribe</table>",
    "comments": "<main><h1>{t}</h1>{p}</main><section class=comments><p>{n} said: {t} is the best of all that I read today and yesterday</section>",
}


def test_accuracy_on_several_layouts(spark):
    """Made-up pages: every host has one layout, and all its pages but for their texts are alike."""
    rows, expected = [], {}
    for h, layout in enumerate(LAYOUTS.values()):
        for n in range(12):
            lines = [f"Title {n} of {h}", *[f"Paragraph {k} of page {n} says {'word ' * (n + k + 3)}end" for k in range(2 + n % 3)]]
            expected[100 * h + n] = "\n".join(lines)
            html = layout.format(n=n, t=lines[0], p="".join(f"<p>{x}</p>" for x in lines[1:]))
            rows.append((100 * h + n, f"http://host{h}.example/{n}", f"<html><body>{html}</body></html>"))
    got = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    wrong = {k: got[k] for k in expected if got[k] != expected[k]}
    assert not wrong, wrong
