import time

from tracestats.llm.main_text import article_text, extract_articles

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p>";</script></head>
<body class="has-sidebar"><nav><a href="/">Home</a></nav><div class="cookie-notice">Accept, please, all, of, it</div>
<div id="page"><div class="post"><h1>A  heading</h1><p>First &amp; best,
 one, two, three.<p>Unclosed <b>bold</b> text<br>goes on, here.</p><ul><li>point<li>other</ul></div>
<div class="comments"><p>Nice, very, nice, I, think, so, too, really</p></div></div>
<aside>Ads</aside><footer>&copy; me</footer></body></html>"""


def test_keeps_the_article_and_drops_the_furniture():
    want = "A heading\nFirst & best, one, two, three.\nUnclosed bold text goes on, here.\npoint\nother"
    assert article_text(PAGE) == want


def test_siblings_with_points_belong_to_the_article():
    links = "<div>" + "<a href=x>link, link</a> " * 5 + "</div>"
    page = f"<body><div><p>one, two, three, four</p></div><div><p>five, six, seven</p></div>{links}</body>"
    assert article_text(page) == "one, two, three, four\nfive, six, seven"


def test_text_around_the_best_element_is_kept():
    entry = "".join(f"<p>paragraph {k}, with, some, commas</p>" for k in range(10))
    post = f"<h1><a href=/>Title</a></h1><p>A long lead</p><div class=entry>{entry}</div><p>closing</p>"
    short = "<section><h2>More</h2><ul><li>short</ul></section>"
    links = "<ul><li><a href=a>one</a><li><a href=b>two</a></ul>"
    want = ["Title", "A long lead", *(f"paragraph {k}, with, some, commas" for k in range(10)), "closing", "More", "short"]
    page = f"<body><div class=site-footer>Imprint</div>{links}<div id=page><div class=post>{post}</div>{short}</div></body>"
    assert article_text(page).split("\n") == want


def test_head_ends_where_the_body_starts():
    head = "<html><head><title>No</title><noscript><img src=x></noscript><meta charset=utf-8>"
    for body in ("<body><p>one</p>two", "<p>one</p>two", "<span>one</span><div>two</div>", "one<p>two"):
        assert article_text(head + body) == "one\ntwo", body


def test_wrappers_of_the_page_are_no_furniture():
    text = "<h1>Title</h1><p>one, two, three</p><p>four, five, six</p>"
    want = "Title\none, two, three\nfour, five, six"
    extra = "<div class=comments><p>so, many, more, commas, than, the, text, has, in, all, its, lines</p></div>"
    for name in ("content has-sidebar", "social-science", "content widget"):
        assert article_text(f"<div class='{name}'>{text}{extra}</div><div class=sidebar>Ads</div>") == want, name
    header = "<div class=entry-header><h1>Title</h1></div>"
    assert article_text(f"<div class=post>{header}{text[14:]}<div class=post-comments>So nice</div></div>") == want
    search = "<div><form>Search</form></div>"
    assert article_text(f"<body><form action=/page.aspx>{text}{extra}<div class=footer>Imprint</div></form></body>") == want
    assert article_text(f"<body>{search}{text}</body>") == want


def test_furniture_longer_than_the_article_stays_out():
    long = "<div class=sidebar><p>a, b, c, d, e, f, g</p><p>a, b, c, d, e, f, g</p></div>"
    assert article_text(f"<form><article><p>short</p></article>{long}</form>") == "short"
    assert article_text(f"<div class=sidebar><article>x</article></div><div class=widget>{'<p>a, b, c</p>' * 2}</div>") == "a, b, c\na, b, c"


def test_whole_article_element_is_kept():
    page = "<article><section><p>a, b, c, d, e</p></section><section><p>f</p><form>g</form></section></article><p>h</p>"
    assert article_text(page) == "a, b, c, d, e\nf"


def test_broken_and_cut_off_markup():
    assert article_text(None) == article_text("") == article_text("<div></div>") == ""
    assert article_text("plain &lt;text&gt; &am") == "plain <text> &am"
    assert article_text("<p>one</div><p>two</p></section>three") == "one\ntwo\nthree"
    assert article_text("<p>one <b") == article_text("<p>one <a href='x") == "one" and article_text("<p>a < b") == "a < b"


def test_time_grows_with_the_page_only():
    begun = time.process_time()
    article_text("<div>x" * 20000 + "</table></div>" * 20000)
    article_text("<li><div>" * 20000 + "x")
    article_text("<" * 100000)
    assert time.process_time() - begun < 20


def test_columns_rows_and_empty_table(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (1, PAGE, "old"), (2, None, "old")], "page_id int, html string, text string")
    found = sorted((r["page_id"], len(r["text"]) > 0) for r in extract_articles(pages).collect())
    assert found == [(1, True), (1, True), (2, False)]
    assert extract_articles(pages.limit(0)).collect() == []


def test_comments_and_adverts_under_longer_names_stay_out():
    text = "<h1>Title</h1><p>one, two, three</p><p>four, five, six</p>"
    for name in ("comment-thread", "user-comments", "ad-slot", "newsletter-signup", "sponsored-content", "x ad_unit"):
        for page in (f"<article>{text}<div class='{name}'><p>So nice</p></div></article>", f"<div>{text}</div><div id='{name}'>So nice</div>"):
            assert article_text(page) == "Title\none, two, three\nfour, five, six", page
    for name in ("no-comments", "has-ads", "ad-free-reading with-comments"):
        assert article_text(f"<div class='{name}'>{text}</div>").startswith("Title\none"), name


def test_header_of_the_article_holds_its_title():
    text = "<p>one, two, three</p>"
    for header in ("<header class=entry-header><h1>Title</h1></header>", "<header class=header><div><h2>Title</h2></div></header>"):
        assert article_text(f"<header><h1>Site</h1></header><article>{header}{text}</article>") == "Title\none, two, three"
    assert article_text(f"<article><header>Share this</header>{text}</article>") == "one, two, three"


def test_a_comment_that_never_ends_hides_the_rest():
    assert article_text("<p>one</p><!-- a --><p>two</p><!-- <p>three</p> <!-- four") == "one\ntwo"
    assert article_text("<script>var a = '<!--';</script><p>one</p><style><!-- p {}</style><p>two</p>") == "one\ntwo"
    assert article_text("<!--" * 50_000 + "-->" + "<p>one</p>" + "<!--" * 50_000) == "one"
