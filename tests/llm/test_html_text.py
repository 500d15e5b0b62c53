"""Main texts of small made-up pages."""

from pyspark.sql import functions as F

from blockwise.llm import html_text

CHROME = '<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Menu</a></nav><div class="cookie-notice">Accept?</div>'


def test_article_text():
    page = CHROME + "<article><header><h1>Head &amp; line</h1></header><p>One\n  <b>two</b>three<br>four<p>R&eacute;sum&#233;<script>x('</p>')</script></p><form>Go</form></article><section id=comments>Me too</section><footer>Foot"
    assert html_text.extract(page, None) == "Head & line\n\nOne twothree four\n\nRésumé"


def test_elements_without_end_tags():
    page = '<head><title>T</title><body><article><hr class="share"><input class="search">One<p class="notice">Notice<p>Two<ul><li class="share">Share<ul><li>it</ul><li>Three</ul></article>'
    text = html_text.extract(page, None).split("\n\n")
    assert [x for x in text if x not in ("Notice", "Share", "it")] == ["One", "Two", "Three"]


def test_class_words_of_the_body_and_article_hide_nothing():
    assert html_text.extract('<body class="single right-sidebar"><article class="post has-comments"><p>One</article>', None) == "One"


def _texts(spark, pages):
    rows = [(i, f"http://host.org/{i}", page) for i, page in enumerate(pages)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.main_text.split("\n\n") for r in sorted(found)]


def _story(i, n=30):
    return " ".join(f"w{i * 7 + k * k}" for k in range(n))


def test_class_words_hide_no_body_or_article(spark):
    page = '<body class="single right-sidebar"><article class="post has-comments"><p>{}</p><div class="share">Tell {} friends</div></article>'
    assert _texts(spark, [page.format(_story(i), i) for i in range(8)]) == [[_story(i)] for i in range(8)]
    assert html_text.extract(page.format("One", 2), None) == "One"


def test_text_of_the_template_is_removed(spark):
    page = '<body><div class="left"><p>Home of all the news</p><p>About the people here</p></div><div class="text"><p>{}</p><p>Please share the page</p><p>{}</p></div>'
    pages = [page.format(_story(i) + " the" * (i % 3), _story(i + 50)) for i in range(8)]
    assert _texts(spark, pages) == [[_story(i) + " the" * (i % 3), _story(i + 50)] for i in range(8)]


def test_all_slots_and_other_layouts_are_kept(spark):
    page = '<body><{0} class="intro"><p>{1}</p></{0}><{0} class="story"><p>{2}</p></{0}>'
    for tag in ("article", "div"):
        pages = [page.format(tag, _story(i), _story(i + 50)) for i in range(9)] + [f'<body><section class="other"><p>{_story(99)}</p></section>']
        assert _texts(spark, pages) == [[_story(i), _story(i + 50)] for i in range(9)] + [[_story(99)]]


def test_template_of_a_host_with_many_pages(spark):
    page = '<body><div class="text"><p>{}</p><p>Please share the page</p></div>'
    assert _texts(spark, [page.format(_story(i)) for i in range(400)]) == [[_story(i)] for i in range(400)]


def test_copies_of_a_page_are_no_template(spark):
    assert _texts(spark, [f"<body><div><p>{_story(1)}</p><p>{_story(2)}</p></div>"] * 9) == [[_story(1), _story(2)]] * 9


def test_template_finds_the_text_without_an_article(spark):
    rows = [(i, f"http://Host.org/{i}", f'{CHROME}<div class="story"><h2>Title {i}</h2><p>{"Text " * (20 + i)}</p></div><div class="tail">{i} views</div></body>', 1) for i in range(12)]
    rows += [(20, None, None, 1), (21, "x", "", 1), (22, "http://one.org", "plain &lt; text", 1), (23, "http://host.org/odd", "<p>No template</p>", 1)]
    got = {r.page_id: r.main_text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, main_text int")).collect()}
    assert got[3] == "Title 3\n\n" + " ".join(["Text"] * 23)
    assert [got[i] for i in (20, 21, 22, 23)] == ["", "", "plain < text", "No template"]


def test_empty_table(spark):
    assert html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def texts_of(spark, pages):
    rows = spark.createDataFrame([(f"https://made.up/{i}", page) for i, page in enumerate(pages)], "url string, html string")
    return [r.main_text for r in html_text.main_text(rows).orderBy("url").collect()]


def test_headings_that_articles_share_stay(spark):
    """Pages made up for the test."""
    page = "<html><body><div class='menu'>Home News</div><article><h2>Summary</h2><p>story {0} of day {0}x</p><h2>Details</h2><p>more about {0}y and {0}z</p></article></body></html>"
    found = texts_of(spark, [page.format("abcdefgh"[i] * 9) for i in range(8)])
    assert all(t.startswith("Summary\n\nstory") and "\n\nDetails\n\nmore" in t and "Home" not in t for t in found)


def test_comments_and_adverts_go_from_a_host_with_one_page(spark):
    page = "<body><article><p>The story.</p><div class='comments'>first!</div><div class='advert'>Buy now</div></article></body>"
    assert texts_of(spark, [page]) == ["The story."]


def test_short_introductions_outside_an_article_stay(spark):
    page = "<body><div class='intro'>Intro {0}</div><div class='story'><p>{1}</p></div></body>"
    found = texts_of(spark, [page.format("abcdefgh"[i] * 5, " ".join(f"{'abcdefgh'[i]}{k}" for k in range(200))) for i in range(8)])
    assert all(t.startswith("Intro ") for t in found)


def test_template_is_judged_by_all_pages(spark):
    """Made-up pages: those with low hashes, which a sample by hash would take, lack a line of the template."""
    page = '<body><div class="text"><p>{}</p>{}</div>'
    rows = [(f"http://host.org/{i}", page.format(_story(i), "<p>Please share the page</p>"), page.format(_story(i), ""), _story(i)) for i in range(1000)]
    pages = spark.createDataFrame(rows, "url string, with string, without string, story string")
    low = F.pmod(F.xxhash64(F.lit("host.org"), "with"), F.lit(1 << 30)) / (1 << 30) < 0.128
    pages = pages.select("url", "story", F.when(low, F.col("without")).otherwise(F.col("with")).alias("html"))
    assert html_text.main_text(pages).filter("main_text <> story").isEmpty()


def test_words_rare_in_some_batches_are_counted_on_all_pages(spark):
    """Made-up pages: a line of the template is on nine pages in ten, but on none of one partition."""
    page = '<body><div class="text"><p>{}</p>{}</div>'
    rows = [(f"http://host.org/{i}", page.format(_story(i), "<p>Please share the page</p>" * (i >= 10)), _story(i)) for i in range(100)]
    pages = spark.createDataFrame(spark.sparkContext.parallelize(rows, 10), "url string, html string, story string")
    assert html_text.main_text(pages).filter("main_text <> story").isEmpty()
