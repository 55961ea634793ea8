import time

from netsentry.llm.html_extraction import extract_text, main_text

PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">the home</a></nav>
<div class="ad">Buy the best of it.</div><article><h1>Fish &amp; chips</h1><p><b>The  cat sat on the mat.<br><p>Yes.</p>
<p>It is <a href="/x">linked</a> to the sea.</p></article><div id="comments"><p>I like the page.</p></div>
<ul><li><a href="/a">More of the same</a></li></ul><footer>&copy; of the site</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == "Fish & chips The cat sat on the mat. Yes. It is linked to the sea."
    assert main_text("<p>Short.") == "Short."


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "u", "", "x"), (2, "u", "<p>a", "x"), (2, "u", "<p>a", "x")],
                                  "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_text(pages).collect()), key=str)
    assert got == [(1, None, "", 0), (2, "u", "a", 1), (2, "u", "a", 1), (None, "u", "", 0)]
    assert extract_text(pages.limit(0)).count() == 0


def test_wrappers_do_not_hide_the_main_text():
    story = "The story of the town is long and it was told to all of the people who lived in it for many years."
    reply = "This is a reply to the story and it is long enough to look like a part of the text of the page."
    for wrapper in ("<div class='layout has-sidebar'>", "<form>", "<div id='social'>"):
        end = "</form>" if wrapper == "<form>" else "</div>"
        for tag in ("article", "main", "div"):
            assert main_text(f"{wrapper}<{tag}><p>{story}</p></{tag}>{end}") == story
            assert main_text(f"<{tag}>{wrapper}<p>{story}</p>{end}</{tag}>") == story
    comments = f"<div class='comments'><article><p>{reply}</p></article></div>"
    assert main_text(f"<article><p>{story}</p></article>{comments}") == story
    assert main_text(f"<article><p class='share'>Share<p>{story}</p></article>") == story


def test_malformed_markup_costs_no_text():
    long = "A sentence of the article that is long enough to be one of its paragraphs, for sure."
    for odd in ("<![foo", "<![ x", "<![CDATA[ y ]]>", "<!x", "</ z", "<a name=top>", "<a href='#'>"):
        page = f"<article><p>{long}</p>{odd}</p><p>{long}</p></article>"
        assert main_text(page).endswith(long), odd


def test_linked_text_and_headlines_of_the_article_stay():
    long = "A sentence of the article that is long enough to be one of its paragraphs, for sure."
    page = (f"<header>Site</header><article><header><h1 class='section-header'>Head</h1></header><p>{long}</p>"
            f"<ul><li><a href='x'>Source one</a><li><a href='y'>Source two</a></ul><h2 id='social-policy'>Policy</h2>"
            f"<footer>Foot</footer></article><ul><li><a href='z'>Elsewhere</a></ul>")
    assert main_text(page) == f"Head {long} Source one Source two Policy"


def test_time_grows_with_the_page():
    def seconds(n):
        start = time.process_time()
        main_text("<ul>" + "<li>item<b>" * n)
        return time.process_time() - start

    assert seconds(40_000) < 12 * max(seconds(10_000), 0.01)
