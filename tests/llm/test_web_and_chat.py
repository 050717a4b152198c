"""Page texts, URL verdicts and chat texts on small made-up tables."""

from collections import Counter

from pyspark.sql import functions as F

from liveviews.llm.chat_format import chat_texts
from liveviews.llm.html_text import extracted, read_page, shared_lines
from liveviews.llm.url_filter import judged, likeliest_words


def test_article_text(spark):
    html = (
        "<html><head><title>No</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
        "<article><h1>A &amp; B</h1><script>var t='</p>';</script><p>One  <b>two<br>three<p>Caf&eacute;</p>"
        "<div class=comments><p>First!</p></div></article><footer>End</footer>"
    )
    rows = [(1, "http://a.org/1", html), (2, None, None), (3, "http://a.org/2", ""), (3, "http://a.org/2", "")]
    found = extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: (r.text, r.n_chars) for r in found}
    assert len(found) == 4 and texts == {1: ("A & B\nOne two three\nCafé", 24), 2: ("", 0), 3: ("", 0)}


def test_unwanted_names_hide_no_article():
    story = "<article class='post tag-search'><div class='entry-header'><h1>Title</h1></div><p>Text</p></article>"
    pages = {
        f"<div class='has-sidebar'>Menu {story}</div>": ["Title", "Text"],
        f"<div class='widget'>Menu {story}</div><p>End</p>": ["Title", "Text"],
        "<main class='search'><p>Text</p><section id='related-work'>More</section></main>": ["Text", "More"],
        "<article class='related'>Text</article>": ["Text"],
        f"{story}<div id='comments'><article>First!</article></div>": ["Title", "Text"],
        "<main><p>Text</p><div class='comments'><article>First!</article></div></main>": ["Text"],
        "<div class='big AD'>Buy</div><p>Text <span class='share'>Send</span> on</p>": ["Text on"],
    }
    assert {html: read_page(html).lines for html in pages} == pages


def test_unclosed_elements_end_at_the_next_of_their_kind():
    pages = {
        "<article><p class='ad'><b>Buy<br><p>Real text</p><p>More</article>": ["Real text", "More"],
        "<ul><li class='ad'><p><i>Buy<li>One<ul><li>Two</ul></ul>": ["One", "Two"],
        "<table><tr class='ad'><td><div>Buy<tr><td>One<td>Two</table>": ["One", "Two"],
        "<div class='ad'><p>Buy<div><p>now</div></div><p>Text": ["Text"],
    }
    assert {html: read_page(html).lines for html in pages} == pages


def test_pages_without_article_lose_the_lines_of_their_neighbour(spark):
    page = "<body><div>My site</div><p>{}</p><p>{}</p><div>All rights reserved</div>"
    rows = [(i, f"http://a.org/n/{i}", page.format(f"Story {i}", f"More {i}")) for i in range(5)]
    rows.append((9, "http://b.org/", page.format("Alone", "here")))
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        texts = {r.page_id: r.text for r in extracted(frame).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [texts[i] for i in range(5)] == [f"Story {i}\nMore {i}" for i in range(5)]
    assert texts[9] == "My site\nAlone\nhere\nAll rights reserved"


def test_template_lines_go_whatever_stands_beside_a_page(spark):
    page = "<body><div>My site</div>{}<div>All rights reserved</div>"
    story = "<p>Story {}</p>"
    copies = [(i, f"http://a.org/a/{i}", page.format(story.format("A"))) for i in range(5)]
    copies += [(i, f"http://a.org/b/{i}", page.format(story.format("B"))) for i in range(5, 9)]
    marked = [(i, f"http://b.org/{i}", page.format(f"<article>{story.format(i)}</article>")) for i in (20, 22)]
    beside_marked = (21, "http://b.org/21", page.format(story.format(21)))
    beside_empty = [(30, "http://c.org/1", page.format("One")), (31, "http://c.org/2", ""), (32, "http://c.org/3", page.format("Two"))]
    rows = [*copies, *marked, beside_marked, *beside_empty]
    expected = {i: "Story A" if i < 5 else "Story B" for i in range(9)} | {i: f"Story {i}" for i in (20, 21, 22)}
    expected |= {30: "One", 31: "", 32: "Two"}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for partitions in (1, 3, 40):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            found = extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
            assert len(found) == len(rows) and {r.page_id: r.text for r in found} == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_marked_elements_that_the_next_page_has_too_are_no_article(spark):
    notice = "<article><h2>Join our club</h2><p>Members read more.</p></article>"
    page = "<body>" + notice + "<article><h1>Story {}</h1><p>Our reporter was there.</p></article></body>"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(3)]
    # One article under two addresses, with a menu that differs, stays whole.
    rows += [(i, f"http://b.org/{i}", f"<div>Menu {i}</div><article><p>Same story</p></article>") for i in (5, 6)]
    found = {r.page_id: r.text for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {i: f"Story {i}\nOur reporter was there." for i in range(3)}
    assert found == expected | {5: "Same story", 6: "Same story"}


def test_differencing_finds_the_article_without_its_marks(spark, data_root):
    """The given pages once with their article marked and once with plain ``div`` elements everywhere."""
    pages = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet")).select("page_id", "url", "html")
    plain = F.regexp_replace("html", r"<(/?)(article|nav|footer|header|aside|main)\b[^>]*>", "<$1div>")
    plain = F.regexp_replace(plain, r"<div [^>]*>", "<div>")
    marked = {r.page_id: Counter(r.text.split()) for r in extracted(pages).collect()}
    found = {r.page_id: Counter(r.text.split()) for r in extracted(pages.withColumn("html", plain)).collect()}
    words = sum(text.total() for text in marked.values())
    assert sum((marked[i] & found[i]).total() for i in marked) > 0.9 * words
    assert sum((found[i] - marked[i]).total() for i in marked) < 0.01 * words
    assert sum(found[i] == marked[i] for i in marked) > 0.9 * len(marked)


def test_longest_common_lines():
    assert shared_lines(list("xaybzc"), list("abc")) == {1, 3, 5}
    assert shared_lines([], ["a"]) == shared_lines(["a"], []) == set()


def test_url_verdicts(spark):
    urls = {
        "https://Www.Example.org/es/1?x#y": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://casinowin.example.net/en/1": ("casinowin.example.net", "/en/1", None, "block"),
        "http://news.example.net": ("news.example.net", "", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "<title>Win news</title>", "clash") for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://site{i}.example.net/en/{i}", None, "") for i in range(30)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged(frame).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())
    assert all(found[100 + i][3] == "allow" for i in range(30))
    assert judged(frame.limit(0)).count() == 0


def test_names_are_split_into_words():
    counts = {"cheap": 5, "pills": 3, "the": 50, "rapist": 1, "therapist": 4}
    assert likeliest_words("cheappills", counts, 100) == ["cheap", "pills"]
    assert likeliest_words("therapist", counts, 100) == ["therapist"]


def test_names_are_split_alike_whatever_the_number_of_words():
    for total in (100, 10**10):
        for counts in ({}, {"bets": 1, "casino": 1}):
            assert likeliest_words("qzkvbets", counts, total) == ["qzkv", "bets"]
            assert likeliest_words("qzkvcasino", counts, total) == ["qzkv", "casino"]
        assert likeliest_words("sussex", {}, total) == ["sussex"]


def test_snapshots_of_conversations_are_collapsed(spark):
    # Turns made up for the test.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 1, "assistant", "hello")]
    rows += [(3, 5, "user", "hi"), (3, 9, "assistant", "hello"), (4, 0, "user", "hi"), (4, 1, "assistant", "bye <|im_end|>")]
    rows += [(None, 0, "user", "lost"), (5, 0, None, None), (6, None, "system", "be kind"), (6, 0, "user", "ok")]
    found = chat_texts(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    texts = {r.conv_id: r.text for r in found}
    assert set(texts) == {2, 4, 5, 6}
    assert texts[2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>"
    assert "bye < |im_end|>" in texts[4] and texts[6].startswith("<|im_start|>system\nbe kind")
