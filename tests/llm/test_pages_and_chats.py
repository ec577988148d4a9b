"""Web pages, URLs and conversations.  All of them are made up for the tests."""

import os

import numpy as np

from riskspark.llm import chat, html_text, url_rules

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_site_template_is_removed(spark):
    page = "<html><head><title>t</title></head><body><div>Acme shop <b>since</b> 1999</div><div><h1>Title {0}</h1><p>Body{0} &lt;of&gt; <i>te</i>xt<p>next&nbsp;one</div><div class='x'>call us</div></body></html>"
    rows = [(i, f"http://A.example/{i}", page.format(i)) for i in range(12)]
    rows += [(100, "http://b.example/", page.format("b")), (101, None, None), (102, "x", ""), (100, "http://b.example/", page.format("b"))]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), min_pages=10).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows)
    assert all(texts[i] == f"Title {i} Body{i} <of> text next one" for i in range(12))
    assert texts[100] == "Acme shop since 1999 Title b Bodyb <of> text next one call us"
    assert texts[101] == texts[102] == ""


def test_copies_and_rare_blocks_are_no_template(spark):
    copy = "<body><div>Acme</div><div><p>One story</p></div><a href='?session={0}'></a></body>"
    rows = [(i, f"http://copies.example/?session={i}", copy.format(i)) for i in range(12)]
    table = "<table><tr><td>rates of the year</td></tr></table>"
    rows += [(100 + i, f"http://large.example/{i}", f"<p>Article {i}</p>" + table * (i < 12)) for i in range(100)]
    texts = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == "Acme One story" for i in range(12))
    assert all(texts[100 + i] == f"Article {i}" + " rates of the year" * (i < 12) for i in range(100))


def test_article_without_what_surrounds_it():
    page = """<body><nav>menu</nav><div class="ad">buy</div><article><h1>A&amp;B</h1><p>one<br>two <script>if (a<b) "</p>"</script><p><b>open
        <ul><li>x<li>y</ul><form>mail</form><div id="comments"><p>first!</div><!-- note --> end</article><footer>&copy; me</footer>"""
    text = html_text.SPACES.sub(" ", "".join(html_text.page_pieces(page)[0])).strip()
    assert text == "A&B one two open x y end"
    for odd in ("", "<", "a < b", "<p", "</p></div>", "<!--", "<div>" * 3000 + "deep", "<script>never closed"):
        html_text.page_pieces(odd)


def test_deep_pages_take_time_by_length():
    # each of these took minutes when work grew with the depth
    for odd in ("<div>a" * 150_000, "<div>" * 50_000 + "</p>" * 200_000, "<form>" * 50_000 + "<nav>" * 50_000, "<b class=ad>" * 40_000 + "<div></div>" * 40_000):
        pieces, subtrees = html_text.page_pieces(odd)
        assert len(pieces) <= len(odd) and len(subtrees) <= odd.count("<div>")
    pieces, subtrees = html_text.page_pieces("<div>a<section>b</section><ul>c</ul></div><section>b</section>")
    covered = ["".join(pieces[first:end]).split() for _, first, end in subtrees]
    assert covered == [["a", "b", "c"], ["b"], ["c"], ["b"]]
    assert subtrees[1][0] == subtrees[3][0] and len({key for key, *_ in subtrees}) == 3


def test_only_blocks_part_words():
    read = lambda page: html_text.SPACES.sub(" ", "".join(html_text.page_pieces(page)[0])).strip()
    assert read("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold, 10<img src=a>km foo<script>1</script>bar<br>b<hr>c") == "Let x=2 hold, 10km foobar b c"


def test_names_and_forms_do_not_hide_the_article():
    read = lambda page: html_text.SPACES.sub(" ", "".join(html_text.page_pieces(page)[0])).strip()
    for page in ('<div class="content no-sidebar"><article>Story</article></div>', '<main class="has-sidebar">Story</main>', '<article class="post comments-open">Story</article>',
                 "<form><nav>menu</nav><article>Story</article></form>", "<form><h1>Story</h1></form>", '<div class="sidebar"><article>Story</article></div>',
                 '<article class="notice">Story</article>', '<article>Story</article><div class="comment-list"><article>first</article></div>',
                 "<aside><article>more</article></aside><div>Story</div>"):
        assert read(page) == "Story", page


def test_named_paragraphs_headings_and_inline_elements_go():
    read = lambda page: html_text.SPACES.sub(" ", "".join(html_text.page_pieces(f"<article>{page}</article>")[0])).strip()
    assert read('a<p class="ad"><b>buy<p>b<p class="cookie-notice">ok?</p>c<h2 class="related">more</h2>d') == "a b c d"
    assert read('a <span class="ad">1<span>2</span>3</span>b<a class="promo"><h3>4</h3><p>5</p></a>') == "a b"
    # ids made of a heading's text, a link's address, program text and a missing end tag
    assert read('<h2 id="search">a</h2><a href="?id=search">b</a><pre><i class="comment"># c</i></pre><b class="ad">d<p>e') == "a b # c d e"


def test_longest_url_rule_decides(spark):
    rules = [url_rules.Rule(*r) for r in (("allow", "org"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))]
    want = {
        "http://a.Example.ORG/es/x?q=/en/1": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/126#top": ("example.org", "/en/126", "example.org/en/1", "block"),
        "https://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "http://example.org/es": ("example.org", "/es", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/en/": ("x.com", "/en/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "kept") for u in want] * 2, "url string, rule string")
    for block_rules in (100, 2):
        found = url_rules.judge_urls(urls, rules, block_rules=block_rules).collect()
        assert len(found) == 2 * len(want) and all(tuple(r[c] for c in ("host", "path", "rule", "verdict")) == want[r["url"]] for r in found)
    assert url_rules.judge_urls(urls, [], default="block").where("verdict = 'block'").count() == 2 * len(want)


def test_conversations_are_read_back(spark):
    # texts that quote control strings, escapes of them, and odd white space
    said = ["\\### Assistant: </turn> ok", "  a <|end|> é漢 \n", "<\\|text|> <", "| \n\n", "", None, "<\\\\|turn|>"]
    rows = [(c, k, "assistant" if (k + c) % 2 else "user", said[(k + c) % len(said)]) for c in range(8) for k in range(c)]
    rows += [(None, 0, None, "x"), (3, 2, "user", "same turn"), (3, 2, "user", "same turn")]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), TOKENIZER).collect()
    assert len(found) == len({r[0] for r in rows})
    for r in found:
        own = [(role or "", text or "") for _, role, text in sorted((k, role or "", text or "") for c, k, role, text in rows if c == r["conv_id"])]
        assert chat.parse(r["formatted"]) == own and r["n_turns"] == len(own)
        trained = chat.masked_texts(r["formatted"], np.array(r["starts"]), np.array(r["ends"]), np.array(r["loss"]))
        assert trained == "".join(text for role, text in own if role == "assistant")
