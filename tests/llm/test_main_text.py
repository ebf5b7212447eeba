from __future__ import annotations

import html
import re
import time

from closepass.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{x:1}</style><script>var a = "</p>";</script></head><body>
<header><a href="/">Home</a> The daily page, since 1900.</header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, of course, as everybody does. Please agree, or leave.</p></div>
<%s><h1>Rain &amp; wind</h1><p>It rained,<br>all <b>day</b>long, and the wind&nbsp;blew.
<p>Later, it stopped; people went out again, and the sun came back.<ul><li>one</li><li>two</li></ul>
<div class="ad">Buy this, now, or regret it for ever and ever. Really.</div><!-- <p>old</p> -->
<blockquote>1 &lt; 2, said someone.</blockquote></%s>
<aside><p>Read more, here, about the weather of tomorrow.</p></aside>
<section id="comments"><p>Great article, thanks, I liked it a lot. Really, I did.</p></section>
<form><label>Your name, please</label><select><option>x</select></form><footer>&copy; 2024, us.</footer></body></html>"""
TEXT = (
    "Rain & wind It rained, all daylong, and the wind blew. Later, it stopped; people went out again, "
    "and the sun came back. one two 1 < 2, said someone."
)


def test_keeps_the_article_only():
    assert main_text(PAGE % ("article", "article")) == TEXT
    assert main_text(PAGE % ('div class="content"', "div")) == TEXT


def test_wrappers_named_like_menus_keep_their_article():
    body = PAGE % ("article", "article")
    for tag, wrapper in (("form", '<form id="aspnetForm">'), ("div", '<div class="content-sidebar-wrap">')):
        assert main_text(body.replace("<body>", f"<body>{wrapper}").replace("</body>", f"</{tag}></body>")) == TEXT
    plain = "<p>It rained, all day long, and the wind blew.</p><p>Later, it stopped; people went out again.</p>"
    page = f'<body><nav>Menu</nav><div class="content-sidebar-wrap"><div class="x">{plain}</div><div class="sidebar">More</div></div></body>'
    assert main_text(page) == "It rained, all day long, and the wind blew. Later, it stopped; people went out again."


def test_article_keeps_its_headline_and_short_sections():
    text = "It rained, all day long, and the wind blew; people stayed at home, read books, and waited. " * 5
    page = f"""<body><p>Welcome</p><article><h1>Rain and wind</h1><div class="body"><p>{text}</p><p>{text}</p></div>
<div class="share">Send it</div><section class="sources"><p>From the weather office</p></section></article></body>"""
    assert main_text(page) == f"Rain and wind {text}{text}From the weather office"


def test_odd_pages(make):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "just text"), (None, "u", "<p>a"), (5, "u", "<nav>menu</nav>"), (6, "u", "<" * 50_000), (7, "u", "<p x='" * 5_000), (1, "u", None)]
    df = make([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    got = extract_main_text(df).collect()
    assert [(r["page_id"], r["text"]) for r in got[:5]] == [(1, ""), (2, ""), (3, "just text"), (None, "a"), (5, "")]
    assert len(got) == 8 and all(r["n_chars"] == len(r["text"]) for r in got)
    assert extract_main_text(df.limit(0)).count() == 0


def test_articles_of_sample_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    for page, text in zip(pages.orderBy("page_id").collect(), extract_main_text(pages).orderBy("page_id").collect()):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        plain = re.sub("<(?!/?b>)[^>]*>", " ", article).replace("<b>", "").replace("</b>", "")
        assert text["text"] == " ".join(html.unescape(plain).split())


def test_headline_beside_the_container_of_the_paragraphs():
    text = "It rained, all day long, and the wind blew; people stayed at home, read books, and waited. " * 5
    page = f"<body><nav>Menu</nav><p>Since 1900</p><div><h1>Rain and wind</h1><div><p>{text}</p><p>{text}</p></div></div><h3>Later</h3></body>"
    assert main_text(page) == f"Rain and wind {text}{text}".strip()


def test_comments_marked_as_articles():
    text = "It rained, all day long, and the wind blew; people stayed at home. " * 3
    comment = '<article class="comment"><p>Great, thanks, I liked it a lot. Really, I did.</p></article>'
    assert main_text(f"<body><article><p>{text}</p></article>{comment}{comment}</body>") == text.strip()
    assert main_text(f"<body><main><p>{text}</p>{comment}</main></body>") == text.strip()
    # An article with such a name is the article where there is no other.
    assert main_text(f'<body><article class="post social"><p>{text}</p>{comment}</article></body>') == text.strip()


def test_deeply_nested_pages():
    for tag in ("div", "font", "form", 'div class="ad"', "li"):
        start = time.process_time()
        assert main_text(f"<{tag}>word, " * 100_000).startswith("word, word" if tag in ("div", "font", "li", "form") else "")
        assert main_text(f"<{tag}>" * 100_000 + "<p>word</b></i>" * 20_000).count("word") in (0, 20_000)
        assert time.process_time() - start < 30
