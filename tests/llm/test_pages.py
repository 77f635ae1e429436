"""Main text of made-up pages and of the given ones."""

import os

from pyspark.sql import functions as F

from bosun.llm import pages


def test_main_text(spark, data_dir):
    given = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))
    model = pages.fit_pages(given)
    words = "Long sentences tell a story, and they go on for a while. " * 4
    made_up = [
        (None, ""), ("", ""), ("<p>", ""),
        (f"<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>{words}<p>Two\n  <b>bold</b>&#33;</article><footer>(c) Us</footer>",
         f"A & B\n\n{words.strip()}\n\nTwo bold!"),
        (f'<body><script>var a="<p>no</p>"</script><div class="menu"><ul><li><a>One</a><li><a>Two</a></ul></div><div class="content"><p>{words}</p>'
         f'<p>{words}</p></div><div id="comments"><p>I liked it.</p></div>', f"{words.strip()}\n\n{words.strip()}"),
        ("<div>" * 3000 + "x", None),
    ]
    rows = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(made_up)], "page_id long, html string")
    got = {r[0]: r[1] for r in rows.select("page_id", pages.main_text(F.col("html"), model)).collect()}
    for i, (_, text) in enumerate(made_up):
        assert got[i] == text or text is None
    article = F.regexp_extract("html", "(?s)<article>(.*)</article>", 1)
    words_of = lambda c: F.array_join(F.split(F.trim(F.regexp_replace(c, r"\s+", " ")), " "), " ")
    plain = F.regexp_replace(F.regexp_replace(article, "<[^>]*>", " "), "&amp;", "&")
    same = given.where(~F.col("html").rlike("&(?!amp;|copy;|middot;)")).select((words_of(pages.main_text(F.col("html"), model)) == words_of(plain)).alias("same"))
    assert same.agg(F.avg(F.col("same").cast("int"))).first()[0] > 0.97


def test_reads_on_after_unclosed_elements():
    text = lambda html: " ".join(t for t in pages.read_page(html).text if t)
    for tag in ("button", "select", "object", "video", "audio", "canvas"):
        assert "The story" in text(f"<body><div><{tag}>x</div><article><p>The story</p></article></body>")
        assert "The story" in text(f"<body><{tag}>x<article><p>The story</p></article>")
        assert text(f"<body><div><{tag}><p>x</p></{tag}>The story</div><{tag}>y</{tag}></body>") == "The story"
    assert text("<title>x<body><p>The story</p><script>let a = 1") == "The story"
    assert text("<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p>") == "So a=2 holds."


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, html string")
    assert empty.select(pages.main_text(F.col("html"), pages.fit_pages(empty))).collect() == []
