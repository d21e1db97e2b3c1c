"""Operators on pages, vectors and shards against brute force and round trips."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendlake.llm import html_text, shards, url_filter, vector_search, warc
from trendlake.llm.queries import stored
from trendlake.session import new_run_dir


def test_nearest_vectors_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(20)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # ties
    odd = [(900, None), (901, [math.nan] * 20), (902, [None] * 20), (903, [math.inf] * 20), (904, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in vector_search.nearest(table.where("vec_id % 20 = 0"), table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in [*rows, (904, [])]}
    for query in (i for i in whole if i % 20 == 0):
        scores = [(sum(map(int.__mul__, whole[query], v)), i) for i, v in whole.items() if i != query]
        assert found[query] == sorted(scores, key=lambda s: (-s[0], s[1]))[:20]


def test_repeated_vectors_ask_and_answer_once(spark):
    rng = random.Random(21)
    rows = [(i, [float(rng.randrange(-3, 4)) for _ in range(6)]) for i in range(60)]
    table, twice = (spark.createDataFrame(r, "vec_id long, embedding array<double>") for r in (rows, rows + rows[:45]))
    once, again = ([tuple(r) for r in vector_search.nearest(t.where("vec_id % 20 = 0"), t).orderBy("query_id", "rank").collect()] for t in (table, twice))
    assert again == once and len(once) == 60


def test_rules_decide_urls_and_models_the_rest(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://a.EXAMPLE.net/en/1?x", "http://a.example.net/de/1", "https://other.org#top", None, "no url", "x://notnet/"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, Host string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [rows[i].rule for i in range(6)] == ["example.net/en/", "net/", None, None, None, None]
    assert [(rows[i].host, rows[i].path) for i in (0, 2, 3)] == [("a.example.net", "/en/1"), ("other.org", ""), ("", "")]
    assert {r.verdict for r in rows.values()} <= {"allow", "block"}


def test_character_models_tell_kinds_of_hosts_apart(spark):
    rng = random.Random(4)
    good, bad = ["library", "museum", "school"], ["casino", "winbets", "pokies"]
    urls = [f"http://{rng.choice(k)}{rng.randrange(99)}.{t}/p/{i}" for i in range(600) for k, t in ((good, "org"), (bad, "net"))]
    tests = [f"http://{name}.com/p/1" for name in (*good, *bad)]
    pages = spark.createDataFrame([(u,) for u in urls + tests], "url string")
    judged = url_filter.judge_urls(pages, {"org/": "allow", "net/": "block"}, store=lambda df: stored(df, "test"))
    verdicts = {r.url: r.verdict for r in judged.where("rule IS NULL").collect()}
    assert [verdicts[u] for u in tests] == ["allow"] * 3 + ["block"] * 3


def test_url_scores_equal_a_plain_calculation(spark):
    rng = random.Random(17)
    urls = [f"http://h{i % 9}.{t}/{rng.choice(['Ab', 'ba', 'é'])}?{q}={i}" for i in range(80) for t, q in (("org", "id"), ("net", "win"))]
    tests = ["http://x.com/a?id=1", "http://x.com/a?win=1", "http://x.com/a#id", None]
    rows = {r.url: r for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls + tests], "url string"), {"org/": "allow", "net/": "block"}).collect()}

    def read(url):
        text = re.sub("[0-9]+", "0", (url or "://").split("://")[1].lower())
        return re.sub("[^a-z0._/^$?=&%#*-]", "*", text)

    held_out = {r.url for r in spark.createDataFrame([(u,) for u in urls], "url string").where("pmod(xxhash64(url), 5) = 0").collect()}
    counts = {"allow": Counter(), "block": Counter()}
    for url in urls:
        text = f"^^^^^{read(url)}$"
        if url not in held_out:
            counts[rows[url].verdict].update(text[i - n : i + 1] for i in range(5, len(text)) for n in range(6))

    def likelihood(gram, kind):
        if not gram:
            return 1 / 39
        before = sum(n for g, n in counts[kind].items() if len(g) == len(gram) and g[:-1] == gram[:-1])
        return (counts[kind][gram] + 4 * likelihood(gram[1:], kind)) / (before + 4)

    def known(gram):
        return next((gram[i:] for i in range(len(gram)) if any(c[gram[i:]] for c in counts.values())), "")

    for url in tests:
        text = f"^^^^^{read(url)}$"
        grams = [known(text[i - 5 : i + 1]) for i in range(5, len(text))]
        ratios = [math.log(likelihood(g, "allow") / likelihood(g, "block")) for g in grams]
        assert rows[url].score == pytest.approx(sum(ratios) / len(ratios))
    assert rows[tests[0]].score > rows[tests[1]].score


def test_archives_return_every_page_through_the_index(spark):
    same, rng = "<p>same</p>" * 200, random.Random(6)
    rows = [(i, f"http://h{i % 7}.example.com/a b/{i % 50}", f"page {i} " * rng.randrange(300)) for i in range(2500)]
    rows += [(5000, None, None), (5001, "http://x.org/", same), (5002, "http://y.org/", same), (5003, "", "é" * 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_run_dir(spark, "archive-test")
    index = warc.write_index(warc.write_archives(pages, folder, lambda df: stored(df, "t")), folder, lambda df: stored(df, "t"))
    found = {r.page_id: r for r in warc.read_captures(pages, folder, index).collect()}
    assert len(found) == len(rows)
    for page_id, _, page in rows:
        data, row = (page or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert row.payload is None if page_id == 5001 else bytes(row.payload) == data
    assert (found[5001].record_type, found[5001].refers_to) == ("revisit", 5002)
    assert found[5002].record_type == "response"


def test_archives_keep_rows_without_id_and_several_captures_of_a_page(spark):
    rows = [(None, "http://a.org/", "no id"), (None, None, None), (7, "http://b.org/", "early"), (7, "http://b.org/", "late")]
    pages = spark.createDataFrame([*rows, rows[2]], "page_id long, url string, html string")
    folder = new_run_dir(spark, "archive-test")
    index = warc.write_index(warc.write_archives(pages, folder, lambda df: stored(df, "t")), folder, lambda df: stored(df, "t"))
    found = [(r.page_id, bytes(r.payload).decode()) for r in warc.read_captures(pages, folder, index).collect()]
    assert sorted(found, key=str) == [(7, "early"), (7, "early"), (7, "late"), (None, ""), (None, "no id")]
    with pytest.raises(Exception, match="has no capture"):
        warc.read_captures(pages.withColumn("html", F.lit("never stored")), folder, index).collect()


def test_shards_are_even_and_keep_equal_rows_together(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 97 + 20).alias("size"), (F.col("id") % 5).alias("kind"), (F.col("id") % 300).alias("text")
    )

    def store(df):
        return stored(df, "shards-test")

    dealt = shards.split_by_size(rows, 7, ["size", "kind"], "size", ["text", "doc_id"], store).toPandas()
    sizes = dealt.groupby("shard")["size"].sum()
    assert len(dealt) == 3000 and set(sizes.index) == set(range(7)) and sizes.max() - sizes.min() < 400
    for _, own in dealt.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert shards.split_by_size(rows.limit(0), 3, ["size"], "size", ["doc_id"], store).count() == 0


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><div class="story s%d"><h1>Title &amp; more</h1>
<p>First  part<br>goes on &eacute;<p>Second <b>part</b></div><div class="comments"><p>Great read, thanks a lot</p></div>
<form>Sign up</form><script>var a="</p>";</script><footer>&copy; 2020"""


def test_main_text_of_a_host_without_furniture(spark):
    rows = [(i, "h", PAGE % i) for i in range(5)] + [(8, "h", None), (9, None, "just text"), (10, "h", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, host string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages, F.col("host")).collect()}
    text = "Title & more\nFirst part goes on é\nSecond part"
    assert [found[i] for i in range(5)] == [(text, len(text))] * 5
    assert found[8] == ("", 0)
    assert found[9] == ("just text", 9)


STORY = "The river rose again last night and the town kept watch over its old bridge."

#: Made-up layouts, with the blocks of their main text.
LAYOUTS = [
    (f'<div class="post"><h1>Title</h1><div class="text"><p>{STORY}</p></div></div><div id="siteFooter">x</div>', ["Title", STORY]),
    (
        f'<header>Site</header><main><article><h1>Title</h1><div><p>{STORY}<p class="ad">Buy</div>'
        f'<section id="commentList"><article class="comment">{STORY * 3}</article></section></article></main>',
        ["Title", STORY],
    ),
    (f'<div id="content"><p>{STORY}</div><div id="comments"><p>{STORY * 5}</div>', [STORY]),
    (f'<div class="header">Site</div><p>{STORY}</p><p>End</p><div class="cookieNotice">We use cookies</div>', [STORY, "End"]),
    (f'<div class="right-sidebar layout"><p>{STORY}</p></div>', [STORY]),
    ('<nav>Menu</nav><form>Search</form>', [""]),
    (f'<div id="content"><p>{STORY}</p><p>{STORY}</p><ul><li>{STORY * 9}</li></ul></div>', [STORY, STORY, STORY * 9]),
    (f'<div><div class="lead"><p>Short lead.</p></div><div class="text"><p>{STORY}</p></div></div>', ["Short lead.", STORY]),
    (f'<div class="ad">{STORY * 3}</div><article><p>{STORY}</p></article>', [STORY]),
    (
        f'<article><p>{STORY} <math><mi>a</mi><mo>+</mo><msup><mi>b</mi><mn>2</mn></msup></math> holds.</p>'
        f'<section id="related-work"><p>{STORY}</p></section><p class="commentary">Quoted</p>'
        f'<section id="discussion"><p>End</p></section><div class="related-posts"><p>{STORY}</p></div></article>',
        [f"{STORY} a+b2 holds.", STORY, "Quoted", "End"],
    ),
    (
        f'<article><p>One <span class="ad">Buy <span>now</span></span>two<a class="share-button" href="#">Tell</a>.</p>'
        f'<p>{STORY} <b class="sponsored">Never closed<p>Next</p></article>',
        ["One two.", STORY, "Next"],
    ),
    (f"<article><table><tr><td>a<td>b<tr><th>c<td><table><tr><td>d</table>e</table><p>{STORY}</article>", [*"abcde", STORY]),
    (f'<p>Skip to content</p><div class="page has-sidebar"><article><p>{STORY * 3}</p></article></div>', [STORY * 3]),
]


@pytest.mark.parametrize(("page", "text"), LAYOUTS)
def test_main_text_of_layouts(page, text):
    assert html_text.main_text(f"<html><body>{page}</body></html>", None).split("\n") == text


@pytest.mark.parametrize("part", ["<tr><td>cell<td>cell", "<div>text", "<div class='a b'><p>text", "</td><section>text"])
def test_containers_without_end_tags_take_linear_time(part):
    started = time.process_time()
    found = html_text.main_text(f"<table>{part * 5000}", None)
    assert found.split("\n")[-1] in ("cell", "text")
    assert time.process_time() - started < 1
