import datetime as dt

from trendlake.operators.categories import categories, document_report, unique_categories, unreadable_documents

T0 = dt.datetime(2026, 1, 1)

# Made-up category documents for the test: a string id with spaces, a
# numeric id, a truncated body, a body without items and an empty list.
GOOD = '{"kind": "list", "etag": "e0", "items": [\n {"kind": "c", "etag": "e1", "id": " 24", "snippet": {"channelId": "C1", "title": "Ent", "assignable": true}},\n {"kind": "c", "etag": "e2", "id": 10, "snippet": {"channelId": "C2", "title": "Music", "assignable": false}},\n {"kind": "c", "etag": "e3", "id": "x1", "snippet": null}\n]}'
TRUNCATED = '{"kind": "list", "items": [{"id": "1", "snippet": {"title": "Fi'
NO_ITEMS = '{"kind": "list", "error": "none"}'
EMPTY = '{"kind": "list", "items": []}'
TRAILING = '{"kind": "list", "items": []} trailing'


def docs_df(spark, rows):
    return spark.createDataFrame(rows, "object_key string, region string, uploaded_at timestamp, body string")


def test_document_report(spark):
    df = docs_df(spark, [("a.json", "us", T0, GOOD), ("b.json", "us", T0, TRUNCATED), ("c.json", None, T0, NO_ITEMS), ("d.json", "kr", T0, EMPTY), ("d.json", "kr", T0, EMPTY), ("e.json", "kr", T0, TRAILING)])
    got = {r.object_key: tuple(r)[2:] for r in document_report(df).collect()}
    assert got == {
        "a.json": (True, True, 3, 1, True),
        "b.json": (False, False, None, None, False),
        "c.json": (True, False, None, None, False),
        "d.json": (True, True, 0, 0, True),
        "e.json": (False, False, None, None, False),
    }
    assert sorted(r.object_key for r in unreadable_documents(df).collect()) == ["b.json", "c.json", "e.json"]


def test_categories_flatten_and_type_ids(spark):
    df = docs_df(spark, [("a.json", "us", T0, GOOD), ("b.json", "us", T0, TRUNCATED)])
    rows = [tuple(r) for r in categories(df).collect()]
    assert sorted(rows, key=str) == sorted(
        [(24, "c", "e1", "C1", "Ent", True), (10, "c", "e2", "C2", "Music", False), (None, "c", "e3", None, None, None)], key=str
    )


def test_only_current_version_is_converted(spark):
    old = GOOD.replace('"Ent"', '"Old"')
    df = docs_df(spark, [("a.json", "us", T0, old), ("a.json", "us", T0 + dt.timedelta(days=1), GOOD)])
    titles = {r.snippet_title for r in categories(df).collect()}
    assert "Ent" in titles and "Old" not in titles


def test_unique_categories_order(spark):
    cats = spark.createDataFrame(
        [(1, "k", "e", "c", None, True), (1, "k", "e", "c", "B", True), (1, "k", "e", "c", "A", True), (1, "k", "e", "c", "A", False), (None, "k", "e", "c", "A", True)],
        "id bigint, kind string, etag string, snippet_channelid string, snippet_title string, snippet_assignable boolean",
    )
    got = [tuple(r) for r in unique_categories(cats).collect()]
    assert got == [(1, "k", "e", "c", "A", False)]


def test_golden_example(spark, scratch):
    """The small worked example: two documents sharing id 1, seven statistics rows."""
    from trendlake.plans.pipelines import analytics_rows, category_titles, trend_metrics

    us = '{"kind": "list", "items": [{"id": "1", "snippet": {"title": "Film", "assignable": true}}, {"id": "2", "snippet": {"title": "Music", "assignable": false}}]}'
    ca = '{"kind": "list", "items": [{"id": "1", "snippet": {"title": "Film", "assignable": true}}]}'
    docs = docs_df(spark, [("US.json", "us", T0, us), ("CA.json", "ca", T0, ca)])
    cats = categories(docs)
    assert cats.count() == 3
    stats = spark.createDataFrame(
        [
            ("v1", 'Say "hi", world', "1", "100", "us"),
            ("v2", "Two\nlines", "2", "200", "us"),
            ("v3", "Unknown category", "99", "300", "us"),
            ("v4", "No category", None, "400", "us"),
            ("v5", "Café", "1", "500", "ca"),
            ("v6", "Tea", "2", "600", "gb"),
            ("v7", "日本語", "1", "700", "jp"),
        ],
        "video_id string, title string, category_id string, views string, region string",
    )
    titles = category_titles(spark, stats, cats, "us")
    assert sorted(tuple(r) for r in titles.collect()) == [('Say "hi", world', 1, "Film"), ('Say "hi", world', 1, "Film"), ("Two\nlines", 2, "Music")]
    from trendlake.functions.rules import int_rule
    from trendlake.operators.statistics import CLEANSED_COLUMNS
    from pyspark.sql import functions as F

    typed = stats.where(F.col("region").isin("ca", "gb", "us")).select(
        *[
            int_rule(c).alias(c) if c in ("category_id", "views") else (F.col(c) if c in stats.columns else F.lit(None).cast("bigint" if c in ("likes", "dislikes", "comment_count") else ("boolean" if c.endswith("disabled") or c == "video_error_or_removed" else "string")).alias(c))
            for c in CLEANSED_COLUMNS
        ]
    )
    assert typed.count() == 6
    full = analytics_rows(typed, cats)
    assert full.count() == 6 and full.agg(F.sum("views")).first()[0] == 2000
    unique = analytics_rows(typed, cats, unique=True)
    assert unique.count() == 4 and unique.agg(F.sum("views")).first()[0] == 1400
    report = {r.snippet_title: (r.rows, r.views) for r in trend_metrics(unique, ["snippet_title"]).collect()}
    assert report == {"Film": (2, 600), "Music": (2, 800)}
