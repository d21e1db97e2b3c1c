import datetime as dt

from trendlake.plans.reports import trending_streaks_from, weekly_category_trend_from

D = dt.date


def current(spark, rows):
    return spark.createDataFrame(rows, "video_id string, region string, category_id bigint, trending_date date")


def test_weekly_change(spark):
    rows = [
        ("v1", "us", 10, D(2026, 1, 5)),  # Monday, earliest week
        ("v2", "us", 10, D(2026, 1, 11)),  # Sunday, same week
        ("v1", "us", 10, D(2026, 1, 20)),  # two weeks later: previous week missing
        ("v3", "us", None, D(2026, 1, 12)),
        ("v4", "us", None, D(2026, 1, 13)),
    ]
    got = sorted((tuple(r) for r in weekly_category_trend_from(current(spark, rows)).collect()), key=repr)
    assert got == sorted(
        [
            ("us", 10, D(2026, 1, 5), 2, 2, None),
            ("us", 10, D(2026, 1, 19), 1, 1, 1),
            ("us", None, D(2026, 1, 12), 2, 2, 2),
        ],
        key=repr,
    )


def test_streaks(spark):
    days = [D(2026, 1, d) for d in (1, 2, 3, 7, 8, 9, 20)]
    rows = [("v1", "us", 1, d) for d in days] + [("v2", "ca", 1, D(2026, 1, 1))]
    got = sorted(tuple(r) for r in trending_streaks_from(current(spark, rows)).collect())
    assert got == [("v1", "us", 3, D(2026, 1, 1), 3), ("v2", "ca", 1, D(2026, 1, 1), 1)]


def test_channel_main_category(spark):
    from trendlake.plans.reports import channel_dimension_from

    rows = [
        ("v1", "us", 24, D(2026, 1, 1), "A"),
        ("v2", "us", 10, D(2026, 1, 2), "A"),
        ("v3", "ca", None, D(2026, 1, 3), "A"),
        ("v4", "us", None, D(2026, 1, 1), "B"),
        ("v5", "us", 7, D(2026, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "video_id string, region string, category_id bigint, trending_date date, channel_title string")
    got = {r.channel_title: (r.videos, r.rows, r.regions, r.main_category_id) for r in channel_dimension_from(df).collect()}
    assert got == {"A": (3, 3, ["ca", "us"], 10), "B": (1, 1, ["us"], None)}


def test_scorecard_works_out_each_current_row_once(spark):
    from pyspark.sql import functions as F

    from trendlake.plans.reports import scorecard

    rows = [
        ("v1", D(2026, 1, 1), "us", 10, 5, 3, 1, 2, False, False),
        ("v1", D(2026, 1, 2), "us", 10, 7, 3, 1, 2, False, None),
        ("v2", D(2026, 1, 1), "us", 10, 2, None, 1, -1, False, False),
        ("v3", D(2026, 1, 1), "us", None, 9, 1, 1, 1, False, False),
        ("v4", D(2026, 1, 1), "ca", 10, None, 0, 0, None, True, True),
        ("v5", D(2026, 1, 1), "ca", 20, 4, 1, 0, 1, None, False),
        ("v5", D(2026, 1, 2), "ca", None, 4, 1, 0, 1, None, False),
    ]
    current = spark.createDataFrame(
        rows,
        "video_id string, trending_date date, region string, category_id long, views long, likes long, dislikes long, "
        "comment_count long, comments_disabled boolean, ratings_disabled boolean",
    )
    current = current.withColumns({"title": F.lit("t"), "channel_title": F.lit("c")})
    made = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(views):
        made.add(1)
        return views

    docs = spark.createDataFrame(
        [("us.json", dt.datetime(2026, 1, 1), "us", '{"items": [{"id": "10", "snippet": {"title": "Music"}}]}')],
        "object_key string, uploaded_at timestamp, region string, body string",
    )
    got = sorted(tuple(r) for r in scorecard(current.withColumn("views", counted("views")), docs).collect())
    assert got == [
        ("ca", 10, None, 1, None, None, None, 1 / 3),
        ("us", 10, "Music", 2, 4.5, 0.75, 4 / 12, 3 / 4),
    ]
    assert made.value == len(rows)


def test_scorecard_of_no_rows_is_empty(spark):
    from trendlake.plans.reports import SCORECARD_INPUTS, scorecard

    types = {"video_id": "string", "region": "string", "trending_date": "date", "comments_disabled": "boolean", "ratings_disabled": "boolean"}
    current = spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'long')}" for c in SCORECARD_INPUTS))
    docs = spark.createDataFrame([], "object_key string, uploaded_at timestamp, region string, body string")
    assert scorecard(current, docs).collect() == []
