"""Tag pairs, repaired values and the accounts of rows between zones."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from trendlake.plans import reconciliation
from trendlake.plans.categories import titles_as_of
from trendlake.plans.pipelines import Lake, run_analytics, run_categories, run_cleansing
from trendlake.plans.tags import pairs_within_videos, tag_pairs_from, video_tags
from trendlake.sources import tables


def test_tag_pairs_equal_counting_every_pair(spark):
    rng = random.Random(7)
    tags = {f"v{i}": set(rng.choices("abcdefghijklmnop", k=rng.randrange(6))) for i in range(60)}
    tags |= {"many": {f"t{i}" for i in range(300)}, "also": {f"t{i}" for i in range(250, 400)}}
    rows = [(v, "|".join(f'"{t.upper()}"' for t in own)) for v, own in tags.items()] + [("v1", "|".join(tags["v1"])), ("none", None)]
    found = {(r.tag_a, r.tag_b): (r.videos, r.lift) for r in tag_pairs_from(spark.createDataFrame(rows, "video_id string, tags string")).collect()}
    together = Counter(pair for own in tags.values() for pair in combinations(sorted(own), 2))
    single, n = Counter(t for own in tags.values() for t in own), sum(map(bool, tags.values()))
    assert found == {(a, b): (v, pytest.approx(v * n / (single[a] * single[b]))) for (a, b), v in together.items() if v > 1}


def test_pairs_are_counted_as_numbers_and_named_in_order(spark):
    # The tag é sorts after every ASCII one, and an emoji after both.
    tags = ["b", "a", "é", "😀", "zz"]
    rows = [("v", "|".join(tags)), ("w", "|".join(tags[::-1])), (None, "|".join(tags)), (None, "a|only"), ("y", None)]
    found = tag_pairs_from(spark.createDataFrame(rows, "video_id string, tags string"))
    # Rows without a video count towards a tag, but not towards a pair or the number of videos.
    assert sorted(map(tuple, found.collect())) == [(a, b, 2, 2 * 2 / (3 * 3)) for a, b in combinations(sorted(tags), 2)]
    assert re.search(r"Aggregate \[tag_a#\d+L, tag_b#\d+L\]", found._jdf.queryExecution().optimizedPlan().toString())


def test_repeated_tag_values_are_dropped_before_they_are_split(spark):
    rows = [("v", "a|b"), ("v", "a|b"), ("v", 'B| "c"|'), ("v", None), ("w", "a"), ("w", "a"), ("x", None), ("y", ""), (None, "a"), (None, "a")]
    found = video_tags(spark.createDataFrame(rows, "video_id string, tags string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [("v", "a"), ("v", "b"), ("v", "c"), ("w", "a"), (None, "a")]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.partition("Generate")[2]


def test_pairs_of_a_video_with_many_tags_come_from_many_rows(spark):
    tags = spark.createDataFrame([("v", f"{i:03}") for i in range(90)] + [("w", "x"), ("w", "y")], "video_id string, tag string")
    pairs = [tuple(r) for r in pairs_within_videos(tags, tags_per_block=7).collect()]
    assert sorted(pairs) == [*combinations([f"{i:03}" for i in range(90)], 2), ("x", "y")]


def test_a_later_upload_never_changes_an_earlier_title(spark, data_root):
    from trendlake.operators.statistics import current_rows

    folder = f"{data_root}/odd"
    current = current_rows(tables.trending_rows(spark, folder), text_columns=())
    docs = tables.category_docs(spark, folder)
    days = sorted(r[0] for r in docs.select("uploaded_at").distinct().collect())
    middle = days[len(days) // 2]
    early, all_ = (titles_as_of(current.where(current.trending_date < middle.date()), d) for d in (docs.where(docs.uploaded_at <= middle), docs))
    assert sorted(map(str, early.collect())) == sorted(map(str, all_.collect()))


def test_broken_accounts_name_their_region(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raw = tables.trending_rows(spark, folder)
    lake = Lake.fresh(spark, "t_zones").create(spark)
    run_categories(spark, tables.category_docs(spark, folder), lake)
    run_cleansing(spark, raw, lake)
    run_analytics(spark, lake)
    assert reconciliation.reconcile_lake(spark, raw, lake).count() > 3
    with pytest.raises(ValueError, match="gb breaks 'landed rows are cleansed'") as error:
        reconciliation.reconcile_lake(spark, raw.unionByName(raw.where("region = 'gb'")), lake)
    assert "us" not in str(error.value).replace("breaks", "")
