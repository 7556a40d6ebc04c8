"""Trending star, dimensions and reports against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same

from starweave.plans import trending

JOBS = ["category_dim", "video_dim", "trending_star", "trending_fact_daily", "top_trending_videos",
        "top_trending_categories", "trending_duplicate_keys", "category_id_clashes"]
ORDERED = {"trending_duplicate_keys", "category_id_clashes", "top_trending_videos",
           "top_trending_categories"}


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, medium, name):
    df = getattr(trending, name)(spark, medium)
    assert_same(df, medium, getattr(trending, name.upper() + "_SQL"), ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["video_dim", "trending_fact_daily", "category_dim"])
def test_odd_tables(spark, odd, name):
    df = getattr(trending, name)(spark, odd)
    assert_same(df, odd, getattr(trending, name.upper() + "_SQL"))


def test_tags_and_dates(spark):
    from pyspark.sql import functions as F

    from starweave.functions.dates import parse_yy_dd_mm
    from starweave.functions.text import split_tags
    df = spark.createDataFrame(
        [('"a b"|""|"c"', "21.01.03"), ("[none]", "21.32.03"), (None, "2021-03-01"), ("x|y", "")],
        "tags string, d string")
    got = df.select(split_tags(F.col("tags")), parse_yy_dd_mm(F.col("d"))).collect()
    assert [list(r[0]) for r in got] == [["a b", "", "c"], [], [], ["x", "y"]]
    assert str(got[0][1]) == "2021-03-01" and [r[1] for r in got[1:]] == [None, None, None]


def test_star_has_one_fact_row_per_video(spark, small):
    fact = trending.trending_star(spark, small)
    n_videos = trending.Tables(spark, small).trending_videos.select("video_id").distinct().count()
    assert fact.count() == n_videos == fact.select("id").distinct().count()
