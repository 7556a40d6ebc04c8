"""Incremental loaders: replaying a batch changes nothing; split batches equal one batch."""

from __future__ import annotations

from oracle import rows_of
from pyspark.sql import functions as F

from starweave.operators.loads import versions
from starweave.plans import plays, trending
from starweave.sources.tables import Tables
from starweave.streaming.incremental import PlayStarLoader, TrendingLoader, current_users, current_videos


def _sorted(df):
    return sorted(rows_of(df), key=repr)


def test_play_batch_replay_is_idempotent(spark, small, scratch):
    t = Tables(spark, small)
    log = plays.stage_log(t.play_log)
    songs = plays.stage_songs(t.song_files)
    days = sorted(r[0] for r in log.select("source_file").distinct().collect())
    first, rest = log.where(F.col("source_file") == days[0]), log.where(F.col("source_file") != days[0])
    loader = PlayStarLoader(songs, scratch + "/star")
    loader.handle(first, 0)
    loader.handle(rest, 1)
    fact = _sorted(spark.read.parquet(scratch + "/star/songplays"))
    users = _sorted(current_users(spark, scratch + "/star"))
    loader.handle(rest, 1)
    loader.handle(first, 0)
    assert _sorted(spark.read.parquet(scratch + "/star/songplays")) == fact
    assert _sorted(current_users(spark, scratch + "/star")) == users
    assert users == _sorted(plays.users_current(log))
    keys = sorted((r[1], r[2]) for r in fact)
    assert keys == sorted(set(keys)) and len(keys) == plays.distinct_plays(log).count()


def test_trending_batches_equal_batch_build(spark, small, scratch):
    videos = Tables(spark, small).trending_videos
    loader = TrendingLoader(scratch + "/t")
    halves = videos.randomSplit([0.5, 0.5], seed=3)
    loader.handle(halves[1], 0)
    loader.handle(halves[0], 1)
    loader.handle(halves[1], 0)
    assert _sorted(loader.daily(spark)) == _sorted(trending.daily_rows(videos))
    quarantined = spark.read.parquet(scratch + "/t/quarantine").count()
    bad = trending.parsed(videos).where(F.col("chart_date").isNull()).count()
    assert quarantined == bad


def test_a_batch_adds_only_its_own_videos(spark, small, scratch):
    videos = Tables(spark, small).trending_videos
    dated = videos.where(trending.parse_yy_dd_mm(F.col("trending_date")).isNotNull())
    loader = TrendingLoader(scratch + "/t")
    loader.handle(videos, 0)
    loader.handle(dated.limit(1), 1)
    assert versions(spark, scratch + "/t/video") == []
    kept = spark.read.parquet(scratch + "/t/video_arrivals/after-none").count()
    assert kept == dated.select("video_id").distinct().count() + 1
    expected = _sorted(trending.video_rows(trending.chosen_rows(dated)))
    assert _sorted(current_videos(spark, scratch + "/t")) == expected
    loader.publish_videos(spark)
    loader.publish_videos(spark)
    assert versions(spark, scratch + "/t/video") == [1]
    assert _sorted(current_videos(spark, scratch + "/t")) == expected


def test_a_batch_of_plays_is_read_once(spark, small, scratch):
    t = Tables(spark, small)
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            read.add(1)
            yield row

    log = plays.stage_log(t.play_log)
    batch = spark.createDataFrame(log.rdd.mapPartitions(counted), log.schema)
    PlayStarLoader(plays.stage_songs(t.song_files), scratch + "/star").handle(batch, 0)
    assert read.value == log.count()
