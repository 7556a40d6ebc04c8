"""Loads that start from files: gzip parts and one gzip file, one CSV file, CSV exports with broken records."""

from __future__ import annotations

import csv
import gzip
import os

from oracle import assert_same, rows_of

from starweave.plans import history, plays, trending
from starweave.schemas import CATEGORY_DOC_SCHEMA, VIDEO_SCHEMA


def test_events_are_one_csv_file(spark, small, scratch):
    events = history.keyed_history_load(spark, small, out=scratch)
    [name] = [f"{folder}/{file}" for folder, _, files in os.walk(scratch) for file in files if file == "event_datafile_new.csv"]
    with open(name, encoding="utf-8", newline="") as text:
        header, *rows = csv.reader(text)
    assert header == events.columns
    songs = sorted((row["artist"], row["song"] or "", str(row["session_id"])) for row in events.collect())
    at = [header.index(column) for column in ("artist", "song", "session_id")]
    assert sorted(tuple(row[i] for i in at) for row in rows) == songs


def write_exports(spark, root, folder):
    """The stored videos as CSV text, with times in full, and one file per category document."""
    videos = spark.read.parquet(f"{root}/trending_videos.parquet").select(*VIDEO_SCHEMA.names)
    (videos.withColumn("publish_time", videos["publish_time"].cast("string")).write.option("header", "true")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{folder}/videos"))
    docs = spark.read.parquet(f"{root}/category_docs.parquet").select(*CATEGORY_DOC_SCHEMA.names)
    docs.write.option("maxRecordsPerFile", 1).json(f"{folder}/docs")
    return videos


def test_trending_star_from_raw_files(spark, small, scratch):
    videos = write_exports(spark, small, scratch)
    header = ",".join(VIDEO_SCHEMA.names)
    broken = ['x1,21.01.03,"made up, broken', 'x2,21.01.03,made up,short row']
    for i, record in enumerate(broken):
        with open(f"{scratch}/videos/part-broken-{i}.csv", "w", encoding="utf-8") as text:
            text.write(f"{header}\n{record}\n")
    star = trending.load_trending_exports(spark, f"{scratch}/videos", f"{scratch}/docs", f"{scratch}/star")
    assert_same(star.drop("id"), small, f"SELECT * EXCLUDE (id) FROM ({trending.TRENDING_STAR_SQL})")
    staged = spark.read.parquet(f"{scratch}/star/staged/v=000001")
    assert sorted(rows_of(staged.where("accepted = 'true'").select(*VIDEO_SCHEMA.names)), key=repr) == sorted(rows_of(videos), key=repr)
    apart = [row["raw"] for row in staged.where("accepted = 'false'").collect()]
    assert len(apart) == 2 and all(any(record[:10] in text for record in broken) for text in apart)
    categories = spark.read.parquet(f"{scratch}/star/category/v=000001")
    assert_same(categories, small, trending.CATEGORY_DIM_SQL)


def test_stars_without_matches_or_dates_are_typed(spark, small, scratch):
    songs = spark.read.parquet(f"{small}/song_files.parquet").selectExpr("* EXCEPT (title)", "'no such title' AS title")
    os.makedirs(f"{scratch}/in")
    songs.write.parquet(f"{scratch}/in/song_files.parquet")
    spark.read.parquet(f"{small}/play_log.parquet").write.parquet(f"{scratch}/in/play_log.parquet")
    star = plays.play_star_lake(spark, f"{scratch}/in")
    assert star.count() == 0 and star.columns == list(plays.LAKE_COLS)
    t = [spark.read.parquet(f"{small}/{name}.parquet") for name in ("trending_videos", "category_docs")]
    undated = t[0].selectExpr("* EXCEPT (trending_date)", "'never' AS trending_date")
    fact = trending.build_trending_star(spark, undated, t[1], f"{scratch}/star")
    assert dict(fact.dtypes)["trending_date"] == "date" and fact.where("trending_date IS NULL").count() == fact.count() > 0
