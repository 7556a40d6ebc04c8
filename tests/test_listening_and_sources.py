"""Next songs, level history, overdue notices, tag report, declared rental tables and the staged log."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from oracle import assert_same

from starweave.plans import listening, plays, rental, rental_source, trending
from starweave.schemas import LOG_SCHEMA

JOBS = [(listening.next_song_suggestions, listening.NEXT_SONG_SUGGESTIONS_SQL),
        (listening.user_level_history, listening.USER_LEVEL_HISTORY_SQL),
        (rental.overdue_notices, rental.OVERDUE_NOTICES_SQL),
        (rental_source.rental_source_load, rental_source.RENTAL_SOURCE_LOAD_SQL),
        (trending.trending_tag_report, trending.TRENDING_TAG_REPORT_SQL)]


@pytest.mark.parametrize("which", ["medium", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_match_their_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def store(spark, root, **tables):
    """Write small made-up tables, each given as (schema, rows)."""
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


PLAY = "sessionId long, itemInSession int, ts long, userId string, level string, song string, artist string, page string"


def test_next_songs_of_a_made_up_log(spark, scratch):
    rows = [(1, 0, 0, "1", "free", "a", "x", "NextSong"), (1, 1, 0, "1", "free", None, None, "Home"),
            (1, 999, 0, "1", "free", "b", "x", "NextSong"), (1, 999, 0, "1", "free", "b", "x", "NextSong"),
            (1, 5000, 0, "1", "free", "b", "x", "NextSong"), (1, 5001, 0, "1", "free", "b", "y", "NextSong"),
            (2, 3, 0, "", "free", "a", "x", "NextSong"), (2, 2, 0, "", "free", "b", "x", "NextSong"),
            (2, 4, 0, "", "free", "B", "x", "NextSong")]
    found = listening.next_song_suggestions(spark, store(spark, scratch, play_log=(PLAY, rows)), k=1)
    assert sorted(map(tuple, found.collect())) == [
        ("a", "x", 1, "B", "x", 1), ("b", "x", 1, "a", "x", 1)]


def test_level_periods_join_over_days_and_sessions(spark, scratch):
    day = listening.DAY_MS
    rows = [(session, 0, ts, "7", level, "a", "x", page) for session, ts, level, page in [
        (1, 5, "free", "NextSong"), (2, day + 1, "free", "NextSong"), (3, day + 2, "paid", "NextSong"),
        (4, day + 3, "free", "Home"), (5, 3 * day, "paid", "NextSong"), (6, 3 * day + 1, "free", "NextSong")]]
    found = listening.user_level_history(spark, store(spark, scratch, play_log=(PLAY, [*rows, rows[0]])))
    at = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    assert sorted(map(tuple, found.collect())) == [
        (7, 1, "free", at(5), at(day + 2), 2), (7, 2, "paid", at(day + 2), at(3 * day + 1), 2),
        (7, 3, "free", at(3 * day + 1), None, 1)]


def test_a_rejected_film_rejects_what_hangs_on_it(spark, small, scratch):
    found = rental_source.rental_source_load(spark, small, out=scratch, database="made_up_source")
    again = rental_source.rental_source_load(spark, small, out=scratch, database="made_up_source")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, again.collect()))
    tables = plays.Tables(spark, small)
    for name in ("film", "inventory", "rental", "payment"):
        key = f"{name}_id"
        rejected = {row.row_key for row in again.where(f"table_name = '{name}'").collect()}
        loaded = [row[0] for row in spark.table(f"made_up_source.{name}").select(key).collect()]
        assert len(loaded) == len({*loaded}) and rejected.isdisjoint(loaded)
        assert rejected | {*loaded} == {row[0] for row in tables[name].select(key).collect()}
    assert spark.sql("""SELECT count(*) FROM made_up_source.rental r
        LEFT ANTI JOIN made_up_source.inventory i ON r.inventory_id = i.inventory_id""").first()[0] == 0


def test_recreating_a_table_never_drops_its_files(spark, small):
    spark.sql("CREATE DATABASE IF NOT EXISTS owned_source")
    spark.sql("CREATE TABLE IF NOT EXISTS owned_source.film (film_id BIGINT) USING parquet")
    with pytest.raises(ValueError, match="owns its files"):
        rental_source.rental_source_load(spark, small, database="owned_source")


def test_log_files_are_staged_once_whatever_their_depth(spark, scratch):
    # made-up events with values that a careless load would change
    events = [{"userId": "26", "registration": 1.540344794796e12, "song": ' "é"\n ', "ts": 1541105830796, "artist": ""},
              {"userId": "", "registration": 1.5, "length": 0.1, "sessionId": 2**40},
              {"userId": "7\n", "registration": None}, {"userId": "99999999999999999999"}]
    for number, event in enumerate(events):
        folder = os.path.join(scratch, "raw", *["deep"] * number)
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{number}.json", "w") as file:
            file.write(json.dumps(event) + "\n")
    for _ in range(2):
        staged = plays.load_log_files(spark, f"{scratch}/raw", f"{scratch}/staging")
        assert staged.columns == LOG_SCHEMA.fieldNames()
        rows = sorted(staged.collect(), key=lambda row: (row.userId or 0, row.length or 0))
        assert [(row.userId, row.registration) for row in rows] == [(None, None)] * 3 + [(26, 1540344794796)]
        assert (rows[3].song, rows[3].artist, rows[3].ts) == (' "é"\n ', "", 1541105830796)
        assert (rows[2].length, rows[2].sessionId) == (0.1, 2**40)
