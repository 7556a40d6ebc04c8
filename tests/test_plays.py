"""Song-play star, keyed history and log checks against their reference SQL."""

from __future__ import annotations

from pathlib import Path

import pytest
from oracle import assert_same, rows_of

from starweave.plans import history, plays

PLAY_JOBS = ["songs_dim", "songs_dim_distinct", "artists_dim", "artists_dim_distinct",
             "users_dim_distinct", "users_dim_current", "time_dim", "time_dim_all_events",
             "song_at", "session_playlist", "song_listeners", "play_star_rowstore",
             "play_star_warehouse", "play_star_scheduled", "play_star_lake", "star_quality_gate",
             "play_file_counts", "table_row_counts", "log_null_check", "log_stage_conform"]
ORDERED = {"session_playlist", "song_listeners"}
HISTORY_JOBS = ["keyed_history_load", "history_by_session", "history_by_user", "listeners_by_song"]


@pytest.mark.parametrize("name", PLAY_JOBS)
def test_play_jobs_match_reference_sql(spark, medium, name):
    df = getattr(plays, name)(spark, medium)
    assert_same(df, medium, getattr(plays, name.upper() + "_SQL"), ordered=name in ORDERED)


@pytest.mark.parametrize("name", HISTORY_JOBS)
def test_history_jobs_match_reference_sql(spark, medium, name):
    df = getattr(history, name)(spark, medium)
    assert_same(df, medium, getattr(history, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["songs_dim", "users_dim_current", "play_star_rowstore",
                                  "play_star_scheduled", "log_null_check", "log_stage_conform"])
def test_odd_tables(spark, odd, name):
    df = getattr(plays, name)(spark, odd)
    assert_same(df, odd, getattr(plays, name.upper() + "_SQL"))


def test_log_schema_check_reports_type_and_extra(spark, medium):
    got = {r[0]: r[1:] for r in rows_of(plays.log_schema_check(spark, medium))}
    assert got["sessionId"] == ("int", "bigint", "type")
    assert got["source_file"] == (None, "string", "extra")
    assert len(got) == 2


def test_rowstore_is_independent_of_partitioning(spark, small):
    log = plays.Tables(spark, small).play_log
    songs = plays.Tables(spark, small).song_files
    a = rows_of(plays.rowstore_fact(log, songs))
    b = rows_of(plays.rowstore_fact(log.repartition(7).orderBy("userAgent"), songs.repartition(3)))
    assert sorted(a) == sorted(b)


def test_users_merge_keeps_first_names_and_latest_level(spark):
    # made-up plays: a user who upgrades, then a late file with an older free play
    cols = ("userId string, firstName string, lastName string, gender string, level string, "
            "ts bigint, sessionId bigint, itemInSession int, page string")
    early = spark.createDataFrame([("5", "Ann", "Old", "F", "free", 100, 1, 0, "NextSong"),
                                   ("5", "Ann", "New", "F", "paid", 300, 2, 0, "NextSong")], cols)
    late = spark.createDataFrame([("5", "Ann", "Late", "F", "free", 200, 1, 5, "NextSong")], cols)
    both = plays.users_current(early.unionByName(late))
    assert rows_of(both) == [(5, "Ann", "Old", "F", "paid")]


def test_quality_gate_rejects_unknown_op_and_raises_after_report(spark):
    from starweave.operators import quality as q
    one = spark.range(1)
    with pytest.raises(ValueError):
        q.quality_gate(spark, [q.Check("t", "rows", one.selectExpr("count(*)"), "lt", 0)])
    with pytest.raises(q.QualityError) as err:
        q.quality_gate(spark, [q.Check("t", "rows", one.selectExpr("count(*)"), "eq", 0),
                               q.Check("t", "more", one.selectExpr("count(*)"), "gt", 0)])
    assert len(err.value.failed) == 1


def test_keyed_layout_sorts_within_files(spark, small, scratch):
    df = history.history_by_user(spark, small, out=scratch + "/hbu")
    assert df.count() == df.select("user_id", "session_id", "item_in_session").distinct().count()
    for file in {row[0] for row in df.select("_metadata.file_path").distinct().collect()}:
        keys = [tuple(row) for row in spark.read.parquet(file).select("user_id", "session_id", "item_in_session")
                .collect()]
        assert keys == sorted(keys)


@pytest.mark.parametrize("name", ["late_arrivals", "session_summary", "play_profile_report"])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_listening_analytics(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = getattr(plays, name)(spark, root)
    assert_same(df, root, getattr(plays, name.upper() + "_SQL"))


def test_users_merge_into_stored_table(spark, small, scratch):
    from starweave.operators.loads import versions
    first = rows_of(plays.users_dim_current(spark, small, table_root=scratch + "/users"))
    again = rows_of(plays.users_dim_current(spark, small, table_root=scratch + "/users"))
    assert sorted(first) == sorted(again)
    assert versions(spark, scratch + "/users") == [1, 2]


def test_profile_report_counts_without_numbering(spark, small):
    plan = plays.play_profile_report(spark, small)._jdf.queryExecution().analyzed().toString()
    assert "LogicalRDD" not in plan


def test_song_folders_are_written_by_many_tasks(spark, small, scratch):
    plays.play_star_lake(spark, small, out=scratch)
    files = [path.name for path in Path(scratch, "songs").glob("v=*/year=*/artist_id=*/part-*.parquet")]
    assert len({name.split("-")[1] for name in files}) > 1
