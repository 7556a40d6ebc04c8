"""Loads that run again, restart or meet unusual input.  All rows here are made up."""

from __future__ import annotations

import os

import pytest
from oracle import rows_of
from pyspark.sql import functions as F

from starweave.functions.text import strict_long
from starweave.operators.loads import current_version, publish_version
from starweave.operators.olap import store_cube
from starweave.operators.relational import first_by_key
from starweave.plans import history, plays, rental, sales, ssb, trending
from starweave.schemas import LOG_SCHEMA
from starweave.sources.tables import Tables
from starweave.streaming.incremental import PLAY_FACT_COLS, equal_sets, play_star_stream


@pytest.mark.parametrize("job", [
    plays.play_star_rowstore, plays.play_star_warehouse, plays.play_star_lake, plays.log_stage_conform,
    trending.trending_star, trending.category_dim, rental.sales_star, rental.cascade_key_update,
    rental.restrict_delete, history.history_by_session, history.keyed_history_load])
def test_a_second_run_into_the_same_folder_gives_the_same_rows(spark, small, scratch, job):
    first = sorted(rows_of(job(spark, small, out=scratch)), key=repr)
    assert sorted(rows_of(job(spark, small, out=scratch)), key=repr) == first


def test_each_scheduled_run_appends_once_and_reports(spark, small, scratch):
    once = plays.play_star_scheduled(spark, small, out=scratch).count()
    assert plays.play_star_scheduled(spark, small, out=scratch).count() == 2 * once
    assert len(os.listdir(scratch + "/_quality")) == 2


def test_keyed_tables_are_in_the_keyspace(spark, small, scratch):
    history.keyed_history_load(spark, small, out=scratch, keyspace="made_up_history")
    for name in history.KEYED:
        assert spark.table(f"made_up_history.{name}").count() == getattr(history, name)(spark, small).count() > 0


def test_a_half_written_version_is_passed_over(spark, scratch):
    publish_version(spark.range(1), scratch + "/t")
    os.makedirs(scratch + "/t/v=000002")
    publish_version(spark.range(3), scratch + "/t")
    assert spark.read.parquet(current_version(spark, scratch + "/t")).count() == 3


def test_stream_restarts_between_days_and_accepts_a_day_without_plays(spark, small, scratch):
    t = Tables(spark, small)
    log, songs = plays.stage_log(t.play_log), plays.stage_songs(t.song_files)
    days = sorted(row[0] for row in log.select("source_file").distinct().collect())[:3]
    parts = [log.where("page = 'Home'").limit(5)] + [log.where(F.col("source_file") == day) for day in days]

    def run():
        return play_star_stream(spark, scratch + "/in", LOG_SCHEMA, songs, scratch + "/star", scratch + "/state",
                                fmt="parquet", files_per_batch=1)

    counts = []
    for part in parts:
        part.select(*LOG_SCHEMA.fieldNames()).write.mode("append").parquet(scratch + "/in")
        counts.append(run().count())
    assert counts[0] == 0 and counts == sorted({*counts})
    fact = run()
    cols = [c for c in PLAY_FACT_COLS if c not in ("songplay_id", "item_in_session")]
    assert equal_sets(fact, plays.rowstore_fact(log.where(F.col("source_file").isin(days)), songs), cols)
    assert fact.select("songplay_id").distinct().count() == fact.count()
    assert spark.read.parquet(current_version(spark, scratch + "/star/artists")).count() > 0


def test_colocated_copies_of_two_folders_live_side_by_side(spark, small, scratch):
    laid = [sales.colocate_orders(spark, small, out=f"{scratch}/2027-01-0{day}", name=name)
            for day, name in ((1, None), (2, None), (3, "orders_by_key"))]
    assert len({rows_of(sales.revenue_by_month_number(spark, tables))[0] for tables in laid}) == 1


def test_numbers_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("7",), ("7\n",), ("-7",), ("7 ",), ("",)], "t string")
    assert [row[0] for row in texts.select(strict_long(F.col("t"))).collect()] == [7, None, -7, None, None]


def test_first_and_last_row_of_a_key(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 2, "a"), (1, 3, "c"), (2, None, "d")], "k int, o int, v string")
    assert sorted(rows_of(first_by_key(df, ["k"], ["o"]))) == [(1, 2, "a"), (2, None, "d")]
    assert sorted(rows_of(first_by_key(df, ["k"], [F.length("v"), -F.col("o")], descending=True))) == [
        (1, 2, "b"), (2, None, "d")]


def test_lines_are_filtered_before_they_meet_orders(spark, small):
    def scans_joined_first(df):
        """The tables below the join that brings order lines and orders together, for each side."""
        plan = df._jdf.queryExecution().optimizedPlan()

        def tables(node):
            text = node.toString()
            return {name for name, column in (("lineitem", "l_extendedprice"), ("orders", "o_orderkey"), ("part", "p_partkey"),
                                              ("supplier", "s_suppkey"), ("customer", "c_custkey")) if column in text}

        nodes, best = [plan], None
        while nodes:
            node = nodes.pop()
            children = [node.children().apply(i) for i in range(node.children().size())]
            if len(children) == 2 and {"lineitem", "orders"} <= tables(node):
                best = [tables(child) for child in children]
            nodes += [child for child in children if {"lineitem", "orders"} <= tables(child)]
        return best

    assert {"lineitem", "part", "supplier"} in scans_joined_first(ssb.ssb_brand_revenue(spark, small))
    assert {"lineitem", "supplier"} in scans_joined_first(ssb.ssb_city_drill(spark, small))
    for job in (sales.revenue_cube_slice, sales.revenue_cube_dice):
        sides = scans_joined_first(job(spark, small))
        assert {"lineitem", "part"} in sides and {"orders", "customer"} in sides


def test_video_dimension_does_not_read_descriptions(spark, small):
    plan = trending.video_dim(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "title" in plan and "description" not in plan


def test_a_large_grouping_is_written_by_several_tasks(spark, scratch):
    cube = spark.range(200_000).select(F.col("id").alias("cell"), F.lit(0).alias("grouping_id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store_cube(cube, scratch + "/cube")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(name.endswith(".parquet") for name in os.listdir(scratch + "/cube/grouping_id=0")) > 1
