"""Sales cubes and top lists against their reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest
from oracle import assert_same, rows_of

from starweave.plans import sales

ORDERED = {"revenue_by_month_country", "payment_details"}
JOBS = ["revenue_cube", "revenue_union_groupings", "revenue_grouping_sets", "revenue_base_cube",
        "revenue_cube_slice", "revenue_cube_dice", "revenue_roll_up", "revenue_drill_down",
        "revenue_cube_materialized", "revenue_by_month_country", "revenue_3nf", "revenue_star",
        "top_films_by_revenue", "top_cities_by_revenue", "revenue_by_month_number",
        "top_districts_by_addresses", "payment_details", "sales_by_category", "sales_by_store",
        "revenue_cube_by_week"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, medium, name):
    df = getattr(sales, name)(spark, medium)
    assert_same(df, medium, getattr(sales, name.upper() + "_SQL"), ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["revenue_cube", "revenue_grouping_sets", "revenue_base_cube", "revenue_star",
                                  "revenue_cube_by_week",
                                  "revenue_3nf", "top_cities_by_revenue", "sales_by_store"])
def test_odd_rows_match_reference_sql(spark, odd, name):
    df = getattr(sales, name)(spark, odd)
    assert_same(df, odd, getattr(sales, name.upper() + "_SQL"))


def test_cube_acceptance_value(spark, medium):
    rows = rows_of(sales.revenue_cube(spark, medium))
    assert len(rows) == 338
    total = [r for r in rows if r[3] == 3]
    assert len(total) == 1 and str(total[0][2]) == "3183256271.63"


def test_cube_equals_union_and_star_equals_3nf(spark, small):
    cube = {(None if r[0] is None else str(r[0]), r[1], r[2])
            for r in rows_of(sales.revenue_cube(spark, small))}
    union = set(rows_of(sales.revenue_union_groupings(spark, small)))
    assert cube == union
    assert sorted(rows_of(sales.revenue_star(spark, small))) == \
        sorted(rows_of(sales.revenue_3nf(spark, small)))


def test_roll_up_law(spark, small):
    """Every country cell equals the sum of its cities."""
    from pyspark.sql import functions as F
    t = sales.Tables(spark, small)
    city = sales._by_place(t, "city").withColumn("country", F.regexp_replace("city", "-C[0-9]+$", ""))
    by_city = city.groupBy("day", "rating", "country").agg(F.sum("revenue").alias("r"))
    by_country = sales._by_place(t, "country").groupBy("day", "rating", "country").agg(
        F.sum("revenue").alias("r"))
    assert sorted(rows_of(by_city)) == sorted(rows_of(by_country))


def test_empty_input_keeps_grand_total(spark):
    from starweave.operators.olap import cube_all
    empty = spark.createDataFrame([], "month int, country string, revenue decimal(18,2)")
    rows = rows_of(cube_all(empty, ["month", "country"], {"revenue": "revenue"}))
    assert rows == [(None, None, None, 3)]


def test_materialized_cube_reads_one_partition(spark, small, scratch):
    from starweave.operators.olap import read_cube
    sales.revenue_cube_materialized(spark, small, out=scratch + "/cube").collect()
    plan = read_cube(spark, scratch + "/cube", 3)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(grouping_id" in plan
    assert len(rows_of(read_cube(spark, scratch + "/cube", 3))) == 1


def test_colocated_layout_gives_same_answers_without_an_order_shuffle(spark, medium, scratch):
    laid = sales.colocate_orders(spark, medium, out=scratch + "/co")
    for name in ("revenue_cube", "revenue_3nf", "top_cities_by_revenue"):
        assert_same(getattr(sales, name)(spark, laid), medium, getattr(sales, name.upper() + "_SQL"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sales.dated_lines(laid, "l_suppkey")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning(l_orderkey" not in plan
