"""Star Schema Benchmark queries, review scans and loaders."""

from __future__ import annotations

import pytest
from oracle import assert_same

from starweave.plans import ssb

SSB_JOBS = ["ssb_star_load", "ssb_discount_revenue", "ssb_brand_revenue", "ssb_city_drill",
            "ssb_daily_revenue"]


@pytest.mark.parametrize("name", SSB_JOBS)
def test_ssb_matches_reference_sql(spark, medium, name):
    df = getattr(ssb, name)(spark, medium)
    assert_same(df, medium, getattr(ssb, name.upper() + "_SQL"),
                ordered=name in ("ssb_brand_revenue", "ssb_city_drill"))


def test_discount_band_row_count(spark, medium):
    from pyspark.sql import functions as F
    t = ssb.Tables(spark, medium)
    rows = ssb.lineorder(t).where((F.col("lo_year") == 1997) & F.col("lo_discount").between(1, 3)
                                  & (F.col("lo_quantity") < 24))
    assert rows.count() == 1295


def test_colocated_join_has_no_exchange_before_the_join(spark, small, scratch):
    df = ssb.ssb_daily_revenue(spark, small, out=scratch + "/ssb")
    plan = df._jdf.queryExecution().executedPlan().toString()
    join_at = plan.find("Join")
    assert join_at >= 0
    below_join = plan[join_at:]
    assert "Exchange hashpartitioning(lo_partkey" not in below_join
    assert "Exchange hashpartitioning(p_partkey" not in below_join


def test_star_load_on_odd_tables(spark, odd):
    assert_same(ssb.ssb_star_load(spark, odd), odd, ssb.SSB_STAR_LOAD_SQL)
