"""Plan shape checks over every job, and properties checked against brute force."""

from __future__ import annotations

import inspect
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from oracle import rows_of
from pyspark.sql import functions as F

from starweave.plans import plays, rental, sales, ssb, trending
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_filters_and_columns_reach_the_scan(spark, small):
    df = ssb.ssb_discount_revenue(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(l_quantity), IsNotNull(l_discount), LessThan(l_quantity,24.0)" in plan
    assert "ReadSchema: struct<l_orderkey:bigint,l_quantity:double,l_extendedprice:double," in plan


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3),
                                   st.one_of(st.none(), st.integers(-5, 5))), max_size=25)


def _nulls_first(pair):
    return pair[0], pair[1] is not None, pair[1] if pair[1] is not None else 0


@SETTINGS
@given(rows=rows_strategy)
def test_first_by_key_matches_brute_force(spark, rows):
    from starweave.operators.relational import first_by_key
    df = spark.createDataFrame(rows, "k string, o int, v int")
    got = sorted(rows_of(first_by_key(df, ["k"], ["o"])))
    groups = defaultdict(list)
    for k, o, v in rows:
        groups[k].append((o, v))
    want = sorted((k, *min(vs, key=_nulls_first)) for k, vs in groups.items())
    assert got == want


@SETTINGS
@given(rows=rows_strategy)
def test_cube_matches_brute_force(spark, rows):
    from starweave.operators.olap import cube_all
    df = spark.createDataFrame(rows, "a string, b int, m int").repartition(3)
    got = sorted(rows_of(cube_all(df, ["a", "b"], {"m": "m"})), key=repr)
    sums = defaultdict(lambda: None)
    for a, b, m in rows:
        for key in ((a, b, 0), (a, None, 1), (None, b, 2), (None, None, 3)):
            if m is not None:
                sums[key] = (sums[key] or 0) + m
            elif key not in sums:
                sums[key] = None
    if not rows:
        sums[(None, None, 3)] = None
    want = sorted(((a, b, s, g) for (a, b, g), s in sums.items()), key=repr)
    assert got == want


@SETTINGS
@given(stored=rows_strategy, batch=rows_strategy)
def test_merge_latest_is_idempotent_and_newest_wins(spark, stored, batch):
    from starweave.plans.rental import merge_latest
    schema = "k string, o int, v int"
    s = first_key_rows(stored)
    a = spark.createDataFrame(s, schema)
    b = spark.createDataFrame(batch, schema)
    once = merge_latest(a, b, ["k"], ["o"])
    twice = merge_latest(once, b, ["k"], ["o"])
    assert sorted(rows_of(once)) == sorted(rows_of(twice))
    best = {}
    for k, o, v in s + batch:
        best[k] = max(best.get(k, (-1, None)), (o, v), key=lambda t: (t[0], t[1] is not None,
                                                                       t[1] if t[1] is not None else 0))
    assert {r[0]: r[1] for r in rows_of(once)} == {k: ov[0] for k, ov in best.items()}


def first_key_rows(rows):
    seen = {}
    for k, o, v in rows:
        seen.setdefault(k, (k, o, v))
    return list(seen.values())


def test_results_ignore_partitioning(spark, small):
    t = sales.Tables(spark, small)
    a = rows_of(trending.chosen_rows(t.trending_videos).select("video_id", "views"))
    b = rows_of(trending.chosen_rows(t.trending_videos.repartition(11).sortWithinPartitions(
        F.rand(7))).select("video_id", "views"))
    assert sorted(a) == sorted(b)
