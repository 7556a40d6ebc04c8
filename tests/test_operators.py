"""Operators on small made-up tables: load modes, keys, checks and readers."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from oracle import rows_of
from pyspark.sql import functions as F


def test_upsert_first_and_last(spark):
    from starweave.operators.loads import insert_ignore, upsert
    target = spark.createDataFrame([(1, "Ann", "free", 10)], "id long, name string, level string, ts long")
    batch = spark.createDataFrame([(1, "Anna", "paid", 20), (2, "Bo", "free", 5), (2, "Bob", "paid", 6)],
                                  "id long, name string, level string, ts long")
    up = sorted(rows_of(upsert(target, batch, ["id"], ["level"], ["ts"])))
    assert up == [(1, "Ann", "paid", 10), (2, "Bo", "paid", 5)]
    ig = sorted(rows_of(insert_ignore(target, batch, ["id"], ["ts"])))
    assert ig == [(1, "Ann", "free", 10), (2, "Bo", "free", 5)]


def test_touch_updated_and_defaults(spark):
    from starweave.operators.loads import apply_defaults, touch_updated
    from starweave.schemas import fields
    target = spark.createDataFrame([(1, "a", dt.datetime(2020, 1, 1)), (2, "b", dt.datetime(2020, 1, 1))],
                                   "id long, v string, last_update timestamp_ntz")
    changes = spark.createDataFrame([(2, "B"), (3, "c")], "id long, v string")
    now = F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz")
    got = sorted(rows_of(touch_updated(target, changes, ["id"], now)))
    assert got == [(1, "a", dt.datetime(2020, 1, 1)), (2, "B", dt.datetime(2023, 1, 1)),
                   (3, "c", dt.datetime(2023, 1, 1))]
    df = spark.createDataFrame([(1, None)], "id long, note string")
    shaped = apply_defaults(df, fields(("id", "bigint"), ("note", "string"), ("active", "int")),
                            {"active": F.lit(1), "note": F.lit("x")})
    assert rows_of(shaped) == [(1, None, 1)]


def test_checks(spark):
    from starweave.operators import quality as q
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "c")], "k long, v string")
    assert rows_of(q.check_unique(df, ["k"])) == [(4, 3, 3, 1, False)]
    assert sorted(rows_of(q.null_counts(df))) == [("k", 1), ("v", 1)]
    parent = spark.createDataFrame([(1,)], "k long")
    assert rows_of(q.check_foreign_keys(df, "k", parent, "k")) == [("k", 2, 1)]
    assert rows_of(q.duplicate_keys(df, ["k"])) == [(1, 2)]
    contract = StructType([StructField("k", IntegerType()), StructField("w", StringType())])
    assert sorted(rows_of(q.check_schema(df, contract))) == [
        ("k", "int", "bigint", "type"), ("v", None, "string", "extra"), ("w", "string", None, "missing")]


def test_dates(spark):
    from starweave.functions.dates import (date_key, month_bounds, overdue_days, stamp_validity,
                                           weekday_of)
    df = spark.createDataFrame([(dt.datetime(2022, 12, 25, 10), dt.datetime(2023, 1, 1, 9))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(date_key(F.col("a")), weekday_of(F.col("a"), "sunday0"),
                  weekday_of(F.col("a"), "monday1"), *month_bounds(F.to_date("b"), 3),
                  overdue_days(F.col("a"), F.col("b"), F.lit(3))).first()
    assert tuple(r) == (20221225, 0, 7, dt.date(2022, 10, 1), dt.date(2022, 10, 31), 3)
    assert stamp_validity(df, dt.date(2023, 1, 1)).first()["end_date"] == dt.date(2023, 1, 1)
    with pytest.raises(ValueError):
        weekday_of(F.col("a"), "tuesday")
