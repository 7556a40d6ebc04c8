"""Tables kept current by batches equal those built at once; untouched buckets keep their files."""

from __future__ import annotations

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from starweave.operators.keyed_store import KeyedStore
from starweave.operators.loads import insert_ignore, upsert
from starweave.plans import upkeep

JOBS = [(upkeep.user_upkeep, upkeep.USER_UPKEEP_SQL), (upkeep.song_upkeep, upkeep.SONG_UPKEEP_SQL),
        (upkeep.customer_history_dim, upkeep.CUSTOMER_HISTORY_DIM_SQL),
        (upkeep.revenue_by_home_city, upkeep.REVENUE_BY_HOME_CITY_SQL)]


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=lambda value: getattr(value, "__name__", ""))
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_jobs_equal_reference_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    assert_same(job(spark, root), root, sql)


def test_current_customers_are_the_open_periods(spark, small, scratch):
    history = upkeep.customer_history_dim(spark, small, scratch)
    store = KeyedStore(spark, f"{scratch}/customers", upkeep.customer_statements(
        *(spark.read.parquet(f"{small}/{name}.parquet") for name in ("patron", "patron_changes"))).schema, ["customer_id"])
    open_periods = history.where("valid_to IS NULL").select("customer_id", *upkeep.DETAILS)
    assert rows_of(upkeep.current_customers(store)) == rows_of(open_periods)


def test_a_merge_leaves_other_buckets_alone(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame(rows, "id bigint, name string, level string, at int")

    def merge(stored, new):
        return upsert(stored, new, ["id"], ["level"], ["at"])

    store = KeyedStore(spark, scratch, batch().drop("at").schema, ["id"], buckets=8)
    assert store.read().count() == 0
    assert store.merge(batch(*[(i, f"n{i}", "free", 0) for i in range(50)]), merge, 1)
    before = store.bucket_folders()
    assert store.merge(batch((3, "other", "paid", 2), (3, "other", "free", 1)), merge, 2)
    after = store.bucket_folders()
    changed = [bucket for bucket in before if before[bucket] != after[bucket]]
    assert len(before) == 8 and len(changed) == 1
    assert store.read().where("id = 3").collect() == [(3, "n3", "paid")]
    # a replayed batch is passed over, and an ignored insert changes nothing
    assert not store.merge(batch((3, "other", "gone", 9)), merge, 2)
    rows = rows_of(store.read())
    store.merge(batch((3, "x", "y", 0)), lambda stored, new: insert_ignore(stored, new, ["id"], ["at"]), 3)
    assert rows_of(store.read()) == rows and len(rows) == 50
    # a bucket may lose all its rows
    store.merge(batch((3, "x", "y", 0)), lambda stored, new: stored.limit(0), 4)
    assert store.read().count() == 50 - store.spark.range(50).where(
        F.pmod(F.xxhash64("id"), F.lit(8)) == F.pmod(F.xxhash64(F.lit(3).cast("bigint")), F.lit(8))).count()


def test_late_and_repeated_statements(spark, scratch):
    """Made-up customers: one deleted before an older statement arrives, one inserted again."""
    patron = spark.createDataFrame([], ", ".join(["customer_id bigint, last_update timestamp_ntz, store_id bigint, first_name string",
                                                  "last_name string, email string, address_id bigint, activebool boolean"]))
    feed = [(1, 7, "insert", "2022-01-01", "A"), (2, 7, "delete", "2022-03-01", None), (3, 7, "update", "2022-02-01", "B"),
            (3, 7, "update", "2022-02-01", "B"), (4, 8, "delete", "2022-01-01", None), (5, 8, "insert", "2022-01-02", "C"),
            (6, 8, "update", "2022-01-03", "C"), (7, 8, "delete", "2022-01-04", None), (8, 8, "insert", "2022-01-04", "C")]
    changes = spark.createDataFrame(feed, "change_id bigint, customer_id bigint, op string, at string, first_name string").select(
        "*", F.col("at").cast("timestamp_ntz").alias("changed_at"), F.lit(1).cast("bigint").alias("store_id"),
        F.lit("L").alias("last_name"), F.lit(None).cast("string").alias("email"), F.lit(5).cast("bigint").alias("address_id"),
        F.lit(True).alias("activebool"))
    statements = upkeep.customer_statements(patron, changes)
    periods = upkeep.customer_periods(statements).select(
        "customer_id", "version", "first_name", F.date_format("valid_from", "MMdd"), F.date_format("valid_to", "MMdd"))
    assert rows_of(periods) == [(7, 1, "A", "0101", "0201"), (7, 2, "B", "0201", "0301"), (8, 1, "C", "0102", None)]
    store = KeyedStore(spark, scratch, statements.schema, ["customer_id"])
    for change_ids in ([1, 2, 4, 5], [3], [6, 7, 8], [3]):
        upkeep.merge_customers(store, statements.where(F.col("change_id").isin(change_ids)))
    assert [row["customer_id"] for row in upkeep.current_customers(store).collect()] == [8]
