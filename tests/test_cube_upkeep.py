"""The stored sales cube, SQL checks per table, and the rental functions for SQL callers."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from oracle import assert_same, rows_of

from starweave.operators import quality as q
from starweave.plans import rental, rental_functions
from starweave.sources.tables import Tables, register_views
from starweave.streaming import sales_cube


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_cube_equals_reference_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(sales_cube.sales_cube_upkeep(spark, root), root, sales_cube.SALES_CUBE_UPKEEP_SQL)


def test_cube_over_several_runs_and_a_replayed_batch(spark, small, scratch):
    root = f"{scratch}/in"
    os.makedirs(root)
    for name in ("rental", "inventory", "film", "patron", "address"):
        os.symlink(f"{small}/{name}.parquet", f"{root}/{name}.parquet")
    payments = spark.read.parquet(f"{small}/payment.parquet").repartition(5)
    payments.limit(0).write.parquet(f"{root}/payment.parquet")
    empty = sales_cube.sales_cube_upkeep(spark, root, f"{scratch}/cube")
    assert rows_of(empty) == [(None, None, None, 7, None, 0, 0)]
    for part in payments.randomSplit([1.0, 2.0, 3.0], seed=1):
        part.write.mode("append").parquet(f"{root}/payment.parquet")
        cube = sales_cube.sales_cube_upkeep(spark, root, f"{scratch}/cube", files_per_batch=2)
    assert_same(cube, small, sales_cube.SALES_CUBE_UPKEEP_SQL)
    stored = sales_cube.SalesCube(Tables(spark, root), f"{scratch}/cube")
    stored.add(payments, 0)
    assert_same(stored.read(), small, sales_cube.SALES_CUBE_UPKEEP_SQL)


def test_one_check_text_runs_on_each_table(spark, scratch):
    register_views({"made_up_full": spark.range(3), "made_up_empty": spark.range(0)})
    small_ids = q.TableCheck("large_ids", "SELECT count_if(id > 5) FROM IDENTIFIER(:table)", "eq", 0)
    checks = q.checks_of_tables(spark, ["made_up_full", "made_up_empty"], [q.NOT_EMPTY, small_ids])
    with pytest.raises(q.QualityError):
        q.quality_gate(spark, checks, report_path=f"{scratch}/report")
    report = spark.read.parquet(f"{scratch}/report").select("table_name", "check_name", "value", "passed")
    assert sorted(rows_of(report)) == [("made_up_empty", "large_ids", 0, True), ("made_up_empty", "rows", 0, False),
                                       ("made_up_full", "large_ids", 0, True), ("made_up_full", "rows", 3, True)]


def test_sql_functions_equal_the_jobs(spark, small):
    rental_functions.register(spark, small)
    film, store = rental._film_store(Tables(spark, small), None, None)
    for name in ("film_in_stock", "film_not_in_stock"):
        assert sorted(rows_of(spark.sql(f"SELECT * FROM {name}({film}, {store})"))) == sorted(rows_of(getattr(rental, name)(spark, small)))
    stock = {row["inventory_id"]: row["in_stock"] for row in rental.inventory_in_stock(spark, small).collect()}
    held = {row["inventory_id"]: row["customer_id"] for row in rental.inventory_holder(spark, small).collect()}
    out = [item for item, free in stock.items() if not free][:2]
    for item in [*out, next(item for item, free in stock.items() if free)]:
        got = spark.sql(f"SELECT inventory_in_stock({item}), inventory_held_by_customer({item})").first()
        assert tuple(got) == (stock[item], held[item])
    report = spark.sql("SELECT * FROM rewards_report(1, 5.00, DATE'2023-01-15')")
    want = rental.rewards_report(spark, small, 1, Decimal("5.00"), dt.date(2023, 1, 15))
    assert sorted(rows_of(report)) == sorted(rows_of(want.select(*report.columns))) != []
    for row in rental.customer_balance(spark, small).orderBy("customer_id").limit(3).collect():
        got = spark.sql(f"SELECT customer_balance({row['customer_id']}, TIMESTAMP_NTZ'2023-01-01')").first()[0]
        assert got == row["balance"]


def test_declared_defaults_fill_omitted_columns(spark, small, scratch):
    from starweave.plans.rental_source import rental_source_load

    rental_source_load(spark, small, scratch, database="made_up_source")
    film = "made_up_source.film"
    spark.sql(f"INSERT INTO {film} (film_id, title, rating) VALUES (-1, 'made up', NULL)")
    row = spark.table(film).where("film_id = -1").first()
    assert (row["rental_duration"], str(row["rental_rate"]), row["language_id"], row["rating"], row["length"]) == (3, "4.99", 1, None, None)
    report = spark.read.parquet(*[f"{scratch}/{name}/quality" for name in os.listdir(scratch)])
    assert report.count() == 5 and report.where("passed").count() == 5
