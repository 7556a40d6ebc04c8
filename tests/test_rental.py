"""Rental functions, merges, constraint checks and the sales star against reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same, rows_of

from starweave.plans import rental

JOBS = ["inventory_in_stock", "film_in_stock", "film_not_in_stock", "inventory_holder",
        "customer_balance", "rewards_report", "patron_merge", "payment_period", "rental_orphans",
        "film_domain_check", "patron_unique_check", "cascade_key_update", "restrict_delete",
        "sales_date_dim", "movie_dim", "sales_star", "film_fulltext_terms"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, medium, name):
    df = getattr(rental, name)(spark, medium)
    assert_same(df, medium, getattr(rental, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["inventory_holder", "customer_balance", "patron_merge",
                                  "rental_orphans", "patron_unique_check", "sales_star"])
def test_odd_tables(spark, odd, name):
    df = getattr(rental, name)(spark, odd)
    assert_same(df, odd, getattr(rental, name.upper() + "_SQL"))


def test_stock_functions_partition_the_copies(spark, medium):
    inn = set(rows_of(rental.film_in_stock(spark, medium)))
    out = set(rows_of(rental.film_not_in_stock(spark, medium)))
    assert not inn & out


def test_zero_threshold_fails(spark, small):
    with pytest.raises(ValueError):
        rental.rewards_report(spark, small, min_count=0)


def test_patron_merge_is_idempotent(spark, small, scratch):
    first = rows_of(rental.patron_merge(spark, small, table_root=scratch + "/patron"))
    again = rows_of(rental.patron_merge(spark, small, table_root=scratch + "/patron"))
    assert sorted(first) == sorted(again)
    from starweave.operators.loads import versions
    assert versions(spark, scratch + "/patron") == [1, 2]


def test_fulltext_keeps_stop_word_positions(spark):
    from pyspark.sql import functions as F

    from starweave.functions.text import fulltext_terms
    df = spark.createDataFrame([(1, "The Cat and the Hat-trick, Ölçü 42")], "id long, t string")
    got = {r[1]: list(r[2]) for r in fulltext_terms(df, "id", F.col("t")).collect()}
    assert got == {"cat": [2], "hat": [5], "trick": [6], "ölçü": [7]}
