"""Rental views on small hand-built tables (names and places are made up for the test)."""

from __future__ import annotations

import datetime as dt

from oracle import rows_of

from starweave.plans import rental_views as v


def _schema(spark):
    film = spark.createDataFrame([(1, "ALPHA", "d1", 0.99, 50, "G"), (2, "BETA", "d2", 2.99, 90, "R"),
                                  (3, "GAMMA", "d3", 4.99, 70, "PG")],
                                 "film_id long, title string, description string, rental_rate double, "
                                 "length int, rating string")
    actor = spark.createDataFrame([(10, "ANNA", "SMITH"), (11, "BOB", "JONES"), (12, "CY", "NOFILM")],
                                  "actor_id long, first_name string, last_name string")
    film_actor = spark.createDataFrame([(10, 1), (10, 2), (11, 2)], "actor_id long, film_id long")
    category = spark.createDataFrame([(100, "Drama"), (101, "Action")], "category_id long, name string")
    film_category = spark.createDataFrame([(1, 100), (2, 100), (2, 101)],
                                          "film_id long, category_id long")
    return film, actor, film_actor, category, film_category


def test_actor_info(spark):
    film, actor, film_actor, category, film_category = _schema(spark)
    got = {r[0]: r[3] for r in rows_of(v.actor_info(actor, film_actor, film, category, film_category))}
    assert got == {10: "Action: BETA; Drama: ALPHA, BETA", 11: "Action: BETA; Drama: BETA", 12: None}


def test_film_list_drops_films_without_actors(spark):
    film, actor, film_actor, category, film_category = _schema(spark)
    got = sorted((r[0], r[3], r[7]) for r in
                 rows_of(v.film_list(film, category, film_category, actor, film_actor)))
    assert got == [(1, "Drama", "ANNA SMITH"), (2, "Action", "ANNA SMITH, BOB JONES"),
                   (2, "Drama", "ANNA SMITH, BOB JONES")]
    cap = sorted(r[7] for r in rows_of(v.film_list(film, category, film_category, actor, film_actor,
                                                   capitalized=True)))
    assert cap[0] == "AnnaSmith"


def test_customer_and_store_dimensions(spark):
    address = spark.createDataFrame([(1, "1 Road", None, "North", 7, "00001", "555"),
                                     (2, "2 Road", None, "South", 8, "00002", "556")],
                                    "address_id long, address string, address2 string, district string, "
                                    "city_id long, postal_code string, phone string")
    city = spark.createDataFrame([(7, "Town", 1)], "city_id long, city string, country_id long")
    country = spark.createDataFrame([(1, "Land")], "country_id long, country string")
    customer = spark.createDataFrame([(5, 1, "AL", "BE", "a@b", 1, True, None, dt.date(2020, 1, 1)),
                                      (6, 2, "CE", "DE", None, 2, False, 1, dt.date(2020, 1, 2))],
                                     "customer_id long, store_id long, first_name string, last_name string, "
                                     "email string, address_id long, activebool boolean, active int, "
                                     "create_date date")
    lst = {r[0]: r for r in rows_of(v.customer_list(customer, address, city, country))}
    assert lst[5][1] == "AL BE" and lst[5][7] == "active" and lst[6][7] == ""
    assert lst[6][5] is None  # city 8 is unknown: the address keeps null places
    dim = rows_of(v.customer_dim(customer, address, city, country, dt.date(2023, 1, 1)))
    assert {r[0] for r in dim} == {5, 6} and all(r[-1] == dt.date(2023, 1, 1) for r in dim)
    staff = spark.createDataFrame([(9, "MAN", "AGER", 1, None, 1, True)],
                                  "staff_id long, first_name string, last_name string, address_id long, "
                                  "email string, store_id long, active boolean")
    store = spark.createDataFrame([(1, 9, 2)], "store_id long, manager_staff_id long, address_id long")
    sd = rows_of(v.store_dim(store, staff, address, city, country, dt.date(2023, 1, 1)))
    assert sd[0][0] == 1 and sd[0][8:10] == ("MAN", "AGER")
    sl = rows_of(v.staff_list(staff, address, city, country))
    assert sl[0][1] == "MAN AGER" and sl[0][5] == "Town"
