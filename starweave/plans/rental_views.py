"""Named rental views over the full normalised schema.

These views need tables beyond the film, inventory, rental, payment and
patron exports: actors and their film links, categories and film links,
addresses with cities and countries, staff and stores.  Each function takes
those tables as DataFrames:

* ``actor``         actor_id, first_name, last_name
* ``film_actor``    actor_id, film_id
* ``category``      category_id, name
* ``film_category`` film_id, category_id
* ``address``       address_id, address, address2, district, city_id, postal_code, phone
* ``city``          city_id, city, country_id
* ``country``       country_id, country
* ``staff``         staff_id, first_name, last_name, address_id, email, store_id, active
* ``store``         store_id, manager_staff_id, address_id

Text lists are ``", "``-joined in a total order, so results never depend on
input order; a list over nothing is null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.dates import stamp_validity
from starweave.functions.text import capitalize


def sorted_list(values: Column, sep: str = ", ") -> Column:
    """Aggregate: the non-null values, sorted, joined with ``sep``; null if none.  Equal values all stay."""
    arr = F.array_sort(F.collect_list(values))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def places(address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Address with its city and country (an address without a city keeps nulls)."""
    c = city.join(country, "country_id", "left").select("city_id", "city", "country")
    return address.join(c, "city_id", "left")


def actor_info(actor: DataFrame, film_actor: DataFrame, film: DataFrame, category: DataFrame,
               film_category: DataFrame) -> DataFrame:
    """Per actor, ``Category: title, title; Category: title`` over the actor's films,
    categories and titles sorted; null for an actor with no categorised film."""
    titled = (film_actor.join(film.select("film_id", "title"), "film_id")
              .join(film_category, "film_id").join(category, "category_id"))
    per_cat = titled.groupBy("actor_id", F.col("name").alias("category")).agg(
        sorted_list(F.col("title")).alias("titles"))
    per_actor = per_cat.groupBy("actor_id").agg(
        sorted_list(F.concat(F.col("category"), F.lit(": "), F.col("titles")), "; ")
        .alias("film_info"))
    return actor.join(per_actor, "actor_id", "left").select(
        "actor_id", "first_name", "last_name", "film_info")


def _film_rows(film: DataFrame, category: DataFrame, film_category: DataFrame) -> DataFrame:
    return (film.join(film_category, "film_id").join(category, "category_id")
            .select(F.col("film_id").alias("fid"), "title", "description",
                    F.col("name").alias("category"), F.col("rental_rate").alias("price"),
                    "length", "rating"))


def film_list(film: DataFrame, category: DataFrame, film_category: DataFrame, actor: DataFrame,
              film_actor: DataFrame, capitalized: bool = False) -> DataFrame:
    """Per film and category: price, length, rating and its actors' names.

    All joins are inner, so a film with no actor or no category is left out.  With
    ``capitalized`` names are capitalised and first and last names run together.
    """
    rows = _film_rows(film, category, film_category)
    if capitalized:
        name = F.concat(capitalize(F.col("first_name")), capitalize(F.col("last_name")))
    else:
        name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    cast = film_actor.join(actor, "actor_id").select(F.col("film_id").alias("fid"),
                                                    name.alias("actor"))
    grouped = rows.join(cast, "fid").groupBy("fid", "title", "description", "category", "price",
                                            "length", "rating")
    return grouped.agg(sorted_list(F.col("actor")).alias("actors"))


def customer_list(customer: DataFrame, address: DataFrame, city: DataFrame,
                  country: DataFrame) -> DataFrame:
    """Customers with name, address, postal code, phone, city, country, an
    ``active`` note (empty text when inactive) and store."""
    placed = places(address, city, country)
    return customer.join(placed, "address_id").select(
        F.col("customer_id").alias("id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"), "address",
        F.col("postal_code").alias("zip_code"), "phone", "city", "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"))


def staff_list(staff: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Staff with name, address, postal code, phone, city, country and store."""
    placed = places(address, city, country)
    return staff.join(placed, "address_id").select(
        F.col("staff_id").alias("id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"), "address",
        F.col("postal_code").alias("zip_code"), "phone", "city", "country",
        F.col("store_id").alias("sid"))


def customer_dim(customer: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame,
                 as_of: dt.date | None = None) -> DataFrame:
    """Customer dimension: the customer's address, district, city and country,
    validity start and end both the load date (no history is kept)."""
    placed = places(address, city, country)
    return stamp_validity(customer.join(placed, "address_id", "left").select(
        F.col("customer_id").alias("customer_key"), "customer_id", "first_name", "last_name",
        "email", "address", "address2", "district", "city", "country", "postal_code", "phone",
        "active", "create_date"), as_of)


def store_dim(store: DataFrame, staff: DataFrame, address: DataFrame, city: DataFrame,
              country: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Store dimension: address, district, city, country and manager name, stamped."""
    placed = places(address, city, country)
    manager = staff.select(F.col("staff_id").alias("manager_staff_id"),
                           F.col("first_name").alias("manager_first_name"),
                           F.col("last_name").alias("manager_last_name"))
    return stamp_validity(store.join(placed, "address_id", "left").join(manager, "manager_staff_id", "left").select(
        F.col("store_id").alias("store_key"), "store_id", "address", "address2", "district", "city", "country",
        "postal_code", "manager_first_name", "manager_last_name"), as_of)
