"""Load the normalised rental source into declared tables that keep their keys and domains.

Parquet tables enforce no constraints, so the load does: a row whose value
leaves its domain, or names a parent that was not loaded itself, is set apart
with the reason.  A rejected film therefore also rejects its copies, their
rentals and the payments for these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators import quality as q
from starweave.operators.loads import next_version, reset_tables, with_defaults
from starweave.operators.relational import first_by_key
from starweave.plans.rental import FILM_DEFAULTS, RATINGS, YEAR_RANGE, latest_patrons
from starweave.session import run_dir
from starweave.sources.tables import Tables

#: Foreign keys of each table: column, parent table, the parent's key.
PARENTS = {
    "inventory": [("film_id", "film", "film_id")],
    "rental": [("inventory_id", "inventory", "inventory_id"), ("customer_id", "patron", "customer_id")],
    "payment": [("rental_id", "rental", "rental_id"), ("customer_id", "patron", "customer_id")],
}


def in_parent(rows: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Add ``<column>_known``: true where the column names a row of ``parent``, else null."""
    known = parent.select(F.col(key).alias(column)).dropDuplicates([column]).withColumn(f"{column}_known", F.lit(True))
    return rows.join(known, column, "left")


def with_broken(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``broken``: name and value of each column that breaks its rule (false or null)."""
    found = [F.when(~F.coalesce(rule, F.lit(False)), F.struct(
        F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value")))
        for column, rule in rules.items()]
    return rows.withColumn("broken", F.array_compact(F.array(*found)))


def checked_films(film: DataFrame, language: DataFrame) -> DataFrame:
    """Films with the columns that leave their domain or name an unknown language."""
    for column in ("language_id", "original_language_id"):
        film = in_parent(film, column, language, "language_id")
    rules = {"rating": F.col("rating").isin(*RATINGS), "release_year": F.col("release_year").between(*YEAR_RANGE),
             "language_id": F.col("language_id_known"), "original_language_id": F.col("original_language_id_known")}
    return with_broken(film, {column: F.col(column).isNull() | rule for column, rule in rules.items()})


def rental_source_load(spark: SparkSession, root: str, out: str | None = None,
                       database: str = "rental_source") -> DataFrame:
    """Recreate the five rental tables in ``database``, load them, and return the rejected rows with their causes.

    The load fails, after its report is written, if a table stayed empty.

    Each run writes below a new version of ``out``; the tables point at the newest.
    """
    t = Tables(spark, root)
    folder = next_version(spark, out or run_dir(spark, "rental_source"))
    sources = {"film": t.film, "patron": latest_patrons(t.patron), "inventory": t.inventory,
               "rental": first_by_key(t.rental, ["rental_id"], ["last_update"]), "payment": t.payment}
    schemas = {name: rows.schema for name, rows in sources.items()}
    schemas["film"] = with_defaults(schemas["film"], {name: repr(value) for name, value in FILM_DEFAULTS.items()})
    reset_tables(spark, schemas, folder, database)
    for name, rows in sources.items():
        checked = checked_films(rows, t.film_language) if name == "film" else rows
        for column, parent, key in PARENTS.get(name, ()):
            checked = in_parent(checked, column, spark.table(f"`{database}`.`{parent}`"), key)
        if name in PARENTS:
            checked = with_broken(checked, {column: F.col(f"{column}_known") for column, *_ in PARENTS[name]})
        if name == "patron":
            checked = with_broken(checked, {})
        checked.where("size(broken) = 0").select(*rows.columns).write.insertInto(f"`{database}`.`{name}`")
        if name != "patron":
            checked.select(F.lit(name).alias("table_name"), F.col(f"{name}_id").alias("row_key"),
                           F.explode("broken").alias("cause")).select("table_name", "row_key", "cause.*").write.mode(
                "append").parquet(f"{folder}/rejected")
    checks = q.checks_of_tables(spark, [f"{database}.{name}" for name in sources], [q.NOT_EMPTY])
    q.quality_gate(spark, checks, report_path=f"{folder}/quality")
    return spark.read.parquet(f"{folder}/rejected")


# --------------------------------------------------------- reference SQL (DuckDB)

RENTAL_SOURCE_LOAD_SQL = """
WITH bad_film AS (
  SELECT film_id, 'rating' AS c, rating AS v FROM film WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
  UNION ALL SELECT film_id, 'release_year', CAST(release_year AS VARCHAR) FROM film
            WHERE release_year NOT BETWEEN 1901 AND 2155
  UNION ALL SELECT film_id, 'language_id', CAST(language_id AS VARCHAR) FROM film
            WHERE language_id NOT IN (SELECT language_id FROM film_language)
  UNION ALL SELECT film_id, 'original_language_id', CAST(original_language_id AS VARCHAR) FROM film
            WHERE original_language_id NOT IN (SELECT language_id FROM film_language)),
good_film AS (SELECT film_id FROM film WHERE film_id NOT IN (SELECT film_id FROM bad_film)),
good_item AS (SELECT inventory_id FROM inventory WHERE film_id IN (SELECT film_id FROM good_film)),
r AS (SELECT DISTINCT ON (rental_id) * FROM rental),
good_rental AS (SELECT rental_id FROM r WHERE inventory_id IN (SELECT inventory_id FROM good_item)
                AND customer_id IN (SELECT customer_id FROM patron))
SELECT 'film' AS table_name, film_id AS row_key, c AS column_name, v AS value FROM bad_film
UNION ALL SELECT 'inventory', inventory_id, 'film_id', CAST(film_id AS VARCHAR) FROM inventory
          WHERE film_id NOT IN (SELECT film_id FROM good_film)
UNION ALL SELECT 'rental', rental_id, 'inventory_id', CAST(inventory_id AS VARCHAR) FROM r
          WHERE inventory_id NOT IN (SELECT inventory_id FROM good_item)
UNION ALL SELECT 'rental', rental_id, 'customer_id', CAST(customer_id AS VARCHAR) FROM r
          WHERE customer_id NOT IN (SELECT customer_id FROM patron)
UNION ALL SELECT 'payment', payment_id, 'rental_id', CAST(rental_id AS VARCHAR) FROM payment
          WHERE rental_id NOT IN (SELECT rental_id FROM good_rental)
UNION ALL SELECT 'payment', payment_id, 'customer_id', CAST(customer_id AS VARCHAR) FROM payment
          WHERE customer_id NOT IN (SELECT customer_id FROM patron)"""
