"""Film rental: the normalised rental tables, their sales star, and the
per-customer and per-item functions answered for all keys at once.

Inputs: ``film``, ``film_language``, ``inventory`` (copies of films in
stores), ``rental`` (rows equal in ``rental_id`` are copies), ``payment`` and
``patron`` (a customer may be re-exported with a later ``last_update``).

An *open* rental has no return date.  Stock, holder and balance functions
that a row-at-a-time system evaluates per item or per customer are computed
here as joins and aggregates over whole tables.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import date_key, is_weekend, month_bounds, overdue_days
from starweave.functions.keys import surrogate_key
from starweave.functions.text import fulltext_terms
from starweave.operators import quality as q
from starweave.operators.loads import (apply_defaults, current_version, last_write_wins, next_version,
                                       publish_version, touch_updated)
from starweave.operators.relational import first_by_key
from starweave.session import run_dir
from starweave.sources.tables import Tables, register_views

MONEY = "decimal(18,2)"
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
YEAR_RANGE = (1901, 2155)

# ----------------------------------------------------------------- helpers


def rentals(t: Tables) -> DataFrame:
    """Rentals with copies removed (rows equal in rental_id are copies)."""
    return t.rental.dropDuplicates(["rental_id"])


def open_rentals(t: Tables) -> DataFrame:
    return t.rental.where(F.col("return_date").isNull())


def open_items(t: Tables) -> DataFrame:
    """Distinct inventory ids with at least one open rental."""
    return open_rentals(t).select("inventory_id").distinct()


def latest_patrons(patron: DataFrame) -> DataFrame:
    """One row per customer: its row with the greatest last_update."""
    return first_by_key(patron, ["customer_id"], ["last_update"], descending=True)

# ----------------------------------------------------------- stock and holders


def inventory_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Every inventory item with whether it is in stock (no open rental)."""
    t = Tables(spark, root)
    out = open_items(t).withColumn("_open", F.lit(True))
    inv = t.inventory.select("inventory_id", "film_id", "store_id")
    return inv.join(out, "inventory_id", "left").select(
        "inventory_id", "film_id", "store_id", F.col("_open").isNull().alias("in_stock"))


def _film_store(t: Tables, film: int | None, store: int | None) -> tuple[int, int]:
    if film is not None and store is not None:
        return film, store
    first = t.inventory.orderBy("inventory_id").select("film_id", "store_id").first()
    return (first[0], first[1]) if first else (-1, -1)


def film_in_stock(spark: SparkSession, root: str, film: int | None = None,
                  store: int | None = None) -> DataFrame:
    """Copies of one film at one store that are in stock.

    Without arguments: the film and store of the lowest inventory id.
    """
    t = Tables(spark, root)
    film, store = _film_store(t, film, store)
    copies = t.inventory.where((F.col("film_id") == film) & (F.col("store_id") == store))
    return copies.join(open_items(t), "inventory_id", "left_anti").select("inventory_id")


def film_not_in_stock(spark: SparkSession, root: str, film: int | None = None,
                      store: int | None = None) -> DataFrame:
    """Copies of one film at one store that are rented out."""
    t = Tables(spark, root)
    film, store = _film_store(t, film, store)
    copies = t.inventory.where((F.col("film_id") == film) & (F.col("store_id") == store))
    return copies.join(open_items(t), "inventory_id", "left_semi").select("inventory_id")


def inventory_holder(spark: SparkSession, root: str) -> DataFrame:
    """Every item with the customer of its open rental (latest if several), else null."""
    t = Tables(spark, root)
    holder = open_rentals(t).groupBy("inventory_id").agg(
        F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id"))
    return t.inventory.select("inventory_id").join(holder, "inventory_id", "left")

# ----------------------------------------------------------- customer money


def customer_balance(spark: SparkSession, root: str,
                     as_of: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Rental fees plus late fees minus payments per customer, at ``as_of``.

    Late fees are 1.00 per whole day a returned rental lasted beyond the
    film's rental duration; open rentals and replacement charges add nothing.
    """
    t = Tables(spark, root)
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    films = t.film.select("film_id", "rental_rate", "rental_duration")
    rented = (rentals(t).where(F.col("rental_date") <= cutoff)
              .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
              .join(films, "film_id"))
    late = F.when(F.col("return_date").isNotNull(),
                  overdue_days(F.col("rental_date"), F.col("return_date"), F.col("rental_duration")))
    fees = rented.groupBy("customer_id").agg(
        F.sum("rental_rate").alias("rental_fees"),
        F.sum(F.coalesce(late, F.lit(0))).alias("late_days"))
    paid = (t.payment.where(F.col("payment_date") <= cutoff).groupBy("customer_id")
            .agg(F.sum("amount").alias("payments")))
    patrons = t.patron.select("customer_id").distinct()
    out = patrons.join(fees, "customer_id", "left").join(paid, "customer_id", "left")
    rental_fees = F.coalesce(F.col("rental_fees"), F.lit(0)).cast(MONEY)
    late_fees = F.coalesce(F.col("late_days"), F.lit(0)).cast(MONEY)
    payments = F.coalesce(F.col("payments"), F.lit(0)).cast(MONEY)
    return out.select("customer_id", rental_fees.alias("rental_fees"), late_fees.alias("late_fees"),
                      payments.alias("payments"),
                      (rental_fees + late_fees - payments).cast(MONEY).alias("balance"))


def rewards_report(spark: SparkSession, root: str, min_count: int = 7,
                   min_amount: Decimal = Decimal("20.00"),
                   as_of: dt.date = dt.date(2023, 1, 15)) -> DataFrame:
    """Customers above both thresholds in the calendar month three months back."""
    if not min_count or not min_amount:
        raise ValueError("rewards thresholds must be non-zero")
    t = Tables(spark, root)
    first, last = month_bounds(F.lit(as_of), 3)
    start, end = first.cast("timestamp_ntz"), F.date_add(last, 1).cast("timestamp_ntz")
    month = t.payment.where((F.col("payment_date") >= start) & (F.col("payment_date") < end))
    totals = (month.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total_amount"))
              .where((F.col("purchases") > min_count)
                     & (F.col("total_amount") > F.lit(min_amount).cast(MONEY))))
    who = latest_patrons(t.patron).select("customer_id", "store_id", "first_name", "last_name",
                                          "email")
    return totals.join(who, "customer_id").select(
        "customer_id", "store_id", "first_name", "last_name", "email",
        F.col("purchases").cast("bigint"), F.col("total_amount").cast(MONEY))


def payment_period(spark: SparkSession, root: str) -> DataFrame:
    """First and last payment time and the number of payments."""
    p = Tables(spark, root).payment
    return p.agg(F.min("payment_date").alias("first_payment"),
                 F.max("payment_date").alias("last_payment"),
                 F.count(F.lit(1)).cast("bigint").alias("payments"))

# ------------------------------------------------------------ merges and keys


def merge_latest(stored: DataFrame, batch: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Upsert where the newest row by ``order_by`` wins, whichever side it is on.

    Re-merging any input row is a no-op, so replays are harmless.
    """
    return last_write_wins(stored.unionByName(batch), keys, order_by).select(*stored.columns)


def patron_merge(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Merge re-exported customers into one current row each, published as a new version."""
    t = Tables(spark, root)
    table_root = table_root or run_dir(spark, "patron")
    batch = t.patron
    previous = current_version(spark, table_root)
    stored = spark.read.parquet(previous) if previous else batch.limit(0)
    path = publish_version(merge_latest(stored, batch, ["customer_id"], ["last_update"]), table_root)
    return spark.read.parquet(path).select(*batch.columns)


#: What a film gets for columns that a feed leaves out.
FILM_DEFAULTS = {"language_id": 1, "rental_duration": 3, "rental_rate": 4.99, "replacement_cost": 19.99, "rating": "G"}


def film_feed_merge(spark: SparkSession, root: str, out: str | None = None,
                    as_of: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Apply a feed of film titles and descriptions (the parts) to the catalogue.

    Known films take both from the feed, new ones get the declared defaults, and
    every film in the feed is stamped ``as_of``.  Entries without a title are
    rejected and stored apart.  The merged catalogue is the next version below ``out``.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "film_feed")
    previous = current_version(spark, f"{out}/film")
    film = spark.read.parquet(previous) if previous else first_by_key(t.film, ["film_id"], ["last_update"], True)
    feed = t.part.select(F.col("p_partkey").alias("film_id"), F.col("p_name").alias("title"),
                         F.col("p_type").alias("description"))
    publish_version(feed.where(F.col("title").isNull()), f"{out}/rejected")
    feed = first_by_key(feed.where(F.col("title").isNotNull()), ["film_id"], ["title"])
    known = film.drop("title", "description").join(feed, "film_id").select(*film.columns)
    new = apply_defaults(feed.join(film, "film_id", "left_anti"), film.schema, {
        name: F.lit(value) for name, value in FILM_DEFAULTS.items()})
    merged = touch_updated(film, known.unionByName(new), ["film_id"], F.lit(as_of).cast("timestamp_ntz"))
    return spark.read.parquet(publish_version(merged, f"{out}/film")).select(*film.columns)


def rental_late_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per store and day, rentals returned after their allowed duration, and their whole late days.

    The report is also published as the view ``rental_late_returns``.
    """
    t = Tables(spark, root)
    rentals = first_by_key(t.rental.select("rental_id", "rental_date", "return_date", "inventory_id"),
                           ["rental_id"], ["rental_date"])
    items = t.inventory.select("inventory_id", "film_id", "store_id").dropDuplicates(["inventory_id"])
    films = t.film.select("film_id", "rental_duration").dropDuplicates(["film_id"])
    day = 86_400_000_000
    over = F.expr(f"timestampdiff(MICROSECOND, rental_date, return_date) - rental_duration * {day}L")
    late = (rentals.join(items, "inventory_id").join(films, "film_id").withColumn("over", over).where("over > 0"))
    report = late.groupBy("store_id", F.to_date("return_date").alias("return_day")).agg(
        F.count("*").alias("late_rentals"), F.sum(F.expr(f"over div {day}L")).alias("late_days"))
    register_views({"rental_late_returns": report})
    return report


def overdue_notices(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """One notice per customer with rentals out past their allowed duration at ``as_of``.

    Holds the contact details, the film titles and the most whole days overdue.
    It is also published as the view ``overdue_notices``.
    """
    t = Tables(spark, root)
    now, day = F.lit(as_of).cast("timestamp_ntz"), 86_400_000_000
    out = rentals(t).where((F.col("rental_date") <= now) & (F.col("return_date").isNull() | (F.col("return_date") > now)))
    over = F.timestamp_diff("MICROSECOND", F.col("rental_date"), now) - F.col("rental_duration") * F.lit(day)
    late = (out.select("customer_id", "inventory_id", "rental_date")
            .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(t.film.select("film_id", "title", "rental_duration"), "film_id")
            .withColumn("over", over).where("over > 0"))
    who = latest_patrons(t.patron.select("customer_id", "last_update", "first_name", "last_name", "email"))
    grouped = late.groupBy("customer_id").agg(
        F.count("*").alias("rentals"), F.array_join(F.array_sort(F.collect_list("title")), ", ").alias("titles"),
        F.max(F.expr(f"over div {day}L")).alias("days_overdue"))
    report = grouped.join(who, "customer_id").select("customer_id", "first_name", "last_name", "email", "rentals",
                                                     "titles", "days_overdue")
    register_views({"overdue_notices": report})
    return report


def cascade_key_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Renumber films rated exactly 'G' (id + 1,000,000) in film and, by cascade, inventory."""
    t = Tables(spark, root)
    key_map = (t.film.where(F.col("rating") == "G")
               .select(F.col("film_id").alias("old_id"),
                       (F.col("film_id") + F.lit(1_000_000)).alias("new_id")))
    out = out or run_dir(spark, "cascade_key_update")
    publish_version(q.cascade_key_update(t.film, "film_id", key_map), f"{out}/film")
    inventory = publish_version(q.cascade_key_update(t.inventory, "film_id", key_map), f"{out}/inventory")
    return spark.read.parquet(inventory).select("inventory_id", "film_id", "store_id", "last_update")


def restrict_delete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Report inventory rows blocking the delete of films rated 'NC-17'; delete the
    films only when none is blocked, otherwise keep film unchanged."""
    t = Tables(spark, root)
    targets = t.film.where(F.col("rating") == "NC-17").select("film_id")
    report = q.restrict_delete(targets, "film_id", t.inventory, "film_id")
    out = out or run_dir(spark, "restrict_delete")
    report = spark.read.parquet(publish_version(report, f"{out}/report"))
    blocked = report.where("blocked").limit(1).count() > 0
    remaining = t.film if blocked else t.film.join(targets, "film_id", "left_anti")
    publish_version(remaining, f"{out}/film")
    return report

# ------------------------------------------------------------ checks


def rental_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values of the rental tables that point at no parent row."""
    t = Tables(spark, root)
    checks = [
        (t.rental, "inventory_id", t.inventory, "inventory_id", "rental.inventory_id"),
        (t.rental, "customer_id", t.patron, "customer_id", "rental.customer_id"),
        (t.payment, "rental_id", t.rental, "rental_id", "payment.rental_id"),
        (t.payment, "customer_id", t.patron, "customer_id", "payment.customer_id"),
        (t.inventory, "film_id", t.film, "film_id", "inventory.film_id"),
    ]
    out = None
    for child, fk, parent, pk, label in checks:
        part = q.check_foreign_keys(child, fk, parent, pk, label)
        out = part if out is None else out.unionByName(part)
    return out


def film_domain_check(spark: SparkSession, root: str) -> DataFrame:
    """Films whose rating or release year breaks its declared domain."""
    film = Tables(spark, root).film
    lo, hi = YEAR_RANGE
    return q.check_domain(film, "film_id", {
        "rating": ("rating", F.col("rating").isin(list(RATINGS))),
        "release_year": ("release_year", F.col("release_year").between(lo, hi)),
    })


def patron_unique_check(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key test of the customer export on customer_id."""
    return q.check_unique(Tables(spark, root).patron, ["customer_id"])


def film_fulltext_terms(spark: SparkSession, root: str) -> DataFrame:
    """Search terms and word positions from each film's title and description."""
    film = Tables(spark, root).film
    text = F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "),
                    F.coalesce(F.col("description"), F.lit("")))
    return fulltext_terms(film, "film_id", text)

# ------------------------------------------------------------ the sales star


def sales_date_rows(payment: DataFrame) -> DataFrame:
    days = payment.select(F.to_date("payment_date").alias("date")).distinct()
    d = F.col("date")
    return days.select(date_key(d).alias("date_key"), "date", F.year(d).alias("year"),
                       F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                       F.dayofmonth(d).alias("day"), F.weekofyear(d).alias("week"),
                       is_weekend(d).alias("is_weekend"))


def sales_date_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment date with calendar attributes."""
    return sales_date_rows(Tables(spark, root).payment)


def movie_rows(film: DataFrame, language: DataFrame) -> DataFrame:
    names = language.select("language_id", F.rtrim("name").alias("name"))
    lang = names.select(F.col("language_id").alias("_lid"), F.col("name").alias("language"))
    orig = names.select(F.col("language_id").alias("_oid"),
                        F.col("name").alias("original_language"))
    joined = (film.join(lang, film.language_id == lang._lid)
              .join(orig, film.original_language_id == orig._oid, "left"))
    return joined.select(F.col("film_id").alias("movie_key"), "film_id", "title", "description",
                         "release_year", "language", "original_language", "rental_duration",
                         "length", "rating", "special_features")


def movie_dim(spark: SparkSession, root: str) -> DataFrame:
    """Films with their language and optional original-language names."""
    t = Tables(spark, root)
    return movie_rows(t.film, t.film_language)


def sales_fact_rows(t: Tables) -> DataFrame:
    """One row per payment whose rental and item exist; keys from the item."""
    pay = t.payment.select("payment_id", "customer_id", "rental_id", "amount", "payment_date")
    rent = rentals(t).select("rental_id", "inventory_id")
    inv = t.inventory.select("inventory_id", "film_id", "store_id")
    rows = pay.join(rent, "rental_id").join(inv, "inventory_id").select(
        "payment_id", date_key(F.col("payment_date")).alias("date_key"),
        F.col("customer_id").alias("customer_key"), F.col("film_id").alias("movie_key"),
        F.col("store_id").alias("store_key"), F.col("amount").alias("sales_amount"))
    return surrogate_key(rows, ["payment_id"], "sales_key", start=1)


def customer_rows(patron: DataFrame, load_date: Column) -> DataFrame:
    """Latest row per customer, stamped with the load date as validity start and end."""
    latest = latest_patrons(patron)
    return latest.select(F.col("customer_id").alias("customer_key"), "customer_id", "first_name",
                         "last_name", "email", "address_id", "active", "create_date",
                         load_date.alias("start_date"), load_date.alias("end_date"))


def store_rows(inventory: DataFrame, load_date: Column) -> DataFrame:
    return (inventory.select(F.col("store_id")).distinct()
            .select(F.col("store_id").alias("store_key"), "store_id",
                    load_date.alias("start_date"), load_date.alias("end_date")))


def sales_star(spark: SparkSession, root: str, out: str | None = None,
               load_date: dt.date | None = None) -> DataFrame:
    """3NF rental tables to a sales star: dimensions first, then the fact, then
    foreign-key checks (reported next to the tables); returns the fact."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "sales_star")
    stamp = F.lit(load_date).cast("date") if load_date else F.current_date()
    dims = {"date": sales_date_rows(t.payment), "customer": customer_rows(t.patron, stamp),
            "movie": movie_rows(t.film, t.film_language), "store": store_rows(t.inventory, stamp)}
    stored = {name: spark.read.parquet(publish_version(df, f"{out}/dim_{name}")) for name, df in dims.items()}
    fact = spark.read.parquet(publish_version(sales_fact_rows(t), f"{out}/fact_sales"))
    checks = []
    for fk, dim, pk in (("date_key", "date", "date_key"), ("customer_key", "customer", "customer_key"),
                        ("movie_key", "movie", "movie_key"), ("store_key", "store", "store_key")):
        orphans = q.check_foreign_keys(fact, fk, stored[dim], pk).select(F.count(F.lit(1)))
        checks.append(q.Check("fact_sales", f"orphan_{fk}", orphans, "eq", 0))
    q.quality_gate(spark, checks, raise_on_failure=False, report_path=next_version(spark, f"{out}/_quality"))
    return fact.select("sales_key", "payment_id", "date_key", "customer_key", "movie_key",
                       "store_key", "sales_amount")


# --------------------------------------------------------- reference SQL (DuckDB)

_OPEN = "(SELECT DISTINCT inventory_id FROM rental WHERE return_date IS NULL)"
_FIRST_ITEM = "(SELECT film_id, store_id FROM inventory ORDER BY inventory_id LIMIT 1)"

INVENTORY_IN_STOCK_SQL = f"""
SELECT i.inventory_id, i.film_id, i.store_id, o.inventory_id IS NULL AS in_stock
FROM inventory i LEFT JOIN {_OPEN} o ON i.inventory_id = o.inventory_id"""

FILM_IN_STOCK_SQL = f"""
SELECT i.inventory_id FROM inventory i JOIN {_FIRST_ITEM} k
  ON i.film_id = k.film_id AND i.store_id = k.store_id
WHERE i.inventory_id NOT IN {_OPEN}"""

FILM_NOT_IN_STOCK_SQL = f"""
SELECT i.inventory_id FROM inventory i JOIN {_FIRST_ITEM} k
  ON i.film_id = k.film_id AND i.store_id = k.store_id
WHERE i.inventory_id IN {_OPEN}"""

INVENTORY_HOLDER_SQL = """
SELECT i.inventory_id, h.customer_id FROM inventory i LEFT JOIN (
  SELECT inventory_id, customer_id FROM (
    SELECT *, row_number() OVER (PARTITION BY inventory_id
                                 ORDER BY rental_date DESC, rental_id DESC) AS rn
    FROM rental WHERE return_date IS NULL) WHERE rn = 1) h
ON i.inventory_id = h.inventory_id"""

CUSTOMER_BALANCE_SQL = """
WITH r AS (SELECT DISTINCT ON (rental_id) * FROM rental),
fees AS (
  SELECT r.customer_id, sum(f.rental_rate) AS rental_fees,
         sum(CASE WHEN r.return_date IS NULL THEN 0 ELSE greatest(
               trunc((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000.0)
               - f.rental_duration, 0) END) AS late_days
  FROM r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
  WHERE r.rental_date <= TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1),
paid AS (SELECT customer_id, sum(amount) AS payments FROM payment
         WHERE payment_date <= TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1),
c AS (SELECT DISTINCT customer_id FROM patron)
SELECT c.customer_id,
       CAST(coalesce(rental_fees, 0) AS DECIMAL(18,2)) AS rental_fees,
       CAST(coalesce(late_days, 0) AS DECIMAL(18,2)) AS late_fees,
       CAST(coalesce(payments, 0) AS DECIMAL(18,2)) AS payments,
       CAST(coalesce(rental_fees, 0) + coalesce(late_days, 0) - coalesce(payments, 0)
            AS DECIMAL(18,2)) AS balance
FROM c LEFT JOIN fees USING (customer_id) LEFT JOIN paid USING (customer_id)"""

REWARDS_REPORT_SQL = """
WITH m AS (
  SELECT customer_id, count(*) AS purchases, sum(amount) AS total_amount FROM payment
  WHERE CAST(payment_date AS DATE) BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
  GROUP BY 1 HAVING count(*) > 7 AND sum(amount) > 20.00),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                     ORDER BY last_update DESC) AS rn FROM patron) WHERE rn = 1)
SELECT m.customer_id, p.store_id, p.first_name, p.last_name, p.email, m.purchases,
       CAST(m.total_amount AS DECIMAL(18,2)) AS total_amount
FROM m JOIN p ON m.customer_id = p.customer_id"""

PATRON_MERGE_SQL = """
SELECT customer_id, store_id, first_name, last_name, email, address_id, activebool, create_date,
       active, last_update
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) AS rn
      FROM patron) WHERE rn = 1"""

PAYMENT_PERIOD_SQL = """
SELECT min(payment_date) AS first_payment, max(payment_date) AS last_payment, count(*) AS payments
FROM payment"""


def _orphan_sql(child: str, fk: str, parent: str, pk: str) -> str:
    return (f"SELECT '{child}.{fk}' AS child, {fk} AS key, count(*) AS rows FROM {child} "
            f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {parent} "
            f"WHERE {pk} IS NOT NULL) GROUP BY {fk}")


RENTAL_ORPHANS_SQL = "\nUNION ALL\n".join([
    _orphan_sql("rental", "inventory_id", "inventory", "inventory_id"),
    _orphan_sql("rental", "customer_id", "patron", "customer_id"),
    _orphan_sql("payment", "rental_id", "rental", "rental_id"),
    _orphan_sql("payment", "customer_id", "patron", "customer_id"),
    _orphan_sql("inventory", "film_id", "film", "film_id")])

FILM_DOMAIN_CHECK_SQL = """
SELECT film_id, 'rating' AS rule, rating AS value FROM film
WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
UNION ALL
SELECT film_id, 'release_year', CAST(release_year AS VARCHAR) FROM film
WHERE release_year IS NOT NULL AND release_year NOT BETWEEN 1901 AND 2155"""

PATRON_UNIQUE_CHECK_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM patron)) AS distinct_rows,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)
         AS distinct_keys,
       (SELECT count(*) FROM (SELECT customer_id FROM patron GROUP BY 1 HAVING count(*) > 1))
         AS duplicate_keys,
       count(*) = count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)
         AS passed
FROM patron"""

CASCADE_KEY_UPDATE_SQL = """
SELECT i.inventory_id, coalesce(m.new_id, i.film_id) AS film_id, i.store_id, i.last_update
FROM inventory i LEFT JOIN (SELECT film_id AS old_id, film_id + 1000000 AS new_id FROM film
                            WHERE rating = 'G') m ON i.film_id = m.old_id"""

RESTRICT_DELETE_SQL = """
SELECT f.film_id, count(i.inventory_id) AS copies, count(i.inventory_id) > 0 AS blocked
FROM film f LEFT JOIN inventory i ON f.film_id = i.film_id
WHERE f.rating = 'NC-17' GROUP BY f.film_id"""

SALES_DATE_DIM_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, year(d) AS year,
       quarter(d) AS quarter, month(d) AS month, day(d) AS day, week(d) AS week,
       isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT CAST(payment_date AS DATE) AS d FROM payment)"""

MOVIE_DIM_SQL = """
SELECT f.film_id AS movie_key, f.film_id, f.title, f.description, f.release_year,
       rtrim(l.name) AS language, rtrim(o.name) AS original_language, f.rental_duration,
       f.length, f.rating, f.special_features
FROM film f JOIN film_language l ON f.language_id = l.language_id
LEFT JOIN film_language o ON f.original_language_id = o.language_id"""

SALES_STAR_SQL = """
SELECT row_number() OVER (ORDER BY p.payment_id) AS sales_key, p.payment_id,
       CAST(strftime(p.payment_date, '%Y%m%d') AS INTEGER) AS date_key,
       p.customer_id AS customer_key, i.film_id AS movie_key, i.store_id AS store_key,
       p.amount AS sales_amount
FROM payment p JOIN (SELECT DISTINCT ON (rental_id) rental_id, inventory_id FROM rental) r
  ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id"""

FILM_FULLTEXT_TERMS_SQL = r"""
WITH w AS (SELECT film_id, regexp_extract_all(coalesce(title, '') || ' ' || coalesce(description, ''),
                                              '\p{L}+') AS ws FROM film),
e AS (SELECT film_id, lower(ws[i]) AS term, CAST(i AS INTEGER) AS pos
      FROM w, range(1, len(ws) + 1) r(i))
SELECT film_id, term, list(pos ORDER BY pos) AS positions FROM e
WHERE term NOT IN ('a', 'an', 'and', 'in', 'of', 'the', 'who')
GROUP BY film_id, term"""

RENTAL_LATE_RETURNS_SQL = """
WITH late AS (
  SELECT i.store_id, CAST(r.return_date AS DATE) AS return_day,
         epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000 AS over
  FROM (SELECT DISTINCT ON (rental_id) * FROM rental) r
  JOIN (SELECT DISTINCT inventory_id, film_id, store_id FROM inventory) i USING (inventory_id)
  JOIN (SELECT DISTINCT film_id, rental_duration FROM film) f USING (film_id))
SELECT store_id, return_day, count(*) AS late_rentals, CAST(sum(over // 86400000000) AS BIGINT) AS late_days
FROM late WHERE over > 0 GROUP BY ALL"""

OVERDUE_NOTICES_SQL = """
WITH late AS (
  SELECT r.customer_id, f.title,
         epoch_us(TIMESTAMP '2023-01-01') - epoch_us(r.rental_date) - f.rental_duration * 86400000000 AS over
  FROM (SELECT DISTINCT ON (rental_id) * FROM rental) r
  JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
  WHERE r.rental_date <= TIMESTAMP '2023-01-01'
    AND (r.return_date IS NULL OR r.return_date > TIMESTAMP '2023-01-01')),
p AS (SELECT DISTINCT ON (customer_id) * FROM patron ORDER BY customer_id, last_update DESC)
SELECT customer_id, first_name, last_name, email, count(*) AS rentals,
       string_agg(title, ', ' ORDER BY title) AS titles, max(over // 86400000000) AS days_overdue
FROM late JOIN p USING (customer_id) WHERE over > 0 GROUP BY ALL"""
