"""What to buy, whom to credit and what to offer: reports over films, their copies, casts and rentals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.plans.rental import rentals
from starweave.sources.tables import Tables


def actor_revenue_shares(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per actor, each film's revenue being divided equally among its cast."""
    t = Tables(spark, root)
    # added up per rental first, so that few rows meet the items
    items = t.payment.groupBy("rental_id").agg(F.sum("amount").alias("amount")).join(
        rentals(t).select("rental_id", "inventory_id"), "rental_id").groupBy("inventory_id").agg(F.sum("amount").alias("amount"))
    earned = items.join(t.inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("film_id").agg(
        F.sum("amount").cast("double").alias("earned"))
    cast = t.film_credits.select("film_id", F.explode("actors").alias("actor")).where("actor.actor_id IS NOT NULL")
    parts = cast.groupBy("film_id", "actor.actor_id").agg(F.min("actor.first_name").alias("first_name"),
                                                          F.min("actor.last_name").alias("last_name"))
    sizes = parts.groupBy("film_id").agg(F.count("*").alias("size"))
    shares = sizes.join(earned, "film_id", "left").select("film_id", F.coalesce(F.col("earned") / F.col("size"), F.lit(0.0)).alias("share"))
    return parts.join(shares, "film_id").groupBy("actor_id").agg(
        F.min("first_name").alias("first_name"), F.min("last_name").alias("last_name"),
        F.count("*").alias("films"), F.sum("share").alias("revenue"))


def film_stock_demand(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Per film and store: copies, rentals, the most copies out at once, and the hours in which none was left."""
    t = Tables(spark, root)
    now = F.lit(as_of).cast("timestamp_ntz")
    out = rentals(t).select("inventory_id", F.col("rental_date").alias("start"),
                            F.least(F.coalesce("return_date", now), now).alias("end")).where("start < end")
    # rentals of one item that overlap or touch keep it out once
    earlier = Window.partitionBy("inventory_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    stretch = Window.partitionBy("inventory_id").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)).cast("int")
    items = out.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(stretch)).groupBy("inventory_id", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("rentals"))
    copies = t.inventory.groupBy("film_id", "store_id").agg(F.count("*").alias("copies"))
    placed = items.join(t.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
    moves = placed.select("film_id", "store_id", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("move"), "rentals"),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("move"), F.lit(0).cast("bigint").alias("rentals")))))
    moments = moves.groupBy("film_id", "store_id", "at").agg(F.sum("move").alias("move"), F.sum("rentals").alias("rentals"))
    in_time = Window.partitionBy("film_id", "store_id").orderBy("at")
    levels = moments.withColumn("out", F.sum("move").over(in_time)).withColumn(
        "micros", F.timestamp_diff("MICROSECOND", F.col("at"), F.lead("at").over(in_time)))
    used = levels.join(copies, ["film_id", "store_id"]).groupBy("film_id", "store_id").agg(
        F.sum("rentals").alias("rentals"), F.max("out").alias("peak_out"),
        (F.sum(F.when(F.col("out") == F.col("copies"), F.col("micros"))) / 3_600_000_000).alias("sold_out_hours"))
    return copies.join(used, ["film_id", "store_id"], "left").join(t.film.select("film_id", "title"), "film_id", "left").select(
        "film_id", "store_id", "title", "copies",
        *(F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in ("rentals", "peak_out")),
        F.coalesce("sold_out_hours", F.lit(0.0)).alias("sold_out_hours"))


def film_suggestions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every customer, the ``k`` most rented films they have never had from the category they rent most."""
    t = Tables(spark, root)
    rented = (rentals(t).select("customer_id", "inventory_id").join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
              .join(t.film.select("film_id"), "film_id").groupBy("customer_id", "film_id").agg(F.count("*").alias("times")))
    named = t.film_credits.select("film_id", F.explode("categories").alias("category")).where("category IS NOT NULL").distinct()
    known = rented.join(named, "film_id").groupBy("customer_id", "category").agg(
        F.sum("times").alias("times"), F.count("*").alias("known"))
    favourite = known.groupBy("customer_id").agg(F.min_by(F.struct("category", "known"), F.struct(-F.col("times"), "category")).alias("f"))
    totals = rented.groupBy("film_id").agg(F.sum("times").alias("rentals"))
    ranked = named.join(t.film.select("film_id", "title"), "film_id").join(totals, "film_id", "left").select(
        "category", "film_id", "title", F.coalesce("rentals", F.lit(0)).alias("rentals")).withColumn(
        "place", F.row_number().over(Window.partitionBy("category").orderBy(F.desc("rentals"), "film_id")))
    # who has had n films of the category finds k new ones among its first n + k
    reach = favourite.select("customer_id", "f.category", (F.col("f.known") + k).alias("reach"))
    new = reach.join(ranked, "category").where("place <= reach").join(rented, ["customer_id", "film_id"], "left_anti")
    return new.withColumn("rank", F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))).where(
        F.col("rank") <= k).select("customer_id", "rank", "category", "film_id", "title", "rentals")


# --------------------------------------------------------- reference SQL (DuckDB)

_RENTED = "r AS (SELECT DISTINCT ON (rental_id) * FROM rental)"

ACTOR_REVENUE_SHARES_SQL = f"""
WITH {_RENTED},
earned AS (SELECT i.film_id, sum(p.amount) AS earned FROM payment p JOIN r USING (rental_id) JOIN inventory i USING (inventory_id) GROUP BY 1),
part AS (SELECT film_id, unnest(actors) AS a FROM film_credits),
pair AS (SELECT DISTINCT film_id, a.actor_id AS actor_id FROM part WHERE a.actor_id IS NOT NULL),
share AS (SELECT film_id, count(*) AS size FROM pair GROUP BY 1)
SELECT actor_id, (SELECT min(a.first_name) FROM part WHERE a.actor_id = pair.actor_id) AS first_name,
       (SELECT min(a.last_name) FROM part WHERE a.actor_id = pair.actor_id) AS last_name,
       count(*) AS films, sum(CAST(coalesce(earned, 0) AS DOUBLE) / size) AS revenue
FROM pair JOIN share USING (film_id) LEFT JOIN earned USING (film_id) GROUP BY actor_id"""

FILM_STOCK_DEMAND_SQL = f"""
WITH {_RENTED},
o AS (SELECT i.film_id, i.store_id, inventory_id, rental_date AS s, least(coalesce(return_date, TIMESTAMP '2023-01-01'), TIMESTAMP '2023-01-01') AS e
      FROM r JOIN inventory i USING (inventory_id)),
u AS (SELECT * FROM o WHERE s < e),
c AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL),
moment AS (SELECT DISTINCT film_id, store_id, s AS t FROM u UNION SELECT film_id, store_id, e FROM u),
step AS (SELECT *, lead(t) OVER (PARTITION BY film_id, store_id ORDER BY t) AS until FROM moment),
level AS (SELECT step.film_id, step.store_id, t, until, count(DISTINCT inventory_id) AS n
          FROM step LEFT JOIN u ON u.film_id = step.film_id AND u.store_id = step.store_id AND s <= t AND t < e GROUP BY ALL)
SELECT c.film_id, c.store_id, (SELECT title FROM film f WHERE f.film_id = c.film_id) AS title, copies,
       (SELECT count(*) FROM u WHERE u.film_id = c.film_id AND u.store_id = c.store_id) AS rentals,
       coalesce(max(n), 0) AS peak_out,
       coalesce(sum(CASE WHEN n = copies THEN epoch_us(until) - epoch_us(t) END) / 3600000000.0, 0.0) AS sold_out_hours
FROM c LEFT JOIN level l ON l.film_id = c.film_id AND l.store_id = c.store_id GROUP BY ALL"""

FILM_SUGGESTIONS_SQL = f"""
WITH {_RENTED},
x AS (SELECT r.customer_id, i.film_id FROM r JOIN inventory i USING (inventory_id) JOIN film USING (film_id)),
genre AS (SELECT DISTINCT film_id, category FROM (SELECT film_id, unnest(categories) AS category FROM film_credits) WHERE category IS NOT NULL),
fav AS (SELECT customer_id, category FROM x JOIN genre USING (film_id) GROUP BY customer_id, category
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1),
n AS (SELECT film_id, count(*) AS rentals FROM x GROUP BY 1)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY coalesce(rentals, 0) DESC, film_id) AS INTEGER) AS rank,
       category, film_id, title, coalesce(rentals, 0) AS rentals
FROM fav JOIN genre USING (category) JOIN film USING (film_id) LEFT JOIN n USING (film_id)
     ANTI JOIN x USING (customer_id, film_id)
QUALIFY rank <= 5"""
