"""Dimension tables kept current batch by batch, instead of built anew from all input.

* Users arrive with each week's plays: names keep their first value, the level takes the last.
* Songs arrive with new song files: a song that is already known stays as it is.
* Customers arrive as an export and a feed of changes; the newest statement about each counts.

The customer dimension with history is derived from the same statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.operators.keyed_store import KeyedStore, in_batches
from starweave.operators.loads import insert_ignore, last_write_wins, upsert
from starweave.plans import plays
from starweave.session import run_dir
from starweave.sources.tables import Tables

WEEK_MS = 7 * 24 * 3600 * 1000


def user_upkeep(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The users table after merging the plays of each week in turn."""
    out = out or run_dir(spark, "user_upkeep")
    log = plays.plays(Tables(spark, root).play_log).where(plays.user_number().isNotNull())
    rows = log.select(plays.user_number().alias("user_id"), F.col("firstName").alias("first_name"),
                      F.col("lastName").alias("last_name"), "gender", "level", *plays.EVENT_ORDER)
    store = KeyedStore(spark, f"{out}/users", rows.select(*plays.USER_COLS).schema, ["user_id"])
    for week, batch in in_batches(rows, F.floor(F.col("ts") / WEEK_MS), run_dir(spark, "user_batches")):
        store.merge(batch, lambda stored, new: upsert(stored, new, ["user_id"], ["level"], plays.EVENT_ORDER), week)
    return store.read()


def song_upkeep(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The songs table after adding new songs from one part of the song folders after another, in path order."""
    out = out or run_dir(spark, "song_upkeep")
    files = Tables(spark, root).song_files.select("song_id", "title", "artist_id", "year", "duration", "source_file")
    store = KeyedStore(spark, f"{out}/songs", files.drop("source_file").schema, ["song_id"])
    # the folder below the root is named by a letter or digit; 16 neighbours in the alphabet make a batch
    part = F.floor(F.ascii(F.split_part("source_file", F.lit("/"), F.lit(2))) / 16)
    for number, batch in in_batches(files, part, run_dir(spark, "song_batches")):
        store.merge(batch, lambda stored, new: insert_ignore(stored, new, ["song_id"], ["source_file"]), number)
    return store.read()

# -------------------------------------------------------------- customers


DETAILS = ("store_id", "first_name", "last_name", "email", "address_id", "activebool")


def customer_statements(patron: DataFrame, changes: DataFrame) -> DataFrame:
    """What is known of each customer from some moment on: ``details``, or null where the record ends.

    Of several statements for one moment the feed's last one counts, and the export only where the feed has none.
    """
    details = F.struct(*DETAILS)
    exported = patron.select("customer_id", F.col("last_update").alias("stated_at"), F.lit(None).cast("bigint").alias("change_id"),
                             details.alias("details"))
    fed = changes.select("customer_id", F.col("changed_at").alias("stated_at"), "change_id",
                         F.when(F.col("op") != "delete", details).alias("details"))
    return last_write_wins(exported.unionByName(fed), ["customer_id", "stated_at"], ["change_id"])


def customer_periods(statements: DataFrame) -> DataFrame:
    """One row per customer and longest period of equal details, numbered in time order."""
    in_order = Window.partitionBy("customer_id").orderBy("stated_at")
    details, before = F.col("details"), F.lag("details").over(in_order)
    # a first delete, or one after another, changes nothing
    turns = statements.withColumn("turns", ~details.eqNullSafe(before)).where("turns")
    periods = turns.withColumn("valid_to", F.lead("stated_at").over(in_order)).where(details.isNotNull())
    return periods.select("customer_id", F.row_number().over(in_order).alias("version"), "details.*",
                          F.col("stated_at").alias("valid_from"), "valid_to")


def merge_customers(store: KeyedStore, statements: DataFrame, batch_id: int | None = None) -> None:
    """Keep the newest statement about each customer.  A deleted one stays as a row without details,
    so that an older statement that arrives late doesn't bring it back."""
    def newest(stored: DataFrame, new: DataFrame) -> DataFrame:
        return last_write_wins(stored.unionByName(new), ["customer_id"], ["stated_at", "change_id"])

    store.merge(statements, newest, batch_id)


def current_customers(store: KeyedStore) -> DataFrame:
    return store.read().where(F.col("details").isNotNull()).select("customer_id", "details.*")


def customer_history_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the export, then each quarter's changes, into the stored table of current customers below ``out``;
    return each customer's periods of unchanged details."""
    t = Tables(spark, root)
    statements = customer_statements(t.patron, t.patron_changes)
    store = KeyedStore(spark, f"{out or run_dir(spark, 'customer_history_dim')}/customers", statements.schema, ["customer_id"])
    quarter = F.when(F.col("change_id").isNull(), 0).otherwise(F.year("stated_at") * 4 + F.quarter("stated_at"))
    for number, batch in in_batches(statements, quarter, run_dir(spark, "customer_batches")):
        merge_customers(store, batch, number)
    return customer_periods(statements)


def revenue_by_home_city(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by month and the city where each customer lived when they paid."""
    t = Tables(spark, root)
    homes = customer_periods(customer_statements(t.patron, t.patron_changes)).select(
        "customer_id", "address_id", "valid_from", "valid_to")
    p, h = t.payment.select("customer_id", "payment_date", "amount").alias("p"), homes.alias("h")
    lived = F.expr("p.customer_id = h.customer_id AND h.valid_from <= p.payment_date "
                   "AND (h.valid_to IS NULL OR p.payment_date < h.valid_to)")
    # payments of one month and address are added up before the address is looked up
    month = F.to_date(F.date_trunc("month", "payment_date")).alias("month")
    at_home = p.join(h, lived, "left").groupBy(month, "address_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    return at_home.join(t.address.select("address_id", "city", "country"), "address_id", "left").groupBy(
        "month", "city", "country").agg(F.sum("payments").alias("payments"),
                                        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


# --------------------------------------------------------- reference SQL (DuckDB)

USER_UPKEEP_SQL = plays.USERS_DIM_CURRENT_SQL

SONG_UPKEEP_SQL = plays.SONGS_DIM_SQL

_HISTORY = """
s AS (SELECT customer_id, last_update AS stated_at, -1 AS change_id, 'update' AS op,
             store_id, first_name, last_name, email, address_id, activebool FROM patron
      UNION SELECT customer_id, changed_at, change_id, op,
             store_id, first_name, last_name, email, address_id, activebool FROM patron_changes),
one AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY customer_id, stated_at ORDER BY change_id DESC) = 1),
marked AS (SELECT *, CASE WHEN op = 'delete' THEN 'gone' ELSE CAST(to_json([
      CAST(store_id AS VARCHAR), first_name, last_name, email, CAST(address_id AS VARCHAR), CAST(activebool AS VARCHAR)]) AS VARCHAR) END AS d FROM one),
turns AS (SELECT * FROM marked
          QUALIFY d <> coalesce(lag(d) OVER (PARTITION BY customer_id ORDER BY stated_at), 'gone')),
ends AS (SELECT *, lead(stated_at) OVER (PARTITION BY customer_id ORDER BY stated_at) AS valid_to FROM turns),
history AS (SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY stated_at) AS INTEGER) AS version,
                   store_id, first_name, last_name, email, address_id, activebool, stated_at AS valid_from, valid_to
            FROM ends WHERE op <> 'delete')"""

CUSTOMER_HISTORY_DIM_SQL = f"WITH {_HISTORY} SELECT * FROM history"

REVENUE_BY_HOME_CITY_SQL = f"""WITH {_HISTORY}
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, city, country, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM payment p LEFT JOIN history h ON p.customer_id = h.customer_id AND h.valid_from <= p.payment_date
     AND (h.valid_to IS NULL OR p.payment_date < h.valid_to)
LEFT JOIN address a ON a.address_id = h.address_id GROUP BY ALL"""
