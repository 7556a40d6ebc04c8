"""A stored sales cube that grows with the payments instead of being computed from all of them again.

Below the cube lie its finest cells, one row per month, rating, country and customer.
A batch of payments is added to the cells of its months; the cube is then summed from
the cells, which are far fewer than the payments.  Customers can't be added up over
cells, so they are counted from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.keyed_store import KeyedStore
from starweave.operators.loads import current_version, publish_version
from starweave.operators.relational import first_by_key
from starweave.session import ensure_utc, run_dir
from starweave.sources.tables import Tables, table_path
from starweave.streaming.incremental import run_available

DIMENSIONS = ["month", "rating", "country"]


def sale_cells(payments: DataFrame, t: Tables) -> DataFrame:
    """Revenue and payments per dimensions and customer; payments without rental, item, film or customer are left out."""
    rented = (first_by_key(t.rental.select("rental_id", "inventory_id"), ["rental_id"], [])
              .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
              .join(t.film.select("film_id", "rating"), "film_id").select("rental_id", "rating"))
    latest = first_by_key(t.patron.select("customer_id", "last_update", "address_id"), ["customer_id"], ["last_update"], descending=True)
    homes = latest.join(t.address.select("address_id", "country"), "address_id").select("customer_id", "country")
    sales = payments.select("rental_id", "customer_id", "amount", F.month("payment_date").alias("month")).join(rented, "rental_id")
    cells = sales.groupBy("month", "rating", "customer_id").agg(F.sum("amount").alias("revenue"), F.count("*").alias("payments"))
    return cells.join(homes, "customer_id").select(
        *DIMENSIONS, "customer_id", F.col("revenue").cast("decimal(28,2)").alias("revenue"), "payments")


def add_cells(stored: DataFrame, new: DataFrame) -> DataFrame:
    both = stored.unionByName(new).groupBy(*DIMENSIONS, "customer_id")
    return both.agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("payments").alias("payments"))


def cube_of(cells: DataFrame) -> DataFrame:
    """Every subset of the dimensions; the grand total exists even without sales."""
    measures = [F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
                F.count_distinct("customer_id").alias("customers")]
    grouping = F.grouping_id().cast("int").alias("grouping_id")
    total = cells.agg(*measures).select(*(F.lit(None).cast(cells.schema[name].dataType).alias(name) for name in DIMENSIONS),
                                        F.lit(7).alias("grouping_id"), "*")
    parts = cells.cube(*DIMENSIONS).agg(grouping, *measures).where("grouping_id < 7")
    return parts.unionByName(total)


class SalesCube:
    """The cube and its cells below ``folder``."""

    def __init__(self, t: Tables, folder: str):
        self.tables, self.folder = t, folder
        self.empty = sale_cells(t.payment.limit(0), t)
        self.cells = KeyedStore(t.spark, f"{folder}/cells", self.empty.schema, ["month"], buckets=12)

    def add(self, payments: DataFrame, batch_id: int) -> None:
        """Add a batch; one that was added before only publishes the cube again."""
        self.cells.merge(sale_cells(payments, self.tables), add_cells, batch_id)
        publish_version(cube_of(self.cells.read()), f"{self.folder}/cube")

    def read(self) -> DataFrame:
        path = current_version(self.tables.spark, f"{self.folder}/cube")
        return self.tables.spark.read.parquet(path) if path else cube_of(self.empty)


def sales_cube_upkeep(spark: SparkSession, root: str, out: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Stream the payments that have arrived since the last run into the cube below ``out``; return the cube."""
    ensure_utc(spark)
    out, t = out or run_dir(spark, "sales_cube"), Tables(spark, root)
    cube = SalesCube(t, out)
    # as a pattern, the path may name a folder or a single file
    path = table_path(root, "paymen[t]")
    arrived = spark.readStream.schema(t.payment.schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    run_available(arrived, cube.add, f"{out}/stream")
    return cube.read()


# --------------------------------------------------------- reference SQL (DuckDB)

SALES_CUBE_UPKEEP_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
home AS (SELECT customer_id, country FROM (SELECT DISTINCT ON (customer_id) customer_id, address_id FROM patron
                                           ORDER BY customer_id, last_update DESC) JOIN address USING (address_id)),
sale AS (SELECT month(p.payment_date) AS month, f.rating, h.country, p.amount, p.customer_id
         FROM payment p JOIN r USING (rental_id) JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
              JOIN home h ON h.customer_id = p.customer_id)
SELECT CAST(month AS INTEGER) AS month, rating, country, CAST(grouping(month, rating, country) AS INTEGER) AS grouping_id,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(amount) AS payments, count(DISTINCT customer_id) AS customers
FROM sale GROUP BY CUBE (month, rating, country)"""
