"""The rental shop's questions as SQL functions, for callers who write SQL.

``register`` names the rental tables as temporary views and creates functions over
them for the session, so that ``SELECT * FROM film_in_stock(1, 1)`` works.  Arguments
are part of the query's plan like any filter: only the rows that matter are read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starweave.operators.relational import first_by_key
from starweave.plans.rental import latest_patrons
from starweave.sources.tables import Tables, register_views

_OUT = "SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL"
_COPIES = "SELECT i.inventory_id FROM inventory i WHERE i.film_id = film AND i.store_id = store"

#: Each function's parameters, result and query.
FUNCTIONS = {
    "inventory_in_stock": ("item BIGINT", "BOOLEAN",
                           "SELECT count(*) = 0 FROM rental r WHERE r.inventory_id = item AND r.return_date IS NULL"),
    "film_in_stock": ("film BIGINT, store BIGINT", "TABLE (inventory_id BIGINT)", f"{_COPIES} AND NOT EXISTS ({_OUT})"),
    "film_not_in_stock": ("film BIGINT, store BIGINT", "TABLE (inventory_id BIGINT)", f"{_COPIES} AND EXISTS ({_OUT})"),
    "inventory_held_by_customer": (
        "item BIGINT", "BIGINT",
        "SELECT max_by(r.customer_id, struct(r.rental_date, r.rental_id)) FROM rental r "
        "WHERE r.inventory_id = item AND r.return_date IS NULL"),
    "customer_balance": ("customer BIGINT, as_of TIMESTAMP_NTZ", "DECIMAL(28,2)", """
        SELECT coalesce((SELECT sum(f.rental_rate + CASE WHEN r.return_date IS NULL THEN 0 ELSE greatest(0,
                                    timestampdiff(DAY, r.rental_date, r.return_date) - f.rental_duration) END)
                         FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
                         WHERE r.customer_id = customer AND r.rental_date <= as_of), 0)
             - coalesce((SELECT sum(p.amount) FROM payment p WHERE p.customer_id = customer AND p.payment_date <= as_of), 0)"""),
    "rewards_report": (
        "min_count BIGINT, min_amount DECIMAL(28,2), as_of DATE",
        "TABLE (customer_id BIGINT, first_name STRING, last_name STRING, purchases BIGINT, total_amount DECIMAL(28,2))", """
        SELECT c.customer_id, c.first_name, c.last_name, p.purchases, p.total
        FROM (SELECT customer_id, count(*) AS purchases, sum(amount) AS total FROM payment
              WHERE payment_date >= CAST(add_months(trunc(as_of, 'MM'), -3) AS TIMESTAMP_NTZ)
                AND payment_date < CAST(add_months(trunc(as_of, 'MM'), -2) AS TIMESTAMP_NTZ) GROUP BY customer_id) p
        JOIN customer c ON c.customer_id = p.customer_id WHERE p.purchases > min_count AND p.total > min_amount"""),
}


def register(spark: SparkSession, root: str) -> None:
    """Create the session's views and functions; those of an earlier call are replaced."""
    t = Tables(spark, root)
    register_views({"inventory": t.inventory, "film": t.film, "payment": t.payment, "customer": latest_patrons(t.patron),
                    "rental": first_by_key(t.rental, ["rental_id"], ["last_update"])})
    for name, (parameters, result, query) in FUNCTIONS.items():
        body = query if result.startswith("TABLE") else f"({query})"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {result} RETURN {body}")
