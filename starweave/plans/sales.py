"""Sales analysis over an order-line star: cubes, slices, roll-ups and top lists.

The sales facts are order lines (``lineitem``) dated by their order
(``orders``).  A line's film is its part (title ``p_name``, category
``p_brand``, rating ``p_type``); its customer is the order's customer, who
lives in a country (the nation), a city (``<nation>-C<key mod 3>``) and a
district (``<nation>-D<key mod 9>``).  A store is a supplier, placed the same
way.  Money is summed as ``decimal(18,2)``; a line missing any row a query
joins is dropped, and a null amount adds nothing.

Plans aggregate early where that shrinks the rows: lines are summed per
(month, supplier) before the supplier's country is looked up, and per part
before the film title, so the later joins see a fraction of the rows.  Where a
cell holds about one line (day x rating x customer, title x customer x month)
the lines meet the dimensions directly; a pre-aggregation there would only add
a shuffle.
Which side of a join is broadcast is left to the planner and adaptive execution.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import date_key
from starweave.operators.olap import (cube_all, grouping_id_of, grouping_sets, read_cube,
                                      store_cube, union_groupings)
from starweave.operators.relational import join_star, top_k
from starweave.session import run_dir
from starweave.sources.tables import Tables

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# ---------------------------------------------------------------- building blocks


def colocate_orders(spark: SparkSession, root: str, out: str | None = None,
                    buckets: int | None = None, name: str | None = None) -> Tables:
    """Store order lines and orders bucketed alike on the order key, once.

    Every sales query joins lines to their order; on the bucketed copies that
    join reads matching buckets side by side with no shuffle.  Returns the
    tables to pass to the sales jobs in place of the root folder.  ``name``
    begins the names of both tables in the catalog (letters, digits and ``_``);
    by default it is new each time.
    """
    from starweave.sources.writers import write_bucketed
    t = Tables(spark, root)
    out = out or run_dir(spark, "colocated_orders")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = name or f"colocated_{uuid.uuid4().hex}"
    stored = {table: f"{name}_{table}" for table in ("lineitem", "orders")}
    write_bucketed(t.lineitem, stored["lineitem"], "l_orderkey", n, f"{out}/lineitem")
    write_bucketed(t.orders, stored["orders"], "o_orderkey", n, f"{out}/orders")
    return Tables(spark, root, stored)


def amount(col: str = "l_extendedprice") -> Column:
    return F.col(col).cast(MONEY)


def nations(t: Tables) -> DataFrame:
    return t.nation.select("n_nationkey", "n_name", "n_regionkey")


def _place(name: Column, key: Column, tag: str, modulus: int) -> Column:
    return F.concat(name, F.lit(f"-{tag}"), (key % F.lit(modulus)).cast("string"))


def customer_places(t: Tables) -> DataFrame:
    """Customer key with country, city and district (customers without a nation drop)."""
    c = t.customer.select("c_custkey", "c_nationkey")
    n = nations(t)
    return (c.join(n, c.c_nationkey == n.n_nationkey)
            .select("c_custkey",
                    F.col("n_name").alias("country"),
                    _place(F.col("n_name"), F.col("c_custkey"), "C", 3).alias("city"),
                    _place(F.col("n_name"), F.col("c_custkey"), "D", 9).alias("district")))


def supplier_places(t: Tables) -> DataFrame:
    """Supplier (store) key with manager, country, city and district."""
    s = t.supplier.select("s_suppkey", "s_name", "s_nationkey")
    n = nations(t)
    return (s.join(n, s.s_nationkey == n.n_nationkey)
            .select("s_suppkey", "s_name", "n_regionkey",
                    F.col("n_name").alias("country"),
                    _place(F.col("n_name"), F.col("s_suppkey"), "C", 3).alias("city"),
                    _place(F.col("n_name"), F.col("s_suppkey"), "D", 9).alias("district")))


def dated_lines(t: Tables, *line_cols: str, order_cols: Sequence[str | Column] = ()) -> DataFrame:
    """Order lines joined to their order, with ``amount`` and chosen columns."""
    lines = t.lineitem.select("l_orderkey", *line_cols, amount().alias("amount"))
    orders = t.orders.select("o_orderkey", *order_cols)
    return lines.join(orders, lines.l_orderkey == orders.o_orderkey).drop("l_orderkey", "o_orderkey")


def _finish(df: DataFrame, cols: Sequence[str], money_type: str = TOTAL) -> DataFrame:
    return df.select(*[F.col(c).cast(money_type).alias(c) if c in ("revenue", "total_sales")
                       else F.col(c) for c in cols])

# ------------------------------------------------------ month by store country cube


MONTH_COUNTRY = ["month", "country"]


def period_store_country_cells(t: Tables, period: str, expr: Column) -> DataFrame:
    """(period, store country, revenue) rows, summed per (period, supplier) first."""
    lines = dated_lines(t, "l_suppkey", order_cols=[expr.alias(period)])
    per_supplier = lines.groupBy(period, "l_suppkey").agg(F.sum("amount").alias("revenue"))
    s = supplier_places(t).select("s_suppkey", "country")
    return (per_supplier.join(s, per_supplier.l_suppkey == s.s_suppkey)
            .select(period, "country", "revenue"))


def month_store_country_cells(t: Tables) -> DataFrame:
    """(month, store country, revenue) rows, summed per (month, supplier) first."""
    return period_store_country_cells(t, "month", F.month("o_orderdate"))


def revenue_cube_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by ISO week number (years merged) and store country, with every
    subtotal and the grand total: the cube at the grain weekly reports use."""
    cells = period_store_country_cells(Tables(spark, root), "week", F.weekofyear("o_orderdate"))
    cube = cube_all(cells, ["week", "country"], {"revenue": "revenue"})
    return _finish(cube, ["week", "country", "revenue", "grouping_id"])


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by month and store country with every subtotal and the grand total."""
    cells = month_store_country_cells(Tables(spark, root))
    cube = cube_all(cells, MONTH_COUNTRY, {"revenue": "revenue"})
    return _finish(cube, ["month", "country", "revenue", "grouping_id"])


def revenue_union_groupings(spark: SparkSession, root: str) -> DataFrame:
    """The month by store-country cube as four stacked aggregates, month as text."""
    cells = month_store_country_cells(Tables(spark, root))
    sets = [["month", "country"], ["month"], ["country"], []]
    stacked = union_groupings(cells, MONTH_COUNTRY, sets, {"revenue": "revenue"})
    return _finish(stacked.withColumn("month", F.col("month").cast("string")),
                   ["month", "country", "revenue"])


def revenue_by_month_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by month and store country, no subtotals, ordered by month then country."""
    cells = month_store_country_cells(Tables(spark, root))
    out = cells.groupBy("month", "country").agg(F.sum("revenue").alias("revenue"))
    return _finish(out, ["month", "country", "revenue"]).orderBy("month", "country")


def revenue_cube_materialized(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the month by store-country cube once, then answer every grouping from it.

    The cube is written partitioned by grouping id; each grouping is read back
    from its own partition only, and the answers are stacked.
    """
    out = out or run_dir(spark, "revenue_cube")
    cells = month_store_country_cells(Tables(spark, root))
    store_cube(cube_all(cells, MONTH_COUNTRY, {"revenue": "revenue"}), out)
    answers = None
    for kept in (["month", "country"], ["month"], ["country"], []):
        gid = grouping_id_of(MONTH_COUNTRY, kept)
        part = read_cube(spark, out, gid)
        answers = part if answers is None else answers.unionByName(part)
    return answers.select(F.col("month").cast("int"), "country",
                          F.col("revenue").cast(TOTAL), F.col("grouping_id").cast("int"))


def revenue_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by month and customer country for (), (month), (country), (month, country)."""
    t = Tables(spark, root)
    lines = dated_lines(t, order_cols=[F.month("o_orderdate").alias("month"), "o_custkey"])
    per_customer = lines.groupBy("month", "o_custkey").agg(F.sum("amount").alias("revenue"))
    c = customer_places(t).select("c_custkey", "country")
    cells = (per_customer.join(c, per_customer.o_custkey == c.c_custkey)
             .select("month", "country", "revenue"))
    sets = [[], ["month"], ["country"], ["month", "country"]]
    out = grouping_sets(cells, MONTH_COUNTRY, sets, {"revenue": "revenue"})
    return _finish(out, ["month", "country", "revenue", "grouping_id"])

# ----------------------------------------------------- day x rating x place cube


def _top_cells(cells: DataFrame, place: str, k: int = 20) -> DataFrame:
    grouped = cells.groupBy("day", "rating", place).agg(F.sum("revenue").alias("revenue"))
    ranked = top_k(grouped, [F.col("revenue").desc_nulls_last(), F.col("day").asc_nulls_first(),
                             F.col("rating").asc_nulls_first(), F.col(place).asc_nulls_first()], k)
    return _finish(ranked, ["day", "rating", place, "revenue"])


def _by_place(t: Tables, place: str, ratings=None, days=None, places=None) -> DataFrame:
    """(day, rating, place, revenue) per sales line.

    Lines meet their part, and orders their customer, before the two large
    tables are joined, so whatever the filters drop never takes part in that join.
    """
    part = t.part.select("p_partkey", F.col("p_type").alias("rating"))
    if ratings is not None:
        part = part.where(F.col("rating").isin(list(ratings)))
    lines = t.lineitem.select("l_orderkey", "l_partkey", amount().alias("revenue"))
    lines = lines.join(part, lines.l_partkey == part.p_partkey)
    c = customer_places(t).select("c_custkey", place)
    if places is not None:
        c = c.where(F.col(place).isin(list(places)))
    orders = t.orders.select("o_orderkey", "o_custkey", F.dayofmonth("o_orderdate").alias("day"))
    if days is not None:
        orders = orders.where(F.col("day").isin(list(days)))
    orders = orders.join(c, orders.o_custkey == c.c_custkey)
    return lines.join(orders, lines.l_orderkey == orders.o_orderkey).select("day", "rating", place, "revenue")


def revenue_base_cube(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Base cube: revenue by day of month, rating and customer city; the top ``k`` cells."""
    return _top_cells(_by_place(Tables(spark, root), "city"), "city", k)


def revenue_cube_slice(spark: SparkSession, root: str, rating: str = "PROMO", k: int = 20) -> DataFrame:
    """Slice: one rating only (the column kept), then the top ``k`` cells."""
    return _top_cells(_by_place(Tables(spark, root), "city", ratings=[rating]), "city", k)


def revenue_cube_dice(spark: SparkSession, root: str,
                      ratings: Sequence[str] = ("PROMO", "LARGE"),
                      cities: Sequence[str] = ("NATION_1-C0", "NATION_2-C1"),
                      days: Sequence[int] = (1, 15, 30), k: int = 20) -> DataFrame:
    """Dice: ratings, cities and days each restricted to a list, then the top ``k`` cells."""
    cells = _by_place(Tables(spark, root), "city", ratings=ratings, days=days, places=cities)
    return _top_cells(cells, "city", k)


def revenue_roll_up(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Roll up from customer city to customer country; the top ``k`` cells."""
    return _top_cells(_by_place(Tables(spark, root), "country"), "country", k)


def revenue_drill_down(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Drill down from customer city to district, again from the sales; the top ``k`` cells."""
    return _top_cells(_by_place(Tables(spark, root), "district"), "district", k)

# ------------------------------------------------ title x city x month revenue


def revenue_3nf(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by film title, customer city and month, joined through the normalised tables."""
    t = Tables(spark, root)
    lines = dated_lines(t, "l_partkey", order_cols=[F.month("o_orderdate").alias("month"),
                                                     "o_custkey"])
    part = t.part.select("p_partkey", F.col("p_name").alias("title"))
    c = customer_places(t).select("c_custkey", "city")
    joined = (lines.join(part, lines.l_partkey == part.p_partkey)
              .join(c, lines.o_custkey == c.c_custkey).withColumnRenamed("amount", "revenue"))
    out = joined.groupBy("title", "city", "month").agg(F.sum("revenue").alias("revenue"))
    return _finish(out, ["title", "city", "month", "revenue"])


def sales_star_tables(t: Tables) -> dict[str, DataFrame]:
    """The order-line sales star: fact plus date, movie and customer dimensions."""
    lines = dated_lines(t, "l_partkey", order_cols=["o_custkey", "o_orderdate"])
    fact = lines.select(date_key(F.col("o_orderdate")).alias("date_key"),
                        F.col("o_custkey").alias("customer_key"),
                        F.col("l_partkey").alias("movie_key"),
                        F.col("amount").alias("sales_amount"))
    dates = (t.orders.select(F.to_date("o_orderdate").alias("date")).where(F.col("date").isNotNull())
             .distinct()
             .select(date_key(F.col("date")).alias("date_key"), "date",
                     F.year("date").alias("year"), F.month("date").alias("month")))
    movie = t.part.select(F.col("p_partkey").alias("movie_key"), F.col("p_name").alias("title"),
                          F.col("p_brand").alias("category"), F.col("p_type").alias("rating"))
    customer = customer_places(t).withColumnRenamed("c_custkey", "customer_key")
    return {"fact": fact, "date": dates, "movie": movie, "customer": customer}


def revenue_star(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by title, city and month answered from the sales star."""
    star = sales_star_tables(Tables(spark, root))
    fact, dates = star["fact"], star["date"].select("date_key", "month")
    movie = star["movie"].select("movie_key", "title")
    customer = star["customer"].select("customer_key", "city")
    # a sale without a date keeps its row with no month, as in the normalised answer
    joined = join_star(fact, [(dates, "date_key", "left"), (movie, "movie_key", "inner"),
                              (customer, "customer_key", "inner")]
                       ).withColumnRenamed("sales_amount", "revenue")
    out = joined.groupBy("title", "city", "month").agg(F.sum("revenue").alias("revenue"))
    return _finish(out, ["title", "city", "month", "revenue"])

# ---------------------------------------------------------------- top lists


def top_films_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` film titles by revenue; titles shared by several films merge."""
    t = Tables(spark, root)
    lines = t.lineitem.select("l_orderkey", "l_partkey", amount().alias("amount"))
    dated = lines.join(t.orders.select("o_orderkey"), lines.l_orderkey == F.col("o_orderkey"),
                       "left_semi")
    per_part = dated.groupBy("l_partkey").agg(F.sum("amount").alias("revenue"))
    part = t.part.select("p_partkey", F.col("p_name").alias("title"))
    titled = (per_part.join(part, per_part.l_partkey == part.p_partkey)
              .groupBy("title").agg(F.sum("revenue").alias("revenue")))
    out = top_k(titled, [F.col("revenue").desc_nulls_last(), F.col("title").asc_nulls_first()], k)
    return _finish(out, ["title", "revenue"])


def top_cities_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` customer cities by revenue, grouped by city name (lines without a part drop)."""
    t = Tables(spark, root)
    lines = dated_lines(t, "l_partkey", order_cols=["o_custkey"]).join(
        t.part.select(F.col("p_partkey").alias("l_partkey")), "l_partkey", "left_semi")
    per_customer = lines.groupBy("o_custkey").agg(F.sum("amount").alias("revenue"))
    c = customer_places(t).select("c_custkey", "city")
    cities = (per_customer.join(c, per_customer.o_custkey == c.c_custkey)
              .groupBy("city").agg(F.sum("revenue").alias("revenue")))
    out = top_k(cities, [F.col("revenue").desc_nulls_last(), F.col("city").asc_nulls_first()], k)
    return _finish(out, ["city", "revenue"])


def revenue_by_month_number(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` calendar month numbers by revenue, years merged."""
    t = Tables(spark, root)
    lines = dated_lines(t, order_cols=[F.month("o_orderdate").alias("month")])
    months = lines.groupBy("month").agg(F.sum("amount").alias("revenue"))
    out = top_k(months, [F.col("revenue").desc_nulls_last(), F.col("month").asc_nulls_first()], k)
    return _finish(out, ["month", "revenue"])


def top_districts_by_addresses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` districts by number of addresses (every customer and supplier is one)."""
    t = Tables(spark, root)
    n = nations(t).select("n_nationkey", "n_name")
    cust = t.customer.select(F.col("c_nationkey").alias("nk"), F.col("c_custkey").alias("key"))
    supp = t.supplier.select(F.col("s_nationkey").alias("nk"), F.col("s_suppkey").alias("key"))
    # count per (nation, key mod 9) on each side first; only those small counts meet the nations
    counts = (cust.unionByName(supp)
              .groupBy("nk", (F.col("key") % 9).alias("m")).agg(F.count(F.lit(1)).alias("addresses")))
    placed = counts.join(n, counts.nk == n.n_nationkey).select(
        F.concat(F.col("n_name"), F.lit("-D"), F.col("m").cast("string")).alias("district"),
        "addresses")
    grouped = placed.groupBy("district").agg(F.sum("addresses").cast("bigint").alias("addresses"))
    return top_k(grouped, [F.col("addresses").desc(), F.col("district").asc_nulls_first()], k)


def payment_details(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The earliest ``k`` payments with their film, customer city and month."""
    t = Tables(spark, root)
    lines = dated_lines(t, "l_partkey", order_cols=[F.to_date("o_orderdate").alias("payment_date"),
                                                     "o_custkey"])
    part = t.part.select("p_partkey", F.col("p_name").alias("title"))
    c = customer_places(t).select("c_custkey", "city")
    rows = (lines.join(part, lines.l_partkey == part.p_partkey)
            .join(c, lines.o_custkey == c.c_custkey)
            .select("payment_date", "amount", "title", "city",
                    F.month("payment_date").alias("month")))
    return top_k(rows, [F.col("payment_date").asc_nulls_first(), F.col("amount").desc_nulls_last(),
                        F.col("title").asc_nulls_first(), F.col("city").asc_nulls_first()], k)


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per film category (part brand), largest first."""
    t = Tables(spark, root)
    lines = t.lineitem.select("l_partkey", amount().alias("amount"))
    per_part = lines.groupBy("l_partkey").agg(F.sum("amount").alias("total_sales"))
    part = t.part.select("p_partkey", F.col("p_brand").alias("category"))
    out = (per_part.join(part, per_part.l_partkey == part.p_partkey)
           .groupBy("category").agg(F.sum("total_sales").alias("total_sales")))
    return _finish(out, ["category", "total_sales"]).orderBy(F.col("total_sales").desc_nulls_last(),
                                                            "category")


def sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per store (supplier), labelled ``city,country`` with its manager."""
    t = Tables(spark, root)
    lines = t.lineitem.select("l_suppkey", amount().alias("amount"))
    per_store = lines.groupBy("l_suppkey").agg(F.sum("amount").alias("total_sales"))
    s = supplier_places(t)
    out = per_store.join(s, per_store.l_suppkey == s.s_suppkey).select(
        F.col("s_suppkey").alias("store_id"),
        F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
        F.col("s_name").alias("manager"), "total_sales")
    return _finish(out, ["store_id", "store", "manager", "total_sales"])

# --------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in plain SQL what the job of the same name returns, over
# views named after the input tables.  Tests compare the jobs with them.

_SALES_FROM = """
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey"""
_STORE_COUNTRY = """
JOIN supplier s ON l.l_suppkey = s.s_suppkey JOIN nation n ON s.s_nationkey = n.n_nationkey"""
_CUSTOMER_PLACE = """
JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey"""
_AMOUNT = "CAST(l.l_extendedprice AS DECIMAL(18,2))"
_CITY = "n.n_name || '-C' || CAST(c.c_custkey % 3 AS VARCHAR)"
_DISTRICT = "n.n_name || '-D' || CAST(c.c_custkey % 9 AS VARCHAR)"

REVENUE_CUBE_SQL = f"""
SELECT month(o.o_orderdate) AS month, n.n_name AS country, SUM({_AMOUNT}) AS revenue,
       CAST(GROUPING(month(o.o_orderdate), n.n_name) AS INTEGER) AS grouping_id
{_SALES_FROM}{_STORE_COUNTRY}
GROUP BY CUBE (month(o.o_orderdate), n.n_name)"""

REVENUE_UNION_GROUPINGS_SQL = f"""
WITH s AS (SELECT month(o.o_orderdate) AS month, n.n_name AS country, {_AMOUNT} AS amount
           {_SALES_FROM}{_STORE_COUNTRY})
SELECT CAST(month AS VARCHAR) AS month, country, SUM(amount) AS revenue FROM s GROUP BY month, country
UNION ALL SELECT CAST(month AS VARCHAR), NULL, SUM(amount) FROM s GROUP BY month
UNION ALL SELECT NULL, country, SUM(amount) FROM s GROUP BY country
UNION ALL SELECT NULL, NULL, SUM(amount) FROM s"""

REVENUE_CUBE_MATERIALIZED_SQL = REVENUE_CUBE_SQL

REVENUE_BY_MONTH_COUNTRY_SQL = f"""
SELECT month(o.o_orderdate) AS month, n.n_name AS country, SUM({_AMOUNT}) AS revenue
{_SALES_FROM}{_STORE_COUNTRY}
GROUP BY 1, 2 ORDER BY 1, 2"""

REVENUE_GROUPING_SETS_SQL = f"""
SELECT month(o.o_orderdate) AS month, n.n_name AS country, SUM({_AMOUNT}) AS revenue,
       CAST(GROUPING(month(o.o_orderdate), n.n_name) AS INTEGER) AS grouping_id
{_SALES_FROM}{_CUSTOMER_PLACE}
GROUP BY GROUPING SETS ((), (month(o.o_orderdate)), (n.n_name), (month(o.o_orderdate), n.n_name))"""


def _top_cell_sql(place_expr: str, place: str, where: str = "") -> str:
    return f"""
SELECT dayofmonth(o.o_orderdate) AS day, p.p_type AS rating, {place_expr} AS {place},
       SUM({_AMOUNT}) AS revenue
{_SALES_FROM} JOIN part p ON l.l_partkey = p.p_partkey{_CUSTOMER_PLACE}
{where}
GROUP BY 1, 2, 3
ORDER BY revenue DESC NULLS LAST, day ASC NULLS FIRST, rating ASC NULLS FIRST, {place} ASC NULLS FIRST
LIMIT 20"""


REVENUE_BASE_CUBE_SQL = _top_cell_sql(_CITY, "city")
REVENUE_CUBE_SLICE_SQL = _top_cell_sql(_CITY, "city", "WHERE p.p_type = 'PROMO'")
REVENUE_CUBE_DICE_SQL = _top_cell_sql(
    _CITY, "city",
    f"WHERE p.p_type IN ('PROMO', 'LARGE') AND {_CITY} IN ('NATION_1-C0', 'NATION_2-C1') "
    "AND dayofmonth(o.o_orderdate) IN (1, 15, 30)")
REVENUE_ROLL_UP_SQL = _top_cell_sql("n.n_name", "country")
REVENUE_DRILL_DOWN_SQL = _top_cell_sql(_DISTRICT, "district")

REVENUE_3NF_SQL = f"""
SELECT p.p_name AS title, {_CITY} AS city, month(o.o_orderdate) AS month, SUM({_AMOUNT}) AS revenue
{_SALES_FROM} JOIN part p ON l.l_partkey = p.p_partkey{_CUSTOMER_PLACE}
GROUP BY 1, 2, 3"""

REVENUE_STAR_SQL = REVENUE_3NF_SQL

TOP_FILMS_BY_REVENUE_SQL = f"""
SELECT p.p_name AS title, SUM({_AMOUNT}) AS revenue
{_SALES_FROM} JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, title ASC NULLS FIRST LIMIT 10"""

TOP_CITIES_BY_REVENUE_SQL = f"""
SELECT {_CITY} AS city, SUM({_AMOUNT}) AS revenue
{_SALES_FROM}{_CUSTOMER_PLACE}
WHERE l.l_partkey IN (SELECT p_partkey FROM part)
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, city ASC NULLS FIRST LIMIT 10"""

REVENUE_BY_MONTH_NUMBER_SQL = f"""
SELECT month(o.o_orderdate) AS month, SUM({_AMOUNT}) AS revenue
{_SALES_FROM}
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, month ASC NULLS FIRST LIMIT 10"""

TOP_DISTRICTS_BY_ADDRESSES_SQL = """
WITH a AS (
  SELECT n.n_name || '-D' || CAST(c.c_custkey % 9 AS VARCHAR) AS district
  FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
  UNION ALL
  SELECT n.n_name || '-D' || CAST(s.s_suppkey % 9 AS VARCHAR)
  FROM supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey)
SELECT district, COUNT(*) AS addresses FROM a GROUP BY 1
ORDER BY addresses DESC, district ASC NULLS FIRST LIMIT 10"""

PAYMENT_DETAILS_SQL = f"""
SELECT CAST(o.o_orderdate AS DATE) AS payment_date, {_AMOUNT} AS amount, p.p_name AS title,
       {_CITY} AS city, month(o.o_orderdate) AS month
{_SALES_FROM} JOIN part p ON l.l_partkey = p.p_partkey{_CUSTOMER_PLACE}
ORDER BY payment_date ASC NULLS FIRST, amount DESC NULLS LAST, title ASC NULLS FIRST,
         city ASC NULLS FIRST
LIMIT 10"""

SALES_BY_CATEGORY_SQL = f"""
SELECT p.p_brand AS category, SUM({_AMOUNT}) AS total_sales
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY 1 ORDER BY total_sales DESC NULLS LAST, category"""

SALES_BY_STORE_SQL = f"""
SELECT s.s_suppkey AS store_id,
       n.n_name || '-C' || CAST(s.s_suppkey % 3 AS VARCHAR) || ',' || n.n_name AS store,
       s.s_name AS manager, SUM({_AMOUNT}) AS total_sales
FROM lineitem l{_STORE_COUNTRY}
GROUP BY 1, 2, 3"""

REVENUE_CUBE_BY_WEEK_SQL = f"""
SELECT CAST(week(o.o_orderdate) AS INTEGER) AS week, n.n_name AS country, SUM({_AMOUNT}) AS revenue,
       CAST(GROUPING(week(o.o_orderdate), n.n_name) AS INTEGER) AS grouping_id
{_SALES_FROM}{_STORE_COUNTRY}
GROUP BY CUBE (week(o.o_orderdate), n.n_name)"""
