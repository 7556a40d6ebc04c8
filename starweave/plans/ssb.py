"""Star Schema Benchmark (SSB) over the order-line tables.

``lineorder`` is built from order lines joined to their order: the order
date as ``yyyyMMdd``, prices in cents, discount in percent, quantity as an
integer and ``lo_revenue = floor(price * (100 - discount) / 100)``.  Parts,
suppliers and customers are the shared tables placed by nation and region;
``dwdate`` has one row per order date.

Two layouts are offered.  *Plain*: rows spread evenly, no order.  *Tuned*:
``lineorder`` and ``part`` bucketed alike on the part key (their join needs
no shuffle), ``lineorder`` sorted by order date within buckets (date filters
skip row groups), and the small dimensions left to the planner, which
broadcasts them at query time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import date_key
from starweave.session import run_dir
from starweave.sources.readers import load_tables
from starweave.sources.tables import Tables
from starweave.sources.writers import write_bucketed


def _year_range(year: int) -> tuple[Column, Column]:
    start = F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz")
    end = F.lit(dt.datetime(year + 1, 1, 1)).cast("timestamp_ntz")
    return start, end


def lineorder(t: Tables, orders: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """SSB lineorder rows from order lines whose order exists."""
    l = lines if lines is not None else t.lineitem
    o = orders if orders is not None else t.orders
    l = l.select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity",
                 "l_extendedprice", "l_discount")
    o = o.select("o_orderkey", "o_custkey", "o_orderdate")
    j = l.join(o, l.l_orderkey == o.o_orderkey)
    price = F.round(F.col("l_extendedprice") * 100).cast("bigint")
    disc = F.round(F.col("l_discount") * 100).cast("int")
    revenue = F.floor((price * (F.lit(100) - disc)).cast("decimal(38,0)") / F.lit(100)).cast("bigint")
    return j.select(F.col("l_orderkey").alias("lo_orderkey"),
                    F.col("l_linenumber").alias("lo_linenumber"),
                    F.col("o_custkey").alias("lo_custkey"), F.col("l_partkey").alias("lo_partkey"),
                    F.col("l_suppkey").alias("lo_suppkey"),
                    date_key(F.col("o_orderdate")).alias("lo_orderdate"),
                    F.year("o_orderdate").alias("lo_year"),
                    F.col("l_quantity").cast("int").alias("lo_quantity"),
                    price.alias("lo_extendedprice"), disc.alias("lo_discount"),
                    revenue.alias("lo_revenue"))


def _placed(t: Tables) -> DataFrame:
    n = t.nation.select("n_nationkey", "n_name", "n_regionkey")
    r = t.region.select("r_regionkey", "r_name")
    return n.join(r, n.n_regionkey == r.r_regionkey, "left")


def ssb_part(t: Tables) -> DataFrame:
    return t.part.select("p_partkey", "p_name", F.col("p_type").alias("p_category"),
                         F.col("p_brand").alias("p_brand1"))


def ssb_supplier(t: Tables) -> DataFrame:
    s = t.supplier.select("s_suppkey", "s_name", "s_nationkey")
    return s.join(_placed(t), s.s_nationkey == F.col("n_nationkey"), "left").select(
        "s_suppkey", "s_name", F.col("n_name").alias("s_city"), F.col("n_name").alias("s_nation"),
        F.col("r_name").alias("s_region"))


def ssb_customer(t: Tables) -> DataFrame:
    c = t.customer.select("c_custkey", "c_name", "c_nationkey", "c_mktsegment")
    return c.join(_placed(t), c.c_nationkey == F.col("n_nationkey"), "left").select(
        "c_custkey", "c_name", F.col("n_name").alias("c_city"), F.col("n_name").alias("c_nation"),
        F.col("r_name").alias("c_region"), "c_mktsegment")


def ssb_dwdate(t: Tables) -> DataFrame:
    days = t.orders.select(F.to_date("o_orderdate").alias("d")).where(F.col("d").isNotNull()).distinct()
    d = F.col("d")
    return days.select(date_key(d).alias("d_datekey"), F.date_format(d, "yyyy-MM-dd").alias("d_date"),
                       F.date_format(d, "EEEE").alias("d_dayofweek"),
                       F.date_format(d, "MMMM").alias("d_month"), F.year(d).alias("d_year"),
                       (F.year(d) * 100 + F.month(d)).alias("d_yearmonthnum"),
                       F.date_format(d, "MMMyyyy").alias("d_yearmonth"),
                       F.dayofweek(d).alias("d_daynuminweek"), F.dayofmonth(d).alias("d_daynuminmonth"),
                       F.dayofyear(d).alias("d_daynuminyear"), F.month(d).alias("d_monthnuminyear"),
                       F.weekofyear(d).alias("d_weeknuminyear"))


def ssb_sources(t: Tables) -> dict[str, DataFrame]:
    return {"lineorder": lineorder(t), "part": ssb_part(t), "supplier": ssb_supplier(t),
            "customer": ssb_customer(t), "dwdate": ssb_dwdate(t)}


def tuned_writer(buckets: int, prefix: str):
    """Lay out SSB tables the tuned way (see the module docstring)."""
    def write(name: str, df: DataFrame, path: str) -> None:
        if name == "lineorder":
            write_bucketed(df, f"{prefix}_lineorder", "lo_partkey", buckets, path,
                           sort_by=["lo_orderdate"])
        elif name == "part":
            write_bucketed(df, f"{prefix}_part", "p_partkey", buckets, path)
        else:
            df.write.parquet(path)
    return write


def ssb_star_load(spark: SparkSession, root: str, out: str | None = None,
                  buckets: int | None = None) -> DataFrame:
    """Load the five SSB tables plainly and tuned; rows loaded per table (both agree)."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "ssb")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = load_tables(spark, {k: v.repartition(n) for k, v in ssb_sources(t).items()},
                        f"{out}/plain")
    prefix = "ssb_" + uuid.uuid4().hex[:12]
    tuned = load_tables(spark, ssb_sources(t), f"{out}/tuned", tuned_writer(n, prefix))
    a = {r[0]: r[1] for r in plain.collect()}
    b = {r[0]: r[1] for r in tuned.collect()}
    if a != b:
        raise RuntimeError(f"plain and tuned loads differ: {a} != {b}")
    return tuned


# --------------------------------------------------- the four queries, any layout


def discount_revenue(lo: DataFrame, year: int = 1997, discounts: tuple[int, int] = (1, 3),
                     max_quantity: int = 24) -> DataFrame:
    """One dimension: discount revenue for a year, a discount band and small quantities."""
    low, high = discounts
    rows = lo.where(F.col("lo_orderdate").between(year * 10000 + 101, year * 10000 + 1231)
                    & F.col("lo_discount").between(low, high) & (F.col("lo_quantity") < max_quantity))
    return rows.agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).cast("bigint")
                    .alias("revenue"))


def brand_revenue(lo: DataFrame, part: DataFrame, supplier: DataFrame, category: str = "PROMO",
                  region: str = "AMERICA") -> DataFrame:
    """Two dimensions: revenue by year and brand for a part category and supplier region."""
    p = part.where(F.col("p_category") == category).select("p_partkey", "p_brand1")
    s = supplier.where(F.col("s_region") == region).select("s_suppkey")
    per = (lo.join(p, lo.lo_partkey == p.p_partkey)
           .join(s, lo.lo_suppkey == s.s_suppkey, "left_semi"))
    out = per.groupBy((F.col("lo_orderdate") / 10000).cast("int").alias("year"),
                      F.col("p_brand1").alias("brand")).agg(
        F.sum("lo_revenue").cast("bigint").alias("revenue"))
    return out.orderBy("year", "brand")


def city_drill(lo: DataFrame, customer: DataFrame, supplier: DataFrame,
               cities: Sequence[str] = ("NATION_15", "NATION_20"), year: int = 1997) -> DataFrame:
    """Drill-down: revenue by customer city, supplier city and year for chosen cities."""
    c = customer.where(F.col("c_city").isin(list(cities))).select("c_custkey", "c_city")
    s = supplier.where(F.col("s_city").isin(list(cities))).select("s_suppkey", "s_city")
    rows = lo.where(F.col("lo_orderdate").between(year * 10000 + 101, year * 10000 + 1231))
    per = rows.join(c, rows.lo_custkey == c.c_custkey).join(s, rows.lo_suppkey == s.s_suppkey)
    out = per.groupBy("c_city", "s_city", (F.col("lo_orderdate") / 10000).cast("int").alias("year")
                      ).agg(F.sum("lo_revenue").cast("bigint").alias("revenue"))
    return out.orderBy(F.col("year"), F.col("revenue").desc(), "c_city", "s_city")


def daily_discount_revenue(lineorders: DataFrame, parts: DataFrame) -> DataFrame:
    """Discount revenue per order date over lineorder rows whose part exists."""
    j = lineorders.join(parts.select("p_partkey"), lineorders.lo_partkey == parts.p_partkey,
                        "left_semi")
    return j.groupBy(F.col("lo_orderdate").alias("orderdate")).agg(
        F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).cast("bigint").alias("revenue"))


def load_layout(spark: SparkSession, loaded: str, layout: str, prefix: str | None = None) -> dict[str, DataFrame]:
    """The five tables of a loaded layout (``plain`` folders or ``tuned`` bucketed tables)."""
    tables = {}
    for name in ("lineorder", "part", "supplier", "customer", "dwdate"):
        if layout == "tuned" and name in ("lineorder", "part") and prefix:
            tables[name] = spark.table(f"{prefix}_{name}")
        else:
            tables[name] = spark.read.parquet(f"{loaded}/{layout}/{name}")
    return tables


def ssb_queries(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The benchmark's four queries over one loaded layout."""
    lo = tables["lineorder"]
    return {"one_dim": discount_revenue(lo),
            "two_dim": brand_revenue(lo, tables["part"], tables["supplier"]),
            "drill": city_drill(lo, tables["customer"], tables["supplier"]),
            "one_dim_same_dist": daily_discount_revenue(lo, tables["part"])}

# ------------------------------------------------------------------- jobs


def ssb_discount_revenue(spark: SparkSession, root: str, year: int = 1997,
                         discounts: tuple[int, int] = (1, 3), max_quantity: int = 24) -> DataFrame:
    """Discount revenue for one year, a discount band and quantities below a bound."""
    t = Tables(spark, root)
    start, end = _year_range(year)
    orders = t.orders.where((F.col("o_orderdate") >= start) & (F.col("o_orderdate") < end))
    lo, hi = discounts
    # coarse bounds on the raw columns reach the Parquet scan; the exact test follows
    lines = t.lineitem.where((F.col("l_quantity") < max_quantity)
                             & (F.col("l_discount") >= (lo - 0.5) / 100)
                             & (F.col("l_discount") <= (hi + 0.5) / 100))
    return discount_revenue(lineorder(t, orders, lines), year, discounts, max_quantity)


def _having(rows: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """The rows whose ``key`` is in the dimension."""
    return rows.join(dim.select(F.col(dim_key).alias(key)), key, "left_semi")


def ssb_brand_revenue(spark: SparkSession, root: str, category: str = "PROMO",
                      region: str = "AMERICA") -> DataFrame:
    """Revenue by year and brand for one part category and one supplier region."""
    t = Tables(spark, root)
    part, supplier = ssb_part(t), ssb_supplier(t)
    # lines are filtered before they meet the orders
    lines = _having(t.lineitem, "l_partkey", part.where(F.col("p_category") == category), "p_partkey")
    lines = _having(lines, "l_suppkey", supplier.where(F.col("s_region") == region), "s_suppkey")
    return brand_revenue(lineorder(t, lines=lines), part, supplier, category, region)


def ssb_city_drill(spark: SparkSession, root: str,
                   cities: Sequence[str] = ("NATION_15", "NATION_20"), year: int = 1997) -> DataFrame:
    """Revenue by customer city, supplier city and year for chosen cities in one year."""
    t = Tables(spark, root)
    start, end = _year_range(year)
    orders = t.orders.where((F.col("o_orderdate") >= start) & (F.col("o_orderdate") < end))
    customer, supplier = ssb_customer(t), ssb_supplier(t)
    # both large tables are filtered before they meet
    orders = _having(orders, "o_custkey", customer.where(F.col("c_city").isin(list(cities))), "c_custkey")
    lines = _having(t.lineitem, "l_suppkey", supplier.where(F.col("s_city").isin(list(cities))), "s_suppkey")
    return city_drill(lineorder(t, orders, lines), customer, supplier, cities, year)


def ssb_daily_revenue(spark: SparkSession, root: str, out: str | None = None,
                      buckets: int | None = None) -> DataFrame:
    """Discount revenue per order date through the part table, with lineorder and part
    stored bucketed alike on the part key so the join reads co-located buckets."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "ssb_colocated")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prefix = "ssb_" + uuid.uuid4().hex[:12]
    write_bucketed(lineorder(t), f"{prefix}_lineorder", "lo_partkey", n, f"{out}/lineorder",
                   sort_by=["lo_orderdate"])
    write_bucketed(ssb_part(t), f"{prefix}_part", "p_partkey", n, f"{out}/part")
    return daily_discount_revenue(spark.table(f"{prefix}_lineorder"), spark.table(f"{prefix}_part"))


# --------------------------------------------------------- reference SQL (DuckDB)

_LINEORDER = """(SELECT l.l_partkey AS lo_partkey, l.l_suppkey AS lo_suppkey,
        o.o_custkey AS lo_custkey, CAST(strftime(o.o_orderdate, '%Y%m%d') AS INTEGER) AS lo_orderdate,
        year(o.o_orderdate) AS lo_year, CAST(round(l.l_extendedprice * 100) AS BIGINT) AS lo_extendedprice,
        CAST(round(l.l_discount * 100) AS INTEGER) AS lo_discount,
        CAST(trunc(l.l_quantity) AS INTEGER) AS lo_quantity,
        CAST(floor(round(l.l_extendedprice * 100) * (100 - round(l.l_discount * 100)) / 100) AS BIGINT)
          AS lo_revenue
   FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey)"""

SSB_STAR_LOAD_SQL = f"""
SELECT 'lineorder' AS table_name, count(*) AS rows FROM {_LINEORDER}
UNION ALL SELECT 'part', count(*) FROM part
UNION ALL SELECT 'supplier', count(*) FROM supplier
UNION ALL SELECT 'customer', count(*) FROM customer
UNION ALL SELECT 'dwdate', count(DISTINCT CAST(o_orderdate AS DATE)) FROM orders"""

SSB_DISCOUNT_REVENUE_SQL = f"""
SELECT CAST(sum(lo_extendedprice * lo_discount) AS BIGINT) AS revenue FROM {_LINEORDER}
WHERE lo_year = 1997 AND lo_discount BETWEEN 1 AND 3 AND lo_quantity < 24"""

SSB_BRAND_REVENUE_SQL = f"""
SELECT lo.lo_year AS year, p.p_brand AS brand, CAST(sum(lo.lo_revenue) AS BIGINT) AS revenue
FROM {_LINEORDER} lo JOIN part p ON lo.lo_partkey = p.p_partkey
JOIN supplier s ON lo.lo_suppkey = s.s_suppkey JOIN nation n ON s.s_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE p.p_type = 'PROMO' AND r.r_name = 'AMERICA'
GROUP BY 1, 2 ORDER BY 1, 2"""

SSB_CITY_DRILL_SQL = f"""
SELECT cn.n_name AS c_city, sn.n_name AS s_city, lo.lo_year AS year,
       CAST(sum(lo.lo_revenue) AS BIGINT) AS revenue
FROM {_LINEORDER} lo JOIN customer c ON lo.lo_custkey = c.c_custkey
JOIN nation cn ON c.c_nationkey = cn.n_nationkey
JOIN supplier s ON lo.lo_suppkey = s.s_suppkey JOIN nation sn ON s.s_nationkey = sn.n_nationkey
WHERE cn.n_name IN ('NATION_15', 'NATION_20') AND sn.n_name IN ('NATION_15', 'NATION_20')
  AND lo.lo_year = 1997
GROUP BY 1, 2, 3 ORDER BY year, revenue DESC, c_city, s_city"""

SSB_DAILY_REVENUE_SQL = f"""
SELECT lo_orderdate AS orderdate, CAST(sum(lo_extendedprice * lo_discount) AS BIGINT) AS revenue
FROM {_LINEORDER} WHERE lo_partkey IN (SELECT p_partkey FROM part)
GROUP BY 1"""
