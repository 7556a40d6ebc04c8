"""Load modes: append, reload, insert-ignore, upsert, keyed last-write-wins, versions.

Parquet tables carry no key constraints and no ``MERGE``, so each mode is
computed as a DataFrame (one aggregate over the union of stored and new rows,
which map-side combines hot keys) and written to a new folder; a table that is
being read is never overwritten in place.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starweave.operators.relational import first_by_key


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def load_fact(df: DataFrame, path: str) -> None:
    """Append query results to a fact table (``INSERT INTO ... SELECT``)."""
    df.write.mode("append").parquet(path)


def load_dimension(df: DataFrame, table_root: str, truncate: bool = True) -> str:
    """Insert into a dimension, emptied first when ``truncate`` is true; returns its current folder.

    Emptying starts a new version, so what was loaded before stays readable.
    """
    previous = None if truncate else current_version(df.sparkSession, table_root)
    if previous is None:
        return publish_version(df, table_root)
    df.write.mode("append").parquet(previous)
    return previous


def use_namespace(spark: SparkSession, name: str, reset: bool = False) -> None:
    """Create (optionally recreate) a database and make it current."""
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    spark.catalog.setCurrentDatabase(name)


def with_defaults(schema: StructType, defaults: dict[str, str]) -> StructType:
    """The schema with SQL expressions as column defaults: an insert that leaves such a column out gets its
    default, while an explicit null stays null."""
    return StructType([StructField(f.name, f.dataType, f.nullable, {
        "CURRENT_DEFAULT": defaults[f.name], "EXISTS_DEFAULT": defaults[f.name]} if f.name in defaults else f.metadata)
        for f in schema.fields])


def reset_tables(spark: SparkSession, specs: dict[str, StructType], location: str, database: str) -> None:
    """Recreate the named tables of ``database`` empty, as Parquet tables below ``location``.

    Only the table entry of an earlier load is dropped; its files stay.  A table
    that owns its files would lose them, so it raises an error instead.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in specs.items():
        table = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} owns its files; drop it first or choose another database")
            spark.sql(f"DROP TABLE {table}")
        spark.catalog.createTable(table, path=f"{location}/{name}", source="parquet", schema=schema)


def restage(df: DataFrame, table_root: str) -> DataFrame:
    """Reload a staging table from freshly read files into a new, empty version; returns the staged rows.

    Later steps read the staged copy, not the raw files again.
    """
    return df.sparkSession.read.parquet(publish_version(df, table_root))


def apply_defaults(df: DataFrame, schema: StructType, defaults: dict[str, Column]) -> DataFrame:
    """Shape ``df`` to ``schema``: a column the insert omits takes its default (or null);
    a column present keeps its values, an explicit null included."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def touch_updated(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  as_of: Column, stamp: str = "last_update") -> DataFrame:
    """Apply changed rows to ``target`` by key and stamp ``stamp`` with ``as_of`` on
    every row that was updated; other rows keep their stamp.  Unmatched changes
    are inserted, also stamped."""
    keys = list(keys)
    rest = [c for c in target.columns if c not in keys and c != stamp]
    new = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in rest],
                         F.lit(True).alias("_changed"))
    joined = target.join(new, keys, "full_outer")
    out = [F.col(k) for k in keys]
    for c in target.columns:
        if c in keys:
            continue
        if c == stamp:
            out.append(F.when(F.col("_changed"), as_of).otherwise(F.col(stamp)).alias(stamp))
        else:
            out.append(F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*out)


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order_by: Sequence[str | Column]) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: stored rows win, then the first new row per key."""
    return upsert(target, batch, keys, update_cols=(), order_by=order_by)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
           order_by: Sequence[str | Column]) -> DataFrame:
    """``ON CONFLICT DO UPDATE``: per key, ``update_cols`` take the last value and the
    other columns keep the first.

    Stored rows come before every new row; new rows are ordered by ``order_by``
    (ties broken by the remaining columns).  One aggregate over the union, no join.
    """
    keys = list(keys)
    cols = [c for c in target.columns if c not in keys]
    tagged = (target.select(*target.columns, F.lit(0).alias("_src"),
                            *[F.lit(None).cast(batch.select(o).schema[0].dataType).alias(f"_o{i}")
                              for i, o in enumerate(_order(order_by))])
              .unionByName(batch.select(*target.columns, F.lit(1).alias("_src"),
                                        *[o.alias(f"_o{i}") for i, o in enumerate(_order(order_by))])))
    rank = F.struct(F.col("_src"), *[F.col(f"_o{i}") for i in range(len(order_by))],
                    *[F.col(c) for c in cols])
    keep = [c for c in cols if c not in update_cols]
    aggs = []
    if keep:
        aggs.append(F.min_by(F.struct(*keep), rank).alias("_first"))
    if update_cols:
        aggs.append(F.max_by(F.struct(*update_cols), rank).alias("_last"))
    merged = tagged.groupBy(*keys).agg(*aggs)
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.col(f"_last.{c}").alias(c))
        else:
            out.append(F.col(f"_first.{c}").alias(c))
    return merged.select(*out)


def last_write_wins(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the last row per primary key by ``order_by``, as a keyed store overwrites."""
    return first_by_key(df, keys, order_by, descending=True)


def write_keyed(df: DataFrame, path: str, partition_key: Sequence[str], clustering: Sequence[str],
                partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Lay out a keyed table in (partition key, clustering) order.

    Rows are range-partitioned on the partition key and the clustering columns and
    sorted within each file, so a key lookup reads the few files whose min/max
    statistics cover it, and reads within a partition come back in clustering
    order.  A partition key holding a large share of the rows is split over
    several consecutive files instead of landing in one task.
    """
    order = [*partition_key, *clustering]
    laid = df.repartitionByRange(*[partitions] if partitions else [], *order).sortWithinPartitions(*order)
    laid.write.mode(mode).parquet(path)


_VERSION = re.compile(r"v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, table_root: str, committed: bool = True) -> list[int]:
    """Versions of a versioned table, oldest first; with ``committed`` only complete ones."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.search(status.getPath().getName())
        if m and (not committed or fs.exists(status.getPath().suffix("/_SUCCESS"))):
            found.append(int(m.group(1)))
    return sorted(found)


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest committed version, or None for a new table."""
    found = versions(spark, table_root)
    return f"{table_root}/v={found[-1]:06d}" if found else None


def next_version(spark: SparkSession, table_root: str) -> str:
    """An unused version folder, numbered after the highest one, complete or not."""
    found = versions(spark, table_root, committed=False)
    return f"{table_root}/v={(found[-1] + 1 if found else 1):06d}"


def publish_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as the next version of a table and return its folder.

    Readers of the previous version are unaffected.  A version counts once its
    ``_SUCCESS`` marker exists; what a failed write left behind is passed over.
    """
    path = next_version(df.sparkSession, table_root)
    df.write.parquet(path)
    return path
