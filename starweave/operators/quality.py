"""Data-quality checks and declared constraints, run as table-wide jobs.

Checks return a DataFrame of results or offending rows; only ``quality_gate``
raises, and only after every check has run and the report exists.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OPS = {"eq": lambda v, e: v == e, "ne": lambda v, e: v != e, "gt": lambda v, e: v > e}


class QualityError(RuntimeError):
    """Raised by ``quality_gate`` when at least one check failed."""

    def __init__(self, failed: list[tuple]):
        super().__init__(f"{len(failed)} quality check(s) failed: {failed}")
        self.failed = failed


@dataclass(frozen=True)
class Check:
    """One scalar check: ``value`` is a one-row, one-column DataFrame."""
    table_name: str
    check_name: str
    value: DataFrame
    op: str
    expected: int


def row_count_check(table: str, df: DataFrame) -> Check:
    return Check(table, "rows", df.select(F.count(F.lit(1))), "gt", 0)


def null_key_check(table: str, df: DataFrame, key: str) -> Check:
    return Check(table, "null_keys", df.select(F.count_if(F.col(key).isNull())), "eq", 0)


@dataclass(frozen=True)
class TableCheck:
    """A check as SQL text that returns one number, to be run on any table: it names the table ``IDENTIFIER(:table)``."""
    check_name: str
    sql: str
    op: str
    expected: int


NOT_EMPTY = TableCheck("rows", "SELECT count(*) FROM IDENTIFIER(:table)", "gt", 0)


def checks_of_tables(spark: SparkSession, tables: Sequence[str], checks: Sequence[TableCheck]) -> list[Check]:
    """Every check on every named table or view."""
    return [Check(table, check.check_name, spark.sql(check.sql, args={"table": table}), check.op, check.expected)
            for table in tables for check in checks]


def quality_gate(spark: SparkSession, checks: Sequence[Check], raise_on_failure: bool = True,
                 report_path: str | None = None) -> DataFrame:
    """Run every check, report all results, then fail if any failed.

    Unknown comparisons are rejected before anything runs.  All scalar values
    are computed in one Spark job (the one-row results are unioned).
    """
    for c in checks:
        if c.op not in OPS:
            raise ValueError(f"unknown comparison {c.op!r} in check {c.table_name}.{c.check_name}")
    values = None
    for i, c in enumerate(checks):
        v = c.value.select(F.lit(i).alias("i"), F.col(c.value.columns[0]).cast("bigint").alias("v"))
        values = v if values is None else values.unionByName(v)
    got = {r["i"]: r["v"] for r in values.collect()} if checks else {}
    rows = []
    for i, c in enumerate(checks):
        v = got.get(i)
        rows.append((c.table_name, c.check_name, v, c.op, int(c.expected),
                     v is not None and bool(OPS[c.op](v, c.expected))))
    report = spark.createDataFrame(
        rows, "table_name string, check_name string, value bigint, op string, expected bigint, "
              "passed boolean")
    if report_path:
        report.write.parquet(report_path)
    failed = [r for r in rows if not r[5]]
    if failed and raise_on_failure:
        raise QualityError(failed)
    return report


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table and whether it holds a row, as one union of counts."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
            (F.col("rows") > 0).alias("not_empty"))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys seen on more than one row, most frequent first."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .orderBy(F.col("n").desc(), *[F.col(k).asc_nulls_first() for k in keys]))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Primary-key test: rows, distinct rows, distinct keys, duplicated keys, passed.

    One scan: whole rows are counted per distinct row, then those counts per key.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    summary = per_key.agg(F.sum("_n").alias("rows"), F.sum("_rows").alias("distinct_rows"),
                          F.count(F.lit(1)).alias("distinct_keys"),
                          F.count_if(F.col("_n") > 1).alias("duplicate_keys"))
    summary = summary.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ("rows", "distinct_rows", "distinct_keys", "duplicate_keys")])
    return summary.withColumn("passed", F.col("rows") == F.col("distinct_keys"))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column in one pass: ``column_name, nulls``."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "nulls")


def check_foreign_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str,
                       label: str | None = None) -> DataFrame:
    """Orphans: ``child, key, rows`` for every non-null key with no parent row.

    The child is counted per key first, so only distinct keys meet the parent.
    """
    keys = (child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("key"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    parents = parent.select(F.col(pk).alias("key"))
    return keys.join(parents, "key", "left_anti").select(
        F.lit(label or fk).alias("child"), "key", "rows")


def check_domain(df: DataFrame, key: str, rules: dict[str, tuple[str, Column]]) -> DataFrame:
    """One row per (key, rule) broken: ``rules`` maps a rule to (column, allowed predicate).

    A null value passes.
    """
    out = None
    for rule, (col, allowed) in rules.items():
        bad = df.where(F.col(col).isNotNull() & ~allowed).select(
            F.col(key), F.lit(rule).alias("rule"), F.col(col).cast("string").alias("value"))
        out = bad if out is None else out.unionByName(bad)
    return out


def check_schema(df: DataFrame, contract: StructType) -> DataFrame:
    """Columns missing from ``df``, extra in it, or of another type than the contract."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    expected = {f.name: f.dataType.simpleString() for f in contract.fields}
    rows = []
    for name, typ in expected.items():
        if name not in actual:
            rows.append((name, typ, None, "missing"))
        elif actual[name] != typ:
            rows.append((name, typ, actual[name], "type"))
    for name, typ in actual.items():
        if name not in expected:
            rows.append((name, None, typ, "extra"))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, problem string")


def cascade_key_update(child: DataFrame, fk: str, key_map: DataFrame,
                       old: str = "old_id", new: str = "new_id") -> DataFrame:
    """``ON UPDATE CASCADE``: replace mapped foreign keys by their new value."""
    m = key_map.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    joined = child.join(m, child[fk] == m["_old"], "left")
    return joined.select(*[F.coalesce(F.col("_new"), F.col(fk)).alias(fk) if c == fk else F.col(c)
                           for c in child.columns])


def restrict_delete(targets: DataFrame, pk: str, child: DataFrame, fk: str) -> DataFrame:
    """``ON DELETE RESTRICT`` report: per target key, referencing rows and blocked."""
    refs = child.groupBy(F.col(fk).alias(pk)).agg(F.count(F.lit(1)).alias("_refs"))
    out = targets.select(pk).join(refs, pk, "left")
    return out.select(pk, F.coalesce(F.col("_refs"), F.lit(0)).cast("bigint").alias("copies"),
                      (F.coalesce(F.col("_refs"), F.lit(0)) > 0).alias("blocked"))
