"""Safe casts to declared types, with failures counted rather than hidden.

ANSI mode makes a plain ``cast`` raise on bad input; ``try_cast`` turns the
value into null silently.  ``conform`` uses ``try_cast`` and ``cast_failures``
reports, per column, how many non-null source values did not convert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType, by_position: bool = False) -> DataFrame:
    """Cast ``df`` to ``schema``: by name (missing columns become null) or by position."""
    cols = []
    for i, field in enumerate(schema.fields):
        if by_position:
            src = F.col(df.columns[i]) if i < len(df.columns) else F.lit(None)
        else:
            src = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(src.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def cast_failures(df: DataFrame, targets: dict[str, Column]) -> DataFrame:
    """Count, in one pass, the non-null values of each column and those that fail.

    ``targets`` maps a source column to its converted expression (null when the
    conversion fails).  Returns ``column_name, values, failures``.
    """
    aggs = []
    for name, converted in targets.items():
        src = F.col(name)
        aggs.append(F.count(src).alias(f"{name}__values"))
        aggs.append(F.count_if(src.isNotNull() & converted.isNull()).alias(f"{name}__failures"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("column_name"),
                     F.col(f"{name}__values").cast("bigint").alias("values"),
                     F.col(f"{name}__failures").cast("bigint").alias("failures"))
            for name in targets]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def whole_long(col: Column) -> Column:
    """A double to a 64-bit integer when it is a whole number in range, else null."""
    in_range = (col >= F.lit(-9.223372036854775808e18)) & (col < F.lit(9.223372036854775808e18))
    return F.when(col.isNotNull() & ~F.isnan(col) & in_range & (col == F.floor(col)),
                  col.try_cast("bigint"))
