"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Texts turned into Python objects at a time, which bounds a task's memory.
SLICE = 256


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """The column's whole texts as UTF-8 bytes, a null as the empty text."""
    column = column.cast(pa.large_binary())
    for start in range(0, len(column), SLICE):
        for text in column.slice(start, SLICE).to_pylist():
            yield text or b""


def per_text(schema: str, fn: Callable[[bytes], tuple]) -> Callable[[Column], Column]:
    """A column function giving ``fn`` of each whole text as a struct of ``schema``."""
    fields = StructType.fromDDL(schema)
    types = [to_arrow_type(field.dataType) for field in fields]

    @F.arrow_udf(fields)
    def run(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in types]
        for text in texts_of(texts):
            for column, value in zip(columns, fn(text), strict=True):
                column.append(value)
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.StructArray.from_arrays(arrays, names=fields.names)

    return run


def select_result(docs: DataFrame, key: str, result: Column) -> DataFrame:
    """``key`` and the fields of the struct ``result``, evaluated once per row."""
    return docs.select(F.col(key), result.alias("result")).select(key, "result.*")


def summed(partials: DataFrame) -> np.ndarray | None:
    """The sum of a binary column of float64 vectors, added up in a tree of tasks; None without rows.

    However many partitions there are, only a few vectors reach the driver.
    """
    total = partials.rdd.map(lambda row: np.frombuffer(row[0])).treeAggregate(0.0, np.add, np.add, depth=3)
    return total if np.ndim(total) else None
