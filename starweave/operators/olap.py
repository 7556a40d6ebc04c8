"""OLAP groupings: cube, grouping sets, stacked groupings and stored cubes.

All measures here are additive sums.  A cube is computed in two steps: the
finest cells first (one aggregate with map-side partial combine), then the
coarser groupings from those cells.  Catalyst's ``Expand`` therefore multiplies
only the small cell table, never the fact table.

Every grouped result carries ``grouping_id``, the bit vector with the first
dimension as the most significant bit and 1 meaning "rolled up", so a subtotal
can be told from a real null.  The grand total is always present, also on
empty input (one row, null measures).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.sources.writers import write_partitioned


def _cells(df: DataFrame, dims: Sequence[str], measures: dict[str, Column | str]) -> DataFrame:
    aggs = [F.sum(m if isinstance(m, Column) else F.col(m)).alias(name)
            for name, m in measures.items()]
    return df.groupBy(*dims).agg(*aggs)


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def grouping_sets(df: DataFrame, dims: Sequence[str], sets: Sequence[Sequence[str]],
                  measures: dict[str, Column | str], gid: str = "grouping_id") -> DataFrame:
    """Sum ``measures`` for each chosen grouping of ``dims`` in one pass.

    ``sets`` lists groupings as subsets of ``dims``; the empty set is the grand
    total, which is emitted even when ``df`` is empty.
    """
    dims = list(dims)
    cells = _cells(df, dims, measures)
    types = {name: cells.schema[name].dataType.simpleString() for name in measures}
    resum = [F.sum(name).alias(name) for name in measures]
    grouped_sets = [list(s) for s in sets if len(s) > 0]
    parts = []
    if grouped_sets:
        grouped = (cells.groupingSets([[F.col(c) for c in s] for s in grouped_sets],
                                      *[F.col(c) for c in dims])
                   .agg(*resum, F.grouping_id(*dims).cast("int").alias(gid)))
        parts.append(grouped)
    if any(len(s) == 0 for s in sets):
        total = cells.agg(*resum)
        for c in dims:
            total = total.withColumn(c, F.lit(None).cast(cells.schema[c].dataType))
        total = total.withColumn(gid, F.lit((1 << len(dims)) - 1))
        parts.append(total.select(*dims, *measures.keys(), gid))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _typed(out.select(*dims, *measures.keys(), gid), types)


def cube_all(df: DataFrame, dims: Sequence[str], measures: dict[str, Column | str],
             gid: str = "grouping_id") -> DataFrame:
    """Every subset of ``dims``: the full cube with subtotals and grand total."""
    dims = list(dims)
    sets = [list(c) for n in range(len(dims), -1, -1) for c in combinations(dims, n)]
    return grouping_sets(df, dims, sets, measures, gid)


def union_groupings(df: DataFrame, dims: Sequence[str], sets: Sequence[Sequence[str]],
                    measures: dict[str, Column | str]) -> DataFrame:
    """The same groupings as stacked separate aggregates (``UNION ALL``).

    Each grouping is its own aggregate over the cell table, the missing
    dimensions padded with null; there is no grouping id.
    """
    dims = list(dims)
    cells = _cells(df, dims, measures)
    types = {name: cells.schema[name].dataType.simpleString() for name in measures}
    resum = [F.sum(name).alias(name) for name in measures]
    out = None
    for s in sets:
        s = list(s)
        part = cells.groupBy(*s).agg(*resum) if s else cells.agg(*resum)
        for c in dims:
            if c not in s:
                part = part.withColumn(c, F.lit(None).cast(cells.schema[c].dataType))
        part = part.select(*dims, *measures.keys())
        out = part if out is None else out.unionByName(part)
    return _typed(out, types)


def store_cube(cube: DataFrame, path: str, gid: str = "grouping_id",
               mode: str = "errorifexists") -> None:
    """Store a cube once, one folder per grouping id, so a grouping reads one folder.

    The finest grouping holds most rows; it is split over several tasks.
    """
    write_partitioned(cube, path, [gid], mode=mode)


def read_cube(spark: SparkSession, path: str, grouping: int | None = None,
              gid: str = "grouping_id") -> DataFrame:
    """Read a stored cube; with ``grouping`` only that partition is listed and scanned."""
    df = spark.read.parquet(path)
    if grouping is not None:
        df = df.where(F.col(gid) == F.lit(grouping))
    return df


def grouping_id_of(dims: Sequence[str], kept: Sequence[str]) -> int:
    """The grouping id of the grouping that keeps ``kept`` out of ``dims``."""
    gid = 0
    for c in dims:
        gid = (gid << 1) | (0 if c in kept else 1)
    return gid
