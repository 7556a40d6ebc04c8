"""Relational building blocks shared by the star builders and queries.

Where a step is one DataFrame call (``drop``, ``where``, ``like``) the plans
use Spark directly; the helpers here add a semantic Spark lacks as one call:
a deterministic "first row per key", a first-match lookup, a total-order top-k.
How a join is carried out is left to the planner, which knows the sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def first_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                 descending: bool = False) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (or the last if descending).

    Ties on ``order_by`` are broken by the remaining columns, so the survivor is
    deterministic whatever the input order or partitioning.  Planned as the
    minimum or maximum of one struct that starts with the order columns, so
    map-side partial aggregation shrinks a hot key to one row per task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    leading = [c for c in order_by if isinstance(c, str) and c in rest]
    computed = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if len(leading) == len(order_by):
        fields = [F.col(c) for c in dict.fromkeys([*leading, *rest])]
    else:
        fields = [c.alias(f"_order{i}") for i, c in enumerate(computed)] + [F.col(c) for c in rest]
    pick = F.max if descending else F.min
    picked = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def lookup_first(df: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
                 take: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Attach at most one dimension match per row, else nulls; row count is kept.

    ``on`` pairs a column of ``df`` with a column of ``dim``.  Among several
    matches the first by ``order_by`` wins.  The dimension is reduced to one row
    per join key before a left join, so no row is multiplied.
    """
    dim_keys = [d for _, d in on]
    candidates = dim.select(*dim_keys, *take).where(
        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in dim_keys)))
    one = first_by_key(candidates, dim_keys, order_by)
    renamed = one.select(*[F.col(d).alias(f"_k{i}") for i, (_, d) in enumerate(on)], *take)
    cond = None
    for i, (left, _) in enumerate(on):
        c = df[left] == renamed[f"_k{i}"]
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(on))])


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Join a fact to its dimensions in the order given: ``dims`` lists (dimension, key, how)."""
    out = fact
    for dim, key, how in dims:
        out = out.join(dim, key, how)
    return out


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by a total order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order_by).limit(k)
