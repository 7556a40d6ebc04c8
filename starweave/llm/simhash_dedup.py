"""Near-duplicate documents by SimHash fingerprints.

Each text gets a 64-bit fingerprint of its four-word shingles.  Documents
whose fingerprints differ in at most four bits are linked, and linked
documents form a group.

To find the links, a fingerprint is embedded as the number of set bits in each
of its 32 two-bit segments.  The Manhattan distance of two such vectors is
never above the Hamming distance of the fingerprints.  The segments are dealt
to six blocks: vectors within distance four agree on at least two whole blocks,
so all links lie within the grid cells that fix two blocks.  Inside a cell the
exact distance decides.

Null and empty texts have fingerprint zero and are linked like others.
Repeated rows share a fingerprint.  A null ``doc_id`` never names a group
unless the group has no other id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starweave.llm.common import per_text, read_table
from starweave.llm.components import connected_components
from starweave.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCKS = 6
SEED = 42
#: Shingle hashes whose bits are counted at a time.
CHUNK = 1 << 15
#: From this size on, a cell's groups are grown from seeds instead of comparing all its pairs.
LARGE_CELL = 256
EVEN_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1:].tolist() or [len(joined)]
    count, ones = len(last), np.zeros(64, np.int64)
    for at in range(0, count, CHUNK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + CHUNK].tolist(), last[at:at + CHUNK], strict=False)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""
    return per_text("fingerprint long", lambda t: (fingerprint(t, shingle),))(text)["fingerprint"]


def grid_cells(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Each fingerprint with every grid cell it lies in: ``cell`` (grid number, fixed counts)."""
    high, low = F.shiftrightunsigned("fingerprint", 1), F.col("fingerprint")
    one, two = high.bitwiseXOR(low).bitwiseAND(F.lit(EVEN_BITS)), high.bitwiseAND(low).bitwiseAND(F.lit(EVEN_BITS))
    counts = one.bitwiseOR(F.shiftleft(two, 1))
    block_bits = [sum(3 << (2 * segment) for segment in part) for part in np.array_split(range(32), blocks)]
    grids = [sum(chosen) for chosen in combinations(block_bits, blocks - max_bits)]
    cells = F.array(*(F.struct(F.lit(i).alias("grid"),
                               F.lit(int(np.uint64(mask).astype(np.int64))).bitwiseAND(counts).alias("counts"))
                      for i, mask in enumerate(grids)))
    return prints.select("fingerprint", F.explode(cells).alias("cell")).select("cell.*", "fingerprint")


def _links_in_cell(members: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all members of a large cell which any chain of close fingerprints joins."""
    found, rest = [], members
    while rest.size:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and rest.size:
            node = frontier.pop()
            close = np.bitwise_count(rest ^ node) <= max_bits
            if close.any():
                near, rest = rest[close], rest[~close]
                found.append((np.full(near.size, node), near))
                frontier.extend(near)
    return found


def _links(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``cells``."""
    edges = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True])
    sizes = np.diff(edges)
    found = []
    for run in np.flatnonzero(sizes > LARGE_CELL):
        found += _links_in_cell(prints[edges[run]:edges[run + 1]], max_bits)
    left = np.repeat(np.where(sizes > LARGE_CELL, 0, edges[1:]), sizes)
    at, step = np.arange(prints.size), 1
    while at.size:
        at = at[at + step < left[at]]
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        found.append((prints[close], prints[close + step]))
        step += 1
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (prints[:0], prints[:0])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at most ``max_bits`` apart.

    Within each cell enough links are returned to keep its close members
    connected, not every pair.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, prints = np.empty(0, np.uint64), np.empty(0, np.uint64)
        for batch in batches:
            grid, counts, new = (column.to_numpy() for column in batch.columns)
            mixed = counts.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + grid.astype(np.uint64)
            cells, prints = np.r_[cells, mixed], np.r_[prints, new.view(np.uint64)]
            if (open_at := int(np.argmax(cells == cells[-1]))):
                yield links(cells[:open_at], prints[:open_at])
                cells, prints = cells[open_at:], prints[open_at:]
        if prints.size:
            yield links(cells, prints)

    def links(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = _links(cells, prints, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    cells = grid_cells(prints, max_bits, blocks)
    return (cells.repartition("grid", "counts").sortWithinPartitions("grid", "counts")
            .mapInArrow(scan, "a long, b long"))


def group_fingerprints(prints: DataFrame, first: Column, max_bits: int = MAX_BITS) -> DataFrame:
    """Each distinct ``fingerprint`` with its group, ``component``, and the aggregate ``first`` of its rows."""
    distinct = checkpointed(prints.groupBy("fingerprint").agg(first.alias("first")))
    nodes = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    return checkpointed(distinct.join(nodes, distinct["fingerprint"] == nodes["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row its ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group."""
    prints = checkpointed(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")))
    groups = group_fingerprints(prints, F.min("doc_id"), max_bits)
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (hexadecimal) and group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    A document without an id stays only where the group has no id at all.  Ids
    may repeat: a row is told by its id and its text, so rows of different
    groups never stand for each other.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    prints = docs.select("doc_id", digest.alias("digest"), simhash(F.col("text")).alias("fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest"))
    kept = group_fingerprints(prints, first).groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.digest").alias("kept_digest"))
    names = docs.columns
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("kept_id"), digest.alias("kept_digest"))
    same = rows["kept_id"].eqNullSafe(kept["kept_id"]) & (rows["kept_digest"] == kept["kept_digest"])
    return (rows.join(kept, same, "left_semi").dropDuplicates(["kept_id", "kept_digest"])
            .select(*(F.col("row")[name].alias(name) for name in names)))
