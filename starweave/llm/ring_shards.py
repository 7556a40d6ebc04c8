"""Deal documents to shards by consistent hashing with bounded loads.

Every shard has many points on a hash ring, and a document belongs to the
shard of the next point clockwise.  Shards have a fixed number of places, so
that counts differ by at most one.  Documents that find their shard full go on
clockwise to the next shard with room.  Adding or removing a shard therefore
moves few documents, and no shard is ever overloaded.

The ring is divided into a fixed number of cells.  Only the number of documents
in each cell reaches the driver, which plans how much of each cell goes where.

A document's place on the ring follows from its ``doc_id`` and text.  Null ids
and texts have places like others; repeated rows are dealt as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starweave.llm.common import read_table

SHARDS = 16
#: Points of each shard on the ring, and cells of the ring (a power of two).
POINTS = 128
CELLS = 1 << 14


def ring_owners(shards: int, points: int = POINTS, cells: int = CELLS) -> list[int]:
    """The shard that owns each cell: that of the next point clockwise."""
    placed = sorted((xxh64_intdigest(f"{shard}/{point}") % cells, shard)
                    for shard in range(shards) for point in range(points))
    owners, at = [], 0
    for cell in range(cells):
        while at < len(placed) and placed[at][0] < cell:
            at += 1
        owners.append(placed[at % len(placed)][1])
    return owners


def plan_cells(counts: dict[int, int], shards: int, points: int = POINTS, cells: int = CELLS) -> list[tuple]:
    """(cell, first rank, end rank, shard, first slot): where the documents of each cell go."""
    total, owners = sum(counts.values()), ring_owners(shards, points, cells)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    plan, over = [], []

    def place(cell: int, rank: int, end: int, shard: int) -> int:
        taken = min(end - rank, room[shard] - used[shard])
        if taken:
            plan.append((cell, rank, rank + taken, shard, used[shard]))
            used[shard] += taken
        return rank + taken

    for cell, count in sorted(counts.items()):
        if (rank := place(cell, 0, count, owners[cell])) < count:
            over.append((cell, rank, count))
    for cell, rank, end in over:
        at = cell
        while rank < end:
            at = (at + 1) % cells
            rank = place(cell, rank, end, owners[at])
    return plan


def assign_shards(docs: DataFrame, shards: int = SHARDS, points: int = POINTS, cells: int = CELLS) -> DataFrame:
    """Add ``shard`` and ``slot``, the gapless position in it, to slim document rows.

    ``docs`` has ``doc_id`` and ``text_crc32``; both decide the place on the ring.
    """
    ring = F.xxhash64("doc_id", "text_crc32")
    placed = docs.withColumn("ring", ring).withColumn("cell", F.col("ring").bitwiseAND(F.lit(cells - 1)).cast("int"))
    # one row per cell: bounded by ``cells``
    counts = {row["cell"]: row["count"] for row in placed.groupBy("cell").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_cells(counts, shards, points, cells), "cell int, first long, end long, shard int, slot_from long")
    ranked = placed.withColumn("rank", F.row_number().over(
        Window.partitionBy("cell").orderBy("ring", "doc_id")) - 1)
    return (ranked.join(F.broadcast(plan), "cell").filter("rank >= first and rank < end")
            .withColumn("slot", F.col("slot_from") + F.col("rank") - F.col("first"))
            .drop("ring", "cell", "rank", "first", "end", "slot_from"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document.  Row counts of shards differ by at most one."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    slim = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(slim).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
