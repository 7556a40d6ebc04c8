"""Pack tokenised documents into fixed-length training sequences with little padding.

Harmonic packing: a piece whose length lies in (capacity / (k + 1), capacity / k]
belongs to class k, and k pieces of that class share a sequence.  The class and
a piece's number in it fix its sequence, so workers fill sequences without
looking at each other's pieces.

Documents may be cut, which keeps the padding small.  Whole sequences are cut
off first.  While the rest would leave more than a sixteenth of its place
empty, a piece that fills a place of the next class exactly is cut off.
Each class ends with at most one incomplete sequence; those few are merged,
largest first.

A null or empty text is a document of one token, the end mark.  Repeated rows
are packed as often as they occur.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.common import read_table, texts_of
from starweave.session import checkpointed

CAPACITY = 2048
#: Share of its place that a piece may leave empty.
SLACK = 1 / 16
#: Pieces below this length share the class of the next power of two, which bounds the number of classes.
SMALL = 64
END = 1
TOKENIZER = "byte_bpe_50k.json"
#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def encoder(path: str):
    """A byte-level BPE encoder from a tokenizer file whose ids are the order of its merges."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def patient_encoder(path: str):
    """The same tokenizer without a limit on runs of white space, but several times slower."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a whole text."""
    try:
        return encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # a run of about a million blanks exceeds the pattern's stack
        return np.array(patient_encoder(path).encode(text, add_special_tokens=False).ids, np.uint32)


def places_for(length: int, capacity: int = CAPACITY) -> int:
    """The class of a piece: how many like it share a sequence."""
    if length < SMALL:
        return capacity // (1 << (length - 1).bit_length())
    return capacity // length


def cut(length: int, capacity: int = CAPACITY) -> Iterator[tuple[int, int]]:
    """(length, class) of the pieces of a document, in order."""
    while length >= capacity:
        yield capacity, 1
        length -= capacity
    while length:
        k = places_for(length, capacity)
        place = capacity // k
        if length >= SMALL and place - length > SLACK * place:
            k += 1
            place = capacity // k
            yield place, k
            length -= place
        else:
            yield length, k
            return


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents with their token ids (little-endian unsigned 32-bit).

    ``part``, ``class`` and ``number`` place a piece: the ``number``-th of its
    class in the ``part``-th partition.
    """
    fields = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary()), ("part", pa.int32()),
                        ("class", pa.int32()), ("number", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        numbers: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch[0].to_pylist(), texts_of(batch[1]), strict=True):
                ids = np.append(token_ids(text.decode(errors="replace"), tokenizer), END).astype("<u4")
                start = 0
                for length, k in cut(ids.size, capacity):
                    rows.append((doc_id, start, length, ids.size, ids[start:start + length].tobytes(), part, k,
                                 numbers[k]))
                    numbers[k] += 1
                    start += length
                if len(rows) >= 4096:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True), fields.types)], schema=fields)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True), fields.types)], schema=fields)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, ids binary, part int, class int, number long")


def fill_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``; other columns stay.

    ``pieces`` must be stored (a checkpoint or a table), as their numbering is
    read more than once.
    """
    counts = pieces.groupBy("class", "part").agg((F.max("number") + 1).alias("n"))
    before = Window.partitionBy("class").orderBy("part")
    counts = counts.select("class", "part", (F.sum("n").over(before) - F.col("n")).alias("skip"),
                           F.sum("n").over(Window.partitionBy("class")).alias("total"))
    placed = pieces.join(counts, ["class", "part"]).withColumn("rank", F.col("skip") + F.col("number"))
    full = F.expr("rank < total - total % class")
    width = capacity + 1
    complete = placed.filter(full).withColumn("sequence_id", F.expr(f"(rank div class) * {width} + class"))
    rest = checkpointed(placed.filter(~full).select("class", "rank", "length"))
    moved = _merge_rest(rest, capacity)
    merged = placed.filter(~full).join(F.broadcast(moved), ["class", "rank"])
    # pieces of one sequence lie next to each other in the order of class and rank
    within = Window.partitionBy("sequence_id").orderBy("class", "rank")
    return complete.unionByName(merged).withColumn("offset", F.sum("length").over(within) - F.col("length")).drop(
        "part", "class", "number", "skip", "total", "rank")


def _merge_rest(rest: DataFrame, capacity: int) -> DataFrame:
    """Sequences for the pieces of incomplete sequences: fewer than k of each class k, so at most a few thousand."""
    room: list[int] = []
    rows = []
    for row in sorted(rest.collect(), key=lambda row: (-row["length"], row["class"], row["rank"])):
        at = next((i for i, free in enumerate(room) if free >= row["length"]), len(room))
        if at == len(room):
            room.append(capacity)
        room[at] -= row["length"]
        rows.append((row["class"], row["rank"], at * (capacity + 1)))
    return rest.sparkSession.createDataFrame(rows, "class int, rank long, sequence_id long")


def tokenizer_path(tokenizer: str | None = None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_pieces(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a check sum of its token ids."""
    pieces = cut_documents(read_table(spark, root, "documents"), tokenizer_path(tokenizer))
    stored = checkpointed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return fill_sequences(stored).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences: ``sequence_id``, ``length``, ``ids`` without padding, and the ``pieces`` in them."""
    stored = checkpointed(cut_documents(docs, tokenizer, capacity))
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    return (fill_sequences(stored, capacity).groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), F.sort_array(F.collect_list(piece)).alias("found"))
            .select("sequence_id", "length", F.expr("unhex(array_join(transform(found, p -> hex(p.ids)), ''))").alias("ids"),
                    F.expr("transform(found, p -> struct(p.doc_id, p.start, p.offset, p.length))").alias("pieces")))
