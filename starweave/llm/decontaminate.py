"""Find passages of benchmark items in documents, edits included.

Texts are compared as sequences of lower-case words without punctuation.  An
item is found in a document if some passage of it differs from the item by
word edits (insert, delete, replace) of at most a fifth of the item's words.

Candidates come from an embedding that turns edit distance into Hamming
distance: a walk reads the words from a start position, and at each step a
coin that depends on the step and the current word decides whether to move to
the next word.  (One step of each period always moves, so no walk gets stuck.)  Two sequences with few edits soon walk in step again, so most
coordinates of their walks agree.  Each hash samples a few coordinates.  It is
computed at every word of every document and compared with the hashes of all
windows of the items; repeating it over many samples and two walks brings the
recall close to one.  A short item has few windows, and one edit may change them
all.  So it is also cut into one piece more than it may have edits: at least one
piece is unchanged wherever the item occurs, and its hash finds it.  The exact
edit distance then decides.

Items are read in blocks of bounded size, and each block is compared with all
documents.  Null and empty texts and items match nothing.  Repeated items
count as one if both id and text agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.common import read_table, texts_of

MIN_SIMILARITY = 0.8
#: Items compared in one pass over the documents, at most.  Their index takes some 5 KB an item.
BLOCK_ITEMS = 5_000
#: The coins repeat after this many steps; coordinates are read once per period.
PERIOD = 3
COORDINATES = 8
SAMPLED = 4
WALKS = 2
#: Items of fewer words are also found by their pieces.
PIECED_BELOW = 25
#: Document words hashed at a time.
CHUNK = 1 << 16

WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))
SAMPLES = [s for s in combinations(range(COORDINATES), SAMPLED) if s[0] == 0][::12]
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
#: Bits of the table that tells at once which hashes can't belong to an item.
TABLE_BITS = 22


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORDS).split()


def walk_hashes(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each walk and sample, from every start: the sampled coordinates' hash, the last word read.

    A walk that would leave the sequence stays on its last word.
    """
    here, last = np.arange(ids.size), ids.size - 1
    for walk in range(WALKS):
        stride = np.minimum(here + 1, last)
        for phase in range(1, PERIOD):
            coin = (ids * MIX[phase] >> np.uint64(40 + walk)) & np.uint64(1)
            stride = np.minimum(here + coin.astype(np.int64), last)[stride]
        places = [here]
        for _ in range(COORDINATES - 1):
            places.append(stride[places[-1]])
        seen = [ids[place] for place in places]
        for number, sample in enumerate(SAMPLES):
            mixed = np.full(ids.size, walk * len(SAMPLES) + number, np.uint64)
            for coordinate in sample:
                mixed = (mixed ^ seen[coordinate]) * MIX[0]
                mixed ^= mixed >> np.uint64(29)
            yield mixed, places[sample[-1]]


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """The hash of the next ``length`` words, from every start that has as many."""
    count = max(0, ids.size - length + 1)
    mixed = np.full(count, WALKS * len(SAMPLES) + length, np.uint64)
    for step in range(length):
        mixed = (mixed ^ ids[step:step + count]) * MIX[0]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def ids_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


class ItemIndex:
    """Hashes of all windows and pieces of the items, and what the exact comparison needs."""

    def __init__(self, items: list[tuple[int, list[bytes]]], similarity: float):
        self.ids = [item for item, _ in items]
        self.words = [words for _, words in items]
        self.edits = [int((1 - similarity) * len(words) + 1e-9) for words in self.words]
        self.masks = [self._masks(words) for words in self.words]
        #: Lengths of the short items' pieces.
        self.lengths: set[int] = set()
        hashes, owners, offsets = [], [], []
        for number, words in enumerate(self.words):
            ids = ids_of(words)
            padded = np.append(ids, np.uint64(1 << 32))
            for hashed, reached in walk_hashes(padded):
                starts = np.flatnonzero(reached < len(words))
                hashes.append(hashed[starts])
                owners.append(np.full(starts.size, number))
                offsets.append(starts)
            if len(words) < PIECED_BELOW:
                for piece in np.array_split(np.arange(len(words)), min(self.edits[number] + 1, len(words))):
                    self.lengths.add(piece.size)
                    hashes.append(run_hashes(ids[piece], piece.size))
                    owners.append(np.full(1, number))
                    offsets.append(piece[:1])
        found = np.unique(np.rec.fromarrays([np.concatenate(x) for x in (hashes, owners, offsets)]))
        self.hashes, self.owners, self.offsets = (np.ascontiguousarray(found[name]) for name in found.dtype.names)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.hashes >> np.uint64(64 - TABLE_BITS)] = True

    @staticmethod
    def _masks(words: list[bytes]) -> dict[bytes, int]:
        masks: dict[bytes, int] = {}
        for i, word in enumerate(words):
            masks[word] = masks.get(word, 0) | 1 << i
        return masks

    def candidates(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Rows (document, word at which an item would start, item), from equal hashes.

        ``ids`` holds the words of several documents, which end before ``ends``.
        """
        found = [np.empty((0, 3), np.int64)]
        for begin in range(0, ids.size, CHUNK):
            # a walk reads at most PERIOD words per coordinate, so the overlap makes every start complete
            part = ids[begin:begin + CHUNK + PERIOD * COORDINATES]
            for hashed in chain((hashed for hashed, _ in walk_hashes(part)),
                                (run_hashes(part, length) for length in self.lengths)):
                if (at := np.flatnonzero(self.table[hashed >> np.uint64(64 - TABLE_BITS)])).size:
                    low = np.searchsorted(self.hashes, hashed[at], "left")
                    times = np.searchsorted(self.hashes, hashed[at], "right") - low
                    match = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
                    places = np.repeat(at + begin, times)
                    found.append(np.stack((np.searchsorted(ends, places, "right"), places - self.offsets[match],
                                           self.owners[match]), axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def distance(self, item: int, words: list[bytes]) -> tuple[int, int]:
        """Fewest edits between the item and any passage of ``words``; the passage's end."""
        masks, n = self.masks[item], len(self.words[item])
        full, top = (1 << n) - 1, 1 << (n - 1)
        plus, minus, score, best = full, 0, n, (n, 0)
        for end, word in enumerate(words, 1):
            equal = masks.get(word, 0)
            across = (((equal & plus) + plus) ^ plus) | equal | minus
            up, down = minus | ~(across | plus) & full, plus & across
            score += bool(up & top) - bool(down & top)
            up, down = up << 1, down << 1
            vertical = equal | minus
            plus, minus = (down | ~(vertical | up)) & full, up & vertical & full
            best = min(best, (score, end))
        return best

    def search(self, words: list[bytes], candidates: list[tuple[int, int]]) -> dict[int, tuple[int, int]]:
        """Per item found in a document its fewest edits and the passage's last word."""
        found: dict[int, tuple[int, int]] = {}
        tried = set()
        for start, item in candidates:
            n, edits = len(self.words[item]), self.edits[item]
            place = (item, start // (edits + 1))
            if place in tried or found.get(item, (1, 0))[0] == 0:
                continue
            tried.add(place)
            low = max(0, start - 2 * edits - 1)
            passage = words[low:max(0, start + n + 2 * edits + 1)]
            if sum(map(self.masks[item].__contains__, passage)) < n - edits:
                continue
            score, end = self.distance(item, passage)
            if score <= edits:
                found[item] = min(found.get(item, (n, 0)), (score, low + end - 1))
        return found


def scan(ids: pa.Array, texts: pa.Array, index: ItemIndex) -> Iterator[tuple]:
    """(doc_id, item, edits, last word) of every item found in the texts."""
    held, size = [], 0
    for doc_id, text in zip(ids.to_pylist(), texts_of(texts), strict=True):
        held.append((doc_id, words_of(text)))
        size += len(held[-1][1])
        if size >= CHUNK:
            yield from _scan_together(held, index)
            held, size = [], 0
    yield from _scan_together(held, index)


def _scan_together(docs: list[tuple[int, list[bytes]]], index: ItemIndex) -> Iterator[tuple]:
    """Hash the words of several documents at once, then search each on its own."""
    ends = np.cumsum([len(words) for _, words in docs], dtype=np.int64)
    hashed = ids_of([word for _, words in docs for word in words])
    by_doc: dict[int, list[tuple[int, int]]] = {}
    for number, start, item in index.candidates(hashed, ends).tolist():
        by_doc.setdefault(number, []).append((start - int(ends[number]) + len(docs[number][1]), item))
    for number, candidates in by_doc.items():
        doc_id, words = docs[number]
        for item, match in index.search(words, candidates).items():
            yield doc_id, item, *match


def item_blocks(items: DataFrame, block: int = BLOCK_ITEMS) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The distinct items with words, a bounded number at a time."""
    held = []
    for row in items.select("item_id", F.col("text").cast("binary").alias("text")).distinct().toLocalIterator():
        if words := words_of(bytes(row["text"] or b"")):
            held.append((row["item_id"], words))
        if len(held) == block:
            yield held
            held = []
    if held:
        yield held


def item_indexes(items: DataFrame, similarity: float) -> Iterator[Broadcast]:
    """The index of each block of items, shared with the workers."""
    for block in item_blocks(items):
        yield items.sparkSession.sparkContext.broadcast(ItemIndex(block, similarity))


def find_items(docs: DataFrame, items: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document and item found in it: its edits, similarity and last word."""
    schema = "doc_id long, item_id long, edits long, similarity double, last_word long"
    names = ["doc_id", "item_id", "edits", "similarity", "last_word"]
    fields = pa.schema([(name, pa.float64() if name == "similarity" else pa.int64()) for name in names])

    def search(shared: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = [(doc, index.ids[item], edits, 1 - edits / len(index.words[item]), end)
                        for doc, item, edits, end in scan(*batch.columns, index)]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=fields)

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    found = [search(shared) for shared in item_indexes(items, similarity)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, items: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The documents that hold none of the items, all columns as they are."""
    def clean(shared: Broadcast) -> Column:
        @F.arrow_udf("boolean")
        def run(texts: pa.Array) -> pa.Array:
            free = np.ones(len(texts), bool)
            free[[row for row, *_ in scan(pa.array(range(len(texts))), texts, shared.value)]] = False
            return pa.array(free)

        return run(F.col("text"))

    return reduce(lambda kept, shared: kept.filter(clean(shared)), item_indexes(items, similarity), docs)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
