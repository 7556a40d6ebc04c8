from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from starweave.llm import simhash_dedup as sd
from starweave.llm.common import read_table
from starweave.llm.components import connected_components


def smallest_reachable(ids, close):
    """The smallest id each row reaches over ``close`` (a square matrix)."""
    found = np.array(ids)
    while True:
        spread = np.array([found[row].min() for row in close])
        if (spread == found).all():
            return found.tolist()
        found = spread


def test_fingerprint_takes_the_majority_of_spark_hashes(spark):
    text = "The QUICK brown fox jumps over the lazy dog é"
    words = "the quick brown fox jumps over the lazy dog é".split()
    shingles = [(" ".join(words[i:i + 4]),) for i in range(len(words) - 3)]
    hashes = [row.h for row in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s").alias("h")).collect()]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert sd.fingerprint(text.encode()) % (1 << 64) == expected
    assert sd.fingerprint(b" \n") == 0


def test_groups_equal_brute_force(spark, medium):
    rows = sd.near_duplicates(read_table(spark, medium, "documents")).collect()
    prints = np.array([row.fingerprint for row in rows]).view(np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= sd.MAX_BITS
    assert [row.component_id for row in rows] == smallest_reachable([row.doc_id for row in rows], close)


def test_large_cells_keep_every_connection():
    draw = random.Random(5)
    members = {0}
    while len(members) < 600:
        members.add(draw.choice([*members]) ^ 1 << draw.randrange(40) ^ 1 << draw.randrange(40))
    prints = np.array(sorted(members), np.uint64)
    cells = np.zeros(prints.size, np.uint64)
    a, b = sd._links(cells, prints, 2)
    assert (np.bitwise_count(a ^ b) <= 2).all()
    place = {value: i for i, value in enumerate(prints.tolist())}
    linked = np.eye(prints.size, dtype=bool)
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        linked[place[x], place[y]] = linked[place[y], place[x]] = True
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    ids = range(prints.size)
    assert smallest_reachable(ids, linked) == smallest_reachable(ids, close)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)}


def test_one_document_of_each_group_stays(corpus):
    text = " ".join(f"w{i}" for i in range(200))
    docs = corpus((5, text), (3, text), (3, text), (9, "something else entirely here"), (4, None), (6, ""),
                  (None, text), (None, "only rows without an id hold this"))
    kept = sd.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["3", "4", "9", "None"]
    assert sd.keep_one_of_each_group(corpus()).count() == 0


def test_documents_with_missing_or_repeated_ids_stay_apart(corpus):
    texts = [" ".join(f"{topic}{i}" for i in range(50)) for topic in ("sea", "hill", "wood", "lake", "moor")]
    docs = corpus((None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (2, texts[2]),
                  (7, texts[3]), (7, texts[4]), (7, texts[4]))
    kept = [(row.doc_id, row.text) for row in sd.keep_one_of_each_group(docs).collect()]
    assert sorted(kept, key=lambda row: texts.index(row[1])) == [*zip((None, None, 2, 7, 7), texts, strict=True)]
