from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starweave.llm import license_scan as ls
from starweave.llm import packing as pk
from starweave.llm import ring_shards as rs


def test_automaton_gives_the_longest_match_at_every_word():
    draw = random.Random(1)
    for _ in range(200):
        templates = [[draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(1, 9))] for _ in range(3)]
        text = [draw.choice([b"a", b"b", b"c", b"d"]) for _ in range(12)]
        passages = {tuple(t[i:j]) for t in templates for i in range(len(t)) for j in range(i, len(t) + 1)} | {()}
        longest = [max(k for k in range(end + 1) if tuple(text[end - k:end]) in passages) for end in range(13)]
        expected = [(end, longest[end]) for end in range(1, 13)
                    if longest[end] and (end == 12 or longest[end + 1] <= longest[end])]
        found = ls.SuffixAutomaton(templates).matches(text, 1)
        assert [(end, length) for end, length, _ in found] == expected


def test_labels_of_whole_altered_and_missing_notices():
    whole = dict(ls.TEMPLATES)["mit"]
    altered = whole.replace("obtaining", "who gets").replace("associated documentation", "its")
    assert ls.describe(altered.encode())[5] == "mit" and 0.9 <= ls.describe(altered.encode())[6] < 1
    assert ls.describe(whole[:len(whole) // 2].encode())[5] == ""
    assert ls.describe(b"Released UNDER the MIT-License; cc by/nc cc by nc")[:6] == (
        11, 3, 1, 8, "cc-by-nc,mit", "cc-by-nc,mit")
    assert ls.describe(b"") == (0, 0, None, None, "", "", 0.0)


@pytest.mark.parametrize(("notice", "labels"), [
    ("Released under the GNU General Public License, version 3", "gpl-3"),
    ("licensed under GNU General Public License, version 2", "gpl-2"),
    ("You may use it under version 3 of the GNU General Public Licence.", "gpl-3"),
    ("GNU General Public License (GPL) v3", "gpl-3"),
    ("This article is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("Shared as Creative Commons Attribution-ShareAlike 4.0", "cc-by-sa"),
    ("Covered by the Mozilla Public License 2.0", "mpl-2"),
    ("Written with the GNU General Public License in mind", ""),
])
def test_short_notices_are_found_however_they_are_worded(notice, labels):
    assert ls.describe(notice.encode())[5] == labels


def test_documents_without_text_have_no_license(corpus):
    result = ls.select_result(corpus((1, None), (None, "under the mit license"), (1, None)), "doc_id",
                              ls.licenses(ls.F.col("text")))
    assert sorted((str(row.doc_id), row.labels) for row in result.collect()) == [("1", ""), ("1", ""), ("None", "mit")]


def full_plan(plan):
    return {(cell, rank): shard for cell, first, end, shard, _ in plan for rank in range(first, end)}


def test_a_new_shard_moves_few_documents():
    counts = {cell: 20 for cell in range(rs.CELLS)}
    before, after = (full_plan(rs.plan_cells(counts, shards)) for shards in (16, 17))
    assert len(before) == len(after) == 20 * rs.CELLS
    assert sum(before[key] != after[key] for key in before) < 2 * len(before) / 17


def test_shards_are_level_and_slots_gapless(spark):
    rows = [(i % 700 if i % 3 else 5, i % 11) for i in range(1003)] + [(None, 1), (None, 1)]
    for count in (1005, 3, 0):
        frame = spark.createDataFrame(rows[:count], "doc_id long, text_crc32 long")
        slots = defaultdict(list)
        for row in rs.assign_shards(frame).collect():
            slots[row.shard].append(row.slot)
        assert sum(map(len, slots.values())) == count
        assert all(sorted(found) == [*range(len(found))] for found in slots.values())
        sizes = [len(slots[shard]) for shard in range(16)]
        assert max(sizes) - min(sizes) <= 1


def test_encoder_equals_the_tokenizer_file():
    from tokenizers import Tokenizer

    path = pk.tokenizer_path()
    plain, fast = Tokenizer.from_file(path), pk.encoder(path)
    for text in ("", "It's <|endoftext|> here", " \n\n x \u3000\t", "éß" * 9, "\x00\x7f", " " * 999 + "x", "ab" * 999, "👩‍👩‍👧 9½"):
        assert fast.encode_to_numpy(text, allowed_special="all").tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("run", [" ", "\n"])
def test_very_long_blank_runs_have_ids(run):
    text = "a" + run * 1_200_000 + "b"
    ids = pk.token_ids(text, pk.tokenizer_path())
    assert pk.encoder(pk.tokenizer_path()).decode(ids.tolist()) == text


def test_pieces_fill_their_places():
    for length in range(1, 5000):
        pieces = list(pk.cut(length))
        assert sum(size for size, _ in pieces) == length
        assert all(size * places <= pk.CAPACITY for size, places in pieces)


def test_sequences_hold_every_token_once(corpus):
    draw = random.Random(9)
    texts = [None, "", "word"] + [" ".join(draw.choice(["token", "é", "7", "\n"]) for _ in range(draw.randint(1, 5000)))
                                  for _ in range(60)]
    path, encode = pk.tokenizer_path(), pk.encoder(pk.tokenizer_path()).encode
    expected = {i: [*encode(text or ""), pk.END] for i, text in enumerate(texts)}
    found, padded = defaultdict(dict), 0
    for row in pk.pack_sequences(corpus(*enumerate(texts)), path).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length <= pk.CAPACITY
        padded += pk.CAPACITY - row.length
        at = 0
        for piece in row.pieces:
            assert piece.offset == at
            at += piece.length
            found[piece.doc_id][piece.start] = ids[piece.offset:at]
    assert {i: [token for start in sorted(parts) for token in parts[start]] for i, parts in found.items()} == expected
    assert padded < 0.1 * sum(map(len, expected.values()))
    assert pk.pack_sequences(corpus(), path).count() == 0


def test_check_sums_of_pieces(spark, small):
    rows = pk.packed_pieces(spark, small).collect()
    docs = {row.doc_id: row.text for row in spark.read.parquet(os.path.join(small, "documents.parquet")).collect()}
    encode = pk.encoder(pk.tokenizer_path()).encode
    for row in rows[:200]:
        ids = np.array([*encode(docs[row.doc_id], allowed_special="all"), pk.END], "<u4")
        assert row.doc_tokens == ids.size
        assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
    assert max(Counter((row.sequence_id, row.offset) for row in rows).values()) == 1
