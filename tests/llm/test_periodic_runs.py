"""Periodic runs against a search that compares every word with every later one."""

from __future__ import annotations

import random
from hashlib import sha256

from starweave.llm.periodic_runs import MIN_PERIODS, MIN_WORDS, Run, collapse, report_runs, text_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // MIN_PERIODS + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop > start and stop - start + period >= max(MIN_WORDS, MIN_PERIODS * period):
                found.setdefault((start, stop - start + period), period)
            start = stop + 1
    return sorted((Run(*place, period) for place, period in found.items()), key=lambda run: (run.start, run.period))


def looping_text(rng):
    """Random words, some stretches of which go on repeating, partly within a longer repetition."""
    words, variety = [], rng.choice([1, 2, 3, 50])
    for _ in range(rng.randint(0, 5)):
        words += [b"%d" % rng.randrange(variety) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.7:
            unit = words[-rng.randint(1, min(len(words), rng.choice([3, 12, 40, 130]))):]
            if rng.random() < 0.4:
                unit = unit[:max(1, len(unit) // 5)] * 4 + unit[:1]
            words += (unit * 7)[:rng.randint(0, 6 * len(unit))]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(150):
        texts = [looping_text(rng) for _ in range(rng.randint(1, 9))]
        assert text_runs(texts) == [plain_runs(words) for words in texts]


def test_a_very_long_text_that_repeats_late():
    words = [b"%d" % i for i in range(30_000)]
    looped = words + (words[-5000:] * 4)[:17_000]
    assert text_runs([looped, words]) == [[Run(25_000, 22_000, 5000)], []]


def test_collapsing_keeps_the_first_period():
    words = b"so a b a b a b a b end".split()
    assert collapse(words, text_runs([words])[0]) == b"so a b end".split()


def test_report_of_odd_rows(spark):
    rows = [(1, "x a b a b a b a b"), (1, "x a b a b a b a b"), (2, None), (3, ""), (None, "one\ttwo\x0bone"), (4, "é é é é é é ü" * 2)]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id bigint, text string, n_runs int")
    got = {(row["doc_id"], row["collapsed_sha256"]): tuple(row)[1:6] for row in report_runs(docs).collect()}

    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert got == {
        (1, digest("x a b")): (1, 1, 8, 2, 4000), (2, digest("")): (0, None, None, None, None),
        (3, digest("")): (0, None, None, None, None), (None, digest("one two one")): (0, None, None, None, None),
        (4, digest("é üé é é é é é ü")): (1, 0, 6, 1, 6000)}
    assert report_runs(docs).count() == 6
    assert report_runs(docs.limit(0)).count() == 0
    listed = report_runs(docs.where("doc_id = 1")).first()["runs_sha256"]
    assert listed == digest("1,8,2\n")
