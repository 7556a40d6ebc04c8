from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from starweave.llm import line_quality as lq
from starweave.llm.common import read_table, select_result


def plain_counts(text):
    """The rules' counts, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_counts_equal_a_plain_version():
    draw = random.Random(3)
    texts = ["", " \n\t", "é ü #|\x1c x", "a b c d e " * 4] + [
        "".join(draw.choice(["ab ", "é ", "x", "\n", "# ", " ", "c d "]) for _ in range(draw.randint(1, 80)))
        for _ in range(300)]
    for text in texts:
        assert lq.judge(text.encode(), lq.LineField.neutral())[:6] == plain_counts(text), text


def test_decoding_finds_the_best_of_all_label_sequences():
    draw = np.random.default_rng(1)
    for _ in range(40):
        field = lq.LineField(draw.normal(size=(lq.N_FEATURES, 2)), draw.normal(size=(2, 2)))
        lines = draw.random((draw.integers(1, 7), lq.N_FEATURES)).tolist()
        scores = np.array(lines) @ field.emission

        def total(states, scores=scores, field=field):
            return sum(scores[i, s] for i, s in enumerate(states)) + sum(
                field.transition[a, b] for a, b in zip(states, states[1:], strict=False))

        best = max(product((0, 1), repeat=len(lines)), key=total)
        assert field.decode(lines) == list(best)


def test_verdicts_agree_with_labels_that_were_held_out(spark, medium):
    docs, labels = read_table(spark, medium, "documents"), read_table(spark, medium, "labels")
    half = F.col("doc_id") % 2
    field = lq.fit_on_labels(docs, labels.filter(half == 0))
    found = select_result(docs, "doc_id", lq.quality(F.col("text"), field)).filter("n_words >= 10")
    rows = found.join(labels.filter(half == 1), "doc_id").select("kept", "base_failed", "quality").collect()
    assert len(rows) > 100
    assert sum(row.kept == bool(row.quality) for row in rows) > 0.95 * len(rows)
    assert all(row.kept for row in rows if row.quality and not row.base_failed)


def test_odd_documents(spark, corpus):
    good = " ".join(f"word{i}" for i in range(30)) + "."
    docs = corpus((1, None), (2, ""), (3, good), (3, good), (None, good), (4, "the same four words " * 50))
    labels = spark.createDataFrame([(3, 1), (None, 0)], "doc_id long, quality int")
    kept = lq.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["3", "3", "None"]
    assert lq.keep_good_documents(corpus(), labels.limit(0)).count() == 0


def test_all_documents_get_a_verdict(spark, odd):
    assert os.path.exists(odd)
    assert lq.quality_verdicts(spark, odd).count() == read_table(spark, odd, "documents").count()
