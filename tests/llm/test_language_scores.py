"""Language scores: exact counts, a proper distribution, right gradients, and held-out texts found likelier."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np

from starweave.llm.language_scores import score_documents
from starweave.llm.recurrent_model import Classes, Lanes, Model, Weights


def small_model():
    classes = Classes.by_mass(np.array([50, 40, 9, 8, 7, 3, 2, 2]), 11, 4, 2, 2)
    rng = np.random.default_rng(2)
    weights = Weights(*(rng.normal(0, 0.5, array.shape) for array in Weights.start(classes).arrays()))
    return Model(classes, weights, end=0)


def test_continuations_add_up_to_one():
    model = small_model()
    for history in ([], [3], [8, 2, 5], [1] * 100):
        before = model.score([np.array(history)])[0] if history else 0.0
        after = model.score([np.array([*history, word]) for word in range(9)])
        assert math.isclose(np.exp(after - before).sum(), 1.0, rel_tol=1e-5)


def test_scores_do_not_depend_on_the_company():
    model, rng = small_model(), np.random.default_rng(4)
    documents = [np.append(rng.integers(0, 9, size), 0) for size in (700, 0, 5, 64, 65, 3, 900)]
    assert np.allclose(model.score(documents), [model.score([document])[0] for document in documents], rtol=1e-5)


def test_gradients_equal_differences():
    rng = np.random.default_rng(7)
    documents = [np.append(rng.integers(0, 9, size), 0) for size in (3, 9, 2)]
    moves = {}
    model = small_model()
    model._move = lambda weight, seen, gradient, where: moves.update({id(weight): (weight, gradient, where)})
    model.learn(documents, 2)
    full = 16 * 2
    assert max(Lanes(documents, 0, 2).length) <= 16
    for weight, gradient, where in moves.values():
        whole = np.zeros_like(weight)
        whole[where] = gradient * full
        for at in [tuple(rng.integers(0, n) for n in weight.shape) for _ in range(8)]:
            old, step = weight[at], 1e-4
            weight[at] = old + step
            up = model.score(documents).sum()
            weight[at] = old - step
            down = model.score(documents).sum()
            weight[at] = old
            assert math.isclose(-(up - down) / (2 * step), whole[at], rel_tol=1e-2, abs_tol=1e-3)


def sentences(n):
    """Made-up texts in which each word mostly decides the next."""
    rng, rows = random.Random(3), []
    for i in range(n):
        word, words = rng.randrange(40), []
        for _ in range(rng.randint(5, 60)):
            words.append(f"w{word}" if rng.random() < 0.97 else f"Rare{rng.randrange(4000)}")
            word = (word * 7 + rng.choice([1, 1, 1, 2])) % 40
        rows.append((i, " ".join(words)))
    return rows


def test_scores_of_made_up_texts(spark):
    rows = sentences(1200) + [(5000, None), (5001, ""), (5001, ""), (None, "w1 w2"), (5003, "neverseen W1\tw1")]
    docs = spark.createDataFrame([(*row, 1.0) for row in rows], "doc_id bigint, text string, score double")
    got = score_documents(docs).collect()
    assert len(got) == len(rows)

    def tokens(text):
        return [*(text or "").lower().split(), ""]

    def held_out(doc_id):
        return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 10 == 0

    counts = Counter(token for doc_id, text in rows if not held_out(doc_id) for token in tokens(text))
    total = sum(counts.values())
    want = sorted((str(doc_id), held_out(doc_id), len(tokens(text)), sum(token in counts for token in tokens(text)), total,
                   sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))) for token in tokens(text)))
                  for doc_id, text in rows)
    for row, expected in zip(sorted((str(row[0]), *row[1:6]) for row in got), want, strict=True):
        assert row[:5] == expected[:5] and math.isclose(row[5], expected[5], rel_tol=1e-9)
    unseen = [row for row in got if row["held_out"] and row["n_tokens"] > 3]
    assert sum(row["score"] for row in unseen) > 0.9 * sum(row["base_score"] for row in unseen)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "some words")], "doc_id bigint, text string")
    row = score_documents(docs).first()
    assert row["held_out"] and row["n_known"] == 0 and row["train_tokens"] == 0 and row["score"] <= 0
    assert score_documents(docs.limit(0)).count() == 0
