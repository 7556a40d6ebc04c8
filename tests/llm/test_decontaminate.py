from __future__ import annotations

import random

from starweave.llm import decontaminate as dc

VOCABULARY = [f"term{i}" for i in range(400)] + ["the", "of", "and"] * 60


def edit_distance(item, text):
    """Fewest edits between the item and any passage of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def edited(words, edits, draw):
    words = list(words)
    for _ in range(edits):
        at, kind = draw.randrange(len(words)), draw.randrange(3)
        words[at:at + (kind > 0)] = [draw.choice(VOCABULARY)] * (kind < 2)
    return words


def test_distance_equals_the_full_table():
    draw = random.Random(2)
    for _ in range(200):
        item = [draw.choice("abcde").encode() for _ in range(draw.randint(1, 30))]
        text = [draw.choice("abcde").encode() for _ in range(draw.randint(0, 40))]
        assert dc.ItemIndex([(0, item)], 0.8).distance(0, text)[0] == edit_distance(item, text)


def test_edited_items_are_found_and_others_are_not(spark, corpus):
    draw = random.Random(4)
    items = [[draw.choice(VOCABULARY) for _ in range(draw.randint(15, 60))] for _ in range(150)]
    docs, expected = [], set()
    for number, item in enumerate(items):
        around = [[draw.choice(VOCABULARY) for _ in range(40)] for _ in range(2)]
        docs.append((number, " ".join(around[0] + edited(item, len(item) // 5, draw) + around[1]).upper()))
        expected.add((number, number))
        docs.append((1000 + number, " ".join(around[0] + edited(item, len(item), draw) + around[1])))
    table = spark.createDataFrame([(i, ", ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in dc.find_items(corpus(*docs), table).collect()}
    assert len(found & expected) > 0.95 * len(expected)
    texts = {doc_id: text.lower().split() for doc_id, text in docs}
    assert all(edit_distance(items[item], texts[doc]) <= len(items[item]) // 5 for doc, item in found)


def test_short_items_are_found_with_every_permitted_edit():
    draw = random.Random(6)
    items = [[draw.choice(VOCABULARY) for _ in range(size)] for size in range(1, 25) for _ in range(40)]
    index = dc.ItemIndex([(i, [word.encode() for word in item]) for i, item in enumerate(items)], 0.8)
    # some texts are the edited item alone, so that passages lie at the edges of neighbouring documents
    texts = [" ".join([*["before"] * (i % 3), *edited(item, len(item) // 5, draw), *["after"] * (i % 2)])
             for i, item in enumerate(items)]
    found = {(doc, item) for doc, item, *_ in dc.scan(dc.pa.array(range(len(texts))), dc.pa.array(texts), index)}
    assert {(i, i) for i in range(len(items))} <= found
    assert all(edit_distance(items[item], texts[doc].split()) <= len(items[item]) // 5 for doc, item in found)


def test_odd_documents_and_items(spark, corpus):
    item = " ".join(f"term{i}" for i in range(20))
    docs = corpus((1, item), (2, None), (3, ""), (None, "x " + item + " y"), (4, "two words"), (5, "clean text"))
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "..."), (4, "Two words!")],
                                  "item_id long, text string")
    kept = dc.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [2, 3, 5]
    assert sorted((str(row.doc_id), row.item_id) for row in dc.find_items(docs, items).collect()) == [
        ("1", 1), ("4", 4), ("None", 1)]
    assert dc.drop_contaminated(docs, items.limit(0)).count() == 6
    assert dc.find_items(docs, items.limit(0)).count() == 0
