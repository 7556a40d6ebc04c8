"""All names, addresses and numbers below are made up for the tests."""

from __future__ import annotations

import random
import re

from starweave.llm import personal_data as pd


def plain_spans(text):
    """The patterns as they are defined, without any shortcut."""
    def all_of(kind, pattern, valid):
        return [(kind, *match.span()) for match in re.finditer(pattern, text) if valid(match[0])]

    def digits(value):
        return re.sub(r"[^0-9]", "", value)

    return (all_of(0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True)
            + all_of(1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) < 256)
            + all_of(2, r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and pd.luhn(digits(v)))
            + all_of(3, r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15))


def test_pattern_spans_equal_the_plain_patterns():
    draw = random.Random(6)
    parts = ["a@b.co", "@", ".", "1.2.3.4", "255", "256", "+1 ", "4111 1111 1111 1111", "-", " ", "x", "9", "(", "é", "%"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        assert pd.pattern_spans(text) == plain_spans(text), text


def test_field_finds_spans_in_sentences_it_was_not_fitted_on():
    field, right, found, wanted = pd.fit_span_field(), 0, 0, 0
    for text, spans in pd.made_up_sentences(400, seed=1234):
        got = {*field.decode(text)}
        right, found, wanted = right + len(got & {*spans}), found + len(got), wanted + len(spans)
    assert right > 0.95 * found and right > 0.95 * wanted


def test_field_adds_to_the_patterns_and_keeps_theirs():
    text = "call (212) 555-0147 or write jane.roe (at) example (dot) org, not joe@example.com, on 2024-05-06"
    base, spans = pd.find_spans(text, pd.fit_span_field())
    assert [text[a:b] for _, a, b in base] == ["joe@example.com"]
    assert {*base} < {*spans}
    assert {text[a:b] for _, a, b in spans} == {"joe@example.com", "(212) 555-0147", "jane.roe (at) example (dot) org"}
    assert pd.mask(text, pd.fit_span_field()) == "call [PHONE] or write [EMAIL], not [EMAIL], on 2024-05-06"


def test_odd_documents(corpus):
    docs = corpus((1, None), (2, ""), (None, "é a.b@example.org"), (4, "nothing here"), (4, "nothing here"))
    masked = pd.mask_documents(docs)
    assert masked.columns == docs.columns and masked.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    assert sorted((str(row.doc_id), row.text, row.n_chars) for row in masked.collect()) == [
        ("1", None, None), ("2", "", 0), ("4", "nothing here", 12), ("4", "nothing here", 12), ("None", "é [EMAIL]", 9)]
    assert pd.mask_documents(corpus()).count() == 0


def test_long_runs_take_linear_time():
    for text in ("a" * 200_000, "1" * 200_000, "1.1." * 20_000, "a@" * 50_000, "+1" + " " * 100_000):
        pd.find_spans(text, pd.fit_span_field())


def test_long_addresses_are_masked_whole():
    field = pd.fit_span_field()
    for size in (10, 47, 61, 90, 400):
        for name in ("x" * size, "ab" * (size // 4) + "." + "q" * (size // 2)):
            text = f"please write {name} (at) example.com, thanks"
            assert pd.mask(text, field) == "please write [EMAIL], thanks"
