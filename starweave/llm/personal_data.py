"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Well-formed values are matched by pattern.  A semi-Markov conditional random
field adds those that patterns miss: national phone formats, e-mail addresses
written with "(at)", fifteen-digit cards.  It scores whole candidate spans
(digit groups, check sums, separators, cue words before them), and dynamic
programming over spans of bounded length picks boundaries and kinds together.
It never changes or overlaps what the patterns found.

A span must hold a digit, an "@" or an "(at)", so only the text near these is
decoded; elsewhere the field could find nothing.

Null and empty texts hold no spans.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.common import per_text, read_table, select_result

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 16
#: Characters decoded on each side of a digit, "@" or "(at)", at least; the words there are taken whole.
REACH = 48

# Possessive runs and look-behinds keep the patterns linear in long runs without changing what matches.
AFTER_AT = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_|\w")
AT = re.compile(r"@|[(\[]\s?at\s?[)\]]")
SPACE = re.compile(r"\s")
MARK = re.compile(rf"[0-9]+|{AT.pattern}")
LINKS = frozenset(".@_=/-")
CUES = (("mail", "email", "contact", "write"), ("ip", "host", "server", "address"),
        ("card", "visa", "credit", "amex"), ("phone", "tel", "call", "fax", "mobile", "cell"))

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all well-formed values, leftmost first and without overlap in each kind."""
    spans, last = [], 0
    for match in AFTER_AT.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            spans.append((0, start, match.end()))
            last = match.end()
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() > 15 and 16 <= len(digits := NOT_DIGIT.sub("", match[0])) <= 19 and luhn(digits):
            spans.append((2, *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
            spans.append((3, *match.span()))
    return spans


def span_features(text: str, start: int, end: int, before: tuple[str, ...]) -> list[float]:
    """What the field knows of a candidate span and the three words before it."""
    span = text[start:end]
    groups = re.findall(r"[0-9]+", span)
    digits, sizes = "".join(groups), [*map(len, groups)]
    marks = {*re.sub(r"[A-Za-z0-9]", "", span)}
    letters = bool(re.search(r"[^\W\d_]", span))
    at = bool(AT.search(span))
    n = len(digits)
    return [
        1.0, float(letters), float(at), float(at and bool(re.fullmatch(
            r"[\w.%+-]+(?:@|\s?[(\[]\s?at\s?[)\]]\s?)[\w-]+(?:(?:\.|\s?[(\[]\s?dot\s?[)\]]\s?)[A-Za-z][\w-]+)+", span))),
        float(n < 7), float(7 <= n < 10), float(n == 10), float(11 <= n < 13), float(13 <= n < 20), float(n > 19),
        float(n > 12 and luhn(digits)), float(sizes in ([4, 6, 5], [4, 4, 4, 4], [n])),
        float(len(sizes) == 4 and marks == {"."} and all(int(g) < 256 for g in groups if len(g) < 4)
              and max(sizes) < 4),
        float(sizes[-3:] == [3, 3, 4]), float(span[0] == "("), float(span[0] == "+"),
        float(marks <= {*" -().+"}), float(len(marks - {*" ()+"}) > 1), float(len(sizes) == 1),
        float(bool(marks & {*":/,=$%#\"'"})),
        *(float(any(word in before for word in cues)) for cues in CUES),
    ]


def _inside_word(text: str, at: int) -> bool:
    """Whether a boundary at this place would cut a word, a number, a host or a path."""
    before, after = text[at - 1:at], text[at:at + 1]
    if before.isalnum() and after.isalnum():
        return True
    return (before.isalnum() and after in LINKS and text[at + 1:at + 2].isalnum()
            or before in LINKS and after.isalnum() and text[max(0, at - 2):at - 1].isalnum()) and bool(before and after)


def candidates(text: str) -> tuple[int, list[tuple[int, int, int, int, list[float]]]]:
    """The number of tokens, and (first token, end token, start, end, features) of each possible span.

    A span without "@" or "(at)" holds no letters, and 4 to 19 digits in at most six groups.
    """
    tokens = [match.span() for match in TOKEN.finditer(text)]
    kinds = ["1" if text[a].isdigit() else "a" if text[a].isalpha() else text[a] for a, _ in tokens]
    ats = {match.end() for match in AT.finditer(text)}
    starts = [not _inside_word(text, start) for start, _ in tokens]
    stops = [not _inside_word(text, end) for _, end in tokens]
    found = []
    for i, (start, _) in enumerate(tokens):
        if not starts[i] or kinds[i] not in "1a+(":
            continue
        before = tuple(text[a:b].lower() for a, b in tokens[max(0, i - 4):i])
        digits = groups = 0
        letters = at = False
        for j in range(i, min(i + MAX_TOKENS, len(tokens))):
            end = tokens[j][1]
            if kinds[j] == "1":
                digits, groups = digits + end - tokens[j][0], groups + 1
            letters |= kinds[j] == "a"
            at |= end in ats
            if stops[j] and kinds[j] in "1a)]" and (at or not letters and 4 <= digits < 20 and groups < 7):
                found.append((i, j + 1, start, end, span_features(text, start, end, before)))
    return len(tokens), found


@dataclass(frozen=True)
class SpanField:
    """Weights of the field: features by kind.  Text outside of spans scores zero."""

    weights: np.ndarray

    def decode(self, text: str) -> list[Span]:
        """The best-scoring set of disjoint spans."""
        n, segments = candidates(text)
        if not segments:
            return []
        scores = np.array([features for *_, features in segments]) @ self.weights
        ending: list[list[tuple[float, int, Span]]] = [[] for _ in range(n + 1)]
        for (i, j, start, end, _), kind, score in zip(segments, scores.argmax(1).tolist(), scores.max(1).tolist(),
                                                      strict=True):
            if score > 0:
                ending[j].append((score, i, (kind, start, end)))
        best: list[tuple[float, int, Span | None]] = [(0.0, 0, None)]
        for j in range(1, n + 1):
            best.append(max([(best[j - 1][0], j - 1, None)] + [(best[i][0] + score, i, span)
                                                               for score, i, span in ending[j]], key=lambda b: b[0]))
        spans, at = [], n
        while at:
            _, at, span = best[at]
            if span:
                spans.append(span)
        return spans[::-1]


def made_up_sentences(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Invented sentences with labelled spans, and numbers that are not personal data."""
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 8)))

    def card(sizes: list[int]) -> str:
        number = digits(sum(sizes) - 1)
        number += next(d for d in "0123456789" if luhn(number + d))
        gap, parts = draw.choice((" ", "-", "")), []
        for size in sizes:
            parts.append(number[:size])
            number = number[size:]
        return gap.join(parts)

    values = {
        0: [lambda: f"{word()}.{word()}@{word()}.{draw.choice(('com', 'org', 'net'))}",
            lambda: f"{word()}{digits(2)}@{word()}.{word()}.com",
            lambda: f"{word()} (at) {word()} (dot) {draw.choice(('com', 'org'))}", lambda: f"{word()}[at]{word()}.com",
            lambda: f"{word()} [at] {word()} [dot] org", lambda: f"{word()}.{word()} (at) {word()}.net"],
        1: [lambda: ".".join(str(draw.randint(1, 255)) for _ in range(4))],
        2: [lambda: card([4, 4, 4, 4]), lambda: card([4, 6, 5])],
        3: [lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"{digits(3)}-{digits(3)}-{digits(4)}",
            lambda: f"{digits(3)}.{digits(3)}.{digits(4)}", lambda: f"+{draw.randint(1, 99)} {digits(3)} {digits(7)}",
            lambda: f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"{digits(3)} {digits(3)} {digits(4)}"],
        None: [lambda: f"20{digits(2)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}", lambda: digits(draw.randint(1, 12)),
               lambda: f"{digits(1)}.{digits(1)}", lambda: f"{digits(1)}.{digits(2)}.{digits(1)}",
               lambda: f"{digits(2)}:{digits(2)}", lambda: f"${digits(3)},{digits(3)}.{digits(2)}",
               lambda: f"{word()}={digits(3)}{word()}{digits(9)}", lambda: f"{digits(3)}.{digits(4)}.{digits(3)}.{digits(4)}",
               lambda: f"{draw.randrange(16**20):020x}", lambda: f"{word().upper()}{digits(3)}{word().upper()}{digits(1)}",
               lambda: f"{digits(1)},{digits(3)},{digits(3)}", lambda: f"@{word()}", lambda: f"{digits(4)} {digits(4)}",
               lambda: f"{digits(2)}/{digits(2)}/{digits(4)}", lambda: digits(draw.randint(20, 26)),
               lambda: f'token = "{draw.randrange(16**30):030x}"', lambda: " ".join(digits(3) for _ in range(6)),
               lambda: f"{digits(3)}-{digits(1)}-{digits(5)}-{digits(3)}-{digits(1)}"],
    }
    made = []
    for _ in range(count):
        text, spans = " ".join(word() for _ in range(draw.randint(0, 4))), []
        for _ in range(draw.randint(1, 2)):
            kind = draw.choice((None, None, None, 0, 1, 2, 3))
            if kind is not None and draw.random() < 0.4:
                text += " " + draw.choice(CUES[kind]) + draw.choice(("", ":"))
            value = draw.choice(values[kind])()
            text += " " * bool(text)
            if kind is not None:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + draw.choice(("", "", ".", ",")) + "".join(f" {word()}" for _ in range(draw.randint(0, 3)))
        made.append((text, spans))
    return made


@cache
def fit_span_field(sentences: int = 1500, seed: int = 7, steps: int = 250, rate: float = 0.3,
                   ridge: float = 2e-4) -> SpanField:
    """Maximise the likelihood of the labelled spans over all ways to divide each sentence."""
    rows, lengths = [], []
    for number, (text, spans) in enumerate(made_up_sentences(sentences, seed)):
        n, segments = candidates(text)
        lengths.append(n)
        kinds = {(start, end): kind for kind, start, end in spans}
        rows += [(number, i, j, kinds.get((start, end), -1), features) for i, j, start, end, features in segments]
    owner, first, end, kind = np.array([row[:4] for row in rows]).T
    x = np.array([features for *_, features in rows])
    gold = np.eye(len(KINDS) + 1)[kind][:, :-1]
    longest, weights = max(lengths), np.zeros((x.shape[1], len(KINDS)))
    ends, starts = ([np.flatnonzero(side == t) for t in range(longest + 1)] for side in (end, first))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = x @ weights
        whole = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.zeros((sentences, longest + 1)), np.zeros((sentences, longest + 1))
        for t in range(1, longest + 1):
            ahead[:, t] = ahead[:, t - 1]
            at = ends[t]
            np.logaddexp.at(ahead[:, t], owner[at], ahead[owner[at], first[at]] + whole[at])
        for t in range(longest - 1, -1, -1):
            behind[:, t] = behind[:, t + 1]
            at = starts[t]
            np.logaddexp.at(behind[:, t], owner[at], behind[owner[at], end[at]] + whole[at])
        likely = np.exp(scores + (ahead[owner, first] + behind[owner, end] - ahead[owner, -1])[:, None])
        slope = x.T @ (gold - likely) / sentences - ridge * weights
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights = weights + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SpanField(weights)


def added_spans(text: str, known: list[Span], field: SpanField) -> list[Span]:
    """Spans that the field finds outside of the known ones."""
    taken = sorted((start, end) for _, start, end in known)
    windows: list[list[int]] = []
    at = 0
    for match in MARK.finditer(text):
        while at < len(taken) and taken[at][1] <= match.start():
            at += 1
        if at < len(taken) and taken[at][0] < match.end():
            continue
        floor = max(taken[at - 1][1] if at else 0, windows[-1][1] if windows else 0)
        low, high = max(match.start() - REACH, floor), match.end() + REACH
        while low > floor and not text[low - 1].isspace():
            low -= 1
        space = SPACE.search(text, high)
        high = min(space.start() if space else len(text), taken[at][0] if at < len(taken) else len(text))
        if windows and low <= windows[-1][1]:
            windows[-1][1] = max(high, windows[-1][1])
        else:
            windows.append([low, high])
    found = []
    for low, high in windows:
        while low and text[low].isalnum() and text[low - 1].isalnum() and low < high - 1:
            low += 1
        found += [(kind, low + start, low + end) for kind, start, end in field.decode(text[low:high])]
    return found


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Spans found by pattern, and these with what the field adds, both by kind and start."""
    base = pattern_spans(text)
    return base, sorted(base + added_spans(text, base, field))


def mask(text: str, field: SpanField) -> str:
    """The text with each span of personal data replaced by its kind, as in ``[EMAIL]``."""
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in find_spans(text, field)[1]):
        if end > at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])


def _named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data(text: Column, field: SpanField) -> Column:
    """Counts by kind, a digest of the pattern spans and the list of all spans, as a struct."""
    def describe(raw: bytes) -> tuple:
        base, spans = find_spans(raw.decode(errors="replace"), field)
        counts = [sum(kind == k for k, _, _ in base) for kind in range(len(KINDS))]
        return (*counts, sha256(_named(base).encode()).hexdigest(), _named(spans))

    return per_text("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string",
                    describe)(text)


def document_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, digest and positions."""
    return select_result(read_table(spark, root, "documents"), "doc_id", personal_data(F.col("text"), fit_span_field()))


def mask_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text`` and ``n_chars`` brought up to date.  Null texts stay null."""
    field = fit_span_field()
    masked = per_text("text string", lambda raw: (mask(raw.decode(errors="replace"), field),))(F.col("text"))["text"]
    fixed = docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))
    return fixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else fixed
