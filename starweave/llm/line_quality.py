"""Line-level quality rules: which lines of a text are content, and is the text worth keeping.

A linear-chain conditional random field labels every line as content or
boilerplate.  Viterbi decoding picks the best label sequence for the whole
text, and the share of words in content lines decides whether it is kept.
Texts under ten words, or with over a fifth of their words in repeated
five-word windows, are rejected before that.

The field is fitted on a bounded number of labelled documents: each line of a
document marked good counts as content, each line of one marked bad as
boilerplate.  Without labels of both kinds every line counts as content.

Null and empty texts have no words and are rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.common import per_text, read_table, select_result

#: Labelled documents that the field is fitted on, at most, and the longest text among them.
FIT_DOCUMENTS = 2000
FIT_CHARS = 20_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
WINDOW = 5

SYMBOLS = re.compile(rb"[#*$%&|<>]")
SPACES = re.compile(rb"[\x20\x09-\x0D]")
NOT_UPPER = bytes(c for c in range(256) if not 65 <= c <= 90)
NOT_LETTER = bytes(c for c in range(128) if not (65 <= c <= 90 or 97 <= c <= 122))
NOT_DIGIT = bytes(c for c in range(256) if not 48 <= c <= 57)
CONTINUATION = bytes(range(0x80, 0xC0))
N_FEATURES = 11


def line_features(line: bytes, words: list[bytes], seen: bool) -> list[float]:
    """What the field knows of a line: shares between 0 and 1, constant first."""
    n = len(words)
    letters, symbols = len(line.translate(None, NOT_LETTER)), len(SYMBOLS.findall(line))
    return [
        1.0,
        min(1.0, symbols / n),
        float(symbols > 0.1 * n),
        float(len(set(words)) < 0.5 * n),
        min(1.0, line.count(b"!") / n),
        len(line.translate(None, NOT_UPPER)) / max(1, letters),
        1.0 - len(set(words)) / n,
        float(seen),
        len(line.translate(None, NOT_DIGIT)) / len(line),
        float(n < 4),
        min(1.0, len(line) / n / 20),
    ]


def lines_of(text: bytes) -> tuple[list[list[float]], list[int], int]:
    """Features and word counts of the lines with words; lines equal to an earlier one."""
    features, counts, repeated, seen = [], [], 0, set()
    for line in text.split(b"\n"):
        if words := line.split():
            features.append(line_features(line, words, line in seen))
            counts.append(len(words))
            repeated += line in seen
            seen.add(line)
    return features, counts, repeated


@dataclass(frozen=True)
class LineField:
    """Weights of the field; state 0 is content, state 1 boilerplate."""

    emission: np.ndarray
    transition: np.ndarray

    @staticmethod
    def neutral() -> LineField:
        emission = np.zeros((N_FEATURES, 2))
        emission[0, 0] = 1.0
        return LineField(emission, np.zeros((2, 2)))

    def decode(self, features: list[list[float]]) -> list[int]:
        """The most likely state of each line (Viterbi)."""
        scores = (np.asarray(features) @ self.emission).tolist()
        (stay0, to1), (to0, stay1) = self.transition.tolist()
        best0, best1, back = *scores[0], []
        for a, b in scores[1:]:
            from0 = (best0 + stay0 < best1 + to0, best0 + to1 < best1 + stay1)
            back.append(from0)
            best0, best1 = max(best0 + stay0, best1 + to0) + a, max(best0 + to1, best1 + stay1) + b
        state = int(best1 > best0)
        states = [state]
        for step in reversed(back):
            state = int(step[state])
            states.append(state)
        return states[::-1]


def fit_field(texts: list[list[list[float]]], labels: list[int], steps: int = 150, rate: float = 0.2,
              ridge: float = 1e-3) -> LineField:
    """Maximise the conditional likelihood of the labels, all texts in step (forward-backward)."""
    if len({*labels}) < 2:
        return LineField.neutral()
    n, longest = len(texts), max(map(len, texts))
    x, inside = np.zeros((n, longest, N_FEATURES)), np.zeros((n, longest))
    for i, features in enumerate(texts):
        x[i, :len(features)], inside[i, :len(features)] = features, 1
    gold = np.eye(2)[np.asarray(labels)][:, None, :] * inside[..., None]
    pairs = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
    weights = [np.zeros((N_FEATURES, 2)), np.zeros((2, 2))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    total = inside.sum()
    for step in range(1, steps + 1):
        emission, transition = weights
        score = x @ emission
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            moved = np.logaddexp.reduce(ahead[:, t - 1, :, None] + transition, axis=1) + score[:, t]
            ahead[:, t] = np.where(inside[:, t, None] > 0, moved, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(transition + (score[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
            behind[:, t] = np.where(inside[:, t + 1, None] > 0, moved, 0)
        norm = np.logaddexp.reduce(ahead[:, -1], axis=1)
        state = np.exp(ahead + behind - norm[:, None, None]) * inside[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + transition + (score + behind)[:, 1:, None]
                       - norm[:, None, None, None]) * inside[:, 1:, None, None]
        slopes = [np.einsum("ntf,nts->fs", x, gold - state), pairs - joint.sum(axis=(0, 1))]
        for k, slope in enumerate(slopes):
            slope = slope / total - ridge * weights[k]
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            weights[k] = weights[k] + rate * (first / (1 - 0.9**step)) / (
                np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineField(*weights)


def fit_on_labels(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS,
                  chars: int = FIT_CHARS) -> LineField:
    """Fit the field on up to ``documents`` labelled texts of at most ``chars`` characters.

    The documents are those whose hashed id is smallest, so the choice doesn't
    depend on how the tables are stored.
    """
    chosen = (labels.select("doc_id", "quality").filter("doc_id is not null and quality in (0, 1)")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .filter(F.length("text") <= chars).select(F.col("text").cast("binary"), "quality", "doc_id"))
    measure = per_text("features array<array<double>>", lambda text: (lines_of(text)[0],))
    measured = rows.select(measure(F.col("text")).alias("lines"), "quality", "doc_id").limit(2 * documents)
    found = sorted((row.doc_id, 1 - row.quality, row.lines.features) for row in measured.collect()
                   if row.lines.features)
    return fit_field([features for _, _, features in found], [label for _, label, _ in found])


def repeated_words(words: list[bytes]) -> int:
    """Words covered by five-word windows that occur twice or more, the first time included."""
    first: dict[tuple[bytes, ...], int] = {}
    starts = set()
    for i, window in enumerate(zip(*(words[k:] for k in range(WINDOW)), strict=False)):
        if (at := first.setdefault(window, i)) != i:
            starts.add(at)
            starts.add(i)
    covered, end = 0, 0
    for start in sorted(starts):
        covered += start + WINDOW - max(start, end)
        end = start + WINDOW
    return covered


def judge(text: bytes, field: LineField) -> tuple:
    """Counts of a text, whether the rules reject it, whether it is kept, its content share."""
    words = text.split()
    features, counts, dup_lines = lines_of(text)
    n, repeats = len(words), repeated_words(words)
    chars = len(text.translate(None, CONTINUATION)) - len(SPACES.findall(text))
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
    content = sum(c for c, state in zip(counts, field.decode(features), strict=True) if not state) if n else 0
    share = content / n if n else 0.0
    return (n, chars, len(SYMBOLS.findall(text)), dup_lines, repeats, failed,
            not failed and share >= MIN_CONTENT_SHARE, share)


def quality(text: Column, field: LineField) -> Column:
    """The verdict on a text column as a struct; ``kept`` says whether the text stays."""
    return per_text("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
                    "base_failed boolean, kept boolean, content_share double",
                    lambda text: judge(text, field))(text)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word and line counts and the verdict for every document."""
    docs = read_table(spark, root, "documents")
    field = fit_on_labels(docs, read_table(spark, root, "labels"))
    return select_result(docs, "doc_id", quality(F.col("text"), field))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text the quality rules keep, all columns as they are."""
    return docs.filter(quality(F.col("text"), fit_on_labels(docs, labels))["kept"])
