"""Stretches of a text that repeat over and over, such as looped output or stuck menus.

A run is a stretch of words that equals itself moved by its period, at least four
periods and six words long, and that no neighbouring word prolongs.  Collapsing a
text keeps the first period of each run.

Runs are found by string synchronising sets.  At each scale (8 words, 16, ...), the
hashes of equally long windows choose positions that depend only on the words around
them, so the same passage is marked alike wherever it stands.  Two successive marks
with equal surroundings propose their distance as a period; comparing the words
decides, and finds how far the run goes.  Windows that repeat with a quarter of
their length or less choose no positions, as all of theirs would tie; shorter periods
were found at the scales before, those below eight by moving the whole text.

A null or empty text has no words and no runs.  Every row gives one row, repeated ids
included, and an empty table an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starweave.llm.common import texts_of

MIN_WORDS, MIN_PERIODS = 6, 4
#: The first scale; periods below it are found by comparison with the moved text.
FIRST_SCALE = 8
#: Words handled at a time.  A longer text is handled alone.
BUFFER_WORDS = 1 << 19
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.uint64(2 ** 64 - 1)


class Run(NamedTuple):
    start: int
    length: int
    period: int


def number_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of word numbers, each text followed by a number of its own; where each text starts."""
    numbers = {word: i for i, word in enumerate({word for words in texts for word in words})}
    lengths = np.asarray([len(words) + 1 for words in texts])
    starts = np.cumsum(lengths) - lengths
    codes = np.empty(lengths.sum(), np.int64)
    for start, words in zip(starts.tolist(), texts, strict=True):
        codes[start:start + len(words)] = [numbers[word] for word in words]
    codes[starts + lengths - 1] = -1 - np.arange(len(texts))
    return codes, starts


def _moved_runs(codes: np.ndarray, period: int) -> list[Run]:
    """All stretches that equal themselves moved by ``period``."""
    same = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    first, length = edges[::2], edges[1::2] - edges[::2] + period
    long = length >= max(MIN_WORDS, MIN_PERIODS * period)
    return [Run(s, n, period) for s, n in zip(first[long].tolist(), length[long].tolist(), strict=True)]


def _equal_words(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal those one period later."""
    reach, block = 0, 64
    while True:
        if step > 0:
            first, last = at + reach, min(at + reach + block, len(codes) - period)
        else:
            first, last = max(at - reach - block + 1, 0), at - reach + 1
        if first >= last:
            return reach
        other = np.flatnonzero(codes[first:last] != codes[first + period:last + period])
        if len(other):
            return reach + int(other[0] if step > 0 else last - first - 1 - other[-1])
        reach += last - first
        block *= 2


def _window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each stretch of ``width`` words, a power of two."""
    hashes, size = (codes.astype(np.uint64) + np.uint64(1)) * _MIX, 1
    while size < width:
        left, right = hashes[:-size], hashes[size:]
        hashes = (left ^ (left >> np.uint64(29))) * _MIX + (right ^ (right >> np.uint64(32)))
        size *= 2
    return hashes


def _marks(hashes: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose own window, or the one ``scale`` later, has the least hash of all windows from one to the other."""
    order = np.where(periodic[:len(hashes)], _NEVER, (hashes ^ (hashes >> np.uint64(31))) * _MIX)
    least, size = order, 1
    while size < scale:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero(((least == order[:len(least)]) | (least == order[scale:])) & (least != _NEVER))


def _proposals(codes: np.ndarray, runs: list[Run], scale: int) -> list[tuple[int, int]]:
    """Periods from ``scale`` to below its double, each with a position where it may hold, by period and position."""
    periodic = np.zeros(len(codes) + 1, np.int32)
    for start, length, period in runs:
        if length >= scale and MIN_PERIODS * period <= scale:
            periodic[start] += 1
            periodic[start + length - scale + 1] -= 1
    hashes = _window_hashes(codes, scale)
    marks = _marks(hashes, periodic.cumsum() > 0, scale)
    around = _window_hashes(codes, 2 * scale)
    marks = marks[marks < len(around)]
    marks = marks[np.argsort(around[marks], kind="stable")]
    apart = marks[1:] - marks[:-1]
    fits = (around[marks[1:]] == around[marks[:-1]]) & (apart >= scale) & (apart < 2 * scale)
    return sorted(zip(apart[fits].tolist(), marks[:-1][fits].tolist(), strict=True))


def find_runs(codes: np.ndarray, starts: np.ndarray) -> list[Run]:
    """The runs of all texts in ``codes``, by start and period; positions count from the array's start."""
    lengths = np.diff(starts, append=len(codes))
    longest = int(lengths.max(initial=0)) - 1
    runs = [run for period in range(1, min(FIRST_SCALE, longest // MIN_PERIODS + 1)) for run in _moved_runs(codes, period)]
    scale = FIRST_SCALE
    while MIN_PERIODS * scale <= longest:
        # texts too short for this scale have no part in it
        long = lengths > MIN_PERIODS * scale
        where = np.flatnonzero(np.repeat(long, lengths))
        part = codes[where]
        place = np.searchsorted(where, [run.start for run in runs])
        inside = [Run(int(at), run.length, run.period) for at, run in zip(place, runs, strict=True)
                  if at < len(where) and where[at] == run.start]
        reached = (0, 0)
        for period, at in _proposals(part, inside, scale):
            if (period, at) < reached:
                continue
            before, after = _equal_words(part, at - 1, period, -1), _equal_words(part, at, period, 1)
            reached = (period, at + after)
            if before + after + period >= MIN_PERIODS * period:
                runs.append(Run(int(where[at - before]), before + after + period, period))
        scale *= 2
    # a multiple of a run's period holds over the same words: the smallest is the period
    shortest: dict[tuple[int, int], int] = {}
    for start, length, period in runs:
        shortest[start, length] = min(period, shortest.get((start, length), period))
    return sorted((Run(start, length, period) for (start, length), period in shortest.items()),
                  key=lambda run: (run.start, run.period))


def text_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, by start and then period."""
    codes, starts = number_words(texts)
    found: list[list[Run]] = [[] for _ in texts]
    for run in find_runs(codes, starts) if texts else ():
        text = int(np.searchsorted(starts, run.start, side="right")) - 1
        found[text].append(run._replace(start=run.start - int(starts[text])))
    return found


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    kept = bytearray(b"\x01") * len(words)
    for start, length, period in runs:
        kept[start + period:start + length] = bytes(length - period)
    return [word for word, keep in zip(words, kept, strict=True) if keep] if runs else words


REPORT = ("doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
          "runs_sha256 string, collapsed_sha256 string")


def _report(words: list[bytes], runs: list[Run]) -> tuple:
    most = max(runs, key=lambda run: (Fraction(run.length, run.period), -run.start, -run.period), default=None)
    listed = "".join(f"{run.start},{run.length},{run.period}\n" for run in runs)
    return (len(runs), *(most or (None,) * 3), most and 1000 * most.length // most.period,
            sha256(listed.encode()).hexdigest(), sha256(b" ".join(collapse(words, runs))).hexdigest())


def report_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, the one with the most periods, and digests of all runs and of the collapsed text.

    See ``REPORT`` for the columns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reported() -> pa.RecordBatch:
            rows = [(doc_id, *_report(words, runs))
                    for doc_id, words, runs in zip(ids, texts, text_runs(texts), strict=True)]
            types = [pa.int64()] * 6 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays(
                [pa.array(column, t) for column, t in zip(zip(*rows, strict=True), types, strict=True)],
                [part.split()[0] for part in REPORT.split(", ")])

        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text")), strict=True):
                ids.append(doc_id)
                texts.append(text.split())
                size += len(texts[-1])
                if size >= BUFFER_WORDS:
                    yield reported()
                    ids, texts, size = [], [], 0
        if ids:
            yield reported()

    return docs.select("doc_id", "text").mapInArrow(run, REPORT)
