"""A gated recurrent language model over word numbers, in numpy.

Words are numbered from the most frequent on.  The output is factored into
classes: the model predicts the next word's class from its state, then the word
within the class.  Frequent words are predicted from the state in both steps;
within the classes of rarer words, each word has a fixed share by its count.

Documents run side by side in lanes, each lane one document after another.  The
state is reset where a document starts and carried from window to window, so a
document's likelihood covers all of it, however long it is.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, fields

import numpy as np

HIDDEN = 16
#: Documents side by side.  A first pass has fewer, as it needs more, smaller steps.
LANES, FIRST_LANES = 256, 32
#: Bound of every weight that is learned, which keeps exponentials within 32-bit floats.
LARGEST = 4.0
#: Steps that errors are carried back over, and steps scored at a time.
TRAIN_STEPS = 16
SCORE_STEPS = 64


@dataclass(frozen=True)
class Classes:
    """How word numbers map to classes.  The last number and the last class stand for all words not numbered."""

    #: Class of each number, and log of its fixed share in the class (0 if predicted from the state).
    of_word: np.ndarray
    share: np.ndarray
    #: The words of class c below ``len(bounds) - 1`` are ``bounds[c]`` to ``bounds[c + 1]``.
    bounds: np.ndarray
    #: Log of each class's share of all tokens and of each frequent word's in its class; the model learns what to add.
    class_mass: np.ndarray
    word_mass: np.ndarray
    #: The row of the input table that stands for each number.
    input_row: np.ndarray

    @staticmethod
    def by_mass(counts: np.ndarray, rest: float, frequent: int, frequent_classes: int, rare_classes: int) -> Classes:
        """Cut words, most frequent first, into classes of like mass; ``rest`` counts the tokens of all other words."""
        weight = np.append(counts + 0.1, rest + 0.1)
        n, frequent = len(counts), min(frequent, len(counts))
        of_word = np.empty(n + 1, np.int16)
        first = 0
        for start, stop, wanted in ((0, frequent, frequent_classes), (frequent, n, rare_classes)):
            if stop > start:
                reached = np.cumsum(weight[start:stop])
                _, number = np.unique((reached - weight[start:stop] / 2) * wanted // reached[-1], return_inverse=True)
                of_word[start:stop] = first + number
                first += number[-1] + 1
        of_word[n] = first
        mass = np.bincount(of_word, weight)
        share = np.log(weight / mass[of_word])
        word_mass = share[:frequent].astype(np.float32)
        share[:frequent] = share[n] = 0.0
        inner = of_word[frequent - 1] + 1 if frequent else 0
        return Classes(of_word, share, np.searchsorted(of_word[:frequent], np.arange(inner + 1)),
                       np.log(mass / mass.sum()).astype(np.float32), word_mass,
                       np.where(np.arange(n + 1) < frequent, np.arange(n + 1), frequent + of_word))


@dataclass
class Weights:
    """The model's parameters, or anything of the same shape, such as gradients."""

    inputs: np.ndarray
    state: np.ndarray
    class_weight: np.ndarray
    class_bias: np.ndarray
    word_weight: np.ndarray
    word_bias: np.ndarray

    @staticmethod
    def start(classes: Classes) -> Weights:
        """Small random weights into the state, none out of it, so that the untrained model predicts by counts alone."""
        rng = np.random.default_rng(0)
        n_words, n_classes = len(classes.word_mass), len(classes.class_mass)

        def small(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        return Weights(small(n_words + n_classes, 3 * HIDDEN), small(HIDDEN, 3 * HIDDEN) * 2,
                       *(np.zeros(shape, np.float32) for shape in (
                           (HIDDEN, n_classes), n_classes, (n_words, HIDDEN), n_words)))

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def flat(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in self.arrays()]).astype(np.float64)

    def like(self, flat: np.ndarray) -> Weights:
        """The numbers of ``flat`` in the shape of these weights."""
        ends = np.cumsum([array.size for array in self.arrays()])
        parts = np.split(flat.astype(np.float32), ends[:-1])
        return Weights(*(part.reshape(array.shape) for part, array in zip(parts, self.arrays(), strict=True)))


class Lanes:
    """Documents laid side by side: lane k holds the tokens from ``start[k]`` on, longest lanes first."""

    def __init__(self, documents: list[np.ndarray], end: int, lanes_wanted: int = LANES):
        longest = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
        lanes: list[list[int]] = [[] for _ in range(min(lanes_wanted, len(documents)))]
        free = [(0, lane) for lane in range(len(lanes))]
        for i in longest:
            filled, lane = heapq.heappop(free)
            lanes[lane].append(i)
            heapq.heappush(free, (filled + len(documents[i]), lane))
        lanes.sort(key=lambda lane: -sum(len(documents[i]) for i in lane))
        #: The documents in the order of their tokens, and where each starts.
        self.order = [i for lane in lanes for i in lane]
        self.words = np.concatenate([documents[i] for i in self.order])
        self.document_start = np.cumsum([0] + [len(documents[i]) for i in self.order[:-1]])
        self.length = np.asarray([sum(len(documents[i]) for i in lane) for lane in lanes])
        self.start = np.cumsum(self.length) - self.length
        #: The token before each one; the end token also comes before a document's first word.
        self.before = np.concatenate([[end], self.words[:-1]])
        self.before[self.document_start] = end
        self.keep = np.ones(len(self.words), np.float32)
        self.keep[self.document_start] = 0.0

    def windows(self, steps: int):
        """Per window, the token positions of each step; a step leaves out the lanes that have ended."""
        for first in range(0, int(self.length[0]), steps):
            active = np.searchsorted(-self.length, -np.arange(first, min(first + steps, self.length[0])))
            yield [self.start[:n] + first + i for i, n in enumerate(active)]


def _group_rows(number: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers and the sum of the rows of each."""
    order = np.argsort(number, kind="stable")
    found, first = np.unique(number[order], return_index=True)
    return found, np.add.reduceat(rows[order], first, axis=0)


def _predict(hidden: np.ndarray, weight: np.ndarray, bias: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
    """The log-probability of each state's target, the unscaled probabilities of all, and their sums."""
    every = np.arange(len(target))
    likely = np.exp(hidden @ weight + bias)
    total = likely @ np.ones(likely.shape[1], np.float32)
    return np.log(likely[every, target] / total), likely, total


def _error(target: np.ndarray, likely: np.ndarray, total: np.ndarray) -> np.ndarray:
    likely /= total[:, None]
    likely[np.arange(len(target)), target] -= 1
    return likely


class Model:
    """Scores documents given as word numbers, each ending with the end token, and learns from them."""

    def __init__(self, classes: Classes, weights: Weights, end: int, seen: Weights | None = None, rate: float = 0.1):
        self.classes, self.weights, self.end, self.rate = classes, weights, end, rate
        #: Sums of squared gradients, which shrink the steps of often changed weights.
        self.seen = seen or Weights(*(np.full_like(array, 1e-6) for array in weights.arrays()))

    def _step(self, hidden: np.ndarray, row: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, ...]:
        before = hidden[:len(row)] * keep[:, None]
        given, recalled = self.weights.inputs[row], before @ self.weights.state
        gates = 1 / (1 + np.exp(-(given[:, :2 * HIDDEN] + recalled[:, :2 * HIDDEN])))
        new = np.tanh(given[:, 2 * HIDDEN:] + gates[:, :HIDDEN] * recalled[:, 2 * HIDDEN:])
        return new + gates[:, HIDDEN:] * (before - new), before, gates, new, recalled[:, 2 * HIDDEN:]

    def _outputs(self, hidden: np.ndarray, words: np.ndarray, learn: Weights | None) -> tuple[np.ndarray, np.ndarray | None]:
        """The log-probability of each word after its state; with ``learn``, also gradients."""
        w, of_word = self.weights, self.classes.of_word[words]
        found, *rest = _predict(hidden, w.class_weight, w.class_bias + self.classes.class_mass, of_word)
        found, back = found + self.classes.share[words], None
        if learn:
            error = _error(of_word, *rest)
            learn.class_weight, learn.class_bias = hidden.T @ error, error.sum(axis=0)
            back = error @ w.class_weight.T
        order = np.argsort(of_word, kind="stable")
        cuts = np.searchsorted(of_word[order], np.arange(len(self.classes.bounds)))
        for number, (first, last) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
            low, high = self.classes.bounds[number:number + 2].tolist()
            if first == last or high - low < 2:
                continue
            rows = order[first:last]
            inner, target = hidden[rows], words[rows] - low
            bias = w.word_bias[low:high] + self.classes.word_mass[low:high]
            chosen, *rest = _predict(inner, w.word_weight[low:high].T, bias, target)
            found[rows] += chosen
            if learn:
                error = _error(target, *rest)
                learn.word_weight[low:high], learn.word_bias[low:high] = error.T @ inner, error.sum(axis=0)
                back[rows] += error @ w.word_weight[low:high]
        return found, back

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """The natural log-probability of each whole document."""
        lanes = Lanes(documents, self.end)
        rows, found = self.classes.input_row[lanes.before], np.empty(len(lanes.words))
        hidden = np.zeros((len(lanes.start), HIDDEN), np.float32)
        for window in lanes.windows(SCORE_STEPS):
            states = []
            for at in window:
                hidden = self._step(hidden, rows[at], lanes.keep[at])[0]
                states.append(hidden)
            at = np.concatenate(window)
            found[at] = self._outputs(np.concatenate(states), lanes.words[at], None)[0]
        scores = np.empty(len(documents))
        scores[lanes.order] = np.add.reduceat(found, lanes.document_start)
        return scores

    def learn(self, documents: list[np.ndarray], lanes_wanted: int = LANES) -> None:
        """One pass over the documents, with a step against the gradient after every window."""
        lanes = Lanes(documents, self.end, lanes_wanted)
        rows = self.classes.input_row[lanes.before]
        hidden = np.zeros((len(lanes.start), HIDDEN), np.float32)
        for window in lanes.windows(TRAIN_STEPS):
            steps = []
            for at in window:
                steps.append(self._step(hidden, rows[at], lanes.keep[at]))
                hidden = steps[-1][0]
            self._learn_window(lanes, window, rows, steps)

    def _learn_window(self, lanes: Lanes, window: list[np.ndarray], rows: np.ndarray, steps: list[tuple]) -> None:
        at, w = np.concatenate(window), self.weights
        gradient = Weights(*(np.zeros_like(array) for array in w.arrays()))
        _, back = self._outputs(np.concatenate([step[0] for step in steps]), lanes.words[at], gradient)
        first, later = len(at), np.zeros((0, HIDDEN), np.float32)
        given, recalled = np.empty((len(at), 3 * HIDDEN), np.float32), np.empty((len(at), 3 * HIDDEN), np.float32)
        for positions, (_, before, gates, new, candidate) in zip(reversed(window), reversed(steps), strict=True):
            first -= len(positions)
            error = back[first:first + len(positions)]
            error[:len(later)] += later
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
            inner = error * (1 - update) * (1 - new * new)
            here = slice(first, first + len(positions))
            given[here, 2 * HIDDEN:], recalled[here, 2 * HIDDEN:] = inner, inner * reset
            given[here, :HIDDEN], given[here, HIDDEN:2 * HIDDEN] = inner * candidate, error * (before - new)
            given[here, :2 * HIDDEN] *= gates * (1 - gates)
            recalled[here, :2 * HIDDEN] = given[here, :2 * HIDDEN]
            later = (error * update + recalled[here] @ w.state.T) * lanes.keep[positions][:, None]
        gradient.state = np.concatenate([step[1] for step in steps]).T @ recalled
        changed, sums = _group_rows(rows[at], given)
        # where few lanes are left, a window counts by its tokens
        full = TRAIN_STEPS * len(lanes.start)
        for name in ("state", "class_weight", "class_bias", "word_weight", "word_bias"):
            self._move(getattr(w, name), getattr(self.seen, name), getattr(gradient, name) / full, ...)
        self._move(w.inputs, self.seen.inputs, sums / full, changed)

    def _move(self, weight: np.ndarray, seen: np.ndarray, gradient: np.ndarray, where: object) -> None:
        seen[where] += gradient * gradient
        weight[where] = np.clip(weight[where] - self.rate * gradient / np.sqrt(seen[where]), -LARGEST, LARGEST)
