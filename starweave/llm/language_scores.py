"""How likely a language model finds each text: a measure of fluency for filtering and mixing a corpus.

Words are counted over all documents to learn from, and a gated recurrent model
learns from all of them: first on a small share, to find its bearings, then on
every partition at once, whose models are averaged.  One document in ten is held
out by its id, so that scores can be compared with those of texts never seen.

A text is its lower-cased words and one end token.  Two scores are given as log10
probabilities of the whole text: one from the word counts alone, one from the
model.  The model knows the most frequent words; the rest share one class, in
which each counts by its frequency, looked up with a join.  A word never seen in
training counts as a tenth of one seen once.

A null text is an empty one: an end token alone.  A document without an id is held
out.  Rows with equal id and text are scored alike, once each.  An empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.common import read_table, summed, texts_of
from starweave.llm.recurrent_model import FIRST_LANES, LANES, Classes, Model, Weights
from starweave.session import checkpointed

#: Words that the model knows by name, at most, and how many of them it predicts from its state.
KNOWN_WORDS = 1 << 17
FREQUENT_WORDS = 1024
FREQUENT_CLASSES = RARE_CLASSES = 16
#: Tokens of the first pass, about, which one task learns from alone.
FIRST_TOKENS = 500_000
#: Tokens held in memory at a time, and distinct words counted before they are passed on.
BUFFER_TOKENS = 1 << 20
BUFFER_WORDS = 1 << 19

#: Stands for the end of a text; no word is empty.
END = b""
#: Levels of the histogram of word counts, per doubling.
LEVELS = 16

Batches = Iterator[pa.RecordBatch]


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def with_holdout(docs: DataFrame) -> DataFrame:
    """Ids and texts, and whether the document is held out."""
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return docs.select("doc_id", "text", (number % 10 == 0).alias("held_out"))


def count_words(batches: Batches) -> Batches:
    """Words and end tokens with their numbers, counted as far as memory allows."""
    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in texts_of(batch.column("text")):
            counts.update(words_of(text))
            counts[END] += 1
            if len(counts) > BUFFER_WORDS:
                yield counted()
                counts.clear()
    yield counted()


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the words known by name, and totals over all."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int

    @staticmethod
    def of(counts: DataFrame) -> Vocabulary:
        """Keep the words above the lowest count that leaves at most ``KNOWN_WORDS``; those seen once never count.

        Only a histogram of the counts and the chosen words reach the driver.
        """
        level = F.floor(F.log2("n") * LEVELS)
        histogram = counts.groupBy(level.alias("level")).agg(F.sum("n").alias("tokens"), F.count("*").alias("words"))
        levels = sorted(histogram.collect(), reverse=True)
        kept = 0
        lowest = math.inf
        for row in levels:
            kept += row["words"]
            if kept > KNOWN_WORDS or row["level"] < LEVELS:
                break
            lowest = row["level"]
        known = counts.where(level >= F.lit(float(lowest))).toArrow()
        found = sorted(zip(known["n"].to_pylist(), known["word"].to_pylist(), strict=True), key=lambda row: (-row[0], row[1]))
        return Vocabulary([word for _, word in found], np.asarray([n for n, _ in found], np.int64),
                          sum(row["tokens"] for row in levels), sum(row["words"] for row in levels))

    @property
    def rest(self) -> int:
        """Tokens of all other words."""
        return self.tokens - int(self.counts.sum())

    def classes(self) -> Classes:
        return Classes.by_mass(self.counts, self.rest, FREQUENT_WORDS, FREQUENT_CLASSES, RARE_CLASSES)

    def coder(self) -> Callable[[list[bytes]], np.ndarray]:
        """A function giving the numbers of a text's words and its end token."""
        numbers, unknown = {word: i for i, word in enumerate(self.words)}, len(self.words)

        def code(words: list[bytes]) -> np.ndarray:
            return np.fromiter((numbers.get(word, unknown) for word in (*words, END)), np.int32, len(words) + 1)

        return code


def learner(vocabulary: Vocabulary, start: np.ndarray | None) -> Callable[[Batches], Batches]:
    """Learn from a partition; gives the tokens seen, then weights and squared gradients times that number."""
    def learn(batches: Batches) -> Batches:
        classes, code = vocabulary.classes(), vocabulary.coder()
        model = load_model(vocabulary, classes, start)
        lanes = FIRST_LANES if start is None else LANES
        waiting, size, seen = [], 0, 0
        for batch in batches:
            for text in texts_of(batch.column("text")):
                waiting.append(code(words_of(text)))
                size += len(waiting[-1])
                if size >= BUFFER_TOKENS:
                    model.learn(waiting, lanes)
                    waiting, size, seen = [], 0, seen + size
        if waiting:
            model.learn(waiting, lanes)
            seen += size
        if seen:
            flat = np.concatenate([[1.0], model.weights.flat(), model.seen.flat()]) * seen
            yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary())], ["sums"])

    return learn


def load_model(vocabulary: Vocabulary, classes: Classes, flat: np.ndarray | None) -> Model:
    """The model with the given weights and squared gradients, or an untrained one."""
    weights = Weights.start(classes)
    end = vocabulary.words.index(END) if END in vocabulary.words else len(vocabulary.words)
    if flat is None:
        return Model(classes, weights, end)
    weights_now, seen = np.split(flat, 2)
    return Model(classes, weights.like(weights_now), end, weights.like(seen))


def fit(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray | None:
    """Weights learned from all documents: a first pass over a small share, then the mean over all partitions.

    None if there is nothing to learn from.
    """
    if not vocabulary.tokens:
        return None
    buckets = 1 << 20
    share = math.ceil(buckets * min(1.0, FIRST_TOKENS / vocabulary.tokens))
    few = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("first")), F.lit(buckets)) < share).repartition(1)
    weights = None
    for rows in (few, docs):
        learned = rows.select("text").mapInArrow(learner(vocabulary, weights), "sums binary")
        if (total := summed(learned)) is not None:
            weights = total[1:] / total[0]
    return weights


SCORED = ("doc_id bigint, text_hash binary, word binary, held_out boolean, copies bigint, n_tokens bigint, "
          "n_known bigint, base double, score double")


def scorer(vocabulary: Vocabulary, weights: np.ndarray | None) -> Callable[[Batches], Batches]:
    """Score texts by the known words; each other word of a text becomes a row of its own, to be looked up.

    A text's own row has a word that no text holds, different for each, so that these rows spread in the join.
    """
    log_all = math.log10(vocabulary.tokens + 0.1 * (vocabulary.distinct + 1))

    def flush(model: Model, base: np.ndarray, waiting: list[tuple]) -> Batches:
        scores = model.score([codes for *_, codes in waiting]) / math.log(10)
        unknown = len(base) - 1
        ids, held_out, hashes, others, codes = zip(*waiting, strict=True)
        known = np.asarray([np.count_nonzero(words != unknown) for words in codes])
        totals = [float(base[words].sum()) for words in codes] - log_all * known
        # each text's own row, then those of all their other words
        words = [b" " + text_hash for text_hash in hashes]
        numbers = known.tolist()
        for found in others:
            words.extend(found)
            numbers.extend(found.values())
        own, every = len(waiting), np.arange(len(waiting))
        text = pa.array(np.concatenate([every, np.repeat(every, [len(found) for found in others])]))

        def only_own(values: list | np.ndarray, kind: type) -> pa.Array:
            column = np.zeros(len(words), kind)
            column[:own] = values
            return pa.array(column)

        columns = [pa.array(ids, pa.int64()).take(text), pa.array(hashes, pa.binary()).take(text), pa.array(words, pa.binary()),
                   pa.array(held_out, pa.bool_()).take(text), only_own(1, np.int64), only_own([len(words) for words in codes], np.int64),
                   pa.array(numbers, pa.int64()), only_own(totals, np.float64), only_own(scores, np.float64)]
        yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in SCORED.split(", ")])

    def score(batches: Batches) -> Batches:
        code, unknown = vocabulary.coder(), len(vocabulary.words)
        model = load_model(vocabulary, vocabulary.classes(), weights)
        base = np.append(np.log10(vocabulary.counts + 0.1), 0.0)
        waiting, size = [], 0
        for batch in batches:
            ids, held_out = batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist()
            for doc_id, held, text in zip(ids, held_out, texts_of(batch.column("text")), strict=True):
                words = words_of(text)
                codes = code(words)
                others = Counter(words[i] if i < len(words) else END for i in np.flatnonzero(codes == unknown).tolist())
                waiting.append((doc_id, held, xxhash.xxh3_128_digest(text), others, codes))
                size += len(codes)
                if size >= BUFFER_TOKENS:
                    yield from flush(model, base, waiting)
                    waiting, size = [], 0
        if waiting:
            yield from flush(model, base, waiting)

    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each document."""
    docs = with_holdout(docs)
    training = docs.where(~F.col("held_out"))
    counts = checkpointed(training.select("text").mapInArrow(count_words, "word binary, n bigint")
                          .groupBy("word").agg(F.sum("n").alias("n")))
    vocabulary = Vocabulary.of(counts)
    weights = fit(training, vocabulary)
    scored = docs.mapInArrow(scorer(vocabulary, weights), SCORED)
    # what other words add: their number in the text times the log-probability of each
    all_tokens = vocabulary.tokens + 0.1 * (vocabulary.distinct + 1)
    others = vocabulary.rest + 0.1 * (vocabulary.distinct - len(vocabulary.words) + 1)
    looked_up = scored.join(counts.withColumnRenamed("n", "count"), "word", "left")
    other, known = F.col("copies") == 0, F.col("count").isNotNull()
    weight = F.log10(F.coalesce("count", F.lit(0)) + 0.1)
    per_text = looked_up.groupBy("doc_id", "text_hash", "held_out").agg(
        F.sum("copies").alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(~other | known, F.col("n_known")).otherwise(0)).alias("n_known"),
        F.sum(F.when(other, F.col("n_known") * (weight - math.log10(all_tokens))).otherwise(F.col("base"))).alias("base"),
        F.sum(F.when(other, F.col("n_known") * (weight - math.log10(others))).otherwise(F.col("score"))).alias("score"))
    each = per_text.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select("doc_id", "held_out", (F.col("n_tokens") / F.col("copies")).cast("bigint").alias("n_tokens"),
                       (F.col("n_known") / F.col("copies")).cast("bigint").alias("n_known"),
                       F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
                       (F.col("base") / F.col("copies")).alias("base_score"), (F.col("score") / F.col("copies")).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each of ``documents`` is by word counts and by the model learned from the others."""
    return score_documents(read_table(spark, root, "documents"))
