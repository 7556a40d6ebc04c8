"""Judge urls by allow and block rules without joining them to a rule table.

A rule is a host and a path, as in ``example.com/en/``.  It fits its host and
all subdomains of it, if the url's path starts with the rule's.  The longest
rule that fits wins (of equally long ones, that with the longer host).  Urls
that no rule fits are allowed.

The rules are held in a cascade of Bloom filters.  The first filter holds the
rules; the next holds those keys of the corpus that the first takes for rules
by mistake; the next the rules that the second takes for mistakes, and so on
until no error is left.  As every key that the corpus can ask for was tried,
the answers are exact, and the cascade takes a few bits for each rule.

A null url, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from starweave.llm.common import read_table
from starweave.session import checkpointed

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class BloomFilter:
    """A set of keys that may also claim to hold a few others."""

    def __init__(self, keys: Iterable[str], error: float, salt: int):
        keys = [*keys]
        self.salt = salt
        self.size = max(64, math.ceil(-len(keys) * math.log(error) / math.log(2) ** 2))
        self.hashes = max(1, round(-math.log2(error)))
        self.bits = np.zeros(self.size, bool)
        for key in keys:
            self.bits[self._places(key)] = True

    def _places(self, key: str) -> list[int]:
        high, low = divmod(xxh3_128_intdigest(key.encode(), self.salt), 1 << 64)
        return [(high + i * (low | 1)) % self.size for i in range(self.hashes)]

    def __contains__(self, key: str) -> bool:
        return all(self.bits[place] for place in self._places(key))


@dataclass
class FilterCascade:
    """Filters that hold the listed keys and the errors of the filter before, in turn."""

    levels: list[BloomFilter] = field(default_factory=list)

    def __contains__(self, key: str) -> bool:
        for depth, level in enumerate(self.levels):
            if key not in level:
                return depth % 2 == 1
        return len(self.levels) % 2 == 1

    def refine(self, listed: set[str], mistaken: set[str]) -> FilterCascade:
        """Add filters until neither the listed nor the mistaken keys get a wrong answer."""
        inside, outside = listed, mistaken
        while outside:
            self.levels.append(BloomFilter(outside, 0.5, len(self.levels)))
            inside, outside = outside, {key for key in inside if key in self.levels[-1]}
        return self


def build_cascade(listed: set[str], universe: DataFrame) -> FilterCascade:
    """A cascade that is exact for all keys in ``universe`` (one string column).

    The first filter's error rate falls with the size of the universe, so about
    as many mistaken keys come back as there are listed ones.
    """
    if not listed:
        return FilterCascade()
    others = max(1, universe.count())
    first = BloomFilter(listed, min(0.5, len(listed) * math.sqrt(0.5) / others), 0)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"key": pa.array([key for key in batch[0].to_pylist() if key in first
                                                              and key not in listed], pa.string())})

    mistaken = {row["key"] for row in universe.mapInArrow(passing, "key string").collect()}
    return FilterCascade([first]).refine(listed, mistaken)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, of a url column."""
    def part(group: int) -> Column:
        return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)

    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_keys(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """All strings that could be a rule for this url, longest first."""
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(F.array_compact(prefixes), lambda p: F.concat(h, p))))
    ranked = F.transform(keys, lambda k: F.struct(-F.length(k), F.instr(k, "/") * -1, k.alias("key")))
    return F.when(host != "", F.transform(F.array_sort(ranked), lambda r: r["key"])).otherwise(F.array())


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id") -> DataFrame:
    """``key``, host, path, the winning rule and the verdict for the ``url`` of every row."""
    host, path = url_parts(F.col("url"))
    parts = pages.select(key, host.alias("host"), path.alias("path"))
    keyed = parts.withColumn("keys", rule_keys(F.col("host"), F.col("path"), rules))
    universe = checkpointed(keyed.select(F.explode("keys").alias("key")).distinct())
    listed = build_cascade({*rules}, universe)
    first = BloomFilter(blocked := {rule for rule, verdict in rules.items() if verdict == "block"}, 0.5, 0)
    blocks = FilterCascade([first]).refine(blocked, {r for r in rules if r in first and r not in blocked})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [next((key for key in row if key in listed), None) for row in batch["keys"].to_pylist()]
            verdicts = ["block" if rule is not None and rule in blocks else "allow" for rule in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.string()), pa.array(verdicts, pa.string())],
                [*batch.schema.names[:3], "rule", "verdict"])

    return keyed.mapInArrow(judge, f"{key} {pages.schema[key].dataType.simpleString()}, host string, path string,"
                                   "rule string, verdict string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule and verdict for the url of every page."""
    return judge_urls(read_table(spark, root, "pages"), RULES)
