"""Find licence notices in texts, also when they are altered or incomplete.

The words of all licence templates form one generalised suffix automaton.  A
text is streamed through it once, which gives at every word the longest passage
of any template that ends there.  Long matches of one template are chained in
order, over small gaps, into a span; the share of the template that the span
covers is its score, and a span that covers most of the template yields its label.

Certain short phrases always yield their label.  So does the full name of a
licence with its version, however the notice around it is worded.

Words are lower-case runs of ASCII letters, digits and all other non-ASCII
characters.  Null and empty texts have no words and no labels.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.common import per_text, read_table, select_result

#: Phrases that always yield a label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Licence notices as their publishers word them.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                 "with the License. You may obtain a copy of the License at"),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
              "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl-2", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
              "General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
#: Names that tell a licence and its version, by words that each of them has.
NAMES = {
    b" gnu general public ": {
        f"gpl-{version}": re.compile(
            rb" gnu general public licen[cs]e (?:\S+ ){0,2}?(?:version |v ?)%d "
            rb"| (?:version |v ?)%d (?:\S+ ){0,4}?of the gnu general public licen[cs]e " % (version, version))
        for version in (2, 3)},
    b" mozilla public ": {"mpl-2": re.compile(rb" mozilla public licen[cs]e (?:version |v ?)?2 ")},
    b" creative commons attribution ": {
        "cc-by": re.compile(rb" creative commons attribution (?:version |v ?)?4 "),
        "cc-by-sa": re.compile(rb" creative commons attribution share ?alike (?:version |v ?)?4 "),
        "cc-by-nc": re.compile(rb" creative commons attribution non ?commercial (?:version |v ?)?4 ")},
}
#: Words of a match at least, words between chained matches at most, share of a template that earns its label.
MIN_MATCH = 3
MAX_GAP = 6
MIN_COVERED = 0.9

WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))

Match = tuple[int, int, int]


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORDS).split()


class SuffixAutomaton:
    """All passages of several word sequences; each state knows where its passages end in each sequence."""

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, words in enumerate(sequences):
            state = 0
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                self.ends[state].setdefault(number, end)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for number, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, end)

    def _add(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the passage that ``word`` makes of ``state``'s longest, apart from longer ones."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._add(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[bytes], least: int) -> list[tuple[int, int, int]]:
        """(end in the text, length, state) of each passage that can't be made longer to the right."""
        found, state, length = [], 0, 0
        moves = start = self.next[0]
        for at, word in enumerate(words):
            if word in moves:
                state, length = moves[word], length + 1
            elif state:
                if length >= least:
                    found.append((at, length, state))
                while state >= 0 and word not in self.next[state]:
                    state = self.link[state]
                if state < 0:
                    state, length, moves = 0, 0, start
                    continue
                length = self.length[state] + 1
                state = self.next[state][word]
            else:
                continue
            moves = self.next[state]
        if length >= least:
            found.append((len(words), length, state))
        return found


class LicenseScanner:
    """Templates, their automaton, and the chaining of matches."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.labels = [label for label, _ in templates]
        sequences = [words_of(text.encode()) for _, text in templates]
        self.sizes = [*map(len, sequences)]
        self.automaton = SuffixAutomaton(sequences)

    def spans(self, words: list[bytes]) -> list[tuple[float, str, int, int]]:
        """(covered share, label, first word, end word) of the best chain of each template found."""
        by_template: dict[int, list[Match]] = {}
        for end, length, state in self.automaton.matches(words, MIN_MATCH):
            for template, template_end in self.automaton.ends[state].items():
                by_template.setdefault(template, []).append((end - length, template_end - length, length))
        return [(covered / self.sizes[template], self.labels[template], first, end)
                for template, matches in by_template.items()
                for covered, first, end in [self._best_chain(matches, self.sizes[template])]]

    @staticmethod
    def _best_chain(matches: list[Match], size: int) -> tuple[int, int, int]:
        """Most template words covered by matches in order with small gaps, and where in the text."""
        chains: list[tuple[int, int, int, int]] = []
        best = (0, 0, 0)
        for at, place, length in matches:
            chains = [chain for chain in chains if at - chain[2] <= MAX_GAP + size]
            covered, first = length, at
            for before, start, end, template_end in chains:
                overlap = max(0, end - at, template_end - place)
                if at - end <= MAX_GAP and place - template_end <= MAX_GAP and overlap < length:
                    covered, first = max((covered, first), (before + length - overlap, start))
            chains.append((covered, first, at + length, place + length))
            best = max(best, (covered, first, at + length))
        return best


@cache
def default_scanner() -> LicenseScanner:
    return LicenseScanner(TEMPLATES)


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """(first word, label) of every phrase in the text."""
    joined, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        wanted, at, counted, word = f" {phrase} ".encode(), -1, 0, 0
        while (at := joined.find(wanted, at + 1)) >= 0:
            word += joined.count(b" ", counted, at)
            counted = at
            found.append((word, label))
    return found


def named_licenses(words: list[bytes]) -> set[str]:
    """Labels of the licences that the text names with their version."""
    joined = b" " + b" ".join(words) + b" "
    return {label for common, names in NAMES.items() if common in joined
            for label, name in names.items() if name.search(joined)}


def describe(text: bytes) -> tuple:
    words = words_of(text)
    places = phrase_places(words)
    spans = default_scanner().spans(words)
    base = {label for _, label in places}
    named = named_licenses(words)
    added = named | {label for covered, label, *_ in spans if covered >= MIN_COVERED}
    starts = [at for at, _ in places]
    score = max([covered for covered, *_ in spans] + [float(bool(base or named))])
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | added)), score)


def licenses(text: Column) -> Column:
    """Word and phrase counts, labels and the best score of a text column, as a struct."""
    return per_text("n_words long, n_base long, first_word long, last_word long, base_labels string,"
                    "labels string, score double", describe)(text)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return select_result(read_table(spark, root, "documents"), "doc_id", licenses(F.col("text")))
