"""Licence notices in texts, matched against templates with optional and replaceable wording.

In a template, ``[...]`` encloses wording that may be missing and ``{n}`` stands
for up to n words of any kind. All other wording is mandatory and has to match
word for word, whatever the case and punctuation. Each template is compiled
into an automaton over words.

A null or empty text has no words, no notices and score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import alphanumeric_lower, word_hashes

#: Phrases that name a licence, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that grant or reserve rights, by label.
NOTICES = {
    "gpl-notice": "[this {3} is] [free software {12}] licensed under the [terms of the] gnu general public license "
    "[version {1} [or later]]",
    "gpl-header": "[this {3} is free software] you can redistribute it and or modify it under the terms of "
    "[version {2} of] the gnu general public license [version {2}] [as published by the free software foundation] "
    "[either] [version {2} of the license] [or at your option any later version]",
    "apache-notice": "licensed under the apache license [version 2 0]",
    "mit-notice": "[released] [licensed] [distributed] under the [terms of the] mit license",
    "cc-by-notice": "licensed under [a] [the] [creative commons] cc by [nc] [sa] [nd] [{1} 0]",
    "all-rights-reserved": "[copyright {8}] all rights reserved",
    "isc-text": "permission to use copy modify and or distribute this software for any purpose with or without fee "
    "is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so subject to the following conditions the above "
    "copyright notice and this permission notice [including the next paragraph] shall be included in all copies or "
    "substantial portions of the software",
    "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met {1} redistributions of source code must retain the above copyright notice "
    "[unmodified] [immediately at the beginning of the file] this list of conditions and the following disclaimer {1} "
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution "
    "[{1} all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement this product includes software developed by {16}] "
    "[{1} neither the name of {12} nor the names of {8} may be used to endorse or promote products derived from this "
    "software without specific prior written permission] "
    "[{1} the {1} of {12} may not be used to endorse or promote products derived from this software without specific "
    "prior written permission]",
}


class TemplateAutomaton:
    """Accepts the runs of words that a template allows."""

    def __init__(self, template: str) -> None:
        self.by_word: list[dict[int, int]] = [{}]  # next state by word
        self.by_any: list[int | None] = [None]  # next state by whatever word
        self.skips: list[list[int]] = [[]]  # states reached without a word
        parts = re.findall(r"\[|\]|\{\d+\}|[^\[\]{}\s]+", template)
        self.end = self._compile(iter(parts), 0)
        self._moves: dict[tuple[frozenset[int], int], frozenset[int]] = {}

    def _state(self) -> int:
        self.by_word.append({})
        self.by_any.append(None)
        self.skips.append([])
        return len(self.skips) - 1

    def _compile(self, parts: Iterator[str], state: int) -> int:
        """Add the parts up to the closing bracket, from ``state`` on; the state behind them."""
        for part in parts:
            if part == "]":
                return state
            start = state
            if part == "[":
                state = self._compile(parts, self._after(start))
                self.skips[start].append(state)
            elif part[0] == "{":
                passed = [state]
                for _ in range(int(part[1:-1])):
                    passed.append(self._state())
                    self.by_any[passed[-2]] = passed[-1]
                state = self._after(passed[-1])
                for one in passed[:-1]:
                    self.skips[one].append(state)
            else:
                for word in word_hashes(alphanumeric_lower(part)):
                    following = self._state()
                    self.by_word[state][int(word)] = following
                    state = following
        return state

    def _after(self, state: int) -> int:
        """A new state that is reached from ``state`` without a word."""
        following = self._state()
        self.skips[state].append(following)
        return following

    def _closed(self, states: set[int]) -> frozenset[int]:
        reached, todo = set(states), list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in reached:
                    reached.add(state)
                    todo.append(state)
        return frozenset(reached)

    @cached_property
    def start(self) -> frozenset[int]:
        return self._closed({0})

    @cached_property
    def first_words(self) -> np.ndarray:
        """The words that a match can begin with. A template may not begin with replaceable words."""
        if any(self.by_any[s] is not None for s in self.start) or self.end in self.start:
            raise ValueError("a template has to begin with wording of its own")
        return np.array(sorted({w for s in self.start for w in self.by_word[s]}), np.uint64)

    def match(self, words: np.ndarray, at: int) -> int:
        """The end of the longest match that starts at a word; ``at`` itself if there is none."""
        states, end = self.start, at
        for place in range(at, len(words)):
            word = int(words[place])
            moved = self._moves.get((states, word))
            if moved is None:
                following = {self.by_word[s].get(word) for s in states} | {self.by_any[s] for s in states}
                moved = self._closed(following - {None})
                if moved:
                    self._moves[states, word] = moved
            if not moved:
                break
            states = moved
            if self.end in states:
                end = place + 1
        return end

    def find(self, words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
        """Start and end of the match at each of the places that has one."""
        own = starts[np.isin(words[starts], self.first_words)]
        return [(int(at), end) for at in own if (end := self.match(words, int(at))) > at]


class LicenseScanner:
    """All automata of a set of phrases and notices."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]) -> None:
        self.phrases = [(label, TemplateAutomaton(text)) for text, label in phrases.items()]
        self.notices = [(label, TemplateAutomaton(text)) for label, text in notices.items()]
        self.first_words = np.unique(np.concatenate([a.first_words for _, a in self.phrases + self.notices]))

    def scan(self, text: str | None) -> tuple:
        """Words, phrase places, first and last of them, phrase labels, all labels, and the share of licence words."""
        words = word_hashes(alphanumeric_lower(text))
        starts = np.flatnonzero(np.isin(words, self.first_words))
        phrases = [(label, span) for label, a in self.phrases for span in a.find(words, starts)]
        notices = [(label, span) for label, a in self.notices for span in a.find(words, starts)]
        covered = np.zeros(len(words), bool)
        for _, (start, end) in phrases + notices:
            covered[start:end] = True
        places = [start for _, (start, _) in phrases]
        return (
            len(words),
            len(places),
            min(places, default=None),
            max(places, default=None),
            ",".join(sorted({label for label, _ in phrases})),
            ",".join(sorted({label for label, _ in phrases + notices})),
            float(covered.mean()) if len(words) else 0.0,
        )


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: where licences are named, the labels found, and the share of words that belong to them."""
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(phrases, notices)
        for batch in batches:
            found = pd.DataFrame([scanner.scan(t) for t in batch["text"]], columns=columns, index=batch.index)
            places = found[["first_word", "last_word"]].astype("Int64")
            yield pd.concat([batch["doc_id"], found.assign(**places)], axis=1)

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInPandas(
        scan,
        f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double",
    )
