"""Licence notices in texts, whole or in part, with a suffix automaton of template words.

The automaton accepts every run of words of every template.  Fed with a
document word by word, it knows at each word the longest run that ends
there and occurs in a template.  Long runs that follow each other in a
document as they do in a template are chained into one span, and the
share of the template's words they cover tells whether the notice is there.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwright.llm.texts import map_texts

#: Names of licences as they stand in running text, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label and wording of common notices: the paragraphs that tell one licence from the others.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the "
                   "License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
                   "either express or implied."),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                    "International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                    "International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation"),
    ("gfdl", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
             "Documentation License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at"),
    ("epl-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd-3-clause", "Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written "
                     "permission"),
    ("bsd-4-clause", "All advertising materials mentioning features or use of this software must display the "
                     "following acknowledgement"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software"),
    ("boost-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                  "software and accompanying documentation covered by this license to use, reproduce, display, "
                  "distribute, execute, and transmit the Software, and to prepare derivative works of the Software"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
                  "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
                  "means"),
    ("ofl-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
]

#: Words in a row that count as a match, words that may lie between two matches, and share to be covered.
MIN_RUN = 3
MAX_GAP = 8
MIN_COVERED = 0.8

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
               for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_WORDS).split()


class SuffixAutomaton:
    """Accepts every run of words of the templates and knows where in which template it stands."""

    def __init__(self, templates: list[list[bytes]]):
        self.go: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        for t, words in enumerate(templates):
            last = 0
            for i, word in enumerate(words, 1):
                last = self._extend(last, word)
                ends += [set() for _ in range(len(self.go) - len(ends))]
                ends[last].add((t, i))
        for state in sorted(range(1, len(self.go)), key=lambda s: -self.longest[s]):
            ends[self.link[state]] |= ends[state]
        self.ends = [sorted(e) for e in ends]

    def _copy(self, state: int, longest: int) -> int:
        """Split off the runs of a state up to a length into one of their own."""
        self.go.append(dict(self.go[state]))
        self.link.append(self.link[state])
        self.longest.append(longest)
        self.link[state] = len(self.go) - 1
        return self.link[state]

    def _redirect(self, state: int, word: bytes, old: int, new: int) -> None:
        while state >= 0 and self.go[state].get(word) == old:
            self.go[state][word] = new
            state = self.link[state]

    def _extend(self, last: int, word: bytes) -> int:
        if (there := self.go[last].get(word)) is not None:
            if self.longest[there] == self.longest[last] + 1:
                return there
            copy = self._copy(there, self.longest[last] + 1)
            self._redirect(last, word, there, copy)
            return copy
        self.go.append({})
        self.longest.append(self.longest[last] + 1)
        self.link.append(0)
        new, state = len(self.go) - 1, last
        while state >= 0 and word not in self.go[state]:
            self.go[state][word] = new
            state = self.link[state]
        if state >= 0:
            there = self.go[state][word]
            if self.longest[there] != self.longest[state] + 1:
                copy = self._copy(there, self.longest[state] + 1)
                self._redirect(state, word, there, copy)
                there = copy
            self.link[new] = there
        return new

    def state_of(self, words: list[bytes]) -> int:
        return functools.reduce(lambda state, word: self.go[state][word], words, 0)


class LicenseScanner:
    """Scans documents for phrases and templates with one automaton of both."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        self.templates = [(label, words_of(text.encode())) for label, text in templates]
        self.phrases = [(label, words_of(phrase.encode())) for phrase, label in phrases.items()]
        self.automaton = a = SuffixAutomaton([w for _, w in self.templates + self.phrases])
        #: For each state, the phrases with which its runs end.
        self.phrase_ends: list[list[tuple[int, str]]] = [[] for _ in a.go]
        at = {}
        for label, words in self.phrases:
            at.setdefault(a.state_of(words), []).append((len(words), label))
        for state in range(1, len(a.go)):
            up = state
            while up > 0:
                self.phrase_ends[state] += at.get(up, [])
                up = a.link[up]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """First word and label of every phrase; end, length and state of every run that can't be extended."""
        go, link, longest, phrase_ends = self.automaton.go, self.automaton.link, self.automaton.longest, self.phrase_ends
        phrases, runs = [], []
        state = length = 0
        for i, word in enumerate(words):
            after = go[state].get(word)
            if after is None:
                if not state:
                    continue
                if length >= MIN_RUN:
                    runs.append((i, length, state))
                while after is None and state:
                    state = link[state]
                    length = longest[state]
                    after = go[state].get(word)
                if after is None:
                    continue
            state = after
            length += 1
            if phrase_ends[state]:
                phrases += [(i + 1 - n, label) for n, label in phrase_ends[state] if n <= length]
        if length >= MIN_RUN:
            runs.append((len(words), length, state))
        return phrases, runs

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Label, first and last word and covered share of every notice that runs add up to.

        Licences share much of their wording.  So of overlapping notices of
        different licences, only the one with more words covered counts.
        """
        chains: dict[int, tuple[int, int, int, int]] = {}
        found = []

        def close(t: int) -> None:
            first, last, _, covered = chains.pop(t)
            label, words = self.templates[t]
            if covered >= MIN_COVERED * len(words):
                found.append((first, last - 1, label, covered, covered / len(words)))

        for end, length, state in runs:
            placed = {}
            for t, to in self.automaton.ends[state]:
                if t < len(self.templates):
                    placed.setdefault(t, []).append(to)
            for t, ends in placed.items():
                if t in chains:
                    first, last, reached, covered = chains[t]
                    further = [to for to in ends if to > reached]
                    if further and end - length - last <= MAX_GAP:
                        to = further[0]
                        chains[t] = (first, end, to, covered + min(length, to - reached))
                        continue
                    close(t)
                chains[t] = (end - length, end, ends[0], length)
        for t in list(chains):
            close(t)
        kept = []
        for span in sorted(found):
            while kept and kept[-1][1] >= span[0] and kept[-1][2] != span[2] and kept[-1][3:] < span[3:]:
                kept.pop()
            if not kept or kept[-1][1] < span[0] or kept[-1][2] == span[2]:
                kept.append(span)
        return [(label, first, last, share) for first, last, label, _, share in kept]


@functools.lru_cache(maxsize=1)
def _scanner(phrases: tuple[tuple[str, str], ...], templates: tuple[tuple[str, str], ...]) -> LicenseScanner:
    return LicenseScanner(dict(phrases), list(templates))


_PLACES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                             ("covered", pa.float64())]))


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                    templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Names of licences and notices in every whole text.

    ``phrases`` maps names to labels, and ``templates`` lists labels with
    the wording of a notice; both hold words of any number.

    Returns one row per input row: ``doc_id``, ``n_words``, ``phrases``
    (``label`` and ``first_word`` of every place where a licence is named)
    and ``spans`` (``label``, ``first_word``, ``last_word`` and ``covered``,
    the share of a template's words found there).  Texts without any, NULL
    and empty ones have empty lists.
    """
    names, wordings = tuple(phrases.items()), tuple(templates)

    def run(texts: list[bytes]) -> dict[str, object]:
        scanner = _scanner(names, wordings)
        n_words, places, spans = [], [], []
        for text in texts:
            words = words_of(text)
            named, runs = scanner.scan(words)
            n_words.append(len(words))
            places.append([{"label": label, "first_word": i} for i, label in named])
            spans.append([dict(zip(("label", "first_word", "last_word", "covered"), s)) for s in scanner.spans(runs)])
        return {"n_words": pa.array(n_words, pa.int64()), "phrases": pa.array(places, _PLACES),
                "spans": pa.array(spans, _SPANS)}
    return map_texts(docs, run, "n_words long, phrases array<struct<label:string, first_word:long>>, "
                                "spans array<struct<label:string, first_word:long, last_word:long, covered:double>>")
