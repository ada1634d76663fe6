"""Licence scans against plain searches, and notices that share their wording."""

from __future__ import annotations

import random

import pytest

from tillwright.llm import licenses
from tillwright.llm.licenses import MIN_RUN, LicenseScanner, license_notices


def places_of(run, templates):
    return [(t, i + len(run)) for t, words in enumerate(templates) for i in range(len(words) - len(run) + 1)
            if words[i:i + len(run)] == run]


@pytest.mark.parametrize("seed", range(20))
def test_runs_and_phrases_match_a_plain_search(seed):
    r = random.Random(seed)
    letters = "abc" if seed % 2 else "abcdefg"
    wordings = [("x", " ".join(r.choices(letters, k=r.randint(1, 12)))) for _ in range(5)]
    phrases = {" ".join(r.choices(letters, k=r.randint(1, 4))): f"p{i}" for i in range(4)}
    scanner = LicenseScanner(phrases, wordings)
    templates = [text.encode().split() for text in [t for _, t in wordings] + list(phrases)]
    for _ in range(30):
        words = [w.encode() for w in r.choices(letters + "z", k=r.randint(0, 40))]
        longest = [max((n for n in range(1, i + 2) if places_of(words[i + 1 - n:i + 1], templates)), default=0)
                   for i in range(len(words))]
        named, runs = scanner.scan(words)
        assert [(end, n) for end, n, _ in runs] == [
            (i + 1, n) for i, n in enumerate(longest) if n >= MIN_RUN and longest[i + 1:i + 2] != [n + 1]]
        for end, n, state in runs:
            assert scanner.automaton.ends[state] == places_of(words[end - n:end], templates)
        assert sorted(named) == sorted((i, label) for phrase, label in phrases.items() for i in range(len(words))
                                       if words[i:i + len(phrase.split())] == phrase.encode().split())


def test_every_notice_gets_only_its_own_label():
    scanner = LicenseScanner(licenses.PHRASES, licenses.TEMPLATES)
    for label, text in licenses.TEMPLATES:
        words = licenses.words_of(f"see below {text} and so on".encode())
        assert {s[0] for s in scanner.spans(scanner.scan(words)[1])} == {label}, text


def test_own_templates(documents):
    docs = documents([(1, "All of this may be read aloud, on Sundays."), (2, licenses.TEMPLATES[3][1]), (3, None)])
    found = license_notices(docs, {"read aloud": "spoken"}, [("sunday", "may be read aloud on Sundays")]).collect()
    assert {r.doc_id: ([p.label for p in r.phrases], [s.label for s in r.spans]) for r in found} == {
        1: (["spoken"], ["sunday"]), 2: ([], []), 3: ([], [])}
