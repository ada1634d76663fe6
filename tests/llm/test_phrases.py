"""Phrases against counting every run of words in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from tillwright.llm.phrases import collocations, phrase_counts


def expected_rows(rows, longest, min_count, covered, top):
    counts: dict[str, Counter] = {}
    words: Counter = Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    made = Counter()
    for lang, f in counts.items():
        found = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and
                   any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in frequent.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            made[lang, rank, p.decode(), -a, left, right, words[lang], -score] += 1
    return made


def test_matches_plain_counting(spark, documents, odd_rows):
    r = random.Random(5)
    vocabulary = ["new", "York", "city", "of", "the", "Été", "\x01x", "a b", "zz"]
    rows = [(i, "".join(r.choice(vocabulary) + r.choice([" ", " ", "  ", "\t", " ", ", ", "\n", "? "])
                        for _ in range(r.randrange(120))), r.choice(["en", "en", "fr", None])) for i in range(40)]
    rows += [(50 + i, "new york city of lights. New York City", "en") for i in range(30)]
    rows += [(i, t, None) for i, t in odd_rows] + [(90, " ... ", "de"), (91, None, "es")]
    found = collocations(documents(rows), min_count=5, per_language=60)
    expected = expected_rows(rows, 4, 5, 80, 60)
    assert len(expected) > 100
    assert Counter(map(tuple, found.collect())) == expected


def test_windows_are_shuffled_once(documents):
    plan = phrase_counts(documents([(1, "one two", "en")]), 4, 30)._jdf.queryExecution().executedPlan().toString()
    # Once the windows and once the sums of single words.
    assert plan.count("Exchange hashpartitioning") == 2


def test_no_documents(documents):
    assert collocations(documents([])).count() == 0
