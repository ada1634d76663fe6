"""Draws by likeness to a target against the same rules in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tillwright.llm.ngram_resampling import Features, draw_like_target

TARGET = ["Cats and dogs sat on 3 mats", "été cats", None, ""]


def runs(text, shortest, longest):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]


def expected_rows(rows, target, percent, min_words, f):
    def count(texts):
        return Counter(zlib.crc32(g.encode()) % f.buckets for t in texts for g in runs(t, f.shortest, f.longest)[1])
    s, t = count(text for _, text in rows), count(target)
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + f.buckets) / ((s[b] + 1) * (t.total() + f.buckets))))
             for b in range(f.buckets)]
    made = []
    for doc_id, text in rows:
        words, grams = runs(text, f.shortest, f.longest)
        weight = sum(gains[zlib.crc32(g.encode()) % f.buckets] for g in grams) // max(len(grams), 1)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        made.append([doc_id, len(grams), weight, score, None, len(words)])
    able = sorted((r for r in made if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for place, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = place
    return Counter(tuple(r[:5]) for r in made)


@pytest.mark.parametrize("features", [Features(), Features(1, 3, 101)])
def test_draw(spark, documents, odd_rows, features):
    rows = odd_rows + [(None, "cats sat here"), (None, "dogs\nCATS-dogs")] + [
        (100 + i, "cats dogs mats and ships " * (i % 7) + "sat on " * (i % 3)) for i in range(40)]
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = draw_like_target(documents(rows), target, percent=30, min_words=3, features=features)
    assert Counter(map(tuple, found.collect())) == expected_rows(rows, TARGET, 30, 3, features)


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "text string")
    assert draw_like_target(documents([]), nothing).count() == 0
    assert draw_like_target(documents([(1, "one two")]), nothing, percent=100, min_words=0).first().rank == 1
