"""Katz scores against a plain model of the formula, kept in dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillwright.llm import katz

SCHEMA = "doc_id long, text string, train boolean, score string"


def plain_model(train: list[str]):
    """P(w | h) as a function, and the vocabulary; None is the end of a text."""
    texts = [[*t.lower().split(), None] for t in train]
    words = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([None, *t], t))
    n, sizes = sum(words.values()), Counter(pairs.values())
    d = katz.discounts([sizes[k] for k in range(1, katz.RELIABLE + 2)])
    unknown = (Counter(words.values())[1] + 0.5) / (n + 1)

    def single(w):
        return (1 - unknown) * words[w] / n if w in words else unknown

    def kept(r):
        return d[min(r, katz.RELIABLE + 1) - 1] * r

    def p(w, h):
        if h not in words:
            return single(w)
        if (h, w) in pairs:
            return kept(pairs[h, w]) / words[h]
        after = [v for g, v in pairs if g == h]
        free = sum(pairs[h, v] - kept(pairs[h, v]) for v in after)
        return free / (1 - sum(map(single, after))) * single(w) / words[h]
    return p, words


@pytest.fixture(scope="module")
def corpus():
    r = random.Random(5)
    words = ["a", "b", "c", "d", "É", "f"] + [f"w{i}" for i in range(30)]
    texts = [" ".join(r.choices(words, [40, 30, 20, 10, 5, 5] + [1] * 30, k=r.randint(0, 25))) for _ in range(60)]
    return [(i, t, i % 4 != 0, "own") for i, t in enumerate(texts)] + [
        (100, None, True, None), (101, "", False, None), (102, " \n\t", None, None),
        (103, "A a unheard b", False, None), (104, "a b " * 3000, True, None)]


@pytest.mark.parametrize(("partition_tokens", "packed_tokens"), [(1_500_000, 2_000_000), (400, 50)])
def test_scores_follow_the_formula(spark, corpus, monkeypatch, partition_tokens, packed_tokens):
    monkeypatch.setattr(katz, "PARTITION_TOKENS", partition_tokens)
    monkeypatch.setattr(katz, "PACKED_TOKENS", packed_tokens)
    p, words = plain_model([t or "" for _, t, train, _ in corpus if train])
    for h in [None, "a", "b", "w3", "never seen"]:
        assert sum(p(w, h) for w in [*words, "unknown"]) == pytest.approx(1)
    docs = spark.createDataFrame(corpus, SCHEMA)
    found = {r.doc_id: r for r in katz.score_texts(docs, F.col("train")).collect()}
    assert len(found) == len(corpus)
    n, v = sum(words.values()), len(words)
    for doc_id, text, _, _ in corpus:
        tokens, row = [*(text or "").lower().split(), None], found[doc_id]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(w in words for w in tokens))
        assert (row.train_tokens, row.vocabulary) == (n, v)
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (n + v + 1)) for w in tokens))
        assert row.score == pytest.approx(sum(math.log10(p(w, h)) for h, w in zip([None, *tokens], tokens)), rel=1e-6)


def test_no_documents_and_no_training(spark):
    assert katz.score_texts(spark.createDataFrame([], SCHEMA), F.col("train")).count() == 0
    row = katz.score_texts(spark.createDataFrame([(None, "a b", False, "x")], SCHEMA), F.col("train")).first()
    assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (None, 3, 0, 0, 0.0)
    assert row.score < 0
