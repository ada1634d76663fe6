"""Repeated lines against a comparison of every pair of lines."""

from __future__ import annotations

import random

import pytest

from tillwright.llm.line_dedup import repeated_lines, without_repeated_lines


def word_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected_lines(rows, min_words):
    lines = sorted({(d, i, tuple(line.lower().split())) for d, text in rows
                    for i, line in enumerate((text or "").split("\n"))})
    return {(d, i) for n, (d, i, words) in enumerate(lines) if words and any(
        words == w or min(len(words), len(w)) >= min_words and word_distance(words, w) <= 1
        for _, _, w in lines[:n])}


@pytest.mark.parametrize("seed", range(3))
def test_matches_all_pairs(documents, seed):
    r = random.Random(seed)
    rows = []
    for doc_id in range(40):
        lines = [" ".join(r.choices("abcd", k=r.choice([0, 1, 3, 4, 5, 6, 7]))) for _ in range(4)]
        rows.append((doc_id, "\n".join(lines)))
    found = {tuple(x) for x in repeated_lines(documents(rows)).collect()}
    assert found == expected_lines(rows, 4)


def test_odd_rows(documents, odd_rows):
    found = {tuple(x) for x in repeated_lines(documents(odd_rows)).collect()}
    assert found == {(6, 0)}
    texts = {r.doc_id: r for r in without_repeated_lines(documents(odd_rows)).collect()}
    assert (texts[6].text, texts[6].n_lines, texts[6].n_removed) == ("", 1, 1)
    assert (texts[2].text, texts[2].n_removed) == ("", 0)
    assert texts[5].text == odd_rows[4][1]
    assert without_repeated_lines(documents([])).count() == 0
    assert [tuple(r) for r in without_repeated_lines(documents([(None, "a\nb")])).collect()] == [(None, "a\nb", 2, 0)]
