"""Exact duplicates against groups made in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from tillwright.llm.exact_dedup import exact_duplicates, without_exact_duplicates


def test_groups_and_survivors(documents, odd_rows):
    groups: dict[str, list] = {}
    for doc_id, text in odd_rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    expected = Counter()
    for content, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            expected[doc_id, keep, len(members), hashlib.sha256(content.encode()).hexdigest()] += 1
    found = exact_duplicates(documents(odd_rows), salts=3).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sorted(r.doc_id for r in found if r.kept) == sorted(min(m)[1] for m in groups.values())


def test_one_row_of_each_group_stays(documents, odd_rows):
    docs = documents(odd_rows)
    left = without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [-3, 4, 5, 7, 8, 9, 2**62]


def test_empty_table_and_missing_id(documents):
    assert exact_duplicates(documents([])).count() == 0
    assert without_exact_duplicates(documents([])).count() == 0
    rows = exact_duplicates(documents([(None, "a b"), (3, "ab"), (None, "other")])).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == {(None, None, 2), (3, None, 2), (None, None, 1)}


def test_each_text_stays_once_whatever_its_id(documents):
    texts = [(None, "one"), (None, "two"), (None, "t wo"), (None, "two"), (5, "three"), (5, "four"), (5, "four"),
             (5, "one"), (2**63 - 1, "five"), (None, "five"), (None, None), (None, " ")]
    docs = documents(texts)
    kept = sorted((r.text_sha256, r.doc_id, r.keep_id) for r in exact_duplicates(docs).collect() if r.kept)
    stay = [(5, "one"), (None, "two"), (5, "three"), (5, "four"), (2**63 - 1, "five"), (None, "")]
    assert kept == sorted((hashlib.sha256(text.encode()).hexdigest(), i, i) for i, text in stay)
    left = Counter((r.doc_id, r.text) for r in without_exact_duplicates(docs).collect())
    assert left == Counter([(5, "one"), (None, "t wo"), (5, "three"), (5, "four"), (2**63 - 1, "five"), (None, " ")])
