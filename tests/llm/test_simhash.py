"""Fingerprints bit by bit, and groups against a comparison of every pair."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tillwright.llm import simhash
from tillwright.llm.components import components


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_every_link_within_three_bits_shares_a_key():
    r = random.Random(1)
    a = np.array([r.getrandbits(64) for _ in range(4000)], dtype="uint64")
    b = np.array([int(x) ^ sum(1 << i for i in r.sample(range(64), r.randint(0, 3))) for x in a], dtype="uint64")
    rows, keys, _, _ = simhash.link_keys(a)
    filed = set(zip(rows.tolist(), keys.tolist()))
    _, _, rows, keys = simhash.link_keys(b)
    assert {r for r, k in zip(rows.tolist(), keys.tolist()) if (r, k) in filed} == set(range(4000))


def test_links_match_all_pairs(spark):
    r = random.Random(2)
    prints = {r.getrandbits(64) for _ in range(30)}
    for _ in range(300):
        prints.add(r.choice(sorted(prints)) ^ sum(1 << i for i in r.sample(range(64), r.randint(1, 4))))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert {tuple(sorted(x)) for x in found} == expected


def test_components_of_chains_and_stars(spark):
    r = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300), (301, 300)]
    links += [(r.randrange(400, 500), r.randrange(400, 500)) for _ in range(60)]
    real = [(a, b) for a, b in links if a != b]
    expected = groups(real, sorted({n for link in real for n in link}))
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents(documents, odd_rows):
    rows = odd_rows + [(20, "the CAT sat on the mat by the old door")]
    found = simhash.near_duplicates(documents(rows)).collect()
    prints = {d: plain_fingerprint(t or "") for d, t in rows}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups(links, list(prints))
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted(
        (d, f"{prints[d]:016x}", expected[d]) for d, _ in rows)
    left = simhash.without_near_duplicates(documents(rows))
    assert {r.doc_id for r in left.collect()} == set(expected.values())
    assert simhash.near_duplicates(documents([])).count() == 0


def test_rows_are_dropped_by_content_whatever_their_ids(spark):
    text = "the cat sat on the mat by the old door"
    rows = [(1, text, 1), (5, text.upper(), 2), (5, "ships sail over cold seas to far green lands", 3), (None, text, 4),
            (None, "bread is baked in the early hours of each day", 5), (None, None, 6), (7, "", 7), (7, " ", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int")
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns
    kept = sorted(r[2] for r in left.collect())
    assert kept in ([1, 3, 5, 7], [1, 3, 5, 8])
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_sought_keys_are_never_broadcast(spark):
    prints = spark.range(100).select(F.col("id").alias("fingerprint"))
    plan = simhash.fingerprint_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_rows_that_stay_are_never_broadcast(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    plan = simhash.without_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "ShuffledHashJoin" in joins[0] and "LeftSemi" in joins[0]
