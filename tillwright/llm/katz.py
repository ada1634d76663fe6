"""Scores of texts under a Katz bigram model trained on the same corpus.

A word that follows its predecessor somewhere in the training texts has
the pair's Good-Turing discounted share of the predecessor's count.  The
mass set free by the discounts goes to all other words in proportion to
their own probability:

    P(w | h) = d(c(hw)) c(hw) / c(h)                 if c(hw) > 0
               free(h) / (1 - seen(h)) * P(w) / c(h)    otherwise

where free(h) is the discounted part of c(h) and seen(h) the probability
of all words that follow h.  For any h this sums to one over the
vocabulary and the unknown word.

The corpus is read once and cut into packs of about ``PACKED_TOKENS``
tokens.  A pack asks once for each distinct word and pair that it holds,
adding how often these occur in its training texts, and gets back their
counts in the whole corpus; then it asks for the free mass of the
predecessors whose pairs are new.  So a word or pair that makes up a third
of the corpus costs its partition one entry per pack, not one per token.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.texts import chunks, texts_of
from tillwright.operators.ordering import freeze

#: Tokens of the corpus for each partition of counts.
PARTITION_TOKENS = 1_000_000
#: Tokens of a pack; the more, the less often the same pair is asked for.
PACKED_TOKENS = 1_000_000
#: Pair counts up to this one are discounted by Good-Turing.
RELIABLE = 5
#: Part of larger counts that is set free, so that every predecessor has mass for other words.
LEAST_DISCOUNT = 0.001

#: Stands for the end of a text, and before its first word.
END = 0
_NO_ID = -(2**63)
#: A message between a pack and a partition of counts; without ``part``, what the pack keeps for itself.
_MESSAGE = "pack long, part long, data binary"


class _Words(dict):
    """64-bit hashes of words, remembered for those seen lately; never END."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        h = self[word] = xxhash.xxh64_intdigest(word) or 1
        return h


@functools.lru_cache(maxsize=1)
def _words() -> _Words:
    return _Words()


def _pack(*columns: np.ndarray) -> bytes:
    """Compress columns, first all first bytes of a column, then all second ones; hashes, which ascend, as steps."""
    steps = [np.diff(c, prepend=c.dtype.type(0)) if c.dtype == "uint64" else np.ascontiguousarray(c) for c in columns]
    planes = [(c.dtype.str, c.view("uint8").reshape(-1, c.itemsize).T.tobytes()) for c in steps]
    return zstandard.compress(pickle.dumps(planes), 1)


def _unpack(blob: bytes) -> list[np.ndarray]:
    columns = []
    for kind, planes in pickle.loads(zstandard.decompress(blob)):
        size = np.dtype(kind).itemsize
        column = np.frombuffer(planes, "uint8").reshape(size, len(planes) // size).T.tobytes()
        column = np.frombuffer(column, kind)
        columns.append(np.cumsum(column, dtype="uint64") if column.dtype == "uint64" else column)
    return columns


def _by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each partition with the positions of its keys, in the order of the keys."""
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    part = ((mixed >> np.uint64(32)) % np.uint64(parts)).astype("int64")
    order = np.lexsort((keys, part))
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1)) if len(part) else []
    for a, b in zip(cuts, cuts[1:]):
        yield int(part[order[a]]), order[a:b]


def _small(counts: np.ndarray) -> np.ndarray:
    """Whole numbers in the narrowest type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _pairs(at: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of tokens ``at`` numbered words, as predecessors and words, and the pair of each token."""
    codes, of_pair = np.unique(np.roll(at, 1) * n_words + at, return_inverse=True)
    return codes // n_words, codes % n_words, of_pair


def _keys(words: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Hashes of the words, then of the pairs."""
    return np.concatenate([words, (words[before] + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F) + words[after]])


def _packs(docs: DataFrame) -> DataFrame:
    """Cut the texts into packs of numbered words."""
    def hashed(batch: pa.RecordBatch) -> list[np.ndarray]:
        texts = [t.lower().split() for t in texts_of(batch)]
        sizes = np.array([len(t) + 1 for t in texts])
        word = np.full(sizes.sum(), END, dtype="uint64")
        inner = np.ones(len(word), dtype=bool)
        inner[np.cumsum(sizes) - 1] = False
        lookup = _words().__getitem__
        word[inner] = np.fromiter((lookup(w) for t in texts for w in t), dtype="uint64", count=inner.sum())
        return [word, sizes, *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "train"))]

    def packed(pack: int, held: list[list[np.ndarray]]) -> pa.RecordBatch:
        word, sizes, ids, train = map(np.concatenate, zip(*held))
        words, at = np.unique(word, return_inverse=True)
        data = _pack(ids, _small(sizes), train, words, _small(at))
        return pa.RecordBatch.from_arrays(
            [pa.array([pack]), pa.array([None], pa.int64()), pa.array([data])], names=["pack", "part", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = TaskContext.get().partitionId() << 32
        held: list[list[np.ndarray]] = []
        for batch in chunks(batches):
            held.append(hashed(batch))
            if sum(len(word) for word, *_ in held) >= PACKED_TOKENS:
                yield packed(pack, held)
                pack, held = pack + 1, []
        if held:
            yield packed(pack, held)
    return docs.mapInArrow(run, _MESSAGE)


def _ask_counts(packs: DataFrame, parts: int) -> DataFrame:
    """Each pack's questions for the counts of its words and pairs, with their counts in its training texts."""
    def questions(pack: int, data: bytes) -> pa.RecordBatch:
        _, sizes, train, words, at = _unpack(data)
        at, taught = at.astype("int64"), np.repeat(train, sizes)
        before, after, of_pair = _pairs(at, len(words))
        keys = _keys(words, before, after)
        counts = np.concatenate([np.bincount(at, taught), np.bincount(of_pair, taught)]).astype("int64")
        is_pair = np.arange(len(keys)) >= len(words)
        rows = [(pack, part, _pack(keys[to], _small(counts[to]), is_pair[to])) for part, to in _by_part(keys, parts)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["pack", "part", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, data in zip(batch.column("pack"), batch.column("data")):
                yield questions(pack.as_py(), data.as_py())
    return packs.mapInArrow(run, _MESSAGE)


def _count(asked: pd.DataFrame) -> pd.DataFrame:
    """Answer each pack with the counts of its keys, and whether it is the one to report the key's pair."""
    blobs = [_unpack(b) for b in asked["data"]]
    keys, counts, is_pair = map(np.concatenate, zip(*blobs))
    _, first, of = np.unique(keys, return_index=True, return_inverse=True)
    total = np.bincount(of, counts).astype("int64")
    reports = np.zeros(len(keys), dtype=bool)
    reports[first] = True
    ends = np.cumsum([len(k) for k, *_ in blobs])[:-1]
    rows = [(pack, part, _pack(_small(n), r), None) for pack, part, n, r in zip(
        asked["pack"], asked["part"], np.split(total[of], ends), np.split(reports, ends))]
    words, pairs = total[~is_pair[first]], total[is_pair[first]]
    totals = [words.sum(), (words > 0).sum(), (words == 1).sum(), *((pairs == k).sum() for k in range(1, RELIABLE + 2))]
    return pd.DataFrame([*rows, (None, None, None, [int(t) for t in totals])],
                        columns=["pack", "part", "data", "totals"]).astype({"pack": "Int64", "part": "Int64"})


def _own_and_answers(messages: pd.DataFrame) -> tuple[list[np.ndarray], dict[int, list[np.ndarray]]]:
    """What a pack kept for itself, and the answers it got by partition."""
    own = messages["part"].isna()
    answers = {int(p): _unpack(b) for p, b in zip(messages["part"][~own], messages["data"][~own])}
    return _unpack(messages["data"][own].iloc[0]), answers


def discounts(pairs: list[int]) -> np.ndarray:
    """Factors for pair counts 1 to RELIABLE and above, from the numbers of pairs with count 1 to RELIABLE + 1.

    Katz's form of the Good-Turing estimate.  Where a small corpus gives no
    factor between 0 and 1, half a count is taken off instead.
    """
    n = [0, *pairs]
    k = RELIABLE
    made = []
    tail = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    for r in range(1, k + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail != 1 else 0.0
        made.append(d if 0 < d < 1 else 1 - 0.5 / r)
    return np.array([*made, 1 - LEAST_DISCOUNT])


def _score_known(parts: int, discount: np.ndarray, word_scale: float, unknown: float,
                 messages: pd.DataFrame) -> pd.DataFrame:
    """Score a pack's texts but for the free mass of predecessors, which it asks for."""
    (ids, sizes, _, words, at), answers = _own_and_answers(messages)
    before, after, of_pair = _pairs(at.astype("int64"), len(words))
    keys = _keys(words, before, after)
    count, reports = np.zeros(len(keys), dtype="int64"), np.zeros(len(keys), dtype=bool)
    for p, to in _by_part(keys, parts):
        count[to], reports[to] = answers[p]
    c, r, reports = count[:len(words)], count[len(words):], reports[len(words):]

    single = np.where(c > 0, c * word_scale, unknown)
    kept = discount[np.clip(r, 1, RELIABLE + 1) - 1] * r
    chance = np.where(r > 0, kept, single[after]) / np.maximum(c[before], 1)
    doc = np.repeat(np.arange(len(ids)), sizes)
    sums = [np.bincount(doc, v[of_pair], len(ids)) for v in (c[after] > 0, np.log10(c[after] + 1), np.log10(chance))]

    new = np.flatnonzero(((r == 0) & (c[before] > 0))[of_pair])
    asked, of_asked = np.unique(before[of_pair[new]], return_inverse=True)
    told = reports & (r > 0)
    history, of = np.unique(before[told], return_inverse=True)
    times = r[told]
    facts = [np.bincount(of, v, len(history)).astype("int64") for v in (
        c[after][told], *(times == k for k in range(1, RELIABLE + 1)), np.where(times > RELIABLE, times, 0))]

    pack = messages["pack"].iloc[0]
    rows = [(pack, None, _pack(ids, sizes, *sums, words[asked], _small(of_asked), _small(doc[new])))]
    to_tell, to_ask = (dict(_by_part(words[h], parts)) for h in (history, asked))
    nothing = np.empty(0, dtype="int64")
    for p in to_tell.keys() | to_ask.keys():
        f, q = to_tell.get(p, nothing), to_ask.get(p, nothing)
        rows.append((pack, p, _pack(words[history[f]], *(_small(v[f]) for v in facts), words[asked[q]])))
    return pd.DataFrame(rows, columns=["pack", "part", "data"]).astype({"part": "Int64"})


def _free_mass(discount: np.ndarray, word_scale: float, asked: pd.DataFrame) -> pd.DataFrame:
    """Answer each pack with the logarithms of free(h) / (1 - seen(h)) of its predecessors."""
    blobs = [_unpack(b) for b in asked["data"]]
    words, *facts, _ = map(np.concatenate, zip(*blobs))
    history, of = np.unique(words, return_inverse=True)
    following, *times = (np.bincount(of, v, len(history)) for v in facts)
    free = sum((1 - d) * (k if k <= RELIABLE else 1) * t for k, (d, t) in enumerate(zip(discount, times), 1))
    mass = np.log10(free / (1 - following * word_scale))
    return pd.DataFrame([(pack, part, _pack(mass[np.searchsorted(history, questions)])) for pack, part, (*_, questions)
                         in zip(asked["pack"], asked["part"], blobs) if len(questions)], columns=["pack", "part", "data"])


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Score every whole text with a model of the texts for which ``train`` holds.

    Letters A-Z are lower-cased, words are cut at white space, and each
    text ends with one more token.  Returns one row per row of ``docs``:
    ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens`` and ``vocabulary`` (all and distinct training tokens),
    ``base_score`` (add-one word model) and ``score`` (the Katz model), both
    as log10 probabilities.  NULL and empty texts are one END.  Rows that
    repeat a ``doc_id`` or have none are scored one by one.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(train, F.lit(False)).alias("train"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (6 * PARTITION_TOKENS)

    packs = freeze(_packs(texts))
    counted = freeze(_ask_counts(packs, parts).groupBy("part").applyInPandas(
        _count, _MESSAGE + ", totals array<long>"))
    totals = counted.where("totals is not null").select(F.posexplode("totals").alias("i", "n")).groupBy("i").agg(
        F.sum("n")).collect()
    n, vocabulary, once, *pairs = [t for _, t in sorted(map(tuple, totals))] or [0] * (4 + RELIABLE)
    discount = discounts(pairs)
    unknown = (once + 0.5) / (n + 1)
    word_scale = (1 - unknown) / max(n, 1)

    def score_known(messages: pd.DataFrame) -> pd.DataFrame:
        return _score_known(parts, discount, word_scale, unknown, messages)

    def free_mass(asked: pd.DataFrame) -> pd.DataFrame:
        return _free_mass(discount, word_scale, asked)

    def finish(messages: pd.DataFrame) -> pd.DataFrame:
        (ids, sizes, known, base, score, asked, of_asked, doc), answers = _own_and_answers(messages)
        mass = np.zeros(len(asked))
        for p, to in _by_part(asked, parts):
            mass[to], = answers[p]
        return pd.DataFrame({
            "doc_id": ids, "n_tokens": sizes.astype("int64"), "n_known": known.astype("int64"),
            "train_tokens": n, "vocabulary": vocabulary, "base_score": base - sizes * np.log10(n + vocabulary + 1),
            "score": score + np.bincount(doc, mass[of_asked], len(ids))})

    answers = counted.where("pack is not null").drop("totals")
    known = freeze(packs.union(answers).groupBy("pack").applyInPandas(score_known, _MESSAGE))
    masses = known.where("part is not null").groupBy("part").applyInPandas(free_mass, _MESSAGE)
    scored = known.where("part is null").union(masses).groupBy("pack").applyInPandas(
        finish, "doc_id long, n_tokens long, n_known long, train_tokens long, vocabulary long, "
                "base_score double, score double")
    return scored.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))
