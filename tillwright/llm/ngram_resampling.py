"""Choosing documents whose words are distributed like those of a target corpus.

Texts are bags of word runs (n-grams), hashed into a fixed number of
buckets.  A bucket's gain says how much more frequent it is in the target
than in all documents; a document's weight is its mean gain.  Gumbel noise
and the largest sums give a random draw that prefers high weights.

Runs are counted for a whole batch of texts at once: the texts are joined
by a separator that no word contains, one pass of a regular expression
finds all words, and a run counts only if its first and last word lie in
the same text.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.texts import chunks, texts_of, with_results
from tillwright.operators.ordering import freeze, number_rows

#: Digits, letters a-z and everything outside ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
#: Words whose hashes a task remembers, and the length up to which it does.
REMEMBERED_WORDS = 200_000
REMEMBERED_BYTES = 64


@dataclass(frozen=True)
class Features:
    """Runs of ``shortest`` to ``longest`` words, hashed into ``buckets``."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000


class _Hashes(dict):
    def __missing__(self, run: bytes) -> int:
        h = zlib.crc32(run)
        if len(run) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[run] = h
        return h


@functools.lru_cache(maxsize=1)
def _hashes() -> _Hashes:
    return _Hashes()


def batch_features(texts: list[bytes], features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every run in ``texts``, and the number of words of each text."""
    joined = SEPARATOR.join(texts).lower()
    ends = np.cumsum([len(t) + len(SEPARATOR) for t in texts])
    words, starts = [], []
    for found in WORD.finditer(joined):
        words.append(found.group())
        starts.append(found.start())
    owner = np.searchsorted(ends, np.array(starts, dtype="int64"), "right")
    hashes = _hashes()
    buckets, owners = [], []
    for n in range(features.shortest, features.longest + 1):
        runs = words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n))))
        count = max(0, len(words) - n + 1)
        hashed = np.fromiter(map(hashes.__getitem__, runs), dtype="int64", count=count) % features.buckets
        inside = owner[:count] == owner[n - 1:]
        buckets.append(hashed[inside])
        owners.append(owner[:count][inside])
    return np.concatenate(buckets), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, features: Features) -> np.ndarray:
    """Runs per bucket over the column ``text``; one number per bucket reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, dtype="int64")
        for batch in chunks(batches):
            total += np.bincount(batch_features(texts_of(batch), features)[0], minlength=features.buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])
    counts = np.zeros(features.buckets, dtype="int64")
    for bucket, n in (texts.where("text is not null").select("text").mapInArrow(run, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its share in the target over that in the source, floored.

    One is added to every count, so that no share is zero.
    """
    n, t_all, s_all = len(target), int(target.sum()), int(source.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for t, s in zip(target.tolist(), source.tolist())], dtype="int64")


def document_weights(docs: DataFrame, gains: np.ndarray, features: Features) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain (0 without a run)."""
    def run(texts: list[bytes]) -> dict[str, object]:
        buckets, owner, n_words = batch_features(texts, features)
        n = np.bincount(owner, minlength=len(texts))
        total = np.zeros(len(texts), dtype="int64")
        np.add.at(total, owner, gains[buckets])
        return {"n_words": n_words, "n_features": n, "weight": total // np.maximum(n, 1)}
    made = with_results(docs, run, "n_words long, n_features long, weight long", keep=["doc_id"])
    return made.select("row.doc_id", "n_words", "n_features", "weight")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
                     features: Features = Features()) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, preferring those like ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; letters
    A-Z are lower-cased.  Returns one row per document: ``doc_id``,
    ``n_features``, ``weight``, ``score`` (weight plus noise, in
    thousandths) and ``rank``, 1 for the highest score, ties to the smaller
    ``doc_id``; NULL for documents not drawn.

    The noise depends on ``seed`` and ``doc_id`` alone: rows that repeat an
    id share it, as do all rows without one, which lose ties.  NULL texts
    have no words.  Without target texts the weights come from the added
    ones.
    """
    gains = bucket_gains(bucket_counts(target, features), bucket_counts(docs, features))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    # Stored, as the range partitioning below reads its input twice.
    scored = freeze(document_weights(docs, gains, features).withColumn("score", F.col("weight") + noise))
    drawable = F.col("n_words") >= min_words
    ranked = number_rows(scored.where(drawable), [F.desc("score"), F.asc_nulls_last("doc_id")], "place", total="all")
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = F.col("place") <= F.floor(F.col("all") * percent / 100)
    return ranked.select(*columns, F.when(drawn, F.col("place")).alias("rank")).unionByName(
        scored.where(~drawable).select(*columns, F.lit(None).cast("long").alias("rank")))
