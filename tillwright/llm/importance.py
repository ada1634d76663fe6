"""Choosing raw documents that resemble a target set, by importance resampling.

Texts are modelled as bags of hashed words and word pairs.  The ratio of
a text's probability under the target's counts to that under the counts
of all documents is its importance.  Adding Gumbel noise to the logarithm
and taking the largest values draws documents without replacement in
proportion to their importance.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.texts import chunks, map_texts, texts_of
from tillwright.operators.ordering import number_rows

BUCKETS = 10_000
#: Target documents the target model is fitted on, about.
TARGET_DOCUMENTS = 20_000
#: Count added to every bucket, so that no text has probability zero.
SMOOTHING = 1.0


class _Hashes(dict):
    """Hashes of words, remembered for those seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        h = self[word] = zlib.crc32(word)
        return h


@functools.lru_cache(maxsize=1)
def _hashes() -> _Hashes:
    return _Hashes()


def buckets_of(text: bytes) -> np.ndarray:
    """Hashed buckets of all words and pairs of neighbouring words; A-Z are lower-cased."""
    words = text.lower().split()
    h = np.fromiter(map(_hashes().__getitem__, words), dtype="int64", count=len(words))
    return np.concatenate([h % BUCKETS, (h[:-1] * 31 + h[1:] * 17 + 7) % BUCKETS])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the texts of ``docs``; one number per bucket reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype="int64")
        for batch in chunks(batches):
            for text in texts_of(batch):
                total += np.bincount(buckets_of(text), minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])
    counted = (docs.where("text is not null").select("text").mapInArrow(run, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n")).collect())
    counts = np.zeros(BUCKETS)
    for bucket, n in counted:
        counts[bucket] = n
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's probability in the target to that in the raw texts."""
    p, q = (np.log(c + SMOOTHING) - np.log(c.sum() + SMOOTHING * BUCKETS) for c in (target, raw))
    return p - q


def resample(docs: DataFrame, target_ids: DataFrame, share: float = 0.5, seed: int = 0) -> DataFrame:
    """Draw a share of ``docs`` in proportion to their likeness to the documents in ``target_ids``.

    Returns one row per input row: ``doc_id``, ``log_weight`` (importance
    of the whole text), ``quality`` (the same per word or pair, 0 for texts
    without words), ``rank`` (1 is drawn first) and ``selected``.  The noise
    depends on ``doc_id`` and ``seed`` alone, so a run can be repeated.
    Without target documents all weights follow from smoothing only.
    """
    ids = target_ids.select("doc_id").where("doc_id is not null").distinct()
    n = ids.count()
    picked = ids.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**53))
                       < min(1.0, TARGET_DOCUMENTS / max(n, 1)) * 2.0**53)
    target = bucket_counts(docs.join(F.broadcast(picked), "doc_id", "left_semi"))
    ratios = log_ratios(target, bucket_counts(docs))

    def run(texts: list[bytes]) -> dict[str, object]:
        weights, quality = [], []
        for text in texts:
            values = ratios[buckets_of(text)]
            weights.append(float(values.sum()))
            quality.append(float(values.mean()) if len(values) else 0.0)
        return {"log_weight": weights, "quality": quality}

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(2**52)) + 0.5) / F.lit(float(2**52))
    weighted = map_texts(docs, run, "log_weight double, quality double").withColumn(
        "key", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked = number_rows(weighted, [F.desc("key"), F.asc("doc_id")], "rank", total="n")
    return ranked.select("doc_id", "log_weight", "quality", "rank",
                         (F.col("rank") <= F.ceil(F.col("n") * share)).alias("selected"))
