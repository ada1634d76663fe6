"""Mining phrases whose words stand together more often than apart.

A phrase can only be frequent if all pairs of neighbouring words in it
are.  So pairs are counted first, by hash, and the frequent ones marked in
a bitmap of fixed size.  Then come windows: at every word, that word and
the next ones, as far as frequent pairs reach.  A phrase's count is the
sum over the windows it begins, so one shuffle of windows gives the counts
of all phrase lengths.  Windows that share their first two words share a
partition, where all phrases of two or more words are counted to the end
and rare ones are dropped.

The frequent phrases are then kept as streams in prefix order (sorted by
all words but the last) and in suffix order (all but the first).  Merge
joins walk such a stream beside that of the next shorter phrases.  They
tell each phrase the counts of everything it begins and ends with, and
each shorter phrase the count of its most frequent extension.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.texts import chunks, texts_of
from tillwright.operators.ordering import freeze

#: Characters that end a piece; no phrase crosses them.
PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]+")
#: Language of documents without one.
NO_LANGUAGE = "und"
#: Words taken on at once.
BLOCK = 400_000
#: Bits that mark frequent pairs, 16 MB in all.  Pairs that share a bit with a frequent one are counted for nothing,
#: so on a corpus with far more frequent pairs than bits the windows are cut less, and the result is the same.
PAIR_BITS = 1 << 27
REMEMBERED_WORDS = 300_000


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        h = xxhash.xxh64_intdigest(word)
        if len(word) <= 64:
            self[word] = h
        return h


@functools.lru_cache(maxsize=1)
def _hashes() -> _Hashes:
    return _Hashes()


def _blocks(texts: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words in blocks of whole pieces, with the places of each piece's last word."""
    words: list[bytes] = []
    last: list[int] = []
    for text in texts:
        for piece in PIECE_END.split(text.lower()):
            own = piece.split()
            if own:
                words += own
                last.append(len(words) - 1)
            if len(words) >= BLOCK:
                yield words, np.array(last)
                words, last = [], []
    if words:
        yield words, np.array(last)


def _pairs(words: list[bytes], lang: str) -> np.ndarray:
    """A hash of each word with the next one and the language."""
    h = np.fromiter(map(_hashes().__getitem__, words), dtype="uint64", count=len(words))
    key = (h ^ np.uint64(xxhash.xxh64_intdigest(lang))) * np.uint64(0x9E3779B97F4A7C15) + np.roll(h, -1)
    key ^= key >> np.uint64(29)
    return (key * np.uint64(0xD6E8FEB86659FD93)).view("int64")


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    for batch in chunks(batches):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), lang))
            for words, last in _blocks(texts_of(own)):
                yield lang, words, last


def frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap with the bit of every pair of neighbouring words that occurs ``min_count`` times in its language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, last in _by_language(batches):
            pairs, n = np.unique(np.delete(_pairs(words, lang), last), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])
    bit = F.col("pair").bitwiseAND(F.lit(PAIR_BITS - 1))
    found = (texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= min_count)
             .groupBy(F.shiftright(bit, 6).alias("place")).agg(
                 F.bit_or(F.expr("shiftleft(1L, cast(pair & 63 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(PAIR_BITS // 64, dtype="int64")
    bitmap[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return bitmap


def windows(texts: DataFrame, longest: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: how often each window occurs, counted per block of words."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, min_count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for lang, words, last in _by_language(batches):
            pairs = _pairs(words, lang)
            frequent = bitmap[(pairs & (PAIR_BITS - 1)) >> 6] >> (pairs & 63) & 1
            frequent[last] = 0
            reaches, length = frequent.copy(), 1 + frequent
            for _ in range(longest - 2):
                # The last word's pair is never frequent, so nothing reaches over the end.
                frequent = np.roll(frequent, -1)
                reaches &= frequent
                length += reaches
            made = pa.array([w if k == 1 else b" ".join(words[i:i + k])
                             for i, (w, k) in enumerate(zip(words, length.tolist()))], pa.binary()).value_counts()
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(made)), made.field("values").cast(pa.string()), made.field("counts")],
                names=["lang", "phrase", "n"])
    return texts.mapInArrow(run, "lang string, phrase string, n long")


def _first(phrase: str, words: int) -> Column:
    return F.substring_index(phrase, " ", words)


def phrase_counts(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``longest`` words that occur ``min_count`` times.

    The phrase '' stands for all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text is not null")
    dealt = (windows(texts, longest, min_count).repartition("lang", _first("phrase", 2))
             .withColumn("pair", _first("phrase", 2)))
    begun = F.array_distinct(F.array(*(_first("phrase", k) for k in range(2, longest + 1))))
    counted = (dealt.select("lang", "pair", F.explode(begun).alias("phrase"), "n")
               .groupBy("lang", "pair", "phrase").agg(F.sum("n").alias("n")))
    # Every word begins one window, so the pairs' counts add up to those of single words and of all words.
    single = F.array(F.lit(""), _first("phrase", 1))
    frequent = F.when((F.col("n") >= min_count) & F.contains("phrase", F.lit(" ")), F.array("phrase")).otherwise(
        F.array().cast("array<string>"))
    kept = counted.select("lang", "n", F.explode(
        F.when(F.col("phrase") == F.col("pair"), F.concat(single, frequent)).otherwise(frequent)).alias("phrase"))
    return (kept.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("phrase") == "")))


def _without_last(phrase: str, words: int) -> Column:
    return _first(phrase, words - 1)


def _without_first(phrase: str, words: int) -> Column:
    return F.substring_index(phrase, " ", 1 - words)


def _with_parts(counts: DataFrame, longest: int) -> list[DataFrame]:
    """The phrases of 1, 2, ... words with the counts of all they begin with (``begins``) and end with (``ends``)."""
    def of_length(k: int) -> DataFrame:
        return counts.where((F.col("phrase") != "") & (F.size(F.split("phrase", " ")) == k))

    itself = F.array("n")
    levels = [of_length(1).select("lang", "phrase", "n", itself.alias("begins"), itself.alias("ends"))]
    for k in range(2, longest + 1):
        shorter = levels[-1]
        left = shorter.select("lang", F.col("phrase").alias("left"), "begins").hint("merge")
        right = shorter.select("lang", F.col("phrase").alias("right"), "ends").hint("merge")
        level = (of_length(k)
                 .withColumns({"left": _without_last("phrase", k), "right": _without_first("phrase", k)})
                 .join(left, ["lang", "left"]).join(right, ["lang", "right"])
                 .select("lang", "phrase", "n", "left", "right", F.concat("begins", itself).alias("begins"),
                         F.concat("ends", itself).alias("ends")))
        levels.append(freeze(level))
    return levels


def collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, covered_percent: int = 80,
                 per_language: int = 2000) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words of every language.

    ``docs`` has ``text`` and ``lang`` (NULL counts as 'und').  Letters
    A-Z are lower-cased; texts are cut into pieces at ``.,;:!?`` and line
    breaks, and pieces into words at spaces and tabs.  A phrase that occurs
    ``a`` times is cut into two parts that occur ``l`` and ``r`` times; its
    score is 2,000,000 * a / (l + r), floored, for the cut where that is
    lowest (the first such cut).  A phrase is left out if a longer one that
    holds it occurs at least ``covered_percent`` per cent as often.

    Returns, per language, the ``per_language`` best by score, count and
    phrase: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``.  NULL and empty texts add nothing.
    """
    counts = freeze(phrase_counts(docs, longest, min_count))
    levels = _with_parts(counts, longest)
    scored = []
    for k, level in enumerate(levels[1:], 2):
        # Products may pass 64 bits, so they are decimals; every number stays a whole one.
        cuts = F.array(*(F.struct(
            F.expr(f"(cast(2000000 as decimal(7,0)) * cast(n as decimal(19,0))) div (begins[{i}] + ends[{k - 2 - i}])")
            .alias("score"), F.lit(i).alias("cut"), F.col("begins")[i].alias("l"), F.col("ends")[k - 2 - i].alias("r"))
            for i in range(k - 1)))
        phrases = level.select("lang", "phrase", F.col("n").alias("a"), F.array_min(cuts).alias("best"))
        if k < longest:
            # Any longer phrase holds one of one word more that is at least as frequent, so those are enough.
            longer = levels[k]
            for side in ("left", "right"):
                most = longer.groupBy("lang", F.col(side).alias("phrase")).agg(F.max("n").alias("most"))
                covering = most.hint("merge")
                phrases = (phrases.join(covering, ["lang", "phrase"], "left")
                           .where(F.coalesce(F.col("most").cast("decimal(19,0)") * 100
                                             < F.col("a").cast("decimal(19,0)") * covered_percent, F.lit(True)))
                           .drop("most"))
        scored.append(phrases)
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    # Spark keeps the first rows of each language before it brings them together.
    ranked = (reduce(DataFrame.union, scored).withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= per_language))
    words = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
