"""Near-duplicate documents by SimHash fingerprints, linked through Golay-code keys.

Fingerprints link when they differ in at most three of 64 bits.  Each is cut
into three segments of up to 23 bits, the length of the perfect Golay code,
whose codewords differ in seven bits or more and lie within three bits of
any word.  If two segments differ in one bit at most, the codeword nearest to
one lies within four bits of the other, where there are six codewords at most.

Three differing bits spread over three segments in one of two ways.  Either
some segment is equal and another differs in one bit at most, or each
differs in exactly one bit, which also turns the parity of each.  Every
fingerprint is filed under seven keys for these cases and looks up the keys
that a linked fingerprint would be filed under.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.components import components
from tillwright.llm.texts import map_texts
from tillwright.operators.ordering import freeze

#: Bits of the three segments, from the lowest.
SEGMENTS = (22, 21, 21)
#: Links reach over this many differing bits.
MAX_DISTANCE = 3

#: Generator polynomial of the Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011
_CODE_BITS = 23


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """SimHash of a text: each bit is the majority of that bit over the shingles' hashes.

    Letters A-Z are lower-cased and words are cut at white space.  A text
    with fewer words than a shingle is one shingle; one without words has
    fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(words_per_shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype="int64")
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view("uint8").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="int64")
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every whole text."""
    def run(texts: list[bytes]) -> dict[str, object]:
        made = np.array([fingerprint(t, words_per_shingle) for t in texts], dtype="uint64")
        return {"fingerprint": pa.array(made.view("int64"))}
    return map_texts(docs, run, "fingerprint long")


@functools.lru_cache(maxsize=1)
def _error_patterns() -> np.ndarray:
    """For each of the 2,048 syndromes, the patterns of up to four errors that cause it, -1 where there are fewer.

    Adding a pattern to a word gives a codeword.  The first is the one of
    at most three errors; there are five more, of four errors, only where
    that has three.
    """
    def syndrome(word: int) -> int:
        for i in range(_CODE_BITS - 1, 10, -1):
            if word >> i & 1:
                word ^= _GENERATOR << (i - 11)
        return word
    bit = [syndrome(1 << i) for i in range(_CODE_BITS)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for n in range(5):
        for at in itertools.combinations(range(_CODE_BITS), n):
            found[functools.reduce(int.__xor__, (bit[i] for i in at), 0)].append(sum(1 << i for i in at))
    return np.array([f + [-1] * (6 - len(f)) for f in found], dtype="int64")


@functools.lru_cache(maxsize=1)
def _byte_syndromes() -> np.ndarray:
    """Syndromes of the three bytes of a word, which add up to that of the word."""
    table = np.zeros((3, 256), dtype="int64")
    single = {int(p[0]): s for s, p in enumerate(_error_patterns()) if int(p[0]).bit_count() == 1}
    for k in range(3):
        for value in range(256):
            for i in range(8):
                if value >> i & 1 and 8 * k + i < _CODE_BITS:
                    table[k, value] ^= single[1 << (8 * k + i)]
    return table


def near_codewords(words: np.ndarray) -> np.ndarray:
    """The up to six codewords within four bits of each 23-bit word, nearest first, -1 where there are fewer."""
    t = _byte_syndromes()
    errors = _error_patterns()[t[0][words & 255] ^ t[1][words >> 8 & 255] ^ t[2][words >> 16]]
    return np.where(errors < 0, -1, words[:, None] ^ errors)


def _mixed(*parts: np.ndarray | int) -> np.ndarray:
    """One 64-bit key of several numbers."""
    key = np.array([0x9E3779B97F4A7C15], dtype="uint64")
    for p in parts:
        key = (key ^ np.asarray(p).astype("uint64")) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
    return key.view("int64")


def link_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of fingerprints (uint64): rows and keys they are filed under, then rows and keys they look up."""
    cuts = np.cumsum((0, *SEGMENTS)).tolist()
    parts = [(prints >> np.uint64(a) & np.uint64((1 << (b - a)) - 1)).astype("int64") for a, b in zip(cuts, cuts[1:])]
    near = [near_codewords(p) for p in parts]
    rows = np.arange(len(prints))
    filed, sought = [], []
    for same, other in itertools.permutations(range(3), 2):
        case = 3 * same + other
        filed.append((rows, _mixed(case, parts[same], near[other][:, 0])))
        for c in near[other].T:
            some = np.flatnonzero(c >= 0)
            sought.append((some, _mixed(case, parts[same][some], c[some])))
    odd = [np.bitwise_count(p).astype("int64") & 1 for p in parts]
    parity = odd[0] + 2 * odd[1] + 4 * odd[2]
    filed.append((rows, _mixed(9, parity, near[0][:, 0], near[1][:, 0])))
    for a, b in itertools.product(near[0].T, near[1].T):
        some = np.flatnonzero((a >= 0) & (b >= 0))
        sought.append((some, _mixed(9, 7 - parity[some], a[some], b[some])))
    return *map(np.concatenate, zip(*filed)), *map(np.concatenate, zip(*sought))


def _keyed(prints: DataFrame, sought: bool) -> DataFrame:
    """``fingerprint`` and ``key``: those it is filed under, or those it looks up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            for i in range(0, len(own), 10_000):
                part = own[i:i + 10_000]
                rows, keys = link_keys(part.view("uint64"))[2 * sought:2 * sought + 2]
                yield pa.RecordBatch.from_arrays([pa.array(part[rows]), pa.array(keys)], names=["fingerprint", "key"])
    return prints.mapInArrow(run, "fingerprint long, key long")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that differ in at most three bits.

    ``prints`` has the distinct fingerprints.  A pair can come several
    times and in either direction.  The distance is checked as part of the
    join, so only real links leave it.

    Every fingerprint looks up dozens of keys.  Spark takes the keys for as
    small as the fingerprints they are made from and would send them all
    through the driver, so the join is told to be a merge join.
    """
    filed = _keyed(prints, sought=False).withColumnRenamed("fingerprint", "a")
    looking = _keyed(prints, sought=True).withColumnRenamed("fingerprint", "b")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (filed.hint("merge").join(looking, (filed["key"] == looking["key"]) & differing.between(1, MAX_DISTANCE))
            .select("a", "b"))


def _with_root(prints: DataFrame) -> DataFrame:
    """``prints`` with ``root``, the smallest fingerprint linked to each row's own, directly or through others."""
    linked = components(fingerprint_links(prints.select("fingerprint").distinct()))
    return prints.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        *prints.columns, F.coalesce("component", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of
    the group.  NULL, empty and blank texts have fingerprint zero and are
    linked like any other.
    """
    rooted = _with_root(freeze(fingerprints(docs, words_per_shingle)))
    first = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(first, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates, all columns kept.

    The row with the smallest ``doc_id`` stays; ids may be missing (these
    rows come last) or repeated, as rows are told apart by a number of
    their own.  The numbered rows are stored, since they may be numbered
    differently when they are read again.

    The rows that stay are as many as the documents, so they are never
    gathered at the driver for a broadcast.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own")
    numbered = freeze(docs.select(whole, F.monotonically_increasing_id().alias("row")))
    texts = numbered.select(F.struct("own.doc_id", "row").alias("doc_id"), "own.text")
    rooted = _with_root(freeze(fingerprints(texts, words_per_shingle)))
    order = F.struct(F.col("doc_id.doc_id").isNull(), "doc_id.doc_id", "doc_id.row")
    stays = rooted.groupBy("root").agg(F.min(order).alias("first")).select("first.row")
    return numbered.join(stays.hint("shuffle_hash"), "row", "left_semi").select("own.*")
