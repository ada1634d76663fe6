"""Benchmark items that occur in documents, word for word or with a few words changed.

With an error budget of k words, an item is cut into k + 1 pieces; where it
occurs within the budget, one piece at least occurs unchanged.  So one pass of
an Aho-Corasick automaton over a document finds every place worth a closer
look, and Myers' bit-parallel edit distance decides there.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.texts import with_results

#: Share of an item's words that may be inserted, deleted or replaced.
ERROR_SHARE = 0.2
#: Characters of benchmark text sent to the workers at once; larger benchmarks take several passes.
BLOCK_CHARACTERS = 16_000_000

#: Scripts written without spaces, each letter of which is a word: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

_WORD = re.compile(rf"[^\W{UNSPACED}]+|(?!\W)[{UNSPACED}]")
_ASCII_WORD = re.compile(r"\w+")
_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()),
                               ("first_word", pa.int64()), ("last_word", pa.int64())]))


def words_of(text: str) -> list[str]:
    """Lower-case words; punctuation and white space don't count."""
    return (_ASCII_WORD if text.isascii() else _WORD).findall(text.lower())


def best_end(pattern: list[str], text: list[str]) -> tuple[int, int]:
    """Fewest edits between ``pattern`` and any run of ``text``, and the end of the first such run.

    Bit i of ``plus`` and ``minus`` says whether the distance grows or
    shrinks from pattern position i to i + 1, after Myers (1999).
    """
    m = len(pattern)
    full, top = (1 << m) - 1, 1 << (m - 1)
    at: dict[str, int] = {}
    for i, word in enumerate(pattern):
        at[word] = at.get(word, 0) | 1 << i
    plus, minus, edits = full, 0, m
    best = (m, 0)
    for end, word in enumerate(text, 1):
        same = at.get(word, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        rises = minus | ~(diagonal | plus) & full
        falls = plus & diagonal
        edits += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 & full, falls << 1 & full
        plus, minus = falls | ~((same | minus) | rises) & full, rises & (same | minus)
        if edits < best[0]:
            best = (edits, end)
    return best


class ItemSearch:
    """Finds a set of benchmark items, given as (id, text), in documents."""

    def __init__(self, items: list[tuple[int, str]], error_share: float = ERROR_SHARE):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            budget = int(len(words) * error_share)
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(f" {' '.join(words[a:b])} ", []).append((len(self.items), a))
            self.items.append((item_id, words, budget))
        self.matcher = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.matcher.add_word(piece, (len(piece), places))
        if pieces:
            self.matcher.make_automaton()

    def _regions(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Item number, first and last word of stretches that hold a piece with room for the rest of its item."""
        if not self.items:
            return
        starts = None
        found: dict[int, set[int]] = {}
        for end, (length, places) in self.matcher.iter(text):
            if starts is None:
                starts = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
            word = int(np.searchsorted(starts, end - length + 1))
            for item, offset in places:
                found.setdefault(item, set()).add(word - offset)
        for item, places in found.items():
            _, words, budget = self.items[item]
            first = last = None
            for place in sorted(places):
                a, b = max(0, place - budget), place + len(words) + budget
                if last is not None and a <= last:
                    last = b
                    continue
                if last is not None:
                    yield item, first, last
                first, last = a, b
            yield item, first, last

    def matches(self, text: str) -> list[dict[str, int]]:
        """The best occurrence of every item that ``text`` holds within its error budget."""
        words = words_of(text)
        best: dict[int, tuple[int, int, int]] = {}
        for item, a, b in self._regions(f" {' '.join(words)} "):
            _, pattern, budget = self.items[item]
            edits, end = best_end(pattern, words[a:b])
            if edits <= budget and edits < best.get(item, (budget + 1,))[0]:
                back = words[max(0, a + end - len(pattern) - budget):a + end][::-1]
                best[item] = (edits, a + end - best_end(pattern[::-1], back)[1], a + end - 1)
        return [{"item_id": self.items[i][0], "edits": e, "first_word": f, "last_word": l}
                for i, (e, f, l) in sorted(best.items())]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


@functools.lru_cache(maxsize=1)
def _search(items: tuple[tuple[int, str], ...], error_share: float) -> ItemSearch:
    return ItemSearch(items, error_share)


def _searched(docs: DataFrame, items: list[tuple[int, str]], error_share: float) -> DataFrame:
    """``docs`` as the struct ``row`` with its ``matches`` among ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(items))

    def run(texts: list[bytes]) -> dict[str, object]:
        search = _search(shared.value, error_share)
        return {"matches": pa.array([search.matches(t.decode()) for t in texts], _MATCHES)}
    return with_results(
        docs, run, "matches array<struct<item_id:long, edits:int, first_word:long, last_word:long>>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) found in documents.

    Returns a row per document and item found: ``doc_id``, ``item_id``,
    ``edits`` (words changed), ``first_word`` and ``last_word`` of the best
    occurrence.  Documents without a match have no row.  Items without a
    word match nothing; an item of few words has to match exactly.
    """
    texts = docs.select("doc_id", "text")
    found = [_searched(texts, block, error_share) for block in _blocks(benchmark)] or [
        _searched(texts.limit(0), [], error_share)]
    rows = functools.reduce(DataFrame.union, found)
    return rows.select("row.doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, all columns kept."""
    for block in _blocks(benchmark):
        docs = _searched(docs, block, error_share).where(F.size("matches") == 0).select("row.*")
    return docs
