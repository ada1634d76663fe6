"""Languages of texts, word by word, with a linear-chain conditional random field.

A word's scores come from its affixes, its character n-grams and a lexicon
of frequent words; transitions between the languages of neighbouring words
are learned too.  Forward-backward gives each word a probability per language
in view of its neighbours, so a text may switch languages.  Training texts
have one language each, so the field is trained on sequences in which short
stretches of different languages alternate.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.texts import with_results

#: Labelled documents per language that the model is fitted on, about.
TRAINING_DOCUMENTS = 120
#: Label of texts without a letter.
UNDETERMINED = "und"

FEATURES = 1 << 16
LEXICON_WORDS = 300
STRETCH = 20
ROUNDS = 25
#: Words whose features a worker remembers before it starts afresh.
REMEMBERED = 300_000

_WORD = re.compile(r"[^\W\d_]+")
_CHAIN = 128
#: Words that are labelled at once, about; a multiple of _CHAIN.
BLOCK_WORDS = 400 * _CHAIN


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _blocks(texts: list[str]) -> Iterator[tuple[list[int], list[list[str]]]]:
    """The words of all texts that have a letter, in blocks: positions of texts, and their words.

    A block has fewer than ``BLOCK_WORDS`` words, or a single text.
    """
    owners: list[int] = []
    held: list[list[str]] = []
    size = 0
    for i, text in enumerate(texts):
        words = words_of(text)
        if not any(c.isalpha() for w in words for c in w):
            continue
        if held and size + len(words) >= BLOCK_WORDS:
            yield owners, held
            owners, held, size = [], [], 0
        owners.append(i)
        held.append(words)
        size += len(words)
    if held:
        yield owners, held


def features_of(word: str, lexicon: dict[str, int]) -> Iterator[int]:
    """Hashed features of a word: affixes, its place in the lexicon, and all letter pairs and triples."""
    n = len(word)
    names = [f"{word[:k]}*" for k in (2, 3) if n > k] + [f"*{word[-k:]}" for k in (2, 3) if n > k]
    if word in lexicon:
        names.append(f"#{lexicon[word]}")
        names.append(f"={word}")
    marked = f"<{word}>"
    parts = (marked[i:i + k] for k in (2, 3) for i in range(n + 3 - k))
    return (zlib.crc32(x.encode()) % FEATURES for x in chain(names, parts))


def _softmax_weights(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=-1, keepdims=True))


def _columns(scores: np.ndarray, starts: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of labels and starts of sequences in columns of ``_CHAIN`` words, and weights of transitions."""
    n, k = scores.shape
    columns = -(-n // _CHAIN)
    emit = np.ones((columns * _CHAIN, k))
    emit[:n] = _softmax_weights(scores)
    fresh = np.ones(columns * _CHAIN, dtype=bool)
    fresh[:n] = starts
    move = np.exp(step - step.max())
    move /= move.sum(axis=1, keepdims=True).max()
    return emit.reshape(columns, _CHAIN, k), fresh.reshape(columns, _CHAIN), move


def _matrix(emit: np.ndarray, fresh: np.ndarray, move: np.ndarray, t: int) -> np.ndarray:
    """Transition into word ``t`` of every column."""
    return np.where(fresh[:, t, None, None], 1.0 / len(move), move) * emit[:, t, None, :]


def _products(emit: np.ndarray, fresh: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Each column's product of transitions, up to a factor."""
    product = np.broadcast_to(np.eye(len(move)), (len(emit), *move.shape))
    for t in range(_CHAIN):
        product = product @ _matrix(emit, fresh, move, t)
        product = product / product.sum(axis=(1, 2), keepdims=True)
    return product


def forward_backward(scores: np.ndarray, starts: np.ndarray, step: np.ndarray, before_first: np.ndarray | None = None,
                     after_last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label per word, and expected label changes, over many sequences at once.

    ``scores`` (words x labels) holds sequences one after the other,
    ``starts`` marks their first words, ``step`` scores the transitions.
    All words form one chain that is cut into columns of equal length: the
    columns' products of transition matrices are made side by side, joined
    one after the other, and used to fill in the columns side by side.
    ``before_first`` and ``after_last`` weigh the labels by the words around
    a part of a sequence, whose length must then fill its columns.
    """
    n, k = scores.shape
    emit, fresh, move = _columns(scores, starts, step)
    columns = len(emit)
    product = _products(emit, fresh, move)
    into, out = np.empty((columns, k)), np.empty((columns, k))
    v = np.full(k, 1.0 / k) if before_first is None else before_first
    for c in range(columns):
        into[c] = v
        v = v @ product[c]
        v = v / v.sum()
    v = np.ones(k) if after_last is None else after_last
    for c in range(columns - 1, -1, -1):
        out[c] = v
        v = product[c] @ v
        v = v / v.sum()
    before = np.empty((_CHAIN, columns, k))
    ahead = np.empty((_CHAIN, columns, k))
    v = into
    for t in range(_CHAIN):
        before[t] = v
        v = (v[:, None, :] @ _matrix(emit, fresh, move, t))[:, 0]
        v = v / v.sum(axis=1, keepdims=True)
    v = out
    for t in range(_CHAIN - 1, -1, -1):
        ahead[t] = v
        v = (_matrix(emit, fresh, move, t) @ v[:, :, None])[:, :, 0]
        v = v / v.sum(axis=1, keepdims=True)
    before, ahead = (x.transpose(1, 0, 2).reshape(-1, k)[:n] for x in (before, ahead))
    emit, fresh = emit.reshape(-1, k)[:n], fresh.reshape(-1)[:n]
    after = ahead * emit
    reached = np.where(fresh[:, None], 1.0 / k, before @ move)
    label = reached * after
    label /= label.sum(axis=1, keepdims=True)
    inner = ~fresh
    scale = np.einsum("ni,ij,nj->n", before[inner], move, after[inner])
    changes = move * ((before[inner] / scale[:, None]).T @ after[inner])
    return label, changes


@dataclass
class LanguageModel:
    """Weights of the field; ``labels`` are the languages in the order of the columns."""

    labels: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    step: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)
    scored: np.ndarray | None = field(default=None, repr=False)

    def _rows(self, words: list[str]) -> np.ndarray:
        """Scores of words, looked up by type."""
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if self.scored is None or len(self.known) + len(new) > len(self.scored):
            new = list(dict.fromkeys(words))
            self.known = {}
            self.scored = np.empty((max(REMEMBERED, 2 * len(new)), len(self.labels)), dtype="float32")
        if new:
            flat, ends = _flat_features(new, self.lexicon)
            first = len(self.known)
            # Label by label, as very long words have very many features.
            for label, weights in enumerate(np.ascontiguousarray(self.weights.T)):
                self.scored[first:first + len(new), label] = np.add.reduceat(weights[flat], ends[:-1])
            self.known.update(zip(new, range(first, first + len(new))))
        return self.scored[np.fromiter(map(self.known.__getitem__, words), dtype="int64", count=len(words))]

    def word_languages(self, texts: list[list[str]]) -> np.ndarray:
        """Probability of each language for every word of texts given as words."""
        words = [w for t in texts for w in t]
        starts = np.zeros(len(words), dtype=bool)
        starts[np.cumsum([0, *(len(t) for t in texts if t)])[:-1]] = True
        return forward_backward(self._rows(words).astype("float64"), starts, self.step)[0]

    def long_text_languages(self, words: list[str]) -> np.ndarray:
        """Sum of the probabilities of each language over the words of one text, held in parts of ``BLOCK_WORDS``.

        What the words before and after a part say about its ends is worked
        out first, so the parts give what the whole text would.
        """
        parts = [(words[i:i + BLOCK_WORDS], np.arange(i, min(i + BLOCK_WORDS, len(words))) == 0)
                 for i in range(0, len(words), BLOCK_WORDS)]
        k = len(self.labels)
        before, products = [np.full(k, 1.0 / k)], []
        for part, starts in parts:
            products.append(_products(*_columns(self._rows(part).astype("float64"), starts, self.step)))
            v = before[-1]
            for product in products[-1]:
                v = v @ product
                v = v / v.sum()
            before.append(v)
        after, total = np.ones(k), np.zeros(k)
        for (part, starts), first, columns in zip(parts[::-1], before[-2::-1], products[::-1]):
            scores = self._rows(part).astype("float64")
            total += forward_backward(scores, starts, self.step, first, after)[0].sum(axis=0)
            for product in columns[::-1]:
                after = product @ after
                after = after / after.sum()
        return total

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of most words of each text, weighted by probability, and its share."""
        labels, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not self.labels:
            return labels, scores
        total, words = np.zeros((len(texts), len(self.labels))), np.zeros(len(texts))
        for owners, held in _blocks(texts):
            if len(held[0]) > BLOCK_WORDS:
                total[owners[0]], words[owners[0]] = self.long_text_languages(held[0]), len(held[0])
                continue
            sizes = np.array([len(w) for w in held])
            np.add.at(total, owners, np.add.reduceat(self.word_languages(held), np.cumsum(sizes) - sizes, axis=0))
            np.add.at(words, owners, sizes)
        for i in np.flatnonzero(words):
            best = int(total[i].argmax())
            labels[i], scores[i] = self.labels[best], min(1.0, float(total[i, best] / words[i]))
        return labels, scores


def _flat_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    flat, ends = array("q"), [0]
    for word in words:
        flat.extend(features_of(word, lexicon))
        ends.append(len(flat))
    return np.array(flat), np.array(ends)


def fit(samples: list[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Fit the field to (text, language) pairs by gradient ascent on its likelihood."""
    labels = sorted({lang for _, lang in samples})
    samples = sorted((labels.index(lang), words_of(text)) for text, lang in samples)
    counts = [Counter() for _ in labels]
    stretches = []
    for lang, words in samples:
        counts[lang].update(words)
        stretches += [(lang, words[i:i + STRETCH]) for i in range(0, len(words), STRETCH)]
    lexicon: dict[str, int] = {}
    for lang, c in enumerate(counts):
        for word, n in c.most_common(LEXICON_WORDS):
            if all(n > 2 * other[word] for other in counts if other is not c):
                lexicon[word] = lang
    if not stretches:
        return LanguageModel([], {}, np.zeros((FEATURES, 0)), np.zeros((0, 0)))
    order = np.random.default_rng(seed).permutation(len(stretches))
    stretches = [stretches[i] for i in order]

    types: dict[str, int] = {}
    rows = np.array([types.setdefault(w, len(types)) for _, s in stretches for w in s])
    truth = np.array([lang for lang, s in stretches for _ in s])
    starts = np.zeros(len(rows), dtype=bool)
    starts[::50 * STRETCH] = True
    flat, ends = _flat_features(list(types), lexicon)
    owner = np.repeat(np.arange(len(types)), np.diff(ends))

    k = len(labels)
    weights, step = np.zeros((FEATURES, k)), np.zeros((k, k))
    seen_w, seen_s = np.full_like(weights, 1e-6), np.full_like(step, 1e-6)
    actual = np.eye(k)[truth]
    pairs = np.zeros((k, k))
    np.add.at(pairs, (truth[:-1][~starts[1:]], truth[1:][~starts[1:]]), 1)
    for _ in range(ROUNDS):
        scores = np.add.reduceat(weights[flat], ends[:-1], axis=0)[rows]
        expected, changes = forward_backward(scores, starts, step)
        wrong = actual - expected
        by_type = np.stack([np.bincount(rows, wrong[:, j], len(types)) for j in range(k)], axis=1)
        up = np.stack([np.bincount(flat, by_type[owner, j], FEATURES) for j in range(k)], axis=1) - 0.1 * weights
        up_step = pairs - changes - 0.1 * step
        seen_w += up ** 2
        seen_s += up_step ** 2
        weights += 0.3 * up / np.sqrt(seen_w)
        step += 0.3 * up_step / np.sqrt(seen_s)
    return LanguageModel(labels, lexicon, weights.astype("float32"), step)


def learn_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model to the ``text`` and ``lang`` of ``labelled``.

    Of each language about ``documents`` different texts are used, picked
    by a hash, so frequent languages don't crowd out rare ones and the
    sample brought to one machine stays small at any input size.  Copies of
    a text count once: a language made up mostly of copies is learned too.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    digest = F.xxhash64("text")
    different = labelled.select("lang", digest.alias("digest")).distinct()
    sizes = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not sizes:
        return fit([])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, documents / n))])
    picked = F.pmod(digest, F.lit(2**53)) < share[F.col("lang")] * 2.0**53
    return fit([tuple(r) for r in labelled.where(picked).distinct().collect()])


def _labelled(docs: DataFrame, model: LanguageModel) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[bytes]) -> dict[str, object]:
        labels, scores = shared.value.predict([t.decode() for t in texts])
        return {"lang_pred": labels, "score": scores}
    return with_results(docs, run, "lang_pred string, score double")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every whole text: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the mean probability of that language over the text's
    words.  Texts that are NULL or have no letter are ``und`` with score 0,
    and so is every text if the model has learned no language.
    """
    return _labelled(docs.select("doc_id", "text"), model).select("row.doc_id", "lang_pred", "score")


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without those whose language is undetermined, all columns kept."""
    return _labelled(docs, model).where(F.col("lang_pred") != UNDETERMINED).select("row.*")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the given fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
