"""Byte-pair encoding of texts by backtracking over longest token matches, and decoding.

A sequence of tokens is the exact result of the merges when each pair of
neighbours is: when merging the bytes of the two gives the same two again.
So the encoder takes the longest token at each position, looks up whether
it fits the token before it, and otherwise tries the next shorter one or
steps back.  A position it had to leave is never tried again, which keeps
the work linear.
"""

from __future__ import annotations

import functools
import json
import math
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillwright.llm.texts import map_texts

#: The words, numbers, marks and spaces into which byte-level models cut a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+", regex.V1)

#: Unicode white space.  A cut of SPLIT falls after every other character that white space follows.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNIT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Encoded pieces, and runs of them, that a worker remembers before it starts afresh.
REMEMBERED = 300_000


def _byte_of_character() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others follow from
    U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level model from the text of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        of = _byte_of_character()
        self.ids = {bytes(of[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        content = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {}
        for rank, (a, b) in enumerate(pairs):
            a, b = (bytes(of[c] for c in x) for x in (a, b))
            self.merges[self.ids[a], self.ids[b]] = (rank, self.ids[a + b])
        self.matcher = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if self.merged(token) == [i]:
                self.matcher.add_word(token.decode("latin-1"), (i, len(token)))
        self.matcher.make_automaton()
        self.left_edges, self.right_edges = self._edges(0), self._edges(1)
        self.content = content
        self.fitting: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.at_special = re.compile("|".join(f"({re.escape(t)})" for t in self.special)) if self.special else None
        lengths = np.zeros(max(content, default=0) + 2, dtype="int64")
        for i, token in content.items():
            lengths[i + 1] = len(token)
        self.offsets = np.cumsum(lengths)
        self.bytes = np.frombuffer(b"".join(content.get(i, b"") for i in range(len(lengths) - 1)), dtype="uint8")

    def merged(self, data: bytes) -> list[int]:
        """Apply the merges to ``data`` one by one, the earliest in the list first."""
        tokens = [self.ids[bytes([b])] for b in data]
        while True:
            found = [(self.merges[p][0], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self.merges]
            if not found:
                return tokens
            i = min(found)[1]
            tokens[i:i + 2] = [self.merges[tokens[i], tokens[i + 1]][1]]

    def _edges(self, side: int) -> dict[int, list[tuple[int, float]]]:
        """For each token its parts at one edge, from the byte up, each with the merge that takes it in."""
        edges = {self.ids[bytes([b])]: [(self.ids[bytes([b])], math.inf)] for b in range(256)}
        for pair, (rank, token) in self.merges.items():
            edges[token] = [*edges[pair[side]][:-1], (pair[side], rank), (token, math.inf)]
        return edges

    def fits(self, a: int, b: int) -> bool:
        """Whether ``b`` can follow ``a``: an entry of the pair table, made when first asked for.

        It can't when a part at the end of ``a`` and one at the start of
        ``b`` merge before either is taken into a larger part of its own
        token.  Of equal merges the one further left comes first.
        """
        if (fit := self.fitting.get((a, b))) is None:
            ends, starts = self.right_edges[a], self.left_edges[b]
            i = j = 0
            fit = True
            while fit and i < len(ends) and j < len(starts):
                (x, x_until), (y, y_until) = ends[i], starts[j]
                across = self.merges.get((x, y), (math.inf,))[0]
                fit = not (across < x_until and across <= y_until and across < math.inf)
                i, j = (i + 1, j) if x_until <= y_until else (i, j + 1)
            self.fitting[a, b] = fit
        return fit

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one piece of a text, to which the merges apply as a whole."""
        options: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end, (token, length) in self.matcher.iter(piece.decode("latin-1")):
            options[end - length + 1].append((token, length))
        tokens: list[int] = []
        starts: list[int] = []
        left: set[int] = set()
        at = 0
        while at < len(piece):
            while options[at]:
                token, length = options[at].pop()
                if at + length not in left and (not tokens or self.fits(tokens[-1], token)):
                    tokens.append(token)
                    starts.append(at)
                    at += length
                    break
            else:
                left.add(at)
                tokens.pop()
                at = starts.pop()
        return tokens

    def _piece(self, piece: str) -> bytes:
        if len(self.pieces) >= REMEMBERED:
            self.pieces.clear()
        made = self.pieces[piece] = array("i", self.encode_piece(piece.encode())).tobytes()
        return made

    def _unit(self, unit: str) -> bytes:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        made = self.known[unit] = b"".join(self.pieces.get(p) or self._piece(p) for p in SPLIT.findall(unit))
        return made

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; the strings of special tokens become those tokens."""
        parts = self.at_special.split(text) if self.at_special else [text]
        known, made = self.known.get, []
        for part in parts:
            if part in self.special:
                made.append(np.array([self.special[part]], dtype="int32").tobytes())
            elif part:
                made += [known(u) or self._unit(u) for u in _UNIT.findall(part)]
        return np.frombuffer(b"".join(made), dtype="int32")

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the tokens, copied from one table by their offsets."""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        return self.bytes[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()


@functools.lru_cache(maxsize=1)
def _model(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them again.

    ``tokenizer_file`` is a byte-level BPE model in the JSON format of the
    ``tokenizers`` library, read once where the query starts.  Returns one
    row per input row: ``doc_id``, ``ids`` and ``decoded``.  NULL and empty
    texts have no tokens and decode to an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(texts: list[bytes]) -> dict[str, object]:
        bpe = _model(model.value)
        ids = [bpe.encode(t.decode()) for t in texts]
        ends = np.cumsum([0, *map(len, ids)])
        return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                "decoded": pa.array([bpe.decode(i).decode("utf-8", "replace") for i in ids], pa.string())}

    return map_texts(docs, run, "ids array<int>, decoded string")
