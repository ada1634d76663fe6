"""The encoder gives the ids of the tokenizers library, and texts survive a round trip."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillwright.llm.bpe import ByteBpe, encode_and_decode

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def models():
    with open(FILE, encoding="utf-8") as f:
        return ByteBpe(f.read()), Tokenizer.from_file(FILE)


def test_any_text(models):
    own, library = models

    @settings(max_examples=400, deadline=None)
    @given(st.one_of(st.text(), st.text(alphabet="ab thein'slr\n\t é1!"), st.text(alphabet=" \n \x1cx").map(
        lambda t: t + "<|endoftext|>" + t)))
    def same(text):
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids).decode() == text
    same()


def test_pairs_fit_as_merging_says(models):
    own, _ = models
    for a, b in np.random.default_rng(0).integers(0, 3000, (3000, 2)).tolist():
        assert own.fits(a, b) == (own.merged(own.content[a] + own.content[b]) == [a, b])


def test_odd_rows(documents, odd_rows, models):
    found = encode_and_decode(documents(odd_rows), FILE).collect()
    texts = dict(odd_rows)
    assert len(found) == len(odd_rows)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.decoded == text
        assert row.ids == models[1].encode(text, add_special_tokens=False).ids
    assert encode_and_decode(documents([]), FILE).count() == 0
