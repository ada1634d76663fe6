"""Languages of very long texts and very long words."""

from __future__ import annotations

import random

import pytest

from tillwright.llm import language_id


@pytest.fixture(scope="module")
def model():
    r = random.Random(3)
    words = {"en": "the of and that with house water which".split(), "de": "und der die nicht mit haus wasser".split()}
    return language_id.fit([(" ".join(r.choices(words[lang], k=30)), lang) for lang in words for _ in range(20)])


@pytest.mark.parametrize("n", [600, 640, 700, 1300])
def test_parts_of_a_long_text_give_what_the_whole_gives(model, monkeypatch, n):
    r = random.Random(n)
    words = r.choices("the of und der house wasser mit w q xy".split(), k=n)
    whole = model.word_languages([words]).sum(axis=0)
    assert model.predict([" ".join(words)])[1][0] == pytest.approx(whole.max() / n)
    monkeypatch.setattr(language_id, "BLOCK_WORDS", language_id._CHAIN)
    assert model.long_text_languages(words) == pytest.approx(whole)
    texts = ["the house", " ".join(words), "und der", "", "12"]
    labels, scores = model.predict(texts)
    assert labels[0::2] == ["en", "de", "und"] and labels[3] == "und"
    assert scores[1] == pytest.approx(whole.max() / n)


def test_every_letter_of_a_long_word_counts():
    start = "ab" * 40
    assert sorted(language_id.features_of(start + "cdcd", {})) != sorted(language_id.features_of(start + "dcdc", {}))
    r = random.Random(5)
    # Made-up text without spaces: both languages start alike and differ after 60 letters.
    samples = [("xy" * 30 + "".join(r.choices(letters, k=30)), lang)
               for lang, letters in (("a1", "abcde"), ("b1", "fghij")) for _ in range(30)]
    model = language_id.fit(samples)
    assert model.predict(["xy" * 30 + "edcbaedcba", "xy" * 30 + "jihgfjihgf"])[0] == ["a1", "b1"]
    assert model.predict(["ab" * 500_000])[0] == ["a1"]
