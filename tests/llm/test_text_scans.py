"""Decontamination, languages, licences and resampling on texts made for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillwright.llm import decontamination, importance, language_id, licenses


def edits_in(pattern: list[str], text: list[str]) -> int:
    """Fewest edits between the pattern and any run of the text."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(pattern, 1):
        row, last = [i], row
        for j, y in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return min(row)


def test_benchmark_items_within_the_budget_are_found():
    r = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(r.choices(words, k=r.randint(1, 25)))) for i in range(30)]
    search = decontamination.ItemSearch(items)
    for _ in range(300):
        text = r.choices(words, k=r.randint(0, 40))
        if r.random() < 0.8:
            planted = r.choice(items)[1].split()
            for _ in range(r.randint(0, 5)):
                planted[r.randrange(len(planted)):][:1] = []
                planted[r.randrange(len(planted))] = r.choice(words)
            text[5:5] = planted
        expected = {i: e for i, t in items if (e := edits_in(t.split(), text)) <= int(len(t.split()) * 0.2)}
        found = search.matches("; ".join(text).upper())
        assert {m["item_id"]: m["edits"] for m in found} == expected
        for m in found:
            part = text[m["first_word"]:m["last_word"] + 1]
            assert edits_in(dict(items)[m["item_id"]].split(), part) == m["edits"]


def test_benchmark_items_in_text_without_spaces():
    search = decontamination.ItemSearch([(1, "水在什么温度下开始沸腾？"), (2, "which gas do plants take in")])
    assert decontamination.words_of("水在3月, été_1 ไป") == ["水", "在", "3", "月", "été_1", "ไ", "ป"]
    found = search.matches("昨天老师问我们水在什么温度下开始沸腾，没有人回答。")
    assert [(m["item_id"], m["edits"]) for m in found] == [(1, 0)]
    assert search.matches("昨天老师问我们为什么天空是蓝色的，没有人回答。") == []


def test_benchmark_in_blocks_and_odd_rows(spark, documents, odd_rows, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 1)
    benchmark = spark.createDataFrame(
        [(1, "cat sat on the MAT, by"), (2, None), (3, "?!"), (4, "words here long words here"), (None, "one")],
        "item_id long, text string")
    found = decontamination.benchmark_matches(documents(odd_rows), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {
        (1, 1, 0), (5, 1, 0), (6, 1, 0), (8, 4, 0), (2**62, None, 0)}
    left = decontamination.without_benchmark_items(documents(odd_rows), benchmark)
    assert left.columns == documents([]).columns
    assert sorted(r.doc_id for r in left.collect()) == [-3, 2, 3, 4, 7, 7, 9]
    assert decontamination.benchmark_matches(documents(odd_rows), benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_matches(documents([]), benchmark).count() == 0


def test_forward_backward_sums_over_all_paths(monkeypatch):
    np = language_id.np
    monkeypatch.setattr(language_id, "_CHAIN", 3)
    rng = np.random.default_rng(0)
    scores, step = rng.normal(size=(7, 2)), rng.normal(size=(2, 2))
    starts = np.array([1, 0, 0, 0, 1, 0, 0], dtype=bool)
    total, label, changes = 0.0, np.zeros((7, 2)), np.zeros((2, 2))
    for path in np.ndindex(*[2] * 7):
        inner = [(a, b) for a, b, s in zip(path, path[1:], starts[1:]) if not s]
        weight = np.exp(sum(scores[i, x] for i, x in enumerate(path)) + sum(step[p] for p in inner))
        total += weight
        for i, x in enumerate(path):
            label[i, x] += weight
        for p in inner:
            changes[p] += weight
    found = language_id.forward_backward(scores, starts, step)
    assert found[0] == pytest.approx(label / total)
    assert found[1] == pytest.approx(changes / total)


def test_languages(spark, documents, odd_rows, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = language_id.held_out(F.col("doc_id"), 3, 1)
    model = language_id.learn_languages(docs.where(~held_out))
    told = docs.where(held_out).where("length(text) > 200").join(language_id.identify_languages(docs, model), "doc_id")
    assert told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    mixed = model.word_languages([("the thing of and that with " * 5 + "und der die ist nicht mit " * 5).split()])
    names = [model.labels[i] for i in mixed.argmax(axis=1)]
    assert names[:25].count("en") > 22 and names[-25:].count("de") > 22

    found = language_id.identify_languages(documents(odd_rows), model).collect()
    assert len(found) == len(odd_rows)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {2, 3, 4, -3}
    assert all(0 <= r.score <= 1 for r in found)
    left = language_id.with_known_language(documents(odd_rows), model)
    assert left.columns == documents([]).columns and left.count() == len(odd_rows) - 4
    nothing = language_id.learn_languages(documents([]))
    assert {r.lang_pred for r in language_id.identify_languages(documents(odd_rows), nothing).collect()} == {"und"}


def test_copies_of_a_text_count_once_in_training(documents, monkeypatch):
    copied = [f"kopie nummer {i} van een tekst" for i in range(4)]
    rows = [(i, copied[i % 4], "nl") for i in range(800)] + [(i, f"text number {i} of many", "en") for i in range(800)]
    monkeypatch.setattr(language_id, "fit", sorted)
    sample = language_id.learn_languages(documents(rows), documents=40)
    assert [text for text, lang in sample if lang == "nl"] == copied
    assert 15 < sum(lang == "en" for _, lang in sample) < 70


def test_licence_phrases_and_notices(documents, odd_rows):
    part = "Permission is hereby granted free of charge to any person obtaining a copy of this software"
    rows = odd_rows + [
        (20, "See the GNU  General-Public License, the MIT license/MIT LICENSE. Mit License"),
        (21, "x " * 300 + "Licensed under the Apache License, Version 2.0."), (22, "This is licensed under CC BY-NC 4.0."),
        (23, part), (24, "gnu general public"), (25, f"{licenses.TEMPLATES[3][1]} and CC BY".replace("Software", "PROGRAM"))]
    found = {r.doc_id: r for r in licenses.license_notices(documents(rows)).collect()}
    places = {d: sorted(map(tuple, r.phrases)) for d, r in found.items() if r.phrases}
    assert places == {20: [("gpl", 2), ("mit", 7), ("mit", 9), ("mit", 11)], 21: [("apache", 303)], 22: [("cc-by", 4)],
                      25: [("cc-by", found[25].n_words - 2)]}
    assert {d: [s.label for s in r.spans] for d, r in found.items() if r.spans} == {
        21: ["apache-2.0"], 22: ["cc-by-nc"], 25: ["mit"]}
    assert found[21].spans[0].first_word == 300 and found[21].spans[0].last_word == 307
    assert (found[2].n_words, found[1].n_words, found[9].n_words) == (0, 10, 1)
    assert licenses.license_notices(documents([])).count() == 0


def test_resampling_prefers_the_target(documents, odd_rows):
    r = random.Random(6)
    good, bad = [f"g{i}" for i in range(50)], [f"b{i}" for i in range(50)]
    rows = [(100 + i, " ".join(r.choices(good if i % 2 else bad, k=60))) for i in range(200)]
    docs = documents(rows + odd_rows)
    target = docs.where("doc_id between 100 and 149 and doc_id % 2 = 1").select("doc_id")
    found = importance.resample(docs, target).collect()
    assert len(found) == len(rows) + len(odd_rows)
    assert sorted(x["rank"] for x in found) == list(range(1, len(found) + 1))
    assert sum(x.selected for x in found) == len(found) / 2
    chosen = [x.doc_id for x in found if x.selected and x.doc_id >= 150 and x.doc_id < 300]
    assert sum(d % 2 for d in chosen) > 0.95 * len(chosen) > 60
    assert importance.resample(documents([]), target).count() == 0
    assert importance.resample(docs, target.limit(0)).where("selected").count() == len(found) / 2
