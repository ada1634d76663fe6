"""The stages from documents to token ids, run on a few odd rows."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SPORT = "the team won the long game in the rain and the crowd sang until late in the night"
COOKING = "cut the onions and fry them in butter before you add the rice and the stock"
ITEM = "which of these four planets has the largest number of known moons today"


def test_each_stage_takes_effect(spark, tmp_path):
    rows = [(1, SPORT, "en"), (2, SPORT, "en"), (3, SPORT.upper(), "en"), (3, COOKING, "en"), (None, COOKING + " ", "en"),
            (4, f"{ITEM} and why", "en"), (5, None, None), (6, "12 !?", "en"), (7, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.decoded.strip()) for r in found) in (
        [(1, SPORT), (3, COOKING)], [(0, COOKING), (1, SPORT)])
    assert all(r.ids for r in found)
