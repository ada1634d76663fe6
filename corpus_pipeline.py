"""From raw documents to token ids: the stages a text corpus passes before training.

``run`` applies the stages in order.  Each stage's result is stored as
Parquet below the shared folder and read again by the next, so a lost
executor costs no more than the stage it was working on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillwright.llm import bpe, decontamination, exact_dedup, language_id, simhash
from tillwright.llm.queries import table
from tillwright.operators.ordering import freeze


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; learns from the documents' own labels."""
    return language_id.with_known_language(docs, language_id.learn_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    return decontamination.without_benchmark_items(docs, table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining documents: ``doc_id``, ``ids`` and the text decoded from them."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_language),
    ("exact dedup", distinct_texts),
    ("SimHash near-dedup", distinct_fingerprints),
    ("benchmark decontamination", no_benchmark_items),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents in ``sf_dir`` that pass every stage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = freeze(stage(spark, docs, sf_dir))
    return docs
