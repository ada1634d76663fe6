"""The corpus operators as jobs over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``; ``data_dir`` holds the tables
``documents`` (doc_id, text, lang, ...), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm import (bpe, decontamination, exact_dedup, importance, katz, language_id, licenses, line_dedup,
                            main_text, ngram_resampling, phrases, simhash, warc)
from tillwright.sources.sinks import new_folder

#: Time given to the page with id 0; the others follow a second apart, as the table has no capture times.
FIRST_CAPTURE = 1_704_067_200
CAPTURE_SPAN = 10 * 365 * 86_400


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the words changed and the place."""
    return decontamination.benchmark_matches(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and index them by URL and time."""
    captured = F.timestamp_seconds(F.lit(FIRST_CAPTURE) + F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(CAPTURE_SPAN)))
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html", captured.alias("captured_at"))
    path = new_folder(spark, "archives")
    warc.write_archives(pages, path)
    index = warc.merge_index(warc.index_runs(spark, path))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *(c for c in index.columns if c not in first))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the documents."""
    docs = table(spark, data_dir, "documents")
    held_out = language_id.held_out(F.col("doc_id"), 3, 1)
    found = language_id.identify_languages(docs, language_id.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name or whose notices they carry; ``score`` is the best covered share of a notice."""
    found = licenses.license_notices(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        _joined(F.col("phrases.label")).alias("base_labels"),
        _joined(F.concat("phrases.label", "spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.covered"), F.lit(0.0)).alias("score"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level model in TOKENIZER_DIR and decode it again, as digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.encode_and_decode(table(spark, data_dir, "documents"), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz model learned from six sevenths of the documents."""
    held_out = language_id.held_out(F.col("doc_id"), 7, 2)
    scored = katz.score_texts(table(spark, data_dir, "documents"), ~held_out)
    first = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", held_out.alias("held_out"), *first, "vocabulary")


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw half of the documents by their likeness to those labelled good and not toxic."""
    good = table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return importance.resample(table(spark, data_dir, "documents"), good)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus, with at most one word changed."""
    return line_dedup.without_repeated_lines(table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are equal but for white space."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the longer documents, preferring words that are frequent in the benchmark."""
    return ngram_resampling.draw_like_target(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page's main text, with scores learned from the pages that mark their article."""
    pages = table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.learn_weights(pages))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in every language."""
    return phrases.collocations(table(spark, data_dir, "documents"))
