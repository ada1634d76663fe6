"""Exact duplicates of whole texts, found without a hot group ever meeting in one task.

Copies are combined in three steps: within each scan task (Spark's map-side
combine), then per digest and salt, then once more over the salts.  Each
step groups by the full text beside its digest, so two texts are never
taken for equal because of their hashes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.ordering import freeze

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = r"[\x20\x09-\x0D]+"

#: One above the largest id, and the number of ids with one more for NULL.
_ABOVE_IDS = Decimal(2**63)
_ID_SPAN = Decimal(2**64 + 1)


def _rank(n_points: Column, doc_id: Column) -> Column:
    """One number that is larger for longer texts, then for smaller ids.

    A single fixed-width number keeps the aggregation hash-based; a
    struct would make Spark sort whole texts instead.  A NULL id ranks last.
    """
    id_part = F.coalesce(F.lit(_ABOVE_IDS) - doc_id.cast("decimal(20,0)"), F.lit(Decimal(0)))
    return n_points.cast("decimal(10,0)") * F.lit(_ID_SPAN) + id_part


def _id_of(rank: Column) -> Column:
    id_part = rank % F.lit(_ID_SPAN)
    return F.when(id_part != 0, (F.lit(_ABOVE_IDS) - id_part).cast("long"))


def _grouped(docs: DataFrame, row: Column, salts: int) -> DataFrame:
    """The results of :func:`exact_duplicates` beside ``row``, a number that tells all rows of ``docs`` apart.

    Ids may be missing or repeated, so the row that stays is told by its
    number.  The numbers are stored with the digests, since rows may be
    numbered differently when they are read again.
    """
    texts = docs.select("doc_id", row.alias("row"), F.coalesce("text", F.lit("")).alias("_text"))
    texts = texts.select(
        "doc_id", "row", _rank(F.char_length("_text"), F.col("doc_id")).alias("_rank"),
        F.regexp_replace("_text", WHITESPACE, "").alias("_content"))
    keyed = texts.select(
        "doc_id", "row", "_rank", "_content",
        F.sha2("_content", 256).alias("text_sha256"),
        F.xxhash64("_content").alias("_check"))
    digests = freeze(keyed.drop("_content"))

    salted = (keyed
              .withColumn("_salt", F.pmod(F.xxhash64("_rank"), F.lit(salts)))
              .groupBy("text_sha256", "_salt", "_content")
              .agg(F.max("_rank").alias("_rank"), F.count(F.lit(1)).alias("_n")))
    groups = (salted.groupBy("text_sha256", "_content")
              .agg(F.max("_rank").alias("_rank"), F.sum("_n").alias("group_size"))
              .where("group_size > 1")
              .select("text_sha256", F.xxhash64("_content").alias("_check"), "_rank", "group_size"))
    of_rank = digests.groupBy("text_sha256", "_check", "_rank").agg(F.min("row").alias("_stays"))
    groups = groups.join(of_rank, ["text_sha256", "_check", "_rank"]).withColumnRenamed("_rank", "_first")

    found = digests.join(groups, ["text_sha256", "_check"], "left")
    alone = F.col("_stays").isNull()
    return found.select(
        "row", "doc_id", F.when(alone, F.col("doc_id")).otherwise(_id_of(F.col("_first"))).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("_stays"))).alias("kept"), "text_sha256")


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """The group of equal texts of every document.

    Texts are equal when they are identical without their white space.
    The row with the most code points in its original text stays, then the
    one with the smallest ``doc_id``.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document
    that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space).  NULL, empty and blank texts are equal to each
    other.  Exactly one row of each group is ``kept``, also where ids are
    NULL or several rows have the same one.
    """
    return _grouped(docs, F.monotonically_increasing_id(), salts).drop("row")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns kept."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own")
    numbered = freeze(docs.select(whole, F.monotonically_increasing_id().alias("row")))
    found = _grouped(numbered.select("own.doc_id", "own.text", "row"), F.col("row"), salts=16)
    gone = freeze(found.where(~F.col("kept")).select("row"))
    return numbered.join(gone, "row", "left_anti").select("own.*")
