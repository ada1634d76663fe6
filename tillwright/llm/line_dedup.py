"""Lines that repeat an earlier line of the corpus, exactly or with one word changed.

Two lines match when at most one word was inserted, deleted or replaced.
Deleting one word from each of two such lines, or from the longer one,
leaves the same words, so the search joins lines on hashes of these
variants instead of comparing lines with each other.

Two measures keep it small.  A line can only match another if the two
agree outside one third of their words, so only lines whose other two
thirds occur again get variants.  And lines with a common variant are not paired up:
each variant keeps the place of its earliest line, which is the only one
that matters for deciding what to remove.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.ordering import freeze
from tillwright.sources.sinks import new_folder

#: A place is doc_id * 2**31 + line number, which orders lines over the whole corpus.
_LINES = Decimal(2**31)
_FIRST_ID = Decimal(-(2**63))
#: White space that parts the words of a line.
_BLANKS = " \t\r\f\x0b"


def _place(doc_id: Column, line_no: Column) -> Column:
    shifted = doc_id.cast("decimal(20,0)") - F.lit(_FIRST_ID)
    return shifted * F.lit(_LINES) + line_no.cast("decimal(10,0)")


def _words(line: Column) -> Column:
    """Lower-case words of a line."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(line), "[\t\r\f\x0b]", " "), " "), "")


def _part_keys(words: Column, n: Column) -> Column:
    """Hashes of a line without one third of it, for partners as long as the line or one word longer or shorter.

    The longer of two lines one edit apart is cut into three parts.  The
    words before and after the part with the edit are the same in both, so
    they share the key that leaves this part out.
    """
    def keys(longer: Column) -> list[Column]:
        cuts = [F.floor(longer * i / 3).cast("int") for i in range(4)]
        return [F.xxhash64(longer, F.lit(i), F.slice(words, F.lit(1), a),
                           F.slice(words, n - (longer - b) + 1, longer - b))
                for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return F.array(*keys(n), *keys(n + 1))


def _variants(texts: DataFrame) -> DataFrame:
    """Hashed keys under which lines one edit apart meet: ``id``, ``place``, ``key``, ``whole``.

    For every position a line gives the words before and after it, which
    equal those of any line with another word there (``whole`` false), and
    the words before it and from it on, which equal those of a longer line
    that has one more word there (``whole`` true).  Running hashes over the
    words, counted from either end, keep the work linear in the line.
    """
    words = texts.select("id", "place", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    words = words.withColumns({
        "from_start": F.xxhash64("word", "at"),
        "from_end": F.xxhash64("word", F.col("n") - 1 - F.col("at"))})
    line = Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words = words.withColumns({
        "to_here": F.bit_xor("from_start").over(line),
        "after": F.bit_xor("from_end").over(line).bitwiseXOR(
            F.bit_xor("from_end").over(Window.partitionBy("id")))})
    before = F.col("to_here").bitwiseXOR(F.col("from_start"))
    from_here = F.col("after").bitwiseXOR(F.col("from_end"))

    def key(first: Column, rest: Column, size: Column, whole: bool) -> Column:
        return F.struct(F.xxhash64(first, rest, size).alias("key"), F.lit(whole).alias("whole"))
    n, none = F.col("n"), F.lit(0).cast("long")
    keys = F.array(key(before, F.col("after"), n - 1, False), key(before, from_here, n, True))
    at_end = F.when(F.col("at") == n - 1, F.array(key(F.col("to_here"), none, n, True))).otherwise(
        F.slice(keys, F.lit(1), F.lit(0)))
    return (words.select("id", "place", F.explode(F.concat(keys, at_end)).alias("v"))
            .select("id", "place", "v.key", "v.whole"))


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ by one inserted, deleted or replaced word, or not at all."""
    def agree(x: Column, y: Column) -> Column:
        same = F.zip_with(x, y, lambda p, q: p.eqNullSafe(q))
        first = F.array_position(same, F.lit(False))
        return F.when(first == 0, F.size(same)).otherwise(first - 1)
    longer = F.greatest(F.size(a), F.size(b))
    return ((F.abs(F.size(a) - F.size(b)) <= 1)
            & (agree(a, b) + agree(F.reverse(a), F.reverse(b)) >= longer - 1))


def _dealt_by_id(docs: DataFrame) -> DataFrame:
    """A stored copy of ``doc_id`` and ``text`` in buckets of ``doc_id``, so that joins on it leave the texts in place.

    Only a table of the catalog can have buckets.  Its entry is dropped
    at once; the files stay, as the returned DataFrame reads them.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "documents")
    name = "documents_" + path.rsplit("-", 1)[1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartition(buckets, "doc_id")
     .write.bucketBy(buckets, "doc_id").option("path", path).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def _lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The words of the lines at each ``place``: ``place``, ``words``."""
    place = F.col("place")
    wanted = places.select(
        (F.floor(place / F.lit(_LINES)) + F.lit(_FIRST_ID)).cast("long").alias("doc_id"),
        F.struct("place", (place % F.lit(_LINES)).cast("int").alias("line_no")).alias("at"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("at").alias("wanted"))
    # The array around the lines gives them a name, so that each text is split once and not for every line.
    found = F.transform(F.array(F.split("text", "\n")), lambda lines: F.transform("wanted", lambda at: F.struct(
        at["place"].alias("place"), F.get(lines, at["line_no"]).alias("line"))))
    return (docs.select("doc_id", "text").join(wanted, "doc_id").select(F.inline(F.flatten(found)))
            .where(F.btrim("line", F.lit(_BLANKS)) != "").select("place", _words(F.col("line")).alias("words")))


def repeated_lines(docs: DataFrame, min_words: int = 4) -> DataFrame:
    """Lines that have an earlier match in the corpus: ``doc_id``, ``line_no``.

    Earlier means a smaller ``doc_id``, then a smaller line number.  Case
    and the width of white space are ignored.  Lines of fewer than
    ``min_words`` words match only exactly, since one word is too much of
    them; blank lines never match.
    """
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line"))
    n = F.size("words")
    # Blank lines are told by the line itself: a filter on the words would cut each line into words twice.
    stored = freeze(lines.where(F.btrim("line", F.lit(_BLANKS)) != "")
                    .select("doc_id", "line_no", _words(F.col("line")).alias("words"))
                    .select("doc_id", "line_no", F.xxhash64("words").alias("id"), F.hash("words").alias("id2"),
                            F.when(n >= min_words, _part_keys(F.col("words"), n)).alias("parts")))
    place = _place(F.col("doc_id"), F.col("line_no"))
    part_keys = [f"part{i}" for i in range(6)]
    distinct = freeze(stored.groupBy("id", "id2").agg(
        F.min(place).alias("place"), F.count(F.lit(1)).alias("n"),
        *(F.min(F.get("parts", F.lit(i))).alias(c) for i, c in enumerate(part_keys))))

    parts = distinct.where("part0 is not null").select("place", F.explode(F.array(*part_keys)).alias("part"))
    shared = freeze(parts.groupBy("part").count().where("count > 1").select("part"))
    candidates = parts.join(shared, "part", "left_semi").select("place").distinct()
    texts = freeze(_lines_at(docs, candidates).groupBy(F.xxhash64("words").alias("id"))
                   .agg(F.min("place").alias("place"), F.first("words").alias("words")))

    variants = freeze(_variants(texts))
    lacking = F.min(F.when(~F.col("whole"), F.col("place")))
    whole = F.min(F.when(F.col("whole"), F.col("place")))
    firsts = (variants.groupBy("key").agg(lacking.alias("lacking_at"), whole.alias("whole_at"))
              .where("lacking_at is not null"))
    partner = F.when(F.col("whole"), F.col("lacking_at")).otherwise(F.least("lacking_at", "whole_at"))
    earlier = (variants.join(firsts, "key").withColumn("partner", partner)
               .where("partner < place").groupBy("id").agg(F.min("partner").alias("partner")))
    other = texts.select(F.col("place").alias("partner"), F.col("words").alias("other"))
    near = freeze(texts.join(earlier, "id").join(other, "partner")
                  .where(_one_edit_apart(F.col("words"), F.col("other"))).select("id", "partner"))

    first = (distinct.join(near, "id", "left").where("n > 1 or partner is not null")
             .select("id", "id2", F.coalesce("partner", "place").alias("first_place")))
    return (stored.join(first, ["id", "id2"]).where(place > F.col("first_place"))
            .select("doc_id", "line_no"))


def without_repeated_lines(docs: DataFrame, min_words: int = 4) -> DataFrame:
    """Each document's text without the lines that repeat an earlier line.

    Returns ``doc_id``, ``text`` (the lines that stay, in order; an empty
    text where none does or the text is NULL), ``n_lines`` and
    ``n_removed``.  Rows that repeat a ``doc_id`` lose the same lines;
    rows without a ``doc_id`` are returned whole.
    """
    docs = _dealt_by_id(docs)
    removed = freeze(repeated_lines(docs, min_words).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")))
    joined = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(removed, "doc_id", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains(F.col("gone"), i))
    return joined.select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
