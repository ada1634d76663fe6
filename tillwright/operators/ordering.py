"""Global row numbering and running sums without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY k)`` with no partition key makes Spark move
every row into one task.  Here the rows are range-partitioned on the
full sort key (tie-breakers included), sorted within each partition and
stamped with ``monotonically_increasing_id``, whose upper bits are the
partition index and lower bits the position inside it.  That result is
stored (see :func:`freeze`), because range bounds come from sampling and
a recomputation could move rows between partitions.  A per-partition row count, at most
one row per partition, then gives each partition its offset.

The offsets table has exactly as many rows as there are range
partitions, a number this module chooses, so broadcasting it is safe at
any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.sources.sinks import new_folder

_POS = "_tw_pos"
_PART = "_tw_part"
_LOCAL = "_tw_local"
_LOW_BITS = (1 << 33) - 1


def _partition_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and read it back.

    The stored copy cuts the lineage like a checkpoint, but is written
    compressed and column by column, which is several times cheaper than
    serialising rows.
    """
    path = new_folder(df.sparkSession, "frozen")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, order: Sequence[Column], name: str,
                running: Sequence[tuple[str, str]] = (),
                partitions: int | None = None,
                total: str | None = None,
                keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``name`` = 1..n in ``order`` and optional running sums.

    ``order`` must make rows distinct, or identical rows take consecutive
    numbers in any order.  ``running`` lists ``(column, output)`` pairs;
    each output is the sum of ``column`` over rows 1..own number.
    ``total`` names an optional column holding the number of rows n.
    ``keep`` lists the columns of the result; those that only serve the
    order are then not stored.
    """
    n = _partition_count(df, partitions)
    stamped = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn(_POS, F.monotonically_increasing_id()))
    if keep:
        stamped = stamped.select(*keep, _POS)
    frozen = freeze(stamped).withColumns({
        _PART: F.shiftright(F.col(_POS), 33).cast("int"),
        _LOCAL: F.col(_POS).bitwiseAND(F.lit(_LOW_BITS)),
    })

    aggs = [F.count(F.lit(1)).alias("_tw_n")]
    aggs += [F.sum(c).alias(f"_tw_total_{i}") for i, (c, _) in enumerate(running)]
    per_part = frozen.groupBy(_PART).agg(*aggs)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PART,
        F.coalesce(F.sum("_tw_n").over(before), F.lit(0)).alias("_tw_off"),
        *[F.sum(f"_tw_total_{i}").over(before).alias(f"_tw_off_{i}")
          for i in range(len(running))],
        F.sum("_tw_n").over(Window.partitionBy()).alias("_tw_all"),
    )

    out = frozen.join(F.broadcast(offsets), _PART)
    out = out.withColumn(name, (F.col("_tw_off") + F.col(_LOCAL) + 1).cast("long"))
    if running:
        within = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        for i, (c, alias) in enumerate(running):
            local_sum = F.sum(c).over(within)
            prior = F.col(f"_tw_off_{i}")
            out = out.withColumn(alias, F.when(prior.isNull(), local_sum).otherwise(prior + local_sum))
    if total:
        out = out.withColumn(total, F.col("_tw_all").cast("long"))
    drop = [_POS, _PART, _LOCAL, "_tw_off", "_tw_all"] + [f"_tw_off_{i}" for i in range(len(running))]
    return out.drop(*drop)


#: Parts into which :func:`values_at_ranks` cuts a range of values per pass.
_PARTS = 2048


def values_at_ranks(df: DataFrame, series: Sequence[Column], wanted: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Exact order statistics of long columns without sorting.

    ``wanted`` lists ``(index into series, rank)``, ranks starting at 1.
    Returns for each the value at that rank and how many values are
    smaller.  NULLs don't take part.  Each pass counts the values per part
    of the ranges that still hold a wanted rank, and keeps the part with it:
    a range of 63 bits, the largest allowed, takes six passes.  ``df``
    should be stored.
    """
    if not wanted:
        return []
    limits = df.agg(*[f(c) for c in series for f in (F.min, F.max)]).first()
    found = {w: (limits[2 * w[0]], limits[2 * w[0] + 1], 0) for w in wanted}
    while ranges := sorted({(s, lo, hi) for (s, _), (lo, hi, _) in found.items() if lo < hi}):
        width = [(hi - lo) // _PARTS + 1 for _, lo, hi in ranges]
        places = [F.when(series[s].between(lo, hi), F.struct(
            F.lit(i).alias("range"), F.call_function("div", series[s] - F.lit(lo), F.lit(w)).alias("part")))
            for i, ((s, lo, hi), w) in enumerate(zip(ranges, width))]
        counts: list[list[tuple[int, int]]] = [[] for _ in ranges]
        for place, n in (df.select(F.explode(F.array_compact(F.array(*places))).alias("place"))
                         .groupBy("place").count().collect()):
            counts[place["range"]].append((place["part"], n))
        for (s, rank), (lo, hi, below) in found.items():
            if lo == hi:
                continue
            i = ranges.index((s, lo, hi))
            for part, n in sorted(counts[i]):
                if below + n >= rank:
                    break
                below += n
            start = lo + part * width[i]
            found[s, rank] = (start, min(hi, start + width[i] - 1), below)
    return [(found[w][0], found[w][2]) for w in wanted]
