"""Connected components of a graph given as links, by repeated star contraction.

In turns, every node hands its larger neighbours, then all its smaller
ones, over to the smallest node it knows, until each component is a star
around its smallest node.  Each turn is an aggregation and a join, so
neither a component nor the graph has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.ordering import freeze


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (``u``, ``v``) with ``least``, the smallest of ``u`` and its ``v``."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u").select("u", "v", F.least("u", "m").alias("least"))


def _contract(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    stars = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
    smaller = _with_least(stars)
    return (smaller.select("u", "least").union(smaller.select("v", "least"))
            .toDF("u", "v").where("u <> v").distinct())


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its smallest node.

    ``links`` has two long columns.  Repeated links, links to oneself and
    either direction are all right.  Nodes without a link to another are
    not returned.
    """
    u, v = links.columns
    links = freeze(links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u <> v").distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        state = now
        links = freeze(_contract(links))
