"""Connected components of large graphs, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.tables import settled


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (``a``, ``b``: longs): ``id`` and ``component``, its smallest node.

    Repeated links and loops do no harm; nodes without links to others may be absent. Every round first links the
    larger neighbours of each node to its smallest one, then the smaller ones. Both keep the components and soon
    turn each into a star around its smallest node (the alternating algorithm of Kiveris et al., 2014).
    """
    pairs = settled(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct())
    state = None
    while True:
        both = pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = settled(both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m")))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = settled(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        pairs = settled(small.distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = now
