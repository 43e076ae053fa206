"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a partial minimum per node and one join. No component is gathered in one
place, and the links of a node that very many others share are dealt to several tasks.
Each round is stored, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

#: Tasks that the rows of one key are dealt to when they learn their minimum.
KEY_PARTS = 32


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Self-links are ignored: a node that has no other link is not returned. Null ends are ignored.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")


def with_lowest(rows: DataFrame) -> DataFrame:
    """``rows(a, b, ...)`` with ``low``, the smallest b of all rows with the same a; rows with a null a go.

    A key's rows are dealt into KEY_PARTS by their b. The minimum is sent to the parts that occur.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(KEY_PARTS)).cast("int"))
    lowest = dealt.groupBy("a").agg(F.min("b").alias("low"), F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts"))
    present = F.filter(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1)), lambda part: F.getbit("parts", part) == 1)
    return dealt.join(lowest.select("a", "low", F.explode(present).alias("part")), ["a", "part"]).drop("part")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    is_lowest = F.col("b") == F.col("low")
    return with_lowest(edges).select(F.when(is_lowest, F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct()
