"""Connected components of a link table, by alternating star contraction.

Each pass moves links towards the smallest vertex that a vertex can see, which needs about
log(n) passes for long chains and two or three for groups of copies. Links, vertices and
labels stay in distributed tables; a vertex with very many links is combined before its
shuffle and its join can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label the vertices of ``links`` (columns a and b) with the smallest vertex they reach.

    Returns (vertex, component) for each vertex that has a link to another one. Links with a
    null end and links of a vertex to itself are ignored; an empty table gives no rows.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("pair"))
                 .select("pair.*").where("a <> b").distinct())
        pairs = stored(small)
        inner = pairs.select(F.col("a").alias("b"))
        if pairs.join(inner, "b", "left_semi").isEmpty() and pairs.groupBy("a").count().where("count > 1").isEmpty():
            break
    roots = pairs.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)
