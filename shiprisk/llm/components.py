"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); a component is named after its smallest node.

    Each round hangs a node's larger neighbours on the smallest of its neighbours and itself,
    then its smaller ones and the node itself on the smallest of them. Rounds go with the
    logarithm of the longest chain. The smallest neighbour is found by partial aggregation.
    The join that hands it to all links of a node is split by Spark where a node has very many.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "component-links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = moved.distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def joined_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (as from ``components``) after more ``links``, which may bring new nodes.

    Only the groups at both ends of the new links are gone through again.
    """
    names = groups.select(F.col("node").alias("end"), F.col("component").alias("name"))
    for side in ("a", "b"):
        links = links.join(names, F.col(side) == F.col("end"), "left").withColumn(side, F.coalesce("name", side)).drop("end", "name")
    above = components(links).select(F.col("node").alias("name"), F.col("component").alias("above"))
    known = groups.join(above, F.col("component") == F.col("name"), "left").select("node", F.coalesce("above", "component").alias("component"))
    new = above.join(groups, F.col("name") == F.col("node"), "left_anti")
    return written(known.unionByName(new.select(F.col("name").alias("node"), F.col("above").alias("component"))), "components")
