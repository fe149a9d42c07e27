"""Connected components of a graph of links, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from taskstream.workspace import stage


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """Per node of ``links`` (columns ``a``, ``b``, both long), the smallest node it is connected to.

    Returns ``node``, ``component``, one row per node that has a link. Nodes hand the smallest
    neighbour they know to their larger neighbours and then to their smaller ones, which turns
    every component into a star around its smallest node in a logarithmic number of rounds. A
    node with very many links costs one row per link in a join that Spark can split. Each round
    is written as a table, so a lost executor repeats one round at most. Self-links and repeated
    links are allowed; an empty table gives an empty result.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    edges = stage(edges, spark, name)
    before = None
    while True:
        # Larger neighbours of every node are linked to the smallest node around it.
        both = edges.unionAll(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        # A node and its smaller neighbours are linked to the smallest of them.
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (
            large.join(least, "v")
            .select(F.explode(F.array("v", "u")).alias("v"), F.col("m").alias("u"))
            .where("v <> u")
            .distinct()
        )
        edges = stage(small, spark, name)
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first())
        if state == before:
            break
        before = state
    roots = edges.select(F.col("u").alias("node")).distinct()
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )
