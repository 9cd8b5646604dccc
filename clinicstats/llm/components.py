"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.sources.tables import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b); the root is the smallest node reachable.

    Alternates two steps until no link moves: every node links its larger neighbours to
    its smallest one, then its smaller neighbours and itself.  Each step shuffles the links
    once, and their number never grows.  Each round is stored.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    of_node = Window.partitionBy("a")
    moved = True
    while moved:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.withColumn("least", F.least("a", F.min("b").over(of_node))).where("b > a")
        larger = larger.select(F.col("b").alias("a"), F.col("least").alias("b"), (F.col("least") != F.col("a")).alias("moved"))
        # One partitioning serves both the distinct links and each node's smallest neighbour.
        larger = larger.repartition("a").groupBy("a", "b").agg(F.max("moved").alias("moved"))
        smaller = larger.withColumn("least", F.min("b").over(of_node)).withColumn("other", F.col("b") != F.col("least"))
        # The link to the smallest neighbour stays the node's own; the others become their neighbour's.
        smaller = smaller.select(F.when(F.col("other"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("least").alias("b"), (F.col("moved") | F.col("other")).alias("moved"))
        links = cut_lineage(smaller, "links")
        moved = links.agg(F.max("moved")).first()[0]
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
