"""Connected components of a link table as a few Spark joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.session import store


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two bigint columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` for each node that has a link.  Each round first points the
    larger neighbours of a node at its smallest neighbour, then the node and
    its smaller neighbours; the links stop changing once each points at its
    component's smallest node.  A round keeps at most as many rows as there
    are links, is written to the shared work folder, and groups with map-side
    minima, so a node with very many links is no burden.  Rows with a null
    end and links of a node to itself are left out; no links give no rows.
    """
    links = store(links.where("a is not null and b is not null and a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).groupBy("node").agg(F.min("component").alias("component"))
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .where("a <> b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = store(larger.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
            .select("l.a", "l.b").where("a <> b").distinct(), "links")
