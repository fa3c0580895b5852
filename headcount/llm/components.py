"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each pass moves every node to the smallest node that it or a neighbour points to, and then to
    where that one points, so the number of passes grows with the logarithm of the longest path.
    Only the number of changed nodes reaches the driver.
    """
    links = links.toDF("a", "b").where("a <> b")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    points = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).toDF("node", "to").checkpoint()
    while True:
        near = (both.join(points.toDF("b", "to"), "b").groupBy("a").agg(F.min("to").alias("near"))
                .withColumnRenamed("a", "node"))
        lower = points.join(near, "node").select("node", F.col("to").alias("was"), F.least("to", "near").alias("to")).checkpoint()
        # The smallest node that any of a node's followers has seen is passed on through the node itself.
        news = lower.groupBy(F.col("was").alias("node")).agg(F.min("to").alias("news"))
        lower = lower.join(news, "node", "left").select("node", "was", F.least("to", "news").alias("to"))
        jump = lower.select(F.col("node").alias("to"), F.col("to").alias("next"))
        moved = lower.join(jump, "to", "left").select("node", "was", F.least("to", "next").alias("to")).checkpoint()
        points = moved.select("node", "to")
        if moved.where("was <> to").isEmpty():
            return points.toDF("node", "component")
