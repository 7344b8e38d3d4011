"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.config import shared_dir


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each node of the links (``a``, ``b``).

    Two nodes have the same root exactly when a path joins them.  Each round
    points every node at its smallest neighbour and then replaces all nodes by
    what they point at, so the graph shrinks until no link is left.  The number
    of rounds grows with the logarithm of the longest path when the numbers of
    neighbours are unrelated, as those of hashes are.  Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select("a", "b").checkpoint()
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = (both.groupBy("a").agg(F.min("b").alias("b"))
                  .select(F.col("a").alias("from"), F.least("a", "b").alias("to")).checkpoint())
        roots = (roots.join(points, roots["root"] == points["from"], "left")
                 .select("node", F.coalesce("to", "root").alias("root")).checkpoint())
        left = points.select(F.col("from").alias("a"), F.col("to").alias("new_a"))
        right = points.select(F.col("from").alias("b"), F.col("to").alias("new_b"))
        links = (links.join(left, "a").join(right, "b").where("new_a <> new_b")
                 .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                 .distinct().checkpoint())
    return roots
