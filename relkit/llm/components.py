"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.sources.store import write_and_read


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a long, b long); component is the
    smallest node that can be reached.

    Every round hooks each node to its smallest neighbour and contracts the links,
    until none is left; the number of open nodes at least halves each time.  Each
    round is written to the shared folder, so a lost executor costs one round."""
    links = write_and_read(spark, links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                           .where("a < b").distinct(), "links")
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    first = True
    while not links.isEmpty():
        hooks = write_and_read(spark, links.union(links.select("b", "a")).groupBy(F.col("a").alias("node"))
                               .agg(F.min("b").alias("near"))
                               .select("node", F.least("node", "near").alias("component")), "hooks")
        step = hooks.toDF("old", "new")
        if first:
            labels, first = hooks, False
        else:
            labels = write_and_read(spark, labels.join(step, labels.component == step.old, "left")
                                    .select("node", F.coalesce("new", "component").alias("component")), "labels")
        moved = (links.join(step.toDF("a", "new_a"), "a").join(step.toDF("b", "new_b"), "b")
                 .where("new_a != new_b"))
        links = write_and_read(spark, moved.select(F.least("new_a", "new_b").alias("a"),
                                                   F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
    return labels
