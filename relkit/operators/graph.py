"""Connected components of a graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.session import work_dir


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node in its component.

    nodes: (node); edges: (src, dst).  Minimum labels spread along the edges each
    round, and every node then takes the label of its label, so a chain needs few
    rounds.  Rounds go on until no label changes; each is checkpointed to the
    shared folder, so the plan stays short and a lost executor recomputes one
    round only."""
    work_dir(spark)
    both = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True))
    labels = nodes.select("node").distinct().withColumn("component", F.col("node")).checkpoint(eager=True)
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.min("component").alias("offer")))
        nxt = (labels.join(offered, "node", "left")
               .select("node", F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component")))
                       .alias("component"), (F.col("offer") < F.col("component")).alias("changed"))
               .checkpoint(eager=True))
        further = nxt.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = (nxt.select("node", "component").join(further, "component")
                  .select("node", F.col("further").alias("component")).checkpoint(eager=True))
        if nxt.where(F.col("changed")).limit(1).count() == 0:
            return labels
