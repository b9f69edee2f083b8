"""Connected components of an undirected graph given as an edge table.

Two steps alternate until no edge changes. The first links every larger
neighbour of a node to the node's smallest neighbour, the second does so for the
smaller neighbours. Paths halve, so even a long chain needs few rounds, and in
the end every node hangs on the smallest id of its component. Each step is an
aggregation and a join on the node key, and is written as a table, so the lineage
stays one step long; a join with a written table can split a node of many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import StepTables


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node on at least one edge; the component is its smallest node."""
    steps = StepTables(edges.sparkSession)
    given = edges.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")).where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    given = StepTables(edges.sparkSession).write(given.distinct())
    links, before = given.where("high > low"), None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("first"))
        smallest = steps.write(smallest.select("node", F.least("node", "first").alias("first")))
        larger = steps.write(links.join(smallest, F.col("low") == F.col("node")).select("high", F.col("first").alias("low")).distinct())
        smallest = steps.write(larger.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("first")))
        smaller = larger.join(smallest, F.col("high") == F.col("node")).where(F.col("low") > F.col("first")).select(F.col("low").alias("high"), F.col("first").alias("low"))
        links = steps.write(smaller.unionByName(smallest.select(F.col("node").alias("high"), F.col("first").alias("low"))).distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        steps.keep_last()
        if state == before:
            break
        before = state
    roots = given.select(F.col("low").alias("node")).unionByName(given.select(F.col("high").alias("node"))).distinct()
    hanging = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return roots.join(hanging, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component, size`` for every node on at least one edge."""
    labels = StepTables(edges.sparkSession).write(component_labels(edges, src, dst))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
