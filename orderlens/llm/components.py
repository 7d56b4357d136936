"""Connected components of a link table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import cut_lineage

TASK_LINKS = 500_000
"""Links a task handles; small link tables are not spread over more tasks than the cluster has cores."""

def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component)`` for every id in ``links``; ``component`` is the smallest id reachable from it.

    Alternates two rewrites of the link table until it no longer changes:
    every id passes its larger neighbours, then its smaller ones, on to its
    smallest neighbour. Links then form stars around each component's smallest
    id, after a number of steps logarithmic in the number of links. Minima are
    aggregated before the shuffle, and each step is a written table. Null ends,
    self links and repeated links have no effect; an empty table gives no rows.
    """
    edges = (links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b"))).distinct())
    edges = cut_lineage(edges, "links")
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, edges.count() // TASK_LINKS)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks)
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(smallest.select("a", F.col("m").alias("b"))).coalesce(tasks))
        edges = cut_lineage(small.distinct().coalesce(tasks), "links")
        # Done when every link ends at an id without a smaller neighbour.
        if edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
