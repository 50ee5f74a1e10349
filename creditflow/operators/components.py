"""Connected components of a link table, with rounds that grow with the logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.session import ensure_checkpoint_dir


def _store(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and hide how it was partitioned.

    A join with a freshly shuffled copy on both sides is one whose hot
    partitions adaptive execution can split; a side that still counts as
    partitioned by the join key would keep each hot key in one task.
    """
    stored = df.checkpoint()
    return stored.select(*[(F.col(c) + F.lit(0)).alias(c) for c in stored.columns])


def _least_link(edges: DataFrame) -> DataFrame:
    return _store(edges.groupBy("hi").agg(F.min("lo").alias("least")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (two integer columns); component is its least node.

    Alternates two steps on edges (hi, lo): each edge moves its lower end to
    the least node that end links to, then every node hands its lower
    neighbours to the least of them.  Both keep components whole and shorten
    chains geometrically, so the loop runs until nothing changes, with no
    bound on rounds.  Links with a null end and links of a node to itself
    add nothing; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c).cast("long") for c in links.columns)
    edges = _store(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    while True:
        least = _least_link(edges)
        lower = least.select(F.col("hi").alias("lo"), "least")
        lifted = _store(edges.join(lower, "lo", "left").select(
            "hi", F.coalesce("least", "lo").alias("lo"), F.col("least").isNotNull().cast("int").alias("moved")).distinct())
        edges = lifted.select("hi", "lo").distinct()
        least = _least_link(edges)
        handed = lifted.join(least, "hi").where(F.col("lo") != F.col("least"))
        if lifted.where(F.col("moved") == 1).isEmpty() and handed.isEmpty():
            return least.select(F.col("hi").alias("node"), F.col("least").alias("component")).unionByName(
                least.select(F.col("least").alias("node"), F.col("least").alias("component")).distinct())
        edges = _store(handed.select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                       .unionByName(least.select("hi", F.col("least").alias("lo"))).distinct())
