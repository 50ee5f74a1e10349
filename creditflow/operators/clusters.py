"""Applicant clusters: applications linked by shared statement bytes or contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.operators.components import connected_components
from creditflow.session import ensure_checkpoint_dir


def application_links(applications: DataFrame) -> DataFrame:
    """(id, link key) pairs: the content hash, and the contact trimmed and lower-cased."""
    by_hash = applications.where(F.col("file_hash").isNotNull()).select(
        "id", F.concat(F.lit("h:"), F.col("file_hash")).alias("link"))
    contact = F.lower(F.regexp_replace(F.col("contact_info"), r"^\s+|\s+$", ""))
    by_contact = applications.where(F.col("contact_info").isNotNull()).select(
        "id", F.concat(F.lit("c:"), contact).alias("link"))
    return by_hash.unionByName(by_contact).distinct()


def connected_labels(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Least node id of every node's connected component in the node-link bipartite graph.

    Each link is replaced by its least node, so an application shares an edge
    with one other per link, however many use that link.  The least nodes are
    stored first: the join then shuffles both sides, and adaptive execution can
    split the partition of a link that a large share of applications use.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = links.checkpoint()
    least = links.groupBy("link").agg(F.min("id").alias("first")).checkpoint().select(
        F.concat("link", F.lit("")).alias("link"), "first")
    found = connected_components(links.join(least, "link").where("id != first").select("id", "first"))
    return nodes.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("label"))


def applicant_clusters(applications: DataFrame) -> DataFrame:
    """Every application with its cluster (least id), cluster size and distinct company names in it."""
    nodes = applications.select("id").distinct()
    labels = connected_labels(application_links(applications), nodes)
    members = applications.select("id", "company_name").join(labels, "id")
    stats = members.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"),
                                         F.countDistinct("company_name").alias("cluster_companies"))
    return members.join(stats, "label").select(
        "id", F.col("label").alias("cluster_id"), "cluster_size", "cluster_companies")
