"""Connected groups, found with a number of rounds that grows with the logarithm of path length.

Links are kept as (child, parent) pairs with child > parent. Every round

1. moves each link one level up: a child whose parent has a parent of its own is linked to
   the parent's smallest parent instead (depth is halved, as in pointer jumping);
2. keeps, for a child with several parents, the link to the smallest one and links the
   other parents to it, so that no connection is lost.

When a round changes nothing, every node is linked to the smallest id of its component and to
nothing else. Each round is written to the shared folder: lineage stays short, and a lost
executor repeats the current round only. Joins spread a node that holds a large share of the
links over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.session import stored

_SALTS = 16


def _spread_join(links: DataFrame, key: str, lowest: DataFrame) -> DataFrame:
    """Left join of links to the unique (node, low) rows on ``key``, hot keys over 16 tasks."""
    copies = lowest.select(F.col("node").alias(key), "low",
                           F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("_salt"))
    salted = links.withColumn("_salt", F.pmod(F.hash("child", "parent"), F.lit(_SALTS)))
    # There are 16 times more copies than the size that a broadcast is chosen by tells.
    return salted.join(copies.hint("merge"), [key, "_salt"], "left").drop("_salt")


def _lowest_parent(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("low"))


def _round(links: DataFrame) -> DataFrame:
    parents = links.select(F.col("parent").alias("node")).distinct()
    movable = _lowest_parent(links).join(parents, "node", "left_semi")
    raised = (_spread_join(links, "parent", movable)
              .select("child", F.coalesce("low", "parent").alias("parent")).distinct())
    joined = _spread_join(raised, "child", _lowest_parent(raised))
    # One link for the child itself, one for each other parent.
    return (joined.select(
        F.when(F.col("parent") == F.col("low"), F.col("child")).otherwise(F.col("parent"))
        .alias("child"), F.col("low").alias("parent")).distinct())


def linked_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node with a link to another: label is the component's smallest id.

    ``links`` has the columns src and dst; direction, repeats, self-links and links with a
    NULL end don't matter. Nodes without a link to another node are not in the result.
    """
    current = stored(
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent"))
        .distinct(), "links")
    state = None
    while True:
        digest = current.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("child", "parent").cast("decimal(20,0)"))).first()
        if digest == state or digest[0] == 0:
            break
        state = digest
        current = stored(_round(current), "links")
    labels = current.select(F.col("child").alias("node"), F.col("parent").alias("label"))
    roots = labels.select("label").distinct()
    return labels.unionByName(roots.select(F.col("label").alias("node"), "label"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label) for every distinct node: the smallest node id of its component."""
    return (nodes.select("node").distinct().join(linked_components(links), "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def case_star_links(memberships: DataFrame) -> DataFrame:
    """Links (src, dst) from (case_id, subject_id) memberships: a star around each case's
    smallest subject, so that a case with m subjects adds m - 1 links and not every pair."""
    hub = memberships.groupBy("case_id").agg(F.min("subject_id").alias("src"))
    return memberships.join(hub, "case_id").select("src", F.col("subject_id").alias("dst"))


def co_reported_groups(subjects: DataFrame, reports: DataFrame) -> DataFrame:
    """Per subject: the smallest subject id of its group and the group's size."""
    known = subjects.select("subject_id").distinct()
    members = reports.select("case_id", "subject_id").join(known, "subject_id", "left_semi")
    labels = connected_components(known.select(F.col("subject_id").alias("node")),
                                  case_star_links(members))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("subject_id"), F.col("label").alias("group_id"),
                    "group_size"))
