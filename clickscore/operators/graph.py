"""Connected components, and clusters of cookies and campaigns linked by fake clicks.

Components are found by contraction. In every round each node hooks to its
least neighbour if that is smaller than itself, pointer jumping takes every
node to the root of its tree, and the links are rewritten between roots. At
least half of the nodes that still have a link disappear in each round, so both
the rounds and the jumps grow with the logarithm of a path's length. Each step
is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.session import materialize


def fake_click_edges(clicks: DataFrame) -> DataFrame:
    """Distinct (cookie, campaign) pairs of fake clicks."""
    return (clicks.where(F.col("isFake") & F.col("cookie").isNotNull() & F.col("campId").isNotNull())
            .select("cookie", F.col("campId").alias("campaign")).distinct())


def _roots(links: DataFrame) -> DataFrame:
    """node, root for every node that hooks to a smaller one."""
    parents = materialize(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")))
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        jumped = materialize(parents.join(above, "root", "left")
                             .select("node", F.coalesce("above", "root").alias("root"),
                                     F.col("above").isNotNull().alias("moved")))
        parents = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return parents


def components(edges: DataFrame) -> DataFrame:
    """node, component for every node of ``edges`` (two columns of one type).

    A component is named by its least node. Edges with a null end and loops
    link nothing; repeated edges count once.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = materialize(edges.where(a.isNotNull() & b.isNotNull() & (a != b))
                        .select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct())
    labels = links.select(F.explode(F.array("low", "high")).alias("node")).distinct() \
        .withColumn("component", F.col("node"))
    while not links.isEmpty():
        roots = _roots(links)
        for end in ("high", "low"):
            links = (links.join(roots.select(F.col("node").alias(end), F.col("root").alias("_root")), end, "left")
                     .withColumn(end, F.coalesce("_root", end)).drop("_root"))
        links = materialize(links.where("low != high")
                            .select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
                            .distinct())
        labels = materialize(labels.join(roots.withColumnRenamed("node", "component"), "component", "left")
                             .select("node", F.coalesce("root", "component").alias("component")))
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """cookie, component for every cookie of (cookie, campaign) ``edges``;
    a component is named by its least cookie."""
    cookie, campaign = F.concat(F.lit("a"), "cookie"), F.concat(F.lit("b"), "campaign")
    return (components(edges.select(cookie.alias("a"), campaign.alias("b"))).where(F.col("node").startswith("a"))
            .select(F.expr("substring(node, 2)").alias("cookie"),
                    F.expr("substring(component, 2)").alias("component")))


def campaign_cookie_components(clicks: DataFrame) -> DataFrame:
    """Per linked cookie: its component and the component's cookie and campaign counts."""
    edges = fake_click_edges(clicks)
    labels = connected_components(edges)
    cookie_counts = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cookies"))
    campaign_counts = (edges.join(labels, "cookie").select("component", "campaign").distinct()
                       .groupBy("component").agg(F.count(F.lit(1)).alias("campaigns")))
    return (labels.join(cookie_counts, "component").join(campaign_counts, "component")
            .select("cookie", "component", "cookies", "campaigns"))
