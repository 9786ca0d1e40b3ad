"""Connected components for grouping entities linked by shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from factorloom.operators.skew import SkewAwareGrouping, salted_join
from factorloom.session import group_row_limit, materialize


def group_by_shared_keys(links: DataFrame, member: str, key: str) -> DataFrame:
    """Group members that are directly or transitively connected by shared keys.

    Returns one row per member with ``group_id`` (the group's minimum member), ``n_members`` and
    ``n_keys``. Members are linked to the minimum member of each key, so a hot key adds one edge
    per member rather than one per pair.
    """
    links = materialize(links.select(member, key).dropna().distinct())
    edges = SkewAwareGrouping.measure(links, [key]).with_totals(
        links, {"_lowest": F.min(member)}
    )
    is_min_member = col(member) == col("_lowest")

    roots = connected_components(edges.filter(~is_min_member).select(member, "_lowest"))
    members = materialize(
        edges.groupBy(member)
        .agg(count_if(is_min_member).alias("_own_keys"))
        .join(roots.toDF(member, "group_id"), member, "left")
        .withColumn("group_id", coalesce("group_id", member))
    )
    size_aggs = {"n_members": count("*"), "n_keys": F.sum("_own_keys")}
    return (
        SkewAwareGrouping.measure(members, ["group_id"])
        .with_totals(members, size_aggs)
        .drop("_own_keys")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` has two columns of node ids. Implements the alternating star algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases,
    and the number of iterations is logarithmic in the length of the longest path.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("other")
    )
    edges = materialize(edges.filter("node > other").distinct())
    skew_threshold = group_row_limit(edges.sparkSession)
    while True:
        nodes = materialize(_neighbourhoods(edges))
        # At convergence, every node is either a root or a leaf attached to a root.
        unconverged = (col("lowest") < col("other")) & (col("count") > 1)
        n_unconverged, max_degree = nodes.agg(
            count_if(unconverged), F.max("count")
        ).first()
        if not n_unconverged:
            return edges.toDF("node", "root")
        is_skewed = max_degree > skew_threshold
        edges = materialize(
            _small_star(_large_star(edges, nodes, is_skewed), is_skewed)
        )


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node (``other``), its degree (``count``) and its neighbourhood's ``lowest`` id.

    The minimum includes the node itself.
    """
    symmetric_edges = edges.union(edges.select("other", "node"))
    min_id = F.min(least("node", "other")).alias("lowest")
    return symmetric_edges.groupBy("other").agg(count("*").alias("count"), min_id)


def _large_star(edges: DataFrame, nodes: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    if is_skewed:
        edges_with_min = salted_join(
            edges, nodes, ["other"], "inner", left_counts=nodes
        )
    else:
        edges_with_min = edges.join(nodes, "other")
    return edges_with_min.select("node", col("lowest").alias("other"))


def _small_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    grouping = (
        SkewAwareGrouping.measure(edges, ["node"])
        if is_skewed
        else SkewAwareGrouping(("node",))
    )
    source = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    edges_with_min = grouping.with_totals(edges, {"lowest": F.min("other")})
    return edges_with_min.select(source, "lowest").toDF("node", "other").distinct()
